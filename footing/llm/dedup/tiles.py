"""Connected components of the links inside groups, without listing any group's pairs.

A group is cut into blocks of bounded size, and a *tile* of two blocks is compared in one task. Only
a spanning forest of a tile's links leaves the task. A *roaming* block forms a tile with every other
block of its group. There are two passes:

1. Each node joins only the smallest node with which it shares a group, and one block roams there.
   At one tile per block, this settles a group of mutual copies however large the group is.
2. Where a group still spans several parts, all nodes outside the largest part roam. So every pair
   that could still join two parts is compared.

The second pass costs the product of a group's roaming blocks and all its blocks. A group for which
that is too much is a *crowd*, and the caller may name a cheaper way to link those.
"""

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    when,
    xxhash64,
)

from footing.llm.batches import release_memory
from footing.operators.components import connected_components
from footing.operators.skew import skew_aware_join
from footing.session import get_shuffle_partitions
from footing.sources.scratch import materialize_as_table

# Given the payloads of a tile's nodes, says in a symmetric matrix which of them are linked.
EdgePredicate = Callable[[tuple[bytes, ...]], np.ndarray]

_EDGES_PER_BATCH = 10_000


class LargeGroupStrategy(NamedTuple):
    """The groups whose counts of ``blocks`` and of ``roaming`` blocks meet a ``condition``.

    In place of the second pass, ``link`` turns their :func:`unsettled_members` into pairs of nodes.
    """

    condition: Column
    link: Callable[[DataFrame], DataFrame]


def find_components_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    test: EdgePredicate,
    crowds: LargeGroupStrategy | None = None,
) -> DataFrame:
    """``node`` and ``root``, the smallest node connected to it. Roots themselves have no row.

    ``members`` has a ``group``, its smallest node as ``pivot``, a ``node``, and as ``weight`` the
    share of a block that the node fills. ``payloads`` has each ``node`` and its ``payload``.
    """
    links = materialize_as_table(find_pivot_edges(members, payloads, test))
    anchors = links.groupBy(col("part").alias("node")).agg(
        F.min("anchor").alias("root")
    )
    blocks = _assign_component_blocks(find_unresolved_members(members, anchors))
    if crowds is not None:
        crowd = blocks.filter(crowds.condition)
        blocks = blocks.filter(~crowds.condition)
        links = links if crowd.isEmpty() else links.union(crowds.link(crowd))
    return connected_components(
        links.union(_find_edges_in_tiles(blocks, payloads, test)), "part", "anchor"
    )


def find_pivot_edges(
    members: DataFrame, payloads: DataFrame, test: EdgePredicate
) -> DataFrame:
    """The links that the first pass finds."""
    return _find_edges_in_tiles(_assign_pivot_blocks(members), payloads, test)


def find_cross_component_edges(
    unsettled: DataFrame, payloads: DataFrame, test: EdgePredicate
) -> DataFrame:
    """The links that the second pass finds among :func:`unsettled_members`."""
    return _find_edges_in_tiles(_assign_component_blocks(unsettled), payloads, test)


def find_unresolved_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """The members of the groups that span several parts, given the known ``root`` of a ``node``.

    Each has its ``part``, and ``roams`` unless that is the largest of its group.
    """
    members = members.join(roots, "node", "left").withColumn(
        "part", coalesce("root", "node")
    )
    parts = members.groupBy("group", "part").count().groupBy("group")
    parts = parts.agg(
        expr("count(*) AS parts"), expr("max(struct(count, part)) AS largest")
    )
    return materialize_as_table(
        skew_aware_join(members, parts.filter("parts > 1"), ["group"]).selectExpr(
            "group", "pivot", "node", "weight", "part", "part <> largest.part AS roams"
        )
    )


def _assign_pivot_blocks(members: DataFrame) -> DataFrame:
    """The first pass's blocks. The roaming one holds the pivot and a random share of the others."""
    rows = members.groupBy("node", expr("node = pivot AS is_pivot")).agg(
        F.min("pivot").alias("group"), F.max("weight").alias("weight")
    )
    sizes = rows.groupBy("group").agg(
        _blocks(lit(True)).alias("blocks"), count("*").alias("n")
    )
    return skew_aware_join(rows, sizes.filter("n > 1"), ["group"]).selectExpr(
        "*",
        "node AS part",
        "1L AS roaming",
        "if(is_pivot, 0, pmod(xxhash64(node), blocks)) block",
    )


def _assign_component_blocks(rows: DataFrame) -> DataFrame:
    """The second pass's blocks."""
    sizes = rows.groupBy("group").agg(
        _blocks(col("roams")).alias("roaming"), _blocks(~col("roams")).alias("resting")
    )
    # Once stored, the counts have a known size, and few of them are joined without a shuffle.
    return skew_aware_join(rows, materialize_as_table(sizes), ["group"]).selectExpr(
        "*",
        "roaming + resting AS blocks",
        "if(roams, pmod(xxhash64(node), roaming), roaming + pmod(xxhash64(node), resting)) block",
    )


def _blocks(wanted: Column) -> Column:
    # A sum of decimals does not depend on the order of rows, so a retry cuts the same blocks.
    return ceil(F.sum(when(wanted, col("weight").cast("decimal(8, 7)")))).cast("long")


def _find_edges_in_tiles(
    blocks: DataFrame, payloads: DataFrame, test: EdgePredicate
) -> DataFrame:
    """Links from a ``part`` to an ``anchor`` part, found in the tiles of each group.

    A group has so many ``blocks``, of which the first so many are ``roaming``.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        links: set[tuple[int, int]] = set()
        for _, tile in groupby(nodes, itemgetter(0)):
            _, parts, contents = zip(*tile, strict=True)
            links.update(_iter_spanning_edges(np.array(parts), test(contents)))
            if len(links) >= _EDGES_PER_BATCH:
                yield _edges_to_record_batch(links)
                links = set()
        yield _edges_to_record_batch(links)
        release_memory()

    met = expr(
        "explode(sequence(0, if(block < roaming, greatest(blocks, 2), roaming) - 1))"
    )
    tile = xxhash64("group", least("block", "met"), greatest("block", "met"))
    visits = (
        blocks.withColumn("met", met).filter("block <> met").withColumn("tile", tile)
    )
    # The count is explicit because a tile's work is far more than its bytes suggest.
    return (
        visits.join(payloads.select("node", "payload"), "node")
        .repartition(get_shuffle_partitions(blocks.sparkSession), "tile")
        .sortWithinPartitions("tile", "block", "part")
        .select("tile", "part", "payload")
        .mapInArrow(compare, "part long, anchor long")
    )


def _iter_spanning_edges(
    parts: np.ndarray, linked: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Link each node's part to that of the first node that it reaches in the matrix.

    Roaming nodes come first, so the tiles of a group tend to choose the same anchors.
    """
    np.fill_diagonal(linked, False)
    unseen = linked.any(axis=1)
    while unseen.any():
        frontier = [np.argmax(unseen)]
        anchor = parts[frontier].item()
        while len(frontier):
            unseen[frontier] = False
            yield from (
                (part, anchor) for part in parts[frontier].tolist() if part != anchor
            )
            frontier = np.flatnonzero(linked[frontier].any(axis=0) & unseen)


def _edges_to_record_batch(links: set[tuple[int, int]]) -> pa.RecordBatch:
    columns = np.array(list(links), np.int64).reshape(-1, 2).T
    return pa.record_batch(list(columns), ["part", "anchor"])
