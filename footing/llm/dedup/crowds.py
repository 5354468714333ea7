"""Exact similarity join for large groups of similar sets, such as texts sharing boilerplate.

Few pairs in such a group match, so candidates are first pruned with the prefix and positional
filters of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). With each
set ordered rarest shingle first, the overlap of two sets is bounded by the number of shingles
remaining in either at their first shared shingle. A set is therefore added to a shingle's group
only if enough shingles remain at that position to match the group's smallest set.

When texts share only boilerplate, this bound equals their overlap. Each text then either belongs to
no group or matches the smallest set, so one comparison resolves it. Unresolved groups are merged
where they overlap and compared in tiles, so no edge is missed and no pair is tiled twice.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc,
    explode,
    expr,
    row_number,
    size,
    struct,
)

from footing.llm.dedup.tiles import (
    EdgePredicate,
    find_pivot_edges,
    find_cross_component_edges,
    find_unresolved_members,
)
from footing.operators.components import connected_components
from footing.operators.skew import skew_aware_join
from footing.sources.scratch import materialize_as_table


def crowd_links(
    nodes: DataFrame, sets: DataFrame, threshold: Fraction, test: EdgePredicate
) -> DataFrame:
    """Return edges connecting all pairs that pass ``test``, which must imply Jaccard >= ``threshold``.

    ``nodes`` has one row per ``node``, with its ``weight`` and its known component in ``part``.
    ``sets`` has each ``node`` with its packed shingles in ``payload``.
    """
    nodes = materialize_as_table(nodes.select("node", "part", "weight"))
    members = materialize_as_table(
        _group_by_shingle(_build_prefix_index(nodes, sets, threshold), threshold)
    )
    best_pivots = members.groupBy("node", "weight", expr("node = pivot")).agg(
        F.min(struct("pivot_size", "pivot"))["pivot"].alias("pivot")
    )
    known_edges = find_pivot_edges(best_pivots, sets, test).union(
        nodes.select("node", "part")
    )
    roots = connected_components(known_edges, "part", "anchor")

    unresolved = find_unresolved_members(members, roots)
    group_components = connected_components(unresolved, "node", "pivot")
    merged = (
        unresolved.select("node", "weight")
        .distinct()
        .join(group_components, "node", "left")
    )
    merged = merged.selectExpr(
        "node", "weight", "coalesce(root, node) AS pivot", "pivot AS group"
    )
    return roots.union(
        find_cross_component_edges(find_unresolved_members(merged, roots), sets, test)
    )


def _build_prefix_index(
    nodes: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each set's prefix shingles, with the count remaining at each position in ``remain``."""

    @arrow_udf("array<long>")
    def unpack_shingles(payloads: pa.Array) -> pa.Array:
        shingles = [np.frombuffer(packed, np.int64) for packed in payloads.to_pylist()]
        return pa.array(shingles, pa.list_(pa.int64()))

    postings = nodes.join(
        sets.select("node", unpack_shingles("payload").alias("shingles")), "node"
    ).select(
        *nodes.columns,
        size("shingles").cast("long").alias("size"),
        explode("shingles").alias("shingle"),
    )
    # A shingle that occurs in only one component cannot contribute to an edge between components.
    shingle_counts = postings.groupBy("shingle").agg(
        count("*").alias("holders"), expr("min(part) < max(part) AS is_shared")
    )
    shared = materialize_as_table(shingle_counts.filter("is_shared").drop("is_shared"))
    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), "shingle")
    remaining = row_number().over(frequency_window).cast("long")
    ranked = (
        skew_aware_join(postings, shared, ["shingle"])
        .withColumn("remain", remaining)
        .drop("holders", "part")
    )
    in_prefix = (
        col("remain") * threshold.denominator >= col("size") * threshold.numerator
    )
    return materialize_as_table(ranked.filter(in_prefix))


def _group_by_shingle(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Group sets by shingle. The pivot is the smallest set that can be the smaller side of a match."""

    def passes_positional_filter(other_size_col: str) -> Column:
        union_size = col("size") + col(other_size_col) - col("remain")
        return col("remain") * threshold.denominator >= union_size * threshold.numerator

    pivots = (
        prefixes.filter(passes_positional_filter("size"))
        .groupBy("shingle")
        .agg(F.min(struct("size", "node")).alias("smallest"))
        .selectExpr("shingle", "smallest.size AS pivot_size", "smallest.node AS pivot")
    )
    return (
        skew_aware_join(prefixes, pivots, ["shingle"])
        .filter(
            (col("size") >= col("pivot_size")) & passes_positional_filter("pivot_size")
        )
        .selectExpr("shingle AS group", "pivot", "pivot_size", "node", "weight")
    )
