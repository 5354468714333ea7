"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

1. Sketch all texts in one pass. Documents with identical shingle sets collapse into one node.
2. Assign nodes with a matching band of registers to the same LSH bucket.
3. Within buckets, join nodes into *candidate clusters* by estimated similarity. The cutoff is low
   enough to keep true matches, while texts that only share a passage stay separate.
4. Re-read only the texts in candidate clusters and verify their edges on the full shingle sets.

Bucket and cluster sizes are not capped: ``tiles`` splits large ones and covers them completely.
Boilerplate can fill a bucket with texts that are not duplicates. Such a bucket becomes a candidate
cluster as is, and ``crowds`` finds its edges by prefix filtering instead of comparing all pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from math import ceil, log, log1p, sqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    length,
    lit,
)

from footing.llm.batches import limit_arrow_batch_size, iter_text_chunks
from footing.llm.dedup.crowds import crowd_links
from footing.llm.dedup.hyperminhash import (
    BUCKETS,
    compute_band_keys,
    estimate_similarities,
    compute_sketches,
)
from footing.llm.dedup.shingles import pairwise_intersection_sizes, compute_shingle_sets
from footing.llm.dedup.tiles import LargeGroupStrategy, find_components_within_groups
from footing.llm.rows import broadcast_if_small, deduplicate_by_id
from footing.operators.skew import skew_aware_join
from footing.sources.scratch import materialize_as_table

# A pair is pruned only if its estimate is this many standard errors below the threshold.
_MARGIN_STANDARD_ERRORS = 5


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria and search sizing for near-duplicate detection.

    ``miss_chance`` is the probability that a pair exactly at the threshold shares no LSH band; it
    drops steeply above the threshold. A block holds about ``block_nodes`` nodes, or fewer if they
    total ``block_shingles`` shingles. A bucket of more than ``crowd_blocks`` blocks is treated as a
    large group, as is a candidate cluster with that many blocks outside its largest component.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    miss_chance: float = 1e-5
    block_nodes: int = 256
    block_shingles: int = 250_000
    crowd_blocks: int = 4

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1:
            raise ValueError("the threshold must lie between 0 and 1")

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that comparisons use exact integer arithmetic."""
        return Fraction(self.threshold).limit_denominator()

    def banding(self) -> tuple[int, int]:
        """Return the LSH band count and the largest number of rows per band that fits the sketch."""
        for rows_per_band in range(16, 0, -1):
            num_bands = ceil(
                log(self.miss_chance) / log1p(-(self.threshold**rows_per_band))
            )
            if num_bands * rows_per_band <= BUCKETS:
                return num_bands, rows_per_band
        raise ValueError(
            "the sketches are too small for this threshold and miss chance"
        )

    def may_link(self, sketches: tuple[bytes, ...]) -> np.ndarray:
        estimates, bucket_counts = estimate_similarities(_decode_registers(sketches))
        std_error = sqrt(self.threshold * (1 - self.threshold) / BUCKETS)
        # In a small set, a single bucket collision between shingles shifts the estimate noticeably.
        return (
            estimates + 1 / bucket_counts
            >= self.threshold - _MARGIN_STANDARD_ERRORS * std_error
        )

    def links(self, packed_sets: tuple[bytes, ...]) -> np.ndarray:
        sets = [np.frombuffer(packed, np.uint64) for packed in packed_sets]
        sizes = np.array(list(map(len, sets)))
        intersections = pairwise_intersection_sizes(sets)
        unions = sizes[:, None] + sizes - intersections
        return intersections * self.ratio.denominator >= unions * self.ratio.numerator


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    The component id is the smallest id in the connected component, and that document is kept.
    Null texts and texts without words have no shingles and match nothing. Long texts are not
    truncated. Rows are first deduplicated with :func:`deduplicate_by_id`, and other columns are
    ignored. Empty input returns no rows.
    """
    return _assign_clusters(deduplicate_by_id(docs.select("doc_id", "text")), config)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row, with all columns, per document kept by :func:`cluster_near_duplicates`."""
    docs = deduplicate_by_id(docs)
    duplicates = broadcast_if_small(
        _assign_clusters(docs, config).filter("NOT kept").select("doc_id")
    )
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "anti")


def _assign_clusters(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    docs = docs.select(col("doc_id").cast("long"), "text")
    sketches = materialize_as_table(_sketch_documents(docs, config))
    distinct_sets = sketches.filter("n_shingles > 0").groupBy("digest")
    nodes = materialize_as_table(
        distinct_sets.agg(
            F.min("doc_id").alias("node"), first("registers").alias("payload")
        )
    )
    roots = _verify_clusters(docs, _find_candidate_clusters(nodes, config), config)
    canonical_ids = nodes.join(roots, "node", "left").selectExpr(
        "digest", "coalesce(root, node) leader"
    )
    return skew_aware_join(sketches, canonical_ids, ["digest"], "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(leader, doc_id) AS component_id",
        "coalesce(leader, doc_id) = doc_id AS kept",
    )


def _sketch_documents(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    @arrow_udf("n_shingles long, digest binary, registers binary")
    def sketch_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches):
            sets = compute_shingle_sets(texts, config.shingle_words)
            fields = {
                "n_shingles": list(map(len, sets)),
                "digest": list(map(xxhash.xxh3_128_digest, sets)),
                "registers": [row.tobytes() for row in compute_sketches(sets)],
            }
            yield pa.record_batch(fields).to_struct_array()

    return docs.select("doc_id", sketch_texts("text").alias("sketch")).select(
        "doc_id", "sketch.*"
    )


def _find_candidate_clusters(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    num_bands, rows_per_band = config.banding()

    @arrow_udf("array<long>")
    def compute_lsh_buckets(sketches: pa.Array) -> pa.Array:
        keys = compute_band_keys(
            _decode_registers(sketches.to_pylist()), num_bands, rows_per_band
        )
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * num_bands, keys.ravel()
        )

    node_buckets = nodes.select(
        "node", explode(compute_lsh_buckets("payload")).alias("group")
    )
    buckets = node_buckets.groupBy("group").agg(
        F.min("node").alias("pivot"), count("*").alias("size")
    )
    members = skew_aware_join(
        node_buckets, buckets.filter("size > 1").drop("size"), ["group"]
    )
    members = materialize_as_table(members).withColumn(
        "weight", lit(1 / config.block_nodes)
    )
    sketches = nodes.join(
        broadcast_if_small(members.select("node").distinct()), "node", "semi"
    )
    # Defer large buckets to verification: a node has a bucket per band but only one candidate cluster.
    strategy = LargeGroupStrategy(
        col("blocks") > config.crowd_blocks, lambda group: group["node", "pivot"]
    )
    return find_components_within_groups(members, sketches, config.may_link, strategy)


def _verify_clusters(
    docs: DataFrame, candidate_clusters: DataFrame, config: SimilarityConfig
) -> DataFrame:
    @arrow_udf("binary")
    def pack_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches):
            yield pa.array(
                [
                    shingles.tobytes()
                    for shingles in compute_shingle_sets(texts, config.shingle_words)
                ]
            )

    root_nodes = candidate_clusters.selectExpr("root AS node", "root").distinct()
    candidate_nodes = broadcast_if_small(candidate_clusters.unionByName(root_nodes))
    sets = docs.toDF("node", "text").join(candidate_nodes, "node")
    sets = sets.select("node", "root", pack_shingles("text").alias("payload"))
    block_fraction = length("payload") / (8 * config.block_shingles)
    weight = least(greatest(block_fraction, lit(1 / config.block_nodes)), lit(1.0))
    sets = materialize_as_table(sets.withColumn("weight", weight))
    members = sets.selectExpr("root AS group", "root AS pivot", "node", "weight")
    find_large_group_edges = partial(
        crowd_links, sets=sets, threshold=config.ratio, test=config.links
    )
    strategy = LargeGroupStrategy(
        col("roaming") > config.crowd_blocks, find_large_group_edges
    )
    return find_components_within_groups(members, sets, config.links, strategy)


def _decode_registers(sketches: tuple[bytes, ...]) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), np.uint16).reshape(-1, BUCKETS)
