"""Exact top-k search over sharded KD-trees.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size, and a task
searches one shard for one block. Shards are searched in rounds of increasing size. Each query's
k-th best score is the next round's threshold, which prunes nodes and avoids shuffling weaker hits.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from footing.llm.rows import deduplicate_by_id
from footing.llm.search.kd_tree import INNER_PRODUCT, KdTree, TopKAccumulator, Metric
from footing.operators.top_rows import top_n_per_group
from footing.sources.scratch import materialize_as_table

_ROUND_GROWTH_FACTOR = 16

_HITS_SCHEMA = "query_id long, vec_id long, score double"


def find_nearest_neighbors(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    metric: Metric = INNER_PRODUCT,
    skip_own_id: bool = False,
    shard_rows: int = 16_384,
    leaf_rows: int = 64,
) -> DataFrame:
    """Return the top ``k`` vectors per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Ties are broken by
    smaller id. Scores are doubles, so they are exact up to 2**53 for integer-valued vectors.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. The rest are
    deduplicated by id, keeping the greatest vector. Short and empty vectors are zero-padded.
    A query with fewer than ``k`` candidates returns all of them, so empty inputs return no rows.
    """
    queries, query_count, query_dim = _stored(queries)
    vectors, vector_count, vector_dim = _stored(vectors)
    dim = max(query_dim, vector_dim, 1)
    num_shards, num_blocks = (
        max(ceil(count / shard_rows), 1) for count in (vector_count, query_count)
    )

    def build_tree(shard_key: tuple, table: pa.Table) -> pa.Table:
        tree = KdTree.build(
            table["vec_id"].to_numpy(), _to_embedding_matrix(table, dim), leaf_rows
        )
        return pa.table({"shard": [shard_key[0].as_py()], "tree": [tree.to_bytes()]})

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        query_ids = block["query_id"].to_numpy()
        top_k = TopKAccumulator(block["floor"].fill_null(-np.inf).to_numpy(), k)
        for tree_bytes in shard["tree"].to_pylist():
            exclude_ids = query_ids if skip_own_id else None
            KdTree.from_bytes(tree_bytes).search(
                _to_embedding_matrix(block, dim), top_k, metric, exclude_ids
            )
        hit_indices = np.nonzero(top_k.scores > -np.inf)
        columns = [
            query_ids[hit_indices[0]],
            top_k.ids[hit_indices],
            top_k.scores[hit_indices],
        ]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    vectors_by_shard = vectors.withColumn(
        "shard", pmod(xxhash64("vec_id"), num_shards)
    ).groupBy("shard")
    trees_df = materialize_as_table(
        vectors_by_shard.applyInArrow(build_tree, "shard long, tree binary")
    )
    queries = queries.withColumn("block", pmod(xxhash64("vec_id"), num_blocks))
    queries = queries.withColumnRenamed("vec_id", "query_id")

    top_k_df = vectors.sparkSession.createDataFrame(
        [], f"{_HITS_SCHEMA}, place int"
    ).limit(0)
    next_shard = 0
    while next_shard < num_shards:
        round_shards = range(
            next_shard, min(max(next_shard * _ROUND_GROWTH_FACTOR, 1), num_shards)
        )
        thresholds_df = top_k_df.filter(col("place") == k).selectExpr(
            "query_id", "score AS floor"
        )
        round_queries = queries.join(thresholds_df, "query_id", "left").withColumn(
            "shard", _explode_range(round_shards)
        )
        round_trees = trees_df.filter(
            col("shard").between(round_shards[0], round_shards[-1])
        )
        round_trees = round_trees.withColumn("block", _explode_range(range(num_blocks)))
        cogrouped = round_trees.groupBy("shard", "block").cogroup(
            round_queries.groupBy("shard", "block")
        )
        hits_df = cogrouped.applyInArrow(search_shard, _HITS_SCHEMA).unionByName(
            top_k_df.drop("place")
        )
        top_k_df = materialize_as_table(
            top_n_per_group(hits_df, "query_id", [desc("score"), "vec_id"], k)
        )
        next_shard = round_shards.stop
    return top_k_df.selectExpr("query_id", "place AS rank", "vec_id", "score")


def _stored(df: DataFrame) -> tuple[DataFrame, int, int]:
    """Materialize and deduplicate valid rows; return them with their count and maximum dimension."""
    df = df.select(col("vec_id").cast("long"), col("embedding").cast("array<double>"))
    df = materialize_as_table(
        df.filter(forall("embedding", lambda x: F.abs(x) < np.inf))
    )
    df = deduplicate_by_id(df, "vec_id", "embedding")
    count, max_dim = df.agg(F.count("*"), F.max(size("embedding"))).first()
    return df, count, max_dim or 0


def _explode_range(values: range) -> Column:
    return explode(sequence(lit(values[0]).cast("long"), lit(values[-1])))


def _to_embedding_matrix(table: pa.Table, dim: int) -> np.ndarray:
    vectors = table["embedding"].combine_chunks()
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    return matrix
