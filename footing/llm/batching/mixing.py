"""Mix sources to target weights, matching word counts exactly where document sizes allow.

Each source's target is met with full passes over the source plus one partial pass. The partial
pass is planned on the source's histogram of exact document sizes, which stays small regardless of
the document count. The plan sets a quota per size, and a seeded random order picks the documents.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    count,
    desc,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sqrt,
    struct,
    when,
)

from footing.llm.batching.knapsack import sample_to_budget
from footing.llm.expressions import split_words
from footing.llm.rows import broadcast_if_small, deduplicate_by_id
from footing.llm.sampling import random_sort_key
from footing.operators.skew import skew_aware_join
from footing.sources.scratch import materialize_as_table


def assign_weights_round_robin(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, cycling through ``weights`` in source order, nulls last."""
    source_idx = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = lit(list(map(float, weights)))[source_idx % len(weights)]
    return docs.select("source").distinct().withColumn("weight", weight)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.5,
    max_copies: int = 2,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns one row per document with ``doc_id``, ``source``, ``size``, ``source_size``, ``target``
    and ``copies``.

    The total budget is ``budget_share`` times the corpus size, split across sources by their
    ``weight`` in ``weights``. Each target is capped at ``max_copies`` times the source size, and
    the excess is redistributed to the other sources. ``size`` is an expression over ``docs`` that
    defaults to the word count of the full text.

    A null source is treated like any other. Sources without a positive weight get zero copies, as
    do documents whose size is null or 0, such as null or empty texts. ``seed`` controls sampling
    among documents of equal size. Rows are first deduplicated with :func:`deduplicate_by_id`, and
    other columns are ignored. Empty input returns no rows.
    """
    size = F.size(split_words(col("text"))) if size is None else size
    size = greatest(size.cast("long"), lit(0)).alias("size")
    doc_sizes = materialize_as_table(
        deduplicate_by_id(docs).select("doc_id", _null_safe_source_key(), size)
    )
    histogram = materialize_as_table(doc_sizes.groupBy("key", "size").count())
    targets = _compute_source_targets(histogram, weights, budget_share, max_copies)

    def compute_quotas(bins: pa.Table) -> pa.Table:
        bins = bins.sort_by("size")
        lengths = bins["size"].to_numpy()
        counts = bins["count"].to_numpy()
        source_size = bins["source_size"][0].as_py()
        target = bins["target"][0].as_py()
        passes, remainder = divmod(round(target), max(source_size, 1))
        nonempty, quotas = lengths > 0, 0 * counts
        if remainder:
            quotas[nonempty] = sample_to_budget(
                lengths[nonempty], counts[nonempty], remainder, seed
            )
        return bins.append_column("passes", [passes * nonempty]).append_column(
            "quota", [quotas]
        )

    bins = histogram.join(targets, "key")
    schema = f"{bins.schema.toNullable().toDDL()}, passes long, quota long"
    quotas = materialize_as_table(
        bins.groupBy("key").applyInArrow(compute_quotas, schema)
    )
    return _add_random_rank(
        skew_aware_join(doc_sizes, quotas, ["key", "size"]), seed
    ).selectExpr(
        "doc_id",
        "key.source",
        "size",
        "source_size",
        "target",
        "int(passes + if(place <= quota, 1, 0)) AS copies",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each document by its ``copies`` count from :func:`plan_mix`, keeping all columns."""
    copy_counts = broadcast_if_small(
        plan.filter("copies > 0").select("doc_id", "copies")
    )
    sampled_docs = (
        deduplicate_by_id(docs)
        .select("doc_id", struct("*").alias("row"))
        .join(copy_counts, "doc_id")
    )
    return sampled_docs.select(inline(array_repeat("row", col("copies"))))


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct so that null sources match each other in joins."""
    return struct("source").alias("key")


def _compute_source_targets(
    histogram: DataFrame, weights: DataFrame, budget_share: float, max_copies: int
) -> DataFrame:
    """Allocate the budget across sources by weighted water-filling, capped at their capacity.

    Sources are ordered by capacity per unit of weight. Each row computes a candidate level (budget
    per unit of weight) assuming that all preceding sources are saturated. No candidate exceeds the
    true level and the correct cutoff equals it, so the maximum is used. The unpartitioned windows
    process only one row per source.
    """
    weights = weights.groupBy(_null_safe_source_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = histogram.groupBy("key").agg(
        expr("sum(size * count)").alias("source_size")
    )
    sources = sources.join(weights.filter("weight > 0"), "key", "left")
    weight = col("weight")
    capacity = when(weight.isNotNull(), col("source_size") * max_copies).otherwise(0)

    asc_window = Window.orderBy(capacity / weight, "key")
    saturated_size = (
        F.sum(capacity).over(asc_window.rowsBetween(Window.unboundedPreceding, 0))
        - capacity
    )
    desc_window = Window.orderBy((capacity / weight).desc(), desc("key"))
    unsaturated_weight = F.sum(weight).over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    budget = budget_share * F.sum("source_size").over(Window.partitionBy())
    levels = sources.withColumn("level", (budget - saturated_size) / unsaturated_weight)
    target = least(
        capacity.cast("double"), weight * F.max("level").over(Window.partitionBy())
    )
    return levels.select("key", "source_size", target.alias("target"))


def _add_random_rank(df: DataFrame, seed: int) -> DataFrame:
    """Add ``place``, a 1-based random rank among the ``count`` documents of each source and size.

    To avoid skew, each group is salted into ``sqrt(count)`` buckets, so no window partition has
    more than about ``sqrt(count)`` rows, even when the data is heavily duplicated.
    """
    df = df.withColumn("pile", pmod(random_sort_key(seed), floor(sqrt("count"))))
    bucket_cols = ["key", "size", "pile"]
    bucket_counts = df.groupBy(*bucket_cols).agg(count("*").alias("height"))
    cumulative_count = F.sum("height").over(
        Window.partitionBy("key", "size").orderBy("pile")
    )
    offsets = bucket_counts.select(
        *bucket_cols, (cumulative_count - col("height")).alias("offset")
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(*bucket_cols).orderBy(random_sort_key(seed), "doc_id")
    )
    return df.join(offsets, bucket_cols).withColumn(
        "place", col("offset") + rank_in_bucket
    )
