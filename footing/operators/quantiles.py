"""Exact medians and percentiles for groups of any size.

Spark's ``median`` and ``percentile`` hold a whole group in the memory of one task. Here each group
is first reduced to a count per distinct value, and a ``Timeline`` then computes cumulative counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from footing.operators.skew import skew_aware_join
from footing.operators.timeline import Timeline, running_sum


def value_counts(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Count the ``occurrences`` of each distinct ``value``, grouped by ``keys``."""
    return df.groupBy(*keys, value.alias("value")).agg(count("*").alias("occurrences"))


def with_cumulative_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``last_rank`` (the cumulative count) and ``group_size`` to :func:`value_counts` output."""
    cumulative_count = running_sum(col("occurrences"))
    timeline = Timeline.of(counts, keys, ["value"])
    return timeline.accumulate(
        last_rank=cumulative_count, group_size=cumulative_count.overall()
    ).rows()


def percentile(percent: int) -> Column:
    """Aggregate :func:`with_cumulative_counts` output to the nearest-rank percentile."""
    return F.min(
        when(col("last_rank") * 100 >= col("group_size") * percent, col("value"))
    )


def median() -> Column:
    """Aggregate :func:`with_cumulative_counts` output to the median (midpoint for even counts)."""
    upper_median = F.min(when(col("last_rank") * 2 > col("group_size"), col("value")))
    return (percentile(50).cast("double") + upper_median.cast("double")) / 2


def compute_median_and_mad(
    df: DataFrame, key: str, value_col: str, min_rows: int
) -> DataFrame:
    """Compute the ``median`` and median absolute deviation (``spread``) per key with enough rows."""
    counts = with_cumulative_counts(
        value_counts(df, [key], col(value_col).cast("double")), [key]
    )
    medians = (
        counts.filter(col("group_size") >= min_rows)
        .groupBy(key)
        .agg(median().alias("median"))
    )
    deviations = skew_aware_join(
        counts.select(key, "value", "occurrences"), medians, [key]
    ).withColumn("value", F.abs(col("value") - col("median")))
    return (
        with_cumulative_counts(deviations, [key])
        .groupBy(key, "median")
        .agg(median().alias("spread"))
    )
