"""Merge overlapping or nearby time spans (sessionization)."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from footing.functions.times import to_micros, micros_between, time_bucket_index


def merge_spans(
    spans: DataFrame,
    key: str,
    max_gap: timedelta,
    **aggregations: Callable[[str], Column]
) -> DataFrame:
    """Merge each key's ``start`` to ``end`` spans that are at most ``max_gap`` apart.

    ``aggregations`` maps additional columns to the aggregate function that merges each. A single
    event is a zero-length span, and merged spans can be merged again with later events.

    Spans that start in the same time bucket of length ``max_gap`` always merge, so they are
    pre-aggregated. The window then sees at most one row per bucket, regardless of how many
    events a key has.
    """
    agg_exprs = [
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        *(agg_func(name).alias(name) for name, agg_func in aggregations.items()),
    ]
    buckets = spans.groupBy(
        key, time_bucket_index("start", max_gap).alias("_period")
    ).agg(*agg_exprs)

    window = Window.partitionBy(key).orderBy("_period")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    with_gap_flags = buckets.withColumn(
        "_parted", micros_between(prev_max_end, "start") > to_micros(max_gap)
    )
    with_span_ids = with_gap_flags.withColumn("_span", count_if("_parted").over(window))
    return with_span_ids.groupBy(key, "_span").agg(*agg_exprs).drop("_span")
