"""Detect long gaps in each customer's scores, and report when activity resumed."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from footing.functions.times import to_micros
from footing.operators.scores import score_events
from footing.operators.spans import merge_spans
from footing.sources import tables
from footing.sources.feeds import Feed
from footing.sources.keyed_table import KeyedTable
from footing.sources.scratch import materialize, materialize_with_metrics
from footing.streaming.runner import (
    OneOffRun,
    RunSettings,
    for_each_batch,
    await_termination,
)

INACTIVITY_THRESHOLD = timedelta(hours=336)

_ACTIVE_SPAN_SCHEMA = "customer string, start timestamp, end timestamp"
_INACTIVITY_GAP_SCHEMA = "customer string, last_seen timestamp, resumed_at timestamp"


def start_inactivity_job(
    spark: SparkSession,
    scores: Feed,
    table_path: str,
    settings: RunSettings,
    threshold: timedelta = INACTIVITY_THRESHOLD,
) -> StreamingQuery:
    """Maintain the table of inactivity gaps.

    The job stores each customer's active spans and derives the gaps between them. Its event-time
    clock is the maximum record time in the feed, so one customer's record can cause another to be
    reported as inactive. A late record can shorten, split or retract a gap.
    """
    span_table = KeyedTable(
        spark,
        f"{settings.checkpoint}/active_spans",
        _ACTIVE_SPAN_SCHEMA,
        ["customer", "start"],
    )
    gap_table = KeyedTable(
        spark, table_path, _INACTIVITY_GAP_SCHEMA, ["customer", "last_seen"]
    )

    def is_expired_at(clock: int | None) -> Column:
        if clock is None:
            return lit(False)
        return col("end") < timestamp_micros(lit(clock - to_micros(threshold)))

    def update_gaps(batch_df: DataFrame, batch_label: str) -> None:
        spans, metrics = materialize_with_metrics(
            merge_spans(batch_df, "customer", threshold),
            clock=unix_micros(F.max("end")),
        )
        previous_clock = gap_table.notes.get("clock")
        clock = max({previous_clock, metrics["clock"]} - {None}, default=None)

        spans = spans.filter("customer IS NOT NULL")
        if gap_table.is_new:
            span_table.merge(spans, batch_label)
            gap_table.merge(
                find_inactivity_gaps(spans, is_expired_at(clock)),
                batch_label,
                clock=clock,
            )
            return
        # This time range is pushed down to the scan, which skips files outside it.
        newly_expired = span_table.read_with_outdated().filter(
            is_expired_at(clock) & ~is_expired_at(previous_clock)
        )
        affected_customers = materialize(
            spans.union(newly_expired).select("customer").distinct()
        )
        stored_spans = materialize(span_table.read(among=affected_customers))
        merged_spans = materialize(
            merge_spans(stored_spans.unionByName(spans), "customer", threshold)
        )
        span_table.exchange(stored_spans, merged_spans, batch_label)
        gaps = find_inactivity_gaps(merged_spans, is_expired_at(clock))
        gap_table.exchange(
            gap_table.read(among=affected_customers), gaps, batch_label, clock=clock
        )

    # Keep records with a null customer, because they still advance the clock.
    events = score_events(scores.stream(spark))
    event_spans = events.selectExpr(
        "customer", "record_time AS start", "record_time AS `end`"
    )
    return for_each_batch(event_spans, update_gaps, settings)


def find_inactivity_gaps(spans: DataFrame, is_expired: Column) -> DataFrame:
    """Return the gap after each active span; after a customer's last span, only if ``is_expired``.

    Spans are separated by a full inactivity gap, so the window has few rows per customer per year.
    """
    resumed_at = lead("start").over(Window.partitionBy("customer").orderBy("start"))
    return (
        spans.withColumn("resumed_at", resumed_at)
        .filter(col("resumed_at").isNotNull() | is_expired)
        .select("customer", col("end").alias("last_seen"), "resumed_at")
    )


def stream_silent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every gap of more than two weeks without a score from a customer."""
    scores = tables.score_feed(data_dir)
    run = OneOffRun.new(spark)
    await_termination(start_inactivity_job(spark, scores, run.output, run.settings))
    return KeyedTable.open(spark, run.output).read()
