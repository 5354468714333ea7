"""Deduplicate score events, removing broker redeliveries and producer retries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from footing.operators.scores import parse_complete_scores
from footing.sources import tables
from footing.sources.feeds import Feed
from footing.sources.sinks import Sink
from footing.streaming.runner import (
    OneOffRun,
    RunSettings,
    for_each_batch,
    await_termination,
)


def deduplicate_events(records: DataFrame) -> DataFrame:
    """Emit each distinct (customer, risk time, score) once, corrections included, in update mode.

    Streaming ``dropDuplicates`` shuffles every duplicate to one task, which a producer stuck in a
    retry loop would overload. An aggregation combines duplicates before the shuffle. The current
    timestamp is fixed per batch, so an event is new while its min and max batch times are equal.
    """
    return (
        parse_complete_scores(records)
        .withColumn("batch_time", current_timestamp())
        .groupBy("customer", "risk_time", "score")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def start_dedupe_job(
    spark: SparkSession, scores: Feed, sink: Sink, settings: RunSettings
) -> StreamingQuery:
    """Append new events to ``sink``. State is never evicted, as a retry may arrive at any time."""
    events = deduplicate_events(scores.stream(spark))
    return for_each_batch(events, sink.write_batch, settings, mode="update")


def stream_score_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every distinct complete score event."""
    scores = tables.score_feed(data_dir)
    run = OneOffRun.new(spark)
    await_termination(start_dedupe_job(spark, scores, run.sink, run.settings))
    return run.sink.read(spark, "customer string, risk_time timestamp, score float")
