"""Archive every record of both topics so that it outlives the broker's retention period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from footing import schemas
from footing.functions.times import utc_date
from footing.operators.parsing import with_record_text
from footing.sources import tables
from footing.sources.feeds import Feed
from footing.sources.folders import rebalance_partitions
from footing.sources.sinks import FolderSink
from footing.streaming.runner import OneOffRun, RunSettings, append, await_termination

ARCHIVED_RECORD_SCHEMA = (
    f"{schemas.RECORD_SCHEMA}, {schemas.KEY_VALUE_SCHEMA}, feed string, record_day date"
)


def start_archive_job(
    spark: SparkSession,
    scores: Feed,
    changes: Feed,
    archive_path: str,
    settings: RunSettings,
) -> StreamingQuery:
    """Write the records as raw bytes and as text, partitioned by feed and UTC day."""
    records = tables.union_feeds(scores.stream(spark), changes.stream(spark))
    dated_df = records.withColumn("record_day", utc_date("record_time"))
    sink = FolderSink(archive_path, partition_by=("feed", "record_day"))
    # Without rebalancing, late records would produce a small file for every task and day.
    return append(
        with_record_text(rebalance_partitions(dated_df, sink.partition_by)),
        sink,
        settings,
    )


def topic_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every archived record of both feeds, with its key and payload as text."""
    scores = tables.score_feed(data_dir)
    changes = tables.change_feed(data_dir)
    run = OneOffRun.new(spark)
    await_termination(
        start_archive_job(spark, scores, changes, run.output, run.settings)
    )
    return run.sink.read(spark, ARCHIVED_RECORD_SCHEMA).select(
        "feed", "topic", "partition_no", "record_offset", "record_time", "key", "value"
    )
