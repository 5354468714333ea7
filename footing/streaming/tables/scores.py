"""Maintain a score table in which retries are deduplicated and corrections replace old values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from footing import schemas
from footing.operators.scores import (
    SCORE_KEY,
    parse_complete_scores,
    deduplicate_scores,
)
from footing.sources import tables
from footing.sources.feeds import Feed
from footing.sources.keyed_table import KeyedTable
from footing.streaming.runner import (
    OneOffRun,
    RunSettings,
    for_each_batch,
    await_termination,
)

_STORED_SCORE_SCHEMA = (
    "customer string, risk_time timestamp, score float, "
    "record_time timestamp, partition_no bigint, record_offset bigint"
)


def get_score_table(
    spark: SparkSession, path: str, period: str | None = None
) -> KeyedTable:
    """Return the score table, keyed by customer and risk time.

    An older record never overwrites a newer one.
    """
    return KeyedTable(
        spark, path, _STORED_SCORE_SCHEMA, SCORE_KEY, schemas.FEED_ORDER_COLUMNS, period
    )


def start_score_upsert(
    spark: SparkSession, scores: Feed, table_path: str, settings: RunSettings
) -> StreamingQuery:
    """Deduplicate every batch of complete scores and upsert it into the table."""
    table = get_score_table(spark, table_path)

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        table.merge(deduplicate_scores(batch_df), label)

    return for_each_batch(
        parse_complete_scores(scores.stream(spark)), upsert_batch, settings
    )


def score_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final value of each score and the time that value was sent."""
    scores = tables.score_feed(data_dir)
    run = OneOffRun.new(spark)
    await_termination(start_score_upsert(spark, scores, run.output, run.settings))
    return get_score_table(spark, run.output).read().drop(*schemas.POSITION_COLUMNS)
