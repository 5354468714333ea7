"""Maintain current customer profiles by upserting the change feed into the store's snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from footing import schemas
from footing.operators.latest import get_latest_per_key
from footing.operators.profiles import feed_to_saves, snapshot_to_saves
from footing.sources import tables
from footing.sources.feeds import Feed
from footing.sources.keyed_table import KeyedTable
from footing.streaming.runner import (
    OneOffRun,
    RunSettings,
    for_each_batch,
    await_termination,
)

_STORED_PROFILE_SCHEMA = (
    "email string, customerName string, phone string, birthDay string, birthYear string, "
    "record_time timestamp, partition_no bigint, record_offset bigint"
)


def get_profile_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the profile table, keyed by email.

    Rows store their feed position, so an older save never overwrites a newer one.
    """
    return KeyedTable(
        spark,
        path,
        _STORED_PROFILE_SCHEMA,
        ["email"],
        precedence=schemas.FEED_ORDER_COLUMNS,
    )


def start_profile_upsert(
    spark: SparkSession,
    snapshot_df: DataFrame,
    changes: Feed,
    table_path: str,
    settings: RunSettings,
) -> StreamingQuery:
    """Load ``snapshot_df`` if the table is new, then upsert every batch of saves into it."""
    table = get_profile_table(spark, table_path)
    if table.is_new:
        table.merge(snapshot_to_saves(snapshot_df), "snapshot")

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        table.merge(
            get_latest_per_key(batch_df, ["email"], schemas.FEED_ORDER_COLUMNS), label
        )

    return for_each_batch(feed_to_saves(changes.stream(spark)), upsert_batch, settings)


def read_profiles(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the stored profiles with ``saved_at``, which is null for rows from the snapshot."""
    saved_at = col("record_time").alias("saved_at")
    profiles_df = get_profile_table(spark, table_path).read()
    return profiles_df.select(
        "email", "customerName", "phone", "birthDay", "birthYear", saved_at
    )


def profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's current profile from the change feed, falling back to the snapshot."""
    snapshot_df = tables.set_snapshot(spark, data_dir)
    changes = tables.change_feed(data_dir)
    run = OneOffRun.new(spark)
    await_termination(
        start_profile_upsert(spark, snapshot_df, changes, run.output, run.settings)
    )
    return read_profiles(spark, run.output)
