"""Partition the change feed by sorted set, so that each consumer reads only the writes it needs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count,
    lit,
    sha2,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from footing import schemas
from footing.operators.envelopes import parse_store_writes
from footing.sources import tables
from footing.sources.feeds import Feed
from footing.sources.sinks import FolderSink
from footing.streaming.runner import OneOffRun, RunSettings, append, await_termination

ROUTED_RECORD_SCHEMA = (
    f"{schemas.RECORD_SCHEMA}, members int, route string, route_folder string"
)

# Set names come from the data, so any that a file system might reject get a hashed directory name.
_PORTABLE_NAME_PATTERN = r"\A[A-Za-z0-9:_.-]{1,64}\z"


def with_route(records: DataFrame) -> DataFrame:
    """Add each record's ``route``: ``set:<name>``, ``other`` or ``unreadable``."""
    writes = parse_store_writes(records).withColumn(
        "members", array_size("envelope.zSetEntries")
    )
    route = (
        when(col("set_name").isNull(), "unreadable")
        .when(col("members").isNull(), "other")
        .otherwise(concat(lit("set:"), "set_name"))
    )
    return writes.select(*records.columns, "members", route.alias("route"))


def start_routing_job(
    spark: SparkSession, changes: Feed, output_path: str, settings: RunSettings
) -> StreamingQuery:
    """Append each raw record to its route's partition directory, without a shuffle."""
    route = col("route")
    route_folder = when(route.rlike(_PORTABLE_NAME_PATTERN), route).otherwise(
        concat(lit("set-"), sha2(route, 256))
    )
    routed_df = with_route(changes.stream(spark)).withColumn(
        "route_folder", route_folder
    )
    return append(
        routed_df, FolderSink(output_path, partition_by=("route_folder",)), settings
    )


def compute_route_totals(spark: SparkSession, output_path: str) -> DataFrame:
    """Return the record count, member count and latest record time for each route."""
    return (
        FolderSink(output_path)
        .read(spark, ROUTED_RECORD_SCHEMA)
        .groupBy("route")
        .agg(
            count("*").alias("records"),
            coalesce(F.sum("members"), lit(0)).alias("members"),
            F.max("record_time").alias("last_time"),
        )
    )


def stream_set_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the whole change feed by sorted set and return the totals for each route."""
    changes = tables.change_feed(data_dir)
    run = OneOffRun.new(spark)
    await_termination(start_routing_job(spark, changes, run.output, run.settings))
    return compute_route_totals(spark, run.output)
