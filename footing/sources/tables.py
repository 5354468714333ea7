"""Readers for a data directory's tables, each a Parquet file or directory ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from footing import schemas
from footing.sources.feeds import FileFeed

FEED_NAMES = ("score_feed", "change_feed")


def score_feed(data_dir: str) -> FileFeed:
    return FileFeed(f"{data_dir}/score_feed.parquet")


def change_feed(data_dir: str) -> FileFeed:
    return FileFeed(f"{data_dir}/change_feed.parquet")


def score_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the score feed: one record per risk score published by the application."""
    return score_feed(data_dir).batch(spark)


def change_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed: one record per write to the key-value store."""
    return change_feed(data_dir).batch(spark)


def read_all_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both feeds, with a ``feed`` column identifying the source of each record."""
    return union_feeds(score_records(spark, data_dir), change_records(spark, data_dir))


def union_feeds(scores: DataFrame, changes: DataFrame) -> DataFrame:
    """Union the two feeds, batch or streaming, adding each one's table name as ``feed``."""
    return scores.withColumn("feed", lit("score_feed")).unionByName(
        changes.withColumn("feed", lit("change_feed"))
    )


def read_graph_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the graph feed: one record per data point published to the graph topic."""
    return FileFeed(f"{data_dir}/graph_feed.parquet").batch(spark)


def score_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the arrival times of score feed records. The log may be incomplete."""
    return spark.read.schema(schemas.ARRIVALS_SCHEMA).parquet(
        f"{data_dir}/score_arrivals.parquet"
    )


def change_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the arrival times of change feed records. The log may be incomplete."""
    return spark.read.schema(schemas.ARRIVALS_SCHEMA).parquet(
        f"{data_dir}/change_arrivals.parquet"
    )


def set_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the snapshot of sorted set members taken before the change feed begins."""
    return spark.read.schema(schemas.SET_SNAPSHOT_SCHEMA).parquet(
        f"{data_dir}/set_snapshot.parquet"
    )


def step_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the timed step tests, one row per upload."""
    return spark.read.schema(schemas.STEP_TESTS_SCHEMA).parquet(
        f"{data_dir}/step_tests.parquet"
    )


def reader_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the consumer offsets saved by the streaming jobs."""
    return spark.read.schema(schemas.READER_OFFSETS_SCHEMA).parquet(
        f"{data_dir}/reader_offsets.parquet"
    )
