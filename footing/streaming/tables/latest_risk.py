"""Maintain one live graph point per customer: the latest score and the latest birth year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from footing import schemas
from footing.operators.profiles import parse_profile_saves
from footing.operators.scores import parse_complete_scores
from footing.sources import tables
from footing.sources.feeds import Feed
from footing.sources.keyed_table import KeyedTable
from footing.streaming.runner import (
    OneOffRun,
    RunSettings,
    for_each_batch,
    await_termination,
)

_LATEST_POINT_SCHEMA = (
    "customer string, score float, risk_time timestamp, birthYear string"
)


def get_latest_points(raw_scores_df: DataFrame, raw_changes_df: DataFrame) -> DataFrame:
    """Return the latest score and birth year for each customer who has both.

    Aggregates the union of both feeds instead of joining them. State is one row per customer,
    and partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    scores_df = parse_complete_scores(raw_scores_df).select(
        "customer",
        struct("risk_time", *schemas.FEED_ORDER_COLUMNS, "score").alias("scored"),
    )
    saves_df = parse_profile_saves(raw_changes_df).select(
        col("email").alias("customer"),
        struct(*schemas.FEED_ORDER_COLUMNS, "birthYear").alias("saved"),
    )
    return (
        scores_df.unionByName(saves_df, allowMissingColumns=True)
        .groupBy("customer")
        .agg(F.max("scored").alias("scored"), F.max("saved").alias("saved"))
        .filter("scored IS NOT NULL AND saved IS NOT NULL")
        .select("customer", "scored.score", "scored.risk_time", "saved.birthYear")
    )


def start_latest_risk_upsert(
    spark: SparkSession,
    scores: Feed,
    changes: Feed,
    table_path: str,
    settings: RunSettings,
) -> StreamingQuery:
    """Upsert the latest point for each customer updated in a batch."""
    table = KeyedTable(spark, table_path, _LATEST_POINT_SCHEMA, ["customer"])
    points_df = get_latest_points(scores.stream(spark), changes.stream(spark))
    return for_each_batch(points_df, table.merge, settings, mode="update")


def stream_latest_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest score with their latest birth year."""
    scores = tables.score_feed(data_dir)
    changes = tables.change_feed(data_dir)
    run = OneOffRun.new(spark)
    await_termination(
        start_latest_risk_upsert(spark, scores, changes, run.output, run.settings)
    )
    return KeyedTable.open(spark, run.output).read()
