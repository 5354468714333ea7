"""Join each score to exactly one birth year, regardless of how often the profile was saved."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from footing import schemas
from footing.operators.as_of import as_of_join
from footing.operators.latest import get_latest_per_key
from footing.operators.profiles import feed_to_saves, snapshot_to_saves
from footing.operators.scores import parse_customer_scores
from footing.operators.skew import skew_aware_join
from footing.operators.timeline import running_max
from footing.sources import tables

_SCORE_COLUMNS = (*schemas.POSITION_COLUMNS, "customer", "score")


def with_current_birth_year(scores: DataFrame, saves: DataFrame) -> DataFrame:
    """Add the ``birthYear`` and ``profile_source`` of the customer's latest profile save."""
    birth_years = saves.select("email", "birthYear", *schemas.FEED_ORDER_COLUMNS)
    current_profiles = get_latest_per_key(
        birth_years, ["email"], schemas.FEED_ORDER_COLUMNS
    ).selectExpr(
        "email AS customer",
        "birthYear",
        "if(record_time IS NULL, 'snapshot', 'feed') AS source",
    )
    return skew_aware_join(scores, current_profiles, ["customer"], "left").selectExpr(
        *_SCORE_COLUMNS, "birthYear", "coalesce(source, 'none') AS profile_source"
    )


def with_point_in_time_birth_year(scores: DataFrame, saves: DataFrame) -> DataFrame:
    """Add the ``birthYear`` as of each score's record time, and whether it is now ``stale``."""
    profile_history = saves.select(
        col("email").alias("customer"),
        "record_time",
        struct(*schemas.FEED_ORDER_COLUMNS, "birthYear").alias("save"),
    )
    latest_save = running_max(col("save"))
    joined = as_of_join(
        scores,
        profile_history,
        ["customer"],
        "record_time",
        known=latest_save,
        last=latest_save.overall(),
    )
    return joined.selectExpr(
        *_SCORE_COLUMNS,
        "known.birthYear",
        "known.record_time AS profile_time",
        "coalesce(known.birthYear <> last.birthYear, false) AS stale",
    )


def risk_join_current_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each score to the current birth year from the feed, falling back to the snapshot."""
    saves = feed_to_saves(tables.change_records(spark, data_dir)).unionByName(
        snapshot_to_saves(tables.set_snapshot(spark, data_dir))
    )
    return with_current_birth_year(
        parse_customer_scores(tables.score_records(spark, data_dir)), saves
    )


def risk_join_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each score to the birth year as of its record time, flagging later changes."""
    return with_point_in_time_birth_year(
        parse_customer_scores(tables.score_records(spark, data_dir)),
        feed_to_saves(tables.change_records(spark, data_dir)),
    )
