"""Customer engagement metrics: time to first score and weekly cohort retention."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff

from footing.functions.times import seconds_between, utc_monday
from footing.operators.profiles import parse_profile_saves
from footing.operators.scores import parse_customer_scores
from footing.sources import tables
from footing.sources.scratch import materialize


def compute_time_to_first_score(
    profile_saves: DataFrame, scores: DataFrame
) -> DataFrame:
    """Return each email's first profile save time, first score time and the seconds between them."""
    first_scores = (
        _get_score_activity(scores)
        .groupBy("email")
        .agg(F.min("record_time").alias("first_scored"))
    )
    first_events = _get_sign_up_times(profile_saves).join(first_scores, "email", "left")
    return first_events.withColumn(
        "wait_seconds", seconds_between("first_saved", "first_scored")
    )


def compute_weekly_retention(profile_saves: DataFrame, scores: DataFrame) -> DataFrame:
    """Return the share of each weekly sign-up cohort that was scored in each week since sign-up."""
    cohort_week = utc_monday("first_saved").alias("cohort_week")
    cohorts = materialize(
        _get_sign_up_times(profile_saves).select("email", cohort_week)
    )
    cohort_sizes = cohorts.groupBy("cohort_week").agg(count("*").alias("cohort_size"))
    active_weeks = _get_score_activity(scores).select(
        "email", utc_monday("record_time").alias("week")
    )
    week_no = (datediff("week", "cohort_week") / 7).cast("int").alias("week_no")
    return (
        active_weeks.distinct()
        .join(cohorts, "email")
        .filter("week >= cohort_week")
        .groupBy("cohort_week", week_no)
        .agg(count("*").alias("active"))
        .join(cohort_sizes, "cohort_week")
        .withColumn("share", col("active") / col("cohort_size"))
    )


def time_to_first_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time from each customer's first profile save to their first score, if any."""
    profile_saves = parse_profile_saves(tables.change_records(spark, data_dir))
    return compute_time_to_first_score(
        profile_saves, parse_customer_scores(tables.score_records(spark, data_dir))
    )


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each weekly sign-up cohort who are still assessed in later weeks."""
    profile_saves = parse_profile_saves(tables.change_records(spark, data_dir))
    return compute_weekly_retention(
        profile_saves, parse_customer_scores(tables.score_records(spark, data_dir))
    )


def _get_sign_up_times(profile_saves: DataFrame) -> DataFrame:
    return profile_saves.groupBy("email").agg(F.min("record_time").alias("first_saved"))


def _get_score_activity(scores: DataFrame) -> DataFrame:
    return scores.filter("score IS NOT NULL").selectExpr(
        "customer AS email", "record_time"
    )
