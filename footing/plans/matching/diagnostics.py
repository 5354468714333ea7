"""Fan-out, coverage and unmatched-key reports for the risk join, without generating its output rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    countDistinct,
    count_if,
    expr,
    inline,
    lit,
    struct,
    unix_micros,
    when,
)

from footing.functions.text import folded_email
from footing.functions.times import HOUR, to_micros
from footing.operators.as_of import as_of_join
from footing.operators.profiles import parse_profile_saves, parse_snapshot_profiles
from footing.operators.scores import parse_customer_scores
from footing.operators.skew import skew_aware_join
from footing.operators.timeline import running_max, running_sum
from footing.sources import tables
from footing.sources.scratch import materialize

CANDIDATE_BOUND_HOURS = (1, 24, 168, 720, 2160)


def compute_fanout_by_email(scores: DataFrame, profile_saves: DataFrame) -> DataFrame:
    """Count each email's input rows, joined rows (``pairs``) and extra fan-out rows (``surplus``)."""
    score_counts = scores.groupBy(col("customer").alias("email")).agg(
        count("*").alias("scores")
    )
    save_counts = profile_saves.groupBy("email").agg(
        count("*").alias("profiles"), countDistinct("birthYear").alias("birth_years")
    )
    return (
        score_counts.join(save_counts, "email", "full")
        .fillna(0)
        .withColumn("pairs", expr("scores * profiles"))
        .withColumn("surplus", expr("scores * greatest(profiles - 1, 0)"))
    )


def compute_coverage_by_bound(
    scores: DataFrame,
    profile_saves: DataFrame,
    bound_hours: Sequence[int] = CANDIDATE_BOUND_HOURS,
) -> DataFrame:
    """Count the pairs and scores each join time bound would keep, and the scores it would drop.

    For each bound, a profile save defines a time interval, and a score matches every interval that
    contains its record time. A sweep line counts these as a running sum of starts (+1) and ends (-1).
    """
    record_micros = unix_micros("record_time")

    def build_endpoint(hours: int, offset_micros: int, delta: int) -> Column:
        return struct(
            (record_micros + offset_micros).alias("at"),
            lit(hours).alias("bound"),
            lit(delta).alias("change"),
        )

    starts = [
        build_endpoint(hours, -to_micros(hours * HOUR), 1) for hours in bound_hours
    ]
    ends = [
        build_endpoint(hours, to_micros(hours * HOUR) + 1, -1) for hours in bound_hours
    ]
    endpoints = profile_saves.select(
        col("email").alias("customer"), inline(array(*starts, *ends))
    )
    match_counts = {
        f"within_{hours}": running_sum(expr(f"if(bound = {hours}, change, 0)"))
        for hours in bound_hours
    }
    scores_with_counts = as_of_join(
        scores.select("customer", record_micros.alias("at")),
        endpoints,
        ["customer"],
        "at",
        any_save=running_max(col("change")).overall(),
        **match_counts,
    )
    totals = [
        struct(
            lit(hours).alias("bound_hours"),
            coalesce(F.sum(name), lit(0)).alias("pairs_kept"),
            count_if(col(name) > 0).alias("scores_kept"),
            count_if(col(name) == 0).alias("scores_lost"),
        )
        for hours, name in zip(bound_hours, match_counts, strict=True)
    ]
    matched = scores_with_counts.filter("any_save IS NOT NULL")
    return matched.agg(array(*totals).alias("bounds")).select(inline("bounds"))


def diagnose_unmatched_customers(
    scores: DataFrame, profile_saves: DataFrame, snapshot: DataFrame
) -> DataFrame:
    """Return scored customers that match no saved profile email, with the likely ``cause``."""
    emails = materialize(profile_saves.selectExpr("email AS customer").distinct())
    normalised_email = folded_email(col("customer")).alias("folded")
    near_matches = emails.groupBy(normalised_email).agg(
        F.min("customer").alias("near_email")
    )
    snapshot_emails = parse_snapshot_profiles(snapshot).selectExpr(
        "email AS customer", "true AS in_snapshot"
    )
    unmatched = (
        scores.groupBy("customer")
        .agg(count("*").alias("scores"), F.max("record_time").alias("last_seen"))
        .join(emails, "customer", "left_anti")
        .join(snapshot_emails.distinct(), "customer", "left")
    )
    cause = (
        when(col("in_snapshot"), "in_snapshot")
        .when(col("near_email").isNotNull(), "spelling")
        .otherwise("unknown")
    )
    return skew_aware_join(
        unmatched.select("*", normalised_email), near_matches, ["folded"], "left"
    ).select("customer", "scores", "last_seen", "near_email", cause.alias("cause"))


def join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per email, the rows the unbounded join keeps in state and the extra points it emits."""
    return compute_fanout_by_email(*_load_join_inputs(spark, data_dir))


def join_bound_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report join coverage for time bounds of an hour, a day, a week, a month and a quarter."""
    return compute_coverage_by_bound(*_load_join_inputs(spark, data_dir))


def unmatched_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customers whose scores never reach the graph, with the likely cause."""
    return diagnose_unmatched_customers(
        *_load_join_inputs(spark, data_dir), tables.set_snapshot(spark, data_dir)
    )


def _load_join_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    scores = parse_customer_scores(tables.score_records(spark, data_dir))
    return scores, parse_profile_saves(tables.change_records(spark, data_dir))
