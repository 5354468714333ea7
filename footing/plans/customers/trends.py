"""Summary statistics, trends, rising runs and outliers in each customer's deduplicated scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lag,
    lit,
    max_by,
    regr_slope,
    when,
)

from footing.functions.times import DAY, to_micros, micros_between
from footing.operators.quantiles import compute_median_and_mad
from footing.operators.scores import settled_scores
from footing.operators.skew import skew_aware_join
from footing.operators.timeline import Timeline, running_max
from footing.sources import tables
from footing.sources.scratch import materialize

MIN_RUN_LENGTH = 4
OUTLIER_MIN_SCORES = 10
OUTLIER_MAD_THRESHOLD = 5


def summarise_customers(deduped_scores: DataFrame) -> DataFrame:
    """Return each customer's latest, mean and maximum score, and the least-squares slope over time."""
    # Measure time from each customer's first score to preserve precision: as epoch values,
    # timestamps from one session would differ only in the last digits of a double.
    deduped_scores = materialize(deduped_scores)
    origins = deduped_scores.groupBy("customer").agg(F.min("risk_time").alias("origin"))
    scores_with_origin = skew_aware_join(deduped_scores, origins, ["customer"])
    slope = regr_slope("score", micros_between("origin", "risk_time")) * to_micros(DAY)
    is_flat = (count("*") > 1) & (F.min("score") == F.max("score"))
    return scores_with_origin.groupBy("customer").agg(
        count("*").alias("scores"),
        F.min("risk_time").alias("first_time"),
        F.max("risk_time").alias("last_time"),
        max_by("score", "risk_time").alias("last_score"),
        avg("score").alias("mean_score"),
        F.max("score").alias("max_score"),
        when(is_flat, 0.0).otherwise(slope).alias("slope_per_day"),
    )


def find_rising_runs(
    deduped_scores: DataFrame, min_length: int = MIN_RUN_LENGTH
) -> DataFrame:
    """Return each customer's maximal runs of at least ``min_length`` strictly increasing scores."""
    is_increase = coalesce(col("score") > col("previous_score"), lit(False))
    return (
        Timeline.of(deduped_scores, ["customer"], ["risk_time"], reach=1)
        .look_back(previous_score=lag("score").over)
        .accumulate(start_time=running_max(when(~is_increase, col("risk_time"))))
        .rows()
        .groupBy("customer", "start_time")
        .agg(
            F.max("risk_time").alias("end_time"),
            count("*").alias("scores"),
            F.min("score").alias("start_score"),
            F.max("score").alias("end_score"),
        )
        .filter(col("scores") >= min_length)
    )


def find_outlier_scores(
    deduped_scores: DataFrame,
    min_scores: int = OUTLIER_MIN_SCORES,
    mad_threshold: float = OUTLIER_MAD_THRESHOLD,
) -> DataFrame:
    """Return scores more than ``mad_threshold`` median absolute deviations from the customer's median."""
    deduped_scores = materialize(deduped_scores)
    baselines = compute_median_and_mad(
        deduped_scores, "customer", "score", min_scores
    ).filter("spread > 0")
    return (
        skew_aware_join(deduped_scores, baselines, ["customer"])
        .filter(F.abs(col("score") - col("median")) > mad_threshold * col("spread"))
        .selectExpr(
            "customer", "risk_time", "score", "median AS median_score", "spread"
        )
    )


def customer_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest score, mean score and trend."""
    return summarise_customers(settled_scores(tables.score_records(spark, data_dir)))


def rising_score_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of four or more consecutive tests in which a customer's score kept rising."""
    return find_rising_runs(settled_scores(tables.score_records(spark, data_dir)))


def score_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find per-customer score outliers, which may be data entry errors or real incidents."""
    return find_outlier_scores(settled_scores(tables.score_records(spark, data_dir)))
