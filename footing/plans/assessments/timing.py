"""Step test timing reports: per-test summaries and per-assessor timing bias."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from footing.functions.times import seconds_between
from footing.operators.skew import skew_aware_join
from footing.operators.step_tests import (
    filter_completed_uploads,
    is_completed,
    step_count,
    with_step_stats,
)
from footing.sources import tables
from footing.sources.scratch import materialize_with_metrics, materialize_as_table

BIAS_ITERATIONS = 10

# Iterations in one plan reuse the customer-assessor shuffles, but each one adds planning time.
_ITERATIONS_PER_PLAN = 2


def summarise_tests(uploads: DataFrame) -> DataFrame:
    """Return one row per test with its completion status, duration and step time statistics."""
    return (
        with_step_stats(uploads)
        .select(
            "test_id",
            "customer",
            step_count().alias("steps"),
            is_completed().alias("completed"),
            seconds_between("started_at", "stopped_at").alias("duration_seconds"),
            "mean_step_ms",
            "stddev_step_ms",
            "longest_step_ms",
        )
        .distinct()
    )


def estimate_assessor_bias(
    uploads: DataFrame, iterations: int = BIAS_ITERATIONS
) -> DataFrame:
    """Return each assessor's mean test duration, both raw and adjusted for customer mix.

    Duration is modelled as a customer effect plus an assessor effect, estimated alternately
    (backfitting). Both are means, so the iterations only need one row per customer and assessor.
    """
    duration_seconds = seconds_between("started_at", "stopped_at").alias("seconds")
    tests = filter_completed_uploads(uploads).filter("assessor_id IS NOT NULL")
    pair_totals, metrics = materialize_with_metrics(
        tests.select("test_id", "customer", "assessor_id", duration_seconds)
        .distinct()
        .groupBy("customer", "assessor_id")
        .agg(count("*").alias("tests"), F.sum("seconds").alias("seconds")),
        mean=F.sum("seconds") / F.sum("tests"),
    )

    def estimate_effects(
        group_key: str, other_effects: DataFrame, join_key: str
    ) -> DataFrame:
        mean_residual = expr("sum(seconds - tests * part) / sum(tests) AS part")
        return (
            skew_aware_join(pair_totals, other_effects, [join_key])
            .groupBy(group_key)
            .agg(mean_residual)
        )

    raw_stats = pair_totals.groupBy("assessor_id").agg(
        F.sum("tests").alias("tests"),
        (F.sum("seconds") / F.sum("tests")).alias("mean_seconds"),
    )
    assessor_effects = raw_stats.select("assessor_id", lit(0.0).alias("part"))
    for iteration in range(1, iterations + 1):
        customer_effects = estimate_effects("customer", assessor_effects, "assessor_id")
        assessor_effects = estimate_effects("assessor_id", customer_effects, "customer")
        if iteration % _ITERATIONS_PER_PLAN == 0 and iteration < iterations:
            assessor_effects = materialize_as_table(assessor_effects)
    adjusted_mean = (col("part") + lit(metrics["mean"])).alias("adjusted_seconds")
    return raw_stats.join(assessor_effects, "assessor_id").select(
        *raw_stats.columns, adjusted_mean
    )


def step_test_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated step tests with their completion status and step time statistics."""
    return summarise_tests(tables.step_tests(spark, data_dir))


def assessor_timing_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each assessor's mean test duration, adjusted for customer mix."""
    return estimate_assessor_bias(tables.step_tests(spark, data_dir))
