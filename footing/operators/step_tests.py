"""Identify completed tests in timer uploads and compute their step statistics."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_size,
    coalesce,
    col,
    expr,
    lit,
)

FULL_TEST_STEPS = 30

# The application scores a customer's completed tests from this test number on, within this delay.
FIRST_SCORED_TEST = 4
SCORING_DELAY = timedelta(seconds=60)

TEST_ORDER = ("started_at", "test_id")


def step_count() -> Column:
    """Return the number of entries in ``step_ms``, including null (untimed) steps."""
    return coalesce(array_size("step_ms"), lit(0))


def is_completed() -> Column:
    return col("stopped_at").isNotNull() & (step_count() >= FULL_TEST_STEPS)


def filter_completed_uploads(uploads: DataFrame) -> DataFrame:
    """Keep the uploads of completed tests with a non-null customer.

    A test may be uploaded more than once. Callers deduplicate with ``distinct`` after reducing
    the step arrays to the metrics they need, which keeps the arrays out of the shuffle.
    """
    return uploads.filter(is_completed() & col("customer").isNotNull())


def with_step_stats(uploads: DataFrame) -> DataFrame:
    """Add the mean, sample standard deviation and maximum of the non-null step durations."""
    mean_sql = (
        "try_divide(aggregate(_timed, 0L, (total, step) -> total + step), size(_timed))"
    )
    sum_squares_sql = """aggregate(
        _timed, 0D, (total, step) -> total + (step - mean_step_ms) * (step - mean_step_ms))"""
    stddev_sql = f"CASE WHEN size(_timed) > 1 THEN sqrt({sum_squares_sql} / (size(_timed) - 1)) END"
    return (
        uploads.withColumn("_timed", array_compact("step_ms"))
        .withColumn("mean_step_ms", expr(mean_sql))
        .withColumns(
            {
                "stddev_step_ms": expr(stddev_sql),
                "longest_step_ms": array_max("step_ms"),
            }
        )
        .drop("_timed")
    )
