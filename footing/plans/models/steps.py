"""Model the application's scoring from step timings to estimate a score for any completed test."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    lit,
    percentile_approx,
    struct,
    unix_micros,
    when,
)

from footing import schemas
from footing.functions.times import to_micros
from footing.operators.as_of import as_of_join
from footing.operators.regression import LinearModel, fit_huber_regression, is_finite
from footing.operators.scores import parse_complete_scores
from footing.operators.skew import skew_aware_join
from footing.operators.step_tests import (
    SCORING_DELAY,
    filter_completed_uploads,
    with_step_stats,
)
from footing.operators.timeline import running_max
from footing.sources import tables
from footing.sources.scratch import materialize

HOLDOUT_START = datetime(2024, 6, 1, tzinfo=UTC)

# Pace is seconds per step. Unsteadiness is the coefficient of variation of the step durations.
FEATURES = {
    "pace": "pace",
    "unsteadiness": "unsteadiness",
    "pace_squared": "pace * pace",
    "unsteadiness_squared": "unsteadiness * unsteadiness",
    "unsteady_pace": "pace * unsteadiness",
}

# Clip at these limits: larger values indicate a timer left running rather than real gait.
_MAX_PACE = 5.0
_MAX_UNSTEADINESS = 1.0


def extract_gait_features(uploads: DataFrame) -> DataFrame:
    """Deduplicate the completed tests and compute :data:`FEATURES` from their step timings."""
    gait_stats = with_step_stats(filter_completed_uploads(uploads)).selectExpr(
        "test_id",
        "customer",
        "started_at",
        "stopped_at",
        "mean_step_ms IS NOT NULL AS is_timed",
        f"least(greatest(mean_step_ms / 1000, 0), {_MAX_PACE}) AS pace",
        "least(greatest(try_divide(stddev_step_ms, mean_step_ms), 0),"
        f" {_MAX_UNSTEADINESS}) AS unsteadiness",
    )
    return gait_stats.distinct().withColumns(
        {name: expr(expression) for name, expression in FEATURES.items()}
    )


def with_actual_score(tests: DataFrame, scores: DataFrame) -> DataFrame:
    """Add the latest version of the first score that follows each test within the scoring delay."""
    # Negate the timestamps so that the backward as-of join finds the first score after each test.
    negated_time = (-unix_micros("risk_time")).alias("before")
    score_history = scores.select(
        "customer",
        negated_time,
        struct(negated_time, *schemas.FEED_ORDER_COLUMNS, "score").alias("sent"),
    )
    test_stops = tests.withColumn("before", -unix_micros("stopped_at"))
    matched = as_of_join(
        test_stops, score_history, ["customer"], "before", next=running_max(col("sent"))
    )
    is_within_delay = col("before") - col("next.before") <= to_micros(SCORING_DELAY)
    actual_score = when(is_within_delay, col("next.score")).alias("actual_score")
    return matched.select(*tests.columns, actual_score)


def estimate_scores(
    uploads: DataFrame, scores: DataFrame, holdout_start: datetime = HOLDOUT_START
) -> DataFrame:
    """Train on scored tests that started before ``holdout_start``, and predict every test's score.

    Tests with no timed steps fall back to the training median. Predictions are null if there is
    no training data.
    """
    tested_customers = filter_completed_uploads(uploads).select("customer").distinct()
    candidate_scores = skew_aware_join(
        scores, tested_customers, ["customer"], "left_semi"
    )
    tests = with_actual_score(extract_gait_features(uploads), candidate_scores)
    is_holdout = (col("started_at") >= lit(holdout_start)).alias("held_out")
    tests = materialize(
        tests.select("test_id", is_holdout, "actual_score", "is_timed", *FEATURES)
    )

    training_set = tests.filter(~col("held_out") & is_finite(col("actual_score")))
    training_stats = training_set.agg(
        percentile_approx("actual_score", 0.5), count_if("is_timed")
    )
    median, timed_count = training_stats.first()
    prediction = lit(median).cast("double")
    if timed_count:
        initial_model = LinearModel(median, {})
        model = fit_huber_regression(
            training_set.filter("is_timed"),
            list(FEATURES),
            "actual_score",
            initial_model,
        )
        prediction = when(col("is_timed"), model.prediction()).otherwise(prediction)
    return tests.select(
        "test_id", "held_out", "actual_score", prediction.alias("predicted_score")
    )


def score_from_steps_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each completed test's predicted and actual score, holding out June 2024 onwards."""
    scores = parse_complete_scores(tables.score_records(spark, data_dir))
    return estimate_scores(tables.step_tests(spark, data_dir), scores)
