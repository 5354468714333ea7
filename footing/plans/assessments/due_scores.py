"""Find tests that are eligible for a score but have none, and estimate scores from step data."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    explode,
    expr,
    lit,
    percentile_approx,
    when,
)

from footing.functions.times import (
    to_micros,
    micros_between,
    time_bucket_index,
    seconds_between,
)
from footing.operators.regression import LinearModel, fit_huber_regression, is_finite
from footing.operators.scores import parse_complete_scores
from footing.operators.skew import skew_aware_join
from footing.operators.step_tests import (
    FIRST_SCORED_TEST,
    SCORING_DELAY,
    TEST_ORDER,
    filter_completed_uploads,
    step_count,
    with_step_stats,
)
from footing.operators.timeline import Timeline, running_sum
from footing.plans.models.steps import with_actual_score
from footing.sources import tables
from footing.sources.scratch import materialize

_FORMULA_TERMS = ("pace", "unsteadiness", "recent_pace", "recent_unsteadiness")


@dataclass(frozen=True)
class ScoreFormula:
    """Coefficients of a linear approximation of the application's unpublished scoring formula.

    ``pace`` is seconds per step and ``unsteadiness`` is the coefficient of variation of step times.
    The ``recent_`` coefficients apply to their means over the customer's last four tests. The
    defaults were fitted with :func:`fit_score_formula` on data from the first half of 2024.
    """

    intercept: float = -36.12
    pace: float = 42.14
    unsteadiness: float = 16.09
    recent_pace: float = 5.96
    recent_unsteadiness: float = 22.32


def find_unscored_tests(uploads: DataFrame, scores: DataFrame) -> DataFrame:
    """Return eligible tests with no score whose risk time is within the scoring delay after they stop.

    Time is bucketed by the scoring delay. A test's scoring window covers the end of one bucket and
    the start of the next, so the join only needs the first and last score in each bucket.
    """
    tests = (
        filter_completed_uploads(uploads)
        .select("customer", "stopped_at", *TEST_ORDER)
        .distinct()
    )
    eligible_tests = (
        _with_test_number(tests).rows().filter(col("test_no") >= FIRST_SCORED_TEST)
    )

    # A score can match tests that stopped in its own bucket or in the previous one.
    bucket = time_bucket_index("risk_time", SCORING_DELAY)
    bucket_offset = col("periods_earlier")
    bucket_bounds = (
        scores.withColumn("periods_earlier", explode(array(lit(0), lit(1))))
        .groupBy("customer", (bucket - bucket_offset).alias("period"))
        .agg(
            F.max(when(bucket_offset == 0, col("risk_time"))).alias("last_in_period"),
            F.min(when(bucket_offset == 1, col("risk_time"))).alias("first_in_next"),
        )
    )
    has_score = (col("last_in_period") >= col("stopped_at")) | (
        micros_between("stopped_at", "first_in_next") <= to_micros(SCORING_DELAY)
    )
    eligible_tests = eligible_tests.withColumn(
        "period", time_bucket_index("stopped_at", SCORING_DELAY)
    )
    return (
        skew_aware_join(eligible_tests, bucket_bounds, ["customer", "period"], "left")
        .filter(~coalesce(has_score, lit(False)))
        .select("test_id", "customer", "stopped_at", "test_no")
    )


def build_formula_features(uploads: DataFrame) -> DataFrame:
    """Return each eligible test with its ``test_no`` and the :class:`ScoreFormula` features."""
    fallback_pace = seconds_between("started_at", "stopped_at") / step_count()
    tests = with_step_stats(filter_completed_uploads(uploads)).select(
        "customer",
        "stopped_at",
        *TEST_ORDER,
        coalesce(col("mean_step_ms") / 1000, fallback_pace).alias("pace"),
        expr("coalesce(try_divide(stddev_step_ms, mean_step_ms), 0) AS unsteadiness"),
    )
    lookback = FIRST_SCORED_TEST - 1
    return (
        _with_test_number(tests.distinct(), reach=lookback)
        .look_back(
            recent_pace=lambda w: avg("pace").over(w.rowsBetween(-lookback, 0)),
            recent_unsteadiness=lambda w: avg("unsteadiness").over(
                w.rowsBetween(-lookback, 0)
            ),
        )
        .rows()
        .filter(col("test_no") >= FIRST_SCORED_TEST)
    )


def fit_score_formula(uploads: DataFrame, scores: DataFrame) -> ScoreFormula:
    """Fit the formula to the published ``scores`` of eligible tests using Huber regression."""
    training_data = with_actual_score(build_formula_features(uploads), scores).select(
        "actual_score", *_FORMULA_TERMS
    )
    training_data = materialize(training_data.filter(is_finite(col("actual_score"))))
    [median] = training_data.agg(percentile_approx("actual_score", 0.5)).first()
    if median is None:
        raise ValueError("no due test has a published score to learn from")
    model = fit_huber_regression(
        training_data, _FORMULA_TERMS, "actual_score", LinearModel(median, {}), passes=6
    )
    return ScoreFormula(model.intercept, **model.weights)


def recompute_scores(
    uploads: DataFrame, formula: ScoreFormula = ScoreFormula()
) -> DataFrame:
    """Estimate a ``score`` for each eligible test, using its stop time as the ``risk_time``."""
    model = LinearModel(
        formula.intercept, {term: getattr(formula, term) for term in _FORMULA_TERMS}
    )
    return build_formula_features(uploads).select(
        "test_id",
        "customer",
        "test_no",
        col("stopped_at").alias("risk_time"),
        model.prediction().cast("float").alias("score"),
    )


def missing_score_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List completed tests, from each customer's fourth onward, that have no score in the feed."""
    scores = parse_complete_scores(tables.score_records(spark, data_dir))
    return find_unscored_tests(tables.step_tests(spark, data_dir), scores)


def risk_score_recompute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate scores from raw step data for each customer's fourth and later completed tests."""
    return recompute_scores(tables.step_tests(spark, data_dir))


def _with_test_number(tests: DataFrame, reach: int = 0) -> Timeline:
    timeline = Timeline.of(tests, ["customer"], TEST_ORDER, reach)
    return timeline.accumulate(test_no=running_sum(lit(1)))
