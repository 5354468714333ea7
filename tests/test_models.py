"""Check the models for exact features, low holdout error and absence of label leakage."""

from collections import defaultdict
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when

from footing.operators.scores import parse_complete_scores, settled_scores
from footing.operators.skew import MIN_SLICE_ROWS_CONF
from footing.plans.assessments.due_scores import (
    fit_score_formula,
    recompute_scores,
    risk_score_recompute,
)
from footing.plans.customers.smoothing import with_last_week_stats
from footing.plans.models.forecast import forecast_latest_scores, next_score_forecast
from footing.plans.models.segments import (
    customer_risk_segments,
    compute_customer_features,
)
from footing.plans.models.steps import (
    HOLDOUT_START,
    estimate_scores,
    score_from_steps_model,
)
from footing.session import session_settings
from footing.sources import tables
from tests.compare import assert_same_rows, query_decoded_feeds, collect_sorted_rows
from tests.records import utc_time, make_typed_df

TESTS_WITH_SCORES_SQL = """
    SELECT test_id, started_at >= TIMESTAMP '2024-06-01', arg_min(score, risk_time)
    FROM completed_tests t
    LEFT JOIN settled_scores s
        ON s.customer = t.customer
        AND risk_time BETWEEN stopped_at AND stopped_at + INTERVAL 60 SECOND
    GROUP BY ALL
"""


def load_long_histories(data_dir: str) -> dict[str, tuple[tuple, tuple]]:
    """Return the time-ordered risk times and scores of each customer with at least five scores."""
    histories = defaultdict(list)
    score_rows = query_decoded_feeds(
        data_dir, "SELECT customer, risk_time, score FROM settled_scores"
    )
    for customer, risk_time, score in sorted(score_rows):
        histories[customer].append((risk_time, score))
    return {
        customer: tuple(zip(*rows, strict=True))
        for customer, rows in histories.items()
        if len(rows) > 4
    }


def mean_absolute_error(pairs) -> float:
    return fmean(abs(actual - predicted) for actual, predicted in pairs)


def test_forecast_holds_out_latest_score_per_customer(spark, odd_data, small_slices):
    forecasts = collect_sorted_rows(next_score_forecast(spark, odd_data))
    expected = [
        (customer, times[-1], scores[-1], fmean(scores[:-1]))
        for customer, (times, scores) in load_long_histories(odd_data).items()
    ]
    assert_same_rows([row[:4] for row in forecasts], expected)
    assert np.isfinite([row[4] for row in forecasts]).all()


def test_forecast_beats_historical_mean_baseline(spark, recorded_data):
    forecasts = collect_sorted_rows(next_score_forecast(spark, recorded_data))
    assert len(forecasts) >= 400
    baseline_error = mean_absolute_error((row[2], row[3]) for row in forecasts)
    assert (
        mean_absolute_error((row[2], row[4]) for row in forecasts)
        <= 0.9 * baseline_error
    )


def test_holdout_labels_do_not_leak_into_forecast(spark, odd_data):
    scores_df = settled_scores(tables.score_records(spark, odd_data))
    forecast_df = forecast_latest_scores(scores_df)
    perturbed_df = scores_df.join(
        forecast_df, ["customer", "risk_time"], "left"
    ).selectExpr(
        "customer", "risk_time", "if(actual_score IS NULL, score, float(500)) AS score"
    )
    assert_same_rows(
        collect_sorted_rows(forecast_latest_scores(perturbed_df).drop("actual_score")),
        collect_sorted_rows(forecast_df.drop("actual_score")),
    )


def test_segment_features_are_exact(spark, odd_data, small_slices):
    expected = [
        (
            customer,
            median(scores),
            median(abs(score - median(scores)) for score in scores),
            median(scores[-3:]) - median(scores[:3]),
        )
        for customer, (_, scores) in load_long_histories(odd_data).items()
    ]
    assert_same_rows(
        collect_sorted_rows(customer_risk_segments(spark, odd_data).drop("segment")),
        expected,
    )


def test_segments_have_low_within_cluster_variance(spark, recorded_data):
    rows = collect_sorted_rows(customer_risk_segments(spark, recorded_data))
    features = np.array([row[1:4] for row in rows])
    segments = np.array([row[4] for row in rows])
    standardized = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [standardized[segments == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((standardized[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.9
    assert ((standardized - centroids[segments]) ** 2).sum() <= 0.55 * (
        standardized**2
    ).sum()


def test_step_model_returns_label_and_prediction_for_every_completed_test(
    spark, odd_data, small_slices
):
    predictions = collect_sorted_rows(score_from_steps_model(spark, odd_data))
    assert_same_rows(
        [row[:3] for row in predictions],
        query_decoded_feeds(odd_data, TESTS_WITH_SCORES_SQL),
    )
    assert np.isfinite([row[3] for row in predictions]).all()


def test_step_model_beats_median_baseline_on_holdout(spark, recorded_data):
    predictions = collect_sorted_rows(
        score_from_steps_model(spark, recorded_data).dropna()
    )
    train_median = median(
        actual for _, is_holdout, actual, _ in predictions if not is_holdout
    )
    holdout_pairs = [
        (actual, predicted)
        for _, is_holdout, actual, predicted in predictions
        if is_holdout
    ]
    assert len(holdout_pairs) >= 400
    assert mean_absolute_error(holdout_pairs) <= 0.6 * mean_absolute_error(
        (actual, train_median) for actual, _ in holdout_pairs
    )


def test_holdout_labels_do_not_leak_into_step_model(spark, odd_data):
    step_tests_df = tables.step_tests(spark, odd_data)
    scores_df = parse_complete_scores(tables.score_records(spark, odd_data))
    perturbed_df = scores_df.withColumn(
        "score", when(col("risk_time") < HOLDOUT_START, col("score")).otherwise(500)
    )
    assert_same_rows(
        collect_sorted_rows(
            estimate_scores(step_tests_df, perturbed_df).drop("actual_score")
        ),
        collect_sorted_rows(
            estimate_scores(step_tests_df, scores_df).drop("actual_score")
        ),
    )


def test_score_is_recomputed_for_every_eligible_test(spark, odd_data, small_slices):
    recomputed = collect_sorted_rows(risk_score_recompute(spark, odd_data))
    eligible_tests_sql = "SELECT test_id, customer, test_no, stopped_at FROM completed_tests WHERE test_no >= 4"
    assert_same_rows(
        [row[:4] for row in recomputed],
        query_decoded_feeds(odd_data, eligible_tests_sql),
    )
    assert np.isfinite([row[4] for row in recomputed]).all()


def test_recomputed_scores_are_close_to_published_scores(spark, recorded_data):
    published = {
        row[0]: row[2]
        for row in query_decoded_feeds(recorded_data, TESTS_WITH_SCORES_SQL)
    }
    recomputed = collect_sorted_rows(
        risk_score_recompute(spark, recorded_data).select("test_id", "score")
    )
    pairs = [
        (published[test_id], score)
        for test_id, score in recomputed
        if published[test_id] is not None
    ]
    assert mean_absolute_error(pairs) == pytest.approx(0, abs=2)


def test_fitted_formula_generalizes_to_holdout_customers(spark, recorded_data):
    step_tests_df = tables.step_tests(spark, recorded_data)
    is_holdout = crc32("customer") % 2 == 0
    scores_df = parse_complete_scores(tables.score_records(spark, recorded_data))
    formula = fit_score_formula(step_tests_df.filter(~is_holdout), scores_df)
    recomputed_df = recompute_scores(step_tests_df.filter(is_holdout), formula).select(
        "test_id", "score"
    )
    published = {
        row[0]: row[2]
        for row in query_decoded_feeds(recorded_data, TESTS_WITH_SCORES_SQL)
    }
    pairs = [
        (published[test_id], score)
        for test_id, score in collect_sorted_rows(recomputed_df)
    ]
    assert mean_absolute_error(pair for pair in pairs if pair[0] is not None) < 2.5


@pytest.mark.parametrize("extreme", [1e30, float("inf")])
def test_extreme_score_does_not_affect_later_rolling_windows(spark, extreme):
    rows = [
        ("a", utc_time(days=day), score)
        for day, score in [(0, extreme), (3, 2e6), (8, 1.0)]
    ]
    scores_df = make_typed_df(
        spark, rows, "customer string, risk_time timestamp, score float"
    )
    last_row = with_last_week_stats(scores_df).filter("score = 1").first()
    assert (last_row.scores_7d, last_row.mean_7d) == (2, 1_000_000.5)


def test_customer_features_do_not_depend_on_hot_key_threshold(spark, odd_data):
    scores_df = settled_scores(tables.score_records(spark, odd_data))
    with session_settings(spark, {MIN_SLICE_ROWS_CONF: "22"}):
        low_threshold_features = collect_sorted_rows(
            compute_customer_features(scores_df)
        )
    assert (
        collect_sorted_rows(compute_customer_features(scores_df))
        == low_threshold_features
    )
