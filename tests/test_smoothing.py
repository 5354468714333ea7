"""Test that short and long histories get the same moving averages, and short ones are shuffled once."""

from datetime import datetime, timedelta
from statistics import fmean

import pytest

from footing.operators.timeline import Timeline
from footing.plans.customers.smoothing import WEEK, score_moving_average
from footing.session import session_settings
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.records import utc_time, make_record, make_score_event, write_data_dir

SKEWED_CUSTOMER = "desk@home.test"

# All customers and scores are synthetic.
BOUNDARY_SCORES = {
    utc_time(days=-30_000): 3.0,
    utc_time(days=0): 1.0,
    utc_time(microseconds=1): 2.0,
    utc_time(days=7): 4.0,
    utc_time(days=7, microseconds=1): 8.0,
    utc_time(days=20): 2.0**100,
    utc_time(days=23): 2e6,
    utc_time(days=28): 1.0,
    utc_time(days=40): float("inf"),
    utc_time(days=48): 5.0,
}
SCORE_HISTORIES = {
    "": {utc_time(): 1.5},
    "guest@home.test": BOUNDARY_SCORES,
    SKEWED_CUSTOMER: BOUNDARY_SCORES
    | {utc_time(days=60, hours=i): i % 13 / 2 for i in range(3000)},
}


def compute_expected_smoothed_scores(customer: str, history: dict[datetime, float]):
    times, scores = zip(*sorted(history.items()), strict=True)
    for i, (time, score) in enumerate(zip(times, scores, strict=True)):
        week_scores = [
            value
            for event_time, value in history.items()
            if timedelta(0) <= time - event_time < WEEK
        ]
        change = score - scores[i - 1] if i else None
        last_four_avg = fmean(scores[: i + 1][-4:])
        yield customer, time.replace(tzinfo=None), score, change, last_four_avg, len(
            week_scores
        ), fmean(week_scores)


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    # Deliberately malformed or incomplete payloads, plus one score that a later record corrects.
    ignored_payloads = [
        None,
        "{",
        make_score_event(None, 1.0),
        make_score_event(SKEWED_CUSTOMER, None),
        make_score_event("", 9.0),
    ]
    events = [
        make_score_event(customer, min(score, 1e39), time)
        for customer, history in SCORE_HISTORIES.items()
        for time, score in history.items()
    ]
    records = [
        make_record(payload, offset)
        for offset, payload in enumerate(ignored_payloads + events)
    ]
    return write_data_dir(
        tmp_path_factory.mktemp("smoothing"), {"score_feed": records * 2}
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_short_and_long_histories_match_python_reference(
    spark, small_slices, data, broadcast_limit
):
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        actual = collect_sorted_rows(score_moving_average(spark, data))
    assert_same_rows(
        actual,
        [
            row
            for item in SCORE_HISTORIES.items()
            for row in compute_expected_smoothed_scores(*item)
        ],
    )


def test_only_long_histories_use_timeline(spark, data, monkeypatch):
    customers, original_of = set(), Timeline.of

    def spy_timeline_of(*args, **kwargs):
        timeline = original_of(*args, **kwargs)
        customers.update(collect_sorted_rows(timeline.rows().select("customer")))
        return timeline

    monkeypatch.setattr(Timeline, "of", spy_timeline_of)
    score_moving_average(spark, data)
    assert customers == {(SKEWED_CUSTOMER,)}
