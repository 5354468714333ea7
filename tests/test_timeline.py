"""Test sliced window functions against a Python reference over each key's sorted rows."""

from itertools import groupby
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit

from footing.operators.as_of import as_of_join
from footing.operators.skew import MIN_SLICE_ROWS_CONF
from footing.operators.timeline import Timeline, running_max, running_sum
from footing.session import session_settings
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.records import make_typed_df

EVENT_SCHEMA = "key string, time int, value bigint"


def generate_skewed_events(count: int, seed: int = 0) -> list[tuple]:
    """Generate events with distinct times and some null values. About half share one hot key."""
    rng = Random(seed)
    return [
        (
            rng.choice(["busy", f"key{time % 7}"]),
            time,
            rng.choice([None, *range(-5, 6)]),
        )
        for time in rng.sample(range(10 * count), count)
    ]


def get_row_histories(rows: list[tuple]):
    """Yield each row, its key's values up to and including that row, and all of its key's values."""
    for _, key_rows in groupby(
        sorted(rows, key=lambda row: row[:2]), key=lambda row: row[0]
    ):
        key_rows = list(key_rows)
        values = [value for _, _, value in key_rows]
        for index, row in enumerate(key_rows):
            yield row, values[: index + 1], values


def aggregate_non_null(agg_func, values):
    non_null_values = [value for value in values if value is not None]
    return agg_func(non_null_values) if non_null_values else None


@pytest.fixture(params=[(40, 1, True), (3000, 1, True), (300, 10_000, False)], ids=str)
def rows_and_timeline(request, spark):
    count, min_slice_rows, is_sliced = request.param
    rows = generate_skewed_events(count)
    with session_settings(spark, {MIN_SLICE_ROWS_CONF: str(min_slice_rows)}):
        timeline = Timeline.of(
            make_typed_df(spark, rows, EVENT_SCHEMA), ["key"], ["time"], reach=3
        )
    assert timeline.is_sliced == is_sliced
    return rows, timeline


def test_running_and_overall_aggregates(rows_and_timeline):
    rows, timeline = rows_and_timeline
    sum_agg = running_sum(col("value"))
    max_agg = running_max(col("value"))
    actual_df = timeline.accumulate(
        so_far=sum_agg, highest=max_agg, total=sum_agg.overall()
    ).rows()
    expected = [
        (
            *row,
            aggregate_non_null(sum, history),
            aggregate_non_null(max, history),
            aggregate_non_null(sum, values),
        )
        for row, history, values in get_row_histories(rows)
    ]
    assert_same_rows(collect_sorted_rows(actual_df), expected)


def test_lag_crosses_slice_boundaries(rows_and_timeline):
    rows, timeline = rows_and_timeline
    actual_df = timeline.look_back(third_last=lag("value", 3).over).rows()
    expected = [
        (*row, ([None] * 3 + history)[-4])
        for row, history, _ in get_row_histories(rows)
    ]
    assert_same_rows(collect_sorted_rows(actual_df), expected)


def test_running_sum_over_lagged_column(rows_and_timeline):
    rows, timeline = rows_and_timeline
    actual = timeline.look_back(previous=lag("value").over).accumulate(
        earlier=running_sum(col("previous"))
    )
    expected = [
        (*row, aggregate_non_null(sum, history[:-1]))
        for row, history, _ in get_row_histories(rows)
    ]
    assert_same_rows(collect_sorted_rows(actual.rows().drop("previous")), expected)


@pytest.mark.parametrize(
    "time", ["id", "0"], ids=["distinct times", "copies of one row"]
)
def test_hot_key_is_split_into_small_window_partitions(spark, small_slices, time):
    df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", f"{time} AS time"
    )
    unbounded_frame = Window.unboundedPreceding, Window.unboundedFollowing
    partition_sizes = Timeline.of(df, ["key"], ["time"], reach=3).look_back(
        size=lambda window: F.count("*").over(window.rowsBetween(*unbounded_frame))
    )
    assert partition_sizes.rows().agg(F.max("size")).first()[0] < 60_000 / 16


def test_query_plan_stays_small_with_thousands_of_slices(spark, capsys):
    df = spark.range(8000).selectExpr("'busy' AS key", "id AS time")
    with session_settings(
        spark, {MIN_SLICE_ROWS_CONF: "1", "spark.sql.shuffle.partitions": "1000"}
    ):
        timeline = Timeline.of(df, ["key"], ["time"])
    numbered_df = timeline.accumulate(number=running_sum(lit(1))).rows()
    numbered_df.explain()
    assert len(capsys.readouterr().out) < 50_000
    assert numbered_df.filter("number = time + 1").count() == 8000


def test_as_of_join_includes_facts_at_or_before_lookup_time(spark, small_slices):
    facts = generate_skewed_events(300)
    lookup_rows = [
        (key, time)
        for key, time, _ in facts[:50] * 2 + generate_skewed_events(100, seed=1)
    ]
    actual_df = as_of_join(
        make_typed_df(spark, lookup_rows, "key string, time int"),
        make_typed_df(spark, facts, EVENT_SCHEMA),
        ["key"],
        "time",
        total=running_sum(col("value")),
    )
    expected = [
        (
            key,
            time,
            aggregate_non_null(sum, [v for k, t, v in facts if k == key and t <= time]),
        )
        for key, time in lookup_rows
    ]
    assert_same_rows(collect_sorted_rows(actual_df), expected)
