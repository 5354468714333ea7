from datetime import timedelta
from itertools import pairwise
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from footing import schemas
from footing.operators.components import connected_components
from footing.operators.latest import get_latest_per_key
from footing.operators.quantiles import compute_median_and_mad
from footing.operators.regression import LinearModel, fit_huber_regression
from footing.operators.skew import skew_aware_join
from footing.operators.spans import merge_spans
from footing.plans.graph.publication import with_arrival_time
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.records import utc_time, naive_time, make_typed_df


def test_latest_per_key_keeps_entire_row_and_orders_nulls_first(spark):
    rows = [
        ("a", None, "undated"),
        ("a", 1, "old"),
        ("a", 2, None),
        ("b", None, "only"),
    ]
    df = make_typed_df(spark, rows, "key string, time int, value string")
    assert collect_sorted_rows(get_latest_per_key(df, ["key"], ["time"])) == [
        rows[2],
        rows[3],
    ]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_aware_join_returns_same_rows_without_hash_column(spark, how):
    keys = [("a", 1), ("a", 1), ("a", None), (None, 1), (None, None), ("", 0)]
    left_df = make_typed_df(spark, [*keys, ("b", 1)], "name string, no int")
    lookup_df = make_typed_df(
        spark, [*keys, ("c", 1)], "name string, no int"
    ).selectExpr("*", "7 AS x")
    for right_df in (lookup_df, lookup_df.limit(0)):
        expected_df = skew_aware_join(left_df, right_df, ["name", "no"], how)
        actual_df = skew_aware_join(
            left_df, right_df, ["name", "no"], how, carry_hash=False
        )
        assert actual_df.schema == expected_df.schema
        assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_arrival_time_is_earliest_logged_time_or_falls_back_to_record_time(spark):
    arrival_log = [
        (0, 1, utc_time(hours=5)),
        (0, 1, utc_time(hours=4)),
        (0, 1, None),
        (0, 2, None),
        (0, None, utc_time()),
    ]
    # Each case is (offset, record timestamp hour, expected arrival hour).
    cases = [(1, 1, 4), (1, 1, 4), (1, 9, 4), (2, 2, 2), (3, 3, 3), (None, 6, 6)]
    records = [
        (0, offset, utc_time(hours=record_hour)) for offset, record_hour, _ in cases
    ]
    schema = "partition_no bigint, record_offset bigint, record_time timestamp"
    records_df = make_typed_df(spark, records, schema)
    actual_df = with_arrival_time(
        records_df, make_typed_df(spark, arrival_log * 2, schemas.ARRIVALS_SCHEMA)
    )
    expected = [
        (0, offset, naive_time(hours=record_hour), naive_time(hours=arrival_hour))
        for offset, record_hour, arrival_hour in cases
    ]
    assert_same_rows(collect_sorted_rows(actual_df), expected)


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain_nodes = Random(0).sample(range(200), 200)
    star_edges = [(1500, leaf) for leaf in range(1000, 1300)]
    edges_df = make_typed_df(
        spark, [*pairwise(chain_nodes), *star_edges, (7000, 7000)], "a int, b int"
    )
    expected = [(node, 0) for node in range(1, 200)]
    expected += [(node, 1000) for node in [*range(1001, 1300), 1500]]
    assert_same_rows(
        collect_sorted_rows(connected_components(edges_df, "a", "b")), expected
    )


def test_medians_are_exact_for_even_odd_and_skewed_groups(spark, small_slices):
    rng = Random(0)
    sizes = {"even": 4, "odd": 5, "busy": 600, "too small": 3}
    groups = {
        key: [rng.randrange(200) / 4 for _ in range(size)]
        for key, size in sizes.items()
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    actual_df = compute_median_and_mad(
        make_typed_df(spark, rows, "key string, x float"), "key", "x", 4
    )
    expected = [
        (key, median(values), median(abs(value - median(values)) for value in values))
        for key, values in groups.items()
        if key != "too small"
    ]
    assert_same_rows(collect_sorted_rows(actual_df), expected)


def test_merge_spans_gap_threshold_is_inclusive(spark):
    minutes = [(0, 200), (40, 40), (100, 100), (230, 230), (261, 261)]
    spans = [
        ("a", utc_time(minutes=start), utc_time(minutes=end), 1)
        for start, end in minutes
    ]
    df = make_typed_df(
        spark, spans, "key string, start timestamp, end timestamp, parts int"
    )
    assert collect_sorted_rows(
        merge_spans(df, "key", timedelta(minutes=30), parts=F.sum)
    ) == [
        ("a", naive_time(minutes=0), naive_time(minutes=230), 4),
        ("a", naive_time(minutes=261), naive_time(minutes=261), 1),
    ]


def test_huber_regression_is_robust_to_outliers(spark):
    train_df = spark.range(1000).selectExpr(
        "id / 100 AS x", "(3 + 2 * id / 100) * if(id % 50 = 0, 10, 1) AS y"
    )
    model = fit_huber_regression(train_df, ["x"], "y", LinearModel(0.0, {}))
    assert (model.intercept, model.weights["x"]) == pytest.approx((3, 2), abs=0.1)
