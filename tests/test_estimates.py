"""Check that sketches and samples stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import desc, expr, lit

from footing.operators.scores import parse_customer_scores
from footing.plans.graph.birth_years import PERCENTILE_BANDS, approx_score_quantiles
from footing.plans.graph.points import graph_point_sample, sample_points
from footing.plans.monitoring.accounts import (
    approx_active_customers,
    approx_heavy_customers,
    estimate_distinct_customers,
    find_heavy_hitters,
    write_daily_sketches,
)
from footing.sources import tables
from tests.compare import query_decoded_feeds, collect_sorted_rows
from tests.records import BASE_TIME


@pytest.fixture(params=["recorded_data", "odd_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def query_grouped_values(data_dir: str, sql: str) -> defaultdict:
    """Run a two-column query and group the second column's values by the first column."""
    groups = defaultdict(list)
    for key, value in query_decoded_feeds(data_dir, sql):
        groups[key].append(value)
    return groups


def group_customers_by_period(data_dir: str, unit: str) -> defaultdict:
    period = f"date_trunc('{unit}', record_time)::DATE"
    return query_grouped_values(
        data_dir,
        f"SELECT {period}, customer FROM score_events WHERE customer IS NOT NULL",
    )


def group_scores_by_birth_year(
    data_dir: str, scores_table: str
) -> dict[str, list[float]]:
    from_clause = f"{scores_table} JOIN latest_profiles ON customer = email"
    groups = query_grouped_values(
        data_dir, f"SELECT birthYear, score FROM {from_clause} WHERE score IS NOT NULL"
    )
    return {year: sorted(group) for year, group in groups.items()}


def test_active_customers_within_error_bound(spark, data):
    customers_by_day = group_customers_by_period(data, "day")
    estimates = collect_sorted_rows(approx_active_customers(spark, data))
    assert sorted(day for day, *_ in estimates) == sorted(customers_by_day)
    for day, score_count, daily_estimate, monthly_estimate in estimates:
        monthly_customers = {
            customer
            for days_ago in range(30)
            for customer in customers_by_day[day - timedelta(days_ago)]
        }
        assert score_count == len(customers_by_day[day])
        assert daily_estimate == pytest.approx(
            len(set(customers_by_day[day])), rel=0.05, abs=2
        )
        assert monthly_estimate == pytest.approx(
            len(monthly_customers), rel=0.05, abs=2
        )


def test_sketches_from_overlapping_runs_support_date_range_queries(
    spark, recorded_data, output
):
    scores_df = parse_customer_scores(tables.score_records(spark, recorded_data))
    write_daily_sketches(scores_df.filter("record_time < '2024-04-01'"), output)
    sketches_df = write_daily_sketches(
        scores_df.filter("record_time >= '2024-03-01'"), output
    )
    start_date = date(2024, 2, 20)
    end_date = date(2024, 4, 10)
    customers_by_day = group_customers_by_period(recorded_data, "day")
    expected_customers = {
        customer
        for day in customers_by_day
        if start_date <= day <= end_date
        for customer in customers_by_day[day]
    }
    assert sketches_df.count() == len(customers_by_day)
    assert estimate_distinct_customers(
        sketches_df, start_date, end_date
    ) == pytest.approx(len(expected_customers), rel=0.05)


def test_heavy_hitters_within_error_bound(spark, data):
    counts_by_week = {
        week: Counter(customers)
        for week, customers in group_customers_by_period(data, "week").items()
    }
    heavy_hitters = collect_sorted_rows(approx_heavy_customers(spark, data))
    assert {row[:2] for row in heavy_hitters} >= {
        (week, customer)
        for week, counts in counts_by_week.items()
        for customer, count in counts.items()
        if count >= 0.01 * counts.total()
    }
    for week, customer, weekly_total, estimate in heavy_hitters:
        assert weekly_total == counts_by_week[week].total()
        assert counts_by_week[week][customer] >= 0.005 * weekly_total
        assert abs(estimate - counts_by_week[week][customer]) <= 0.005 * weekly_total


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    customer_expr = "CASE WHEN id % 100 = 0 THEN 'heavy' WHEN id % 202 = 1 THEN 'light' ELSE hex(id) END"
    scores_df = spark.range(200_000).select(
        expr(customer_expr).alias("customer"), lit(BASE_TIME).alias("record_time")
    )
    [(_, heavy_hitter, _, estimate)] = collect_sorted_rows(
        find_heavy_hitters(scores_df)
    )
    assert (heavy_hitter, estimate) == ("heavy", pytest.approx(2000, abs=1000))


def test_score_quantiles_within_rank_error_bound(spark, data):
    scores_by_year = group_scores_by_birth_year(data, "score_events")
    estimates = collect_sorted_rows(approx_score_quantiles(spark, data))
    assert sorted(row[:2] for row in estimates) == sorted(
        (year, len(scores)) for year, scores in scores_by_year.items()
    )
    for year, score_count, *quantiles in estimates:
        assert quantiles == sorted(quantiles)
        for percentile, quantile in zip(PERCENTILE_BANDS, quantiles, strict=True):
            ranks = range(
                bisect_left(scores_by_year[year], quantile) + 1,
                bisect_right(scores_by_year[year], quantile) + 1,
            )
            assert (
                min(abs(rank - percentile / 100 * score_count) for rank in ranks)
                <= 0.01 * score_count + 1
            )


def test_point_sample_approximates_score_distribution_per_birth_year(spark, data):
    sample = collect_sorted_rows(graph_point_sample(spark, data))
    points = query_decoded_feeds(
        data,
        "SELECT customer, risk_time, score, birthYear"
        " FROM settled_scores JOIN latest_profiles ON customer = email",
    )
    assert len({row[:4] for row in sample} & set(points)) == len(sample)
    for year, scores in group_scores_by_birth_year(data, "settled_scores").items():
        sampled_scores = sorted(row[2] for row in sample if row[3] == year)
        assert len(sampled_scores) == min(200, len(scores))
        assert {row[4] for row in sample if row[3] == year} == {
            len(scores) / len(sampled_scores)
        }
        for threshold in scores:
            expected_cdf = bisect_right(scores, threshold) / len(scores)
            assert (
                abs(
                    bisect_right(sampled_scores, threshold) / len(sampled_scores)
                    - expected_cdf
                )
                <= 0.2
            )


def test_point_sample_is_independent_of_row_order(spark):
    points_df = spark.range(1000).selectExpr(
        "'a' AS customer",
        "timestamp(id) AS risk_time",
        "float(id) AS score",
        "'1950' AS birthYear",
    )
    reordered_df = points_df.orderBy(desc("score")).repartition(3)
    assert collect_sorted_rows(sample_points(points_df)) == collect_sorted_rows(
        sample_points(reordered_df)
    )
