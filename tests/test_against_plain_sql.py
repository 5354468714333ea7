"""Check that every query with an exact, deterministic result matches its reference SQL."""

import pytest

from footing.catalog import QUERIES
from footing.operators.profiles import parse_profile_saves
from footing.operators.risk_join import JoinLanes, estimate_traffic
from footing.operators.skew import MIN_SLICE_ROWS_CONF
from footing.plain_sql import get_plain_sql
from footing.session import session_settings, get_shuffle_partitions
from footing.sources import tables
from tests.compare import assert_same_result, run_reference_sql
from tests.together import run_together

QUERIES_WITH_REFERENCE_SQL = [
    name for name, query in QUERIES.items() if get_plain_sql(query)
]

# Mimic large inputs: hot keys are salted and automatic broadcast joins are disabled. The time zone
# has a DST transition within the tables' time range.
ADVERSARIAL_CONF = {
    MIN_SLICE_ROWS_CONF: "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/St_Johns",
}

# Streaming queries write several files per state partition per micro-batch, regardless of its size.
SMALL_SHUFFLE_CONF = {"spark.sql.shuffle.partitions": "2"}


def make_query_runner(data_dir):
    return lambda spark, name: QUERIES[name](spark, data_dir).toArrow()


@pytest.fixture(scope="module")
def recorded_answers(spark, request, recorded_data):
    with run_together(
        spark, request, make_query_runner(recorded_data), SMALL_SHUFFLE_CONF
    ) as futures:
        yield futures


@pytest.fixture(scope="module")
def odd_answers(spark, request, odd_data):
    with run_together(
        spark, request, make_query_runner(odd_data), ADVERSARIAL_CONF
    ) as futures:
        yield futures


@pytest.fixture(scope="module")
def empty_answers(spark, request, empty_data):
    with run_together(
        spark, request, make_query_runner(empty_data), SMALL_SHUFFLE_CONF
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_edge_case_rows(odd_answers, odd_data, name):
    expected = run_reference_sql(odd_data, name)
    assert expected.num_rows > 0
    assert_same_result(odd_answers[name].result(), expected)


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_recorded_traffic(recorded_answers, recorded_data, name):
    assert_same_result(
        recorded_answers[name].result(), run_reference_sql(recorded_data, name)
    )


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(empty_answers, empty_data, name):
    actual = empty_answers[name].result()
    if name in QUERIES_WITH_REFERENCE_SQL:
        assert_same_result(actual, run_reference_sql(empty_data, name))
    else:
        assert actual.num_rows == 0


def test_edge_case_data_triggers_salting_on_both_join_sides(spark, odd_data):
    record_dfs = tables.score_records(spark, odd_data), tables.change_records(
        spark, odd_data
    )
    with session_settings(spark, ADVERSARIAL_CONF):
        batch_salting = JoinLanes.measure(
            record_dfs[0], parse_profile_saves(record_dfs[1])
        )
        stream_salting = JoinLanes(
            *estimate_traffic(*record_dfs).lanes(split_right=True)
        )
    assert get_shuffle_partitions(spark) > 1
    assert all(
        salting.scores.busy and salting.profiles.busy
        for salting in (batch_salting, stream_salting)
    )
