"""Tests for the query plan properties that let the jobs scale to large and skewed data."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, spark_partition_id

from footing.catalog import QUERIES
from footing.operators.profiles import parse_profile_saves
from footing.operators.risk_join import (
    JoinLanes,
    salted_join,
    prepare_profile_side,
    join_scores_to_profiles,
    prepare_score_side,
    with_salt,
)
from footing.operators.scores import settled_scores
from footing.operators.skew import Lanes, skew_aware_join
from footing.plans.graph import publication
from footing.session import session_settings
from footing.sources import tables
from footing.sources.keyed_table import KeyedTable
from footing.streaming.customers.jumps import start_jump_alerts
from footing.streaming.customers.visits import start_visit_job
from footing.streaming.joins.risk import start_join_job
from footing.streaming.lanes import AdaptiveSalting
from footing.streaming.runner import RunSettings, await_termination
from tests.compare import collect_sorted_rows, get_scanned_files
from tests.records import (
    utc_time,
    make_feed_df,
    make_profile_save,
    make_record,
    make_score_event,
)

SKEWED_CUSTOMER = "desk@home.test"


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.mark.parametrize(
    ("name", "parses"), [("score_parse", 1), ("usable_profiles", 2), ("risk_wire", 1)]
)
def test_filters_and_joins_do_not_duplicate_json_parsing(
    spark, odd_data, plan_of, name, parses
):
    plan = plan_of(QUERIES[name](spark, odd_data))
    assert plan.count("from_json(") == parses
    assert "Python" not in plan


def test_salted_join_parses_each_payload_once(spark, odd_data, plan_of):
    scores_df = prepare_score_side(with_salt(tables.score_records(spark, odd_data)))
    profiles_df = prepare_profile_side(
        with_salt(tables.change_records(spark, odd_data))
    )
    joined_df = salted_join(
        scores_df,
        profiles_df,
        JoinLanes(Lanes({SKEWED_CUSTOMER: 3}), Lanes({SKEWED_CUSTOMER: 2})),
    )
    assert plan_of(joined_df).count("from_json(") == 3


def test_score_deduplication_parses_each_payload_once(spark, odd_data, plan_of):
    plan = plan_of(settled_scores(tables.score_records(spark, odd_data)))
    assert plan.count("from_json(") == 1
    assert "Python" not in plan


def test_offset_gaps_query_prunes_payload_column(spark, odd_data, plan_of):
    assert "record_value" not in plan_of(QUERIES["offset_gaps"](spark, odd_data))


def test_top_n_limit_is_applied_before_shuffle(spark, odd_data, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        QUERIES["top_risk_customers"](spark, odd_data)
    )


@pytest.mark.parametrize("carry_hash", [True, False])
def test_aqe_splits_hot_key_in_join_between_aggregations(spark, plan_of, carry_hash):
    df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "sha(string(id)) AS x"
    )
    large_data_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with session_settings(spark, large_data_conf):
        joined_df = skew_aware_join(
            df, df.groupBy("key").count(), ["key"], carry_hash=carry_hash
        )
        aggregated_df = joined_df.groupBy("key").agg(F.max(concat("x", "count")))
        aggregated_df.collect()
    assert "skew=true" in plan_of(aggregated_df)


def test_freshness_joins_partition_by_hash_without_shuffling_hash_column(
    spark, odd_data, plan_of, monkeypatch
):
    plans = []

    def capture_plan(df):
        plans.append(plan_of(df))
        return df

    monkeypatch.setattr(publication, "materialize", capture_plan)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        publication.graph_freshness(spark, odd_data)
    exchanges = re.findall(r"\) Exchange\nInput (.*)\nArguments: (.*)", plans[0])
    assert not any("hash" in columns for columns, _ in exchanges)
    assert sum("xxhash64" in partitioning for _, partitioning in exchanges) == 6


def test_streaming_join_spreads_duplicate_records_across_state_partitions(
    spark, small_slices, scores, changes, sink, tmp_path
):
    guest_records = [
        make_record(make_score_event(f"guest{i}@home.test", 1.0), i)
        for i in range(20_000)
    ]
    scores.deliver(
        guest_records
        + [make_record(make_score_event(SKEWED_CUSTOMER, 1.0), 20_000)] * 10_000
    )
    changes.send(make_profile_save(SKEWED_CUSTOMER))
    settings = RunSettings(str(tmp_path / "checkpoint"))
    await_termination(start_join_job(spark, scores.feed, changes.feed, sink, settings))

    state_df = spark.read.load(
        f"{settings.checkpoint}/query", "statestore", joinSide="right"
    )
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(state_df.groupBy("partition_id").count())
    ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 1.5 * sum(partition_sizes) / len(partition_sizes)
    assert sink.read(spark, "customer string").count() == 10_000


def test_key_with_few_rows_but_high_join_fanout_is_salted_on_both_sides(spark):
    guest_events = [make_score_event(f"guest{i}@home.test", 1.0) for i in range(3000)]
    scores_df = make_feed_df(
        spark, *guest_events, *[make_score_event(SKEWED_CUSTOMER, 1.0)] * 3000
    )
    salt_plan = JoinLanes.measure(
        scores_df,
        parse_profile_saves(
            make_feed_df(spark, *[make_profile_save(SKEWED_CUSTOMER)] * 3000)
        ),
    )
    assert (
        list(salt_plan.scores.busy)
        == list(salt_plan.profiles.busy)
        == [SKEWED_CUSTOMER]
    )
    assert 8 <= salt_plan.scores.busy[SKEWED_CUSTOMER] <= 32
    assert 8 <= salt_plan.profiles.busy[SKEWED_CUSTOMER] <= 32


def test_distinct_profiles_deduplicates_repeated_saves(
    spark, scores, changes, sink, settings
):
    salt_plan = JoinLanes(
        scores=Lanes({SKEWED_CUSTOMER: 3}), profiles=Lanes({SKEWED_CUSTOMER: 5})
    )
    AdaptiveSalting(spark, scores.feed, changes.feed, settings).pin(salt_plan)
    for score in (1.0, 2.0):
        changes.deliver(
            make_record(make_profile_save(SKEWED_CUSTOMER), offset)
            for offset in range(50)
        )
        scores.send(make_score_event(SKEWED_CUSTOMER, score))
        feeds = scores.feed, changes.feed
        await_termination(
            start_join_job(spark, *feeds, sink, settings, distinct_profiles=True)
        )
    assert collect_sorted_rows(sink.read(spark, "score float")) == [(1.0,), (2.0,)]


def test_each_pair_is_joined_once_when_both_sides_are_salted(spark):
    emails = [SKEWED_CUSTOMER, "guest@home.test"]
    scores_df = make_feed_df(
        spark, *(make_score_event(email, i) for email in emails for i in range(20))
    )
    profiles_df = make_feed_df(
        spark, *(make_profile_save(email, str(i)) for email in emails for i in range(9))
    )
    salt_plan = JoinLanes(
        scores=Lanes({SKEWED_CUSTOMER: 5}, others=2),
        profiles=Lanes({SKEWED_CUSTOMER: 3}),
    )
    scores_df, profiles_df = (
        df.withColumn("salt", col("record_offset")) for df in (scores_df, profiles_df)
    )
    pairs = collect_sorted_rows(
        salted_join(
            prepare_score_side(scores_df), prepare_profile_side(profiles_df), salt_plan
        )
    )
    assert len(set(pairs)) == len(pairs) == 2 * 20 * 9


@pytest.mark.parametrize(
    ("score_lanes", "save_lanes"), [(1, 1), (3, 1), (1, 3), (3, 3)]
)
def test_salting_does_not_change_outer_join_result(spark, score_lanes, save_lanes):
    emails = [SKEWED_CUSTOMER, "unsaved@home.test"]
    scores_df = prepare_score_side(
        with_salt(
            make_feed_df(spark, *(make_score_event(email, 1) for email in emails))
        )
    )
    profiles_df = prepare_profile_side(
        with_salt(make_feed_df(spark, make_profile_save(SKEWED_CUSTOMER)))
    )
    salt_plan = JoinLanes(
        *(Lanes(dict.fromkeys(emails, count)) for count in (score_lanes, save_lanes))
    )
    joined_df = salted_join(
        scores_df, profiles_df, salt_plan, keep_unmatched_scores=True
    )
    assert collect_sorted_rows(joined_df.select("customer", "birthYear")) == [
        (SKEWED_CUSTOMER, "1950"),
        (emails[1], None),
    ]


def test_batch_join_spreads_hot_key_output_across_partitions(spark):
    scores_df = make_feed_df(spark, *[make_score_event(SKEWED_CUSTOMER, 1.0)] * 5000)
    profiles_df = make_feed_df(spark, *[make_profile_save(SKEWED_CUSTOMER)] * 1000)
    large_data_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, large_data_conf):
        partition_counts = collect_sorted_rows(
            join_scores_to_profiles(scores_df, profiles_df)
            .groupBy(spark_partition_id())
            .count()
        )
    assert sum(size for _, size in partition_counts) == 5_000_000
    assert max(size for _, size in partition_counts) < 2 * 5_000_000 / 8


@pytest.mark.parametrize("start", [start_jump_alerts, start_visit_job])
def test_micro_batch_scans_only_nearby_week_partitions(
    spark, scores, output, settings, monkeypatch, start
):
    scores.deliver(
        make_record(
            make_score_event(SKEWED_CUSTOMER, day % 2 * 20, utc_time(days=day)), day
        )
        for day in range(200)
    )
    await_termination(start(spark, scores.feed, output, settings))

    scanned_files, original_read = [], KeyedTable.read

    def read_and_track_files(*args, **kwargs):
        df = original_read(*args, **kwargs)
        scanned_files.extend(get_scanned_files(df))
        return df

    monkeypatch.setattr(KeyedTable, "read", read_and_track_files)
    scores.send(
        make_score_event(SKEWED_CUSTOMER, 5.0, utc_time(days=100, minutes=10)),
        partition=1,
    )
    await_termination(start(spark, scores.feed, output, settings))
    assert 1 <= len(set(re.findall(r"period=\d+", " ".join(scanned_files)))) <= 3
