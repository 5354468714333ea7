"""A key that becomes hot after a job's first start is salted without changing the output."""

import os
import re
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from footing.functions.times import HOUR
from footing.operators.risk_join import JoinLanes
from footing.operators.skew import MIN_SLICE_ROWS_CONF, Lanes
from footing.session import session_settings
from footing.sources.keyed_table import KeyedTable
from footing.sources.positions import RISK_JOB_NAME, get_offset_table
from footing.sources.sinks import FolderSink
from footing.streaming.console import PREVIEW_PRINTER
from footing.streaming.joins.bounded import start_bounded_join, start_outer_join
from footing.streaming.joins.restart import simulate_restart
from footing.streaming.joins.risk import (
    start_join_job,
    start_recoverable_risk_job,
    start_risk_job,
)
from footing.streaming.joins.views import RISK_JOIN_SQL, start_sql_job
from footing.streaming.lanes import AdaptiveSalting, run_with_resalting
from footing.streaming.runner import RunSettings, await_termination
from footing.streaming.tables.windows import start_risk_windows
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.records import (
    FakeTopic,
    utc_time,
    delete_last_commit,
    make_table_df,
    make_profile_save,
    make_record,
    make_score_event,
)
from tests.together import run_together

HOT_KEY_EMAIL = "desk@home.test"


def start_after_a_recovery(spark, scores, changes, sink, settings):
    path = f"{settings.checkpoint}-positions"
    if (offset_table := get_offset_table(spark, path)).is_new:
        offset_table.merge(
            make_table_df(
                spark, "reader_offsets", [(RISK_JOB_NAME, "topic", 0, 0, utc_time())]
            ),
            "saved",
        )
    return start_recoverable_risk_job(spark, scores, changes, sink, settings, path)


JOIN_STARTERS = {
    "recovered": start_after_a_recovery,
    "publishing": start_risk_job,
    "distinct": lambda *args: start_join_job(*args, distinct_profiles=True),
    "bounded": lambda *args: start_bounded_join(*args, lateness=HOUR),
    "outer": lambda *args: start_outer_join(*args, lateness=HOUR),
    "sql": lambda *args: start_sql_job(*args, RISK_JOIN_SQL),
}


def make_skewed_scores(count: int) -> list[tuple]:
    """Return score records, a third of which belong to the hot key."""
    emails = (f"guest{i}@home.test" if i % 3 else HOT_KEY_EMAIL for i in range(count))
    return [
        make_record(make_score_event(email, 1.0), 0, utc_time(days=9), partition=1)
        for email in emails
    ]


@pytest.fixture(scope="module")
def outcomes(spark, request, tmp_path_factory):
    root = tmp_path_factory.mktemp("lanes")

    def simulate_crash_then_skew(session, name):
        (root / name).mkdir()
        scores = FakeTopic(root / name / "scores")
        changes = FakeTopic(root / name / "changes")
        sink = FolderSink(str(root / name / "output"))
        settings = RunSettings(
            str(root / name / "checkpoint"), state_partitions=4, console=PREVIEW_PRINTER
        )

        def run_job():
            await_termination(
                JOIN_STARTERS[name](session, scores.feed, changes.feed, sink, settings)
            )

        # The first profile save is far behind the watermark by the time new salt buckets need it.
        for day in (0, 8):
            changes.send(
                make_profile_save(HOT_KEY_EMAIL, f"194{day}"), utc_time(days=day)
            )
        scores.send(make_score_event(HOT_KEY_EMAIL, 0.0), utc_time(days=8))
        run_job()
        delete_last_commit(settings.checkpoint)
        scores.deliver(make_skewed_scores(9000))
        changes.send(make_profile_save(HOT_KEY_EMAIL, "1949"), utc_time(days=8))
        run_job()
        # A micro-batch with one empty feed has a different plan, which must accept the same state.
        scores.deliver(make_skewed_scores(1))
        run_job()
        changes.send(make_profile_save(HOT_KEY_EMAIL, "1950"), utc_time(days=8))
        run_job()
        state_df = session.read.load(
            settings.query_checkpoint, "statestore", joinSide="right"
        )
        partition_sizes = [
            size
            for _, size in collect_sorted_rows(state_df.groupBy("partition_id").count())
        ]
        return session.read.parquet(sink.path).count(), partition_sizes

    with run_together(
        spark, request, simulate_crash_then_skew, {MIN_SLICE_ROWS_CONF: "500"}
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", JOIN_STARTERS)
def test_resalting_balances_state_and_backfills_earlier_profile_saves(outcomes, name):
    pair_count, partition_sizes = outcomes[name].result()
    assert pair_count == 3002 * 4
    assert sum(partition_sizes) == 9002
    assert max(partition_sizes) < 1.5 * sum(partition_sizes) / len(partition_sizes)


def test_risk_windows_job_salts_hot_key_reads_profiles_once_and_evicts_scores(
    spark, small_slices, scores, changes, output, settings, capsys
):
    changes.send(make_profile_save(HOT_KEY_EMAIL))
    for count in (1, 3000):
        scores.deliver(make_skewed_scores(count))
        await_termination(
            start_risk_windows(spark, scores.feed, changes.feed, output, settings)
        )
    assert (
        AdaptiveSalting(spark, scores.feed, changes.feed, settings)
        .planned()
        .scores.busy[HOT_KEY_EMAIL]
        > 8
    )
    assert (
        collect_sorted_rows(KeyedTable.open(spark, output).read().select("scores"))
        == [(1001,)] * 4
    )

    scores.deliver(make_skewed_scores(1))
    query = start_risk_windows(spark, scores.feed, changes.feed, output, settings)
    await_termination(query)
    query.explain()
    assert query.lastProgress.numInputRows == 1
    assert re.search(
        r"left = null, right value predicate: \(score_read", capsys.readouterr().out
    )


def test_live_job_restarts_when_it_needs_more_salt_buckets(
    spark, small_slices, scores, changes, sink, settings
):
    live_settings = replace(settings, interval=timedelta(0))
    buckets_per_start = []
    salting = AdaptiveSalting(spark, scores.feed, changes.feed, live_settings)

    def start_queries():
        query = start_join_job(spark, scores.feed, changes.feed, sink, live_settings)
        buckets_per_start.append(salting.planned().scores.busy.get(HOT_KEY_EMAIL, 1))
        scores.deliver(make_skewed_scores(3000))
        query.processAllAvailable()
        if len(buckets_per_start) == 2:
            query.stop()
        return [query]

    changes.send(make_profile_save(HOT_KEY_EMAIL))
    run_with_resalting(start_queries, salting, review_interval=timedelta(0))
    assert buckets_per_start[0] == 1 < buckets_per_start[1]
    assert sink.read(spark, "score float").count() == 2000


def test_high_volume_input_is_checked_for_skew_only_once(
    spark, small_slices, scores, changes, settings
):
    scores.deliver(make_skewed_scores(3000))
    salting = AdaptiveSalting(spark, scores.feed, changes.feed, settings)
    salting.start(lambda *_: None)
    [file] = Path(scores.feed.path).iterdir()
    file.write_text("deliberately spoiled, so that reading it again would fail")
    os.utime(file, (0, 0))
    assert not salting.review()


def corrupt_files(topic: FakeTopic) -> None:
    for file in Path(topic.feed.path).iterdir():
        file.write_text("deliberately spoiled, so that reading it again would fail")


@pytest.mark.parametrize("slice_rows", ["5", "20000"], ids=["ample", "scant"])
def test_skew_check_without_new_files_runs_no_spark_job(
    spark, scores, changes, settings, slice_rows
):
    scores.deliver(make_skewed_scores(3000))
    salting = AdaptiveSalting(spark, scores.feed, changes.feed, settings)
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    with session_settings(spark, {MIN_SLICE_ROWS_CONF: slice_rows}):
        salting.start(lambda *_: None)
        job_count = scheduler.numTotalJobs()
        assert not salting.review()
    assert scheduler.numTotalJobs() == job_count


def test_low_volume_counts_accumulate_without_rereading_files(
    spark, changes, settings, tmp_path
):
    scores = FakeTopic(tmp_path / "100% of the scores")
    salting = AdaptiveSalting(spark, scores.feed, changes.feed, settings)
    hot_keys_per_start = []
    for _ in range(4):
        scores.deliver([make_record(make_score_event(HOT_KEY_EMAIL, 1.0), 0)] * 6000)
        salting.start(lambda *_: None)
        hot_keys_per_start.append(list(salting.planned().scores.busy))
        corrupt_files(scores)
    assert hot_keys_per_start == [[], [], [], [HOT_KEY_EMAIL]]


def test_skew_check_combines_earlier_profile_saves_with_new_scores(
    spark, scores, changes, settings
):
    salting = AdaptiveSalting(spark, scores.feed, changes.feed, settings)
    changes.deliver([make_record(make_profile_save(HOT_KEY_EMAIL), 0)] * 1000)
    salting.start(lambda *_: None)
    corrupt_files(changes)
    scores.deliver(make_skewed_scores(3000))
    assert salting.review()
    assert list(salting.planned().scores.busy) == [HOT_KEY_EMAIL]


def test_restart_keeps_duplicates_and_null_scores_but_drops_null_join_keys(
    spark, scores, changes
):
    # Synthetic records, some deliberately malformed, sent both before and after the restart.
    score_events = [
        make_score_event(HOT_KEY_EMAIL, None),
        make_score_event(None, 1.0),
        None,
        "{",
    ]
    profile_saves = [
        make_profile_save(HOT_KEY_EMAIL),
        make_profile_save(None),
        None,
        "",
    ]
    for day in (0, 2):
        scores.deliver(
            make_record(payload, 0, utc_time(days=day)) for payload in score_events * 2
        )
        changes.deliver(
            make_record(payload, 0, utc_time(days=day)) for payload in profile_saves
        )
    matches_df = simulate_restart(spark, scores.feed, changes.feed, utc_time(days=1))
    assert_same_rows(
        collect_sorted_rows(matches_df),
        [
            (HOT_KEY_EMAIL, None, HOT_KEY_EMAIL, "1950", run_no)
            for run_no in [1] * 2 + [2] * 6
        ],
    )


def test_initial_salt_plan_cannot_change_for_existing_checkpoint(
    spark, scores, changes, settings
):
    salt_plan = JoinLanes(scores=Lanes({HOT_KEY_EMAIL: 4}))
    salting = AdaptiveSalting(spark, scores.feed, changes.feed, settings)
    salting.pin(salt_plan)
    assert salting.planned() == salt_plan
    with pytest.raises(ValueError, match="new checkpoint"):
        salting.pin(JoinLanes())
