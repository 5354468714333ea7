"""Tests for the intermediate output of the streaming jobs, as well as their final output."""

import json
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from footing.functions.times import HOUR
from footing.operators.risk_join import MatchWindow
from footing.plans.matching.resume import resume_risk_job
from footing.sources import tables
from footing.sources.keyed_table import KeyedTable
from footing.sources.sinks import FolderSink, NoopSink
from footing.streaming.console import Console
from footing.streaming.customers.jumps import start_jump_alerts
from footing.streaming.customers.silences import start_inactivity_job
from footing.streaming.customers.visits import read_visits, start_visit_job
from footing.streaming.feeds.dedupe import start_dedupe_job
from footing.streaming.feeds.monitors import start_score_job
from footing.streaming.joins.bounded import (
    mark_end_of_input,
    start_bounded_join,
    start_outer_join,
)
from footing.streaming.joins.late_records import LatenessGate, start_filtered_join
from footing.streaming.joins.risk import start_recoverable_risk_job, start_risk_job
from footing.streaming.runner import await_termination
from footing.streaming.tables.latest_risk import start_latest_risk_upsert
from tests.compare import collect_sorted_rows
from tests.records import (
    utc_time,
    make_table_df,
    naive_time,
    make_profile_save,
    make_record,
    make_score_event,
)

ADA = "ada@home.test"
BEN = "ben@home.test"
EVA = "eva@home.test"
ONE_HOUR_WINDOW = MatchWindow(before=HOUR, after=HOUR)


def test_live_risk_job_publishes_and_prints_matches_in_either_arrival_order(
    spark, scores, changes, sink, settings, capsys
):
    live_settings = replace(settings, interval=timedelta(0))
    query = start_risk_job(spark, scores.feed, changes.feed, sink, live_settings)
    try:
        scores.send(make_score_event(ADA, 28.5))
        scores.send("not json")
        changes.send(make_profile_save(BEN, "1950-01-03"))
        query.processAllAvailable()
        changes.send(make_profile_save(ADA, "1941-06-02", phone="5550101"))
        scores.send(make_score_event(BEN, 7))
        query.processAllAvailable()
    finally:
        query.stop()
    expected = [
        (
            ADA,
            f'{{"customer":"{ADA}","score":"28.5","email":"{ADA}","birthYear":"1941"}}',
        ),
        (
            BEN,
            f'{{"customer":"{BEN}","score":"7.0","email":"{BEN}","birthYear":"1950"}}',
        ),
    ]
    assert collect_sorted_rows(sink.read(spark, "key string, value string")) == expected
    stdout = capsys.readouterr().out
    assert all(value in stdout for _, value in expected)


def test_bounded_join_evicts_expired_state(spark, scores, changes, sink, settings):
    def run_and_count_state_rows():
        feeds = scores.feed, changes.feed
        query = start_bounded_join(
            spark, *feeds, sink, settings, ONE_HOUR_WINDOW, lateness=HOUR
        )
        await_termination(query)
        return query.lastProgress.stateOperators[0].numRowsTotal

    for day in range(3):
        changes.send(make_profile_save(ADA), utc_time(days=day))
        scores.send(make_score_event(ADA, day), utc_time(days=day, hours=1))
        assert run_and_count_state_rows() == 2
    assert collect_sorted_rows(sink.read(spark, "score float")) == [
        (0.0,),
        (1.0,),
        (2.0,),
    ]


def test_outer_join_emits_unmatched_score_only_after_watermark_passes(
    spark, scores, changes, sink, settings
):
    def run_and_collect_output():
        feeds = scores.feed, changes.feed
        await_termination(
            start_outer_join(
                spark, *feeds, sink, settings, ONE_HOUR_WINDOW, lateness=HOUR
            )
        )
        return collect_sorted_rows(
            sink.read(spark, "customer string, birthYear string")
        )

    scores.send(make_score_event(ADA, 1.0), utc_time(hours=0))
    scores.send(make_score_event(BEN, 1.0), utc_time(hours=0))
    assert run_and_collect_output() == []
    changes.send(make_profile_save(ADA, "1941"), utc_time(hours=1))
    assert run_and_collect_output() == [(ADA, "1941")]
    scores.send(make_score_event(EVA, 1.0), utc_time(hours=5))
    changes.send(make_profile_save(BEN, "1950"), utc_time(hours=5))
    assert run_and_collect_output() == [(ADA, "1941"), (BEN, None)]
    mark_end_of_input(spark, settings)
    assert run_and_collect_output() == [(ADA, "1941"), (BEN, None), (EVA, None)]


@pytest.mark.parametrize("batch_ends", [[9], [2, 5, 9]])
def test_late_filter_drops_same_records_regardless_of_batch_boundaries(
    spark, scores, changes, sink, settings, tmp_path, batch_ends
):
    late_filter = LatenessGate(str(tmp_path / "gate"), lateness=HOUR)
    changes.send(make_profile_save(ADA), utc_time(hours=10))
    # The fifth record is a year in the future, and the last is the first from a lagging partition.
    for i, hour in enumerate([10, 10, 8, 9, 8760, 11, 11, 7, 6], start=1):
        scores.send(make_score_event(ADA, i), utc_time(hours=hour), partition=i // 9)
        if i in batch_ends:
            await_termination(
                *start_filtered_join(
                    spark, scores.feed, changes.feed, late_filter, sink, settings
                )
            )

    assert collect_sorted_rows(sink.read(spark, "score float")) == [
        (i,) for i in (1, 2, 4, 6, 7, 9)
    ]
    dropped_df = late_filter.verdicts(spark).filter("verdict = 'dropped'")
    late_hours_df = dropped_df.selectExpr("record_offset", "late_seconds / 3600")
    assert collect_sorted_rows(late_hours_df) == [(2, 2.0), (7, 4.0)]


@pytest.mark.parametrize(("most_rows", "is_broadcast"), [(2, True), (1, False)])
def test_late_filter_broadcasts_late_records_only_within_row_limit(
    spark, scores, changes, settings, tmp_path, monkeypatch, most_rows, is_broadcast
):
    late_filter = LatenessGate(
        str(tmp_path / "gate"), HOUR, most_broadcast_rows=most_rows
    )
    changes.send(make_profile_save(ADA), utc_time(hours=10))
    for hour in (10, 10, 8, 11, 7):
        scores.send(make_score_event(ADA, hour), utc_time(hours=hour))
    monkeypatch.setattr(F, "broadcast", Mock(wraps=broadcast))
    await_termination(late_filter.start(spark, scores.feed, changes.feed, settings))

    dropped_df = late_filter.verdicts(spark).filter("verdict = 'dropped'")
    assert collect_sorted_rows(dropped_df.select("record_offset")) == [(2,), (4,)]
    broadcast_columns = [call.args[0].columns for call in broadcast.call_args_list]
    assert (
        any("late_seconds" in columns for columns in broadcast_columns) == is_broadcast
    )


@pytest.mark.parametrize("start", [start_bounded_join, start_outer_join])
def test_records_with_extreme_timestamps_still_match(
    spark, scores, changes, sink, settings, start
):
    years = [1900, 1970, 9000, 2024]
    for year in years:
        changes.send(
            make_profile_save(ADA, str(year)), datetime(year, 1, 1, tzinfo=UTC)
        )
        scores.send(make_score_event(ADA, year), datetime(year, 1, 1, tzinfo=UTC))
    await_termination(start(spark, scores.feed, changes.feed, sink, settings))
    output_df = sink.read(spark, "score float, birthYear string")
    assert collect_sorted_rows(output_df) == [
        (year, str(year)) for year in sorted(years)
    ]


def test_job_with_noop_sink_prints_every_row(spark, scores, settings, capsys):
    scores.deliver(
        make_record(make_score_event(f"guest{i}@home.test", i), i) for i in range(1050)
    )
    await_termination(start_score_job(spark, scores.feed, NoopSink(), settings))
    stdout = capsys.readouterr().out
    assert all(f"|guest{i}@home.test" in stdout for i in range(1050))


def test_console_preview_reports_row_counts_and_truncates_cells(spark, capsys):
    Console(rows=2, width=8).show(spark.range(50).selectExpr("repeat('x', 30) AS wide"))
    stdout = capsys.readouterr().out
    assert stdout.count("|xxxxx...|") == 2
    assert "2 of 50 rows" in stdout


def test_each_pair_is_published_exactly_once_after_checkpoint_loss(
    spark, scores, changes, sink, settings, tmp_path
):
    offsets_path = str(tmp_path / "positions")
    recovery_sink = FolderSink(str(tmp_path / "recovered"))

    def send_records(offset):
        scores.deliver(
            [make_record(make_score_event(ADA, offset), offset, topic="scores")]
        )
        changes.deliver(
            [make_record(make_profile_save(ADA, str(offset)), offset, topic="changes")]
        )

    def run_with_checkpoint(checkpoint):
        run_settings = replace(settings, checkpoint=str(tmp_path / checkpoint))
        feeds = scores.feed, changes.feed
        await_termination(
            start_recoverable_risk_job(spark, *feeds, sink, run_settings, offsets_path)
        )

    send_records(0)
    run_with_checkpoint("lost")
    send_records(1)
    batch_dfs = scores.feed.batch(spark), changes.feed.batch(spark)
    resume_risk_job(
        *batch_dfs,
        make_table_df(spark, "reader_offsets", []),
        recovery_sink,
        offsets_path,
    )
    for offset in (2, 3):
        send_records(offset)
        run_with_checkpoint("new")

    published = [
        json.loads(value)
        for (value,) in collect_sorted_rows(sink.read(spark, "value string"))
    ]
    pairs = [(float(message["score"]), message["birthYear"]) for message in published]
    pairs += collect_sorted_rows(
        recovery_sink.read(spark, "score float, birthYear string")
    )
    assert sorted(pairs) == [
        (score, str(year)) for score in range(4) for year in range(4)
    ]


def test_late_filter_does_not_duplicate_accepted_records_after_crash(
    spark, scores, changes, sink, settings, tmp_path, monkeypatch
):
    late_filter = LatenessGate(str(tmp_path / "gate"))
    filter_settings = replace(settings, checkpoint=str(tmp_path / "gate-checkpoint"))
    accepted_feeds = [late_filter.admitted(spark, feed) for feed in tables.FEED_NAMES]
    changes.send(make_profile_save(ADA))
    scores.send(make_score_event(ADA, 1.0))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "merge", Mock(side_effect=OSError("disk gone")))
        await_termination(
            late_filter.start(spark, scores.feed, changes.feed, filter_settings)
        )
    await_termination(start_bounded_join(spark, *accepted_feeds, sink, settings))
    await_termination(
        late_filter.start(spark, scores.feed, changes.feed, filter_settings)
    )
    await_termination(start_bounded_join(spark, *accepted_feeds, sink, settings))
    assert collect_sorted_rows(sink.read(spark, "score float")) == [(1.0,)]


def test_profile_change_without_new_score_updates_latest_risk(
    spark, scores, changes, output, settings
):
    scores.send(make_score_event(ADA, 3.0))
    for year in ("1941", "1942"):
        changes.send(make_profile_save(ADA, year))
        await_termination(
            start_latest_risk_upsert(spark, scores.feed, changes.feed, output, settings)
        )
        assert collect_sorted_rows(KeyedTable.open(spark, output).read()) == [
            (ADA, 3.0, naive_time(), year)
        ]


def test_late_scores_and_corrections_retract_and_raise_alerts(
    spark, scores, output, settings
):
    def send_and_collect_alerts(score, day):
        scores.send(make_score_event(ADA, score, utc_time(days=day)))
        await_termination(start_jump_alerts(spark, scores.feed, output, settings))
        return collect_sorted_rows(
            KeyedTable.open(spark, output).read().select("previous_score", "score")
        )

    scores.send(make_score_event(ADA, 0.0, utc_time(days=0)))
    assert send_and_collect_alerts(10.0, day=90) == [(0.0, 10.0)]
    assert send_and_collect_alerts(5.0, day=40) == []
    assert send_and_collect_alerts(-5.0, day=0) == [(-5.0, 5.0)]


def test_record_from_any_customer_triggers_inactivity_detection(
    spark, scores, output, settings
):
    def send_and_collect_gaps(payload, day):
        scores.send(payload, utc_time(days=day))
        await_termination(start_inactivity_job(spark, scores.feed, output, settings))
        return collect_sorted_rows(KeyedTable.open(spark, output).read())

    scores.send(make_score_event(ADA, 1.0), utc_time(days=0))
    assert send_and_collect_gaps("not json", day=14) == []
    assert send_and_collect_gaps(make_score_event(BEN, 1.0), day=15) == [
        (ADA, naive_time(), None)
    ]
    assert send_and_collect_gaps(make_score_event(ADA, 1.0), day=20) == [
        (ADA, naive_time(), naive_time(days=20))
    ]
    assert send_and_collect_gaps(make_score_event(ADA, 1.0), day=10) == []


def test_late_score_merges_two_visits(spark, scores, output, settings):
    def send_and_collect_visits(*minutes):
        for minute in minutes:
            scores.send(make_score_event(ADA, minute, utc_time(minutes=minute)))
        await_termination(start_visit_job(spark, scores.feed, output, settings))
        return collect_sorted_rows(read_visits(spark, output))

    assert len(send_and_collect_visits(0, 60)) == 2
    assert send_and_collect_visits(30) == [
        (ADA, naive_time(), naive_time(minutes=60), 3, 30.0, 60.0)
    ]


def test_dedupe_treats_positive_and_negative_zero_as_duplicates(
    spark, scores, sink, settings
):
    for zero in (0.0, -0.0):
        scores.send(make_score_event(ADA, zero))
    await_termination(start_dedupe_job(spark, scores.feed, sink, settings))
    assert sink.read(spark, "score float").count() == 1
