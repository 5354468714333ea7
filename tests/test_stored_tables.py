"""Test the tables that batch jobs write and how reruns affect them."""

from datetime import date
from pathlib import Path

import pytest

from footing.operators.risk_join import POINT_SCHEMA
from footing.plans.matching.backfill import backfill_points
from footing.plans.matching.resume import resume_risk_job
from footing.plans.monitoring.offsets import find_offset_gaps
from footing.plans.quality.quarantine import quarantine_changes, quarantine_scores
from footing.plans.upkeep.compaction import (
    ArchiveMismatchError,
    validate_archive,
    compact_archive,
)
from footing.plans.upkeep.daily_summary import apply_incremental_load, get_summary_table
from footing.plans.upkeep.history import write_profile_history
from footing.sources import tables
from footing.sources.sinks import FolderSink
from tests.compare import assert_same_result, collect_sorted_rows, run_reference_sql
from tests.records import (
    BASE_TIME,
    utc_time,
    make_feed_df,
    make_table_df,
    make_profile_save,
    make_record,
    make_score_event,
)

CUSTOMER_EMAIL = "ada@home.test"


def create_score_feed(spark, *days_and_scores):
    records = [
        make_record(
            make_score_event(CUSTOMER_EMAIL, score, utc_time(days=day)),
            offset,
            utc_time(days=day),
        )
        for offset, (day, score) in enumerate(days_and_scores)
    ]
    return make_table_df(spark, "score_feed", records)


def test_backfill_overwrites_only_covered_days(spark, output):
    changes_df = make_feed_df(spark, make_profile_save(CUSTOMER_EMAIL))
    backfill_points(create_score_feed(spark, (0, 1.0), (1, 2.0)), changes_df, output)
    stored_df = backfill_points(create_score_feed(spark, (1, 3.0)), changes_df, output)
    expected = [(date(2024, 3, 1), 1.0), (date(2024, 3, 2), 3.0)]
    assert collect_sorted_rows(stored_df.select("score_day", "score")) == expected


def test_incremental_load_applies_corrections_and_is_idempotent(spark, output):
    initial_df = create_score_feed(spark, (0, 90.0), (0.5, 2.0), (1, 4.0))
    correction_df = make_table_df(
        spark,
        "score_feed",
        [make_record(make_score_event(CUSTOMER_EMAIL, 9.0), 3, utc_time(days=40))],
    )
    for load_id, records_df in [
        ("first", initial_df),
        ("second", correction_df),
        ("first", initial_df),
    ]:
        apply_incremental_load(records_df, load_id, output)
    assert collect_sorted_rows(get_summary_table(spark, output).read()) == [
        (date(2024, 3, 1), 2, 1, 5.5, 2.0, 9.0),
        (date(2024, 3, 2), 1, 1, 4.0, 4.0, 4.0),
    ]


def test_incremental_load_without_complete_scores_is_noop(spark, output):
    apply_incremental_load(make_feed_df(spark, "not json"), "junk", output)
    assert get_summary_table(spark, output).read().isEmpty()


def test_profile_history_rerun_adds_no_versions(spark, odd_data, output):
    write_profile_history(tables.change_records(spark, odd_data), output)
    stored_df = write_profile_history(tables.change_records(spark, odd_data), output)
    assert_same_result(stored_df, run_reference_sql(odd_data, "profile_history"))


def test_compaction_deduplicates_records_without_modifying_them(
    spark, odd_data, output
):
    records_df = tables.read_all_records(spark, odd_data)
    compact_archive(records_df, output)
    manifest_df = compact_archive(records_df, output)
    archive_df = spark.read.parquet(output)
    assert collect_sorted_rows(
        archive_df.select(*records_df.columns)
    ) == collect_sorted_rows(records_df.distinct())
    assert (
        len(list(Path(output).glob("feed=*/record_day=*/*.parquet")))
        == manifest_df.count()
    )
    with pytest.raises(ArchiveMismatchError):
        validate_archive(archive_df.filter("record_value IS NOT NULL"), manifest_df)


def test_score_validation_preserves_record_count_and_rejected_bytes(
    spark, odd_data, sink, tmp_path
):
    records_df = tables.score_records(spark, odd_data)
    quarantine_sink = FolderSink(str(tmp_path / "bad"))
    quarantine_scores(records_df, sink, quarantine_sink, "all")
    rejected_df = spark.read.parquet(quarantine_sink.path).select(*records_df.columns)
    assert set(collect_sorted_rows(rejected_df)) < set(collect_sorted_rows(records_df))
    assert (
        rejected_df.count() + spark.read.parquet(sink.path).count()
        == records_df.count()
    )


def test_change_validation_accepts_exactly_the_usable_profiles(
    spark, odd_data, sink, tmp_path
):
    records_df = tables.change_records(spark, odd_data)
    quarantine_sink = FolderSink(str(tmp_path / "bad"))
    quarantine_changes(records_df, sink, quarantine_sink, "all")
    expected = run_reference_sql(odd_data, "usable_profiles")
    assert_same_result(
        spark.read.parquet(sink.path).select(*expected.column_names), expected
    )
    rejected_df = spark.read.parquet(quarantine_sink.path).select(*records_df.columns)
    assert set(collect_sorted_rows(rejected_df)) < set(collect_sorted_rows(records_df))


def test_recovery_resumes_from_last_saved_offsets(spark, sink, tmp_path):
    offsets_df = make_table_df(
        spark,
        "reader_offsets",
        [("risk_job", topic, 0, 1, BASE_TIME) for topic in "sc"],
    )
    changes_df = make_table_df(
        spark,
        "change_feed",
        [make_record(make_profile_save(CUSTOMER_EMAIL), 0, topic="c")],
    )

    def resume_and_collect_scores(score_count):
        records = [
            make_record(make_score_event(CUSTOMER_EMAIL, i), i, topic="s")
            for i in range(score_count)
        ]
        scores_df = make_table_df(spark, "score_feed", records)
        resume_risk_job(
            scores_df, changes_df, offsets_df, sink, str(tmp_path / "positions")
        )
        return [
            score
            for (score,) in collect_sorted_rows(
                sink.read(spark, POINT_SCHEMA).select("score")
            )
        ]

    assert resume_and_collect_scores(3) == [1.0, 2.0]
    assert resume_and_collect_scores(3) == [1.0, 2.0]
    assert resume_and_collect_scores(4) == [1.0, 2.0, 3.0]


@pytest.mark.parametrize("block_bits", [0, 3])
def test_finds_offset_gaps_across_block_boundaries(spark, odd_data, block_bits):
    gaps_df = find_offset_gaps(tables.read_all_records(spark, odd_data), block_bits)
    assert_same_result(gaps_df, run_reference_sql(odd_data, "offset_gaps"))


def test_backfill_clears_covered_day_without_matches(spark, output):
    changes_df = make_feed_df(spark, make_profile_save(CUSTOMER_EMAIL))
    backfill_points(create_score_feed(spark, (0, 1.0), (1, 2.0)), changes_df, output)
    stored_df = backfill_points(
        create_score_feed(spark, (1, 2.0)), make_feed_df(spark), output
    )
    assert collect_sorted_rows(stored_df.select("score_day", "score")) == [
        (date(2024, 3, 1), 1.0)
    ]


def test_reprocessing_corrected_load_clears_its_quarantined_rows(spark, sink, tmp_path):
    quarantine_sink = FolderSink(str(tmp_path / "bad"))
    quarantine_scores(make_feed_df(spark, "other junk"), sink, quarantine_sink, "other")
    for second_payload in ("not json", make_score_event(CUSTOMER_EMAIL, 2.0)):
        quarantine_scores(
            make_feed_df(spark, make_score_event(CUSTOMER_EMAIL, 1.0), second_payload),
            sink,
            quarantine_sink,
            "../a b",
        )
    assert collect_sorted_rows(sink.read(spark, "score float")) == [(1.0,), (2.0,)]
    assert collect_sorted_rows(quarantine_sink.read(spark, "record_value binary")) == [
        (b"other junk",)
    ]
