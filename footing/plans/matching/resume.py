"""Recover the risk job from its saved offsets after its checkpoint is lost."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count_if, expr, greatest, lit, xxhash64

from footing.operators.risk_join import (
    POINT_SCHEMA,
    POINT_COLUMNS,
    JoinLanes,
    salted_join,
    prepare_profile_side,
    prepare_score_side,
    with_salt,
)
from footing.operators.skew import skew_aware_join
from footing.sources import tables
from footing.sources.positions import (
    TOPIC_PARTITION_COLUMNS,
    RISK_JOB_NAME,
    get_latest_offsets,
    get_offset_table,
)
from footing.sources.scratch import materialize, materialize_as_table, new_scratch_path
from footing.sources.sinks import FolderSink, Sink


def find_missed_matches(
    score_records: DataFrame, change_records: DataFrame, offset_ranges: DataFrame
) -> DataFrame:
    """Return the score-profile matches where at least one side is unread.

    ``offset_ranges`` holds each partition's ``next_offset`` (null if nothing was read) and the
    exclusive ``end_offset`` of this recovery. Matches that were already published are never
    generated: a profile that was already read joins only to unread scores.
    """

    def with_unread_flag(df: DataFrame, flag_column: str) -> DataFrame:
        in_range = skew_aware_join(df, offset_ranges, TOPIC_PARTITION_COLUMNS).filter(
            "record_offset < end_offset"
        )
        is_unread = expr("coalesce(record_offset >= next_offset, true)")
        return in_range.select(
            *df.drop(*offset_columns).columns, is_unread.alias(flag_column)
        )

    offset_columns = [*TOPIC_PARTITION_COLUMNS, "record_offset"]
    scores = with_unread_flag(
        prepare_score_side(with_salt(score_records), *offset_columns), "new_score"
    )
    saves = materialize(
        with_unread_flag(
            prepare_profile_side(with_salt(change_records), *offset_columns),
            "new_profile",
        )
    )
    exploded_saves = saves.withColumn(
        "takes_new", expr("explode(if(new_profile, array(true, false), array(true)))")
    )
    # Spark pushes the filter below into the join as an additional join key.
    matches = salted_join(
        scores, exploded_saves, JoinLanes.measure(score_records, saves)
    )
    return matches.filter("new_score = takes_new").selectExpr(
        *POINT_COLUMNS,
        "if(new_profile, if(new_score, 'both', 'profile'), 'score') AS unread_side",
    )


def resume_risk_job(
    score_records: DataFrame,
    change_records: DataFrame,
    saved_offsets: DataFrame,
    sink: Sink,
    offsets_path: str,
) -> None:
    """Append the missed matches to ``sink``, then commit the new offsets to ``offsets_path``.

    The next recovery starts from those offsets, as does a risk job configured with the same path.
    If this run fails between the two steps, the retry starts from the same offsets, so it gets
    the same batch label and overwrites its earlier output in a folder sink.
    """
    offset_table = get_offset_table(saved_offsets.sparkSession, offsets_path)
    start_offsets = get_latest_offsets(
        saved_offsets.unionByName(offset_table.read()), RISK_JOB_NAME
    )
    # A live topic grows while it is read, so pin the end offsets before writing anything.
    end_offsets = (
        score_records.unionByName(change_records)
        .groupBy(*TOPIC_PARTITION_COLUMNS)
        .agg((F.max("record_offset") + 1).alias("end_offset"))
    )
    offset_ranges = materialize_as_table(
        end_offsets.join(start_offsets, TOPIC_PARTITION_COLUMNS, "left")
    )
    start_offsets_hash, unread_partition_count = offset_ranges.agg(
        F.hex(bit_xor(xxhash64(*TOPIC_PARTITION_COLUMNS, "next_offset"))),
        count_if(expr("next_offset IS NULL OR next_offset < end_offset")),
    ).first()
    batch_label = f"resumed-{start_offsets_hash}"
    sink.write_batch(
        find_missed_matches(score_records, change_records, offset_ranges), batch_label
    )
    if unread_partition_count:
        new_offsets = offset_ranges.select(
            lit(RISK_JOB_NAME).alias("job_name"),
            *TOPIC_PARTITION_COLUMNS,
            greatest("next_offset", "end_offset").alias("next_offset"),
            expr("greatest(now(), saved_at + INTERVAL 1 MICROSECOND) AS saved_at"),
        )
        offset_table.merge(new_offsets, batch_label)


def risk_resume_from_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches the risk job had not processed, with the unread side of each."""
    scratch_dir = new_scratch_path(spark, "resume")
    sink = FolderSink(f"{scratch_dir}/output")
    resume_risk_job(
        tables.score_records(spark, data_dir),
        tables.change_records(spark, data_dir),
        tables.reader_offsets(spark, data_dir),
        sink,
        f"{scratch_dir}/positions",
    )
    return sink.read(spark, f"{POINT_SCHEMA}, unread_side string")
