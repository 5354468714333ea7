"""Time-bounded risk joins. They evict state that can no longer match, so can run indefinitely."""

from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    greatest,
    least,
    lit,
    timestamp_micros,
)
from pyspark.sql.streaming import StreamingQuery

from footing.functions.times import to_micros
from footing.operators.risk_join import (
    POINT_SCHEMA,
    POINT_COLUMNS,
    JoinLanes,
    MatchWindow,
    salted_join,
    prepare_profile_side,
    prepare_score_side,
)
from footing.sources import tables
from footing.sources.feeds import Feed
from footing.sources.filesystem import Location
from footing.sources.sinks import Sink
from footing.streaming.checkpoint import Checkpoint
from footing.streaming.lanes import AdaptiveSalting
from footing.streaming.runner import OneOffRun, RunSettings, append, await_termination

MONTH_MATCH_WINDOW = MatchWindow(
    before=timedelta(hours=720), after=timedelta(hours=720)
)
HOUR_WAIT_MATCH_WINDOW = MatchWindow(
    before=timedelta(hours=720), after=timedelta(hours=1)
)

# Records reach the topics up to 20 days after their event time.
DEFAULT_LATENESS = timedelta(days=21)

TIMED_POINT_COLUMNS = (*POINT_COLUMNS, "score_time", "profile_time")
TIMED_POINT_SCHEMA = f"{POINT_SCHEMA}, score_time timestamp, profile_time timestamp"
SCORE_WITH_PROFILE_SCHEMA = "customer string, score float, score_time timestamp, birthYear string, profile_time timestamp"

# A stream's initial watermark is the epoch, and Spark drops rows at or before the watermark.
_MIN_EVENT_TIME = datetime(1970, 1, 2, tzinfo=UTC)
_END_OF_INPUT_TIME = datetime(9999, 12, 31, tzinfo=UTC)

# Applies a watermark to one side of the join, given its join key and event-time column.
_WatermarkFn = Callable[[DataFrame, str, str], DataFrame]


def with_watermark(df: DataFrame, time_col: str, lateness: timedelta) -> DataFrame:
    """Set a watermark on ``time_col`` with a delay threshold of ``lateness``."""
    return df.withWatermark(time_col, f"{to_micros(lateness)} microseconds")


def clamp_event_time(time_col: str) -> Column:
    """Clamp a timestamp for watermarking, so that it is after the epoch and not in the future.

    A producer with an unset clock then loses no records, and one whose clock runs far ahead cannot
    make the live records of other producers late.
    """
    return greatest(least(time_col, current_timestamp()), lit(_MIN_EVENT_TIME))


def start_bounded_join(
    spark: SparkSession,
    scores: Feed,
    changes: Feed,
    sink: Sink,
    settings: RunSettings,
    window: MatchWindow = MONTH_MATCH_WINDOW,
    lateness: timedelta = DEFAULT_LATENESS,
) -> StreamingQuery:
    """Join each score to the profiles saved within ``window`` of it, and append to ``sink``."""

    def apply_watermark(df: DataFrame, join_key: str, watermark_col: str) -> DataFrame:
        return with_watermark(df, watermark_col, lateness)

    salting = AdaptiveSalting(spark, scores, changes, settings)
    return _start_join_query(
        salting,
        apply_watermark,
        window,
        TIMED_POINT_COLUMNS,
        sink,
        keep_unmatched_scores=False,
    )


def start_outer_join(
    spark: SparkSession,
    scores: Feed,
    changes: Feed,
    sink: Sink,
    settings: RunSettings,
    window: MatchWindow = HOUR_WAIT_MATCH_WINDOW,
    lateness: timedelta = DEFAULT_LATENESS,
) -> StreamingQuery:
    """Like :func:`start_bounded_join`, but also append scores with no matching profile.

    An unmatched score stays in state until both feeds' watermarks have passed its window, or until
    :func:`mark_end_of_input` is called.
    """
    marker_dir = _end_marker_dir(spark, settings)
    marker_dir.make_folder()

    def apply_watermark(df: DataFrame, join_key: str, watermark_col: str) -> DataFrame:
        # The marker row advances the watermark and is then dropped. It needs a join key and a salt,
        # because the not-null filter that the join infers on both is pushed below the watermark.
        time_col = watermark_col.replace("_clock", "_time")
        end_time = lit(_END_OF_INPUT_TIME)
        marker_df = spark.readStream.text(marker_dir.path).select(
            lit(""), lit(0), end_time, end_time
        )
        combined_df = df.unionByName(
            marker_df.toDF(join_key, "salt", time_col, watermark_col),
            allowMissingColumns=True,
        )
        return with_watermark(combined_df, watermark_col, lateness).filter(
            col(watermark_col) != end_time
        )

    salting = AdaptiveSalting(spark, scores, changes, settings, split_saves=False)
    columns = ("customer", "score", "score_time", "birthYear", "profile_time")
    return _start_join_query(
        salting, apply_watermark, window, columns, sink, keep_unmatched_scores=True
    )


def mark_end_of_input(spark: SparkSession, settings: RunSettings) -> None:
    """Write the end-of-input marker, so the outer join's next batch flushes all pending scores.

    Any record that the job reads after that batch is treated as late.
    """
    marker_file = _end_marker_dir(spark, settings) / "end.json"
    if not marker_file.exists():
        marker_file.create_json("end of input")


def stream_risk_join_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching scores and profile saves that were sent at most 720 hours apart."""
    scores = tables.score_feed(data_dir)
    changes = tables.change_feed(data_dir)
    run = OneOffRun.new(spark)
    await_termination(
        start_bounded_join(spark, scores, changes, run.sink, run.settings)
    )
    return run.sink.read(spark, TIMED_POINT_SCHEMA)


def stream_risk_join_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each score to the profiles saved from 720 hours before to one hour after it."""
    scores = tables.score_feed(data_dir)
    changes = tables.change_feed(data_dir)
    run = OneOffRun.new(spark)
    # Recorded feeds are read in one batch, so the first batch is also the last.
    mark_end_of_input(spark, run.settings)
    await_termination(start_outer_join(spark, scores, changes, run.sink, run.settings))
    return run.sink.read(spark, SCORE_WITH_PROFILE_SCHEMA)


def _start_join_query(
    salting: AdaptiveSalting,
    watermark_fn: _WatermarkFn,
    window: MatchWindow,
    columns: tuple[str, ...],
    sink: Sink,
    keep_unmatched_scores: bool,
) -> StreamingQuery:
    spark = salting.spark

    def start_query(
        salt_buckets: JoinLanes, query_settings: RunSettings
    ) -> StreamingQuery:
        events = prepare_score_side(salting.scores.salted_stream(spark))
        events = events.withColumn("score_clock", clamp_event_time("score_time"))
        profiles = prepare_profile_side(salting.changes.salted_stream(spark))
        profiles = salting.with_earlier_saves(
            profiles.withColumn("resent_at", lit(_MIN_EVENT_TIME))
        )
        profiles = profiles.withColumn(
            "profile_clock", greatest(clamp_event_time("profile_time"), "resent_at")
        )
        sides = watermark_fn(events, "customer", "score_clock"), watermark_fn(
            profiles, "email", "profile_clock"
        )
        joined_df = salted_join(*sides, salt_buckets, window, keep_unmatched_scores)
        return append(joined_df.select(*columns), sink, query_settings)

    def get_saves_to_replay(new_buckets: DataFrame) -> DataFrame:
        """Return earlier saves, timestamped just past the watermark so they are not dropped."""
        replay_time = timestamp_micros(
            lit(Checkpoint(spark, salting.settings).late_up_to() + 1)
        )
        return salting.earlier_saves(new_buckets).withColumn("resent_at", replay_time)

    return salting.start(start_query, get_saves_to_replay)


def _end_marker_dir(spark: SparkSession, settings: RunSettings) -> Location:
    return Location(spark, f"{settings.checkpoint}/end_of_input")
