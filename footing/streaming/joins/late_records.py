"""The time-bounded join on live feeds, with an upstream filter that drops and counts late records.

A watermark advances only between batches, so what it drops depends on batch boundaries, and the
dropped rows are lost. The filter instead compares each record with its partition's *clock*: the
latest timestamp that two consecutive earlier records have both reached. A single outlier far in the
future therefore does not advance the clock. Records that arrive in offset order are classified the
same way regardless of batch boundaries, and late ones are retained for counting and repair.
"""

from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    greatest,
    lag,
    least,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from footing import schemas
from footing.functions.times import seconds_between, utc_date
from footing.operators.latest import get_latest_per_key
from footing.operators.risk_join import MatchWindow
from footing.operators.skew import skew_aware_join
from footing.operators.timeline import Timeline, running_max
from footing.sources import tables
from footing.sources.feeds import Feed, FileFeed
from footing.sources.filesystem import Location
from footing.sources.folders import overwrite_partitions
from footing.sources.keyed_table import KeyedTable
from footing.sources.scratch import materialize_with_metrics
from footing.sources.sinks import Sink, cached
from footing.streaming.joins.bounded import (
    DEFAULT_LATENESS,
    TIMED_POINT_SCHEMA,
    MONTH_MATCH_WINDOW,
    start_bounded_join,
)
from footing.streaming.runner import (
    OneOffRun,
    RunSettings,
    for_each_batch,
    await_termination,
)

ALLOWED_LATENESS = timedelta(hours=1)

_FEED_PARTITION_COLUMNS = ["feed", "partition_no"]
_RECORD_METADATA_COLUMNS = [*_FEED_PARTITION_COLUMNS, "record_offset", "record_time"]

# A partition's last record, and its clock after that record.
_PARTITION_CLOCK_SCHEMA = "feed string, partition_no bigint, record_offset bigint, record_time timestamp, clock timestamp"


def with_partition_clocks(records: DataFrame, previous_clocks: DataFrame) -> DataFrame:
    """Return distinct record metadata with partition clocks, resuming from ``previous_clocks``."""
    metadata_df = (
        records.select(*_RECORD_METADATA_COLUMNS)
        .union(previous_clocks.select(*_RECORD_METADATA_COLUMNS))
        .distinct()
    )
    confirmed_time = when(col("previous").isNotNull(), least("previous", "record_time"))
    running_max_df = (
        Timeline.of(metadata_df, _FEED_PARTITION_COLUMNS, ["record_offset"], reach=1)
        .look_back(previous=lag("record_time").over)
        .accumulate(reached=running_max(confirmed_time))
        .rows()
    )
    joined_df = skew_aware_join(
        running_max_df,
        previous_clocks.select(*_FEED_PARTITION_COLUMNS, "clock"),
        _FEED_PARTITION_COLUMNS,
        "left",
    )
    return joined_df.select(
        *_RECORD_METADATA_COLUMNS, greatest("reached", "clock").alias("clock")
    )


@dataclass(frozen=True)
class LatenessGate:
    """Splits the records of both feeds into admitted and dropped partitions under ``path``.

    If a batch has at most ``most_broadcast_rows`` late records, their offsets are broadcast to
    avoid shuffling payloads. Otherwise they are joined without a broadcast hint.
    """

    path: str
    lateness: timedelta = ALLOWED_LATENESS
    most_broadcast_rows: int = 1_000_000

    def start(
        self, spark: SparkSession, scores: Feed, changes: Feed, settings: RunSettings
    ) -> StreamingQuery:
        clock_table = KeyedTable(
            spark,
            f"{settings.checkpoint}/clocks",
            _PARTITION_CLOCK_SCHEMA,
            _FEED_PARTITION_COLUMNS,
        )
        join_keys = [*_FEED_PARTITION_COLUMNS, "record_offset"]
        late_seconds = seconds_between("record_time", "clock")
        is_late = late_seconds > self.lateness.total_seconds()

        def classify_batch(batch_df: DataFrame, batch_label: str) -> None:
            if batch_label == clock_table.last_label:
                return
            with cached(batch_df):
                clocks_df = with_partition_clocks(batch_df, clock_table.read())
                clocks_df, metrics = materialize_with_metrics(
                    clocks_df, late=count_if(is_late)
                )
                late_df = clocks_df.filter(is_late).select(
                    *join_keys, late_seconds.alias("late_seconds")
                )
                late_df = (
                    broadcast(late_df)
                    if metrics["late"] <= self.most_broadcast_rows
                    else late_df
                )
                self._store(
                    skew_aware_join(batch_df, late_df, join_keys, "left"), batch_label
                )
            clock_table.merge(
                get_latest_per_key(
                    clocks_df, _FEED_PARTITION_COLUMNS, ["record_offset"]
                ),
                batch_label,
            )

        records = tables.union_feeds(scores.stream(spark), changes.stream(spark))
        return for_each_batch(records, classify_batch, settings)

    def admitted(self, spark: SparkSession, feed: str) -> FileFeed:
        """Return the on-time records of ``feed`` as a feed for downstream jobs."""
        folder = self._admitted_folder(spark, feed)
        folder.make_folder()
        return FileFeed(folder.path)

    def verdicts(self, spark: SparkSession) -> DataFrame:
        """Read all records with their ``feed``, ``verdict`` and, if dropped, ``late_seconds``."""
        schema = (
            f"{schemas.RECORD_SCHEMA}, late_seconds double, verdict string, feed string"
        )
        return spark.read.schema(schema).parquet(self.path).drop("batch")

    def _store(self, classified_df: DataFrame, batch_label: str) -> None:
        """Write a batch, skipping rows a prior attempt admitted, as the join may have read them."""
        written_feeds = [
            feed
            for feed in tables.FEED_NAMES
            if (
                self._admitted_folder(classified_df.sparkSession, feed)
                / f"batch={batch_label}"
            ).exists()
        ]
        is_late = col("late_seconds").isNotNull()
        pending_df = classified_df.filter(
            is_late | ~col("feed").isin(written_feeds)
        ).withColumns(
            {
                "verdict": when(is_late, "dropped").otherwise("admitted"),
                "batch": lit(batch_label),
            }
        )
        overwrite_partitions(pending_df, self.path, ["verdict", "feed", "batch"])

    def _admitted_folder(self, spark: SparkSession, feed: str) -> Location:
        return Location(spark, f"{self.path}/verdict=admitted/feed={feed}")


def start_filtered_join(
    spark: SparkSession,
    scores: Feed,
    changes: Feed,
    late_filter: LatenessGate,
    sink: Sink,
    settings: RunSettings,
    window: MatchWindow = MONTH_MATCH_WINDOW,
    partition_lag: timedelta = DEFAULT_LATENESS,
) -> list[StreamingQuery]:
    """Filter the backlog, then start the join and, for a live run, restart the filter.

    The join's watermark delay covers every admitted record, unless a whole partition falls more
    than ``partition_lag`` behind the others.
    """
    filter_settings = replace(settings, checkpoint=f"{settings.checkpoint}/gate")
    await_termination(
        late_filter.start(
            spark, scores, changes, replace(filter_settings, interval=None)
        )
    )
    watermark_delay = late_filter.lateness + partition_lag
    admitted_feeds = [late_filter.admitted(spark, feed) for feed in tables.FEED_NAMES]
    queries = [
        start_bounded_join(
            spark, *admitted_feeds, sink, settings, window, watermark_delay
        )
    ]
    if settings.interval is not None:
        queries.append(late_filter.start(spark, scores, changes, filter_settings))
    return queries


def compute_daily_drop_counts(
    classified_df: DataFrame, matches: DataFrame
) -> DataFrame:
    """Count each feed's total and dropped records, and the join matches, by UTC event date."""
    record_counts = classified_df.groupBy(
        utc_date("record_time").alias("record_day")
    ).agg(
        expr("count_if(feed = 'score_feed') AS score_records"),
        expr("count_if(feed = 'score_feed' AND verdict = 'dropped') AS scores_dropped"),
        expr("count_if(feed = 'change_feed') AS change_records"),
        expr(
            "count_if(feed = 'change_feed' AND verdict = 'dropped') AS changes_dropped"
        ),
        F.max("late_seconds").alias("max_late_seconds"),
    )
    match_counts = matches.groupBy(utc_date("score_time").alias("record_day")).agg(
        count("*").alias("matches")
    )
    return record_counts.join(match_counts, "record_day", "left").fillna(0, ["matches"])


def stream_late_record_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of records dropped as over an hour late, and of the remaining matches."""
    scores = tables.score_feed(data_dir)
    changes = tables.change_feed(data_dir)
    run = OneOffRun.new(spark)
    late_filter = LatenessGate(f"{run.folder}/gate")
    await_termination(
        *start_filtered_join(
            spark, scores, changes, late_filter, run.sink, run.settings
        )
    )
    return compute_daily_drop_counts(
        late_filter.verdicts(spark), run.sink.read(spark, TIMED_POINT_SCHEMA)
    )
