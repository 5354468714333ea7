"""Aggregate risk by birth year over sliding windows, for a live trend chart.

A stream-static join would scan the static table in every batch. Instead, the birth years are
streamed into the join state once, and each batch looks up only its own customers.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, current_timestamp, expr, lit, window
from pyspark.sql.streaming import StreamingQuery

from footing.operators.profiles import get_latest_birth_years
from footing.operators.risk_join import JoinLanes, salted_join
from footing.operators.scores import parse_complete_scores
from footing.operators.skew import Lanes
from footing.session import session_settings
from footing.sources import tables
from footing.sources.feeds import Feed
from footing.sources.filesystem import Location
from footing.sources.folders import overwrite_partition_dir
from footing.sources.keyed_table import KeyedTable
from footing.sources.scratch import materialize
from footing.streaming.lanes import AdaptiveSalting
from footing.streaming.runner import (
    OneOffRun,
    RunSettings,
    for_each_batch,
    await_termination,
    get_stream_id,
)

WINDOW_DURATION = "24 hours"
SLIDE_DURATION = "6 hours"

# Scores are evicted from the join state by processing time. This allows for clock skew between
# the machines on which the job is restarted.
_CLOCK_SKEW_TOLERANCE = "1 hour"

_JOIN_CONF = {
    # The birth year stream goes idle after the initial load and must not stall the watermark.
    "spark.sql.streaming.multipleWatermarkPolicy": "max",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

_BIRTH_YEAR_SCHEMA = "email string, birthYear string"
_KEY_COLUMNS = ["window_start", "birthYear"]
_WINDOW_STATS_SCHEMA = "window_start timestamp, birthYear string, scores bigint, mean_score double, max_score float"


def compute_window_stats(enriched_scores_df: DataFrame) -> DataFrame:
    """Compute the count, mean and maximum of scores by risk time window and birth year."""
    window_start = window("risk_time", WINDOW_DURATION, SLIDE_DURATION).start.alias(
        "window_start"
    )
    return enriched_scores_df.groupBy(window_start, "birthYear").agg(
        count("*").alias("scores"),
        avg("score").alias("mean_score"),
        F.max("score").alias("max_score"),
    )


def start_risk_windows(
    spark: SparkSession,
    scores: Feed,
    changes: Feed,
    table_path: str,
    settings: RunSettings,
) -> StreamingQuery:
    """Merge each batch into the stats of the affected windows, however late its scores arrive.

    Profiles are read once, at the first start, and stored with the checkpoint. A restart therefore
    uses the same birth years that the earlier scores were aggregated under.
    """
    birth_years_dir = f"{settings.checkpoint}/birth_years"
    if not (success_marker := Location(spark, f"{birth_years_dir}_complete")).exists():
        overwrite_partition_dir(
            get_latest_birth_years(changes.batch(spark)).toDF("email", "birthYear"),
            birth_years_dir,
        )
        success_marker.make_folder()
    table = KeyedTable(spark, table_path, _WINDOW_STATS_SCHEMA, _KEY_COLUMNS)
    salting = AdaptiveSalting(spark, scores, changes, settings, split_saves=False)

    def merge_batch(batch_df: DataFrame, label: str) -> None:
        if not table.is_new and get_stream_id(table.last_label) != get_stream_id(label):
            raise ValueError(
                f"{table_path} is from another checkpoint: scores would count twice"
            )
        batch_stats_df = materialize(compute_window_stats(batch_df))
        stored_stats_df = table.read(among=batch_stats_df.select(*_KEY_COLUMNS))
        table.exchange(
            stored_stats_df,
            _merge_window_stats(stored_stats_df.unionByName(batch_stats_df)),
            label,
        )

    def start_query(
        salt_config: JoinLanes, query_settings: RunSettings
    ) -> StreamingQuery:
        birth_years_df = (
            spark.readStream.schema(_BIRTH_YEAR_SCHEMA)
            .parquet(birth_years_dir)
            .withColumn("salt", lit(0))
        )
        scores_df = parse_complete_scores(scores.salted_stream(spark), keep=["salt"])
        enriched_scores_df = _with_birth_years(
            scores_df, salting.with_earlier_saves(birth_years_df), salt_config.scores
        )
        with session_settings(spark, _JOIN_CONF):
            return for_each_batch(enriched_scores_df, merge_batch, query_settings)

    return salting.start(start_query, salting.earlier_saves)


def stream_risk_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return score stats by birth year over 24-hour windows that slide every six hours."""
    scores = tables.score_feed(data_dir)
    changes = tables.change_feed(data_dir)
    run = OneOffRun.new(spark)
    await_termination(
        start_risk_windows(spark, scores, changes, run.output, run.settings)
    )
    return KeyedTable.open(spark, run.output).read()


def _with_birth_years(
    scores_df: DataFrame, birth_years_df: DataFrame, salt_buckets: Lanes
) -> DataFrame:
    """Join each score with its customer's birth year.

    A birth year is always read before its scores, so the join keeps it in state and evicts them.
    """

    def with_read_time_watermark(df: DataFrame, column_name: str) -> DataFrame:
        return df.withColumn(column_name, current_timestamp()).withWatermark(
            column_name, _CLOCK_SKEW_TOLERANCE
        )

    join_inputs = with_read_time_watermark(
        scores_df, "score_read"
    ), with_read_time_watermark(birth_years_df, "year_read")
    return (
        salted_join(*join_inputs, JoinLanes(scores=salt_buckets))
        .filter(f"score_read >= year_read - INTERVAL {_CLOCK_SKEW_TOLERANCE}")
        .select("risk_time", "score", "birthYear")
    )


def _merge_window_stats(stats_df: DataFrame) -> DataFrame:
    return stats_df.groupBy(*_KEY_COLUMNS).agg(
        F.sum("scores").alias("scores"),
        expr("sum(mean_score * scores) / sum(scores) AS mean_score"),
        F.max("max_score").alias("max_score"),
    )
