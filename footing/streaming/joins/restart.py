"""Simulate a stop and restart of the risk join on recorded traffic."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from footing.operators.risk_join import POINT_SCHEMA
from footing.sources import tables
from footing.sources.feeds import FileFeed
from footing.sources.sinks import Sink
from footing.streaming.joins.risk import start_join
from footing.streaming.runner import OneOffRun, RunSettings, append, await_termination

STOP_TIME = datetime(2024, 4, 1, tzinfo=UTC)


def simulate_restart(
    spark: SparkSession, scores: FileFeed, changes: FileFeed, stop_time: datetime
) -> DataFrame:
    """Run the join three times on one checkpoint, and return its matches with their ``run_no``.

    Run 1 reads the records sent before ``stop_time``. Run 2 reads the rest and must match them
    against the restored state. Run 3 has no new input and must write nothing.
    """
    run = OneOffRun.new(spark)
    score_input = FileFeed(f"{run.folder}/scores")
    change_input = FileFeed(f"{run.folder}/changes")
    before_stop = col("record_time") < lit(stop_time)
    for run_no, input_filter in enumerate([before_stop, ~before_stop, None], start=1):
        if input_filter is not None:
            scores.batch(spark).filter(input_filter).write.parquet(
                score_input.path, mode="append"
            )
            changes.batch(spark).filter(input_filter).write.parquet(
                change_input.path, mode="append"
            )
        write_output = partial(_append_with_run_number, run.sink, run_no)
        await_termination(
            start_join(spark, score_input, change_input, write_output, run.settings)
        )
    return run.sink.read(spark, f"{POINT_SCHEMA}, run_no int")


def stream_risk_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches of a risk join restarted on 1 April 2024, tagged with their run number."""
    scores = tables.score_feed(data_dir)
    changes = tables.change_feed(data_dir)
    return simulate_restart(spark, scores, changes, STOP_TIME)


def _append_with_run_number(
    sink: Sink, run_no: int, points: DataFrame, settings: RunSettings
) -> StreamingQuery:
    return append(points.withColumn("run_no", lit(run_no)), sink, settings)
