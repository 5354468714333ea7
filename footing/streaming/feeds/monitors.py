"""The profile job and the score job, each of which monitors one feed on the console."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from footing.operators.profiles import parse_profile_saves
from footing.operators.scores import score_events
from footing.sources import tables
from footing.sources.feeds import Feed
from footing.sources.sinks import Sink
from footing.streaming.runner import (
    OneOffRun,
    RunSettings,
    append_and_show,
    await_termination,
)


def start_profile_job(
    spark: SparkSession, changes: Feed, sink: Sink, settings: RunSettings
) -> StreamingQuery:
    """Print the email and birth year of every profile save, and append them to ``sink``."""
    profile_saves = parse_profile_saves(changes.stream(spark))
    return append_and_show(profile_saves.select("email", "birthYear"), sink, settings)


def start_score_job(
    spark: SparkSession, scores: Feed, sink: Sink, settings: RunSettings
) -> StreamingQuery:
    """Print every event's customer and score, and append them to ``sink``.

    A malformed record appears as a row of nulls, so a faulty producer does not go unnoticed.
    """
    events = score_events(scores.stream(spark))
    return append_and_show(events.select("customer", "score"), sink, settings)


def stream_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the profile job and return the email and birth year of every profile save."""
    changes = tables.change_feed(data_dir)
    run = OneOffRun.new(spark)
    await_termination(start_profile_job(spark, changes, run.sink, run.settings))
    return run.sink.read(spark, "email string, birthYear string")


def stream_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the score job and return the customer and score of every score record."""
    scores = tables.score_feed(data_dir)
    run = OneOffRun.new(spark)
    await_termination(start_score_job(spark, scores, run.sink, run.settings))
    return run.sink.read(spark, "customer string, score float")
