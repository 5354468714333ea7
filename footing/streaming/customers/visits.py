"""Sessionize each customer's scores into visits, since one visit can include several tests."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, sequence
from pyspark.sql.streaming import StreamingQuery

from footing.functions.times import to_micros
from footing.operators.scores import parse_complete_scores
from footing.operators.spans import merge_spans
from footing.sources import tables
from footing.sources.feeds import Feed
from footing.sources.keyed_table import KeyedTable
from footing.sources.scratch import materialize
from footing.streaming.customers.weeks import (
    period_sql,
    collect_periods,
    week_number_sql,
)
from footing.streaming.runner import (
    OneOffRun,
    RunSettings,
    for_each_batch,
    await_termination,
    get_stream_id,
)

SESSION_GAP = timedelta(minutes=30)

_STORED_VISIT_SCHEMA = (
    "customer string, start timestamp, end timestamp, scores bigint, score_sum double, "
    "max_score float"
)

# Visits are partitioned by week. The few that cross a week boundary are read by every batch.
_CROSS_WEEK_PERIOD = -1
_VISIT_PERIOD_SQL = f"if({week_number_sql('start')} = {week_number_sql('`end`')}, {period_sql('start')}, {_CROSS_WEEK_PERIOD})"


def start_visit_job(
    spark: SparkSession,
    scores: Feed,
    table_path: str,
    settings: RunSettings,
    session_gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Merge each batch into the stored visits. A late score may extend a visit or merge two."""
    table = KeyedTable(
        spark,
        table_path,
        _STORED_VISIT_SCHEMA,
        ["customer", "start"],
        period=_VISIT_PERIOD_SQL,
    )
    gap_micros = to_micros(session_gap)
    bounds = (
        f"timestamp_micros(unix_micros(start) {sign} {gap_micros})" for sign in "-+"
    )
    candidate_weeks = sequence(*(expr(week_number_sql(bound)) for bound in bounds))

    def sessionize(spans: DataFrame) -> DataFrame:
        return merge_spans(
            spans,
            "customer",
            session_gap,
            scores=F.sum,
            score_sum=F.sum,
            max_score=F.max,
        )

    def merge_batch(batch_df: DataFrame, batch_label: str) -> None:
        if table.is_new:
            table.merge(sessionize(batch_df), batch_label)
        elif get_stream_id(table.last_label) != get_stream_id(batch_label):
            raise ValueError(
                f"{table_path} is from another checkpoint: scores would count twice"
            )
        else:
            batch_df = materialize(batch_df)
            periods = {_CROSS_WEEK_PERIOD, *collect_periods(batch_df, candidate_weeks)}
            stored_visits = materialize(
                table.read(batch_df.select("customer").distinct(), periods)
            )
            table.exchange(
                stored_visits,
                sessionize(stored_visits.unionByName(batch_df)),
                batch_label,
            )

    score_spans = parse_complete_scores(scores.stream(spark)).selectExpr(
        "customer",
        "risk_time AS start",
        "risk_time AS `end`",
        "1L AS scores",
        "double(score) AS score_sum",
        "score AS max_score",
    )
    return for_each_batch(score_spans, merge_batch, settings)


def read_visits(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the stored visits, including those still in progress."""
    return (
        KeyedTable.open(spark, table_path)
        .read()
        .selectExpr(
            "customer",
            "start AS visit_start",
            "`end` AS visit_end",
            "scores",
            "score_sum / scores AS mean_score",
            "max_score",
        )
    )


def stream_visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's visits: sessions with at most 30 minutes between scores."""
    scores = tables.score_feed(data_dir)
    run = OneOffRun.new(spark)
    await_termination(start_visit_job(spark, scores, run.output, run.settings))
    return read_visits(spark, run.output)
