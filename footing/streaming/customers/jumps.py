"""Alert on scores that are much higher than the customer's previous score."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_set,
    explode,
    expr,
    lag,
    lit,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from footing import schemas
from footing.operators.scores import (
    SCORE_KEY,
    parse_complete_scores,
    deduplicate_scores,
)
from footing.operators.skew import skew_aware_join
from footing.operators.timeline import Timeline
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
)
from footing.streaming.tables.scores import get_score_table

JUMP_ALERT_THRESHOLD = 10.0

_ALERT_SCHEMA = (
    "customer string, risk_time timestamp, score float, previous_time timestamp, "
    "previous_score float"
)
_CUSTOMER_INDEX_SCHEMA = (
    "customer string, weeks array<bigint>, latest struct<risk_time timestamp, "
    "record_time timestamp, partition_no bigint, record_offset bigint, score float>"
)


def with_previous_score(scores: DataFrame) -> DataFrame:
    """Add ``previous_time`` and ``previous_score`` to deduplicated scores."""
    return _build_transitions(scores.select(*SCORE_KEY, "score")).rows()


def find_affected_transitions(
    neighbours: DataFrame, new_scores: DataFrame
) -> DataFrame:
    """Return the transitions to or from a new score, as rows of :func:`with_previous_score`.

    ``neighbours`` must include the stored scores at, just before and just after each new score.
    """
    new_keys = new_scores.select(*SCORE_KEY, lit(True).alias("arrived"))
    scores = deduplicate_scores(neighbours.unionByName(new_scores)).join(
        new_keys, [*SCORE_KEY], "left"
    )
    return (
        _build_transitions(scores)
        .look_back(follows_arrival=lag("arrived").over)
        .rows()
        .filter("arrived OR follows_arrival")
    )


def build_customer_index(
    scores: DataFrame, previous_index: DataFrame | None = None
) -> DataFrame:
    """Return each customer's ``weeks`` that contain scores and their ``latest`` score."""
    latest = struct("risk_time", *schemas.FEED_ORDER_COLUMNS, "score").alias("latest")
    entries = scores.select(
        "customer", expr(week_number_sql("risk_time")).alias("week"), latest
    )
    if previous_index is not None:
        entries = entries.union(
            previous_index.select("customer", explode("weeks"), "latest")
        )
    return entries.groupBy("customer").agg(
        collect_set("week").alias("weeks"), F.max("latest").alias("latest")
    )


def _find_neighbouring_periods(new_scores: DataFrame, index_df: DataFrame) -> set[int]:
    """Return the periods holding late scores' neighbours. Other scores follow the latest one."""
    joined_df = skew_aware_join(new_scores, index_df.drop("weeks"), ["customer"])
    late_df = joined_df.filter("risk_time <= latest.risk_time")
    late_weeks = late_df.select(
        "customer", expr(week_number_sql("risk_time")).alias("week")
    ).distinct()
    previous_week = array_max(F.filter("weeks", lambda week: week < col("week")))
    next_week = array_min(F.filter("weeks", lambda week: week > col("week")))
    return collect_periods(
        late_weeks.join(index_df, "customer"), array(previous_week, "week", next_week)
    )


def _build_transitions(scores: DataFrame) -> Timeline:
    timeline = Timeline.of(scores, ["customer"], ["risk_time"], reach=1)
    return timeline.look_back(
        previous_time=lag("risk_time").over, previous_score=lag("score").over
    )


def start_jump_alerts(
    spark: SparkSession,
    scores: Feed,
    table_path: str,
    settings: RunSettings,
    threshold: float = JUMP_ALERT_THRESHOLD,
) -> StreamingQuery:
    """Maintain the table of active alerts. Late scores and corrections can raise or retract them.

    Each batch reads one index row per customer, and only the history around its late scores.
    """
    period_expr = period_sql("risk_time")
    checkpoint_dir = settings.checkpoint
    history = get_score_table(spark, f"{checkpoint_dir}/settled_scores", period_expr)
    customer_index = KeyedTable(
        spark, f"{checkpoint_dir}/outlines", _CUSTOMER_INDEX_SCHEMA, ["customer"]
    )
    alerts = KeyedTable(spark, table_path, _ALERT_SCHEMA, SCORE_KEY, period=period_expr)
    increase = col("score").cast("double") - col("previous_score").cast("double")

    def update_alerts(batch_df: DataFrame, batch_label: str) -> None:
        new_scores = materialize(deduplicate_scores(batch_df))
        history.merge(new_scores, batch_label)
        if alerts.is_new:
            customer_index.merge(build_customer_index(history.read()), batch_label)
            alerts.merge(
                with_previous_score(history.read()).filter(increase >= threshold),
                batch_label,
            )
            return
        batch_customers = new_scores.select("customer").distinct()
        index_df = materialize(customer_index.read(among=batch_customers))
        periods = _find_neighbouring_periods(new_scores, index_df)
        neighbours = history.read(batch_customers, periods).unionByName(
            index_df.select("customer", "latest.*")
        )
        transitions = materialize(find_affected_transitions(neighbours, new_scores))
        existing_alerts = alerts.read(transitions.select(*SCORE_KEY), periods)
        alerts.exchange(
            existing_alerts, transitions.filter(increase >= threshold), batch_label
        )
        customer_index.merge(build_customer_index(new_scores, index_df), batch_label)

    return for_each_batch(
        parse_complete_scores(scores.stream(spark)), update_alerts, settings
    )


def stream_score_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated scores that exceed the customer's previous one by ten or more."""
    scores = tables.score_feed(data_dir)
    run = OneOffRun.new(spark)
    await_termination(start_jump_alerts(spark, scores, run.output, run.settings))
    return KeyedTable.open(spark, run.output).read()
