"""Expose the decoded feeds as temporary views for users who prefer SQL.

``envelopes``
    ``key`` and ``zSetEntries`` of every store write.
``saves``
    ``partition_no``, ``record_offset``, ``record_time`` and the four profile fields of every write
    to the customer set, null where missing.
``profiles``
    ``customerName``, ``email``, ``phone`` and ``birthDay`` of the valid saves.
``scores``
    ``customer``, ``score`` and ``riskDate`` of every score record.
``laned_scores`` and ``laned_profiles``
    Salted versions of the last two, with the salt bucket in ``lane``. Adding it to the email join
    key gives the same result, but spreads a hot key across state partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from footing import schemas
from footing.operators.envelopes import parse_store_writes
from footing.operators.profiles import parse_customer_writes, parse_profile_saves
from footing.operators.risk_join import POINT_SCHEMA, JoinLanes, with_salt
from footing.operators.scores import score_events
from footing.operators.skew import Lanes
from footing.sources import tables
from footing.sources.feeds import Feed
from footing.sources.sinks import Sink
from footing.streaming.console import TRUNCATING_PRINTER
from footing.streaming.lanes import NEW_SALT_SCHEMA, AdaptiveSalting
from footing.streaming.runner import (
    OneOffRun,
    RunSettings,
    append_and_show,
    await_termination,
)

RISK_JOIN_SQL = """
    SELECT customer, score, email, substring_index(birthDay, '-', 1) AS birthYear
    FROM laned_profiles p JOIN laned_scores s ON customer = email AND p.lane = s.lane
"""

INCOMPLETE_SAVES_SQL = "SELECT * FROM saves WHERE email IS NULL OR birthDay IS NULL"

_PROFILE_SAVE_SCHEMA = f"partition_no bigint, record_offset bigint, record_time timestamp, {schemas.PROFILE_SCHEMA}"


def run_sql_over_views(
    statement: str,
    raw_scores_df: DataFrame,
    raw_changes_df: DataFrame,
    salt_buckets: Lanes = Lanes(),
    new_salts_df: DataFrame | None = None,
) -> DataFrame:
    """Register the views and run ``statement``, as a streaming query if the inputs are streams.

    ``new_salts_df`` is a stream of the salt buckets added for hot keys. Joining it to the profiles
    backfills each new bucket with its account's earlier saves.
    """
    profiles_df = _register_change_views(raw_changes_df)
    if new_salts_df is None:
        salted_profiles_df = profiles_df.withColumn(
            "lane", salt_buckets.all_of("email")
        )
    else:
        default_salted_df = profiles_df.withColumn(
            "lane", Lanes(others=salt_buckets.others).all_of("email")
        )
        salted_profiles_df = default_salted_df.unionByName(
            profiles_df.join(new_salts_df.toDF("email", "lane"), "email")
        )
    salted_profiles_df.createOrReplaceTempView("laned_profiles")

    salted_scores_df = (
        raw_scores_df if "salt" in raw_scores_df.columns else with_salt(raw_scores_df)
    )
    salt_bucket = salt_buckets.one_of("customer", "salt").alias("lane")
    scores_df = score_events(salted_scores_df).select(
        "customer", "score", "riskDate", salt_bucket
    )
    scores_df.createOrReplaceTempView("laned_scores")
    scores_df.drop("lane").createOrReplaceTempView("scores")
    return scores_df.sparkSession.sql(statement)


def uses_salted_views(statement: str) -> bool:
    return "laned_" in statement.lower()


def start_sql_job(
    spark: SparkSession,
    scores: Feed,
    changes: Feed,
    sink: Sink,
    settings: RunSettings,
    statement: str,
    mode: str = "append",
) -> StreamingQuery:
    """Run streaming SQL over the views, printing the results and appending them to ``sink``.

    Aggregations require ``mode="update"``, which emits the rows that changed in each batch.
    """
    raw_streams = scores.salted_stream(spark), changes.stream(spark)
    if not uses_salted_views(statement):
        return append_and_show(
            run_sql_over_views(statement, *raw_streams), sink, settings, mode
        )
    salting = AdaptiveSalting(spark, scores, changes, settings, split_saves=False)

    def start_query(
        salt_config: JoinLanes, query_settings: RunSettings
    ) -> StreamingQuery:
        result_df = run_sql_over_views(
            statement, *raw_streams, salt_config.scores, salting.sent(NEW_SALT_SCHEMA)
        )
        return append_and_show(result_df, sink, query_settings, mode)

    return salting.start(start_query)


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the risk join as SQL over the streaming views and return the result."""
    scores = tables.score_feed(data_dir)
    changes = tables.change_feed(data_dir)
    run = OneOffRun.new(spark)
    await_termination(
        start_sql_job(spark, scores, changes, run.sink, run.settings, RISK_JOIN_SQL)
    )
    return run.sink.read(spark, POINT_SCHEMA)


def sql_incomplete_saves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print and return the customer saves with a null email or birth date, selected with SQL."""
    _register_change_views(tables.change_feed(data_dir).stream(spark))
    run = OneOffRun.new(spark, TRUNCATING_PRINTER)
    await_termination(
        append_and_show(spark.sql(INCOMPLETE_SAVES_SQL), run.sink, run.settings)
    )
    return run.sink.read(spark, _PROFILE_SAVE_SCHEMA)


def _register_change_views(raw_changes_df: DataFrame) -> DataFrame:
    """Register the ``envelopes``, ``saves`` and ``profiles`` views, and return the profiles."""
    parse_store_writes(raw_changes_df).select("envelope.*").createOrReplaceTempView(
        "envelopes"
    )
    columns = (*schemas.POSITION_COLUMNS, "record_time", *schemas.PROFILE_FIELDS)
    parse_customer_writes(raw_changes_df).select(*columns).createOrReplaceTempView(
        "saves"
    )
    profiles_df = parse_profile_saves(raw_changes_df).select(*schemas.PROFILE_FIELDS)
    profiles_df.createOrReplaceTempView("profiles")
    return profiles_df
