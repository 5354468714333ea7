"""Completeness and freshness checks that compare the graph's topic with its expected output.

A *point* is a (customer, score, birth year) tuple. Both reports pre-aggregate each feed by its
point columns before joining, so individual pairs of scores and profile saves are never generated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, when

from footing import schemas
from footing.functions.text import utf8_text
from footing.functions.times import SECOND, to_micros, micros_between, utc_date
from footing.operators.parsing import with_pushdown_barrier, with_json_object
from footing.operators.profiles import parse_profile_saves
from footing.operators.quantiles import percentile, with_cumulative_counts, value_counts
from footing.operators.scores import parse_customer_scores
from footing.operators.skew import skew_aware_join
from footing.sources import tables
from footing.sources.scratch import materialize

_POINT_COLUMNS = ("customer", "score", "birthYear")

_JSON_NUMBER_PATTERN = r"\A-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z"


def parse_published_points(graph_records: DataFrame) -> DataFrame:
    """Return each record's point and feed order columns. Malformed records get an all-null point.

    A valid record has a customer, a birth year, and a score that is null or numeric (quoted or not).
    """
    payload = utf8_text(col("record_value"))
    parsed = with_json_object(
        graph_records, "sent", payload, schemas.GRAPH_POINT_SCHEMA
    )
    flattened = with_pushdown_barrier(
        parsed, **{name: col(f"sent.{name}") for name in _POINT_COLUMNS}
    )
    customer, score, birth_year = map(col, _POINT_COLUMNS)
    has_required_fields = customer.isNotNull() & birth_year.isNotNull()
    is_valid = has_required_fields & (
        score.isNull() | score.rlike(_JSON_NUMBER_PATTERN)
    )
    return flattened.select(
        when(is_valid, customer).alias("customer"),
        when(is_valid, score.try_cast("float")).alias("score"),
        when(is_valid, birth_year).alias("birthYear"),
        *schemas.FEED_ORDER_COLUMNS,
    )


def reconcile_published_points(
    scores: DataFrame, profile_saves: DataFrame, published: DataFrame
) -> DataFrame:
    """Return the points whose ``published`` and ``expected`` counts differ, each with a ``status``."""
    score_counts = scores.groupBy("customer", "score").agg(count("*").alias("scores"))
    save_counts = profile_saves.groupBy(
        col("email").alias("customer"), "birthYear"
    ).count()
    expected = skew_aware_join(score_counts, save_counts, ["customer"])
    expected = expected.selectExpr(
        *_POINT_COLUMNS, "scores * count AS expected", "0L AS published"
    )
    actual = (
        published.select(*_POINT_COLUMNS, *schemas.POSITION_COLUMNS)
        .distinct()
        .selectExpr(*_POINT_COLUMNS, "0L", "1L")
    )
    status = F.expr("""
        CASE WHEN customer IS NULL THEN 'unreadable'
             WHEN expected = 0 THEN 'unexpected'
             WHEN published < expected THEN 'lost'
             ELSE 'repeated' END
    """)
    return (
        expected.union(actual)
        .groupBy(*_POINT_COLUMNS)
        .agg(F.sum("expected").alias("expected"), F.sum("published").alias("published"))
        .filter("expected <> published")
        .withColumn("status", status)
    )


def with_arrival_time(rows: DataFrame, arrival_log: DataFrame) -> DataFrame:
    """Add ``arrival``: each record's earliest logged arrival time, falling back to ``record_time``."""
    first_arrivals = arrival_log.groupBy(*schemas.POSITION_COLUMNS).agg(
        F.min("arrived_at").alias("arrival")
    )
    joined = skew_aware_join(
        rows, first_arrivals, schemas.POSITION_COLUMNS, "left", carry_hash=False
    )
    return joined.withColumn("arrival", coalesce("arrival", "record_time"))


def compute_daily_freshness(
    scores: DataFrame, profile_saves: DataFrame, published: DataFrame
) -> DataFrame:
    """Compute publication latency and unpublished point counts by the day each point became due.

    ``scores`` and ``profile_saves`` must have an ``arrival`` column. A point is due once both its
    earliest score and its earliest profile save have arrived.
    """
    first_scores = scores.groupBy("customer", "score").agg(
        F.min("arrival").alias("scored")
    )
    saves_by_birth_year = profile_saves.groupBy(
        col("email").alias("customer"), "birthYear"
    )
    first_saves = saves_by_birth_year.agg(F.min("arrival").alias("saved"))
    expected = skew_aware_join(
        first_scores, first_saves, ["customer"], carry_hash=False
    )
    expected = expected.select(
        *_POINT_COLUMNS, greatest("scored", "saved").alias("due")
    )
    points = (
        expected.unionByName(
            published.select(*_POINT_COLUMNS, "record_time"), allowMissingColumns=True
        )
        .groupBy(*_POINT_COLUMNS)
        .agg(F.min("due").alias("due"), F.min("record_time").alias("sent"))
        .filter("due IS NOT NULL")
        .withColumn("due_day", utc_date("due"))
    )
    latency_counts = materialize(
        value_counts(points, ["due_day"], micros_between("due", "sent"))
    )
    totals = latency_counts.groupBy("due_day").agg(
        F.sum("occurrences").alias("points"),
        F.expr("sum(if(value IS NULL, occurrences, 0)) AS unpublished"),
    )
    aggregates = {"p50": percentile(50), "p99": percentile(99), "max": F.max("value")}
    latency_stats = (
        with_cumulative_counts(latency_counts.filter("value IS NOT NULL"), ["due_day"])
        .groupBy("due_day")
        .agg(
            *(
                (expr / to_micros(SECOND)).alias(f"{name}_seconds")
                for name, expr in aggregates.items()
            )
        )
    )
    return totals.join(latency_stats, "due_day", "left")


def publish_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, duplicated and unexpected points, and the number of malformed records."""
    return reconcile_published_points(
        parse_customer_scores(tables.score_records(spark, data_dir)),
        parse_profile_saves(tables.change_records(spark, data_dir)),
        parse_published_points(tables.read_graph_feed(spark, data_dir)),
    )


def graph_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latency from the arrival of a new point's inputs to its publication, by day."""
    scores = parse_customer_scores(tables.score_records(spark, data_dir))
    profile_saves = parse_profile_saves(tables.change_records(spark, data_dir))
    return compute_daily_freshness(
        with_arrival_time(scores, tables.score_arrivals(spark, data_dir)),
        with_arrival_time(profile_saves, tables.change_arrivals(spark, data_dir)),
        parse_published_points(tables.read_graph_feed(spark, data_dir)),
    )
