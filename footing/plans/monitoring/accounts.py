"""Approximate customer activity metrics, computed with sketches to avoid shuffling every email."""

from datetime import date
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    sequence,
    when,
    xxhash64,
)

from footing.functions.times import utc_date, utc_monday
from footing.operators.scores import parse_customer_scores
from footing.sources import tables
from footing.sources.keyed_table import KeyedTable
from footing.sources.scratch import new_scratch_path

TRAILING_DAYS = 30
HEAVY_HITTER_SHARE = 0.01

# 2**14 registers take 16 kB at most and have a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

_DAILY_SKETCH_SCHEMA = "record_day date, scores bigint, customers binary"


def write_daily_sketches(scores: DataFrame, path: str) -> DataFrame:
    """Upsert a mergeable HLL sketch of each day's customers and return all stored sketches.

    Existing sketches for the days in ``scores`` are replaced.
    """
    # Hash first so that an empty customer is counted; the sketch itself skips empty strings.
    sketches = scores.groupBy(utc_date("record_time").alias("record_day")).agg(
        count("*").alias("scores"),
        hll_sketch_agg(xxhash64("customer"), _HLL_LG_CONFIG_K).alias("customers"),
    )
    table = KeyedTable(scores.sparkSession, path, _DAILY_SKETCH_SCHEMA, ["record_day"])
    table.merge(sketches, "sketches")
    return table.read()


def estimate_distinct_customers(
    sketches: DataFrame, start_date: date, end_date: date
) -> int:
    """Estimate the number of distinct customers in an inclusive date range."""
    sketches_in_range = sketches.filter(col("record_day").between(start_date, end_date))
    return sketches_in_range.agg(
        hll_sketch_estimate(hll_union_agg("customers"))
    ).first()[0]


def estimate_trailing_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers for each stored day and the 30-day window ending on it."""
    day_offset = explode(sequence(lit(0), lit(TRAILING_DAYS - 1)))
    is_same_day = col("age") == 0
    return (
        sketches.withColumn("age", day_offset)
        .groupBy(date_add("record_day", "age").alias("record_day"))
        .agg(
            F.max(when(is_same_day, col("scores"))).alias("scores"),
            F.max(when(is_same_day, hll_sketch_estimate("customers"))).alias(
                "customers_day"
            ),
            hll_sketch_estimate(hll_union_agg("customers")).alias("customers_30d"),
        )
        .filter("scores IS NOT NULL")
    )


def find_heavy_hitters(
    scores: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return all customers with ``min_share`` of a week's scores, and none with under half of that.

    A frequent-items sketch that tracks m items has an error below 4/m of the row count. With
    m = 32/min_share that is an eighth of ``min_share``, so a reporting threshold of three quarters
    of ``min_share`` is safe.
    """
    top_k = ceil(2 / min_share)
    max_items_tracked = ceil(32 / min_share)
    weekly_top_k = scores.groupBy(utc_monday("record_time").alias("week_start")).agg(
        count("*").alias("week_scores"),
        expr(f"approx_top_k(customer, {top_k}, {max_items_tracked}) AS busiest"),
    )
    return (
        weekly_top_k.select("*", inline("busiest").alias("customer", "scores_estimate"))
        .filter(col("scores_estimate") >= 0.75 * min_share * col("week_scores"))
        .select("week_start", "customer", "week_scores", "scores_estimate")
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of customers scored on each day and in its trailing 30 days."""
    scores = parse_customer_scores(tables.score_records(spark, data_dir))
    return estimate_trailing_customers(
        write_daily_sketches(scores, new_scratch_path(spark, "sketches"))
    )


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts, such as shared logins, that send 1% or more of a week's scores."""
    return find_heavy_hitters(
        parse_customer_scores(tables.score_records(spark, data_dir))
    )
