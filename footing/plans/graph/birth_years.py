"""Score aggregates by the birth year in each customer's latest profile."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    countDistinct,
    date_format,
    desc,
    floor,
    percentile_approx,
    stddev_samp,
    trunc,
    when,
    year,
)

from footing import schemas
from footing.functions.text import year_number
from footing.functions.times import utc_date
from footing.operators.latest import get_latest_per_key
from footing.operators.profiles import with_latest_birth_year
from footing.operators.quantiles import median, with_cumulative_counts, value_counts
from footing.operators.scores import (
    parse_complete_scores,
    parse_customer_scores,
    settled_scores,
)
from footing.operators.top_rows import top_n_with_group_size
from footing.sources import tables
from footing.sources.scratch import materialize

FOLLOW_UP_TOP_N = 10
MAX_AGE = 119
PERCENTILE_BANDS = (5, 25, 50, 75, 95)

# Limits the rank error of an approximate percentile to 0.1% of the group size.
_RANK_ACCURACY = 1000


def compute_birth_year_stats(points: DataFrame) -> DataFrame:
    """Compute score counts, mean, standard deviation, min, max and exact median per birth year."""
    points = materialize(points.select("birthYear", "customer", "score"))
    summary_stats = points.groupBy("birthYear").agg(
        countDistinct("customer").alias("customers"),
        count("*").alias("scores"),
        avg("score").alias("mean_score"),
        stddev_samp("score").alias("stddev_score"),
    )
    cumulative_counts = with_cumulative_counts(
        value_counts(points, ["birthYear"], col("score")), ["birthYear"]
    )
    order_stats = cumulative_counts.groupBy("birthYear").agg(
        F.min("value").alias("min_score"),
        median().alias("median_score"),
        F.max("value").alias("max_score"),
    )
    return summary_stats.join(order_stats, "birthYear")


def compute_age_month_stats(
    deduped_scores: DataFrame, change_records: DataFrame
) -> DataFrame:
    """Cube scores by age band and month, labelling subtotals and the grand total ``all``."""
    month = trunc(utc_date("risk_time"), "month").alias("month")
    customer_months = deduped_scores.groupBy("customer", month).agg(
        count("*").alias("scores"), F.sum("score").alias("score_sum")
    )
    age = year("month") - year_number(col("birthYear"))
    decade = floor(age / 10) * 10
    age_band = when(age.between(0, MAX_AGE), concat_ws("-", decade, decade + 9))
    dimensions = {
        "age_band": age_band.otherwise("unknown"),
        "risk_month": date_format("month", "yyyy-MM"),
    }
    return (
        with_latest_birth_year(customer_months, change_records, "left")
        .withColumns(dimensions)
        .cube(*dimensions)
        .agg(
            F.sum("scores").alias("scores"),
            countDistinct("customer").alias("customers"),
            (F.sum("score_sum") / F.sum("scores")).alias("mean_score"),
        )
        .fillna("all")
    )


def get_top_current_scores(
    scores: DataFrame, change_records: DataFrame, top_n: int = FOLLOW_UP_TOP_N
) -> DataFrame:
    """Return the ``top_n`` customers per birth year by latest score, with the group size as ``peers``."""
    latest_scores = get_latest_per_key(
        scores, ["customer"], ["risk_time", *schemas.FEED_ORDER_COLUMNS]
    )
    points = with_latest_birth_year(
        latest_scores.drop(*schemas.FEED_ORDER_COLUMNS), change_records
    )
    top_customers = top_n_with_group_size(
        points, "birthYear", [desc("score"), "customer"], top_n
    )
    return top_customers.selectExpr(
        "birthYear", "place", "customer", "score", "risk_time", "group_size AS peers"
    )


def estimate_score_percentiles(points: DataFrame) -> DataFrame:
    """Compute approximate score percentiles per birth year using mergeable quantile sketches."""
    quantiles = [percent / 100 for percent in PERCENTILE_BANDS]
    estimates = points.groupBy("birthYear").agg(
        count("*").alias("scores"),
        percentile_approx("score", quantiles, _RANK_ACCURACY).alias("bands"),
    )
    percentile_columns = [
        col("bands")[index].alias(f"p{percent:02d}")
        for index, percent in enumerate(PERCENTILE_BANDS)
    ]
    return estimates.select("birthYear", "scores", *percentile_columns)


def risk_by_birth_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the distribution of deduplicated scores for each birth year."""
    deduped_scores = settled_scores(tables.score_records(spark, data_dir))
    changes = tables.change_records(spark, data_dir)
    return compute_birth_year_stats(with_latest_birth_year(deduped_scores, changes))


def risk_by_age_and_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deduplicated scores by age band and month, including totals."""
    deduped_scores = settled_scores(tables.score_records(spark, data_dir))
    return compute_age_month_stats(
        deduped_scores, tables.change_records(spark, data_dir)
    )


def top_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten customers with the highest current score in each birth year, for follow-up."""
    scores = parse_complete_scores(tables.score_records(spark, data_dir))
    return get_top_current_scores(scores, tables.change_records(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate score percentiles per birth year, for plotting as bands on the graph."""
    scores = parse_customer_scores(tables.score_records(spark, data_dir)).filter(
        "score IS NOT NULL"
    )
    return estimate_score_percentiles(
        with_latest_birth_year(scores, tables.change_records(spark, data_dir))
    )
