"""Moving averages of each customer's deduplicated scores."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import avg, col, count, lag, lit, pmod, unix_micros

from footing.functions.times import to_micros, time_bucket_index
from footing.operators.as_of import as_of_join
from footing.operators.scores import settled_scores
from footing.operators.skew import skew_aware_join
from footing.operators.timeline import Timeline, running_sum
from footing.sources import tables
from footing.sources.scratch import materialize, materialize_as_table

WEEK = timedelta(hours=168)

# Approximate per-customer row limit for a plain window, which re-aggregates its frame for each row.
_SHORT_HISTORY_MAX_ROWS = 1000

# Large enough that a history a few times over the limit is not misclassified as short.
_SAMPLES_PER_SHORT_HISTORY = 20


def with_moving_averages(deduped_scores: DataFrame) -> DataFrame:
    """Add the columns from :func:`with_last_four_stats` and :func:`with_last_week_stats`.

    Those functions handle skew by splitting hot keys, which takes three shuffles. Short histories
    need only one. Hot keys are detected by sampling, which affects routing but not the results.
    """
    deduped_scores = materialize(deduped_scores)
    sample = deduped_scores.sample(
        _SAMPLES_PER_SHORT_HISTORY / _SHORT_HISTORY_MAX_ROWS, seed=0
    )
    hot_key_counts = (
        sample.groupBy("customer")
        .count()
        .filter(col("count") > _SAMPLES_PER_SHORT_HISTORY)
    )
    hot_keys = materialize_as_table(hot_key_counts.select("customer"))
    short_histories, long_histories = (
        skew_aware_join(deduped_scores, hot_keys, ["customer"], how)
        for how in ("anti", "semi")
    )
    return _with_single_window_stats(short_histories).unionByName(
        with_last_week_stats(with_last_four_stats(long_histories))
    )


def with_last_four_stats(deduped_scores: DataFrame) -> DataFrame:
    """Add ``score_change`` (the difference from the previous score) and ``mean_last_4``."""
    return (
        Timeline.of(deduped_scores, ["customer"], ["risk_time"], reach=3)
        .look_back(score_change=_score_change, mean_last_4=_mean_last_4)
        .rows()
    )


def with_last_week_stats(deduped_scores: DataFrame) -> DataFrame:
    """Add ``scores_7d`` and ``mean_7d`` over the trailing seven days, including the current score.

    Spark re-aggregates a sliding range frame for every row, which is quadratic for a hot key.
    Instead, time is split into one-week blocks. Each window is a prefix of its own block plus a
    suffix of the previous block, so it can be computed from two running sums without subtraction.
    """
    score_sum = running_sum(col("addend"))
    score_count = running_sum(col("one"))
    block = time_bucket_index("risk_time", WEEK)
    block_offset = pmod(unix_micros("risk_time"), to_micros(WEEK))
    helper_columns = {
        "addend": col("score").cast("double"),
        "one": lit(1),
        "block": block,
    }
    prefix_sums = (
        Timeline.of(
            deduped_scores.withColumns(helper_columns),
            ["customer", "block"],
            ["risk_time"],
        )
        .accumulate(own_sum=score_sum, own_count=score_count)
        .rows()
    )
    # Negate the offsets so the as-of join sums the rows with a later offset in the previous block.
    current_block = prefix_sums.drop("addend", "one").withColumn(
        "back", -block_offset - 1
    )
    previous_block = prefix_sums.select(
        "customer", "addend", "one", "block", (-block_offset).alias("back")
    )
    previous_block = previous_block.withColumn("block", col("block") + 1)
    window_sums = as_of_join(
        current_block,
        previous_block,
        ["customer", "block"],
        "back",
        old_sum=score_sum,
        old_count=score_count,
    )
    return window_sums.selectExpr(
        *deduped_scores.columns,
        "own_count + coalesce(old_count, 0) AS scores_7d",
        "(own_sum + coalesce(old_sum, 0)) / scores_7d AS mean_7d",
    )


def score_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated scores with per-customer four-score and seven-day moving averages."""
    return with_moving_averages(settled_scores(tables.score_records(spark, data_dir)))


def _with_single_window_stats(deduped_scores: DataFrame) -> DataFrame:
    """Add all four moving-window columns using a single sort of each customer's scores."""
    customer_window = Window.partitionBy("customer").orderBy("_micros")
    week_window = customer_window.rangeBetween(1 - to_micros(WEEK), Window.currentRow)
    return deduped_scores.withColumn("_micros", unix_micros("risk_time")).select(
        *deduped_scores.columns,
        _score_change(customer_window).alias("score_change"),
        _mean_last_4(customer_window).alias("mean_last_4"),
        count("*").over(week_window).alias("scores_7d"),
        avg("score").over(week_window).alias("mean_7d"),
    )


def _score_change(recent: WindowSpec) -> Column:
    score = col("score").cast("double")
    return score - lag("score").over(recent).cast("double")


def _mean_last_4(recent: WindowSpec) -> Column:
    return avg("score").over(recent.rowsBetween(-3, 0))
