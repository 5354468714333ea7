"""Forecast a customer's next score from their score history."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    greatest,
    least,
    lit,
    sort_array,
    when,
)

from footing.functions.times import to_micros, micros_between
from footing.operators.regression import LinearModel, fit_huber_regression
from footing.operators.scores import settled_scores
from footing.operators.timeline import Timeline, running_sum
from footing.sources import tables
from footing.sources.scratch import materialize_with_metrics

MIN_SCORES = 5
FEATURES = ("level", "last_offset", "mean_offset", "same_visit_offset")

_RECENT_SCORE_COUNT = 7
_MIN_HISTORY_SCORES = 3
_SAME_VISIT_MAX_GAP = timedelta(minutes=30)

# Clip offsets from the recent median so that one outlier does not distort later forecasts.
_MAX_SCORE_OFFSET = 6.0
# Clip scores to this magnitude before modelling to keep every feature finite.
_MAX_SCORE = 1e6


def with_history_features(scores: DataFrame) -> DataFrame:
    """Add ``score_no``, the customer's ``score_count`` and :data:`FEATURES` to each score.

    Features are computed from earlier scores only. ``level`` is the median of the recent scores.
    The rest are offsets from it: the previous score's offset, the mean recent offset, and the
    previous score's offset again if it is from the same visit, since scores within a visit are
    highly correlated.
    """
    clipped_score = greatest(least(col("score"), lit(_MAX_SCORE)), lit(-_MAX_SCORE))
    targets = scores.withColumn("target", clipped_score)
    running_count = running_sum(lit(1))
    lags = range(1, _RECENT_SCORE_COUNT + 1)
    history = (
        Timeline.of(targets, ["customer"], ["risk_time"], reach=_RECENT_SCORE_COUNT)
        .look_back(
            recent=lambda w: array(*(F.lag("target", lag).over(w) for lag in lags)),
            previous_score=F.lag("score").over,
            previous_time=F.lag("risk_time").over,
        )
        .accumulate(
            score_no=running_count,
            score_count=running_count.overall(),
            earlier_sum=running_sum(col("previous_score")),
        )
        .rows()
        .filter(col("score_no") > _MIN_HISTORY_SCORES)
        .withColumn(
            "known", least(col("score_no") - 1, lit(_RECENT_SCORE_COUNT)).cast("int")
        )
        .withColumn("ordered", sort_array("recent", asc=False))
        .withColumn(
            "level", expr("(ordered[(known - 1) div 2] + ordered[known div 2]) / 2")
        )
    )
    offsets = [
        expr(
            f"greatest(least(coalesce(recent[{index}] - level, 0), {_MAX_SCORE_OFFSET}),"
            f" -{_MAX_SCORE_OFFSET})"
        )
        for index in range(_RECENT_SCORE_COUNT)
    ]
    is_same_visit = micros_between("previous_time", "risk_time") <= to_micros(
        _SAME_VISIT_MAX_GAP
    )
    return history.select(
        *scores.columns,
        "target",
        "score_no",
        "score_count",
        (col("earlier_sum") / (col("score_no") - 1)).alias("earlier_mean"),
        "level",
        offsets[0].alias("last_offset"),
        (sum(offsets) / col("known")).alias("mean_offset"),
        when(is_same_visit, offsets[0]).otherwise(0.0).alias("same_visit_offset"),
    )


def forecast_latest_scores(scores: DataFrame) -> DataFrame:
    """Hold out each customer's latest score, train on the rest, and forecast the held-out score."""
    is_holdout = (col("score_no") == col("score_count")) & (
        col("score_count") >= MIN_SCORES
    )
    examples, metrics = materialize_with_metrics(
        with_history_features(scores), trainable=count_if(~is_holdout)
    )
    model = LinearModel(0.0, {"level": 1.0})
    if metrics["trainable"]:
        # Weight customers about equally, since a shared login's history represents no one person.
        sample_weight = 1 / col("score_count")
        model = fit_huber_regression(
            examples.filter(~is_holdout), FEATURES, "target", model, sample_weight
        )
    return examples.filter(is_holdout).select(
        "customer",
        "risk_time",
        col("score").alias("actual_score"),
        col("earlier_mean").alias("baseline_score"),
        model.prediction().alias("predicted_score"),
    )


def next_score_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest score, its forecast and the mean of their earlier scores."""
    return forecast_latest_scores(settled_scores(tables.score_records(spark, data_dir)))
