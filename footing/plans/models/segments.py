"""Cluster customers by the median, spread and drift of their scores."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asc,
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    shiftright,
    sort_array,
    stddev_pop,
    struct,
    transform,
    when,
)

from footing.operators.parsing import with_pushdown_barrier
from footing.operators.quantiles import compute_median_and_mad
from footing.operators.regression import is_finite
from footing.operators.scores import settled_scores
from footing.operators.skew import skew_aware_join, target_rows_per_slice
from footing.operators.top_rows import top_n_per_group
from footing.sources import tables
from footing.sources.scratch import materialize, materialize_as_table

MIN_SCORES = 5
NUM_SEGMENTS = 4
FEATURES = ("median_score", "spread", "drift")

_DRIFT_SCORE_COUNT = 3
# K-means can converge to a poor local optimum, so fit once per seed and keep the best model.
_SEEDS = (1, 2)
# In standard deviations: centroids that move less than this have converged.
_CONVERGENCE_TOLERANCE = 0.01


def compute_customer_features(scores: DataFrame) -> DataFrame:
    """Compute :data:`FEATURES` per customer with enough scores, using medians to resist outliers."""
    scores = materialize(scores)
    score_counts = scores.groupBy("customer").count()
    is_hot_key = col("count") > target_rows_per_slice(scores.sparkSession, total_rows=0)
    hot_keys = materialize_as_table(score_counts.filter(is_hot_key).select("customer"))
    if hot_keys.isEmpty():
        return _compute_features_in_memory(scores)
    regular_scores, skewed_scores = (
        skew_aware_join(scores, hot_keys, ["customer"], how) for how in ("anti", "semi")
    )
    return _compute_features_in_memory(regular_scores).unionByName(
        _compute_features_in_slices(materialize(skewed_scores))
    )


def _compute_features_in_memory(scores: DataFrame) -> DataFrame:
    """Compute features in a single aggregation, for customers with too few scores to slice."""

    def array_median(values: Column) -> Column:
        sorted_values = sort_array(values)
        size = F.size(values)
        return (
            sorted_values[shiftright(size - 1, 1)] + sorted_values[shiftright(size, 1)]
        ) / 2

    history = sort_array(collect_list(struct("risk_time", "score")))["score"]
    score_array = col("scores")
    median = col("median_score")
    earliest, latest = (
        F.slice(score_array, start, _DRIFT_SCORE_COUNT)
        for start in (1, -_DRIFT_SCORE_COUNT)
    )
    customers = scores.groupBy("customer").agg(
        history.cast("array<double>").alias("scores")
    )
    customers = customers.filter(F.size(score_array) >= MIN_SCORES)
    return with_pushdown_barrier(
        customers, median_score=array_median(score_array)
    ).select(
        "customer",
        median,
        array_median(transform(score_array, lambda score: F.abs(score - median))).alias(
            "spread"
        ),
        (array_median(latest) - array_median(earliest)).alias("drift"),
    )


def _compute_features_in_slices(scores: DataFrame) -> DataFrame:
    def median_of_top_n(order: Column, output_column: str) -> DataFrame:
        top_rows = top_n_per_group(scores, "customer", [order], _DRIFT_SCORE_COUNT)
        return top_rows.groupBy("customer").agg(F.median("score").alias(output_column))

    return (
        compute_median_and_mad(scores, "customer", "score", MIN_SCORES)
        .join(median_of_top_n(asc("risk_time"), "at_first"), "customer")
        .join(median_of_top_n(desc("risk_time"), "at_last"), "customer")
        .selectExpr(
            "customer",
            "median AS median_score",
            "spread",
            "at_last - at_first AS drift",
        )
    )


def with_segment(features: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Cluster the standardised features and number the segments by ascending median score."""
    features = materialize(features)
    if features.isEmpty():
        return features.withColumn("segment", lit(0))
    vectors = features.withColumn(
        "features", array_to_vector(_standardise_features(features))
    )
    kmeans = KMeans(k=num_segments, tol=_CONVERGENCE_TOLERANCE, maxIter=50)
    models = [kmeans.setSeed(seed).fit(vectors) for seed in _SEEDS]
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    centroid_scores = [centroid[0] for centroid in best_model.clusterCenters()]
    cluster_order = sorted(range(len(centroid_scores)), key=centroid_scores.__getitem__)
    segment = array_position(lit(cluster_order), col("prediction")) - 1
    return best_model.transform(vectors).select(
        *features.columns, segment.cast("int").alias("segment")
    )


def customer_risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer with five or more scores to one of four k-means segments."""
    return with_segment(
        compute_customer_features(settled_scores(tables.score_records(spark, data_dir)))
    )


def _standardise_features(features: DataFrame) -> Column:
    """Scale features to mean 0 and variance 1. Constant features and non-finite values become 0."""
    finite_values = [when(is_finite(col(name)), col(name)) for name in FEATURES]
    stats = features.select(
        *(
            struct(avg(value), when(F.min(value) < F.max(value), stddev_pop(value)))
            for value in finite_values
        )
    ).first()
    return array(
        *(
            coalesce((value - lit(mean)) / lit(stddev), lit(0.0))
            for value, (mean, stddev) in zip(finite_values, stats, strict=True)
        )
    )
