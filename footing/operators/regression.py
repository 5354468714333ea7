"""Linear regression that is robust to outlier labels, such as scores entered ten times too large."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

# The loss is quadratic for residuals up to this many score points, and linear beyond that.
_HUBER_DELTA = 1.0

# Just enough regularization to keep the system solvable with collinear features.
_RIDGE_PENALTY = 1e-6


@dataclass(frozen=True)
class LinearModel:
    intercept: float
    weights: dict[str, float]

    def prediction(self) -> Column:
        """Return the prediction as a column expression over the feature columns."""
        terms = (weight * col(feature) for feature, weight in self.weights.items())
        return sum(terms, lit(self.intercept))


def fit_huber_regression(
    training_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    initial_model: LinearModel,
    sample_weight: Column | None = None,
    passes: int = 2,
) -> LinearModel:
    """Approximately minimize the Huber loss using iteratively reweighted least squares (IRLS).

    ``training_df`` must be non-empty and finite, and should be materialized. Each pass reduces
    it to the normal equations, whose size depends only on the number of features.
    """
    assembled = VectorAssembler(
        inputCols=list(feature_cols), outputCol="_features"
    ).transform(training_df)
    estimator = LinearRegression(
        featuresCol="_features",
        labelCol=label_col,
        weightCol="_weight",
        regParam=_RIDGE_PENALTY,
    )
    model = initial_model
    for _ in range(passes):
        clamped_residual = greatest(
            F.abs(col(label_col) - model.prediction()), lit(_HUBER_DELTA)
        )
        weight = (
            lit(1.0) if sample_weight is None else sample_weight
        ) / clamped_residual
        fitted = estimator.fit(assembled.withColumn("_weight", weight))
        coefficients = dict(
            zip(feature_cols, fitted.coefficients.toArray().tolist(), strict=True)
        )
        model = LinearModel(fitted.intercept, coefficients)
    return model


def is_finite(value: Column) -> Column:
    return F.abs(value) < float("inf")
