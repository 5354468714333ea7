"""Linear regression of risk score on birth year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit

from footing.functions.text import year_number
from footing.operators.profiles import with_latest_birth_year
from footing.operators.scores import settled_scores
from footing.sources import tables
from footing.sources.scratch import materialize

PLAUSIBLE_BIRTH_YEARS = (1900, 2024)


def predict_score_by_birth_year(
    scores: DataFrame, change_records: DataFrame
) -> DataFrame:
    """Regress the customers' mean scores on birth year and add each customer's fitted value.

    Customers are weighted equally, so a high-volume shared login does not bias the fit.
    """
    mean_scores = scores.groupBy("customer").agg(avg("score").alias("mean_score"))
    customers = materialize(
        with_latest_birth_year(mean_scores, change_records)
        .select(
            "customer", year_number(col("birthYear")).alias("birth_year"), "mean_score"
        )
        .filter(col("birth_year").between(*PLAUSIBLE_BIRTH_YEARS))
    )
    fit = customers.selectExpr(
        "if(min(birth_year) < max(birth_year), regr_slope(mean_score, birth_year), 0D) AS slope",
        "avg(birth_year) AS year",
        "avg(mean_score) AS score",
    ).first()
    expected_score = lit(fit.score) + fit.slope * (col("birth_year") - lit(fit.year))
    return customers.withColumns(
        {"expected_score": expected_score, "slope": lit(fit.slope)}
    )


def score_age_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's mean score and the expected score for their birth year."""
    scores = settled_scores(tables.score_records(spark, data_dir))
    return predict_score_by_birth_year(scores, tables.change_records(spark, data_dir))
