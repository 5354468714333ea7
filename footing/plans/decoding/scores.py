"""Score feed decoding stages, from raw bytes to typed events."""

from pyspark.sql import DataFrame, SparkSession

from footing import schemas
from footing.operators.parsing import with_record_text
from footing.operators.scores import score_events, with_risk_time
from footing.sources import tables


def payload_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the key and payload of each score record as text."""
    return with_record_text(tables.score_records(spark, data_dir)).select(
        "key", "value"
    )


def score_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each score record into a typed event, with its risk date as a timestamp."""
    events = with_risk_time(score_events(tables.score_records(spark, data_dir)))
    return events.select(
        *schemas.POSITION_COLUMNS,
        "record_time",
        "customer",
        "score",
        "riskDate",
        "risk_time"
    )


def score_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the customer and score from each score record."""
    return score_events(tables.score_records(spark, data_dir)).select(
        "customer", "score"
    )
