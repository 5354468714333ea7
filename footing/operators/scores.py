"""Parse score feed records into typed events and deduplicated scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from footing import schemas
from footing.functions.text import utf8_text
from footing.functions.times import iso_instant
from footing.operators.latest import get_latest_per_key
from footing.operators.parsing import with_pushdown_barrier, with_json_object

# The timestamp comes first: it is nearly unique, so sort-based aggregation rarely compares emails.
SCORE_KEY = ("risk_time", "customer")


def score_events(records: DataFrame) -> DataFrame:
    """Add ``customer``, ``score`` and ``riskDate`` to every record, null if they cannot be parsed.

    ``is_object`` indicates whether the payload is exactly one valid JSON object.
    """
    payload = utf8_text(col("record_value"))
    events = with_json_object(records, "_event", payload, schemas.SCORE_EVENT_SCHEMA)
    return with_pushdown_barrier(
        events,
        customer=col("_event.customer"),
        score=col("_event.score"),
        riskDate=col("_event.riskDate"),
        is_object=col("_event").isNotNull(),
    ).drop("_event")


def with_risk_time(events: DataFrame) -> DataFrame:
    """Add ``risk_time``, the timestamp parsed from ``riskDate``."""
    return with_pushdown_barrier(events, risk_time=iso_instant(col("riskDate")))


def parse_customer_scores(records: DataFrame) -> DataFrame:
    """Return the events with a non-null customer. The score may be null."""
    events = score_events(records).filter("customer IS NOT NULL")
    return events.select("customer", "score", *schemas.FEED_ORDER_COLUMNS)


def parse_complete_scores(
    records: DataFrame, keep: Sequence[str] = schemas.FEED_ORDER_COLUMNS
) -> DataFrame:
    """Return the events with a non-null customer, score and risk time, including duplicates.

    ``keep`` lists the input columns to pass through.
    """
    events = with_risk_time(score_events(records))
    complete_events = events.filter(
        "customer IS NOT NULL AND score IS NOT NULL AND risk_time IS NOT NULL"
    )
    return complete_events.select("customer", "risk_time", "score", *keep)


def deduplicate_scores(scores: DataFrame) -> DataFrame:
    """Keep the latest score per customer and risk time, dropping retries and superseded values."""
    return get_latest_per_key(scores, SCORE_KEY, schemas.FEED_ORDER_COLUMNS)


def settled_scores(records: DataFrame) -> DataFrame:
    """Parse the records and return the latest ``score`` per ``customer`` and ``risk_time``."""
    return deduplicate_scores(parse_complete_scores(records)).select(
        "customer", "risk_time", "score"
    )
