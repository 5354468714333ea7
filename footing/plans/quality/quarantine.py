"""Validate the feeds. Rejected records keep their raw bytes so they can be fixed and replayed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from footing import schemas
from footing.functions.text import decode_base64, utf8_text
from footing.operators.envelopes import first_encoded_member, parse_store_writes
from footing.operators.profiles import filter_valid_profiles, with_profile
from footing.operators.scores import score_events, with_risk_time
from footing.sources import tables
from footing.sources.scratch import materialize, new_scratch_path
from footing.sources.sinks import FolderSink, Sink

_CHANGE_REJECT_REASON_SQL = f"""
    CASE WHEN coalesce(octet_length(record_value), 0) = 0 THEN 'empty_payload'
         WHEN envelope IS NULL THEN 'bad_json'
         WHEN set_name IS NULL THEN 'bad_key'
         WHEN set_name <> '{schemas.CUSTOMER_SET_NAME}' THEN NULL
         WHEN coalesce(array_size(envelope.zSetEntries), 0) = 0 THEN 'no_member'
         WHEN member IS NULL THEN 'bad_element'
         WHEN NOT is_profile THEN 'bad_profile'
         WHEN email IS NULL THEN 'no_email'
         WHEN birthDay IS NULL THEN 'no_birth_day' END
"""

_SCORE_REJECT_REASONS_SQL = """
    CASE WHEN coalesce(octet_length(record_value), 0) = 0 THEN 'empty_payload'
         WHEN NOT is_object THEN 'bad_json'
         WHEN customer IS NULL OR score IS NULL OR risk_time IS NULL THEN concat_ws(',',
             if(customer IS NULL, 'no_customer', NULL),
             if(score IS NULL, 'no_score', NULL),
             if(risk_time IS NULL, 'bad_date', NULL)) END
"""


def quarantine_changes(
    records: DataFrame, accepted_sink: Sink, quarantine_sink: Sink, batch_label: str
) -> None:
    """Write valid profiles to ``accepted_sink`` and invalid records to ``quarantine_sink``.

    Quarantined records include a ``reason``. Parseable writes to other keys go to neither sink.
    Rerunning with the same ``batch_label`` overwrites that batch.
    """
    is_customer_write = col("set_name") == schemas.CUSTOMER_SET_NAME
    writes = parse_store_writes(records).withColumn(
        "member", when(is_customer_write, decode_base64(first_encoded_member()))
    )
    validated = with_profile(writes, utf8_text(col("member"))).select(
        *records.columns,
        *schemas.PROFILE_FIELDS,
        expr(_CHANGE_REJECT_REASON_SQL).alias("reason"),
    )
    valid_rows = _quarantine_invalid_rows(
        validated, records.columns, "reason", quarantine_sink, batch_label
    )
    profiles = filter_valid_profiles(
        valid_rows.select(*schemas.PROFILE_FIELDS, *schemas.FEED_ORDER_COLUMNS)
    )
    accepted_sink.write_batch(profiles, batch_label)


def quarantine_scores(
    records: DataFrame, accepted_sink: Sink, quarantine_sink: Sink, batch_label: str
) -> None:
    """Write complete scores to ``accepted_sink`` and all other records to ``quarantine_sink``.

    Quarantined records list all their ``reasons``. Rerunning with the same ``batch_label``
    overwrites that batch.
    """
    validated = with_risk_time(score_events(records)).select(
        *records.columns,
        "customer",
        "score",
        "risk_time",
        expr(_SCORE_REJECT_REASONS_SQL).alias("reasons"),
    )
    valid_rows = _quarantine_invalid_rows(
        validated, records.columns, "reasons", quarantine_sink, batch_label
    )
    scores = valid_rows.select(
        "customer", "score", "risk_time", *schemas.FEED_ORDER_COLUMNS
    )
    accepted_sink.write_batch(scores, batch_label)


def change_feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed change records and customer writes with no valid profile, with the reason."""
    accepted_sink, quarantine_sink = _create_temp_sinks(spark)
    quarantine_changes(
        tables.change_records(spark, data_dir), accepted_sink, quarantine_sink, "all"
    )
    rejected = quarantine_sink.read(spark, f"{schemas.RECORD_SCHEMA}, reason string")
    return rejected.select(*schemas.POSITION_COLUMNS, "reason")


def score_feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incomplete score records, each with all of its rejection reasons."""
    accepted_sink, quarantine_sink = _create_temp_sinks(spark)
    quarantine_scores(
        tables.score_records(spark, data_dir), accepted_sink, quarantine_sink, "all"
    )
    rejected = quarantine_sink.read(spark, f"{schemas.RECORD_SCHEMA}, reasons string")
    return rejected.select(*schemas.POSITION_COLUMNS, "reasons")


def _quarantine_invalid_rows(
    validated: DataFrame,
    record_columns: list[str],
    reason_column: str,
    quarantine_sink: Sink,
    batch_label: str,
) -> DataFrame:
    """Quarantine rows with a non-null ``reason_column`` and return the rest, parsing only once."""
    is_invalid = col(reason_column).isNotNull()
    validated = materialize(
        validated.withColumns(
            {
                name: when(is_invalid, col(name))
                for name in ("record_key", "record_value")
            }
        )
    )
    quarantine_sink.write_batch(
        validated.filter(is_invalid).select(*record_columns, reason_column), batch_label
    )
    return validated.filter(~is_invalid)


def _create_temp_sinks(spark: SparkSession) -> tuple[FolderSink, FolderSink]:
    scratch_dir = new_scratch_path(spark, "validation")
    return FolderSink(f"{scratch_dir}/accepted"), FolderSink(
        f"{scratch_dir}/quarantine"
    )
