"""Parse change feed records into store writes."""

from base64 import b64encode

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, posexplode

from footing import schemas
from footing.functions.text import decode_base64, base64_text, utf8_text
from footing.operators.parsing import with_pushdown_barrier, with_json_object


def parse_store_writes(
    records: DataFrame, schema_ddl: str = schemas.ENVELOPE_SCHEMA
) -> DataFrame:
    """Add the parsed ``envelope`` (null if malformed) and its base64-decoded key, ``set_name``."""
    parsed = with_json_object(
        records, "_envelope", utf8_text(col("record_value")), schema_ddl
    )
    return with_pushdown_barrier(
        parsed, envelope=col("_envelope"), set_name=base64_text(col("_envelope.key"))
    ).drop("_envelope")


def filter_writes_to_set(
    records: DataFrame, set_name: str, schema_ddl: str = schemas.ENVELOPE_SCHEMA
) -> DataFrame:
    """Return the store writes whose key is exactly ``set_name``."""
    writes = parse_store_writes(
        records.filter(_may_contain_set_name(set_name)), schema_ddl
    )
    return writes.filter(col("set_name") == set_name)


def first_encoded_member() -> Column:
    """Return the first member of a store write, still base64-encoded, or null if it has none."""
    return expr("get(envelope.zSetEntries, 0).element")


def explode_members(writes: DataFrame) -> DataFrame:
    """Explode to one row per member, with ``member_no``, ``member`` (bytes) and ``member_score``."""
    entries = writes.select(
        "*", posexplode("envelope.zSetEntries").alias("member_no", "_entry")
    )
    return with_pushdown_barrier(
        entries,
        member=decode_base64(col("_entry.element")),
        member_score=col("_entry.score"),
    ).drop("_entry")


def _may_contain_set_name(set_name: str) -> Column:
    """Build a substring prefilter that skips JSON parsing for most writes to other keys.

    A payload for this set contains the base64 encoding of the name's complete three-byte groups,
    unless it uses JSON escapes, so payloads containing a backslash also pass.
    """
    name_bytes = set_name.encode()
    encoded_prefix = b64encode(name_bytes[: len(name_bytes) // 3 * 3]).decode()
    payload = col("record_value").cast("string")
    return payload.contains(encoded_prefix) | payload.contains("\\")
