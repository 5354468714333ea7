"""Detect schema drift by profiling the fields and JSON types present in the payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    create_map,
    lit,
    lower,
    schema_of_variant,
    substring_index,
)
from pyspark.sql.types import StructType

from footing import schemas
from footing.functions.text import utf8_text
from footing.operators.parsing import parse_json_objects
from footing.sources import tables

_DECLARED_SCHEMAS = {
    "change_feed": schemas.ENVELOPE_SCHEMA,
    "score_feed": schemas.SCORE_EVENT_SCHEMA,
}

# Maps Spark type names to JSON types. Any other type is treated as a number.
_JSON_TYPES = {
    "string": "string",
    "boolean": "boolean",
    "array": "array",
    "object": "object",
    "void": "null",
}


def profile_json_fields(records: DataFrame) -> DataFrame:
    """Return record counts and first/last seen times per ``feed``, top-level field and JSON type."""
    payloads = parse_json_objects(records, "payload", utf8_text(col("record_value")))
    exploded_payload = records.sparkSession.tvf.variant_explode(col("payload").outer())
    fields = payloads.lateralJoin(exploded_payload)
    type_name = lower(substring_index(schema_of_variant("value"), "<", 1))
    json_type_map = create_map(
        *(lit(name) for pair in _JSON_TYPES.items() for name in pair)
    )
    json_type = coalesce(json_type_map[type_name], lit("number"))
    grouped_fields = fields.groupBy(
        "feed", col("key").alias("field_name"), json_type.alias("json_type")
    )
    return grouped_fields.agg(
        count("*").alias("records"),
        F.min("record_time").alias("first_seen"),
        F.max("record_time").alias("last_seen"),
    ).withColumn(
        "declared",
        concat_ws(" ", "feed", "json_type", "field_name").isin(_list_declared_fields()),
    )


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each field and JSON type in the two feeds, and whether the jobs' schemas declare it."""
    return profile_json_fields(tables.read_all_records(spark, data_dir))


def _list_declared_fields() -> list[str]:
    return [
        f"{feed} {_JSON_TYPES.get(field.dataType.typeName(), 'number')} {field.name}"
        for feed, schema in _DECLARED_SCHEMAS.items()
        for field in StructType.fromDDL(schema)
    ]
