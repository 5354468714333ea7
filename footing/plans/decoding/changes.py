"""Change feed decoding stages, from envelope to birth year, for tracing where a profile is dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

from footing import schemas
from footing.functions.text import base64_text, utf8_text
from footing.operators.envelopes import (
    first_encoded_member,
    parse_store_writes,
    filter_writes_to_set,
    explode_members,
)
from footing.operators.profiles import parse_customer_writes, parse_profile_saves
from footing.sources import tables


def change_feed_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each store write's envelope into columns, which are null for malformed records."""
    writes = parse_store_writes(
        tables.change_records(spark, data_dir), schemas.FULL_ENVELOPE_SCHEMA
    )
    return writes.selectExpr(
        *schemas.POSITION_COLUMNS,
        "envelope.key AS set_key",
        "set_name",
        "envelope.value",
        "envelope.expiredType",
        "envelope.expiredValue",
        "envelope.existType",
        "envelope.ch",
        "envelope.incr",
        "array_size(envelope.zSetEntries) AS members",
        "get(envelope.zSetEntries, 0).element AS first_element",
        "get(envelope.zSetEntries, 0).score AS first_score",
    )


def set_name_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and decoded key of each store write."""
    writes = parse_store_writes(tables.change_records(spark, data_dir), "key string")
    return writes.selectExpr("envelope.key AS set_key", "set_name")


def set_member_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member written to any sorted set, decoded as UTF-8 text where valid."""
    members = explode_members(
        parse_store_writes(tables.change_records(spark, data_dir))
    )
    return members.select(
        *schemas.POSITION_COLUMNS,
        "set_name",
        "member_no",
        utf8_text(col("member")).alias("member_text"),
        octet_length("member").alias("member_bytes"),
        "member_score",
    )


def first_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the base64-encoded first member of each write to the customer set."""
    writes = filter_writes_to_set(
        tables.change_records(spark, data_dir), schemas.CUSTOMER_SET_NAME
    )
    return writes.select(first_encoded_member().alias("encoded"))


def member_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the first member of each write to the customer set as text."""
    return first_member(spark, data_dir).select(
        base64_text(col("encoded")).alias("member_json")
    )


def profile_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the profile in each write to the customer set, including invalid profiles."""
    return parse_customer_writes(tables.change_records(spark, data_dir)).select(
        *schemas.PROFILE_FIELDS
    )


def usable_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved profiles that have an email and a birth date."""
    profile_saves = parse_profile_saves(tables.change_records(spark, data_dir))
    return profile_saves.select(
        *schemas.POSITION_COLUMNS, "record_time", *schemas.PROFILE_FIELDS, "birthYear"
    )


def birth_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the email and birth year of each usable profile."""
    return parse_profile_saves(tables.change_records(spark, data_dir)).select(
        "email", "birthYear"
    )
