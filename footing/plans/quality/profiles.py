"""Find profiles that reach the graph with an invalid birth year, and those that the jobs skip."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    when,
)

from footing import schemas
from footing.functions.text import base64_text, birth_year, year_number
from footing.functions.times import utc_date
from footing.operators.envelopes import filter_writes_to_set
from footing.operators.profiles import (
    filter_valid_profiles,
    parse_profile_saves,
    with_profile,
)
from footing.operators.skew import skew_aware_join
from footing.sources import tables
from footing.sources.scratch import materialize

MIN_BIRTH_YEAR = 1900

# Envelopes store their member list under two field names that differ only in case. Column names
# are case-insensitive, so a cast renames both fields by position before either is referenced.
_DUAL_ENTRIES_ENVELOPE_SCHEMA = (
    f"{schemas.ENVELOPE_SCHEMA}, zsetEntries {schemas.SET_ENTRIES_SCHEMA}"
)
_ENTRY_LISTS_SCHEMA = f"struct<key string, main {schemas.SET_ENTRIES_SCHEMA}, spare {schemas.SET_ENTRIES_SCHEMA}>"


def validate_birth_dates(saves: DataFrame) -> DataFrame:
    """Return the ``status`` of each distinct email and birth date, and the parsed date if ``ok``."""
    birth_day = col("birthDay")
    parsed_date = birth_day.try_cast("date")
    status = (
        when(~birth_day.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), "bad_format")
        .when(year_number(col("birthYear")) < MIN_BIRTH_YEAR, "too_early")
        .when(parsed_date.isNull(), "no_such_day")
        .when(parsed_date > utc_date("first_saved"), "future")
        .otherwise("ok")
    )
    return (
        saves.groupBy("email", "birthDay")
        .agg(count("*").alias("saves"), F.min("record_time").alias("first_saved"))
        .withColumn("birthYear", birth_year(birth_day))
        .withColumn("status", status)
        .withColumn("birth_date", when(col("status") == "ok", parsed_date))
        .drop("first_saved")
    )


def recover_skipped_profiles(records: DataFrame) -> DataFrame:
    """Return valid profiles that follow a list's first member or appear only in the fallback list.

    ``lost`` flags emails that have no other profile save, so their scores never match.
    """
    writes = filter_writes_to_set(
        records, schemas.CUSTOMER_SET_NAME, _DUAL_ENTRIES_ENVELOPE_SCHEMA
    )
    entry_lists = writes.select(
        *schemas.FEED_ORDER_COLUMNS,
        col("envelope").cast(_ENTRY_LISTS_SCHEMA).alias("lists"),
    )
    has_main_entries = coalesce(array_size("lists.main"), lit(0)) > 0
    selected_list = when(has_main_entries, col("lists.main")).otherwise(
        col("lists.spare")
    )
    entries = entry_lists.select(
        "*", posexplode(selected_list).alias("member_no", "entry")
    )
    profiles = filter_valid_profiles(
        with_profile(entries, base64_text(col("entry.element")))
    )
    is_read = (has_main_entries & (col("member_no") == 0)).alias("is_read")
    profiles = materialize(
        profiles.select(
            "email", "birthYear", *schemas.FEED_ORDER_COLUMNS, "member_no", is_read
        )
    )

    skipped = (
        profiles.filter("NOT is_read")
        .distinct()
        .groupBy("email", "birthYear")
        .agg(count("*").alias("entries"), F.min("record_time").alias("first_seen"))
    )
    ingested_emails = profiles.filter("is_read").select("email", "is_read").distinct()
    return skew_aware_join(skipped, ingested_emails, ["email"], "left").select(
        *skipped.columns, col("is_read").isNull().alias("lost")
    )


def birth_day_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly validate the format and plausibility of every saved birth date."""
    return validate_birth_dates(
        parse_profile_saves(tables.change_records(spark, data_dir))
    )


def skipped_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profiles that the jobs skip by reading only the first member of the main list."""
    return recover_skipped_profiles(tables.change_records(spark, data_dir))
