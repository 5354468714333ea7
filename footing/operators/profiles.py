"""Parse customer profiles from the change feed and from store snapshots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from footing import schemas
from footing.functions.text import base64_text, birth_year
from footing.operators.envelopes import first_encoded_member, filter_writes_to_set
from footing.operators.latest import get_latest_per_key
from footing.operators.parsing import with_pushdown_barrier, with_json_object
from footing.operators.skew import skew_aware_join

_SAVE_COLUMNS = (*schemas.PROFILE_FIELDS, "birthYear", *schemas.FEED_ORDER_COLUMNS)


def with_profile(df: DataFrame, member_text: Column) -> DataFrame:
    """Add the profile fields from ``member_text``, and ``is_profile`` (true for a JSON object)."""
    parsed = with_json_object(df, "_profile", member_text, schemas.PROFILE_SCHEMA)
    fields = {name: col(f"_profile.{name}") for name in schemas.PROFILE_FIELDS}
    return with_pushdown_barrier(
        parsed, **fields, is_profile=col("_profile").isNotNull()
    ).drop("_profile")


def filter_valid_profiles(profiles: DataFrame) -> DataFrame:
    """Keep profiles with a non-null ``email`` and ``birthDay``, and add ``birthYear``."""
    valid_profiles = profiles.filter("email IS NOT NULL AND birthDay IS NOT NULL")
    return valid_profiles.withColumn("birthYear", birth_year(col("birthDay")))


def parse_customer_writes(records: DataFrame) -> DataFrame:
    """Return every write to the customer set, with the profile fields of its first member."""
    return with_profile(
        filter_writes_to_set(records, schemas.CUSTOMER_SET_NAME),
        base64_text(first_encoded_member()),
    )


def parse_profile_saves(records: DataFrame) -> DataFrame:
    """Return one row per change record that saves a valid profile, including duplicates."""
    return filter_valid_profiles(parse_customer_writes(records)).drop(
        "envelope", "set_name", "is_profile"
    )


def parse_snapshot_profiles(snapshot: DataFrame) -> DataFrame:
    """Return the valid profiles in a store snapshot. An email may occur more than once."""
    members = snapshot.filter(col("set_name") == schemas.CUSTOMER_SET_NAME)
    return filter_valid_profiles(with_profile(members, col("member_text")))


def snapshot_to_saves(snapshot: DataFrame) -> DataFrame:
    """Convert a snapshot to one save per email, with a null position so any feed save overrides it.

    Profile versions in a snapshot have no timestamps, so the greatest ``member_text`` is kept.
    """
    deduplicated = get_latest_per_key(
        parse_snapshot_profiles(snapshot), ["email"], ["member_text"]
    )
    null_position_cols = {
        "record_time": lit(None).cast("timestamp"),
        "partition_no": lit(None).cast("bigint"),
        "record_offset": lit(None).cast("bigint"),
    }
    return deduplicated.withColumns(null_position_cols).select(*_SAVE_COLUMNS)


def feed_to_saves(records: DataFrame) -> DataFrame:
    """Return the feed's valid saves, with the same schema as :func:`snapshot_to_saves`."""
    return parse_profile_saves(records).select(*_SAVE_COLUMNS)


def get_latest_birth_years(records: DataFrame) -> DataFrame:
    """Return each ``customer`` with the ``birthYear`` of their latest save in feed order."""
    saves = parse_profile_saves(records).select(
        "email", "birthYear", *schemas.FEED_ORDER_COLUMNS
    )
    latest = get_latest_per_key(saves, ["email"], schemas.FEED_ORDER_COLUMNS)
    return latest.select(col("email").alias("customer"), "birthYear")


def with_latest_birth_year(
    df: DataFrame, change_records: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the latest ``birthYear`` in the change records to ``df`` on ``customer``."""
    return skew_aware_join(
        df, get_latest_birth_years(change_records), ["customer"], how
    )
