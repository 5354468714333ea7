"""Build the SCD Type 2 history of customer profiles, with a validity interval per version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lag, struct, when

from footing import schemas
from footing.operators.profiles import parse_profile_saves
from footing.operators.timeline import Timeline, running_sum
from footing.sources import tables
from footing.sources.folders import read_with_schema_of, overwrite_partitions
from footing.sources.scratch import new_scratch_path


def build_profile_versions(saves: DataFrame) -> DataFrame:
    """Build numbered versions per email, starting one when a save differs from the previous one."""
    details = struct("customerName", "phone", "birthDay").alias("details")
    distinct_saves = saves.select(
        "email", details, *schemas.FEED_ORDER_COLUMNS
    ).distinct()
    versioned_saves = (
        Timeline.of(distinct_saves, ["email"], schemas.FEED_ORDER_COLUMNS, reach=1)
        .look_back(differs=lambda w: ~lag("details").over(w).eqNullSafe(col("details")))
        .accumulate(version=running_sum(col("differs").cast("int")))
        .rows()
    )
    # A save that starts a version is also assigned to the previous version to set its valid_to.
    exploded_saves = versioned_saves.withColumn(
        "reports_to",
        expr("explode(if(differs, array(version, version - 1), array(version)))"),
    ).filter("reports_to > 0")
    is_same_version = col("reports_to") == col("version")
    return (
        exploded_saves.groupBy("email", "reports_to")
        .agg(
            F.max(when(is_same_version, col("details"))).alias("details"),
            count_if(is_same_version).alias("saves"),
            F.min("record_time").alias("valid_from"),
            F.max(when(~is_same_version, col("record_time"))).alias("valid_to"),
        )
        .selectExpr(
            "email",
            "int(reports_to) AS version",
            "details.*",
            "saves",
            "valid_from",
            "valid_to",
        )
    )


def write_profile_history(change_records: DataFrame, path: str) -> DataFrame:
    """Write the history, with current versions in a separate partition, and read it back."""
    versions = build_profile_versions(parse_profile_saves(change_records))
    status = when(col("valid_to").isNull(), "current").otherwise("replaced")
    history = versions.withColumn("status", status)
    overwrite_partitions(history, path, ["status"])
    return read_with_schema_of(history, path).drop("status")


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every profile version with its save count and validity interval."""
    changes = tables.change_records(spark, data_dir)
    return write_profile_history(changes, new_scratch_path(spark, "profile-history"))
