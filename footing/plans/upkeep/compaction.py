"""Compact raw records into a deduplicated archive partitioned by feed and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from footing import schemas
from footing.functions.times import utc_date
from footing.operators.skew import skew_aware_join, target_rows_per_slice
from footing.sources import tables
from footing.sources.folders import read_with_schema_of, overwrite_partitions
from footing.sources.scratch import materialize_as_table, new_scratch_path

_PARTITION_COLUMNS = ["feed", "record_day"]
_MAX_ROWS_PER_FILE = 5_000_000


class ArchiveMismatchError(RuntimeError):
    """Raised when the written archive does not match its manifest."""


def build_archive_manifest(records: DataFrame) -> DataFrame:
    """Compute the expected archive statistics per feed and day without shuffling payloads."""
    payload_bytes = coalesce(octet_length("record_value"), lit(0))
    record_stats = records.groupBy("feed", *schemas.FEED_ORDER_COLUMNS).agg(
        count("*").alias("deliveries"), F.max(payload_bytes).alias("payload_bytes")
    )
    return record_stats.groupBy(
        "feed", utc_date("record_time").alias("record_day")
    ).agg(
        F.sum("deliveries").alias("rows_read"),
        count("*").alias("rows_kept"),
        F.sum("payload_bytes").alias("payload_bytes"),
        F.min("record_time").alias("first_time"),
        F.max("record_time").alias("last_time"),
        F.max("deliveries").alias("most_deliveries"),
    )


def validate_archive(archive: DataFrame, manifest: DataFrame) -> None:
    """Raise :class:`ArchiveMismatchError` unless ``archive`` matches every ``manifest`` row."""
    actual_stats = archive.groupBy(*_PARTITION_COLUMNS).agg(
        count("*").alias("rows_kept"),
        coalesce(F.sum(octet_length("record_value")), lit(0)).alias("payload_bytes"),
        F.min("record_time").alias("first_time"),
        F.max("record_time").alias("last_time"),
    )
    mismatch = (
        manifest.join(actual_stats, actual_stats.columns, "left_anti")
        .select(*_PARTITION_COLUMNS)
        .first()
    )
    if mismatch is not None:
        raise ArchiveMismatchError(
            f"{mismatch.feed} on {mismatch.record_day} differs from the manifest"
        )


def compact_archive(records: DataFrame, path: str) -> DataFrame:
    """Write ``records`` to the archive, validate the output and return its manifest.

    ``records`` must have a ``feed`` column and contain complete days, because every partition it
    covers is overwritten.
    """
    manifest = materialize_as_table(build_archive_manifest(records))
    first_day, last_day, total_rows, max_deliveries = manifest.agg(
        F.min("record_day"),
        F.max("record_day"),
        F.sum("rows_read"),
        F.max("most_deliveries"),
    ).first()
    rows_per_task = min(
        target_rows_per_slice(records.sparkSession, total_rows or 0), _MAX_ROWS_PER_FILE
    )
    if (max_deliveries or 0) > rows_per_task:
        # A heavily duplicated record would skew its write task, which justifies an extra shuffle.
        records = records.distinct()

    deduplicated = _repartition_and_deduplicate(records, manifest, rows_per_task)
    overwrite_partitions(deduplicated, path, _PARTITION_COLUMNS)
    archive = read_with_schema_of(deduplicated, path).filter(
        col("record_day").between(first_day, last_day)
    )
    validate_archive(archive, manifest)
    return manifest.drop("most_deliveries")


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact both feeds and return the manifest of rows read and retained per day."""
    return compact_archive(
        tables.read_all_records(spark, data_dir), new_scratch_path(spark, "archive")
    )


def _repartition_and_deduplicate(
    records: DataFrame, manifest: DataFrame, rows_per_file: int
) -> DataFrame:
    """Repartition by output file and deduplicate in one shuffle, as duplicates hash to one file."""
    file_counts = manifest.select(
        *_PARTITION_COLUMNS, ceil(col("rows_kept") / rows_per_file).alias("files")
    )
    dated_records = records.withColumn("record_day", utc_date("record_time"))
    return (
        skew_aware_join(dated_records, file_counts, _PARTITION_COLUMNS)
        .select(
            *dated_records.columns,
            pmod(xxhash64(*schemas.POSITION_COLUMNS), "files").alias("file_no"),
        )
        .repartition(*_PARTITION_COLUMNS, "file_no")
        .dropDuplicates([*_PARTITION_COLUMNS, "file_no", *schemas.POSITION_COLUMNS])
        .drop("file_no")
    )
