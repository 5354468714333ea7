"""Reports on offset gaps (lost records) and consumer lag."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lead,
    lit,
    shiftright,
    struct,
    when,
)

from footing.operators.as_of import as_of_join
from footing.operators.timeline import running_max
from footing.sources import tables

# Each partition's offsets are sorted in blocks of about a million.
_BLOCK_BITS = 20


def find_offset_gaps(records: DataFrame, block_bits: int = _BLOCK_BITS) -> DataFrame:
    """Return the ranges of missing offsets for each ``feed`` and partition.

    One partition can hold a large share of a feed, so it is first split into blocks of offsets.
    Only records with no adjacent offset in their block can border a gap, and of those only the
    first and last of each block need to be compared across blocks.
    """
    block = shiftright("record_offset", block_bits).alias("block")
    record = struct("record_offset", "record_time")
    bucketed = records.select(
        "feed", "partition_no", block, "record_offset", "record_time"
    )
    block_window = Window.partitionBy("feed", "partition_no", "block").orderBy(
        "record_offset"
    )
    adjacent_pairs = bucketed.distinct().select(
        "feed",
        "partition_no",
        record.alias("above"),
        F.lag(record).over(block_window).alias("below"),
        lead("record_offset").over(block_window).isNull().alias("ends_block"),
    )
    is_block_boundary = col("below").isNull() | col("ends_block")
    gap_size = col("above.record_offset") - col("below.record_offset") - 1

    # Interior records already have their predecessor, so each gets its own window partition.
    interior_key = when(~is_block_boundary, col("above.record_offset"))
    cross_block_window = Window.partitionBy(
        "feed", "partition_no", interior_key
    ).orderBy("above.record_offset")
    return (
        adjacent_pairs.filter(is_block_boundary | (gap_size > 0))
        .withColumn("below", coalesce("below", F.lag("above").over(cross_block_window)))
        .filter(gap_size > 0)
        .select(
            "feed",
            "partition_no",
            (col("below.record_offset") + 1).alias("first_missing"),
            (col("above.record_offset") - 1).alias("last_missing"),
            gap_size.alias("missing"),
            col("below.record_time").alias("time_before"),
            col("above.record_time").alias("time_after"),
        )
    )


def compute_consumer_lag(saved_offsets: DataFrame, records: DataFrame) -> DataFrame:
    """Compute the consumer lag, in offsets, per job and topic at each offset commit."""
    committed_offsets = saved_offsets.groupBy(
        "job_name", "topic", "partition_no", "saved_at"
    ).agg(F.min("next_offset").alias("next_offset"))
    produced_offsets = records.selectExpr(
        "topic", "partition_no", "record_time AS saved_at", "record_offset"
    )
    latest_offset = running_max(col("record_offset"))
    lag = greatest(col("newest") + 1 - col("next_offset"), lit(0))
    return (
        as_of_join(
            committed_offsets,
            produced_offsets,
            ["topic", "partition_no"],
            "saved_at",
            newest=latest_offset,
        )
        .groupBy("job_name", "topic", "saved_at")
        .agg(
            count("*").alias("partitions"),
            F.sum(lag).alias("total_lag"),
            F.max(lag).alias("max_lag"),
        )
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of offsets missing from each partition of the two feeds."""
    return find_offset_gaps(tables.read_all_records(spark, data_dir))


def reader_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streaming job's consumer lag per topic at every offset commit."""
    return compute_consumer_lag(
        tables.reader_offsets(spark, data_dir), tables.read_all_records(spark, data_dir)
    )
