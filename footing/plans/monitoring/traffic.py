"""Throughput and latency metrics for the feeds."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lead,
    least,
    lit,
    octet_length,
    sequence,
    shiftright,
    when,
)

from footing.functions.times import (
    DAY,
    HOUR,
    SECOND,
    to_micros,
    micros_between,
    time_bucket_index,
    time_bucket_start,
    utc_date,
)
from footing.operators.quantiles import percentile, with_cumulative_counts, value_counts
from footing.operators.scores import score_events, with_risk_time
from footing.session import get_shuffle_partitions
from footing.sources import tables

_HOURS_PER_BLOCK = 1024


def compute_hourly_traffic(records: DataFrame) -> DataFrame:
    """Compute hourly volume, redeliveries and partition skew per ``feed``, including empty hours."""
    # Offsets are dense, so one 64-bit bitmap records which of 64 consecutive offsets were seen.
    # Counting distinct offsets this way shuffles only a small fraction of the rows.
    bitmap_stats = records.groupBy(
        "feed",
        time_bucket_index("record_time", HOUR).alias("hour"),
        "partition_no",
        shiftright("record_offset", 6),
    ).agg(
        F.count("*").alias("records"),
        expr("bit_count(bit_or(shiftleft(1L, int(record_offset & 63)))) AS offsets"),
        F.sum(octet_length("record_value")).alias("payload_bytes"),
    )
    sums = [F.sum(name).alias(name) for name in ("records", "offsets", "payload_bytes")]
    partition_stats = bitmap_stats.groupBy("feed", "hour", "partition_no").agg(*sums)
    hourly_stats = partition_stats.groupBy("feed", "hour").agg(
        *sums, F.max("records").alias("busiest")
    )

    # Gap-fill the empty hours between each hour with records and the next. An outlier timestamp
    # can produce millions of them, so they are generated in blocks distributed across tasks.
    next_hour = lead("hour").over(Window.partitionBy("feed").orderBy("hour"))
    block_end = least("until", col("stretch") + _HOURS_PER_BLOCK - 1)
    gap_filled = (
        hourly_stats.withColumn("until", coalesce(next_hour - 1, "hour"))
        .withColumn(
            "stretch", explode(sequence("hour", "until", lit(_HOURS_PER_BLOCK)))
        )
        .repartition(get_shuffle_partitions(records.sparkSession), "feed", "stretch")
        .withColumn("listed", explode(sequence("stretch", block_end)))
    )
    has_records = col("listed") == col("hour")

    def zero_if_empty(count: Column) -> Column:
        return coalesce(when(has_records, count), lit(0))

    return gap_filled.select(
        "feed",
        time_bucket_start(col("listed"), HOUR).alias("hour_start"),
        zero_if_empty(col("records")).alias("records"),
        zero_if_empty(col("records") - col("offsets")).alias("redelivered"),
        zero_if_empty(col("payload_bytes")).alias("payload_bytes"),
        when(has_records, col("busiest") / col("records")).alias("busiest_share"),
    )


def compute_daily_delays(events: DataFrame) -> DataFrame:
    """Summarise the delay from risk time to record time for each record day."""
    timed_events = events.filter("risk_time IS NOT NULL").withColumn(
        "record_day", utc_date("record_time")
    )
    delay_counts = value_counts(
        timed_events, ["record_day"], micros_between("risk_time", "record_time")
    )
    delay = col("value")
    micros_per_second = to_micros(SECOND)

    def count_scores_where(condition: Column) -> Column:
        return F.sum(when(condition, col("occurrences")).otherwise(0))

    return (
        with_cumulative_counts(delay_counts, ["record_day"])
        .groupBy("record_day")
        .agg(
            F.sum("occurrences").alias("scores"),
            count_scores_where(delay < 0).alias("ahead"),
            count_scores_where(delay > 60 * micros_per_second).alias("over_minute"),
            count_scores_where(delay > to_micros(HOUR)).alias("over_hour"),
            count_scores_where(delay > to_micros(DAY)).alias("over_day"),
            (percentile(50) / micros_per_second).alias("p50_seconds"),
            (percentile(99) / micros_per_second).alias("p99_seconds"),
            (F.max(delay) / micros_per_second).alias("max_seconds"),
        )
    )


def feed_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's hourly records, redeliveries, bytes and busiest partition's share."""
    return compute_hourly_traffic(tables.read_all_records(spark, data_dir))


def score_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily statistics on the delay from scoring to sending, for tuning watermarks."""
    return compute_daily_delays(
        with_risk_time(score_events(tables.score_records(spark, data_dir)))
    )
