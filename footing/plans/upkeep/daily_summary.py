"""Maintain a daily score summary through incremental loads.

A correction can remove a day's minimum or maximum, so aggregates cannot be updated from deltas.
Each load's scores are partitioned by event time, and the affected days are recomputed.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    countDistinct,
    lit,
    timestamp_micros,
    trunc,
    unix_micros,
)

from footing.functions.times import utc_date
from footing.operators.scores import parse_complete_scores, deduplicate_scores
from footing.sources import tables
from footing.sources.folders import (
    rebalance_partitions,
    read_with_schema_of,
    overwrite_partitions,
)
from footing.sources.keyed_table import KeyedTable
from footing.sources.scratch import new_scratch_path

_SUMMARY_SCHEMA = (
    "risk_day date, scores bigint, customers bigint, mean_score double, min_score float, "
    "max_score float"
)


def compute_daily_summary(deduplicated_scores: DataFrame) -> DataFrame:
    """Aggregate scores by the UTC date of ``risk_time``."""
    return deduplicated_scores.groupBy(utc_date("risk_time").alias("risk_day")).agg(
        count("*").alias("scores"),
        countDistinct("customer").alias("customers"),
        avg("score").alias("mean_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    )


def apply_incremental_load(score_records: DataFrame, load_id: str, path: str) -> None:
    """Apply the score records of load ``load_id`` to the summary table at ``path``.

    A load overwrites only its own partitions, so it is idempotent and safe to retry after failure.
    """
    risk_day = col("risk_day")
    scores_path = f"{path}/scores"
    scores = (
        parse_complete_scores(score_records)
        .withColumn("risk_day", utc_date("risk_time"))
        .withColumns({"risk_month": trunc(risk_day, "month"), "load": lit(load_id)})
    )
    overwrite_partitions(
        rebalance_partitions(scores, ["risk_day"]), scores_path, ["risk_month", "load"]
    )

    stored_scores = read_with_schema_of(scores, scores_path)
    # Risk times have four-digit years, which bounds the size of the broadcast. Spark reuses the
    # broadcast for dynamic partition pruning on the month.
    affected_days = (
        stored_scores.filter(col("load") == load_id)
        .select("risk_month", "risk_day")
        .distinct()
    )
    affected_scores = stored_scores.join(
        broadcast(affected_days), ["risk_month", "risk_day"], "left_semi"
    )
    get_summary_table(scores.sparkSession, path).merge(
        compute_daily_summary(deduplicate_scores(affected_scores)), load_id
    )


def get_summary_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the daily summary table at ``path``, reflecting all loads applied so far."""
    return KeyedTable(spark, path, _SUMMARY_SCHEMA, ["risk_day"])


def iter_monthly_loads(records: DataFrame) -> Iterator[tuple[str, DataFrame]]:
    """Yield ``(load_id, records)`` for each UTC month of ``record_time``, oldest first."""
    month = trunc(utc_date("record_time"), "month").alias("month")
    record_micros = unix_micros("record_time")
    month_ranges = (
        records.groupBy(month).agg(F.min(record_micros), F.max(record_micros)).collect()
    )
    for month_start, *bounds in sorted(month_ranges):
        min_time, max_time = (timestamp_micros(lit(bound)) for bound in bounds)
        yield f"{month_start:%Y-%m}", records.filter(
            col("record_time").between(min_time, max_time)
        )


def daily_risk_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the score feed month by month and return the daily summary of deduplicated scores."""
    path = new_scratch_path(spark, "daily-summary")
    for load_id, records in iter_monthly_loads(tables.score_records(spark, data_dir)):
        apply_incremental_load(records, load_id, path)
    return get_summary_table(spark, path).read()
