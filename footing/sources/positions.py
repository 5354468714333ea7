"""Track each job's consumer offsets per topic partition."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, now, struct

from footing import schemas
from footing.sources.keyed_table import KeyedTable

RISK_JOB_NAME = "risk_job"

TOPIC_PARTITION_COLUMNS = ["topic", "partition_no"]


def get_offset_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the offset table shared by the risk job and its recovery job."""
    return KeyedTable(
        spark,
        path,
        schemas.READER_OFFSETS_SCHEMA,
        ["job_name", *TOPIC_PARTITION_COLUMNS],
    )


def get_latest_offsets(saved_offsets: DataFrame, job_name: str) -> DataFrame:
    """Return the job's last saved offset per partition, breaking ties by the lowest offset."""
    latest_commit = F.max(
        struct("saved_at", (-col("next_offset")).alias("behind"), "next_offset")
    )
    job_offsets = saved_offsets.filter(col("job_name") == job_name)
    latest_offsets = job_offsets.groupBy(*TOPIC_PARTITION_COLUMNS).agg(
        latest_commit.alias("last")
    )
    return latest_offsets.select(
        *TOPIC_PARTITION_COLUMNS, "last.next_offset", "last.saved_at"
    )


def advance_offsets(
    table: KeyedTable, job_name: str, consumed_records: DataFrame, label: str
) -> None:
    """Advance the job's offsets past ``consumed_records``. Offsets never decrease."""
    next_offsets = consumed_records.select(
        *TOPIC_PARTITION_COLUMNS, (col("record_offset") + 1).alias("next_offset")
    )
    saved_offsets = (
        table.read().filter(col("job_name") == job_name).select(*next_offsets.columns)
    )
    by_partition = next_offsets.union(saved_offsets).groupBy(*TOPIC_PARTITION_COLUMNS)
    max_offsets = by_partition.agg(F.max("next_offset").alias("next_offset"))
    table.merge(
        max_offsets.withColumns({"job_name": lit(job_name), "saved_at": now()}), label
    )
