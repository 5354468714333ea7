"""Helpers for idempotent writes to partitioned, file-based tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod


def overwrite_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], file_format: str = "parquet"
) -> None:
    """Overwrite only the partitions present in ``df``, using dynamic partition overwrite."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).save(path, format=file_format)


def overwrite_partition_dir(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> None:
    """Overwrite the entire partition directory at ``path``, even if ``df`` is empty."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).save(path, format=file_format)


def rebalance_partitions(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Co-locate each partition's rows to avoid writing many small files.

    Unlike ``repartition``, a rebalance splits a partition that is too large for one task.
    """
    return df.hint("rebalance", *partition_by)


def write_partitioned_table(
    df: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Rebalance ``df`` to reduce the file count and overwrite the partitions it covers."""
    overwrite_partitions(rebalance_partitions(df, partition_by), path, partition_by)


def read_with_schema_of(df: DataFrame, path: str) -> DataFrame:
    """Read the possibly empty table at ``path`` with the schema and column order of ``df``."""
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def hash_bucket(num_buckets: int, *keys: str) -> Column:
    """Return a hash bucket column for tables without a natural partition key."""
    return pmod(F.hash(*keys), lit(num_buckets))
