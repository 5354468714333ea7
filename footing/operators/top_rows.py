"""Select the top N rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from footing.sources.scratch import materialize


def top_n_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return each group's first ``n`` rows by ``order_by``, with a 1-based rank in ``place``.

    Spark also applies a row number limit before the shuffle, so each task emits at most ``n``
    rows per group. This holds for ``n`` up to ``windowGroupLimitThreshold``, 1000 by default.
    """
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def top_n_with_group_size(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return :func:`top_n_per_group` output with each group's total row count in ``group_size``."""
    df = materialize(df)
    group_sizes = df.groupBy(group_col).agg(count("*").alias("group_size"))
    return top_n_per_group(df, group_col, order_by, n).join(group_sizes, group_col)
