"""Partition history tables by week, so that a batch reads only the weeks it affects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, explode, lit, pmod

_SECONDS_PER_WEEK = 7 * 24 * 3600

# Periods wrap around after about twenty years, which caps the partition count for any input.
_NUM_PERIODS = 1024


def week_number_sql(time_expr: str) -> str:
    """Return a SQL expression for a timestamp's week number since the epoch."""
    return f"floor(unix_seconds({time_expr}) / {_SECONDS_PER_WEEK})"


def period_sql(time_expr: str) -> str:
    """Return a SQL expression for the ``KeyedTable`` period (partition) of a timestamp's week."""
    return f"int(pmod({week_number_sql(time_expr)}, {_NUM_PERIODS}))"


def collect_periods(df: DataFrame, weeks: Column) -> set[int]:
    """Collect the distinct periods of the week numbers in the array column ``weeks``."""
    weeks_df = df.select(explode(weeks).alias("week"))
    return set(
        weeks_df.agg(collect_set(pmod("week", lit(_NUM_PERIODS)).cast("int"))).first()[
            0
        ]
    )
