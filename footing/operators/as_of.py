"""As-of joins whose cost scales with the sum of the input sizes rather than their product."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from footing.operators.timeline import Accumulation, Timeline


def as_of_join(
    rows: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    time_col: str,
    **aggregations: Accumulation
) -> DataFrame:
    """Add to each row aggregates over the ``facts`` with the same key at or before its ``time_col``.

    The two inputs must share only the join ``keys`` and ``time_col``. An aggregate is null when
    the row has no matching facts.
    """
    unioned_df = facts.withColumn("_asks", lit(False)).unionByName(
        rows.withColumn("_asks", lit(True)), allowMissingColumns=True
    )
    aggregated_df = (
        Timeline.of(unioned_df, keys, [time_col, "_asks"])
        .accumulate(**aggregations)
        .rows()
    )
    return aggregated_df.filter("_asks").select(*rows.columns, *aggregations)
