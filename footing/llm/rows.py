"""DataFrame helpers that the operators use to deduplicate rows and attach their results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, inline, to_json

from footing.operators.top_rows import top_n_per_group
from footing.sources.scratch import materialize_as_table

_MOST_BROADCAST_ROWS = 1_000_000


def deduplicate_by_id(
    rows: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``content_col`` per key.

    The duplicate check reads only the key column, so full rows are not shuffled if keys are unique.
    """
    rows = rows.filter(col(key).isNotNull())
    if rows.groupBy(key).count().filter("count > 1").isEmpty():
        return rows
    order_by = [col("row")[content_col].desc(), to_json("row")]
    return top_n_per_group(
        rows.select(key, F.struct("*").alias("row")), key, order_by, 1
    ).select("row.*")


def expand_struct(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing existing columns with the same names.

    The struct is expanded with a generator expression so downstream filters do not recompute it.
    """
    fields = inline(array(struct))
    other_cols = rows.drop(*rows.select(fields).columns).columns
    return rows.select(
        *("`{}`".format(name.replace("`", "``")) for name in other_cols), fields
    )


def broadcast_if_small(numbers: DataFrame) -> DataFrame:
    """Materialize a narrow numeric table and add a broadcast hint if it is small enough.

    Broadcasting avoids shuffling the text side of a join. Larger tables get no hint.
    """
    materialized_df = materialize_as_table(numbers)
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= _MOST_BROADCAST_ROWS
        else materialized_df
    )
