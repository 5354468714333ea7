"""Compare a DataFrame with a DuckDB result or with rows computed in Python."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from footing.catalog import QUERIES
from footing.plain_sql import with_decoded_feed_ctes, get_plain_sql
from tests.records import TABLE_COLUMNS


def query_duckdb(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLE_COLUMNS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table)
        return connection.sql(statement).to_arrow_table()


def run_reference_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run the plain SQL equivalent of ``query_name`` in DuckDB."""
    return query_duckdb(data_dir, get_plain_sql(QUERIES[query_name]))


def query_decoded_feeds(data_dir: str, statement: str) -> list[tuple]:
    """Run a statement over the decoded feeds in DuckDB and return the sorted rows."""
    return collect_sorted_rows(
        query_duckdb(data_dir, with_decoded_feed_ctes(statement))
    )


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows in a deterministic order, with timestamps as timezone-naive UTC."""
    table = _strip_timezones(result)
    return _sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def assert_same_result(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that both results have the same schema and rows."""
    actual = _strip_timezones(actual)
    expected = _strip_timezones(expected)
    assert actual.schema == expected.schema
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order, tolerating float error from summation order."""
    for actual_row, expected_row in zip(
        _sort_rows(actual), _sort_rows(expected), strict=False
    ):
        if actual_row != expected_row:
            assert actual_row == tuple(
                (
                    pytest.approx(value, rel=1e-9, abs=1e-9)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            )
    assert len(actual) == len(expected)


def _strip_timezones(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def get_scanned_files(df: DataFrame) -> list[str]:
    """Return the files the plan scans. Unlike ``inputFiles``, this excludes pruned partitions."""
    as_list = df.sparkSession._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    return [
        file.filePath().toString()
        for leaf in as_list(df._jdf.queryExecution().sparkPlan().collectLeaves())
        if leaf.getClass().getSimpleName() == "FileSourceScanExec"
        for partition in as_list(leaf.inputRDD().filePartitions())
        for file in partition.files()
    ]
