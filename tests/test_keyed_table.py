from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from footing.sources.keyed_table import KeyedTable
from tests.compare import collect_sorted_rows, get_scanned_files
from tests.records import make_typed_df

ROW_SCHEMA = "key string, time int, value string"


@pytest.fixture
def rows(spark):
    return lambda *records: make_typed_df(spark, records, ROW_SCHEMA).coalesce(1)


def test_merge_upserts_by_key(spark, output, rows):
    table = KeyedTable(spark, output, ROW_SCHEMA, ["key"])
    table.merge(rows(("a", 2, "first"), ("b", 2, "first")), "1")
    table.merge(rows(("a", 1, "second")), "2")
    table.merge(rows(("b", 1, None), ("c", 1, "third")), "3")
    current_df = KeyedTable.open(spark, output).read()
    assert collect_sorted_rows(current_df) == [
        ("a", 1, "second"),
        ("b", 1, None),
        ("c", 1, "third"),
    ]


def test_precedence_columns_override_merge_order(spark, output, rows):
    table = KeyedTable(spark, output, ROW_SCHEMA, ["key"], precedence=["time"])
    for time in (2, 3, 1):
        table.merge(rows(("a", time, f"at {time}")), str(time))
    assert collect_sorted_rows(table.read()) == [("a", 3, "at 3")]


@pytest.mark.parametrize("first_load", [1, 20_000])
def test_deleted_row_stays_deleted_after_compaction(spark, output, rows, first_load):
    table = KeyedTable(spark, output, ROW_SCHEMA, ["key"])
    initial_df = spark.range(first_load).selectExpr(
        "hex(id) AS key", "0 AS time", "'x' AS value"
    )
    table.merge(initial_df, "load")
    initial_files = set(table.read().inputFiles())
    deleted_df = rows(("0", 0, "x"))
    table.exchange(deleted_df, rows(), "withdrawal")
    for time in range(6):
        table.merge(rows(("other", time, "x")), str(time))

    files = set(table.read().inputFiles())
    assert len({Path(file).parent for file in files}) < 8
    assert (initial_files <= files) == (
        first_load > 1
    ), "only a small load may be rewritten"
    assert collect_sorted_rows(table.read(among=deleted_df.select("key"))) == []
    table.merge(deleted_df, "return")
    assert table.read().count() == first_load + 1


def test_read_prunes_period_partitions(spark, output, rows, capsys):
    table = KeyedTable(spark, output, ROW_SCHEMA, ["key"], period="time")
    assert collect_sorted_rows(table.read(periods={1})) == []
    table.merge(rows(("a", 1, "x"), ("b", 2, "x"), ("c", -1, "x")), "1")
    table.merge(rows(), "2")
    table.merge(rows(("a", 1, "y")), "3")

    pruned_df = table.read(periods={-1, 1, 7})
    pruned_df.explain("formatted")
    assert "PartitionFilters: [period" in capsys.readouterr().out
    assert {Path(file).parent.name for file in get_scanned_files(pruned_df)} == {
        "period=-1",
        "period=1",
    }
    assert collect_sorted_rows(pruned_df) == [("a", 1, "y"), ("c", -1, "x")]
    assert collect_sorted_rows(table.read(periods=set())) == []


def test_failed_merge_leaves_table_unchanged(spark, output, rows):
    table = KeyedTable(spark, output, ROW_SCHEMA, ["key"])
    table.merge(rows(("a", 1, "x")), "1")
    failing_df = rows(("a", 2, "y")).withColumn(
        "value", raise_error("key").cast("string")
    )
    with pytest.raises(PySparkException):
        table.merge(failing_df, "2")
    assert collect_sorted_rows(KeyedTable.open(spark, output).read()) == [("a", 1, "x")]


def test_writer_deletes_only_its_own_stale_directories(spark, output, rows):
    KeyedTable(spark, output, ROW_SCHEMA, ["key"]).merge(
        rows(("a", 0, "earlier run")), "0"
    )
    [previous_run_dir] = Path(output, "data").iterdir()
    table = KeyedTable.open(spark, output)
    table.merge(rows(("b", 1, "x")), "1")
    [current_run_dir] = set(Path(output, "data").iterdir()) - {previous_run_dir}
    for time in range(2, 24):
        table.merge(rows(("b", time, "x")), str(time))
    assert previous_run_dir.exists()
    assert not current_run_dir.exists()
    assert collect_sorted_rows(table.read()) == [
        ("a", 0, "earlier run"),
        ("b", 23, "x"),
    ]


def test_rejects_path_with_different_table_definition(spark, output, rows):
    KeyedTable(spark, output, ROW_SCHEMA, ["key"]).merge(rows(), "1")
    with pytest.raises(ValueError, match="another table"):
        KeyedTable(spark, output, ROW_SCHEMA, ["key", "time"])
