"""A merge-on-read Parquet table with one row per key, supporting upserts from micro-batches.

Parquet has no ``MERGE``, and rewriting the table for every batch would cost time proportional to
its size. Instead, each merge writes a new data directory and commits a small JSON state file that
lists the table's directories. Readers see merges atomically and resolve the latest row per key. To
limit the directory count, the newest ones are compacted once several of similar size accumulate.
"""

import uuid
from collections import deque
from collections.abc import Sequence
from functools import reduce
from typing import Any, TypedDict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct
from pyspark.sql.types import StructType

from footing.operators.latest import get_latest_per_key
from footing.operators.skew import skew_aware_join
from footing.sources.filesystem import Location
from footing.sources.folders import rebalance_partitions

# Compact directories once their total size is this multiple of the largest. Each row is then
# rewritten a logarithmic number of times, and small batches never rewrite a large initial load.
_COMPACTION_GROWTH_FACTOR = 4

# Retain a directory for this many merges after it is compacted, so in-flight reads can finish.
_RETENTION_MERGES = 16


class DataFolder(TypedDict):
    name: str
    size: int


class KeyedTable:
    """A keyed table stored at ``path``. Concurrent writers are not supported.

    Among rows with the same ``keys``, the one with the highest ``precedence`` values wins,
    regardless of merge order. Ties go to the most recent merge.

    ``period`` is a SQL expression for a small integer partition value, which lets readers prune
    most of a long history. Readers must request every period their rows may have moved to.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
        period: str | None = None,
    ):
        self._spark = spark
        self._root = Location(spark, path)
        self._layout = {
            "schema": schema,
            "keys": list(keys),
            "precedence": list(precedence),
        }
        if period is not None:
            self._layout["period"] = period
        self._keys = list(keys)
        self._columns = StructType.fromDDL(schema).fieldNames()
        initial_state = {
            "version": 0,
            "label": None,
            "folders": [],
            "notes": {},
            "layout": self._layout,
        }
        self._state = _read_latest_state(self._root) or initial_state
        if self._state["layout"] != self._layout:
            raise ValueError(f"{path} holds another table: {self._state['layout']}")
        self._made_here: set[str] = set()
        self._outdated: deque[list[str]] = deque()

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "KeyedTable":
        """Open the existing table at ``path`` using its stored layout."""
        state = _read_latest_state(Location(spark, path))
        if state is None:
            raise FileNotFoundError(f"no table at {path}")
        return cls(spark, path, **state["layout"])

    @property
    def is_new(self) -> bool:
        return self._state["version"] == 0

    @property
    def notes(self) -> dict[str, Any]:
        """The commit metadata recorded by the last merge."""
        return self._state["notes"]

    @property
    def last_label(self) -> str | None:
        """The label of the last merge, which is the only one that a restarted stream replays."""
        return self._state["label"]

    def read(
        self, among: DataFrame | None = None, periods: set[int] | None = None
    ) -> DataFrame:
        """Return the current rows, optionally semi-joined to the key columns in ``among``."""
        rows = self._stored(self._state["folders"], periods)
        if among is not None:
            rows = skew_aware_join(rows, among, among.columns, "left_semi")
        if len(self._state["folders"]) > 1:
            rows = self._winners(rows)
        return rows.filter("NOT _deleted").select(*self._columns)

    def read_with_outdated(self) -> DataFrame:
        """Return the current rows plus any superseded rows not yet compacted, without a shuffle."""
        return (
            self._stored(self._state["folders"])
            .filter("NOT _deleted")
            .select(*self._columns)
        )

    def unused_folders(self) -> list[str]:
        """List the data directories that the table no longer references.

        A writer deletes only its own files, so earlier runs leave orphaned directories. These can
        be deleted while no job is using the table.
        """
        existing = {f"data/{name}" for name in (self._root / "data").names()}
        unreferenced = existing - {folder["name"] for folder in self._state["folders"]}
        return [f"{self._root.path}/{name}" for name in sorted(unreferenced)]

    def merge(self, rows: DataFrame, label: str, **notes: Any) -> None:
        """Upsert ``rows``, which must be unique by key. This operation is idempotent."""
        self._commit(rows.withColumn("_deleted", lit(False)), label, notes)

    def exchange(
        self, old_rows: DataFrame, new_rows: DataFrame, label: str, **notes: Any
    ) -> None:
        """Replace the stored ``old_rows`` with ``new_rows``, writing only the differences.

        ``new_rows`` is usually derived from ``old_rows``, so a replay of the last commit is skipped.
        """
        if label == self.last_label:
            return
        if self.is_new:
            self.merge(new_rows, label, **notes)
            return
        row_struct = struct(*self._columns)
        joined = old_rows.select(*self._keys, row_struct.alias("_old")).join(
            new_rows.select(*self._keys, row_struct.alias("_new")), self._keys, "full"
        )
        changes = joined.filter("_old IS DISTINCT FROM _new").selectExpr(
            "coalesce(_new, _old) AS _row", "_new IS NULL AS _deleted"
        )
        self._commit(changes.select("_row.*", "_deleted"), label, notes)

    def _commit(self, changes: DataFrame, label: str, notes: dict[str, Any]) -> None:
        version = self._state["version"] + 1
        folders, folders_to_compact = _split_for_compaction(self._state["folders"])
        if folders_to_compact:
            latest_rows = self._winners(self._stored(folders_to_compact))
            # Keep tombstones as long as an older directory may still contain the deleted row.
            folders.append(
                self._write(
                    latest_rows if folders else latest_rows.filter("NOT _deleted")
                )
            )
        version_column = lit(version).cast("bigint").alias("_version")
        folders.append(
            self._write(changes.select(*self._columns, "_deleted", version_column))
        )

        state = dict(
            self._state, version=version, label=label, folders=folders, notes=notes
        )
        (self._root / _state_file_path(version)).create_json(state)
        self._state = state
        self._made_here.add(_state_file_path(version))
        self._retire(
            [
                _state_file_path(version - 1),
                *(folder["name"] for folder in folders_to_compact),
            ]
        )

    def _write(self, rows: DataFrame) -> DataFolder:
        name = f"data/{uuid.uuid4().hex}"
        partition_by = ["period"] if "period" in self._layout else []
        if partition_by:
            rows = rebalance_partitions(
                rows.withColumn("period", expr(self._layout["period"])), partition_by
            )
        rows.write.parquet(f"{self._root.path}/{name}", partitionBy=partition_by)
        self._made_here.add(name)
        return DataFolder(name=name, size=(self._root / name).size())

    def _retire(self, names: list[str]) -> None:
        """Queue obsolete files and delete those past retention that this writer created."""
        self._outdated.append(names)
        if len(self._outdated) > _RETENTION_MERGES:
            for name in self._made_here.intersection(self._outdated.popleft()):
                (self._root / name).remove()
                self._made_here.remove(name)

    def _stored(
        self, folders: list[DataFolder], periods: set[int] | None = None
    ) -> DataFrame:
        schema = f"{self._layout['schema']}, _deleted boolean, _version bigint"
        paths = [f"{self._root.path}/{folder['name']}" for folder in folders]
        if periods is None or not paths:
            return self._spark.read.schema(schema).parquet(
                *paths, recursiveFileLookup=True
            )
        # Each directory is its own base path, and partition discovery supports only one per scan.
        scans = [
            self._spark.read.schema(f"{schema}, period int").parquet(path)
            for path in paths
        ]
        return (
            reduce(DataFrame.union, scans)
            .filter(col("period").isin(periods))
            .drop("period")
        )

    def _winners(self, rows: DataFrame) -> DataFrame:
        return get_latest_per_key(
            rows, self._keys, [*self._layout["precedence"], "_version"]
        )


def _split_for_compaction(
    folders: list[DataFolder],
) -> tuple[list[DataFolder], list[DataFolder]]:
    """Split ``folders`` into the older ones to leave unchanged and the newer ones to compact."""
    for start in range(len(folders)):
        sizes = [folder["size"] for folder in folders[start:]]
        if sum(sizes) >= _COMPACTION_GROWTH_FACTOR * max(sizes):
            return folders[:start], folders[start:]
    return list(folders), []


def _state_file_path(version: int) -> str:
    return f"versions/{version:012d}.json"


def _read_latest_state(root: Location) -> dict[str, Any] | None:
    state_files = (root / "versions").names()
    return (root / "versions" / state_files[-1]).read_json() if state_files else None
