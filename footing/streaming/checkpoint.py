"""Inspect the Spark checkpoint of a stopped streaming query."""

import json

from pyspark.sql import DataFrame, SparkSession

from footing.sources.filesystem import Location
from footing.streaming.runner import RunSettings


class Checkpoint:
    def __init__(self, spark: SparkSession, settings: RunSettings):
        self._spark = spark
        self._root = Location(spark, settings.query_checkpoint)

    @property
    def is_new(self) -> bool:
        return self._last_batch("offsets") is None

    @property
    def has_unfinished_batch(self) -> bool:
        return self._last_batch("offsets") != self._last_batch("commits")

    def late_up_to(self) -> int:
        """Return the watermark up to which the next batch drops rows, in epoch microseconds."""
        if self.is_new:
            return 0
        offset_entry = (
            self._root / f"offsets/{self._last_batch('offsets')}"
        ).read_text()
        return json.loads(offset_entry.splitlines()[1])["batchWatermarkMs"] * 1000

    def left_join_state(self) -> DataFrame:
        """Read the left-side state store rows of the query's only stream-stream join."""
        operators = self._spark.read.load(self._root.path, "state-metadata")
        join_id = (
            operators.filter("operatorName = 'symmetricHashJoin'").first().operatorId
        )
        reader = self._spark.read.format("statestore").options(
            operatorId=join_id, joinSide="left"
        )
        return reader.load(self._root.path)

    def _last_batch(self, log_name: str) -> int | None:
        return max(map(int, (self._root / log_name).names()), default=None)
