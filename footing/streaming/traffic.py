"""Measure the recent per-key traffic of a streaming join to choose its salt buckets.

Counts accumulate until the sample is large enough, then reset. Each skew check writes a manifest
of the files it read and the resulting counts to the checkpoint, so no file is counted twice. A
Kafka topic has no files to track, so its recent records are re-read until there are enough.
"""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from footing.operators.risk_join import estimate_traffic
from footing.operators.skew import Traffic
from footing.sources.feeds import Feed, FileFeed
from footing.sources.filesystem import Location

_KEY_COUNTS_SCHEMA = "email string, new_left double, new_right double"


class TrafficSnapshot:
    """A snapshot of the feeds for one skew check. ``state_dir`` holds earlier checks' results."""

    def __init__(
        self, spark: SparkSession, scores: Feed, changes: Feed, state_dir: Location
    ):
        self._spark = spark
        self._folder = state_dir
        self._now = datetime.now(UTC)
        period_end_times = (state_dir / "reviewed").names()
        since = (
            datetime.fromtimestamp(int(period_end_times[-1]), UTC)
            if period_end_times
            else None
        )
        self._period = len(period_end_times)
        self._records = [feed.batch(spark, since) for feed in (scores, changes)]
        self._is_in_files = isinstance(scores, FileFeed) and isinstance(
            changes, FileFeed
        )
        self._notes = self._notes_of(self._period)
        # Periods start on a whole second, so the previous period's last files are listed again.
        manifests = self._notes_of(self._period - 1) + self._notes
        input_files = {file for df in self._records for file in df.inputFiles()}
        self._old_files = input_files & {
            file for manifest in manifests for file in manifest["files"]
        }
        self._new_files = input_files - self._old_files

    @property
    def is_unchanged(self) -> bool:
        """Whether both feeds are file-based and have no new files since the last skew check."""
        return self._is_in_files and not self._new_files

    def measure(self) -> Traffic:
        paths = [
            self._counts(manifest["counts"])
            for manifest in self._notes
            if manifest["counts"]
        ]
        previous_counts_df = (
            self._spark.read.schema(_KEY_COUNTS_SCHEMA).parquet(*paths)
            if paths
            else None
        )
        return estimate_traffic(
            *map(self._without_old_files, self._records), previous_counts_df
        )

    def note(self, traffic: Traffic) -> None:
        """Save progress so that later skew checks can skip the records :meth:`measure` read."""
        if traffic.is_ample:
            (self._folder / f"reviewed/{int(self._now.timestamp()):012d}").make_folder()
        if self._is_in_files and self._new_files:
            counts_id = None if traffic.is_ample else uuid.uuid4().hex
            if counts_id:
                traffic.new_counts.write.parquet(self._counts(counts_id))
            manifest_file = (
                self._folder / f"noted/{self._period}/{len(self._notes):012d}"
            )
            manifest_file.create_json(
                {"files": sorted(self._new_files), "counts": counts_id}
            )

    def _without_old_files(self, df: DataFrame) -> DataFrame:
        """Exclude files already counted. Spark prunes them from the listing without opening them."""
        if not self._old_files:
            return df
        # inputFiles() formats a path without a host as file:///a, but _metadata.file_path as file:/a.
        paths = [file.replace(":///", ":/", 1) for file in self._old_files]
        return df.filter(~col("_metadata.file_path").isin(paths))

    def _notes_of(self, period: int) -> list[dict]:
        manifest_dir = self._folder / f"noted/{period}"
        return [(manifest_dir / name).read_json() for name in manifest_dir.names()]

    def _counts(self, counts_id: str) -> str:
        return f"{self._folder.path}/counts/{counts_id}"
