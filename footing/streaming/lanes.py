"""Adaptive salting for streaming joins: add salt buckets ("lanes") when a key becomes hot.

Rows already in the join state keep their salt bucket. Buckets are therefore only ever added, and
each new one is first backfilled with its account's earlier saves. This happens between batches:
at every job start, and when :func:`run_with_resalting` restarts a job that needs more buckets.

Each version of the salt config is first recorded as *planned* in the checkpoint directory, then
marked *opened* once its backfill is written to a directory that the join reads as an extra stream.
If the job crashes in between, the next start activates the pending version.
"""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.streaming import StreamingQuery

from footing.operators.risk_join import JoinLanes, get_saves_from_state
from footing.operators.skew import Lanes
from footing.sources.feeds import Feed
from footing.sources.filesystem import Location
from footing.sources.folders import overwrite_partition_dir
from footing.streaming.checkpoint import Checkpoint
from footing.streaming.runner import RunSettings, await_termination
from footing.streaming.traffic import TrafficSnapshot

SKEW_CHECK_INTERVAL = timedelta(minutes=10)

NEW_SALT_SCHEMA = "email string, only_lane int"


@dataclass(frozen=True)
class AdaptiveSalting:
    """Manages the versioned salt config stored under ``settings.checkpoint``.

    Only the score side gains buckets over time. With ``split_saves``, the first start may also
    salt the profile side.
    """

    spark: SparkSession
    scores: Feed
    changes: Feed
    settings: RunSettings
    split_saves: bool = True

    def planned(self) -> JoinLanes:
        return self._version(self._versions() - 1)

    def pin(self, salt_config: JoinLanes) -> None:
        """Set the initial salt config manually, for keys that are known to become hot."""
        if not self._versions():
            self._plan(salt_config)
        elif self._version(0) != salt_config:
            raise ValueError(
                "the job began with other lanes; changing them needs a new checkpoint"
            )

    def review(self) -> bool:
        """Plan more salt buckets if recent traffic needs them. Return whether a plan is pending."""
        num_versions = self._versions()
        if num_versions and not self._file("opened", num_versions - 1).exists():
            return True
        snapshot = TrafficSnapshot(self.spark, self.scores, self.changes, self._root())
        if num_versions and snapshot.is_unchanged:
            return False
        traffic = snapshot.measure()
        target_config = JoinLanes(
            *traffic.lanes(split_right=self.split_saves and not num_versions)
        )
        current_config = self.planned() if num_versions else None
        if current_config is not None:
            target_config = replace(
                current_config,
                scores=current_config.scores.at_least(target_config.scores),
            )
        if target_config != current_config:
            self._plan(target_config)
        snapshot.note(traffic)
        return target_config != current_config

    def start(
        self,
        start_query: Callable[[JoinLanes, RunSettings], StreamingQuery],
        build_backfill: Callable[
            [DataFrame], DataFrame
        ] = lambda new_salts_df: new_salts_df,
    ) -> StreamingQuery:
        """Activate any newly required salt buckets, then start the query with the latest config.

        ``build_backfill`` maps the new buckets (:data:`NEW_SALT_SCHEMA` rows) to the rows that
        :meth:`sent` streams.
        """
        if self.review():
            latest_version = self._versions() - 1
            if (
                latest_version
                and Checkpoint(self.spark, self.settings).has_unfinished_batch
            ):
                # The batch may be partly written, so replay it with the old config for the same rows.
                replay_settings = replace(self.settings, single_batch=True)
                await_termination(
                    start_query(self._version(latest_version - 1), replay_settings)
                )
            if self.planned().scores.busy:
                overwrite_partition_dir(
                    build_backfill(self._new_lanes(latest_version)),
                    self._file("sent", latest_version).path,
                )
            self._file("opened", latest_version).make_folder()
        return start_query(self.planned(), self.settings)

    def sent(self, schema: str) -> DataFrame:
        """Return the stream of backfill rows written for new salt buckets.

        Spark prunes this source from the plan while it is empty, and rejects stored state whose
        columns later become nullable. The bucket and flag columns are therefore made non-nullable.
        """
        backfill_dir = self._folder("sent")
        backfill_dir.make_folder()
        backfill_df = self.spark.readStream.schema(schema).parquet(
            backfill_dir.path, recursiveFileLookup=True
        )
        return backfill_df.fillna({"only_lane": 0}).fillna(True)

    def earlier_saves(self, new_salts_df: DataFrame) -> DataFrame:
        """Return the saves in the join state, replicated to each new salt bucket of their key."""
        checkpoint = Checkpoint(self.spark, self.settings)
        if checkpoint.is_new:
            return new_salts_df.limit(0)
        return get_saves_from_state(checkpoint.left_join_state()).join(
            new_salts_df, "email"
        )

    def with_earlier_saves(self, saves_df: DataFrame) -> DataFrame:
        """Union a stream of saves with the backfill produced by :meth:`earlier_saves`."""
        backfill_df = self.sent(
            f"{saves_df.schema.toNullable().toDDL()}, only_lane int"
        )
        return saves_df.unionByName(backfill_df, allowMissingColumns=True)

    def _new_lanes(self, version: int) -> DataFrame:
        new_buckets = self._version(version).scores
        old_buckets = (
            self._version(version - 1).scores
            if version
            else Lanes(others=new_buckets.others)
        )
        hot_keys_df = self.spark.range(0, 1, 1, 1).select(
            explode(lit([*new_buckets.busy])).alias("email")
        )
        salts_df = hot_keys_df.withColumn("only_lane", new_buckets.all_of("email"))
        return salts_df.filter(col("only_lane") >= old_buckets.count_for("email"))

    def _versions(self) -> int:
        return len(self._folder("planned").names())

    def _version(self, version: int) -> JoinLanes:
        buckets_by_side = self._file("planned", version).read_json()
        return JoinLanes(
            **{side: Lanes(**buckets) for side, buckets in buckets_by_side.items()}
        )

    def _plan(self, salt_config: JoinLanes) -> None:
        self._file("planned", self._versions()).create_json(asdict(salt_config))

    def _root(self) -> Location:
        return Location(self.spark, f"{self.settings.checkpoint}/lanes")

    def _folder(self, name: str) -> Location:
        return self._root() / name

    def _file(self, dir_name: str, version: int) -> Location:
        return self._folder(dir_name) / f"{version:012d}"


def run_with_resalting(
    start_queries: Callable[[], Sequence[StreamingQuery]],
    salting: AdaptiveSalting,
    review_interval: timedelta = SKEW_CHECK_INTERVAL,
) -> None:
    """Run a job until it terminates, restarting a live job when it needs more salt buckets."""
    if salting.settings.interval is None:
        await_termination(*start_queries())
        return
    while not await_termination(
        *start_queries(), unless=salting.review, asked_every=review_interval
    ):
        pass
