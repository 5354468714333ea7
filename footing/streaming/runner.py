"""Start streaming queries and configure their trigger, checkpoint, state store and output."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from time import monotonic

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from footing.session import session_settings, get_unset_defaults
from footing.sources.filesystem import Location
from footing.sources.scratch import new_scratch_path
from footing.sources.sinks import FolderSink, Sink
from footing.streaming.console import PREVIEW_PRINTER, Console

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_CONF = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise every state store preallocates megabytes of disk, regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# On a local filesystem, the default checkpoint file manager forks several shell commands per rename.
_LOCAL_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}

_POLL_SECONDS = 5


@dataclass(frozen=True)
class RunSettings:
    """Streaming job settings. ``checkpoint`` is a shared directory that restarts resume from.

    Without an ``interval`` the job processes all available data and stops. With one it triggers a
    batch at that interval until stopped. ``single_batch`` stops it after one batch.
    ``state_on_disk`` stores state in RocksDB, unless the session sets its own state store provider.
    ``state_partitions`` is fixed at the first start. It defaults to the session's number of
    shuffle partitions, or to the number of cores if that is unset.
    """

    checkpoint: str
    interval: timedelta | None = None
    state_on_disk: bool = True
    state_partitions: int | None = None
    console: Console = Console()
    single_batch: bool = False

    @property
    def query_checkpoint(self) -> str:
        """The subdirectory used as Spark's ``checkpointLocation``."""
        return f"{self.checkpoint}/query"


def append(df: DataFrame, sink: Sink, settings: RunSettings) -> StreamingQuery:
    """Append a stream to ``sink``."""
    return _start_query(
        df.sparkSession, sink.stream_writer(df).outputMode("append"), settings
    )


def append_and_show(
    df: DataFrame, sink: Sink, settings: RunSettings, mode: str = "append"
) -> StreamingQuery:
    """Append a stream to ``sink`` and print every batch to the console.

    A single query does both, so the feeds are read once and state is not duplicated. Spark's
    console sink would also collect each entire batch to the driver.
    """
    return for_each_batch(
        df, partial(write_and_show, sink, settings.console), settings, mode
    )


def write_and_show(sink: Sink, console: Console, batch: DataFrame, label: str) -> None:
    with sink.written(batch, label) as written_df:
        if console.rows != 0:
            print(f"Batch {label}")
            console.show(written_df)


def for_each_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    settings: RunSettings,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` with every micro-batch and its label.

    A batch retried after a failure keeps the same label. Batch IDs reset with a new checkpoint,
    so the label also includes the checkpoint's query ID.
    """

    def process_with_label(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch_df, f"{batch_id:08d}-{query_id}")

    writer = df.writeStream.outputMode(mode).foreachBatch(process_with_label)
    return _start_query(df.sparkSession, writer, settings)


def get_stream_id(label: str) -> str:
    """Return the query ID from a batch label, which is shared by all batches of a checkpoint."""
    return label.partition("-")[2]


def await_termination(
    *queries: StreamingQuery,
    unless: Callable[[], bool] = lambda: False,
    asked_every: timedelta = timedelta(0),
) -> bool:
    """Block until any of the queries terminates or fails, then stop all of them.

    Returns False if the ``unless`` callback ended the wait early.
    """
    try:
        last_check_time = monotonic()
        while not any(query.awaitTermination(_POLL_SECONDS) for query in queries):
            if monotonic() - last_check_time >= asked_every.total_seconds():
                if unless():
                    return False
                last_check_time = monotonic()
        return True
    finally:
        for query in queries:
            query.stop()


@dataclass(frozen=True)
class OneOffRun:
    """A new scratch directory on shared storage for one run of a job over recorded feeds."""

    folder: str
    settings: RunSettings

    @classmethod
    def new(
        cls, spark: SparkSession, console: Console = PREVIEW_PRINTER
    ) -> "OneOffRun":
        run_dir = new_scratch_path(spark, "stream")
        return cls(run_dir, RunSettings(f"{run_dir}/checkpoint", console=console))

    @property
    def output(self) -> str:
        return f"{self.folder}/output"

    @property
    def sink(self) -> FolderSink:
        return FolderSink(self.output)


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, settings: RunSettings
) -> StreamingQuery:
    if settings.single_batch:
        writer = writer.trigger(once=True)
    elif settings.interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        interval_ms = settings.interval // timedelta(milliseconds=1)
        writer = writer.trigger(processingTime=f"{interval_ms} milliseconds")
    # A query copies the session config when it starts, so these overrides apply only to it.
    with session_settings(spark, _build_query_conf(spark, settings)):
        return writer.option("checkpointLocation", settings.query_checkpoint).start()


def _build_query_conf(spark: SparkSession, settings: RunSettings) -> dict[str, str]:
    """Return the per-query SQL config to apply on top of the session config."""
    query_conf = get_unset_defaults(
        spark, {_SHUFFLE_PARTITIONS_KEY: str(spark.sparkContext.defaultParallelism)}
    )
    if (
        settings.state_on_disk
        and spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is None
    ):
        query_conf |= get_unset_defaults(spark, _ROCKSDB_STATE_CONF)
    if Location(spark, settings.checkpoint).is_local():
        query_conf |= get_unset_defaults(spark, _LOCAL_CHECKPOINT_CONF)
    if settings.state_partitions is not None:
        query_conf[_SHUFFLE_PARTITIONS_KEY] = str(settings.state_partitions)
    return query_conf
