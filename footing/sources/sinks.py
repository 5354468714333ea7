"""Append-only sinks: file, Kafka and no-op."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json
from pyspark.sql.streaming import DataStreamWriter

from footing.sources.feeds import KAFKA_SCHEME, parse_kafka_address
from footing.sources.folders import overwrite_partition_dir


@dataclass(frozen=True)
class FolderSink:
    """A file sink with exactly-once semantics, including across restarts."""

    path: str
    partition_by: tuple[str, ...] = ()
    file_format: str = "parquet"

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        writer = df.writeStream.format(self.file_format).partitionBy(*self.partition_by)
        return writer.option("path", self.path)

    def write_batch(self, df: DataFrame, label: str) -> None:
        """Write a batch to the subdirectory for ``label``, which a retry fully overwrites."""
        overwrite_partition_dir(
            df, self._batch_folder(label), self.partition_by, self.file_format
        )

    @contextmanager
    def written(self, df: DataFrame, label: str) -> Iterator[DataFrame]:
        """Write a batch and yield it read back from storage to avoid recomputation."""
        self.write_batch(df, label)
        reader = df.sparkSession.read.schema(df.schema).format(self.file_format)
        yield reader.load(self._batch_folder(label))

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read all rows written so far."""
        return (
            spark.read.schema(schema)
            .format(self.file_format)
            .load(self.path)
            .drop("batch")
        )

    def _batch_folder(self, label: str) -> str:
        return f"{self.path}/batch={quote(label, safe='')}"


@dataclass(frozen=True)
class TopicSink:
    """A Kafka sink with at-least-once semantics: a retried batch is sent again."""

    servers: str
    topic: str
    client_options: dict[str, str] = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            **self.client_options,
        }

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        return (
            to_kafka_messages(df).writeStream.format("kafka").options(**self.options())
        )

    def write_batch(self, df: DataFrame, label: str) -> None:
        to_kafka_messages(df).write.save(
            format="kafka", mode="append", **self.options()
        )

    @contextmanager
    def written(self, df: DataFrame, label: str) -> Iterator[DataFrame]:
        with cached(df):
            self.write_batch(df, label)
            yield df


@dataclass(frozen=True)
class NoopSink:
    """A sink for console-only jobs. It still evaluates all rows to keep stream state complete."""

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.format("noop")

    def write_batch(self, df: DataFrame, label: str) -> None:
        df.write.save(format="noop", mode="append")

    @contextmanager
    def written(self, df: DataFrame, label: str) -> Iterator[DataFrame]:
        with cached(df):
            self.write_batch(df, label)
            yield df


Sink = FolderSink | TopicSink | NoopSink


def to_kafka_messages(df: DataFrame) -> DataFrame:
    """Serialise rows as Kafka messages: the first column as key, all columns as a JSON value."""
    if df.columns == ["key", "value"]:
        return df
    key = col(df.columns[0]).cast("string")
    return df.select(key.alias("key"), to_json(struct(*df.columns)).alias("value"))


def sink_at(address: str | None, client_options: dict[str, str] | None = None) -> Sink:
    """Create a sink from a ``kafka://`` address or a path, or a no-op sink for ``None``."""
    if address is None:
        return NoopSink()
    if address.startswith(KAFKA_SCHEME):
        return TopicSink(*parse_kafka_address(address), client_options or {})
    return FolderSink(address)


@contextmanager
def cached(df: DataFrame) -> Iterator[None]:
    """Persist a micro-batch for the duration of the block so that it is computed only once."""
    df.persist()
    try:
        yield
    finally:
        df.unpersist()
