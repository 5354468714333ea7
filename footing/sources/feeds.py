"""Readers for feeds: topics consumed live from Kafka or replayed from Parquet files.

Both kinds support batch and streaming reads and return ``schemas.RECORD_SCHEMA``. Reads start at
the earliest record, unless a batch read specifies a ``since`` timestamp. A *salted* stream adds a
``salt`` column, which differs even between exact duplicates of a record but is deterministic across
repeated reads of the same row.
"""

from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footing import schemas
from footing.sources.filesystem import Location

KAFKA_SCHEME = "kafka://"


@dataclass(frozen=True)
class FileFeed:
    """A feed backed by a single Parquet file or an append-only directory, read recursively."""

    path: str
    files_per_batch: int | None = None

    def batch(self, spark: SparkSession, since: datetime | None = None) -> DataFrame:
        reader = spark.read.schema(schemas.RECORD_SCHEMA).option(
            "recursiveFileLookup", True
        )
        if since is not None:
            reader = reader.options(
                modifiedAfter=f"{since.astimezone(UTC):%FT%T}", timeZone="UTC"
            )
        return reader.parquet(self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(schemas.RECORD_SCHEMA).option(
            "recursiveFileLookup", True
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if Location(spark, self.path).is_file():
            # The streaming file source requires a directory or glob, so match the file with a glob.
            parent_dir, separator, file_name = self.path.rpartition("/")
            return reader.parquet(f"{parent_dir}{separator}{{{file_name}}}")
        return reader.parquet(self.path)

    def salted_stream(self, spark: SparkSession) -> DataFrame:
        salt = F.hash("_metadata.file_name", "_metadata.row_index")
        return self.stream(spark).withColumn("salt", salt)


@dataclass(frozen=True)
class KafkaFeed:
    """A Kafka feed. ``client_options``, such as credentials, are passed to the connector as is."""

    servers: str
    topic: str
    records_per_batch: int | None = None
    client_options: dict[str, str] = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            **self.client_options,
        }

    def batch(self, spark: SparkSession, since: datetime | None = None) -> DataFrame:
        options = self.options()
        if since is not None:
            options["startingTimestamp"] = str(int(since.timestamp() * 1000))
            options["startingOffsetsByTimestampStrategy"] = "latest"
        return normalise_kafka_columns(spark.read.load(format="kafka", **options))

    def stream(self, spark: SparkSession) -> DataFrame:
        options = self.options()
        if self.records_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.records_per_batch)
        return normalise_kafka_columns(spark.readStream.load(format="kafka", **options))

    def salted_stream(self, spark: SparkSession) -> DataFrame:
        return self.stream(spark).withColumn("salt", F.hash(*schemas.POSITION_COLUMNS))


Feed = FileFeed | KafkaFeed


def normalise_kafka_columns(df: DataFrame) -> DataFrame:
    """Rename and cast the Kafka connector's columns to match ``schemas.RECORD_SCHEMA``."""
    return df.selectExpr(
        "key AS record_key",
        "value AS record_value",
        "topic",
        "bigint(`partition`) AS partition_no",
        "`offset` AS record_offset",
        "`timestamp` AS record_time",
        "timestampType AS time_type",
    )


def parse_kafka_address(address: str) -> tuple[str, str]:
    """Parse ``kafka://host:port[,host:port]/topic`` into bootstrap servers and topic."""
    servers, _, topic = address.removeprefix(KAFKA_SCHEME).partition("/")
    if not servers or not topic:
        raise ValueError(f"expected {KAFKA_SCHEME}host:port/topic, got {address!r}")
    return servers, topic


def create_feed(
    address: str,
    batch_limit: int | None = None,
    client_options: dict[str, str] | None = None,
) -> Feed:
    """Create a feed from a ``kafka://`` address or a path.

    ``batch_limit`` caps each micro-batch, in records for Kafka and in files for a path.
    """
    if address.startswith(KAFKA_SCHEME):
        return KafkaFeed(
            *parse_kafka_address(address), batch_limit, client_options or {}
        )
    return FileFeed(address, batch_limit)
