"""Builders for small test feeds and data directories. All customers and payloads are synthetic."""

import json
import uuid
from base64 import b64encode
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footing.sources.feeds import FileFeed

BASE_TIME = datetime(2024, 3, 1, tzinfo=UTC)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_RECORD_COLUMNS = {
    "record_key": pa.binary(),
    "record_value": pa.binary(),
    "topic": pa.string(),
    "partition_no": pa.int64(),
    "record_offset": pa.int64(),
    "record_time": _TIMESTAMP_TYPE,
    "time_type": pa.int32(),
}
_ARRIVAL_COLUMNS = {
    "partition_no": pa.int64(),
    "record_offset": pa.int64(),
    "arrived_at": _TIMESTAMP_TYPE,
}
TABLE_COLUMNS = {
    "score_feed": _RECORD_COLUMNS,
    "change_feed": _RECORD_COLUMNS,
    "graph_feed": _RECORD_COLUMNS,
    "score_arrivals": _ARRIVAL_COLUMNS,
    "change_arrivals": _ARRIVAL_COLUMNS,
    "set_snapshot": {
        "set_name": pa.string(),
        "member_text": pa.string(),
        "member_score": pa.float64(),
    },
    "step_tests": {
        "test_id": pa.int64(),
        "customer": pa.string(),
        "assessor_id": pa.int64(),
        "started_at": _TIMESTAMP_TYPE,
        "stopped_at": _TIMESTAMP_TYPE,
        "step_ms": pa.list_(pa.int32()),
    },
    "reader_offsets": {
        "job_name": pa.string(),
        "topic": pa.string(),
        "partition_no": pa.int64(),
        "next_offset": pa.int64(),
        "saved_at": _TIMESTAMP_TYPE,
    },
}

Payload = str | bytes | None


def utc_time(**elapsed: float) -> datetime:
    return BASE_TIME + timedelta(**elapsed)


def naive_time(**elapsed: float) -> datetime:
    """Return :func:`utc_time` as a naive UTC datetime, the form used to compare results."""
    return utc_time(**elapsed).replace(tzinfo=None)


def b64(data: str | bytes) -> str:
    return b64encode(data.encode() if isinstance(data, str) else data).decode()


def to_json(value: object) -> str:
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def make_score_event(
    customer: str | None, score: object, risk_time: datetime | str = BASE_TIME
) -> str:
    risk_date = risk_time if isinstance(risk_time, str) else risk_time.isoformat()
    return to_json({"customer": customer, "score": score, "riskDate": risk_date})


def make_profile(
    email: str | None, birth_day: str | None = "1950-01-03", **overrides: object
) -> str:
    defaults = {
        "customerName": "Ada Tester",
        "email": email,
        "phone": None,
        "birthDay": birth_day,
    }
    return to_json(defaults | overrides)


def make_set_entry(member: str | bytes, score: object = 0.0) -> dict:
    return {"element": b64(member), "score": score}


def make_set_write(
    set_name: str | bytes, *entries: dict | None, **overrides: object
) -> str:
    defaults = {"key": b64(set_name), "existType": "NONE", "ch": False, "incr": False}
    return to_json(
        defaults | {"zSetEntries": entries, "zsetEntries": entries} | overrides
    )


def make_profile_save(
    email: str | None, birth_day: str | None = "1950-01-03", **overrides: object
) -> str:
    return make_set_write(
        "Customer", make_set_entry(make_profile(email, birth_day, **overrides))
    )


def make_record(
    payload: Payload,
    offset: int,
    record_time: datetime = BASE_TIME,
    partition: int = 0,
    topic: str = "topic",
) -> tuple:
    value = payload.encode() if isinstance(payload, str) else payload
    return None, value, topic, partition, offset, record_time, 0


def make_arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    return _table_from_rows(rows, pa.schema(TABLE_COLUMNS[table_name]))


def make_table_df(
    spark: SparkSession, table_name: str, rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_typed_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame via Arrow so that reading it does not start a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(_table_from_rows(rows, arrow_schema))


def make_feed_df(spark: SparkSession, *payloads: Payload) -> DataFrame:
    """Create a feed DataFrame with one record per payload and sequential offsets from 0."""
    records = [make_record(payload, offset) for offset, payload in enumerate(payloads)]
    return make_table_df(spark, "score_feed", records)


def write_data_dir(directory: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    """Write each table as Parquet and return the directory path. Omitted tables are written empty."""
    for name in TABLE_COLUMNS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


class FakeTopic:
    """A test double for a topic, backed by a directory of Parquet files."""

    def __init__(self, directory: Path):
        directory.mkdir()
        self.feed = FileFeed(str(directory))
        self._next_offset = 0

    def deliver(self, records: Iterable[tuple]) -> None:
        """Write the records to one file atomically so a running job never reads a partial file."""
        temp_path = Path(self.feed.path, f".{uuid.uuid4().hex}.parquet")
        pq.write_table(make_arrow_table("score_feed", records), temp_path)
        temp_path.rename(temp_path.with_name(temp_path.name.lstrip(".")))

    def send(
        self, payload: Payload, record_time: datetime = BASE_TIME, partition: int = 0
    ) -> None:
        self.deliver([make_record(payload, self._next_offset, record_time, partition)])
        self._next_offset += 1


def delete_last_commit(checkpoint_dir: str) -> None:
    """Simulate a crash after a batch's output is written but before the batch is committed."""
    commits_dir = Path(checkpoint_dir, "query", "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for file in list(commits_dir.iterdir()):
        if file.name.lstrip(".").split(".")[0] == str(last_batch_id):
            file.unlink()


def _table_from_rows(rows: Iterable[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
