from types import SimpleNamespace

import pytest

from footing.session import session_settings
from footing.sources.feeds import FileFeed, create_feed, normalise_kafka_columns
from footing.sources.scratch import new_scratch_path, get_checkpoint_dir
from footing.sources.sinks import FolderSink, NoopSink, to_kafka_messages, sink_at
from footing.streaming.runner import RunSettings, append, await_termination
from tests.compare import collect_sorted_rows
from tests.records import make_table_df, make_record, make_typed_df

KAFKA_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
    "timestampType int"
)


def test_kafka_feed_starts_from_earliest_offset():
    feed = create_feed(
        "kafka://a:9092,b:9092/scores", client_options={"kafka.client.rack": "east"}
    )
    assert feed.options() == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "scores",
        "startingOffsets": "earliest",
        "kafka.client.rack": "east",
    }


def test_addresses_resolve_to_kafka_topics_or_file_paths():
    assert sink_at("kafka://a:9092/graph").options() == {
        "kafka.bootstrap.servers": "a:9092",
        "topic": "graph",
    }
    assert sink_at("hdfs:///graph") == FolderSink("hdfs:///graph")
    assert sink_at(None) == NoopSink()
    assert create_feed("hdfs:///scores", batch_limit=3) == FileFeed("hdfs:///scores", 3)


@pytest.mark.parametrize("address", ["kafka://a:9092", "kafka:///scores"])
def test_rejects_incomplete_kafka_address(address):
    with pytest.raises(ValueError, match="host:port/topic"):
        create_feed(address)


def test_kafka_columns_are_normalised_to_record_schema(spark):
    rows = [make_record("payload", offset=7, partition=3)]
    actual_df = normalise_kafka_columns(make_typed_df(spark, rows, KAFKA_SCHEMA))
    expected_df = make_table_df(spark, "score_feed", rows)
    assert (actual_df.dtypes, collect_sorted_rows(actual_df)) == (
        expected_df.dtypes,
        collect_sorted_rows(expected_df),
    )


def test_salt_is_deterministic_across_file_split_sizes(spark, scores, tmp_path):
    for _ in range(4):
        scores.deliver([make_record("copy", offset=0)] * 5)

    def collect_salts(split_bytes):
        sink = FolderSink(str(tmp_path / f"salts-{split_bytes}"))
        split_conf = {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.minPartitionNum": "1",
        }
        with session_settings(spark, split_conf):
            settings = RunSettings(f"{sink.path}-checkpoint")
            await_termination(append(scores.feed.salted_stream(spark), sink, settings))
        return set(collect_sorted_rows(sink.read(spark, "salt int")))

    single_split_salts = collect_salts("128m")
    assert len(single_split_salts) == 20
    assert collect_salts("1k") == single_split_salts


def test_typed_rows_are_serialised_to_keyed_json_messages(spark):
    messages_df = to_kafka_messages(
        make_typed_df(spark, [("a", 1.5)], "customer string, score float")
    )
    assert collect_sorted_rows(messages_df) == [("a", '{"customer":"a","score":1.5}')]
    assert collect_sorted_rows(to_kafka_messages(messages_df)) == collect_sorted_rows(
        messages_df
    )


def test_write_batch_is_idempotent(spark, sink):
    sink.write_batch(spark.range(0, 2), "first")
    sink.write_batch(spark.range(2, 3), "second")
    sink.write_batch(spark.range(0, 2), "first")
    assert collect_sorted_rows(sink.read(spark, "id bigint")) == [(0,), (1,), (2,)]


def test_scratch_path_is_under_session_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "test")


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
