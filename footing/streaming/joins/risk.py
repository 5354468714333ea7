"""The risk job: join the two streams on email and publish a record per match for the live graph.

Either side may arrive first and there is no time bound, so the join keeps every record in state.
See ``footing.streaming.joins.bounded`` for joins that evict state.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit
from pyspark.sql.streaming import StreamingQuery

from footing import schemas
from footing.operators.risk_join import (
    POINT_SCHEMA,
    POINT_COLUMNS,
    JoinLanes,
    to_graph_records,
    salted_join,
    prepare_profile_side,
    prepare_score_side,
)
from footing.operators.skew import Lanes
from footing.sources import tables
from footing.sources.feeds import Feed
from footing.sources.filesystem import Location
from footing.sources.positions import (
    TOPIC_PARTITION_COLUMNS,
    RISK_JOB_NAME,
    advance_offsets,
    get_latest_offsets,
    get_offset_table,
)
from footing.sources.sinks import Sink, cached
from footing.streaming.lanes import AdaptiveSalting
from footing.streaming.runner import (
    OneOffRun,
    RunSettings,
    append,
    append_and_show,
    for_each_batch,
    await_termination,
    write_and_show,
)


def start_join(
    spark: SparkSession,
    scores: Feed,
    changes: Feed,
    start_writer: Callable[[DataFrame, RunSettings], StreamingQuery],
    settings: RunSettings,
    distinct_profiles: bool = False,
) -> StreamingQuery:
    """Build the stream-stream join and pass it to ``start_writer`` to start the query.

    Each profile save joins with all of the customer's scores again. With ``distinct_profiles``,
    saves are first deduplicated by email and birth year.
    """
    salting = AdaptiveSalting(spark, scores, changes, settings)

    def start_query(
        salt_config: JoinLanes, query_settings: RunSettings
    ) -> StreamingQuery:
        saves_df = prepare_profile_side(changes.salted_stream(spark))
        if distinct_profiles:
            saves_df = _deduplicate_profiles(saves_df, salt_config.profiles)
            salt_config = JoinLanes(scores=salt_config.scores)
        scores_df = prepare_score_side(scores.salted_stream(spark))
        joined_df = salted_join(
            scores_df, salting.with_earlier_saves(saves_df), salt_config
        )
        return start_writer(joined_df.select(*POINT_COLUMNS), query_settings)

    return salting.start(start_query, salting.earlier_saves)


def start_risk_job(
    spark: SparkSession,
    scores: Feed,
    changes: Feed,
    sink: Sink,
    settings: RunSettings,
    distinct_profiles: bool = False,
) -> StreamingQuery:
    """Publish the joined rows to ``sink`` as keyed JSON records and print them to the console."""

    def start_writer(
        points_df: DataFrame, query_settings: RunSettings
    ) -> StreamingQuery:
        return append_and_show(to_graph_records(points_df), sink, query_settings)

    return start_join(spark, scores, changes, start_writer, settings, distinct_profiles)


def start_recoverable_risk_job(
    spark: SparkSession,
    scores: Feed,
    changes: Feed,
    sink: Sink,
    settings: RunSettings,
    offsets_path: str,
) -> StreamingQuery:
    """Start a variant of :func:`start_risk_job` that commits its offsets after each batch.

    If the checkpoint is lost, restart with a new one. The job then replays the feeds to rebuild its
    state, but skips matches where both records precede the offsets committed by it or a recovery.
    """
    offset_table = get_offset_table(spark, offsets_path)
    start_offsets_file = Location(spark, f"{settings.checkpoint}/began_at.json")
    if not start_offsets_file.exists():
        start_offsets_file.create_json(
            get_latest_offsets(offset_table.read(), RISK_JOB_NAME)
            .drop("saved_at")
            .collect()
        )
    is_unread = _is_unread(start_offsets_file.read_json())
    offset_columns = [*TOPIC_PARTITION_COLUMNS, "record_offset"]
    salting = AdaptiveSalting(spark, scores, changes, settings)

    def publish_batch(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            write_and_show(
                sink,
                settings.console,
                batch_df.dropna(subset="value").drop(*offset_columns),
                label,
            )
            advance_offsets(
                offset_table, RISK_JOB_NAME, batch_df.filter("value IS NULL"), label
            )

    def start_query(
        salt_config: JoinLanes, query_settings: RunSettings
    ) -> StreamingQuery:
        raw_scores_df = scores.salted_stream(spark)
        raw_changes_df = changes.salted_stream(spark)
        scores_df = prepare_score_side(
            raw_scores_df.withColumn("new_score", is_unread), "new_score"
        )
        saves_df = prepare_profile_side(
            raw_changes_df.withColumn("new_save", is_unread), "new_save"
        )
        joined_df = salted_join(
            scores_df, salting.with_earlier_saves(saves_df), salt_config
        )
        # Union the input offsets with the output so that both are saved in the same batch.
        offsets_df = raw_scores_df.select(*offset_columns).union(
            raw_changes_df.select(*offset_columns)
        )
        output_df = to_graph_records(joined_df.filter("new_score OR new_save"))
        return for_each_batch(
            output_df.unionByName(offsets_df, allowMissingColumns=True),
            publish_batch,
            query_settings,
        )

    return salting.start(start_query, salting.earlier_saves)


def start_join_job(
    spark: SparkSession,
    scores: Feed,
    changes: Feed,
    sink: Sink,
    settings: RunSettings,
    distinct_profiles: bool = False,
) -> StreamingQuery:
    """Append the joined rows to ``sink`` as typed rows, for analysis rather than for the graph."""

    def start_writer(
        points_df: DataFrame, query_settings: RunSettings
    ) -> StreamingQuery:
        return append(points_df, sink, query_settings)

    return start_join(spark, scores, changes, start_writer, settings, distinct_profiles)


def stream_risk_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the risk job once and return the keyed JSON records it publishes for the graph."""
    scores = tables.score_feed(data_dir)
    changes = tables.change_feed(data_dir)
    run = OneOffRun.new(spark)
    await_termination(start_risk_job(spark, scores, changes, run.sink, run.settings))
    return run.sink.read(spark, schemas.KEY_VALUE_SCHEMA)


def stream_risk_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every score and profile save pair matched by the streaming join."""
    return _run_join_once(spark, data_dir, distinct_profiles=False)


def stream_risk_join_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every score joined with each distinct birth year saved for its customer."""
    return _run_join_once(spark, data_dir, distinct_profiles=True)


def _is_unread(offsets: list[tuple[str, int, int]]) -> Column:
    """Return whether a record is at or past its topic partition's offset, or true if none exists."""
    is_read = lit(False)
    for topic in {topic for topic, _, _ in offsets}:
        topic_offsets = {
            partition: offset for name, partition, offset in offsets if name == topic
        }
        offset_array = lit(
            [
                topic_offsets.get(partition)
                for partition in range(max(topic_offsets) + 1)
            ]
        )
        start_offset = get(offset_array, col("partition_no").try_cast("int"))
        is_read |= (col("topic") == topic) & (col("record_offset") < start_offset)
    return ~coalesce(is_read, lit(False))


def _deduplicate_profiles(profiles_df: DataFrame, salt_buckets: Lanes) -> DataFrame:
    """Deduplicate by email and birth year, first within each salt bucket if there are hot keys."""
    if salt_buckets.busy:
        salted_df = profiles_df.withColumn(
            "_lane", salt_buckets.one_of("email", "salt")
        )
        profiles_df = salted_df.dropDuplicates(["email", "birthYear", "_lane"]).drop(
            "_lane"
        )
    return profiles_df.dropDuplicates(["email", "birthYear"])


def _run_join_once(
    spark: SparkSession, data_dir: str, distinct_profiles: bool
) -> DataFrame:
    scores = tables.score_feed(data_dir)
    changes = tables.change_feed(data_dir)
    run = OneOffRun.new(spark)
    await_termination(
        start_join_job(
            spark, scores, changes, run.sink, run.settings, distinct_profiles
        )
    )
    return run.sink.read(spark, POINT_SCHEMA)
