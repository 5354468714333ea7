"""Run the risk join as a batch job over the full history."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, concat, lit

from footing.functions.times import utc_date
from footing.operators.risk_join import (
    POINT_COLUMNS,
    to_graph_records,
    join_scores_to_profiles,
    join_scores_to_profiles_with_times,
)
from footing.sources import tables
from footing.sources.filesystem import Location
from footing.sources.folders import (
    rebalance_partitions,
    read_with_schema_of,
    overwrite_partition_dir,
    overwrite_partitions,
)
from footing.sources.scratch import new_scratch_path


def backfill_points(
    score_records: DataFrame, change_records: DataFrame, path: str
) -> DataFrame:
    """Write the graph's points partitioned by score record date, and return the stored table.

    Every day present in ``score_records`` is overwritten, even if it now yields no points.
    Other partitions are left unchanged.
    """
    joined = join_scores_to_profiles_with_times(score_records, change_records)
    points = joined.select(*POINT_COLUMNS, utc_date("score_time").alias("score_day"))
    existing_dirs = Location(points.sparkSession, path).names()
    observation = Observation()
    rebalanced = rebalance_partitions(points, ["score_day"])
    written_dirs_metric = collect_set(_partition_dir_name(col("score_day"))).alias(
        "folders"
    )
    overwrite_partitions(
        rebalanced.observe(observation, written_dirs_metric), path, ["score_day"]
    )

    if unwritten_dirs := set(existing_dirs) - set(observation.get["folders"]):
        input_partitions = score_records.select(
            _partition_dir_name(utc_date("record_time")).alias("folder")
        )
        for row in (
            input_partitions.distinct()
            .filter(col("folder").isin(unwritten_dirs))
            .collect()
        ):
            overwrite_partition_dir(
                points.drop("score_day").limit(0), f"{path}/{row.folder}"
            )
    return read_with_schema_of(points, path)


def risk_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each score to every profile save with the same email."""
    scores = tables.score_records(spark, data_dir)
    changes = tables.change_records(spark, data_dir)
    return join_scores_to_profiles(scores, changes)


def risk_wire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise each row of the risk join as the keyed JSON record that the graph consumes."""
    return to_graph_records(risk_join(spark, data_dir))


def risk_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the backfill twice and return the resulting table of graph points, partitioned by day."""
    scores = tables.score_records(spark, data_dir)
    changes = tables.change_records(spark, data_dir)
    path = new_scratch_path(spark, "graph-points")
    backfill_points(scores, changes, path)
    return backfill_points(scores, changes, path)


def _partition_dir_name(day: Column) -> Column:
    return concat(lit("score_day="), day.cast("string"))
