"""Downsample the graph's points for plotting, by binning or stratified sampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, countDistinct, floor, least, lit, xxhash64

from footing import schemas
from footing.operators.profiles import with_latest_birth_year
from footing.operators.risk_join import to_graph_records, join_scores_to_profiles
from footing.operators.scores import settled_scores
from footing.operators.top_rows import top_n_with_group_size
from footing.sources import tables
from footing.sources.scratch import new_scratch_path

POINTS_PER_BIRTH_YEAR = 200


def write_graph_jsonl(records: DataFrame, path: str) -> None:
    """Write the values of published records as JSON Lines. ``path`` must not already exist."""
    records.select("value").write.text(path, compression="lz4")


def read_graph_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Read published JSON Lines with the graph's schema of four string fields."""
    return spark.read.schema(schemas.GRAPH_POINT_SCHEMA).json(path, mode="FAILFAST")


def build_score_histogram(points: DataFrame) -> DataFrame:
    """Count published points and distinct customers by birth year and integer score bin."""
    score_bin = floor(col("score").cast("float")).alias("score_bin")
    return (
        points.filter("score IS NOT NULL")
        .groupBy("birthYear", score_bin)
        .agg(count("*").alias("points"), countDistinct("customer").alias("customers"))
    )


def sample_points(
    points: DataFrame, sample_size: int = POINTS_PER_BIRTH_YEAR, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` deduplicated scores per birth year, with a sampling ``weight``.

    The weight is the number of scores each row represents. Rows with the smallest key hashes are
    selected (bottom-k sampling), so the sample is uniform and deterministic in any row order.
    """
    key_hash = xxhash64(lit(seed), "customer", "risk_time")
    sampled = top_n_with_group_size(
        points, "birthYear", [key_hash, "customer", "risk_time"], sample_size
    )
    weight = col("group_size") / least("group_size", lit(sample_size))
    return sampled.select(
        "customer", "risk_time", "score", "birthYear", weight.alias("weight")
    )


def risk_graph_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the graph records through JSON Lines and count them by birth year and score bin."""
    scores = tables.score_records(spark, data_dir)
    changes = tables.change_records(spark, data_dir)
    path = new_scratch_path(spark, "graph-lines")
    write_graph_jsonl(to_graph_records(join_scores_to_profiles(scores, changes)), path)
    return build_score_histogram(read_graph_jsonl(spark, path))


def graph_point_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of up to 200 deduplicated scores per birth year."""
    deduped_scores = settled_scores(tables.score_records(spark, data_dir))
    return sample_points(
        with_latest_birth_year(deduped_scores, tables.change_records(spark, data_dir))
    )
