"""Rebuild the store's sorted sets by applying the change feed to the snapshot.

Replaying writes sequentially would send a hot key's entire history through a single task.
Instead, a member's final score is derived from three aggregates:

* the first write that can insert (any except ``XX``) creates the member and sets its score;
* after that, every write that can update (any except ``NX``) applies;
* the final score is therefore that of the insert or the last overwrite, whichever is later, plus
  the sum of subsequent increments.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from footing import schemas
from footing.functions.text import to_base64
from footing.operators.envelopes import parse_store_writes, explode_members
from footing.operators.skew import skew_aware_join
from footing.sources import tables
from footing.sources.folders import (
    hash_bucket,
    read_with_schema_of,
    write_partitioned_table,
)
from footing.sources.scratch import materialize, new_scratch_path

# The store represents sorted set scores as doubles.
_SET_WRITE_SCHEMA = (
    "key string, existType string, incr boolean, "
    "zSetEntries array<struct<element string, score double>>"
)
_MEMBER_KEY = ["set_name", "member"]

# Set names come from the data and may not be valid directory names, so partition by hash bucket.
_NUM_SET_BUCKETS = 64


def extract_member_writes(snapshot: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per member write, treating snapshot rows as upserts that precede the feed."""
    entries = explode_members(parse_store_writes(records, _SET_WRITE_SCHEMA))
    feed_writes = (
        entries.dropna(subset=[*_MEMBER_KEY])
        .filter("member_score IS NOT NULL")
        .selectExpr(
            *_MEMBER_KEY,
            *schemas.FEED_ORDER_COLUMNS,
            "member_no",
            "member_score",
            "envelope.existType IS DISTINCT FROM 'XX' AS may_create",
            "envelope.existType IS DISTINCT FROM 'NX' AS may_update",
            "envelope.incr IS TRUE AS adds",
        )
    )
    snapshot_writes = snapshot.selectExpr(
        "set_name",
        "binary(member_text) AS member",
        "member_score",
        "true AS may_create",
        "true AS may_update",
        "false AS adds",
    )
    # Snapshot rows have null ordering columns, so they sort first.
    write_struct = struct(
        *schemas.FEED_ORDER_COLUMNS, "member_no", "member_score"
    ).alias("write")
    writes = feed_writes.unionByName(snapshot_writes, allowMissingColumns=True)
    return writes.select(*_MEMBER_KEY, write_struct, "may_create", "may_update", "adds")


def replay_member_writes(writes: DataFrame) -> DataFrame:
    """Compute the final members and scores from the output of :func:`extract_member_writes`."""
    writes = materialize(writes)
    base_writes = (
        writes.groupBy(*_MEMBER_KEY)
        .agg(
            expr("min(write) FILTER (WHERE may_create) AS created"),
            expr("max(write) FILTER (WHERE may_update AND NOT adds) AS replaced"),
        )
        .filter("created IS NOT NULL")
        .selectExpr(*_MEMBER_KEY, "greatest(created, replaced) AS base")
    )
    increments = (
        writes.filter("may_update AND adds").select(*_MEMBER_KEY, "write").distinct()
    )
    later_increments = skew_aware_join(increments, base_writes, _MEMBER_KEY).filter(
        "write > base"
    )
    return (
        base_writes.select(*_MEMBER_KEY, "base.member_score")
        .unionByName(later_increments.select(*_MEMBER_KEY, "write.member_score"))
        .groupBy(*_MEMBER_KEY)
        .agg(F.sum("member_score").alias("member_score"))
        .select("set_name", to_base64(col("member")).alias("element"), "member_score")
    )


def write_sorted_sets(
    snapshot: DataFrame, change_records: DataFrame, path: str
) -> DataFrame:
    """Write the rebuilt sets and return the stored table."""
    members = replay_member_writes(extract_member_writes(snapshot, change_records))
    bucketed_members = members.withColumn(
        "set_bucket", hash_bucket(_NUM_SET_BUCKETS, "set_name")
    )
    write_partitioned_table(bucketed_members, path, ["set_bucket"])
    return read_with_schema_of(bucketed_members, path).drop("set_bucket")


def sorted_set_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sorted set member and its score as of the end of the change feed."""
    snapshot = tables.set_snapshot(spark, data_dir)
    changes = tables.change_records(spark, data_dir)
    return write_sorted_sets(snapshot, changes, new_scratch_path(spark, "sorted-sets"))
