"""Skew handling for joins where a hot key, such as a shared login, holds much of the data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from math import ceil, log2, sqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from footing.session import get_shuffle_partitions
from footing.sources.scratch import materialize_with_metrics

# Session config: keys with fewer rows than this are never worth splitting.
MIN_SLICE_ROWS_CONF = "spark.footing.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 20_000

# Slices are hashed to shuffle partitions; using several per partition evens out hash collisions.
_SLICES_PER_PARTITION = 4

# A salt bucket costs only one copy of the other side's rows, and sampling may underestimate a key's
# join output, so salt buckets are smaller than slices.
_SALT_BUCKETS_PER_SLICE = 8

_TRAFFIC_SAMPLE_FRACTION = 0.02


def target_rows_per_slice(spark: SparkSession, total_rows: float) -> int:
    """Return how many rows of a single key one task should process, given ``total_rows``."""
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS_CONF, str(_DEFAULT_MIN_SLICE_ROWS)))
    return max(
        min_rows,
        ceil(total_rows / (_SLICES_PER_PARTITION * get_shuffle_partitions(spark))),
    )


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    carry_hash: bool = True,
) -> DataFrame:
    """Join ``df`` many-to-one to ``lookup_df`` in a way that lets Spark split skewed partitions.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
    shuffle and nothing downstream relies on the join's partitioning. A table just aggregated by the
    same keys breaks the first condition, and a subsequent ``groupBy`` breaks the second. Adding a
    hash of the keys as an extra join key gives the join its own partitioning, which restores both.

    The hash does not compress, so it can double the shuffle size for narrow rows. With
    ``carry_hash=False`` it is recomputed after the shuffle, and the result has only the key
    columns of ``df``.
    """
    key_hash = xxhash64(*keys)
    if not carry_hash:
        aliases = {key: f"_table_{key}" for key in keys}
        key_conditions = [col(key) == col(alias) for key, alias in aliases.items()]
        join_conditions = [key_hash == xxhash64(*aliases.values()), *key_conditions]
        return df.join(
            lookup_df.withColumnsRenamed(aliases), join_conditions, how
        ).drop(*aliases.values())
    left = df.withColumn("_key_hash", key_hash)
    right = lookup_df.withColumn("_key_hash", key_hash)
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


@dataclass(frozen=True)
class Lanes:
    """Salt bucket (lane) counts per key, for skew that AQE misses: streams and join fan-out.

    Each row on the skewed side goes to one bucket of its key and each row on the other side is
    replicated to all of them, so every pair still matches exactly once. ``busy`` maps hot keys to
    their bucket counts, and ``others`` is the count for all remaining keys.
    """

    busy: Mapping[str, int] = field(default_factory=dict)
    others: int = 1

    def __post_init__(self) -> None:
        if min([self.others, *self.busy.values()]) < 1:
            raise ValueError("every key needs at least one lane")

    def count_for(self, key_col: str) -> Column:
        """Return the bucket count for a row's key, using one set lookup per distinct count."""
        count_expr = lit(self.others)
        for num_buckets in sorted(set(self.busy.values())):
            hot_keys = [key for key, count in self.busy.items() if count == num_buckets]
            count_expr = when(col(key_col).isin(hot_keys), num_buckets).otherwise(
                count_expr
            )
        return count_expr

    def one_of(self, key_col: str, salt_col: str) -> Column:
        """Return a row's salt bucket. ``salt_col`` must be stable across task and batch retries."""
        return pmod(col(salt_col), self.count_for(key_col))

    def all_of(self, key_col: str) -> Column:
        """Return a generator expression that replicates a row to every salt bucket of its key."""
        return explode(sequence(lit(0), self.count_for(key_col) - 1))

    def at_least(self, required: "Lanes") -> "Lanes":
        """Return a copy with the bucket count raised for each hot key where ``required`` is higher."""
        increased = {
            key: n
            for key, n in required.busy.items()
            if n > self.busy.get(key, self.others)
        }
        return Lanes({**self.busy, **increased}, self.others)


@dataclass(frozen=True)
class Traffic:
    """Estimated left and right row counts for a join's hot keys, and ``total_rows`` for all keys.

    A key is hot, and listed in ``busy``, if its input and output rows exceed the per-task target.
    ``new_counts`` holds each key's ``new_left`` and ``new_right`` counts, excluding earlier ones.
    """

    busy: Mapping[str, tuple[float, float]]
    total_rows: float
    slice_rows: int
    slices: int
    new_counts: DataFrame

    @classmethod
    def measure(
        cls,
        left_sample: DataFrame,
        right: DataFrame,
        key: str,
        right_is_sample: bool = False,
        earlier: DataFrame | None = None,
    ) -> "Traffic":
        """Estimate counts from the large side's :func:`sample_traffic` output and the small side.

        The small side may also be sampled, but pass it in full if available: each of a key's few
        rows there multiplies its join output. ``earlier`` adds the ``new_counts`` of previous
        measurements.
        """
        spark = right.sparkSession
        right_fraction = _TRAFFIC_SAMPLE_FRACTION if right_is_sample else 1
        combined = left_sample.selectExpr(key, "true AS is_left").union(
            right.selectExpr(key, "false")
        )
        left_rows = new_left = count_if("is_left") / _TRAFFIC_SAMPLE_FRACTION
        right_rows = new_right = count_if(~col("is_left")) / right_fraction
        if earlier is not None:
            combined = combined.unionByName(earlier, allowMissingColumns=True)
            left_rows = new_left + zeroifnull(F.sum("new_left"))
            right_rows = new_right + zeroifnull(F.sum("new_right"))
        estimates = combined.groupBy(key).agg(
            left_rows.alias("left_rows"),
            right_rows.alias("right_rows"),
            new_left.alias("new_left"),
            new_right.alias("new_right"),
        )
        input_rows = expr("left_rows + right_rows")
        cost = input_rows + expr("left_rows * right_rows")
        estimates, metrics = materialize_with_metrics(
            estimates, total=F.sum(input_rows), top=F.max(cost)
        )
        total_rows = metrics["total"] or 0
        num_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(spark)
        slice_rows, hot_keys = target_rows_per_slice(spark, total_rows), []
        if total_rows and metrics["top"] > slice_rows:
            # Any key past this limit has less than one slice's share of the cost, so is not salted.
            hot_keys = (
                estimates.filter(cost > slice_rows)
                .orderBy(cost.desc())
                .take(num_slices)
            )
        new_counts = estimates.select(key, "new_left", "new_right").filter(
            "new_left + new_right > 0"
        )
        return cls(
            {row[0]: row[1:3] for row in hot_keys},
            total_rows,
            slice_rows,
            num_slices,
            new_counts,
        )

    @property
    def is_ample(self) -> bool:
        """Whether there are enough rows that more data with the same skew needs no more buckets."""
        return self.total_rows > (self.slice_rows - 1) * self.slices

    def lanes(self, split_right: bool) -> tuple[Lanes, Lanes]:
        """Compute both sides' salt buckets. Left rows are replicated only with ``split_right``."""
        rows_per_bucket = self.slice_rows / _SALT_BUCKETS_PER_SLICE
        max_cells = self.slices * _SALT_BUCKETS_PER_SLICE
        grids = {
            key: _compute_salt_grid(*counts, rows_per_bucket, max_cells)
            for key, counts in self.busy.items()
        }
        if not split_right:
            grids = {
                key: (min(left * right, ceil(self.busy[key][0])), 1)
                for key, (left, right) in grids.items()
            }
        return (
            Lanes(
                {
                    key: _round_to_power_of_two(left)
                    for key, (left, _) in grids.items()
                    if left > 1
                }
            ),
            Lanes(
                {
                    key: _round_to_power_of_two(right)
                    for key, (_, right) in grids.items()
                    if right > 1
                }
            ),
        )


def sample_traffic(records: DataFrame) -> DataFrame:
    """Sample a feed at the rate :meth:`Traffic.measure` expects. This only affects partitioning."""
    return records.sample(_TRAFFIC_SAMPLE_FRACTION, seed=0)


def _round_to_power_of_two(count: int) -> int:
    """Round a bucket count to keep the lookup short and stable under small changes in traffic."""
    return 2 ** round(log2(count))


def _compute_salt_grid(
    left_rows: float, right_rows: float, rows_per_bucket: float, max_cells: int
) -> tuple[int, int]:
    """Return one key's left and right bucket counts. Each bucket pair is a cell joined by one task.

    Replication is lowest when a cell holds the same number of rows from both sides.
    """
    num_cells = min(left_rows * right_rows / rows_per_bucket, max_cells)
    balanced_left_buckets = min(
        sqrt(num_cells * left_rows / max(right_rows, 1)), num_cells
    )
    left_buckets = ceil(max(left_rows / rows_per_bucket, balanced_left_buckets, 1))
    return left_buckets, ceil(
        max(right_rows / rows_per_bucket, num_cells / left_buckets, 1)
    )
