"""Skew-tolerant window functions over each key's ordered rows.

A plain ``Window.partitionBy(customer)`` sorts all of a customer's rows in a single task. Here a
key that exceeds the per-task row target is range-partitioned into consecutive *slices*, and the
window runs within each slice. Each slice gets a copy of the previous slice's last rows as overlap
for lookbacks, and the other slices' totals to continue running aggregates.

Slices are sized from the number of shuffle partitions, so there are only a few per partition
regardless of data volume. This bounds the size of both broadcast tables below. Results do not
depend on where the slice boundaries fall.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    get,
    greatest,
    lag,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from footing.operators.skew import target_rows_per_slice
from footing.sources.scratch import materialize_with_metrics

# Enough samples for roughly equal slices, each with an overlap of about one row in this many.
_SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class Accumulation:
    """An aggregate whose partial results over two row ranges can be combined."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    whole_key: bool = False

    def overall(self) -> "Accumulation":
        """Return this aggregate over all of the key's rows, not just those up to the current row."""
        return replace(self, whole_key=True)


def running_sum(value: Column) -> Accumulation:
    return Accumulation(value, F.sum, lambda a, b: coalesce(a + b, a, b))


def running_max(value: Column) -> Accumulation:
    return Accumulation(value, F.max, greatest)


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key. Create with :meth:`of` and get the result with :meth:`rows`."""

    _rows: DataFrame
    _keys: tuple[str, ...]
    _order: tuple[str, ...]
    is_sliced: bool

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        reach: int = 0,
    ) -> "Timeline":
        """Materialize ``rows`` and split hot keys into slices. ``keys`` must be non-null.

        Ties are broken by a fixed row ID. ``reach`` is the maximum row offset for :meth:`look_back`.
        """
        keys = tuple(keys)
        order_by = (*order_by, "_row_id")
        with_row_ids = rows.withColumn("_row_id", monotonically_increasing_id())
        rows, metrics = materialize_with_metrics(with_row_ids, total=count("*"))
        slice_rows = max(
            target_rows_per_slice(rows.sparkSession, metrics["total"]), reach
        )
        if metrics["total"] > slice_rows:
            boundaries = _sample_slice_boundaries(
                rows, keys, order_by, slice_rows, reach
            )
            boundaries, metrics = materialize_with_metrics(
                boundaries, most=F.max(size("_cuts"))
            )
            if metrics["most"]:
                sliced = _assign_slices(
                    rows, boundaries, keys, order_by, metrics["most"]
                )
                return cls(sliced, keys, order_by, is_sliced=True)
        unsliced = rows.withColumns({"_slice": lit(0), "_own": lit(True)})
        return cls(unsliced, keys, order_by, is_sliced=False)

    def rows(self) -> DataFrame:
        return self._rows.filter("_own").drop("_slice", "_is_cut", "_own", "_row_id")

    def look_back(self, **columns: Callable[[WindowSpec], Column]) -> "Timeline":
        """Add window expressions over the original columns, looking back at most ``reach`` rows."""
        window_exprs = {
            name: build_expr(self._within_slice())
            for name, build_expr in columns.items()
        }
        return replace(self, _rows=self._rows.withColumns(window_exprs))

    def accumulate(self, **columns: Accumulation) -> "Timeline":
        """Add running aggregates over each key's rows, up to and including the current row."""
        window = self._within_slice()
        rows = self._rows.withColumns(
            {
                name: _aggregate_own_rows(agg).over(_running_frame(window, agg))
                for name, agg in columns.items()
            }
        )
        if self.is_sliced:
            carryover = broadcast(self._carried_into_slices(columns))
            combined = {
                name: agg.combine(col(f"_carried.{name}"), col(name))
                for name, agg in columns.items()
            }
            rows = rows.join(carryover, [*self._keys, "_slice"], "left")
            rows = rows.withColumns(combined).drop("_carried")
        return replace(self, _rows=rows)

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self._keys, "_slice").orderBy(*self._order)

    def _carried_into_slices(self, columns: dict[str, Accumulation]) -> DataFrame:
        """Return one row per slice with the partial aggregates from the key's other slices."""
        slice_totals = (
            self._rows.filter("_is_cut")
            .groupBy("_slice", *self._keys)
            .agg(
                *(_aggregate_own_rows(agg).alias(name) for name, agg in columns.items())
            )
        )
        window = Window.partitionBy(*self._keys).orderBy("_slice")
        preceding_slices = window.rowsBetween(Window.unboundedPreceding, -1)
        following_slices = window.orderBy(desc("_slice")).rowsBetween(
            Window.unboundedPreceding, -1
        )

        def aggregate_other_slices(name: str, agg: Accumulation) -> Column:
            total = agg.aggregate(col(name))
            if agg.whole_key:
                return agg.combine(
                    total.over(preceding_slices), total.over(following_slices)
                )
            return total.over(preceding_slices)

        carryover = struct(
            *(
                aggregate_other_slices(name, agg).alias(name)
                for name, agg in columns.items()
            )
        )
        return slice_totals.select(*self._keys, "_slice", carryover.alias("_carried"))


def _aggregate_own_rows(accumulation: Accumulation) -> Column:
    return accumulation.aggregate(when(col("_own"), accumulation.value))


def _running_frame(window: WindowSpec, accumulation: Accumulation) -> WindowSpec:
    frame_end = (
        Window.unboundedFollowing if accumulation.whole_key else Window.currentRow
    )
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _sample_slice_boundaries(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_rows: int,
    reach: int,
) -> DataFrame:
    """Estimate slice boundaries for each key with more than about ``slice_rows`` rows.

    Each boundary holds the ``start`` of a slice after the first. Samples are actual rows, so an
    overlap that begins ``reach`` samples before ``start`` contains at least ``reach`` rows.
    """
    samples_per_slice = min(_SAMPLES_PER_SLICE * max(reach, 1), slice_rows)
    sort_key = struct(*order_by)
    window = Window.partitionBy(*keys).orderBy(*order_by)
    boundary = struct(
        sort_key.alias("start"), lag(sort_key, reach).over(window).alias("borrows")
    )
    return (
        rows.sample(samples_per_slice / slice_rows, seed=0)
        .select(
            *keys,
            boundary.alias("_cut"),
            (row_number().over(window) - 1).alias("_rank"),
        )
        .filter(f"_rank > 0 AND _rank % {samples_per_slice} = 0")
        .groupBy(*keys)
        .agg(sort_array(collect_list("_cut")).alias("_cuts"))
    )


def _assign_slices(
    rows: DataFrame,
    boundaries: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    max_boundaries: int,
) -> DataFrame:
    """Assign ``_slice`` by binary search, and replicate overlap rows into the next slice."""
    rows = rows.join(broadcast(boundaries), list(keys), "left")
    rows = rows.withColumns({"_is_cut": col("_cuts").isNotNull(), "_passed": lit(0)})
    slice_index = col("_passed")
    sort_key = struct(*order_by)
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate_index = slice_index + 2**bit
        reaches_boundary = get("_cuts", candidate_index - 1).start <= sort_key
        rows = rows.withColumn(
            "_passed", when(reaches_boundary, candidate_index).otherwise(slice_index)
        )
    is_overlap = get("_cuts", slice_index).borrows <= sort_key
    target_slices = when(is_overlap, array(slice_index, slice_index + 1)).otherwise(
        array(slice_index)
    )
    # The generator is needed even when there is no overlap. Without it, optimizer rules that trace
    # a join key inline each step of the search into the next, tripling the plan size every time.
    return (
        rows.select("*", posexplode(target_slices).alias("_copy", "_slice"))
        .withColumn("_own", col("_copy") == 0)
        .drop("_cuts", "_passed", "_copy")
    )
