"""HyperMinHash sketches, based on Yu and Weber, "HyperMinHash: MinHash in LogLog space" (2017).

The top bits of a hash select a bucket. Each bucket's 16-bit register stores only the leading-zero
count and the top mantissa bits of its minimum hash. An empty bucket's register is 0.
"""

from collections.abc import Sequence

import numpy as np

from footing.llm.dedup.shingles import pairwise_intersection_sizes
from footing.llm.words import mix64

_BUCKET_BITS = 8
_MANTISSA_BITS = 10
_VALUE_BITS = 53

BUCKETS = 1 << _BUCKET_BITS

# Row b is the fixed pseudorandom order in which buckets are probed to fill empty bucket b.
_DENSIFICATION_ORDER = np.argsort(
    mix64(np.arange(1, BUCKETS**2 + 1, dtype=np.uint64)).reshape(BUCKETS, BUCKETS)
).astype(np.uint8)


def compute_sketches(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return one row of registers per set of hashes. Each set must be sorted in ascending order."""
    hashes = np.concatenate(sets)
    buckets = (hashes >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64)
    register_indices = (
        np.repeat(np.arange(len(sets)) * BUCKETS, list(map(len, sets))) + buckets
    )
    min_indices = np.flatnonzero(np.diff(register_indices, prepend=-1))
    values = (hashes[min_indices] << np.uint64(_BUCKET_BITS)) >> np.uint64(
        64 - _VALUE_BITS
    )
    fractions, bit_lengths = np.frexp(np.maximum(values, 1).astype(float))
    mantissas = ((2 * fractions - 1) * (1 << _MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros(len(sets) * BUCKETS, np.uint16)
    registers[register_indices[min_indices]] = (
        _VALUE_BITS - bit_lengths + 1
    ) << _MANTISSA_BITS | mantissas
    return registers.reshape(-1, BUCKETS)


def compute_band_keys(
    registers: np.ndarray, num_bands: int, rows_per_band: int
) -> np.ndarray:
    """Return an LSH key for each band of ``rows_per_band`` registers. Sketches must be non-empty.

    Sketches are densified first; otherwise all short texts would collide on their empty buckets.
    """
    dense = registers[:, : num_bands * rows_per_band].copy()
    sketch_indices, buckets = np.nonzero(dense == 0)
    for source_buckets in _DENSIFICATION_ORDER.T:
        if not len(sketch_indices):
            break
        dense[sketch_indices, buckets] = fill_values = registers[
            sketch_indices, source_buckets[buckets]
        ]
        sketch_indices = sketch_indices[fill_values == 0]
        buckets = buckets[fill_values == 0]
    keys = mix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for row in range(rows_per_band):
        keys = mix64(keys + dense[:, row::rows_per_band])
    return keys.view(np.int64)


def estimate_similarities(registers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the Jaccard estimate and number of buckets used for each pair of distinct sketches.

    Estimates are corrected for register collisions, whose probability is that of equal leading-zero
    counts, estimated from the two sketches, times that of equal mantissas.
    """
    is_filled = registers > 0
    filled = is_filled.astype(np.float32)
    sizes = filled.sum(axis=1)
    filled_in_both = filled @ filled.T
    filled_in_either = sizes[:, None] + sizes - filled_in_both

    keyed_registers = registers + (np.arange(BUCKETS, dtype=np.int32) << 16)
    matches = pairwise_intersection_sizes(
        [row[mask] for row, mask in zip(keyed_registers, is_filled, strict=True)]
    )

    num_levels = 1 << (16 - _MANTISSA_BITS)
    histogram_bins = np.arange(len(registers))[:, None] * num_levels + (
        registers >> _MANTISSA_BITS
    )
    level_counts = np.bincount(
        histogram_bins[is_filled], minlength=len(registers) * num_levels
    )
    level_freqs = (
        level_counts.reshape(-1, num_levels).astype(np.float32) / sizes[:, None]
    )
    p_collision = level_freqs @ level_freqs.T / (1 << _MANTISSA_BITS)
    return (matches.astype(np.float32) - filled_in_both * p_collision) / (
        1 - p_collision
    ) / filled_in_either, filled_in_either
