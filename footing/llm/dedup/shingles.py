"""Compute sets of 64-bit word shingle hashes and their exact intersection sizes."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footing.llm.words import TokenizedTexts, hash_windows

# Shingles in more than this many sets are counted by matrix multiplication, not pair by pair.
_RARE_SHINGLE_MAX_SETS = 8

_COLUMN_BLOCK_SIZE = 4096


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text in ascending order, ignoring ASCII case.

    A text with fewer than ``shingle_size`` words has one shingle, and a text with no words has none.
    """
    words = TokenizedTexts(pc.ascii_lower(texts))
    hashes = words.hashes()
    window_hashes = hash_windows(hashes, shingle_size)

    def get_distinct_shingles(start: int, end: int) -> np.ndarray:
        if end - start < shingle_size:
            return hash_windows(hashes[start:end], max(end - start, 1))
        shingles = np.sort(window_hashes[start : end - shingle_size + 1])
        return shingles[np.append(True, shingles[1:] != shingles[:-1])]

    return list(
        map(
            get_distinct_shingles, words.bounds[:-1].tolist(), words.bounds[1:].tolist()
        )
    )


def pairwise_intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return a matrix with the intersection size of each pair of distinct sets."""
    num_sets, values = len(sets), np.concatenate(sets)
    order = np.argsort(values)
    values = values[order]
    set_ids = np.repeat(np.arange(num_sets), list(map(len, sets)))[order]
    is_run_start = np.append(True, values[1:] != values[:-1])
    codes = np.cumsum(is_run_start) - 1
    frequencies = np.bincount(codes)[codes]

    intersections = np.zeros((num_sets, num_sets), np.int64)
    is_rare = (frequencies > 1) & (frequencies <= _RARE_SHINGLE_MAX_SETS)
    rare_codes = codes[is_rare]
    rare_set_ids = set_ids[is_rare]
    for lag in range(1, min(_RARE_SHINGLE_MAX_SETS, num_sets)):
        is_match = rare_codes[lag:] == rare_codes[:-lag]
        np.add.at(
            intersections.reshape(-1),
            (rare_set_ids[lag:] * num_sets + rare_set_ids[:-lag])[is_match],
            1,
        )
    intersections += intersections.T

    is_common = frequencies > _RARE_SHINGLE_MAX_SETS
    columns = np.cumsum(is_run_start[is_common]) - 1
    rows = set_ids[is_common]
    for block_start in range(0, columns.max(initial=-1) + 1, _COLUMN_BLOCK_SIZE):
        block = slice(
            *np.searchsorted(columns, [block_start, block_start + _COLUMN_BLOCK_SIZE])
        )
        incidence = np.zeros(
            (num_sets, columns[block][-1] - block_start + 1), np.float32
        )
        incidence[rows[block], columns[block] - block_start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
