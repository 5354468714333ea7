"""Vectorized word tokenization and hashing for a batch of texts within a task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Longer words are rare enough to be hashed individually.
_SHORT_WORD_BYTES = 32

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment id of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_segments(offsets: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def hash_segments(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Combine the hashes in each segment into one order-sensitive hash."""
    positional_hashes = mix64(
        hashes + positions_in_segments(offsets).astype(np.uint64) * _HASH_MULTIPLIER
    )
    return np.diff(
        np.concatenate([np.zeros(1, np.uint64), np.cumsum(positional_hashes)])[offsets]
    )


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return one hash per full sliding window of ``window_size`` consecutive hashes."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    combined = hashes[:num_windows].copy()
    for shift in range(1, window_size):
        combined *= _HASH_MULTIPLIER
        combined += hashes[shift : shift + num_windows]
    return mix64(combined)


def build_struct_lists(
    parent_indices: np.ndarray, num_lists: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Build ``num_lists`` lists of structs, grouped by ``parent_indices`` (sorted ascending)."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(num_lists + 1)), structs
    )


class TokenizedTexts:
    """Non-null texts split on whitespace, with words indexed consecutively across the batch.

    Text ``i`` contains the words from ``bounds[i]`` up to ``bounds[i + 1]``. ``starts`` and ``ends``
    are the words' byte offsets in the concatenated UTF-8 buffer, where a newline follows each text.
    """

    def __init__(self, texts: pa.Array):
        terminated_texts = pc.binary_join_element_wise(
            texts.cast(pa.string()), "", "\n"
        )
        _, offsets, data = terminated_texts.buffers()
        self._text_starts = np.frombuffer(offsets, np.int32, len(terminated_texts) + 1)
        self._bytes = np.frombuffer(data, np.uint8, self._text_starts[-1])
        in_word = (self._bytes != 0x20) & ((self._bytes < 0x09) | (self._bytes > 0x0D))
        word_boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = word_boundaries[::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self._text_starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, reading eight bytes at a time."""
        padded = np.concatenate([self._bytes, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self._bytes), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        first_chunks = (
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        hashes = mix64(first_chunks + lengths.astype(np.uint64) * _HASH_MULTIPLIER)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            longer_words = np.flatnonzero(lengths > offset)
            masks = _LOW_BYTE_MASKS[np.minimum(lengths[longer_words] - offset, 8)]
            hashes[longer_words] = mix64(
                hashes[longer_words]
                + (uint64_view[self.starts[longer_words] + offset] & masks)
            )
        for word_idx in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                padded[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes

    def spelled(self) -> pa.Array:
        """Return each word as a string, including its trailing whitespace."""
        offsets = np.append(self.starts, len(self._bytes)).astype(np.int32)
        buffers = pa.py_buffer(offsets), pa.py_buffer(self._bytes)
        return pa.StringArray.from_buffers(len(self.starts), *buffers)

    def words_left(self) -> np.ndarray:
        """Return, for each word, the number of words remaining in its text, including itself."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(self.starts)
        )

    def block_bounds(self, line_breaks: int) -> np.ndarray:
        """Return word offsets of blocks delimited by at least ``line_breaks`` newlines or end of text."""
        next_word_indices = np.searchsorted(
            self.starts, np.flatnonzero(self._bytes == 0x0A)
        )
        word_indices, newline_counts = np.unique(next_word_indices, return_counts=True)
        return np.union1d(word_indices[newline_counts >= line_breaks], self.bounds)

    def char_offsets(
        self, byte_offsets: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets to code point offsets within each text, clamped to the text's end."""
        continuation_bytes = np.flatnonzero((self._bytes & 0xC0) == 0x80)
        byte_offsets = np.minimum(byte_offsets, self._text_starts[text_indices + 1] - 1)
        text_starts = self._text_starts[text_indices]
        num_continuation = np.searchsorted(
            continuation_bytes, byte_offsets
        ) - np.searchsorted(continuation_bytes, text_starts)
        return (byte_offsets - text_starts - num_continuation).astype(np.int32)
