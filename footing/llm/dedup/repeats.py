"""Remove duplicate lines, paragraphs and passages across a corpus.

Each text is split into units, which are normalised and hashed to 64-bit digests. Digests are
grouped across the corpus; the first occurrence of each is kept and the rest are removed.

Units are lines or paragraphs. A passage pasted into the middle of a line changes that line's
digest, so word windows are also used as units. They are selected by winnowing (Schleimer et al.,
2003), which takes the window with the smallest digest from each run of consecutive windows. Two
copies of a sufficiently long passage therefore select the same windows, regardless of position.

The selected windows detect a passage but may not cover its ends. When one is near the boundary of
a removed span, a second pass compares every window around it and around all its other occurrences.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from footing.llm.batches import limit_arrow_batch_size, iter_text_chunks
from footing.llm.expressions import merge_spans, replace_spans
from footing.llm.rows import broadcast_if_small, deduplicate_by_id
from footing.llm.words import (
    TokenizedTexts,
    counts_to_offsets,
    build_struct_lists,
    offsets_to_segment_ids,
    hash_segments,
    hash_windows,
)
from footing.operators.skew import skew_aware_join
from footing.sources.scratch import materialize_as_table

_UNITS_SCHEMA = (
    "array<struct<digest: long, start: int, end: int, before: int, after: int>>"
)


@dataclass(frozen=True)
class DedupUnitConfig:
    """Defines the text units to deduplicate. Case and whitespace differences are always ignored.

    Lines, or ``paragraphs`` separated by blank lines, are compared if they have at least
    ``min_words`` words (one by default). A duplicate passage of at least ``passage_words`` words is
    always detected in full; one shorter than ``window_words`` never is. With ``passage_words=None``,
    only whole lines or paragraphs are compared.
    """

    paragraphs: bool = False
    min_words: int = 1
    passage_words: int | None = 50
    window_words: int = 32

    def __post_init__(self) -> None:
        if (
            self.passage_words is not None
            and not 0 < self.window_words <= self.passage_words
        ):
            raise ValueError(
                "a window needs at least one word and at most those of a passage"
            )

    def of(self, texts: pa.Array) -> pa.Array:
        """Return the ``digest``, ``start`` and ``end`` of the units in each text.

        Passages that selected a window extend at most ``before`` and ``after`` characters past it.
        """
        words = TokenizedTexts(texts)
        hashes = TokenizedTexts(pc.utf8_lower(texts)).hashes()
        unit_arrays = [self._blocks(words, hashes)]
        if self.passage_words is not None and len(hashes) >= self.passage_words:
            digests = hash_windows(hashes, self.window_words)
            unit_arrays.append(
                self._windows(words, digests, self._picked(words, digests))
            )
        return _build_unit_arrays(
            words, *map(np.concatenate, zip(*unit_arrays, strict=True))
        )

    def around(self, texts: pa.Array, starts: pa.Array) -> pa.Array:
        """Return, per text, every window that shares a passage with a window at one of ``starts``."""
        words = TokenizedTexts(texts)
        hashes = TokenizedTexts(pc.utf8_lower(texts)).hashes()
        text_indices = offsets_to_segment_ids(words.bounds)
        position_keys = text_indices << 32 | words.char_offsets(
            words.starts, text_indices
        )
        query_text_indices = offsets_to_segment_ids(
            counts_to_offsets(starts.value_lengths().to_numpy())
        )
        selected = np.searchsorted(
            position_keys, query_text_indices << 32 | starts.flatten().to_numpy()
        )
        first_neighbours, last_neighbours = self._neighbours(words, selected)
        start_counts = np.bincount(first_neighbours, minlength=len(hashes) + 1)
        end_counts = np.bincount(last_neighbours + 1, minlength=len(hashes) + 1)
        first_words = np.flatnonzero(np.cumsum(start_counts - end_counts))
        digests = hash_windows(hashes, self.window_words)
        return _build_unit_arrays(words, *self._windows(words, digests, first_words))

    def _blocks(
        self, words: TokenizedTexts, hashes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return inputs for :func:`_build_unit_arrays`. Each block extends to the next, so no blank lines remain."""
        bounds = words.block_bounds(line_breaks=2 if self.paragraphs else 1)
        has_min_words = np.diff(bounds) >= self.min_words
        first_words = bounds[:-1][has_min_words]
        ends = np.append(words.starts, np.iinfo(np.int64).max)[bounds[1:]][
            has_min_words
        ]
        return (
            hash_segments(hashes, bounds)[has_min_words],
            first_words,
            ends,
            words.starts[first_words],
            ends,
        )

    def _picked(self, words: TokenizedTexts, digests: np.ndarray) -> np.ndarray:
        candidates = sliding_window_view(
            digests, self.passage_words - self.window_words + 1
        )
        passage_starts = np.flatnonzero(words.words_left() >= self.passage_words)
        is_selected = np.zeros(len(digests), bool)
        for batch in np.array_split(passage_starts, len(passage_starts) // 4096 + 1):
            is_selected[batch + candidates[batch].argmin(axis=1)] = True
        return np.flatnonzero(is_selected)

    def _windows(
        self, words: TokenizedTexts, digests: np.ndarray, first_words: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        first_neighbours, last_neighbours = self._neighbours(words, first_words)
        ends = words.ends[self.window_words - 1 :]
        return (
            digests[first_words],
            first_words,
            ends[first_words],
            words.starts[first_neighbours],
            ends[last_neighbours],
        )

    def _neighbours(
        self, words: TokenizedTexts, first_words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last window that fit in one passage with each given window."""
        max_shift = self.passage_words - self.window_words
        text_indices = np.searchsorted(words.bounds, first_words, "right") - 1
        return (
            np.maximum(first_words - max_shift, words.bounds[text_indices]),
            np.minimum(
                first_words + max_shift,
                words.bounds[text_indices + 1] - self.window_words,
            ),
        )


def remove_duplicate_spans(
    docs: DataFrame,
    config: DedupUnitConfig = DedupUnitConfig(),
    rank: Column | None = None,
) -> DataFrame:
    """Remove all but the first occurrence of each unit from ``text``.

    Occurrences are ordered by ``rank``, an expression over ``docs`` sorted nulls last, then by id
    and offset. The new ``removed`` column lists the removed spans: ``start`` and ``end`` refer to
    the original text, and ``first_doc_id`` and ``first_start`` locate the retained occurrence of
    the span's first unit.

    Null and empty texts are unchanged, long texts are not truncated, and a document that loses all
    its text keeps its row. Rows are first deduplicated with :func:`deduplicate_by_id`. Other columns
    pass through, except an existing ``removed`` column. Empty input returns no rows.
    """

    @arrow_udf(_UNITS_SCHEMA)
    def extract_units(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(config.of, iter_text_chunks(batches))

    @arrow_udf(_UNITS_SCHEMA)
    def extract_nearby_windows(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, starts in batches:
            for chunk in iter_text_chunks([texts]):
                yield config.around(chunk, starts[: len(chunk)])
                starts = starts[len(chunk) :]

    limit_arrow_batch_size(docs.sparkSession)
    docs = deduplicate_by_id(docs)
    rank_cols = [] if rank is None else [struct(rank.isNull(), rank).alias("rank")]
    units = materialize_as_table(
        docs.select(*rank_cols, "doc_id", inline(extract_units("text")))
    )
    duplicate_units = _filter_duplicate_units(units)
    spans = materialize_as_table(
        _merge_adjacent_units(_find_later_occurrences(duplicate_units))
    )

    if config.passage_words is not None:
        boundary_digests = spans.select(explode("edges").alias("digest")).distinct()
        boundary_starts = skew_aware_join(
            duplicate_units, boundary_digests, ["digest"]
        ).groupBy("doc_id")
        boundary_starts = materialize_as_table(
            boundary_starts.agg(collect_list("start").alias("starts"))
        )
        texts = docs.select(*rank_cols, "doc_id", "text")
        texts = texts.join(
            broadcast_if_small(boundary_starts.select("doc_id")), "doc_id", "left_semi"
        )
        doc_cols = ["doc_id"] if rank is None else ["rank", "doc_id"]
        windows = inline(extract_nearby_windows("text", "starts"))
        units = materialize_as_table(
            texts.join(boundary_starts, "doc_id").select(*doc_cols, windows)
        )
        spans = spans.unionByName(
            _merge_adjacent_units(
                _find_later_occurrences(_filter_duplicate_units(units))
            )
        )
    spans = spans.groupBy("doc_id").agg(collect_list("cut").alias("cuts"))

    rows = docs.drop("removed").select("doc_id", struct("*").alias("row"))
    rows = rows.join(spans, "doc_id", "left")
    rows = rows.select("row", merge_spans(coalesce("cuts", array())).alias("removed"))
    deduplicated_text = replace_spans(col("text"), col("removed"), lambda _: lit(""))
    return rows.select("row.*", "removed").withColumn("text", deduplicated_text)


def _build_unit_arrays(
    words: TokenizedTexts,
    digests: np.ndarray,
    first_words: np.ndarray,
    *byte_offsets: np.ndarray
) -> pa.Array:
    """Group units by text. ``byte_offsets`` are the unit ends, context starts and context ends."""
    order = np.argsort(first_words, kind="stable")
    text_indices = np.searchsorted(words.bounds, first_words[order], "right") - 1
    start, end, context_start, context_end = (
        words.char_offsets(offsets[order], text_indices)
        for offsets in (words.starts[first_words], *byte_offsets)
    )
    return build_struct_lists(
        text_indices,
        len(words.bounds) - 1,
        digest=digests[order].view(np.int64),
        start=start,
        end=end,
        before=start - context_start,
        after=context_end - end,
    )


def _filter_duplicate_units(units: DataFrame) -> DataFrame:
    # Most units are unique. Counting first keeps them out of the more expensive min aggregation.
    duplicate_digests = (
        units.groupBy("digest").count().filter("count > 1").select("digest")
    )
    return materialize_as_table(skew_aware_join(units, duplicate_digests, ["digest"]))


def _find_later_occurrences(units: DataFrame) -> DataFrame:
    order_cols = units.drop("digest", "before", "after").columns
    first_occurrences = units.groupBy("digest").agg(
        F.min(struct(*order_cols)).alias("first")
    )
    # In repetitive text, a window can overlap its own first occurrence, which must be preserved.
    start = expr("if(doc_id = first.doc_id, greatest(start, first.end), start)")
    later_occurrences = skew_aware_join(units, first_occurrences, ["digest"]).filter(
        start < col("end")
    )
    return later_occurrences.select(
        "doc_id",
        "digest",
        (col("start") - col("before")).alias("reach_start"),
        (col("end") + col("after")).alias("reach_end"),
        start.alias("start"),
        "end",
        col("first.doc_id").alias("first_doc_id"),
        col("first.start").alias("first_start"),
    )


def _merge_adjacent_units(units: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping units into a ``cut``; ``edges`` lists digests whose context extends past it."""
    order_cols = ["start", desc("end"), "first_doc_id", "first_start"]
    doc_window = Window.partitionBy("doc_id").orderBy(*order_cols)
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    units = units.withColumn("opens", col("start") > coalesce(prev_max_end, lit(-1)))
    first_unit = when(
        col("opens"), struct("start", "end", "first_doc_id", "first_start")
    )
    runs = units.withColumn("cut", F.max(first_unit).over(doc_window)).groupBy(
        "doc_id", "cut"
    )
    runs = runs.agg(
        F.max("end").alias("end"),
        collect_list(struct("digest", "reach_start", "reach_end")).alias("units"),
    )
    boundary_units = expr(
        "filter(units, unit -> unit.reach_start < cut.start OR unit.reach_end > `end`)"
    )
    merged_span = col("cut").withField("end", col("end"))
    return runs.select(
        "doc_id", boundary_units["digest"].alias("edges"), merged_span.alias("cut")
    )
