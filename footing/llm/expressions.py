"""Column expressions for words and spans. All run in subquadratic time in the text length."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    ceil,
    coalesce,
    concat,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

WORD = r"[^\x20\x09-\x0D]+"


def split_words(text: Column) -> Column:
    """Split text into words. Null text gives an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD), 0)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return the indices 0 to ``count`` - 1, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(F.array())


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array, doubling the stride on each pass.

    Appending to an array in ``aggregate`` would copy the whole array for every element.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(lit(2), exponent).cast("int")
        return transform(
            acc, lambda x, i: coalesce(combine(get(acc, i - stride), x), x)
        )

    def stride_exponents(array: Column) -> Column:
        return index_range(ceil(log2(size(array) + 1)))

    return bind(
        values, lambda array: aggregate(stride_exponents(array), array, scan_step)
    )


def find_regex_matches(text: Column, pattern: str, context_chars: int) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern``, which must never match empty text.

    Each match has ``start``, ``end``, ``value``, and the context ``before`` and ``after`` it. The
    context stops at ``context_chars`` characters or at the neighbouring match.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        offset_deltas = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(
            prefix_scan(offset_deltas, operator.add),
            lambda end, i: struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                substring(gaps[i], -context_chars, context_chars).alias("before"),
                substring(gaps[i + 1], 1, context_chars).alias("after"),
            ),
        )

    return bind(
        regexp_extract_all(text, lit(pattern), 0),
        lambda values: when(
            size(values) > 0,
            bind(split(text, pattern), lambda gaps: build_matches(values, gaps)),
        ).otherwise(F.array()),
    )


def sort_array_by(items: Column, *keys: Callable[[Column], Column]) -> Column:
    """Sort an array in ascending order by the given key functions."""
    keyed = transform(
        items, lambda item: struct(*(key(item) for key in keys), item.alias("item"))
    )
    return sort_array(keyed)["item"]


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. A merged span keeps the other fields of its first span."""

    def merge(sorted_spans: Column, max_ends: Column) -> Column:
        count = size(sorted_spans)
        group_starts = F.filter(
            index_range(count),
            lambda i: (i == 0) | (sorted_spans[i]["start"] > get(max_ends, i - 1)),
        )
        return bind(
            group_starts,
            lambda first_indices: transform(
                first_indices,
                lambda first_index, i: sorted_spans[first_index].withField(
                    "end", max_ends[coalesce(get(first_indices, i + 1), count) - 1]
                ),
            ),
        )

    return bind(
        sort_array_by(spans, lambda span: span["start"], lambda span: -span["end"]),
        lambda sorted_spans: bind(
            prefix_scan(sorted_spans["end"], greatest),
            lambda max_ends: merge(sorted_spans, max_ends),
        ),
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in the text with ``replacement(span)``. Spans must be sorted and disjoint."""

    # Slicing a character array seeks in constant time, whereas ``substring`` scans from the start.
    def rebuild_text(chars: Column, bound_spans: Column) -> Column:
        def gap_before(i: Column) -> Column:
            start = coalesce(get(bound_spans, i - 1)["end"], lit(0))
            end = coalesce(get(bound_spans, i)["start"], size(chars))
            return array_join(F.slice(chars, start + 1, end - start), "")

        parts = transform(
            bound_spans, lambda span, i: concat(gap_before(i), replacement(span))
        )
        return concat(array_join(parts, ""), gap_before(size(bound_spans)))

    return bind(
        spans,
        lambda bound_spans: when(
            size(bound_spans) > 0,
            bind(split(text, ""), lambda chars: rebuild_text(chars, bound_spans)),
        ).otherwise(text),
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        ),
        ",",
    )
