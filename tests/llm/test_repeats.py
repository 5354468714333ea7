import random
import re

from pyspark.sql.functions import col

from footing.llm.dedup.repeats import DedupUnitConfig, remove_duplicate_spans
from footing.llm.queries import texts_without_repeats
from tests.llm.corpus import (
    BLANK_TEXTS,
    make_documents_df,
    make_random_text,
    read_table_rows,
    with_conflicting_columns,
    words,
)

ALL_LINE_UNITS = DedupUnitConfig(min_words=1, passage_words=None)


def collect_deduplicated_texts(docs, *dedup_args) -> list[str | None]:
    return [
        row.text
        for row in remove_duplicate_spans(docs, *dedup_args).orderBy("doc_id").collect()
    ]


def word_ngrams(text: str, n: int) -> list[tuple]:
    tokens = words(text.lower())
    return [tuple(tokens[i : i + n]) for i in range(len(tokens) - n + 1)]


def find_duplicate_lines(texts: dict[int, str]) -> list[tuple[int, int, int]]:
    """Return ``(doc_id, start, end)`` for each line with the same words as an earlier line."""
    seen, duplicates = set(), []
    for doc_id, text in sorted(texts.items()):
        for line in re.finditer(r"\S([^\n]*\S)?", text or "", re.ASCII):
            dedup_key = tuple(words(line[0].lower()))
            duplicates += [(doc_id, *line.span())] * (dedup_key in seen)
            seen.add(dedup_key)
    return duplicates


def test_line_deduplication_matches_brute_force(spark):
    rng = random.Random(0)
    seen = set()
    texts = []
    expected = []
    for _ in range(60):
        lines = [f"É{make_random_text(rng.randrange(150), 3)}\n" for _ in range(6)]
        lines = [rng.choice([line, line.upper().replace(" ", " \t")]) for line in lines]
        texts.append("".join(lines))
        expected.append("")
        for line in lines:
            expected[-1] += "" if tuple(words(line.lower())) in seen else line
            seen.add(tuple(words(line.lower())))
    assert (
        collect_deduplicated_texts(
            make_documents_df(spark, enumerate(texts)), ALL_LINE_UNITS
        )
        == expected
    )
    assert (
        collect_deduplicated_texts(make_documents_df(spark, enumerate(texts)))
        == expected
    )


def test_deduplicates_short_lines_and_texts_by_default(spark):
    texts = ["a b c\nd", "e f\nA  b c\ng\ng", "a b c\nd", "d"]
    assert collect_deduplicated_texts(make_documents_df(spark, enumerate(texts))) == [
        "a b c\nd",
        "e f\ng\n",
        "",
        "",
    ]


def test_paragraph_deduplication_ignores_wrapping_and_keeps_short_paragraphs(spark):
    docs = make_documents_df(
        spark, [(1, "a b\nc d\n\nhello"), (2, "a b\n \nhello\n\na\nb c d\n\nend")]
    )
    config = DedupUnitConfig(paragraphs=True, min_words=2, passage_words=None)
    assert collect_deduplicated_texts(docs, config) == [
        "a b\nc d\n\nhello",
        "a b\n \nhello\n\nend",
    ]


def test_keeps_best_ranked_occurrence(spark):
    docs = make_documents_df(
        spark, [(1, "x y", None), (2, "x y", "b"), (3, "x y", "a"), (4, "x y", "a")]
    )
    assert collect_deduplicated_texts(docs, ALL_LINE_UNITS, col("lang")) == [
        "",
        "",
        "x y",
        "",
    ]


def test_detects_duplicate_passages_within_lines_and_at_end_of_long_texts(spark):
    passages = [make_random_text(seed, 50) for seed in range(20)] + [
        make_random_text(99, 31)
    ]
    originals = [
        f"{make_random_text(100 + i, i)} {passage} {make_random_text(200 + i, 9)}"
        for i, passage in enumerate(passages)
    ]
    duplicates = [
        f"{make_random_text(300 + i, 7 if i else 80_000)} {passage}"
        for i, passage in enumerate(passages)
    ]
    deduplicated = collect_deduplicated_texts(
        make_documents_df(spark, enumerate(originals + duplicates))
    )
    assert deduplicated[:21] == originals
    assert deduplicated[-1] == duplicates[-1]
    for passage, before, after in zip(
        passages[:20], duplicates, deduplicated[21:], strict=False
    ):
        assert after.startswith(before.removesuffix(passage))
        assert len(words(after)) <= len(words(before)) - 32


def test_removes_entire_duplicate_passage(spark):
    passages = [f"É{make_random_text(seed, 50 + 5 * seed)}" for seed in range(15)]
    # Earlier texts contain only part of each passage, and the first complete occurrences are
    # in a document that is itself duplicated.
    partial_texts = [
        f"{' '.join(words(passage)[8:-8])} {make_random_text(50 + i, 30)}"
        for i, passage in enumerate(passages)
    ]
    full_text = " ".join(
        f"{make_random_text(100 + i, 40)} {passage} x{i}"
        for i, passage in enumerate(passages)
    )
    duplicates = [f"ü{i} {passage.upper()} ö{i}" for i, passage in enumerate(passages)]
    texts = [*partial_texts, full_text, full_text, *duplicates]
    expected = [f"ü{i}  ö{i}" for i in range(15)]

    deduplicated = collect_deduplicated_texts(
        make_documents_df(spark, enumerate(texts))
    )
    assert (deduplicated[:15], deduplicated[-15:]) == (partial_texts, expected)
    reversed_docs = make_documents_df(
        spark, [(-i, text) for i, text in enumerate(texts)]
    )
    assert (
        collect_deduplicated_texts(reversed_docs, DedupUnitConfig(), -col("doc_id"))[
            ::-1
        ]
        == deduplicated
    )


def test_handles_edge_case_rows(spark):
    rows = [
        *enumerate(BLANK_TEXTS),
        (5, make_random_text(1)),
        (5, make_random_text(1)),
        (None, "x"),
        (6, "la " * 200),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    result = remove_duplicate_spans(docs)
    assert sorted(result.columns) == sorted(docs.columns)
    *other_rows, repetitive_row = result.orderBy("doc_id").collect()
    assert [row.text for row in other_rows] == [*BLANK_TEXTS, make_random_text(1)]
    assert all(row.removed == [] for row in other_rows)
    assert repetitive_row.text.startswith("la " * 32)
    assert len(words(repetitive_row.text)) <= 50
    assert repetitive_row.digest == "extra"


def test_empty_table(spark):
    assert remove_duplicate_spans(make_documents_df(spark, [])).isEmpty()


def test_removes_only_previously_seen_spans_from_recorded_documents(
    spark, recorded_data
):
    results = {
        row.doc_id: row for row in texts_without_repeats(spark, recorded_data).collect()
    }
    texts = {
        row["doc_id"]: row["text"]
        for row in read_table_rows(recorded_data, "documents")
    }
    seen_hashes = set()
    for doc_id, text in sorted(texts.items()):
        result = results[doc_id]
        ngram_hashes = set(map(hash, word_ngrams(text, 50)))
        assert result.has_repeats or not ngram_hashes & seen_hashes
        seen_hashes |= ngram_hashes
        for span in reversed(result.removed):
            original_text = texts[span.first_doc_id][span.first_start :]
            assert (span.first_doc_id, span.first_start) < (doc_id, span.start)
            if span.first_doc_id != doc_id:
                removed_text = text[span.start : span.end].lower()
                original_text = original_text.lower()
                same_line = words(removed_text.partition("\n")[0]) == words(
                    original_text.partition("\n")[0]
                )
                assert (
                    same_line
                    or word_ngrams(removed_text, 32)[0]
                    == word_ngrams(original_text, 32)[0]
                )
            text = text[: span.start] + text[span.end :]
        assert result.text == text


def test_removes_all_duplicate_lines_from_recorded_documents(spark, recorded_data):
    removed_spans = dict(
        texts_without_repeats(spark, recorded_data)
        .select("doc_id", "removed")
        .collect()
    )
    texts = {
        row["doc_id"]: row["text"]
        for row in read_table_rows(recorded_data, "documents")
    }
    duplicate_lines = find_duplicate_lines(texts)
    assert duplicate_lines
    for doc_id, start, end in duplicate_lines:
        assert any(
            span.start <= start and end <= span.end for span in removed_spans[doc_id]
        )
