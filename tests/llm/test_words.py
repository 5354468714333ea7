import operator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from footing.llm import rows
from footing.llm.batches import iter_text_chunks
from footing.llm.expressions import merge_spans, replace_spans, prefix_scan
from footing.llm.words import TokenizedTexts, offsets_to_segment_ids
from tests.llm.corpus import make_documents_df, with_conflicting_columns, words

TEXTS_STRATEGY = st.lists(
    st.text("ab\0é😀  \n\t\x0b\r", max_size=80), min_size=1, max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_tokens_have_correct_offsets_and_collision_free_hashes(texts):
    tokenized = TokenizedTexts(pa.array(["skipped", *texts])[1:])
    text_indices = offsets_to_segment_ids(tokenized.bounds)
    starts = tokenized.char_offsets(tokenized.starts, text_indices)
    ends = tokenized.char_offsets(tokenized.ends, text_indices)
    tokens = [
        texts[i][start:end]
        for i, start, end in zip(text_indices, starts, ends, strict=True)
    ]
    assert tokens == [word for text in texts for word in words(text)]
    hashes = tokenized.hashes().tolist()
    assert (
        len(set(zip(tokens, hashes, strict=True)))
        == len(set(tokens))
        == len(set(hashes))
    )


def test_hash_depends_on_every_byte_of_long_word():
    variants = ["x" * i + "y" + "x" * (49 - i) for i in range(50)]
    variants += [variant[:30] for variant in variants[:30]]
    assert len(np.unique(TokenizedTexts(pa.array(variants)).hashes())) == 80


def test_chunking_preserves_all_texts_in_order():
    batches = [
        pa.array(["a" * 900, None, "b"]),
        pa.array([], pa.string()),
        pa.array(["c" * 5000]),
    ]
    chunks = [texts.to_pylist() for texts in iter_text_chunks(batches, 500)]
    assert len(chunks) > 2
    assert sum(chunks, []) == ["a" * 900, "", "b", "c" * 5000]


def test_prefix_scan_computes_running_totals_for_any_length(spark):
    arrays = [list(range(1, length + 1)) for length in range(20)]
    df = spark.createDataFrame(pa.table({"numbers": arrays}))
    totals = df.select(prefix_scan(col("numbers"), operator.add)).collect()
    assert [row[0] for row in totals] == [
        list(accumulate(numbers)) for numbers in arrays
    ]


def test_nested_and_adjacent_spans_are_replaced_once(spark):
    spans = [(8, 10), (1, 5), (2, 3), (5, 6)]
    df = spark.createDataFrame(
        [("0😀2345é789", spans)],
        "text string, spans array<struct<start: int, end: int>>",
    )
    replaced = replace_spans(col("text"), merge_spans(col("spans")), lambda _: lit("_"))
    assert df.select(replaced).first()[0] == "0_é7_"


def test_deduplicate_by_id_keeps_max_text(spark):
    docs_df = make_documents_df(
        spark, [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c")]
    )
    deduplicated_df = rows.deduplicate_by_id(with_conflicting_columns(docs_df))
    assert deduplicated_df.columns == with_conflicting_columns(docs_df).columns
    assert sorted(row[:2] for row in deduplicated_df.collect()) == [(1, "b"), (2, None)]


def test_only_small_dataframes_are_broadcast(spark, monkeypatch):
    def has_broadcast_hint(row_count: int) -> bool:
        plan = (
            rows.broadcast_if_small(spark.range(row_count))
            ._jdf.queryExecution()
            .analyzed()
        )
        return "strategy=broadcast" in plan.toString()

    monkeypatch.setattr(rows, "_MOST_BROADCAST_ROWS", 5)
    assert has_broadcast_hint(5)
    assert not has_broadcast_hint(6)
