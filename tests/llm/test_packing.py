import random
import struct
import zlib
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from footing.llm.batching import tokens
from footing.llm.batching.packing import (
    assemble_sequences,
    pack_best_two_fit,
    pack_documents,
)
from footing.llm.batching.tokens import TokenEncoder, resolve_tokenizer_path
from footing.llm.queries import TOKENIZER_FILENAME, packed_layout
from tests.llm.corpus import (
    BLANK_TEXTS,
    make_documents_df,
    make_random_text,
    read_table_rows,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *"aZéÉßİΣ😀1.,!#'-<|>_ \n\t\x0b\x1c  ̸́̌",
    *("J", "'s", "'LL", "word", "WORD", " ", " ", "<|endoftext|>", "<|ENDOFTEXT|>"),
]


def pack_token_ids(token_ids: list[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def compute_expected_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILENAME))
    pieces = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = token_ids[start : start + capacity]
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece_tokens),
                    zlib.crc32(pack_token_ids(piece_tokens)),
                )
            )
    return sorted(pieces, key=repr)


def get_sequence_lengths(packed_rows: list) -> list[int]:
    """Return each sequence's length, asserting that its pieces are contiguous from offset 0."""
    end_offsets = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    return list(end_offsets.values())


def test_best_two_fit_uses_fewer_bins_than_greedy_packing():
    lengths = [5, 4, 4, 3, 2, 2]
    bins = [
        [lengths[item] for item in items] for items in pack_best_two_fit(lengths, 10)
    ]
    assert bins == [[5, 3, 2], [4, 4, 2]]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_every_item_is_packed_once_within_capacity(lengths):
    bins = list(pack_best_two_fit(lengths, 30))
    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))
    assert all(sum(lengths[item] for item in items) <= 30 for items in bins)


@pytest.mark.parametrize("name", [TOKENIZER_FILENAME, "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokens, "_MOST_KNOWN_WORDS", 500)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    rng = random.Random(0)
    encoder = TokenEncoder(tokenizer.to_str())
    for _ in range(5):
        texts = [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12)))
            for _ in range(1500)
        ]
        expected = [
            pack_token_ids(tokenizer.encode(text, add_special_tokens=False).ids)
            for text in texts
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    rows = [
        *enumerate(BLANK_TEXTS),
        (None, "no id"),
        (7, make_random_text(0, 20_000)),
        (8, "a " * 63),
    ]
    rows += [(9, "a " * 64), *[(10, "one repeated row")] * 50]
    rows += [(seed, make_random_text(seed, seed % 23)) for seed in range(20, 120)]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    packed_df = pack_documents(
        docs, resolve_tokenizer_path(TOKENIZER_FILENAME), capacity=64, pool_size=40
    )
    packed_rows = packed_df.collect()
    assert sorted(
        (row[:5] for row in packed_rows), key=repr
    ) == compute_expected_pieces(rows, 64)
    assert max(get_sequence_lengths(packed_rows)) == 64

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    for row in packed_rows:
        piece_bytes = sequences[row.sequence_id][
            4 * row.offset : 4 * (row.offset + row.length)
        ]
        assert zlib.crc32(piece_bytes) == row.ids_crc32


def test_empty_table(spark):
    assert pack_documents(
        make_documents_df(spark, []), resolve_tokenizer_path(TOKENIZER_FILENAME)
    ).isEmpty()


def test_recorded_documents_pack_with_high_utilization(spark, recorded_data):
    packed_rows = packed_layout(spark, recorded_data).collect()
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(recorded_data, "documents")
    ]
    assert sorted(
        (row[:5] for row in packed_rows), key=repr
    ) == compute_expected_pieces(rows, 2048)
    lengths = get_sequence_lengths(packed_rows)
    assert max(lengths) <= 2048
    assert sum(lengths) > 0.99 * 2048 * len(lengths)
