"""Tokenize documents into chunks of token ids."""

import os
import zlib
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from footing.llm.batches import limit_arrow_batch_size, release_memory, iter_text_chunks

_BYTES_PER_TOKEN_ID = 4
_MOST_KNOWN_WORDS = 1_000_000
_ENCODE_BATCH_SIZE = 256
_STEMS_PER_TEXT = 32

# Latin-1 only: some other letters normalise to a letter plus a mark that merges with punctuation.
_STEM_PATTERN = "[A-Za-zÀ-ÖØ-öø-ÿ]+"
_PLAIN_WORD_PATTERN = rf"^(?P<stem>{_STEM_PATTERN})(?P<tail>[!\"#$%&)*,.:;?]*)$"

_PROBE_TEXT = "It's  a\tTest,\n\n12 34 \r\nwords!  Élan\x0b(x)\x0c. . "

_CHUNK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids_crc32": pa.int64(),
        "ids": pa.binary(),
    }
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_path: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each row, append ``end_id`` and split into chunks of at most ``max_length`` ids.

    Each chunk has a ``doc_id``, a chunk index ``piece``, a ``start`` token offset in the document,
    a ``length``, its ``ids`` as little-endian uint32 values, and their checksum ``ids_crc32``. The
    tokenizer file only needs to exist on the driver.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    end_token = end_id.to_bytes(_BYTES_PER_TOKEN_ID, "little")
    bytes_per_chunk = max_length * _BYTES_PER_TOKEN_ID

    def split_into_chunks(doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        for index, offset in enumerate(range(0, len(ids), bytes_per_chunk)):
            chunk = ids[offset : offset + bytes_per_chunk]
            yield doc_id, index, index * max_length, len(
                chunk
            ) // _BYTES_PER_TOKEN_ID, zlib.crc32(chunk), chunk

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or TokenEncoder(tokenizer_json)
            doc_ids = iter(batch["doc_id"].to_pylist())
            for texts in iter_text_chunks([batch["text"]], 1 << 23):
                encoded = (ids.as_py() + end_token for ids in encoder.encode(texts))
                chunks = [
                    chunk
                    for ids in encoded
                    for chunk in split_into_chunks(next(doc_ids), ids)
                ]
                yield pa.record_batch(
                    list(zip(*chunks, strict=True)), schema=_CHUNK_SCHEMA
                )
        del encoder
        release_memory()

    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary",
    )


class TokenEncoder:
    """Per-task tokenizer wrapper with a word-level cache.

    If the tokenizer ignores whitespace and case and splits letters from punctuation, each word only
    needs encoding once, however it is capitalised or punctuated. A probe text checks for this.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocab = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocab.items()
                    if token.endswith(suffix)
                ]
            ] = 1
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
        probe = pa.array([_PROBE_TEXT])
        self._goes_by_words = self._encode_by_words(probe) == self._encode_each(probe)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, packed as bytes."""
        return (
            self._encode_by_words(texts)
            if self._goes_by_words
            else self._encode_each(texts)
        )

    def _encode_by_words(self, texts: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = word_lists.flatten().dictionary_encode()
        words = dict_encoded.dictionary
        stems, punctuation = pc.extract_regex(words, _PLAIN_WORD_PATTERN).flatten()
        parts = [pc.coalesce(pc.ascii_lower(stems), words), punctuation.fill_null("")]
        ids = self._recall(pa.concat_arrays(parts))
        ids = pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], b"")
        return pc.binary_join(
            pa.ListArray.from_arrays(
                word_lists.offsets, ids.take(dict_encoded.indices)
            ),
            b"",
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        # Look up cached words in the smaller requested set to avoid a hash table of the whole cache.
        dict_encoded = words.dictionary_encode()
        codes = (
            pc.index_in(self._words, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_hits = np.flatnonzero(codes >= 0)
        cache_indices[codes[cache_hits]] = cache_hits
        new_words = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        self._ids = ids[:_MOST_KNOWN_WORDS]
        self._words = pa.concat_arrays([self._words, new_words])[:_MOST_KNOWN_WORDS]
        return ids.take(cache_indices[dict_encoded.indices.to_numpy()])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, batching stems to amortise per-text overhead if tokens mark word ends."""
        is_stem = pc.match_substring_regex(words, f"^{_STEM_PATTERN}$")
        stems = words.filter(is_stem)
        bounds = [*range(0, len(stems), _STEMS_PER_TEXT), len(stems)]
        texts = pc.binary_join(pa.ListArray.from_arrays(bounds, stems), " ")
        packed_ids = b"".join(self._encode_each(texts).to_pylist())
        word_ends = (
            np.flatnonzero(self._ends_word[np.frombuffer(packed_ids, np.uint32)]) + 1
        )
        if len(word_ends) != len(stems):
            return self._encode_each(words)
        offsets = (np.append(0, word_ends) * _BYTES_PER_TOKEN_ID).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(packed_ids)]
        stem_ids = pa.Array.from_buffers(pa.binary(), len(stems), buffers)
        ids = pc.replace_with_mask(pa.nulls(len(words), pa.binary()), is_stem, stem_ids)
        is_non_stem = pc.invert(is_stem)
        return pc.replace_with_mask(
            ids, is_non_stem, self._encode_each(words.filter(is_non_stem))
        )

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        encodings = (
            encoding
            for start in range(0, len(texts), _ENCODE_BATCH_SIZE)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[start : start + _ENCODE_BATCH_SIZE].to_pylist(),
                add_special_tokens=False,
            )
        )
        return pa.array(
            [array("I", encoding.ids).tobytes() for encoding in encodings], pa.binary()
        )
