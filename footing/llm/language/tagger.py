"""Word-level language tagging for texts that may switch language at any word.

A linear-chain conditional random field is applied to each line. Its learned transitions let
unambiguous words disambiguate their neighbours. A text's language is the one that accounts for the
most letters.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from footing.llm.batches import limit_arrow_batch_size, iter_text_chunks
from footing.llm.language.crf import forward_backward, train_crf
from footing.llm.language.features import (
    NUM_HASH_BUCKETS,
    Lexicon,
    WordFeatures,
    normalize_words,
)
from footing.llm.rows import expand_struct
from footing.llm.sampling import sample_labelled_excerpts
from footing.llm.words import TokenizedTexts, build_struct_lists, offsets_to_segment_ids

UNDETERMINED = "und"

# Length of a training sequence and mean length of its single-language segments, in words.
_CHAIN_WORDS = 48
_STRETCH_WORDS = 24

_TAGS_SCHEMA = "lang_pred string, score double, segments array<struct<lang: string, start: int, end: int>>"


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray

    def tag(self, texts: pa.Array) -> pa.Array:
        """Return one struct per text with the fields that :func:`tag_languages` adds."""
        words = TokenizedTexts(texts)
        encoded_words = words.spelled().dictionary_encode()
        vocabulary = normalize_words(encoded_words.dictionary)
        word_ids = encoded_words.indices.to_numpy()
        letter_counts = pc.utf8_length(vocabulary).to_numpy()[word_ids]
        tagged_indices = np.flatnonzero(letter_counts)

        scores = WordFeatures(vocabulary, self.lexicon).scores(self.weights)
        line_offsets = np.unique(
            np.searchsorted(tagged_indices, words.block_bounds(line_breaks=1))
        )
        marginals, _ = forward_backward(
            scores.take(word_ids[tagged_indices], axis=0),
            self.transitions,
            line_offsets,
        )

        text_ids, letter_counts = (
            offsets_to_segment_ids(words.bounds)[tagged_indices],
            letter_counts[tagged_indices],
        )
        totals = np.array(
            [
                np.bincount(text_ids, probs * letter_counts, len(texts))
                for probs in marginals.T
            ]
        )
        label_names = np.array([*self.languages, UNDETERMINED])
        predictions = label_names[
            np.where(totals.any(axis=0), totals.argmax(axis=0), -1)
        ]
        letter_fractions = (
            totals.max(axis=0)
            / np.maximum(totals.sum(axis=0), 1)
            * (predictions != UNDETERMINED)
        )

        labels = marginals.argmax(axis=1)
        segment_offsets = np.flatnonzero(
            np.diff(text_ids * len(label_names) + labels, prepend=-1, append=-1)
        )
        first_indices = segment_offsets[:-1]
        last_indices = segment_offsets[1:] - 1
        segments = build_struct_lists(
            text_ids[first_indices],
            len(texts),
            lang=label_names[labels[first_indices]],
            start=words.char_offsets(
                words.starts[tagged_indices[first_indices]], text_ids[first_indices]
            ),
            end=words.char_offsets(
                words.ends[tagged_indices[last_indices]], text_ids[first_indices]
            ),
        )
        fields = {
            "lang_pred": predictions,
            "score": letter_fractions,
            "segments": segments,
        }
        return pa.record_batch(fields).to_struct_array()


def fit_language_model(
    docs: DataFrame,
    sample_size: int = 2000,
    epochs: int = 25,
    seed: int = 0,
    excerpt_chars: int = 400,
    most_per_label: int | None = None,
) -> LanguageModel:
    """Train on excerpts of at most ``sample_size`` documents that have an id, a ``lang`` and letters.

    Excerpts have at most ``excerpt_chars`` characters. Languages are sampled round-robin, each
    capped at ``most_per_label`` documents if that is set.

    Labels are per document, so code-switching examples are synthesized by splitting the words into
    segments and shuffling those. With no training data, the model always predicts ``und``.
    """
    labels = docs.select("doc_id", col("lang").alias("label"))
    excerpts = sample_labelled_excerpts(
        docs, labels, sample_size, excerpt_chars, seed, most_per_label
    )
    words_by_language: dict[str, list[str]] = {}
    for language, excerpt in excerpts:
        for word in filter(
            None,
            normalize_words(TokenizedTexts(pa.array([excerpt])).spelled()).to_pylist(),
        ):
            words_by_language.setdefault(language, []).append(word)
    lexicon = Lexicon.of(list(words_by_language.values()))
    if not words_by_language:
        return LanguageModel(
            (UNDETERMINED,), lexicon, np.zeros((NUM_HASH_BUCKETS, 1)), np.zeros((1, 1))
        )

    encoded_words = pa.array(
        [word for words in words_by_language.values() for word in words]
    ).dictionary_encode()
    word_labels = np.repeat(
        np.arange(len(words_by_language)), list(map(len, words_by_language.values()))
    )
    rng = np.random.default_rng(seed)
    segment_ids = np.cumsum(rng.random(len(word_labels)) < 1 / _STRETCH_WORDS)
    order = np.argsort(rng.permutation(segment_ids[-1] + 1)[segment_ids], kind="stable")
    sequence_offsets = np.append(np.arange(0, len(order), _CHAIN_WORDS), len(order))

    features = WordFeatures(encoded_words.dictionary, lexicon)
    word_ids = encoded_words.indices.to_numpy()
    weights, transitions = train_crf(
        features, word_ids[order], word_labels[order], sequence_offsets, epochs
    )
    return LanguageModel(tuple(words_by_language), lexicon, weights, transitions)


def tag_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``segments`` to each row, based only on its full text.

    The score is the expected fraction of the text's letters in the predicted language. Ties go to
    the language that sorts first. Segments are runs of words in one ``lang``, with ``start`` and
    ``end`` offsets. Text that is null or has no letters is tagged ``und``, with score 0 and no
    segments. Duplicate rows and rows without an id are tagged like any other, and empty input
    returns no rows.
    """

    @arrow_udf(_TAGS_SCHEMA)
    def tag(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(
            model.tag,
            iter_text_chunks(batches, (8 << 20) // max(len(model.languages), 4)),
        )

    limit_arrow_batch_size(docs.sparkSession)
    return expand_struct(docs, tag("text"))
