"""Word features for the language tagger: character n-grams, affixes and lexicon membership."""

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footing.llm.words import counts_to_offsets

_FEATURE_HASH_BITS = 17

# Features are hashed into this many buckets, each with one weight per language.
NUM_HASH_BUCKETS = 1 << _FEATURE_HASH_BITS

_MAX_NGRAM_LENGTH = 3
_AFFIX_LENGTHS = (3, 4)
_LEXICON_WORDS = 200

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase each word and remove all non-letter characters."""
    words = pc.utf8_lower(pc.ascii_rtrim(words, " \n.,"))
    needs_cleaning = pc.invert(pc.utf8_is_alpha(words))
    cleaned = pc.replace_substring_regex(words.filter(needs_cleaning), r"\PL+", "")
    return pc.replace_with_mask(words, needs_cleaning, cleaned)


class Lexicon(NamedTuple):
    """The most frequent words of each language, each with a code for its set of languages."""

    words: pa.Array
    codes: np.ndarray

    @classmethod
    def of(cls, words_by_language: Sequence[list[str]]) -> "Lexicon":
        languages_by_word: dict[str, tuple[int, ...]] = {}
        for language, words in enumerate(words_by_language):
            for word, count in Counter(words).most_common(_LEXICON_WORDS):
                if count > 1:
                    languages_by_word[word] = (
                        *languages_by_word.get(word, ()),
                        language,
                    )
        codes = {
            languages: code
            for code, languages in enumerate(
                sorted(set(languages_by_word.values())), start=1
            )
        }
        vocabulary = pa.array(list(languages_by_word), pa.string())
        return cls(
            vocabulary, np.array([*map(codes.get, languages_by_word.values()), 0])
        )

    def look_up(self, words: pa.Array) -> np.ndarray:
        """Return each word's code, or 0 if the word is not in the lexicon."""
        return self.codes[pc.index_in(words, self.words).fill_null(-1).to_numpy()]


class WordFeatures:
    """Hashed character-level and word-level features for a list of words."""

    def __init__(self, words: pa.Array, lexicon: Lexicon):
        # Leading spaces mark the start of a word and stop n-grams from crossing into the next one.
        padding = " " * (_MAX_NGRAM_LENGTH - 1)
        lengths = pc.utf8_length(words).to_numpy()
        self._bounds = counts_to_offsets(lengths + len(padding))
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(words)], words), padding
        )[0].as_py()
        chars = np.frombuffer(
            f"{padding}{joined}{padding}".encode("utf-32-le"), np.uint32
        )

        self._by_letter, hashes = [], np.ones(self._bounds[-1], np.uint32)
        for shift in range(_MAX_NGRAM_LENGTH):
            hashes = _update_hashes(hashes, chars[shift : shift + len(hashes)])
            self._by_letter.append(_hash_to_bucket(hashes))

        codes = lexicon.look_up(words).astype(np.uint32)
        self._by_word = [
            _hash_to_bucket(
                _update_hashes(np.full(len(words), 2 << 24, np.uint32), codes)
            )
        ]
        first_indices = self._bounds[:-1] + len(padding)
        last_indices = self._bounds[1:] - 1
        for namespace, start_indices, step in (
            (3, first_indices, 1),
            (4, last_indices, -1),
        ):
            hashes = np.full(len(words), namespace << 24, np.uint32)
            for offset in range(max(_AFFIX_LENGTHS)):
                hashes = _update_hashes(
                    hashes, chars[start_indices + step * np.minimum(offset, lengths)]
                )
                if offset + 1 in _AFFIX_LENGTHS:
                    self._by_word.append(_hash_to_bucket(hashes))

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the sum of the feature weights for each word and language."""
        char_scores = sum(weights.take(buckets, axis=0) for buckets in self._by_letter)
        word_scores = sum(weights.take(buckets, axis=0) for buckets in self._by_word)
        return np.add.reduceat(char_scores, self._bounds[:-1]) + word_scores

    def gradient(self, score_grads: np.ndarray) -> np.ndarray:
        """Backpropagate a gradient with respect to :meth:`scores` to the weights."""

        def language_gradient(word_grads: np.ndarray) -> np.ndarray:
            char_grads = np.repeat(word_grads, np.diff(self._bounds))
            ngram_grads = sum(
                np.bincount(buckets, char_grads, NUM_HASH_BUCKETS)
                for buckets in self._by_letter
            )
            return ngram_grads + sum(
                np.bincount(buckets, word_grads, NUM_HASH_BUCKETS)
                for buckets in self._by_word
            )

        return np.column_stack(
            [language_gradient(word_grads) for word_grads in score_grads.T]
        ).astype(np.float32)


def _update_hashes(hashes: np.ndarray, chars: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> np.uint32(15)) ^ chars) * _HASH_MULTIPLIER


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint32(32 - _FEATURE_HASH_BITS)).astype(np.intp)
