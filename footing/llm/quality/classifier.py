"""A quality classifier that compares how well two Zstandard dictionaries compress a text.

One dictionary is trained on good text and one on bad. The *advantage* feature is the number of
bytes the good dictionary saves over the bad one, per byte of text. A logistic regression, fitted on
documents held out from both dictionaries, maps it to the probability that the text is good.

Highly repetitive text compresses well with either dictionary, so its advantage is near 0, like that
of very short good text. The *ratio* of compressed to uncompressed size separates the two cases.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    exp,
    log,
    pmod,
    struct,
    when,
)

from footing.llm.batches import limit_arrow_batch_size, iter_text_chunks
from footing.llm.logistic import fit_logistic
from footing.llm.rows import expand_struct
from footing.llm.sampling import sample_labelled_excerpts, random_sort_key

# Dropping good text costs more than keeping some bad text, so the threshold is below 0.5.
MIN_QUALITY_SCORE = 0.3

# Compress in chunks: in a single stream, a long text would act as its own dictionary.
_CHUNK_BYTES = 1024

_COMPRESSION_LEVEL = 3


@dataclass(frozen=True)
class CompressionModel:
    good_dictionary: bytes
    bad_dictionary: bytes
    advantage_weight: float = 0.0
    log_ratio_weight: float = 0.0
    intercept: float = 0.0


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_dictionary_docs: int = 2000,
    max_calibration_docs: int = 5000,
    dictionary_size: int = 65_536,
    seed: int = 0,
    excerpt_chars: int = 2048,
    most_per_label: int | None = None,
) -> CompressionModel:
    """Fit the model on ``labels``, where ``quality`` is 1 for a good ``doc_id`` and 0 for a bad one.

    Labelled ids are split in half. One half trains the dictionaries on excerpts of up to
    ``excerpt_chars`` characters: at most ``max_dictionary_docs`` in total and, if set,
    ``most_per_label`` per dictionary. Up to ``max_calibration_docs`` documents from the other
    half fit the logistic regression, using their full text.

    Null and invalid labels are ignored, duplicates count once, and conflicts resolve to bad.
    A model fitted without training data scores every text 0.5.
    """
    labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    labels = labels.groupBy("doc_id").agg(F.min("quality").alias("label"))
    is_calibration = pmod(random_sort_key(seed), 2) == 0

    excerpts = sample_labelled_excerpts(
        docs,
        labels.filter(~is_calibration),
        max_dictionary_docs,
        excerpt_chars,
        seed,
        most_per_label,
    )
    good_texts, bad_texts = (
        [text.encode() for label, text in excerpts if label == target]
        for target in (1, 0)
    )
    model = CompressionModel(
        _train_dictionary(good_texts, dictionary_size),
        _train_dictionary(bad_texts, dictionary_size),
    )

    calibration_df = (
        labels.filter(is_calibration)
        .orderBy(random_sort_key(seed), "doc_id")
        .limit(max_calibration_docs)
    )
    features_df = (
        docs.select("doc_id", "text")
        .join(broadcast(calibration_df), "doc_id")
        .filter("text <> ''")
        .withColumn("sizes", _compression_features(model))
        .groupBy("doc_id", "label")
        .agg(F.max("sizes").alias("sizes"))
        .select("label", "sizes.advantage", log("sizes.ratio"))
    )
    rows = np.array(sorted(features_df.collect()), float).reshape(-1, 3)
    return _calibrate_model(model, rows[:, 1:], rows[:, 0] == 1)


def score_quality(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """Add ``advantage``, ``ratio`` and ``score``, the probability that the text is good.

    All three depend only on the full text, and are 0 for null or empty text. Rows with a null id
    and duplicate rows are scored normally, and empty input returns no rows.
    """
    limit_arrow_batch_size(docs.sparkSession)
    features_df = expand_struct(docs, _compression_features(model))
    weighted_sum = model.advantage_weight * col(
        "advantage"
    ) + model.log_ratio_weight * log("ratio")
    logit = weighted_sum + model.intercept
    score = when(col("text") != "", 1 / (1 + exp(-logit))).otherwise(0.0)
    return features_df.withColumn("score", score)


def drop_low_quality(
    docs: DataFrame, model: CompressionModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return, unchanged, the rows that :func:`score_quality` scores at least ``min_score``."""
    scored_df = score_quality(docs.select("text", struct("*").alias("row")), model)
    return scored_df.filter(col("score") >= min_score).select("row.*")


def _train_dictionary(samples: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            size, samples, k=200, d=8, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few samples, so fall back to using them as a raw dictionary.
        return b"".join(samples)[:size]


def _compression_features(model: CompressionModel) -> Column:
    @arrow_udf("advantage double, ratio double")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compress_good, compress_bad = (
            zstandard.ZstdCompressor(
                _COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(dictionary),
                write_dict_id=False,
            ).compress
            for dictionary in (model.good_dictionary, model.bad_dictionary)
        )

        def measure_compression(text: bytes) -> dict[str, float]:
            chunks = [
                text[offset : offset + _CHUNK_BYTES]
                for offset in range(0, len(text), _CHUNK_BYTES)
            ]
            good_size, bad_size = (
                sum(map(len, map(compress, chunks)))
                for compress in (compress_good, compress_bad)
            )
            raw_size = max(len(text), 1)
            return {
                "advantage": (bad_size - good_size) / raw_size,
                "ratio": good_size / raw_size,
            }

        for texts in iter_text_chunks(batches):
            yield pa.array(
                list(map(measure_compression, texts.cast(pa.binary()).to_pylist()))
            )

    return extract_features("text")


def _calibrate_model(
    model: CompressionModel, features: np.ndarray, is_good: np.ndarray
) -> CompressionModel:
    """Apply Platt scaling. Smoothed targets keep the weights finite if the classes are separable."""
    targets = np.where(is_good, 1 - 1 / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2))
    ones = np.ones(len(targets))
    weights = fit_logistic(
        np.column_stack([features, ones]), targets, ones, np.zeros(3), pull=1e-6
    )
    return CompressionModel(
        model.good_dictionary, model.bad_dictionary, *weights.tolist()
    )
