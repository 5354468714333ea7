"""PII detection by weak supervision, without labelled examples.

Labeling functions vote on every candidate span in the corpus. Expectation-maximisation estimates
each function's accuracy from their agreement, and from that the probability that each span is PII.
These estimates train a span classifier, which also uses auxiliary features to decide ambiguous spans.

Texts are only read by column expressions. Both models are fitted on counts of distinct feature
vectors (votes and auxiliary features), a table whose size depends on the labeling functions rather
than on the corpus.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    exp,
    explode,
    lit,
    struct,
    transform,
    upper,
    zip_with,
)

from footing.llm.expressions import merge_spans, replace_spans
from footing.llm.logistic import fit_logistic, sigmoid
from footing.llm.privacy.labelers import (
    LABELING_FUNCTIONS,
    find_candidate_spans,
    auxiliary_features,
)
from footing.llm.rows import expand_struct

# A labeling function's prior accuracy carries the weight of this many observed votes.
_PRIOR_PSEUDO_COUNT = 50

# Cap each vote's weight at this multiple of its prior log-odds. Otherwise correlated labeling
# functions would reinforce each other until their estimated accuracies approached 1.
_MAX_DRIFT = 1.5

# Strength of the classifier's regularization towards the vote weights, per training span.
_REGULARIZATION_PER_SPAN = 0.5


@dataclass(frozen=True)
class PiiSpanModel:
    """The estimated accuracy of each labeling function, and the span classifier's weights."""

    reliabilities: dict[str, float]
    weights: tuple[float, ...]


def fit_pii_model(docs: DataFrame) -> PiiSpanModel:
    """Fit the model on all candidate spans. With none, labeling functions keep their prior accuracy."""
    feature_vectors = explode(
        transform(find_candidate_spans(col("text")), _span_features)
    ).alias("pattern")
    vector_counts = sorted(
        docs.select(feature_vectors).groupBy("pattern").count().collect()
    )
    num_features = len(LABELING_FUNCTIONS) + len(auxiliary_features(col("span")))
    features = np.array([vector for vector, _ in vector_counts], float).reshape(
        -1, num_features
    )
    counts = np.array([count for _, count in vector_counts], float)

    votes = features[:, : len(LABELING_FUNCTIONS)]
    prior_accuracies = np.array([labeler.trust for labeler in LABELING_FUNCTIONS])
    accuracies = estimate_labeler_accuracies(votes, counts, prior_accuracies)
    pii_probs = sigmoid(votes @ _log_odds(accuracies))

    # Weight each span by the confidence of its weak label.
    sample_weights = counts * np.abs(2 * pii_probs - 1)
    prior = np.pad(_log_odds(accuracies), (0, num_features - len(LABELING_FUNCTIONS)))
    l2_penalty = _REGULARIZATION_PER_SPAN * (sample_weights.sum() + 1)
    weights = fit_logistic(features, pii_probs > 0.5, sample_weights, prior, l2_penalty)
    names = [labeler.name for labeler in LABELING_FUNCTIONS]
    return PiiSpanModel(
        dict(zip(names, accuracies.tolist(), strict=True)), tuple(weights.tolist())
    )


def estimate_labeler_accuracies(
    votes: np.ndarray, counts: np.ndarray, trust: np.ndarray
) -> np.ndarray:
    """Estimate labeling function accuracies by expectation-maximisation (Dawid and Skene, 1979).

    Errors are assumed to be independent. ``counts`` holds the frequency of each row of ``votes``,
    and ``trust`` holds the prior accuracies.
    """
    accuracies = trust
    max_accuracies = sigmoid(_log_odds(trust) * _MAX_DRIFT)
    for _ in range(200):
        pii_probs = sigmoid(votes @ _log_odds(accuracies))
        expected_correct = (counts * pii_probs) @ (votes > 0) + (
            counts * (1 - pii_probs)
        ) @ (votes < 0)
        estimates = (expected_correct + _PRIOR_PSEUDO_COUNT * trust) / (
            counts @ np.abs(votes) + _PRIOR_PSEUDO_COUNT
        )
        accuracies = estimates.clip(0.5, max_accuracies)
    return accuracies


def detect_pii(
    docs: DataFrame, model: PiiSpanModel, threshold: float = 0.5
) -> DataFrame:
    """Add a ``personal_data`` column of PII spans, ordered by PII type and then by start offset.

    Each span has a ``kind``, ``start``, ``end`` and ``chance`` (the predicted probability). Valid
    emails, IP addresses, card numbers and international phone numbers are ``certain`` and always
    reported. Values that fail validation are never reported. Any other span is reported if its
    probability is at least ``threshold``.

    The full text is scanned, and null or empty text has no spans. Duplicate rows and rows without
    an id are treated like any other, and empty input returns no rows.
    """
    spans = _predict_spans(col("text"), model, threshold)
    return expand_struct(docs, struct(spans.alias("personal_data")))


def mask_pii(docs: DataFrame, model: PiiSpanModel, threshold: float = 0.5) -> DataFrame:
    """Replace each span found by :func:`detect_pii` with ``[KIND]``, keeping all rows and columns."""

    def build_placeholder(span: Column) -> Column:
        return concat(lit("["), upper(span["kind"]), lit("]"))

    spans = merge_spans(_predict_spans(col("text"), model, threshold))
    return docs.withColumn("text", replace_spans(col("text"), spans, build_placeholder))


def _predict_spans(text: Column, model: PiiSpanModel, threshold: float) -> Column:
    def score_span(span: Column) -> Column:
        terms = zip_with(
            _span_features(span), lit(list(model.weights)), lambda x, w: x * w
        )
        logit = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
        fields = (
            span[field].alias(field) for field in ("kind", "start", "end", "certain")
        )
        return struct(*fields, (1 / (1 + exp(-logit))).alias("chance"))

    def should_report(span: Column) -> Column:
        return span["certain"] | (span["chance"] >= threshold)

    candidates = F.filter(
        find_candidate_spans(text), lambda span: span["valid"].isNull() | span["valid"]
    )
    return F.filter(transform(candidates, score_span), should_report)


def _span_features(span: Column) -> Column:
    return array(
        *(labeler.vote(span) for labeler in LABELING_FUNCTIONS),
        *auxiliary_features(span)
    )


def _log_odds(probs: np.ndarray) -> np.ndarray:
    return np.log(probs / (1 - probs))
