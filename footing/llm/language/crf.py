"""Marginal inference and gradient descent training for a linear-chain conditional random field."""

import numpy as np

from footing.llm.language.features import NUM_HASH_BUCKETS, WordFeatures
from footing.llm.words import (
    counts_to_offsets,
    offsets_to_segment_ids,
    positions_in_segments,
)

_LEARNING_RATE = 0.3
_L2_PENALTY = 1.0


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, sequence_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's marginal label probabilities and the expected count of each transition.

    ``scores`` has one row per word, and ``sequence_offsets`` holds the sequence boundaries. All
    sequences are processed together, longest first, so a time step is one slice of the reordered words.
    """
    lengths = np.diff(sequence_offsets)
    batch_sizes = np.cumsum(np.bincount(lengths)[:0:-1])[::-1]
    step_offsets = counts_to_offsets(batch_sizes)
    order = sequence_offsets[np.argsort(-lengths)][
        positions_in_segments(step_offsets)
    ] + offsets_to_segment_ids(step_offsets)
    step_slices = [
        (slice(prev_start, prev_start + end - start), slice(start, end))
        for prev_start, start, end in zip(
            step_offsets, step_offsets[1:], step_offsets[2:], strict=False
        )
    ]
    ones = np.ones_like(transitions)

    def normalize_rows(rows: np.ndarray) -> np.ndarray:
        return rows / (rows @ ones)

    scores = scores.take(order, axis=0)
    emissions = np.exp(scores - np.maximum.reduce(list(scores.T))[:, None])
    exp_transitions = np.exp(transitions)
    forward = normalize_rows(emissions)
    backward = np.ones_like(emissions)
    counts = np.zeros_like(exp_transitions)
    for prev, curr in step_slices:
        forward[curr] = normalize_rows(
            forward[prev] @ exp_transitions * emissions[curr]
        )
    for prev, curr in reversed(step_slices):
        weighted_backward = emissions[curr] * backward[curr]
        prev_backward = weighted_backward @ exp_transitions.T
        counts += (
            forward[prev] / ((forward[prev] * prev_backward) @ ones)
        ).T @ weighted_backward
        backward[prev] = normalize_rows(prev_backward)

    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    return (
        normalize_rows(forward * backward).take(inverse_order, axis=0),
        counts * exp_transitions,
    )


def train_crf(
    features: WordFeatures,
    word_ids: np.ndarray,
    labels: np.ndarray,
    sequence_offsets: np.ndarray,
    epochs: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit feature and transition weights with AdaGrad to maximize the likelihood of ``labels``.

    ``word_ids`` holds each word's index in the vocabulary that ``features`` was built from.
    """
    num_labels = labels.max() + 1
    one_hot = np.eye(num_labels, dtype=np.float32)[labels]
    successor_indices = np.flatnonzero(positions_in_segments(sequence_offsets))
    observed_counts = one_hot[successor_indices - 1].T @ one_hot[successor_indices]

    weights, transitions = (
        np.zeros((num_rows, num_labels), np.float32)
        for num_rows in (NUM_HASH_BUCKETS, num_labels)
    )
    accumulators = np.ones_like(weights), np.ones_like(transitions)
    for _ in range(epochs):
        marginals, expected_counts = forward_backward(
            features.scores(weights)[word_ids], transitions, sequence_offsets
        )
        errors = np.column_stack(
            [np.bincount(word_ids, residuals) for residuals in (marginals - one_hot).T]
        )
        gradients = features.gradient(errors), expected_counts - observed_counts
        for params, gradient, accumulator in zip(
            (weights, transitions), gradients, accumulators, strict=True
        ):
            gradient += _L2_PENALTY * params
            accumulator += gradient**2
            params -= _LEARNING_RATE * gradient / np.sqrt(accumulator)
    return weights, transitions
