"""Knapsack-based sampling of document counts per length to meet a size budget."""

import numpy as np

# Reserve at least this much of the budget for the exact solver, or twice the length of the longest
# eligible document if that is larger.
_EXACT_FILL_BUDGET = 1 << 14


def sample_to_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return how many of the ``counts`` documents of each positive length to sample.

    Most of the budget is filled by sampling every length at the same rate, which avoids bias
    toward short or long documents. A bounded knapsack over the remaining documents then gets as
    close as possible to the remaining budget, preferring the lower total on a tie. The size of its
    dynamic programming table does not grow with the budget.
    """
    rng = np.random.default_rng(seed)
    reserved_budget = max(
        _EXACT_FILL_BUDGET, 2 * lengths[lengths <= 2 * budget].max(initial=0)
    )
    base_counts = _allocate_proportionally(
        lengths, counts, max(budget - reserved_budget, 0), rng
    )
    return base_counts + _solve_subset_sum(
        lengths, counts - base_counts, budget - int(base_counts @ lengths), rng
    )


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Round each length's proportional share down, then randomly round up within the budget."""
    fractional_parts, integer_parts = np.modf(
        counts * min(budget / (counts @ lengths), 1)
    )
    sampled_counts = integer_parts.astype(np.int64)
    order = np.argsort(rng.random(len(lengths)) - fractional_parts)
    order = order[fractional_parts[order] > 0]
    sampled_counts[
        order[np.cumsum(lengths[order]) <= budget - sampled_counts @ lengths]
    ] += 1
    return sampled_counts


def _solve_subset_sum(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    max_sum = 2 * budget
    # Reduce to 0/1 knapsack by binary splitting: items of 1, 2, 4, ... documents cover any count.
    items = []
    for length_idx, remaining in enumerate(
        np.minimum(counts, max_sum // lengths).tolist()
    ):
        num_docs = 1
        while remaining > 0:
            items.append((length_idx, min(num_docs, remaining)))
            remaining = remaining - num_docs
            num_docs = 2 * num_docs
    rng.shuffle(items)

    reachable = np.arange(max_sum + 1) == 0
    backpointers = np.zeros(max_sum + 1, np.int32)
    for item_idx, (length_idx, num_docs) in enumerate(items):
        if reachable[budget]:
            break
        weight = num_docs * lengths[length_idx]
        sums = np.flatnonzero(reachable[:-weight] & ~reachable[weight:]) + weight
        reachable[sums], backpointers[sums] = True, item_idx

    sums = np.flatnonzero(reachable)
    total = sums[np.argmin(np.abs(sums - budget))]
    sampled_counts = np.zeros_like(counts)
    while total:
        length_idx, num_docs = items[backpointers[total]]
        sampled_counts[length_idx] += num_docs
        total -= num_docs * lengths[length_idx]
    return sampled_counts
