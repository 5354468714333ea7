import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footing.llm.batching.knapsack import sample_to_budget
from footing.llm.batching.mixing import apply_mix, plan_mix, assign_weights_round_robin
from footing.llm.queries import source_mix
from tests.llm.corpus import (
    BLANK_TEXTS,
    make_documents_df,
    read_table_rows,
    with_conflicting_columns,
    words,
)


def compute_expected_targets(sizes: Counter) -> dict:
    """Allocate the budget by weight, capping each source and redistributing the excess."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        remaining_budget = 1.5 * sizes.total() - sum(capped_targets.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        sources_over_cap = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | shares
        for source in sources_over_cap:
            capped_targets[source] = 2 * sizes[source]
            del weights[source]


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 5), min_size=1, max_size=4),
    st.data(),
)
def test_small_budget_is_met_as_closely_as_possible(histogram, data):
    lengths = np.array(list(histogram))
    counts = np.array(list(histogram.values()))
    budget = data.draw(st.integers(1, int(lengths @ counts)))
    sampled_counts = sample_to_budget(lengths, counts, budget, seed=0)
    candidates = product(*(range(count + 1) for count in counts))
    assert ((sampled_counts >= 0) & (sampled_counts <= counts)).all()
    assert abs(sampled_counts @ lengths - budget) == min(
        abs(lengths @ candidate - budget) for candidate in candidates
    )


def test_large_budget_is_met_exactly_without_bias():
    lengths = np.arange(20, 3000)
    counts = np.full(2980, 10**7)
    budget = int(lengths @ counts) // 3 + 1
    sampled_counts = sample_to_budget(lengths, counts, budget, seed=0)
    assert sampled_counts @ lengths == budget
    assert sampled_counts / counts == pytest.approx(1 / 3, abs=1e-3)


def test_skewed_null_and_blank_sources_meet_targets_regardless_of_partitioning(spark):
    rng = random.Random(0)
    rows = [(i, "same size text", None, "hot") for i in range(900)]
    for i in range(900, 1200):
        rows.append(
            (i, "w " * rng.randint(1, 40), None, rng.choice(["É", "a", "hot", None]))
        )
    rows += [(2000 + i, text, None, "blank") for i, text in enumerate(BLANK_TEXTS)]
    docs = make_documents_df(spark, rows)
    weights = assign_weights_round_robin(docs, (3, 1, 2))
    plan = sorted(plan_mix(docs, weights).collect())

    sizes, sampled_sizes = Counter(), Counter()
    for row, (_, text, _, source) in zip(plan, rows, strict=True):
        assert (row.source, row.size) == (source, len(words(text)))
        assert 0 <= row.copies <= 2
        sizes[source] += row.size
        sampled_sizes[source] += row.size * row.copies
    targets = compute_expected_targets(sizes)
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert dict(sampled_sizes) == pytest.approx(targets, abs=1)
    assert sorted(plan_mix(docs.repartition(5), weights).collect()) == plan
    assert sorted(plan_mix(docs, weights, seed=1).collect()) != plan


def test_apply_mix_handles_edge_case_rows(spark):
    long_text = "w " * 200_000
    rows = [(1, long_text, None, "a")] * 2 + [
        (None, "x", None, "a"),
        (2, "y", None, "unweighted"),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    weights = spark.sql("SELECT 'a' AS source, 1 AS weight")
    mixed_df = apply_mix(docs, plan_mix(docs, weights, budget_share=5, max_copies=3))
    assert mixed_df.columns == docs.columns
    assert [row[:2] for row in mixed_df.collect()] == [(1, long_text)] * 3


def test_empty_table(spark):
    docs = make_documents_df(spark, [])
    assert plan_mix(docs, assign_weights_round_robin(docs, (1,))).isEmpty()


def test_recorded_documents_meet_source_targets(spark, recorded_data):
    plan = {row.doc_id: row for row in source_mix(spark, recorded_data).collect()}
    sizes, sampled_sizes = Counter(), Counter()
    for doc in read_table_rows(recorded_data, "documents"):
        sizes[doc["source"]] += len(words(doc["text"]))
        sampled_sizes[doc["source"]] += plan[doc["doc_id"]].taken
    assert dict(sampled_sizes) == pytest.approx(
        compute_expected_targets(sizes), rel=1e-3
    )
