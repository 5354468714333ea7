import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from footing.llm.dedup.hyperminhash import (
    compute_band_keys,
    estimate_similarities,
    compute_sketches,
)
from footing.llm.dedup.near_copies import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from footing.llm.dedup.shingles import pairwise_intersection_sizes
from footing.llm.dedup.tiles import find_components_within_groups
from footing.llm.queries import near_copies
from tests.compare import assert_same_result
from tests.llm.corpus import (
    BLANK_TEXTS,
    make_documents_df,
    make_random_text,
    run_reference_sql,
    with_conflicting_columns,
    words,
)


def shingles(text: str | None) -> set[tuple]:
    tokens = words((text or "").encode().lower().decode())
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)) if tokens}


def cluster_by_brute_force(texts: list[str | None]) -> list[tuple]:
    shingle_sets, cluster_ids = list(map(shingles, texts)), list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= 75 * len(left | right):
            min_id, max_id = sorted([cluster_ids[i], cluster_ids[j]])
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return [
        (i, len(shingle_sets[i]), cluster_id, cluster_id == i)
        for i, cluster_id in enumerate(cluster_ids)
    ]


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    tokens, rng = words(text), random.Random(seed)
    for i in rng.sample(range(len(tokens)), num_edits):
        tokens[i] = f"edit{seed}"
    return " ".join(tokens)


def make_overlapping_sets(
    rng: np.random.Generator, num_shared: int, num_unique: int
) -> list[np.ndarray]:
    hashes = rng.integers(0, 2**64, num_shared + 2 * num_unique, dtype=np.uint64)
    return [np.sort(hashes[: num_shared + num_unique]), np.sort(hashes[num_unique:])]


@pytest.mark.parametrize("scale", [1, 5, 40, 1000])
def test_pairs_at_threshold_share_lsh_band_and_pass_sketch_filter(scale):
    rng = np.random.default_rng(scale)
    config = SimilarityConfig()
    estimates = []
    for _ in range(200):
        registers = compute_sketches(make_overlapping_sets(rng, 6 * scale, scale))
        band_keys = compute_band_keys(registers, *config.banding())
        assert (band_keys[0] == band_keys[1]).any()
        assert config.may_link(tuple(row.tobytes() for row in registers))[0, 1]
        estimates.append(estimate_similarities(registers)[0][0, 1])
    assert np.mean(estimates) == pytest.approx(0.75, abs=0.01)


def test_similarity_estimate_corrects_for_hash_collisions():
    rng = np.random.default_rng(0)
    registers = compute_sketches(
        [make_overlapping_sets(rng, 3000, 0)[0] for _ in range(300)]
    )
    pairs = np.triu_indices(300, 1)
    uncorrected = (registers[pairs[0]] == registers[pairs[1]]).mean()
    assert abs(estimate_similarities(registers)[0][pairs].mean()) < uncorrected / 4


def test_intersection_sizes_count_rare_and_common_values():
    rng = np.random.default_rng(0)
    sets = [
        np.flatnonzero(rng.random(9000) < np.linspace(0, 1, 9000)) for _ in range(20)
    ]
    intersection_sizes = pairwise_intersection_sizes(sets)
    for i, j in combinations(range(20), 2):
        assert (
            intersection_sizes[i, j]
            == intersection_sizes[j, i]
            == len(np.intersect1d(sets[i], sets[j]))
        )


def test_large_group_is_split_into_small_tiles_without_losing_edges(spark):
    def have_same_remainder(payloads):
        assert len(payloads) < 50
        remainders = np.array(list(map(int, payloads))) % 100
        return remainders[:, None] == remainders

    nodes = spark.createDataFrame(pa.table({"node": range(200)}))
    members = nodes.selectExpr("7L AS group", "0L AS pivot", "node", "0.1D AS weight")
    payloads = nodes.selectExpr("node", "binary(string(node)) AS payload")
    roots = find_components_within_groups(members, payloads, have_same_remainder)
    assert sorted(roots.collect()) == [(node, node - 100) for node in range(100, 200)]


def test_edge_case_clusters_match_brute_force(spark):
    edit_chain = [make_random_text(1, 120)]
    for step in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], step, 2))
    passage = make_random_text(2, 80)
    long_text = make_random_text(3, 60_000)
    texts = [
        *edit_chain,
        *(apply_random_edits(make_random_text(4, 120), seed, 2) for seed in range(80)),
        *(f"{passage} {make_random_text(100 + seed, seed)}" for seed in range(5, 45)),
        *[make_random_text(5)] * 60,
        *(
            long_text,
            apply_random_edits(long_text, 0, 50),
            f"{long_text[:50_000]} {make_random_text(6, 50_000)}",
        ),
        *(
            "a b c d e f g",
            "a b c d e f g h",
            "One two",
            "one\n TWO",
            "two one",
            "École",
            "école",
        ),
        *BLANK_TEXTS * 2,
    ]
    random.Random(0).shuffle(texts)
    clusters = cluster_near_duplicates(
        make_documents_df(spark, enumerate(texts)), SimilarityConfig(block_nodes=8)
    )
    assert sorted(clusters.collect()) == cluster_by_brute_force(texts)


def test_oversized_buckets_match_brute_force(spark):
    rng = random.Random(1)
    passage = make_random_text(1, 80)
    lines = [make_random_text(50 + i, 12) for i in range(12)]
    texts = [
        *(
            f"{make_random_text(100 + i, i % 7)} {passage} {make_random_text(400 + i, 4 + i % 45)}"
            for i in range(200)
        ),
        *(apply_random_edits(make_random_text(2, 150), seed, 3) for seed in range(90)),
        *("\n".join(sorted(rng.sample(lines, 9))) for _ in range(90)),
        *(
            f"{passage} {apply_random_edits(make_random_text(700 + i // 2, 60), i, 1 + i % 3)}"
            for i in range(40)
        ),
    ]
    rng.shuffle(texts)
    config = SimilarityConfig(block_nodes=8, crowd_blocks=1)
    clusters = cluster_near_duplicates(
        make_documents_df(spark, enumerate(texts)), config
    )
    assert sorted(clusters.collect()) == cluster_by_brute_force(texts)


def test_tile_visits_are_bounded_for_documents_sharing_a_passage(spark):
    tile_visits = spark.sparkContext.accumulator(0)

    class CountingSimilarityConfig(SimilarityConfig):
        def may_link(self, sketches):
            tile_visits.add(len(sketches))
            return SimilarityConfig.may_link(self, sketches)

        def links(self, packed_sets):
            tile_visits.add(len(packed_sets))
            return SimilarityConfig.links(self, packed_sets)

    suffixes = [" ".join(f"own{i}x{j}" for j in range(5 + i % 40)) for i in range(3000)]
    docs = make_documents_df(
        spark, enumerate(f"{make_random_text(1, 80)} {suffix}" for suffix in suffixes)
    )
    clusters = (
        cluster_near_duplicates(docs, CountingSimilarityConfig(block_nodes=8))
        .orderBy("doc_id")
        .collect()
    )
    # With 76 shared shingles, two documents match if their suffixes total at most 25 words.
    assert [row.component_id for row in clusters] == [
        0 if i % 40 <= 15 else i for i in range(3000)
    ]
    assert tile_visits.value < 10 * len(suffixes)


def test_drops_duplicates_and_null_ids_and_preserves_columns(spark):
    rows = [
        (1, make_random_text(1)),
        (1, make_random_text(1)),
        (2, make_random_text(1).upper()),
        (None, make_random_text(2)),
        (3, None),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row[:2] for row in deduplicated_df.collect()) == [
        (1, make_random_text(1)),
        (3, None),
    ]


def test_empty_table(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_recorded_documents_match_reference_sql(spark, recorded_data):
    expected = run_reference_sql(recorded_data, "documents", near_copies)
    assert_same_result(near_copies(spark, recorded_data), expected)
