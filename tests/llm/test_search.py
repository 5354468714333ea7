import numpy as np
import pyarrow as pa
import pytest

from footing.llm.queries import nearest_embeddings
from footing.llm.search.kd_tree import EUCLIDEAN, INNER_PRODUCT, KdTree, TopKAccumulator
from footing.llm.search.top_k import find_nearest_neighbors
from tests.compare import assert_same_result
from tests.llm.corpus import run_reference_sql, with_conflicting_columns

VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})


def make_vectors_df(spark, rows):
    records = [{"vec_id": vec_id, "embedding": embedding} for vec_id, embedding in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, VECTOR_SCHEMA))


@pytest.mark.parametrize(
    ("metric", "score"),
    [(INNER_PRODUCT, np.dot), (EUCLIDEAN, lambda a, b: -np.sum((a - b) ** 2))],
)
def test_sharded_search_matches_brute_force(spark, metric, score):
    points = np.random.default_rng(0).integers(-3, 4, (600, 3)).astype(float)
    points[::3] = points[0]
    vectors_df = make_vectors_df(spark, enumerate(points.tolist()))
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    neighbors_df = find_nearest_neighbors(
        queries_df, vectors_df, 4, metric, skip_own_id=True, shard_rows=30, leaf_rows=2
    )

    expected = []
    for query_id in range(0, 600, 10):
        ranked = sorted(
            (-score(points[query_id], points[i]), i)
            for i in range(600)
            if i != query_id
        )
        expected += [
            (query_id, rank + 1, i, -cost) for rank, (cost, i) in enumerate(ranked[:4])
        ]
    assert sorted(neighbors_df.collect()) == expected


def test_bounding_boxes_and_score_threshold_prune_tree():
    points = np.random.default_rng(1).random((4096, 2))
    tree = KdTree.from_bytes(
        KdTree.build(np.arange(4096), points, leaf_rows=8).to_bytes()
    )

    def count_scored_points(min_score: float) -> int:
        leaf_sizes = []

        def peak_spy(queries, leaf):
            leaf_sizes.append(len(leaf))
            return EUCLIDEAN.peak(queries, leaf)

        tree.search(
            points[:1],
            TopKAccumulator(np.array([min_score]), 3),
            EUCLIDEAN._replace(peak=peak_spy),
            None,
        )
        return sum(leaf_sizes)

    assert 0 < count_scored_points(-np.inf) < 100
    assert count_scored_points(1.0) == 0


@pytest.mark.parametrize("metric", [INNER_PRODUCT, EUCLIDEAN])
@pytest.mark.parametrize("centre", [0.0, 1e6])
def test_ties_between_duplicate_vectors_survive_float_rounding(metric, centre):
    rng = np.random.default_rng(2)
    points = (centre + rng.normal(size=(90, 37)))[rng.integers(90, size=1000)]
    top_k = TopKAccumulator(np.full(100, -np.inf), 5)
    KdTree.build(np.arange(1000), points, leaf_rows=3).search(
        points[:100], top_k, metric, None
    )
    expected = np.argsort(-metric.score(points[:100], points), kind="stable")[:, :5]
    assert top_k.ids.tolist() == expected.tolist()


def test_edge_case_rows(spark):
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [np.nan, 1.0]),
        (8, [-np.inf, 1.0]),
        (None, [9.0]),
    ]
    valid_rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [0.0, 0.0]),
        (2, [3.0]),
        (3, []),
    ]
    vectors_df = with_conflicting_columns(
        make_vectors_df(spark, valid_rows + invalid_rows)
    )
    neighbors_df = find_nearest_neighbors(
        vectors_df.filter("vec_id NOT IN (2, 3)"), vectors_df, 5
    )
    assert sorted(neighbors_df.collect()) == [
        (1, 1, 1, 5.0),
        (1, 2, 2, 3.0),
        (1, 3, 3, 0.0),
    ]


def test_empty_tables(spark):
    non_empty_df = make_vectors_df(spark, [(1, [1.0])])
    empty_df = make_vectors_df(spark, [])
    assert find_nearest_neighbors(non_empty_df, empty_df, 2).isEmpty()
    assert find_nearest_neighbors(empty_df, non_empty_df, 2).isEmpty()


def test_recorded_embeddings_match_reference_sql(spark, recorded_data):
    expected = run_reference_sql(recorded_data, "embeddings", nearest_embeddings)
    assert_same_result(nearest_embeddings(spark, recorded_data), expected)
