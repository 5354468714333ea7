import zlib

import pyarrow as pa
import pytest

from footing.llm.quality.classifier import (
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from footing.llm.queries import quality_scores
from footing.llm.sampling import sample_labelled_excerpts
from tests.llm.corpus import (
    make_documents_df,
    make_noisy_text,
    make_random_text,
    read_table_rows,
    with_conflicting_columns,
)

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})


def make_labels_df(spark, rows):
    records = [{"doc_id": doc_id, "quality": quality} for doc_id, quality in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, LABEL_SCHEMA))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, make_random_text(i) if i % 3 else make_noisy_text(i)) for i in range(150)
    ] + [(150, None), (1, make_random_text(1))]
    labels = [(i, int(i % 3 > 0)) for i in range(151)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (999, 1),
    ]
    return fit_quality_model(
        with_conflicting_columns(make_documents_df(spark, rows)),
        make_labels_df(spark, labels),
    )


def test_scores_unseen_documents_on_full_text(spark, model):
    texts = [
        make_random_text(500),
        make_noisy_text(501),
        f"{make_random_text(502)} {make_noisy_text(503, 50_000)}",
        make_random_text(504, 50_000),
    ]
    scored = score_quality(make_documents_df(spark, enumerate(texts)), model).collect()
    assert [row.score for row in scored] == pytest.approx([1, 0, 0, 1], abs=0.2)


def test_handles_null_empty_and_duplicate_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (None, make_random_text(600)),
        (3, make_random_text(600)),
        (3, make_random_text(600)),
        (4, make_noisy_text(0)),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    scores = [row.score for row in score_quality(docs, model).collect()]
    assert scores[:2] == [0, 0]
    assert scores[2] == scores[3] == scores[4]
    assert drop_low_quality(docs, model).collect() == docs.collect()[2:5]


def test_drops_nothing_with_insufficient_labels(spark):
    empty_df = make_documents_df(spark, [])
    docs = make_documents_df(spark, [(i, make_random_text(i)) for i in range(6)])
    untrained_model = fit_quality_model(empty_df, make_labels_df(spark, []))
    assert score_quality(empty_df, untrained_model).isEmpty()
    assert {row.score for row in score_quality(docs, untrained_model).collect()} == {
        0.5
    }
    single_class_model = fit_quality_model(
        docs, make_labels_df(spark, [(i, 1) for i in range(6)])
    )
    assert drop_low_quality(docs, single_class_model).count() == 6


def test_sample_is_bounded_and_class_balanced(spark):
    docs = make_documents_df(spark, [(i, make_random_text(i)) for i in range(100)] * 2)
    excerpts = sample_labelled_excerpts(
        docs, docs.selectExpr("doc_id", "doc_id < 9 AS label"), 10, 30, 0
    )
    assert [(label, len(text)) for label, text in excerpts] == [(False, 30)] * 5 + [
        (True, 30)
    ] * 5


@pytest.mark.parametrize("most_per_label, expected", [(None, 2400), (1100, 2200)])
def test_sample_size_has_no_implicit_limit(spark, most_per_label, expected):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "'x' AS text", "id % 2 AS label"
    )
    assert (
        len(sample_labelled_excerpts(docs, docs, 2400, 30, 0, most_per_label))
        == expected
    )


def test_excerpt_limits_bound_dictionary_size(spark):
    docs = make_documents_df(spark, [(i, make_random_text(i)) for i in range(40)])
    labels_df = make_labels_df(spark, [(i, i % 2) for i in range(40)])
    small_model = fit_quality_model(docs, labels_df, excerpt_chars=7, most_per_label=2)
    assert len(small_model.good_dictionary) == len(small_model.bad_dictionary) == 14


def test_accuracy_on_held_out_recorded_labels(spark, recorded_data):
    scores = {row.doc_id: row for row in quality_scores(spark, recorded_data).collect()}
    for doc_id, row in scores.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert row.predicted == (row.score >= 0.3)
    labelled_scores = [
        (scores[row["doc_id"]], row) for row in read_table_rows(recorded_data, "labels")
    ]
    correct = [
        row.predicted == label["quality"]
        for row, label in labelled_scores
        if row.held_out
    ]
    assert sum(correct) >= 0.93 * len(correct)
