from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from footing.llm.__main__ import main
from footing.sources.scratch import materialize_as_table
from tests.llm.corpus import (
    make_document_table,
    make_documents_df,
    make_noisy_text,
    make_random_text,
    with_conflicting_columns,
    words,
)

# Dummy value for testing, not a real credential.
PASSWORD = "password=madeup-1234567"


def write_corpus_dir(data_dir, rows: list[tuple], quality_labels: list[int]) -> str:
    labels = {"doc_id": [row[0] for row in rows], "quality": quality_labels}
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    pq.write_table(make_document_table(rows), data_dir / "documents.parquet")
    pq.write_table(pa.table(labels, schema), data_dir / "labels.parquet")
    return str(data_dir)


def test_each_stage_handles_edge_case_rows(spark, tmp_path):
    rows = [
        (i, make_random_text(i, 80 + i), None, ("a", "b", None)[i % 3])
        for i in range(60)
    ]
    rows += [(i, make_noisy_text(i), None, "a") for i in range(60, 100)]
    data_dir = write_corpus_dir(tmp_path, rows, [1] * 60 + [0] * 40)
    edge_cases = [
        (100, f"{rows[0][1]} bake"),
        (101, None),
        (102, ""),
        (None, make_random_text(103)),
        rows[1],
    ]
    edge_cases += [
        (104, f"{make_random_text(104)} {PASSWORD}", None, "a"),
        (105, make_random_text(105, 30_000), None, "c"),
    ]

    docs = with_conflicting_columns(make_documents_df(spark, rows + edge_cases))
    columns, stage_outputs = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize_as_table(stage(spark, docs, data_dir))
        stage_outputs.append(docs.collect())
    filtered, deduplicated, masked, mixed, packed = stage_outputs

    assert Counter(row.doc_id for row in filtered) == Counter(
        [*range(60), 100, None, 1, 104, 105]
    )
    assert sorted(row.doc_id for row in deduplicated) == [*range(60), 104, 105]
    expected = {
        row.doc_id: row.text.replace(PASSWORD, "[REDACTED]") for row in deduplicated
    }
    assert {row.doc_id: row.text for row in masked} == expected
    assert all(row.n_chars == len(row.text) for row in masked)
    assert set(mixed) <= set(masked)
    assert sum(len(words(row.text)) for row in mixed if row.source == "a") == 2 * sum(
        len(words(row.text)) for row in masked if row.source == "a"
    )
    packed_doc_counts = Counter(row.doc_id for row in packed if row.piece == 0)
    assert packed_doc_counts == Counter(row.doc_id for row in mixed)


@pytest.mark.parametrize("count", [0, 1])
def test_pipeline_runs_on_empty_or_single_document_corpus(spark, tmp_path, count):
    data_dir = write_corpus_dir(
        tmp_path, [(1, make_random_text(1))] * count, [1] * count
    )
    assert corpus_pipeline.run(spark, data_dir).count() == count


def test_cli_runs_query(spark, tmp_path, output):
    data_dir = write_corpus_dir(tmp_path, [(1, PASSWORD)], [1])
    main(["secret_spans", "--data", data_dir, "--output", output])
    assert spark.read.parquet(output).first().spans == f"assign:0:{len(PASSWORD)}"
