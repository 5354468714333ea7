from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from footing.llm.language.crf import forward_backward
from footing.llm.language.tagger import fit_language_model, tag_languages
from footing.llm.queries import document_languages
from tests.llm.corpus import (
    BLANK_TEXTS,
    make_documents_df,
    make_random_text,
    read_table_rows,
    with_conflicting_columns,
)

# Three synthetic languages that share some syllables.
LANGUAGE_SYLLABLES = {
    "east": "ka ki ro mu to na la".split(),
    "north": "sch ung ür ei en to la".split(),
    "south": "ção ós ña el ar na la".split(),
}


def make_language_text(language: str, seed: int, num_words: int = 60) -> str:
    return make_random_text(seed, num_words, LANGUAGE_SYLLABLES[language])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, make_language_text(language, i), language)
        for i, language in enumerate([*LANGUAGE_SYLLABLES] * 40)
    ]
    rows += [
        (200, None, "east"),
        (201, "123", "digits"),
        (202, "xy", None),
        (None, "xy", "idless"),
    ]
    return fit_language_model(
        with_conflicting_columns(make_documents_df(spark, rows + rows[:5]))
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    chain_offsets = np.array([0, 2, 7, 8, 11])
    scores = rng.normal(size=(11, 3))
    transitions = rng.normal(size=(3, 3))
    expected_marginals = np.zeros((11, 3))
    expected_counts = np.zeros((3, 3))
    for start, end in pairwise(chain_offsets):
        positions = np.arange(start, end)
        paths = np.array(list(product(range(3), repeat=end - start)))
        path_scores = scores[positions, paths].sum(1) + transitions[
            paths[:, :-1], paths[:, 1:]
        ].sum(1)
        for path, probability in zip(
            paths, np.exp(path_scores) / np.exp(path_scores).sum(), strict=True
        ):
            expected_marginals[positions, path] += probability
            np.add.at(expected_counts, (path[:-1], path[1:]), probability)
    actual_marginals, actual_counts = forward_backward(
        scores, transitions, chain_offsets
    )
    assert actual_marginals == pytest.approx(expected_marginals)
    assert actual_counts == pytest.approx(expected_counts)


def test_detects_language_switches_and_tags_ambiguous_words_from_context(model):
    north_text = f"{make_language_text('north', 900, 8)} lala {make_language_text('north', 901, 8)} schung"
    south_text = f"óselção {make_language_text('south', 902, 4)} lala ñaós"
    tagged = model.tag(pa.array([f"{north_text} 42 {south_text}"]))[0].as_py()
    assert tagged["segments"] == [
        {"lang": "north", "start": 0, "end": len(north_text)},
        {
            "lang": "south",
            "start": len(north_text) + 4,
            "end": len(north_text) + 4 + len(south_text),
        },
    ]
    assert tagged["lang_pred"] == "north"
    assert 0.6 < tagged["score"] < 0.85
    assert model.languages == tuple(LANGUAGE_SYLLABLES)
    assert (model.transitions.argmax(axis=1) == np.arange(3)).all()


@pytest.mark.parametrize("text", ["", " \n", "12 + 3 — 😀"])
def test_batch_without_letters_is_undetermined(model, text):
    tagged = model.tag(pa.array([text])).to_pylist()
    assert tagged == [{"lang_pred": "und", "score": 0, "segments": []}]


def test_handles_edge_case_rows(spark, model):
    long_text = (
        f"{make_language_text('east', 0, 500)} {make_language_text('south', 1, 20_000)}"
    )
    rows = [
        *enumerate(BLANK_TEXTS),
        (None, long_text),
        *[(7, "kaki" * 50_000, "south")] * 2,
    ]
    tagged = tag_languages(
        with_conflicting_columns(make_documents_df(spark, rows)), model
    ).collect()
    assert [row.lang_pred for row in tagged] == [
        "und",
        "und",
        "und",
        "south",
        "east",
        "east",
    ]
    assert [row.score for row in tagged] == pytest.approx([0, 0, 0, 1, 1, 1], abs=0.05)


def test_empty_table(spark):
    empty_df = make_documents_df(spark, [])
    untrained_model = fit_language_model(empty_df)
    assert tag_languages(empty_df, untrained_model).isEmpty()
    tagged = tag_languages(
        make_documents_df(spark, [(1, "some words")]), untrained_model
    ).first()
    assert (tagged.lang_pred, tagged.score) == ("und", 0)


def test_accuracy_on_held_out_recorded_documents(spark, recorded_data):
    tagged = {
        row.doc_id: row for row in document_languages(spark, recorded_data).collect()
    }
    tagged_docs = [
        (tagged[doc["doc_id"]], doc)
        for doc in read_table_rows(recorded_data, "documents")
    ]
    correct = [row.lang_pred == doc["lang"] for row, doc in tagged_docs if row.held_out]
    assert sum(correct) >= 0.97 * len(correct)
    assert all(0 <= row.score <= 1 for row in tagged.values())


def test_training_respects_excerpt_limits(spark):
    def fit_weights(copies: int, **limits: int) -> np.ndarray:
        rows = [
            (i, f"{language} to la", language)
            for i, language in enumerate(["ka", "ur"] * copies)
        ]
        return fit_language_model(
            make_documents_df(spark, rows), epochs=2, **limits
        ).weights

    baseline_weights = fit_weights(2)
    assert np.array_equal(fit_weights(9, most_per_label=2), baseline_weights)
    assert not np.array_equal(fit_weights(2, excerpt_chars=2), baseline_weights)
