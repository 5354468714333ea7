import random
import re
from collections import Counter

from footing.llm.quality.rules import (
    BASIC_POLICY,
    CURRENT_POLICY,
    RULES,
    apply_policy,
    compare_policies,
    rule_bitmask,
    compute_rule_ablations,
    evaluate_rules,
)
from footing.llm.queries import rule_verdicts
from tests.llm.corpus import (
    BLANK_TEXTS,
    make_documents_df,
    make_random_text,
    read_table_rows,
    with_conflicting_columns,
    words,
)

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]

# One synthetic text per rule, constructed to fail that rule.
REJECTED_TEXTS = {
    "too_short": make_random_text(0, 19),
    "repeated_phrases": f"{make_random_text(1, 30)} {make_random_text(1, 30)}",
    "too_long": make_random_text(2, 100_001),
    "odd_word_length": " ".join(word * 3 for word in words(make_random_text(3))),
    "many_symbols": make_random_text(4).replace(" ", "# "),
    "repeated_lines": "\nsame line\n".join(
        make_random_text(seed, 30) for seed in range(10)
    ),
    "few_letters": make_random_text(5).replace(" ", " 1234 "),
    "shouting": make_random_text(6).upper(),
    "stutter": " ".join(f"{word} {word}" for word in words(make_random_text(7))),
    "bullet_list": "".join(f"- {make_random_text(seed, 9)}\n" for seed in range(9)),
    "teasers": "".join(f"{make_random_text(seed, 9)}...\n" for seed in range(9)),
}


def compute_expected_metrics(doc_id: int, text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        doc_id,
        len(tokens),
        len("".join(tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rng, fragments = random.Random(0), ["a ", "a ", "a\n", "😀#\t", "\r\n", " \n"]
    texts = [
        "".join(rng.choices(fragments, k=count)) for count in range(150)
    ] + BLANK_TEXTS
    metrics_df = evaluate_rules(make_documents_df(spark, enumerate(texts))).select(
        *METRIC_COLUMNS
    )
    assert sorted(metrics_df.collect()) == [
        compute_expected_metrics(*row) for row in enumerate(texts)
    ]


def test_each_rule_sets_its_own_bit_and_policy_filters_on_bitmask(spark):
    docs = make_documents_df(
        spark,
        enumerate([*(REJECTED_TEXTS[rule] for rule in RULES), make_random_text(9)]),
    )
    results_df = apply_policy(evaluate_rules(docs)).select(
        "failed_bits", "kept", "policy_version"
    )
    expected = [
        (rule_bitmask([rule]), rule not in CURRENT_POLICY.fatal, "2") for rule in RULES
    ]
    assert results_df.collect() == [*expected, (0, True, "2")]


def test_ablations_and_policy_comparison_require_only_rule_results(spark):
    failures = [
        [],
        ["shouting"],
        ["shouting", "stutter"],
        ["teasers"],
        ["teasers", "too_long"],
    ]
    rule_results_df = spark.createDataFrame(
        [(rule_bitmask(rules), 10) for rules in failures],
        "failed_bits long, n_words long",
    )
    assert sorted(compute_rule_ablations(rule_results_df).collect()) == [
        ("shouting", 2, 1, 10, 0),
        ("stutter", 1, 0, 0, rule_bitmask(["shouting"])),
        ("teasers", 2, 1, 10, 0),
        ("too_long", 1, 1, 10, rule_bitmask(["teasers"])),
    ]
    comparison_df = compare_policies(rule_results_df, BASIC_POLICY, CURRENT_POLICY)
    assert sorted(comparison_df.collect()) == [
        (True, False, 3, 30),
        (True, True, 2, 20),
    ]


def test_handles_edge_case_rows_and_empty_table(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, [(1, None), (1, None), (None, make_random_text(0))])
    )
    results_df = apply_policy(evaluate_rules(docs)).select("doc_id", "n_words", "kept")
    assert results_df.collect() == [(1, 0, False), (1, 0, False), (None, 100, True)]
    assert compute_rule_ablations(
        evaluate_rules(make_documents_df(spark, []))
    ).isEmpty()


def test_recorded_documents_match_expected_metrics_and_labels(spark, recorded_data):
    results = {row.doc_id: row for row in rule_verdicts(spark, recorded_data).collect()}
    for doc in read_table_rows(recorded_data, "documents"):
        row = results[doc["doc_id"]]
        assert row[:6] == compute_expected_metrics(doc["doc_id"], doc["text"])
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    labelled_results = [
        (results[row["doc_id"]], row)
        for row in read_table_rows(recorded_data, "labels")
    ]
    correct = [
        row.kept == label["quality"]
        for row, label in labelled_results
        if not row.base_failed
    ]
    assert sum(correct) > 0.95 * len(correct)
