"""Heuristic quality rules, with failures recorded as a bitmask per document.

Each text is scanned once to compute its metrics and set one bit per failed rule. The results are a
small fraction of the corpus size, and all later analysis uses bitwise operations on them: which
documents a policy keeps, how much each rule removes, and what a new policy version would change.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    bit_and,
    bit_count,
    coalesce,
    col,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from footing.llm.expressions import WORD, bind, index_range, split_words
from footing.llm.rows import expand_struct

# Failure condition per rule. A rule's index is its bit in stored results, so append new rules.
RULES = {
    "too_short": "n_words < 20",
    "repeated_phrases": "100 * n_repeat_words > 30 * n_words",
    "too_long": "n_words > 100000",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "few_letters": "100 * n_letterless_words > 20 * n_words",
    "shouting": "100 * n_capitals > 40 * word_chars",
    "stutter": "100 * n_echoes > 20 * n_words",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "teasers": "100 * n_ellipsis_lines > 30 * n_lines",
}

_PHRASE_WORDS = 8


def rule_bitmask(rule_names: Iterable[str]) -> int:
    """Return the bitmask for the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in set(rule_names))


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects a document that fails any ``fatal`` rule or more than ``tolerated`` ``warnings``."""

    version: str
    fatal: tuple[str, ...]
    warnings: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failed_bits: Column) -> Column:
        warning_count = bit_count(failed_bits.bitwiseAND(rule_bitmask(self.warnings)))
        return (failed_bits.bitwiseAND(rule_bitmask(self.fatal)) == 0) & (
            warning_count <= self.tolerated
        )


BASIC_POLICY = QualityPolicy("1", fatal=("too_short", "repeated_phrases"))

CURRENT_POLICY = QualityPolicy(
    "2",
    fatal=(*BASIC_POLICY.fatal, "many_symbols", "shouting", "stutter"),
    warnings=(
        "too_long",
        "odd_word_length",
        "repeated_lines",
        "few_letters",
        "bullet_list",
        "teasers",
    ),
    tolerated=1,
)


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, metrics over the full text, and ``failed_bits``, the failed-rule bitmask.

    Emits one row per input row, including duplicates and rows with a null id. Null text is treated
    as empty: all metrics are zero and it fails ``too_short``. Other columns are ignored.
    """
    text = coalesce("text", lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    metrics = bind(
        split_words(text),
        lambda w: bind(lines, lambda ls: _compute_text_metrics(text, w, ls)),
    )
    failed_bits = sum(
        expr(condition).cast("long") * rule_bitmask([rule])
        for rule, condition in RULES.items()
    )
    metrics_df = expand_struct(docs.select("doc_id", "text"), metrics).drop("text")
    return metrics_df.withColumn("failed_bits", failed_bits)


def apply_policy(
    rule_results: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add the policy's decision as ``kept``, along with its ``policy_version``."""
    return rule_results.withColumns(
        {
            "kept": policy.keeps(col("failed_bits")),
            "policy_version": lit(policy.version),
        }
    )


def compute_rule_ablations(
    rule_results: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Measure the effect of removing each rule from a policy, for rules with at least one failure.

    ``n_failed`` counts the documents that fail ``rule``. Removing it would keep ``n_rescued`` more
    documents, totalling ``rescued_words`` words. ``implied_bits`` marks the other rules that all of
    its failing documents also fail; any such rule makes it redundant.
    """
    failed_bits = col("failed_bits")
    rule_bit = col("bit")
    rule_structs = [
        struct(lit(rule).alias("rule"), lit(rule_bitmask([rule])).alias("bit"))
        for rule in RULES
    ]
    failures_df = _aggregate_by_failure_mask(rule_results).select(
        "*", inline(array(*rule_structs))
    )
    kept_if_ablated = (
        policy.keeps(failed_bits.bitwiseXOR(rule_bit)) & ~policy.keeps(failed_bits)
    ).cast("long")
    return (
        failures_df.filter(failed_bits.bitwiseAND(rule_bit) != 0)
        .groupBy("rule")
        .agg(
            F.sum("n_docs").alias("n_failed"),
            F.sum(kept_if_ablated * col("n_docs")).alias("n_rescued"),
            F.sum(kept_if_ablated * col("n_words")).alias("rescued_words"),
            bit_and(failed_bits.bitwiseXOR(rule_bit)).alias("implied_bits"),
        )
    )


def compare_policies(
    rule_results: DataFrame, old_policy: QualityPolicy, new_policy: QualityPolicy
) -> DataFrame:
    """Return ``n_docs`` and ``n_words`` grouped by ``kept_before`` and ``kept_after``."""
    failed_bits = col("failed_bits")
    return (
        _aggregate_by_failure_mask(rule_results)
        .groupBy(
            old_policy.keeps(failed_bits).alias("kept_before"),
            new_policy.keeps(failed_bits).alias("kept_after"),
        )
        .agg(F.sum("n_docs").alias("n_docs"), F.sum("n_words").alias("n_words"))
    )


def _aggregate_by_failure_mask(rule_results: DataFrame) -> DataFrame:
    return rule_results.groupBy("failed_bits").agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )


def _compute_text_metrics(text: Column, words: Column, lines: Column) -> Column:
    def is_bullet(line: Column) -> Column:
        return line.rlike(r"^\s*[-*•]\s")

    def ends_with_ellipsis(line: Column) -> Column:
        return rtrim(line).endswith("...") | rtrim(line).endswith("…")

    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_phrase_words(words),
        "n_lines": size(lines),
        "n_letterless_words": size(F.filter(words, lambda word: ~word.rlike(r"\p{L}"))),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_echoes": size(F.filter(words, lambda word, i: word == get(words, i - 1))),
        "n_bullet_lines": size(F.filter(lines, is_bullet)),
        "n_ellipsis_lines": size(F.filter(lines, ends_with_ellipsis)),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_phrase_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once. N-grams are compared by hash."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_hash, next_hash = (
                get(sorted_entries, i + offset)["phrase"] for offset in (-1, 1)
            )
            return (entry["phrase"] == prev_hash) | (entry["phrase"] == next_hash)

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(_PHRASE_WORDS)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_repeated_words(hashes: Column) -> Column:
        entries = transform(
            hashes,
            lambda ngram_hash, i: struct(ngram_hash.alias("phrase"), i.alias("start")),
        )
        repeated_count = bind(
            bind(sort_array(entries), find_duplicate_starts), count_covered_words
        )
        return when(
            size(array_distinct(hashes)) < size(hashes), repeated_count
        ).otherwise(0)

    starts = index_range(size(words) - _PHRASE_WORDS + 1)
    ngram_hashes = transform(
        starts, lambda i: xxhash64(F.slice(words, i + 1, _PHRASE_WORDS))
    )
    return bind(ngram_hashes, count_repeated_words)
