"""Queries that run each corpus operator on a full table in a data directory, with default settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, forall, sha2, size, transform

from footing.llm import tables
from footing.llm.batching.mixing import plan_mix, assign_weights_round_robin
from footing.llm.batching.packing import pack_documents
from footing.llm.batching.tokens import resolve_tokenizer_path
from footing.llm.dedup.near_copies import cluster_near_duplicates
from footing.llm.dedup.repeats import remove_duplicate_spans
from footing.llm.expressions import format_spans
from footing.llm.language.tagger import fit_language_model, tag_languages
from footing.llm.privacy.labelers import PII_TYPES
from footing.llm.privacy.personal_data import detect_pii, fit_pii_model
from footing.llm.privacy.secrets import GENERIC_RULES, find_secrets
from footing.llm.quality.classifier import (
    MIN_QUALITY_SCORE,
    fit_quality_model,
    score_quality,
)
from footing.llm.quality.rules import BASIC_POLICY, apply_policy, evaluate_rules
from footing.llm.sampling import held_out
from footing.llm.search.top_k import find_nearest_neighbors
from footing.sources.scratch import materialize_as_table

SOURCE_WEIGHTS = (3, 1, 2)

TOKENIZER_FILENAME = "word_bpe_49k.json"


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbors by inner product for every 50th embedding, excluding itself.

    Components are first quantized by flooring to multiples of 1/256, so scores are integers.
    """
    embeddings = tables.read_embeddings(spark, data_dir)
    finite_df = embeddings.filter(
        forall("embedding", lambda x: F.abs(x) < float("inf"))
    )
    quantized = transform("embedding", lambda x: floor(256 * x.cast("double")))
    vectors = finite_df.select("vec_id", quantized.alias("embedding"))
    neighbors_df = find_nearest_neighbors(
        vectors.filter("vec_id % 50 = 0"), vectors, k=5, skip_own_id=True
    )
    return neighbors_df.withColumn("score", col("score").try_cast("long"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the one retained."""
    return cluster_near_duplicates(tables.read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words each document contributes to a weighted mix 1.5 times the corpus size."""
    docs = tables.read_documents(spark, data_dir)
    return plan_mix(docs, assign_weights_round_robin(docs, SOURCE_WEIGHTS)).selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics and its result under the basic and current policies."""
    rule_results = materialize_as_table(
        evaluate_rules(tables.read_documents(spark, data_dir))
    )
    return apply_policy(rule_results).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~BASIC_POLICY.keeps(col("failed_bits"))).alias("base_failed"),
        "kept",
        "failed_bits",
        "policy_version",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs = tables.read_documents(spark, data_dir)
    model = fit_quality_model(
        docs, tables.read_labels(spark, data_dir).filter(~held_out())
    )
    return score_quality(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with previously seen lines and passages removed, plus the removed spans."""
    return remove_duplicate_spans(
        tables.read_documents(spark, data_dir).select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "size(removed) > 0 AS has_repeats",
        "aggregate(removed, 0L, (chars, cut) -> chars + cut.end - cut.start) AS removed_chars",
        "removed",
        "text",
    )


def packed_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk after packing into 2,048-token sequences."""
    docs = tables.read_documents(spark, data_dir)
    return pack_documents(
        docs, resolve_tokenizer_path(TOKENIZER_FILENAME), keep_ids=False
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the types marked ``certain``."""
    docs = tables.read_documents(spark, data_dir)
    pii_df = detect_pii(docs, fit_pii_model(docs))
    certain_kinds = [pii_type.name for pii_type in PII_TYPES if pii_type.certain]
    return pii_df.select(
        "doc_id", *_span_report_columns(col("personal_data"), certain_kinds)
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest for the generic rules."""
    secrets_df = find_secrets(tables.read_documents(spark, data_dir))
    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return secrets_df.select(
        "doc_id", *_span_report_columns(col("secrets"), generic_kinds)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs = tables.read_documents(spark, data_dir)
    return tag_languages(docs, fit_language_model(docs.filter(~held_out()))).select(
        "doc_id",
        held_out().alias("held_out"),
        "lang_pred",
        "score",
        size("segments").alias("n_segments"),
    )


QUERIES = {
    query.__name__: query
    for query in (
        nearest_embeddings,
        near_copies,
        source_mix,
        rule_verdicts,
        quality_scores,
        texts_without_repeats,
        packed_layout,
        personal_data_spans,
        secret_spans,
        document_languages,
    )
}


def _span_report_columns(spans: Column, base_kinds: list[str]) -> list[Column]:
    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    return [
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
