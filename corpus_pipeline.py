"""Pipeline that turns raw documents into packed training sequences using ``footing.llm``.

Each stage takes a session, the previous stage's output and the data directory. All stages except
the last preserve the input columns, regardless of their names. Every stage processes the full text
without truncation and returns an empty DataFrame for empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from footing.llm import tables
from footing.llm.batching.mixing import apply_mix, plan_mix, assign_weights_round_robin
from footing.llm.batching.packing import assemble_sequences, pack_documents
from footing.llm.batching.tokens import resolve_tokenizer_path
from footing.llm.dedup.near_copies import drop_near_duplicates
from footing.llm.privacy.secrets import mask_secrets
from footing.llm.quality.classifier import drop_low_quality, fit_quality_model
from footing.llm.queries import SOURCE_WEIGHTS, TOKENIZER_FILENAME
from footing.llm.sampling import held_out
from footing.session import build_session
from footing.sources.scratch import materialize_as_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled data in ``sf_dir``.

    Null and empty texts are also dropped. Predictions depend only on the text, so duplicate rows
    get the same result.
    """
    labels = tables.read_labels(spark, sf_dir).filter(~held_out())
    return drop_low_quality(
        docs, fit_quality_model(tables.read_documents(spark, sf_dir), labels)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Texts with no words are all kept. Rows are deduplicated by id, and null ids are dropped.
    """
    return drop_near_duplicates(docs)


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars``. All rows are kept, and null texts remain null."""
    return mask_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share of the word count.

    Upsampled documents keep their id. Texts with no words and rows with a null id are dropped.
    Input rows that share an id count as one document.
    """
    return apply_mix(
        docs, plan_mix(docs, assign_weights_round_robin(docs, SOURCE_WEIGHTS))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of token ids, with its position in a packed sequence.

    All rows are packed, including duplicates. A null or empty text yields a single EOS token.
    """
    return pack_documents(docs, resolve_tokenizer_path(TOKENIZER_FILENAME))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("secret_scan", mask_credentials),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to shared storage."""
    docs = tables.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn a folder's documents into packed training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="the folder that holds the corpus tables"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the sequences"
    )
    options = parser.parse_args()
    pieces = run(build_session("footing corpus pipeline"), options.data)
    assemble_sequences(pieces).write.parquet(options.output)
