"""Helpers for building small test corpora. All generated text is synthesized from syllables."""

import random
import re
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from footing.plain_sql import get_plain_sql

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

SYLLABLES = "ba ke di lo mu na pe ri so tu va ze an el in or".split()

# Output and intermediate column names used by the operators, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = """
    row key size count place pile node root group tile digest start end cut cuts rank label ids
    advantage ratio score removed copies kept failed_bits n_words secrets personal_data lang_pred
    segments length offset shard block floor a.b odd`name
""".split()

BLANK_TEXTS = [None, "", " \n\t "]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_text(
    seed: int, num_words: int = 100, syllables: list[str] = SYLLABLES
) -> str:
    """Generate a single line of ``num_words`` random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def make_noisy_text(seed: int, num_words: int = 100) -> str:
    """Generate low-quality text by uppercasing random words and appending symbols."""
    return " ".join(
        f"{word.upper()}!!###" for word in words(make_random_text(seed, num_words))
    )


def make_document_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from ``(doc_id, text[, lang[, source]])`` tuples."""
    records = [dict(zip(DOCUMENT_SCHEMA.names, row, strict=False)) for row in rows]
    return pa.Table.from_pylist(records, DOCUMENT_SCHEMA)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_document_table(rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def run_reference_sql(data_dir: str, table: str, query: Callable) -> pa.Table:
    """Run the reference SQL for ``query`` in DuckDB and return the result."""
    with duckdb.connect() as connection:
        connection.register(table, pq.read_table(Path(data_dir, f"{table}.parquet")))
        return connection.sql(get_plain_sql(query)).to_arrow_table()
