"""Arrow batching helpers that keep Python worker memory from growing with the input size."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size limit unless it has been set explicitly.

    Each batch has several off-heap copies across the executor and its Python worker.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


def iter_text_chunks(
    batches: Iterable[pa.Array], chunk_bytes: int = 1 << 19
) -> Iterator[pa.Array]:
    """Yield the texts in chunks of about ``chunk_bytes``, replacing nulls with empty strings."""
    for batch in batches:
        lengths = pc.binary_length(batch).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            np.diff(np.cumsum(lengths + 256) // chunk_bytes, prepend=-1)
        )
        for start, end in zip(starts, [*starts[1:], len(batch)], strict=False):
            yield batch[start:end].fill_null("")
    release_memory()


def release_memory() -> None:
    """Release unused Arrow memory so that reused workers do not retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
