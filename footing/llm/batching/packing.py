"""Pack documents into few fixed-capacity sequences without splitting documents that fit.

Uses the best-two-fit algorithm from Friesen and Langston, "Analysis of a compound bin packing
algorithm" (1991). Chunks are distributed evenly across partitions, regardless of source or text,
and packed in pools of bounded size. Each pool is a random sample of the corpus, so per-pool
packing is almost as dense as packing the whole corpus at once.
"""

from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from footing.llm.batches import release_memory
from footing.llm.batching.tokens import tokenize_into_chunks
from footing.session import get_shuffle_partitions


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    keep_ids: bool = True,
    pool_size: int = 16_384,
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each chunk from :func:`tokenize_into_chunks`.

    If ``keep_ids`` is false, only the layout is returned and no token ids are shuffled.

    A null or empty text produces only ``end_id``, and a long text fills whole sequences before its
    final chunk. Every row is packed, so rows duplicated by a data mix stay duplicated, and a null
    id stays null. Chunks of equal length are ordered by hash, so reruns on the same files give the
    same result. Other columns are ignored, and empty input returns no rows.
    """
    chunks = tokenize_into_chunks(docs, tokenizer_path, capacity, end_id)
    chunks = chunks if keep_ids else chunks.drop("ids")
    num_partitions = min(
        max(ceil(docs.count() / pool_size), 1),
        get_shuffle_partitions(docs.sparkSession),
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool in _iter_packing_pools(batches, pool_size):
            lengths = pool["length"].to_pylist()
            first_items, offsets = np.zeros((2, len(lengths)), np.int64)
            for sequence in pack_best_two_fit(lengths, capacity):
                offset = 0
                for item in sequence:
                    first_items[item], offsets[item] = sequence[0], offset
                    offset += lengths[item]
            packed = pool.append_column("sequence_id", pool["serial"].take(first_items))
            yield from packed.append_column("offset", [offsets]).drop(
                "serial"
            ).to_batches()
            release_memory()

    return (
        chunks.repartition(num_partitions)
        .sortWithinPartitions(xxhash64("doc_id", "piece", "length", "ids_crc32"))
        .withColumn("serial", monotonically_increasing_id())
        .mapInArrow(
            pack_partition, f"{chunks.schema.toDDL()}, sequence_id long, offset long"
        )
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Aggregate chunks by ``sequence_id`` into concatenated ``ids``, ``offsets`` and ``doc_ids``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            col("pieces.offset").alias("offsets"),
            col("pieces.doc_id").alias("doc_ids"),
        )
    )


def pack_best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield the items of each bin as indices into ``lengths``.

    Each bin is filled greedily with the longest item that fits. If it then holds multiple items,
    its shortest is swapped for the best-fitting pair of unpacked items when that wastes less space.
    """
    unpacked = _UnpackedItems(lengths)
    while unpacked.lengths:
        items, free_space = [], capacity
        while length := unpacked.longest_within(free_space):
            items.append(unpacked.take(length))
            free_space -= length
        shortest = lengths[items[-1]]
        if (
            free_space
            and len(items) > 1
            and sum(pair := unpacked.best_pair(free_space + shortest)) > shortest
        ):
            unpacked.put(items.pop(), shortest)
            items.extend(map(unpacked.take, pair))
        yield items


class _UnpackedItems:
    """Items not yet assigned to a bin, indexed by length."""

    def __init__(self, lengths: Sequence[int]):
        self.lengths: list[int] = []
        self._items: dict[int, list[int]] = defaultdict(list)
        for item, length in enumerate(lengths):
            self.put(item, length)

    def put(self, item: int, length: int) -> None:
        if not self._items[length]:
            insort(self.lengths, length)
        self._items[length].append(item)

    def take(self, length: int) -> int:
        if len(self._items[length]) == 1:
            del self.lengths[bisect_right(self.lengths, length) - 1]
        return self._items[length].pop()

    def longest_within(self, free_space: int) -> int:
        """Return the largest length that fits in ``free_space``, or 0 if none does."""
        num_fitting = bisect_right(self.lengths, free_space)
        return self.lengths[num_fitting - 1] if num_fitting else 0

    def best_pair(self, free_space: int) -> tuple[int, ...]:
        """Return the two lengths with the largest sum that fits, or an empty tuple if no pair fits.

        Ties go to the most balanced pair, which saves short items for filling later gaps.
        """
        best: tuple[int, ...] = ()
        for shorter in reversed(
            self.lengths[: bisect_right(self.lengths, free_space // 2)]
        ):
            longer = self.longest_within(free_space - shorter)
            if longer + shorter > sum(best) and (
                longer > shorter or len(self._items[shorter]) > 1
            ):
                best = (longer, shorter)
                if sum(best) == free_space:
                    break
        return best


def _iter_packing_pools(
    batches: Iterator[pa.RecordBatch], pool_size: int
) -> Iterator[pa.Table]:
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= pool_size:
            yield pa.Table.from_batches(buffered)
            buffered = []
    if buffered:
        yield pa.Table.from_batches(buffered)
