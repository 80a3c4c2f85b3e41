"""Pack documents into training sequences using best-fit decreasing bin packing.

Based on Ding et al., "Fewer Truncations Improve Language Modeling" (2024).
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgertide.llm.columns import sanitize_text
from ledgertide.llm.texts import (
    sizes_to_offsets,
    split_batches,
    expand_group_indices,
    to_struct_array,
)
from ledgertide.llm.tokens import ENCODING_SLICE_BYTES, EncodeFn, broadcast_encoder

MAX_SEQUENCE_LENGTH = 4096
DOCUMENTS_PER_SHARD = 32_768


class BestFitPacker:
    """A packer for fixed-capacity bins that finds the best fit in O(log capacity) time.

    It uses a segment tree with one leaf per amount of free space. Each node holds the largest
    free space of any open bin within its range, or 0 if there is none.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.bin_count = 0
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._bins_by_room = defaultdict(list)

    def place(self, size: int) -> tuple[int, int]:
        """Add an item to the best-fitting bin, or a new one, and return the bin ID and offset."""
        if not 0 < size <= self.capacity:
            raise ValueError(
                f"a piece of {size} tokens does not suit sequences of {self.capacity}"
            )
        if self._most_room[1] >= size:
            free_space = self._least_room_for(size)
            bin_id = self._bins_by_room[free_space].pop()
            self._refresh(free_space)
        else:
            bin_id, free_space = self.bin_count, self.capacity
            self.bin_count += 1
        if free_space > size:
            self._bins_by_room[free_space - size].append(bin_id)
            self._refresh(free_space - size)
        return bin_id, self.capacity - free_space

    def _least_room_for(self, size: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < size)
        return node - self._leaves

    def _refresh(self, free_space: int) -> None:
        tree = self._most_room
        node = self._leaves + free_space
        tree[node] = free_space if self._bins_by_room[free_space] else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])


def _chunk_batches(
    batches: Iterable[pa.RecordBatch], encode: EncodeFn, capacity: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, ENCODING_SLICE_BYTES):
        token_ids, doc_offsets = encode(batch["text"])
        doc_lengths = np.diff(doc_offsets)
        doc_indices, chunk_indices = expand_group_indices(-(-doc_lengths // capacity))
        lengths = np.minimum(
            capacity, doc_lengths[doc_indices] - chunk_indices * capacity
        )
        buffers = sizes_to_offsets(4 * lengths).astype(np.int32), token_ids.astype(
            "<u4", copy=False
        )
        binary_ids = pa.Array.from_buffers(
            pa.binary(), len(chunk_indices), [None, *map(pa.py_buffer, buffers)]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": chunk_indices.astype(np.int32),
                "start": chunk_indices * capacity,
                "length": lengths,
                "ids": binary_ids,
            }
        )


def chunk_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it only if it exceeds `capacity`.

    Returns `doc_id`, the zero-based chunk index `piece`, its `start` and `length` in tokens, and
    its `ids` as little-endian unsigned 32-bit integers. A null or empty text yields one chunk
    containing only `end_id`. Rows with a null or duplicate `doc_id` are chunked like any other,
    and other columns are dropped.
    """
    encode = broadcast_encoder(documents.sparkSession, tokenizer_path, end_id)
    return documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    ).mapInArrow(
        partial(_chunk_batches, encode=encode, capacity=capacity),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def compute_shard_count(
    documents: DataFrame, documents_per_shard: int = DOCUMENTS_PER_SHARD
) -> int:
    """Return the number of shards for packing. Each document has at most one partial chunk."""
    return max(1, math.ceil(documents.count() / documents_per_shard))


def _assign_bins(length_column: str, capacity: int) -> Column:
    """Return each row's `bin` and `offset`, packing the rows of each partition in order."""

    @F.arrow_udf("bin long, offset long")
    def best_fit(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        packer = BestFitPacker(capacity)
        for lengths in batches:
            placements = [packer.place(size) for size in lengths.to_pylist()]
            bin_ids, offsets = np.array(placements, np.int64).reshape(-1, 2).T
            yield to_struct_array(bin=bin_ids, offset=offsets)

    # Each placement depends on earlier rows, so the optimizer must not filter or reorder them.
    return best_fit.asNondeterministic()(length_column)


def pack_chunks(
    chunks: DataFrame, shards: int, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` in that sequence, contiguous from 0.

    Chunks are hash-partitioned into `shards`, so that each shard has the same length distribution.
    Spark sorts each shard by descending `length`, and a single pass assigns each chunk to the
    best-fitting sequence. That pass reads only the lengths and keeps only the IDs of open
    sequences in memory. Ties are broken by row hash, so the layout does not depend on how the
    input is partitioned.

    All columns are preserved, except that an existing `sequence_id` or `offset` is replaced.
    Duplicate chunks are each packed, and empty input yields no rows.
    """
    chunks = chunks.drop("sequence_id", "offset")
    sequence_id = F.shiftleft(F.col("shard").cast("long"), 32) + F.col("place.bin")
    return (
        chunks.select(F.struct("*").alias("row"), F.xxhash64("*").alias("draw"))
        .withColumn("shard", F.pmod("draw", shards).cast("int"))
        .repartitionById(shards, "shard")
        .sortWithinPartitions(F.desc("row.length"), "draw")
        .withColumn("place", _assign_bins("row.length", capacity))
        .select("row.*", sequence_id.alias("sequence_id"), "place.offset")
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence: its `ids`, plus `doc_ids` and `offsets` for attention masks."""
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
