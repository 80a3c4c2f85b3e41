"""Encode text as token IDs using a Hugging Face `tokenizers` file."""

import os
import string
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ledgertide.llm.texts import (
    byte_membership_mask,
    sizes_to_offsets,
    release_unused_memory,
    slice_by_size,
    buffers_to_texts,
    texts_to_buffers,
)

# Larger than the default slice size because each slice's lookup scans the whole cache.
ENCODING_SLICE_BYTES = 4 * 2**20

_CACHE_BYTES = 48 * 2**20
_TOKENIZER_CALL_BYTES = 2**17

_LETTERS = string.ascii_letters.encode()
_PRINTABLE = bytes(range(0x21, 0x7F))
# In UTF-8, non-ASCII whitespace starts with one of the bytes C2, E1, E2 or E3.
_NON_WHITESPACE_BYTES = _PRINTABLE + bytes(range(0xC3, 0xE1)) + bytes(range(0xE4, 0xF5))

_PROBE_TEXT = (
    "It's 12,345.6 km.  Then,\n\n  she'll go...\nÜber  the　 é sea, 你好.\n x.y "
)

EncodeFn = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def _find_fragment_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that no token spans, assuming pre-tokenization on words and punctuation."""
    is_non_whitespace = byte_membership_mask(data, _NON_WHITESPACE_BYTES)
    is_line_end = byte_membership_mask(data[:-1], _PRINTABLE) & (data[1:] == ord("\n"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & is_non_whitespace[1:]
    is_boundary[1:-1] |= is_line_end | (
        byte_membership_mask(data[:-1], _LETTERS)
        & byte_membership_mask(data[1:], b".,;:!?")
    )
    is_boundary[2:-1] |= is_line_end[:-1] & is_non_whitespace[2:]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class CachingEncoder:
    """Tokenizer wrapper that produces the same IDs but caches them for each distinct word.

    A probe text detects tokenizers whose tokens span words. Those bypass the cache and encode
    whole texts.
    """

    def __init__(self, definition: str, cache_bytes: int = _CACHE_BYTES):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache_bytes = cache_bytes
        self._fragments = pa.array([], pa.large_string())
        self._ids = self._ask(self._fragments)
        probe = pa.array([_PROBE_TEXT])
        self._splits = np.array_equal(
            self._by_fragments(probe)[0], self._ask(probe).values
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs, with `end_id` after each text, and the text offsets."""
        if self._splits:
            ids, offsets = self._by_fragments(texts)
        else:
            id_lists = self._ask(texts)
            ids = id_lists.values.to_numpy()
            offsets = id_lists.offsets.to_numpy()
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _ask(self, texts: pa.Array) -> pa.LargeListArray:
        sizes, id_chunks = [], [np.empty(0, np.uint32)]
        for chunk in slice_by_size(
            pc.binary_length(texts).to_numpy(), _TOKENIZER_CALL_BYTES
        ):
            batch = texts[chunk].to_numpy(zero_copy_only=False).tolist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            sizes.extend(map(len, id_lists))
            id_chunks.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
        return pa.LargeListArray.from_arrays(
            sizes_to_offsets(sizes), np.concatenate(id_chunks)
        )

    def _ids_of(self, distinct_fragments: pa.Array) -> pa.LargeListArray:
        input_indices = (
            pc.index_in(self._fragments, value_set=distinct_fragments)
            .fill_null(-1)
            .to_numpy()
        )
        cache_hits = np.flatnonzero(input_indices >= 0)
        take_indices = np.full(len(distinct_fragments), -1)
        take_indices[input_indices[cache_hits]] = np.arange(len(cache_hits))
        cache_misses = distinct_fragments.filter(take_indices < 0)
        take_indices[take_indices < 0] = len(cache_hits) + np.arange(len(cache_misses))
        new_ids = self._ask(cache_misses)
        self._remember(cache_misses, new_ids)
        return pa.concat_arrays([self._ids.take(cache_hits), new_ids]).take(
            take_indices
        )

    def _remember(self, fragments: pa.Array, ids: pa.LargeListArray) -> None:
        """Cache the fragments if they fit. Frequent words appear early, so nothing is evicted."""
        arrays = self._fragments, self._ids, fragments, ids
        if (
            len(fragments)
            and sum(array.nbytes for array in arrays) <= self._cache_bytes
        ):
            self._fragments = pa.concat_arrays([self._fragments, fragments])
            self._ids = pa.concat_arrays([self._ids, ids])
            # The old buffers are too small for the allocator to reuse as the cache grows.
            release_unused_memory()

    def _by_fragments(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = texts_to_buffers(texts)
        fragment_offsets = _find_fragment_offsets(data, offsets)
        fragments = buffers_to_texts(data, fragment_offsets).dictionary_encode()
        id_lists = self._ids_of(fragments.dictionary).take(fragments.indices)
        return (
            id_lists.values.to_numpy(),
            id_lists.offsets.to_numpy()[np.searchsorted(fragment_offsets, offsets)],
        )


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> EncodeFn:
    """Broadcast the tokenizer and return a function that runs `CachingEncoder.encode` in tasks.

    The tokenizer file only needs to exist on the driver.
    """
    tokenizer_broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Workers retain broadcast values, so all tasks on a worker reuse the same encoder cache.
        worker_state = tokenizer_broadcast.value
        if "encoder" not in worker_state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            worker_state["encoder"] = CachingEncoder(worker_state["definition"])
        return worker_state["encoder"].encode(texts, end_id)

    return encode
