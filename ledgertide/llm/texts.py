"""Vectorized text processing within a Spark task, in slices of bounded size."""

import ctypes
import string
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgertide.llm.columns import sanitize_text

# Intermediate arrays use roughly 30 times as much memory as the input text.
SLICE_BYTES = 2 * 2**20

WHITESPACE = string.whitespace.encode()
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Matches a character from a script without spaces (treated as one word) or a non-ASCII separator.
_UNICODE_WORD_BREAK_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\pL\pN\pM\x00-\x7f]"
)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split `sizes` into contiguous slices that each total at most `limit` plus one element."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def release_unused_memory() -> None:
    """Return memory cached by allocators to the OS, so workers do not stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def _slice_texts(texts: pa.Array, limit: int) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy(), limit)


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into non-empty batches with about `limit` bytes of `text` each."""
    for batch in batches:
        yield from (batch[chunk] for chunk in _slice_texts(batch["text"], limit))
        release_unused_memory()


def apply_text_udf(func: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """Apply `func` to the `text` column as an Arrow UDF. It must return one result per text."""

    def apply(texts: pa.Array) -> pa.Array:
        chunks = list(_slice_texts(texts, SLICE_BYTES)) or [slice(0)]
        results = pa.concat_arrays([func(texts[chunk]) for chunk in chunks])
        release_unused_memory()
        return results

    return F.arrow_udf(apply, result_type)(sanitize_text())


def compute_text_features(
    documents: DataFrame,
    func: Callable[[pa.Array], pa.Array],
    schema: str,
    *keep_cols: Column | str,
) -> DataFrame:
    """Select `keep_cols` along with the fields of the struct that `func` returns for each text."""
    # Filters cannot be pushed down past `inline`, so they never cause a second UDF evaluation.
    return documents.select(*keep_cols, F.inline(F.array(apply_text_udf(func, schema))))


def to_struct_array(**fields) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def texts_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets of their boundaries."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. Inverse of `texts_to_buffers`."""
    buffers = pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def byte_membership_mask(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in `data` that are in `byte_set`."""
    lookup = bytes(code in byte_set for code in range(256))
    return np.frombuffer(data.tobytes().translate(lookup), bool)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the prefix sums of `sizes`: each item's start offset, followed by the total."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given group sizes, return each element's group index and its position within the group."""
    group_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        group_indices,
        np.arange(len(group_indices)) - sizes_to_offsets(sizes)[group_indices],
    )


def ranges_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length `size` that is true inside any range [start, end)."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def mark_duplicates(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of duplicated values, and all but one occurrence of each."""
    order = np.argsort(values)
    ties = np.flatnonzero(np.diff(values[order]) == 0)
    is_redundant = np.zeros(len(values), bool)
    is_redundant[order[ties + 1]] = True
    is_duplicate = is_redundant.copy()
    is_duplicate[order[ties]] = True
    return is_duplicate, is_redundant


def generate_hash_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate pseudorandom odd 64-bit multipliers that are deterministic across machines."""
    multipliers = [xxhash.xxh3_64_intdigest(b"%d" % i, seed) | 1 for i in range(count)]
    return np.array(multipliers, np.uint64)


def hash_windows(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Compute a multilinear hash of the `width` word hashes beginning at each start index."""
    window_hashes = np.zeros(len(starts), np.uint64)
    for offset, multiplier in enumerate(generate_hash_multipliers(width, seed=0)):
        window_hashes += hashes[offset:][starts] * multiplier
    return window_hashes


class TokenizedTexts:
    """A batch of texts split into words, indexed consecutively across the batch.

    A word is a run of bytes not in `separators`.

    Per-word arrays: `starts` and `ends` (byte offsets into `data`), `owner` (text index),
    `position` (index within that text) and `codes` (index into `vocabulary`).
    Per-text arrays: `counts` (word count) and `bounds` (index of the first word).
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITESPACE):
        self.data, self.offsets = texts_to_buffers(texts)
        in_word = ~byte_membership_mask(self.data, separators)
        prev_in_word = np.append(False, in_word)
        next_in_word = np.append(in_word, False)
        mid_word = prev_in_word & next_in_word
        mid_word[self.offsets] = False
        self.starts = np.flatnonzero(next_in_word ^ mid_word)
        self.ends = np.flatnonzero(prev_in_word ^ mid_word)
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)
        self.owner, self.position = expand_group_indices(self.counts)
        words = buffers_to_texts(
            self.data[in_word], sizes_to_offsets(self.ends - self.starts)
        )
        encoded = words.dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        distinct_words = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = map(xxhash.xxh3_64_intdigest, distinct_words, repeat(seed))
        return np.fromiter(hashes, np.uint64, len(distinct_words))[self.codes]

    def fits(self, width: int) -> np.ndarray:
        """Return whether a window of `width` words starting at each word fits within its text."""
        return self.position + width <= self.counts[self.owner]

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word integer `values` for each text."""
        return np.diff(sizes_to_offsets(values)[self.bounds])


def tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lowercase alphanumeric words, dropping punctuation."""
    words = TokenizedTexts(
        pc.replace_substring_regex(texts, _UNICODE_WORD_BREAK_PATTERN, r" \1 "),
        ASCII_NON_ALPHANUMERIC,
    )
    casefolded = pc.replace_substring(
        pc.utf8_lower(words.vocabulary), "ß", "ss"
    ).dictionary_encode()
    words.vocabulary, words.codes = (
        casefolded.dictionary,
        casefolded.indices.to_numpy()[words.codes],
    )
    return words
