"""Detect benchmark contamination in documents by exact and fuzzy matching."""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgertide.llm.columns import sanitize_text
from ledgertide.llm.edit_distance import (
    TABLES_PER_WALK,
    find_closest_passage,
    compute_lsh_signatures,
    estimate_walks_for_recall,
)
from ledgertide.llm.texts import (
    TokenizedTexts,
    tokenize_normalized,
    apply_text_udf,
    slice_by_size,
    expand_group_indices,
    hash_windows,
)
from ledgertide.plans.staging import stage

# Approximate bytes of benchmark text per index block. Each block costs one pass over the corpus.
BLOCK_BYTES = 8 * 2**20

# Items are bucketed by length on a log scale with this base; each bucket shares one window size.
_SIZE_CLASS_RATIO = 1.125
_MAX_WINDOW_WORDS_PER_BATCH = 2**20

_MATCHES_SCHEMA = "array<struct<item_id: long, edits: long, start: long, end: long>>"
_MATCH_ARROW_TYPE = pa.struct(
    dict.fromkeys(("item_id", "edits", "start", "end"), pa.int64())
)


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds and target recall for leak detection.

    A passage matches an item if their word-level edit distance is at most `max_edit_share` of the
    item's length. `recall` applies at that distance; closer passages have higher recall, and exact
    matches are always found. Items shorter than `min_words` are ignored, as they occur by chance.
    """

    max_edit_share: float = 0.2
    recall: float = 0.99
    min_words: int = 5

    def __post_init__(self):
        if not (
            0 <= self.max_edit_share <= 0.3
            and 0 < self.recall < 1
            and self.min_words >= 2
        ):
            raise ValueError(
                "need 0 <= max_edit_share <= 0.3, 0 < recall < 1 and min_words >= 2"
            )

    def max_edits(self, num_words: int) -> int:
        return int(num_words * self.max_edit_share + 1e-9)


DEFAULT_MATCH_CONFIG = MatchConfig()


class _SizeClassIndex:
    """LSH tables for benchmark items of similar length."""

    def __init__(self, items: list[np.ndarray], config: MatchConfig):
        self.items = items
        max_edits_by_size = {len(item): config.max_edits(len(item)) for item in items}
        self.width = min(max_edits_by_size)
        self.reach = max(size + edits for size, edits in max_edits_by_size.items())
        # Each edit changes at most two bigrams.
        self.min_pairs = min(
            size - 1 - 2 * edits for size, edits in max_edits_by_size.items()
        )
        windows = np.array([item[: self.width] for item in items], np.uint64)
        self.tables = []
        for walk in range(
            estimate_walks_for_recall(
                self.width, max(max_edits_by_size.values()), config.recall
            )
        ):
            keys = compute_lsh_signatures(windows, walk).ravel()
            order = np.argsort(keys)
            self.tables.append(
                (keys[order], (order // TABLES_PER_WALK).astype(np.int32))
            )

    def possible_starts(self, bigram_positions: np.ndarray) -> np.ndarray:
        """Return the start offsets of all windows with enough benchmark bigrams to match an item."""
        last_bigrams = bigram_positions[self.min_pairs - 1 :]
        max_starts = bigram_positions[: len(last_bigrams)]
        min_starts = np.maximum(
            last_bigrams + 2 - self.reach,
            np.append(0, max_starts[:-1] + 1)[: len(last_bigrams)],
        )
        range_idx, offsets = expand_group_indices(
            np.maximum(max_starts + 1 - min_starts, 0)
        )
        return min_starts[range_idx] + offsets

    def candidates(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (window, item) pairs that collide in any table, sorted by window."""
        encoded_pairs = []
        for walk, (keys, item_indices) in enumerate(self.tables):
            probes = compute_lsh_signatures(windows, walk).ravel()
            bucket_starts = np.searchsorted(keys, probes)
            probe_idx, offsets = expand_group_indices(
                np.searchsorted(keys, probes, "right") - bucket_starts
            )
            encoded_pairs.append(
                probe_idx // TABLES_PER_WALK * len(self.items)
                + item_indices[bucket_starts[probe_idx] + offsets]
            )
        return np.divmod(np.unique(np.concatenate(encoded_pairs)), len(self.items))


class BenchmarkIndex:
    """Search index over one block of benchmark items."""

    def __init__(
        self, item_ids: list[int | None], texts: pa.Array, config: MatchConfig
    ):
        self._matching = config
        words = tokenize_normalized(texts)
        self._ids = defaultdict(set)
        items_by_class = defaultdict(list)
        item_hashes = np.split(words.hashes(), words.bounds[1:])[:-1]
        for item_id, item in zip(item_ids, item_hashes, strict=True):
            if len(item) >= config.min_words:
                self._ids[item.tobytes()].add(item_id)
        for item in map(lambda data: np.frombuffer(data, np.uint64), self._ids):
            items_by_class[int(math.log(len(item), _SIZE_CLASS_RATIO))].append(item)
        self._classes = {
            size_class: _SizeClassIndex(items, config)
            for size_class, items in items_by_class.items()
        }

        # For each hashed bigram, a bitmask of the size classes whose items contain it.
        self._slot_bits = len(words).bit_length() + 2
        self._pair_marks = np.zeros(1 << self._slot_bits, np.uint16)
        for size_class, items in items_by_class.items():
            self._pair_marks[self._pair_slots(np.concatenate(items))] |= (
                1 << size_class % 16
            )

    def _pair_slots(self, hashes: np.ndarray) -> np.ndarray:
        return hash_windows(hashes, np.arange(len(hashes) - 1), 2) >> (
            64 - self._slot_bits
        )

    def _collisions(
        self, words: TokenizedTexts, hashes: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield candidate (start word offset, item) pairs, in ascending offset order per item."""
        class_masks = self._pair_marks[self._pair_slots(hashes)]
        bigram_positions = np.flatnonzero(class_masks)
        class_masks = class_masks[bigram_positions]
        for size_class, class_index in self._classes.items():
            starts = class_index.possible_starts(
                bigram_positions[class_masks & 1 << size_class % 16 > 0]
            )
            for batch in slice_by_size(
                np.full(len(starts), class_index.width), _MAX_WINDOW_WORDS_PER_BATCH
            ):
                positions = starts[batch, None] + np.arange(class_index.width)
                in_bounds = (
                    positions < words.bounds[words.owner[starts[batch]] + 1, None]
                )
                window_indices, item_indices = class_index.candidates(
                    hashes.take(positions, mode="clip") * in_bounds
                )
                for start, item_idx in zip(
                    starts[batch][window_indices].tolist(),
                    item_indices.tolist(),
                    strict=True,
                ):
                    yield start, class_index.items[item_idx]

    def search(self, texts: pa.Array) -> pa.Array:
        """Return, for each text, the closest passage to every item that it matches."""
        words = tokenize_normalized(texts)
        hashes = words.hashes()
        best_matches, verified_until = {}, {}
        for start, item in self._collisions(words, hashes):
            text_idx = int(words.owner[start])
            max_edits = self._matching.max_edits(len(item))
            match_key = text_idx, item.tobytes()
            # One verification covers all collisions within the item's length.
            if start < verified_until.get(match_key, 0):
                continue
            verified_until[match_key] = start + len(item)
            text_start, text_end = words.bounds[text_idx : text_idx + 2].tolist()
            context_start, context_end = (
                max(text_start, start - len(item)),
                start + 3 * len(item) + max_edits,
            )
            context = hashes[context_start : min(text_end, context_end)]
            edits, *span = find_closest_passage(item.tolist(), context.tolist())
            if edits <= max_edits:
                match = edits, *(context_start - text_start + offset for offset in span)
                best_matches[match_key] = min(match, best_matches.get(match_key, match))

        matches = [[] for _ in range(len(texts))]
        for (text_idx, item), match in best_matches.items():
            matches[text_idx].extend((item_id, *match) for item_id in self._ids[item])
        return pa.array(matches, pa.list_(_MATCH_ARROW_TYPE))


def _build_match_columns(
    benchmark: DataFrame, config: MatchConfig, block_bytes: int
) -> Iterator[Column]:
    """Measure the benchmark, split it into blocks, and yield a column of `text` matches per block."""
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    num_blocks = math.ceil(total_bytes / block_bytes)
    for block_idx in range(num_blocks):
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block_idx
        ).toArrow()
        index = BenchmarkIndex(
            block_items["item_id"].to_pylist(),
            block_items["text"].combine_chunks(),
            config,
        )
        yield apply_text_udf(index.search, _MATCHES_SCHEMA)


def find_benchmark_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = DEFAULT_MATCH_CONFIG,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each document's `doc_id` and its `matches` against the benchmark (`item_id`, `text`).

    A match holds the `item_id`, the exact number of word `edits` to the closest passage found, and
    that passage's `start` and exclusive `end` as word offsets. Ties go to the earliest passage.
    Case, punctuation and layout are ignored.

    Item-sized windows are embedded by random walks and looked up in LSH tables of the item
    embeddings, using enough walks to reach the target recall. Candidates are then verified by
    exact edit distance. A bigram prefilter skips windows that cannot match. The corpus is never
    shuffled: the index is sent to the executors in blocks of about `block_bytes` of benchmark text.

    Null and empty texts never match, on either side. Items are deduplicated, and a null `item_id`
    is reported as null. Each document row produces one output row; other columns are dropped.
    """
    df = documents.select(
        "doc_id", "text", F.array().cast(_MATCHES_SCHEMA).alias("matches")
    )
    for block_idx, block_matches in enumerate(
        _build_match_columns(benchmark, config, block_bytes)
    ):
        df = (stage(df) if block_idx else df).withColumn(
            "matches", F.concat("matches", block_matches)
        )
    return df.select(
        "doc_id", F.explode(F.array(F.sort_array("matches"))).alias("matches")
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = DEFAULT_MATCH_CONFIG,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the documents with no `find_benchmark_leaks` matches, preserving all columns."""
    for block_idx, block_matches in enumerate(
        _build_match_columns(benchmark, config, block_bytes)
    ):
        documents = (stage(documents) if block_idx else documents).filter(
            F.size(block_matches) == 0
        )
    return documents
