"""Exact substring deduplication using difference-cover anchors.

A difference cover is a set of residues modulo a period whose pairwise differences include every
residue. For any two start positions, some shift smaller than the period puts both on the cover
(Burkhardt and Kärkkäinen, 2003). It is therefore enough to hash the anchors of
`window - period + 1` words that start on the cover: any two identical windows share an anchor at
the same offset.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgertide.llm.columns import sanitize_text
from ledgertide.llm.texts import (
    TokenizedTexts,
    ranges_to_mask,
    mark_duplicates,
    sizes_to_offsets,
    split_batches,
    buffers_to_texts,
    hash_windows,
)
from ledgertide.plans.joins import skewed_join
from ledgertide.plans.staging import freeing_shuffles, stage

WINDOW_WORDS = 20

# Perfect difference sets, keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

# Shorter anchors produce too many chance matches.
_MIN_ANCHOR_WORDS = 8


def _get_word_indices(words: TokenizedTexts, positions: pa.ListArray) -> np.ndarray:
    text_indices = pc.list_parent_indices(positions).to_numpy()
    flat_positions = pc.list_flatten(positions).to_numpy()
    return (words.bounds[text_indices] + flat_positions)[
        flat_positions < words.counts[text_indices]
    ]


@dataclass(frozen=True)
class _AnchorMatcher:
    """The three `mapInArrow` passes over the text, for a given window size."""

    window: int
    period: int

    @property
    def anchor_words(self) -> int:
        return self.window - self.period + 1

    def anchors(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hash the anchors, flagging those duplicated within a batch as `known` to be shared."""
        on_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        for batch in split_batches(batches):
            words = TokenizedTexts(batch["text"])
            is_valid_start = (
                words.fits(self.anchor_words)
                & (words.counts >= self.window)[words.owner]
            )
            starts = np.flatnonzero(
                is_valid_start & on_cover[words.position % self.period]
            )
            anchors = hash_windows(words.hashes(), starts, self.anchor_words).view(
                np.int64
            )
            is_duplicate, is_redundant = mark_duplicates(anchors)
            # One occurrence is enough to match other batches. Salt the rest to avoid skew on hot keys.
            anchors[is_redundant] += starts[is_redundant] + 1
            yield pa.record_batch(
                {
                    "anchor": anchors,
                    "position": words.position[starts].astype(np.int32),
                    "known": is_duplicate,
                    "key": batch["key"].take(words.owner[starts]),
                }
            )

    def _extended(
        self, words: TokenizedTexts, shared_positions: pa.ListArray
    ) -> np.ndarray:
        """Return a mask of the start positions of all windows that contain a shared anchor."""
        anchors = _get_word_indices(words, shared_positions)
        earliest_starts = anchors - np.minimum(words.position[anchors], self.period - 1)
        return ranges_to_mask(len(words), earliest_starts, anchors + 1) & words.fits(
            self.window
        )

    def windows(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a 96-bit digest for each candidate window, i.e. one containing a shared anchor."""
        for batch in split_batches(batches):
            words = TokenizedTexts(batch["text"])
            starts = np.flatnonzero(self._extended(words, batch["shared"]))
            digest, extra_digest = (
                hash_windows(words.hashes(seed), starts, self.window) for seed in (1, 2)
            )
            yield pa.record_batch(
                {
                    "digest": digest.view(np.int64),
                    "more_digest": (extra_digest >> 32).astype(np.int32),
                    "rank": batch["rank"].take(words.owner[starts]),
                    "key": batch["key"].take(words.owner[starts]),
                    "position": words.position[starts].astype(np.int32),
                }
            )

    def cut(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Remove every candidate window that is not a first occurrence."""
        for batch in split_batches(batches):
            words = TokenizedTexts(batch["text"])
            is_duplicate = self._extended(words, batch["shared"])
            is_duplicate[_get_word_indices(words, batch["firsts"])] = False
            duplicate_starts = np.flatnonzero(is_duplicate)
            removed_words = ranges_to_mask(
                len(words), duplicate_starts, duplicate_starts + self.window
            )

            next_starts = np.append(words.starts, len(words.data))[1:]
            ends = np.minimum(next_starts, words.offsets[words.owner + 1])
            removed_bytes = ranges_to_mask(
                len(words.data), words.starts[removed_words], ends[removed_words]
            )
            sizes = np.diff(words.offsets) - words.total(
                (ends - words.starts) * removed_words
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": buffers_to_texts(
                        words.data[~removed_bytes], sizes_to_offsets(sizes)
                    ).cast(pa.string()),
                    "n_words": words.counts,
                    "n_removed": words.total(removed_words),
                }
            )


def _find_shared_anchors(texts: DataFrame, matcher: _AnchorMatcher) -> DataFrame:
    """For each distinct text, return the positions of its anchors that also occur elsewhere."""
    # Each anchor has at most one unsalted row per batch.
    is_shared = F.col("known") | (F.count("*").over(Window.partitionBy("anchor")) > 1)
    return (
        texts.mapInArrow(
            matcher.anchors, "anchor long, position int, known boolean, key long"
        )
        .select("key", "position", is_shared.alias("is_shared"))
        .filter("is_shared")
        .groupBy("key")
        .agg(F.collect_set("position").alias("shared"))
    )


def _find_first_occurrences(
    anchored_texts: DataFrame, matcher: _AnchorMatcher
) -> DataFrame:
    """For each distinct text, return the positions of candidate windows that first occur in it."""
    window_schema = "digest long, more_digest int, rank long, key long, position int"
    return (
        anchored_texts.mapInArrow(matcher.windows, window_schema)
        .groupBy("digest", "more_digest")
        .agg(F.min(F.struct("rank", "key", "position")).alias("first"))
        .groupBy("first.key")
        .agg(F.collect_list(F.struct("first.rank", "first.position")).alias("firsts"))
    )


def remove_repeated_passages(
    documents: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs earlier in the corpus.

    Earlier means in a document with a smaller `doc_id`, or at an earlier position in the same
    document. Words are split on ASCII whitespace and compared without normalization. Returns
    `doc_id`, the remaining `text` with its whitespace preserved, `n_words` and `n_removed`.

    Duplicated anchors are expanded to the windows that contain them, and an aggregation finds the
    first occurrence of each window. All other occurrences are duplicates, so they are never
    joined pairwise or collected into a list, however frequent a passage is.

    Null text becomes empty, and text shorter than `window` words is unchanged. Null IDs rank last.
    Different texts with the same ID are ranked by hash; identical rows count as one and get the
    same result. Other columns are dropped.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    max_period = max(1, window - _MIN_ANCHOR_WORDS + 1)
    matcher = _AnchorMatcher(
        window, max(p for p in DIFFERENCE_COVERS if p <= max_period)
    )
    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    # Identical texts share a join key, so the join co-locates them and their windows are
    # partially aggregated before the shuffle.
    texts = texts.withColumns(
        {"key": F.xxhash64("text"), "rank": F.coalesce("doc_id", F.lit(2**63 - 1))}
    )
    with freeing_shuffles(documents.sparkSession):
        shared_anchors = stage(_find_shared_anchors(texts, matcher))
        first_occurrences = stage(
            _find_first_occurrences(texts.join(shared_anchors, "key"), matcher)
        )
    annotated_texts = skewed_join(
        texts, shared_anchors.join(first_occurrences, "key", "left"), "key", "left"
    )
    first_positions = F.filter(
        "firsts", lambda occurrence: occurrence["rank"] == F.col("rank")
    )["position"]
    return annotated_texts.withColumn("firsts", first_positions).mapInArrow(
        matcher.cut, "doc_id long, text string, n_words long, n_removed long"
    )
