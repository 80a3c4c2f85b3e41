"""Word-level edit distance: a randomized embedding for candidate search, and exact computation.

Uses the CGK embedding (Chakraborty, Goldenberg and Koucky, 2016). A random walk emits the current
word, then advances or stays according to a random bit derived from the step and that word. Walks
over similar sequences diverge at an edit and soon realign, so a small edit distance gives a small
Hamming distance. Sampling positions of the output is then a locality-sensitive hash (LSH).
"""

from collections.abc import Sequence
from itertools import count

import numpy as np

from ledgertide.llm.texts import generate_hash_multipliers

TABLES_PER_WALK = 8
POSITIONS_PER_TABLE = 4

_RECALL_TRIALS = 400


def embed_windows(windows: np.ndarray, walk: int) -> np.ndarray:
    """Map each row of n word hashes to its zero-padded CGK embedding of length 2n, seeded by `walk`."""
    num_rows, width = windows.shape
    padded = np.pad(windows, ((0, 0), (0, 1))).ravel()
    positions = np.arange(num_rows, dtype=np.uint64) * np.uint64(width + 1)
    embeddings = np.empty((2 * width, num_rows), np.uint64)
    for step, multiplier in enumerate(
        generate_hash_multipliers(2 * width, seed=2 * walk + 1)
    ):
        embeddings[step] = padded[positions]
        # The product's top bit decides whether to advance. It is 0 for padding, so the walk stops there.
        positions += embeddings[step] * multiplier >> 63
    return embeddings.T


def compute_lsh_signatures(windows: np.ndarray, walk: int) -> np.ndarray:
    """Return one key per row and LSH table by hashing sampled positions of the row's embedding."""
    multipliers = generate_hash_multipliers(
        TABLES_PER_WALK * POSITIONS_PER_TABLE, seed=2 * walk + 2
    )
    multipliers = multipliers.reshape(TABLES_PER_WALK, POSITIONS_PER_TABLE)
    embeddings = embed_windows(windows, walk)
    return (embeddings[:, (multipliers >> 32) % embeddings.shape[1]] * multipliers).sum(
        axis=2
    )


def _apply_random_edits(
    words: list[int], width: int, num_edits: int, rng: np.random.Generator
) -> list[int]:
    """Return the first `width` words after `num_edits` random substitutions, insertions or deletions."""
    for position in np.sort(rng.choice(width, num_edits, replace=False))[::-1]:
        new_word = int(rng.integers(1, 2**63))
        words[position : position + 1] = ([new_word], [new_word, words[position]], [])[
            rng.integers(3)
        ]
    return words[:width]


def estimate_walks_for_recall(width: int, num_edits: int, recall: float) -> int:
    """Estimate by simulation how many walks achieve `recall` on copies with `num_edits` random edits."""
    rng = np.random.default_rng(width)
    texts = rng.integers(1, 2**63, (_RECALL_TRIALS, width + num_edits), np.uint64)
    edited_texts = np.array(
        [_apply_random_edits(text.tolist(), width, num_edits, rng) for text in texts],
        np.uint64,
    )
    missed = np.arange(_RECALL_TRIALS)
    for walk in count():
        signatures = compute_lsh_signatures(
            np.vstack([texts[missed, :width], edited_texts[missed]]), walk
        )
        missed = missed[np.not_equal(*np.split(signatures, 2)).all(axis=1)]
        if len(missed) <= (1 - recall) * _RECALL_TRIALS:
            return walk + 1


def _myers_search(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance to a passage of `text` and its earliest end (bit-parallel Myers)."""
    pattern_masks = {}
    for position, word in enumerate(pattern):
        pattern_masks[word] = pattern_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vertical_pos = full_mask
    vertical_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, word in enumerate(text, 1):
        match_mask = pattern_masks.get(word, 0)
        diagonal_zero = (
            (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distance += (horizontal_pos >> last_bit & 1) - (horizontal_neg >> last_bit & 1)
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos << 1)
        ) & full_mask
        vertical_neg = horizontal_pos << 1 & diagonal_zero & full_mask
        if distance < best[0]:
            best = distance, end
    return best


def find_closest_passage(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int, int]:
    """Return the edit distance, start and end of the passage of `text` closest to `pattern`."""
    distance, end = _myers_search(pattern, text)
    _, length = _myers_search(pattern[::-1], text[:end][::-1])
    return distance, end - length, end
