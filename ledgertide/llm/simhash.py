"""Near-duplicate detection with SimHash, using deletion-variant signatures to find candidates.

If two fingerprints within Hamming distance k are split into `k // 2 + 1` segments, at least one
segment differs in at most one bit. Those segments are either equal or share a variant with one bit
masked out. For k = 3 this gives 31-bit join keys, versus only 16 bits for exact segment matching.

Every table here grows with the corpus, so every join has a sort-merge hint. Otherwise Spark would
estimate a staged table's size from its compressed files, miss that each value explodes into 32
variants, and broadcast many millions of rows.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgertide.llm.columns import row_key
from ledgertide.llm.texts import (
    sizes_to_offsets,
    apply_text_udf,
    slice_by_size,
    expand_group_indices,
)
from ledgertide.plans.components import connected_components
from ledgertide.plans.joins import skewed_join
from ledgertide.plans.kernels import find_component_roots
from ledgertide.plans.staging import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

# Fingerprints that share a segment value are verified in blocks of about this size.
FINGERPRINTS_PER_BLOCK = 1024

_HASH_SEED = 42
_MAX_PAIRS_PER_BATCH = 2**20


def _hash_shingles(text: bytes, width: int) -> np.ndarray:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(width, len(words)))), strict=False
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED))
    return np.fromiter(hashes, np.uint64)


def _compute_fingerprints(texts: pa.Array, width: int) -> pa.Array:
    hashes_per_text = [
        _hash_shingles(text, width)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    counts = np.array([len(hashes) for hashes in hashes_per_text], np.int64)
    hashes = np.concatenate([np.empty(0, np.uint64), *hashes_per_text])
    non_empty = np.flatnonzero(counts)
    offsets = sizes_to_offsets(counts)[non_empty]
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(64):
        votes = np.add.reduceat(hashes >> bit & 1, offsets)
        fingerprints[non_empty] |= (2 * votes > counts[non_empty]).astype(
            np.uint64
        ) << bit
    return pa.array(fingerprints.view(np.int64))


def simhash_fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of `text` as a long: the bitwise majority of its shingles' XXH64 hashes.

    Only A-Z are lowercased. Text with fewer than `shingle_words` words is treated as a single
    shingle, and text with no words has fingerprint 0.
    """
    return apply_text_udf(partial(_compute_fingerprints, width=shingle_words), "long")


def _find_spanning_edges(
    tiles: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Verify the candidates in each pair of blocks and yield a spanning forest of the matches."""
    for batch in tiles:
        sides = batch["members"], batch["other_members"]
        sizes = [side.value_lengths().to_numpy().astype(np.int64) for side in sides]
        for chunk in slice_by_size(sizes[0] * sizes[1], _MAX_PAIRS_PER_BATCH):
            tile_idx, pair_idx = expand_group_indices(sizes[0][chunk] * sizes[1][chunk])
            left, right = (
                side[chunk]
                .flatten()
                .to_numpy()[sizes_to_offsets(size[chunk])[tile_idx] + member_idx]
                for side, size, member_idx in zip(
                    sides,
                    sizes,
                    np.divmod(pair_idx, sizes[1][chunk][tile_idx]),
                    strict=True,
                )
            )
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            nodes, endpoints = np.unique(
                np.append(left[is_match], right[is_match]), return_inverse=True
            )
            roots = nodes[find_component_roots(len(nodes), *np.split(endpoints, 2))]
            yield pa.record_batch(
                {"src": nodes[nodes != roots], "dst": roots[nodes != roots]}
            )


def _explode_segments(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    num_segments = max_distance // 2 + 1
    segments = []
    for start, end in pairwise(64 * i // num_segments for i in range(num_segments + 1)):
        value = F.shiftrightunsigned(
            F.shiftleft("fingerprint", 64 - end), 64 - end + start
        )
        bit_range = F.lit(start).alias("first_bit"), F.lit(end - start).alias("bits")
        segments.append(F.struct(*bit_range, value.alias("value")))
    return fingerprints.select("fingerprint", F.inline(F.array(*segments)))


def _find_one_bit_neighbors(segment_values: DataFrame) -> DataFrame:
    """Return pairs of segment values that differ in one bit. At most two values share a variant."""
    wildcard_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.col("wildcard")
    )
    variants = segment_values.withColumn(
        "wildcard", F.explode(F.sequence(F.lit(0), F.col("bits") - 1))
    ).select(
        "first_bit",
        "wildcard",
        F.col("value").bitwiseAND(F.bitwise_not(wildcard_mask)).alias("variant"),
        "blocks",
        F.bit_get("value", "wildcard").alias("bit"),
    )
    bit_unset = variants.filter("bit = 0").drop("bit")
    bit_set = (
        variants.filter("bit = 1")
        .drop("bit")
        .withColumnRenamed("blocks", "other_blocks")
    )
    return bit_unset.join(
        bit_set.hint("merge"), ["variant", "first_bit", "wildcard"]
    ).select(
        "first_bit",
        F.col("variant").alias("value"),
        "blocks",
        F.col("variant").bitwiseOR(wildcard_mask).alias("other_value"),
        "other_blocks",
    )


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = FINGERPRINTS_PER_BLOCK,
) -> DataFrame:
    """Build edges (`src`, `dst`) between distinct fingerprints.

    The edges form the same connected components as all pairs within `max_distance` would.

    Variants are indexed once per distinct segment value, so their join has no hot keys.
    Fingerprints that share a frequent value are split into blocks, and each pair of blocks is
    verified independently on any executor. The number of candidates is never capped.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    segments = _explode_segments(fingerprints, max_distance)
    segment_values = stage(
        segments.groupBy("value", "first_bit", "bits")
        .count()
        .withColumn("blocks", F.ceil(F.col("count") / block_size))
    )
    block_id = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).alias("block")
    blocks = stage(
        skewed_join(segments, segment_values.hint("merge"), ["value", "first_bit"])
        .groupBy("value", "first_bit", block_id)
        .agg(F.collect_list("fingerprint").alias("members"))
    )

    exact_matches = segment_values.filter("count > 1").select(
        "first_bit", "value", "blocks", "value", "blocks"
    )
    min_other_block = F.when(
        F.col("value") == F.col("other_value"), F.col("block")
    ).otherwise(0)
    other_blocks = blocks.toDF(
        "other_value", "first_bit", "other_block", "other_members"
    )
    tiles = (
        _find_one_bit_neighbors(segment_values)
        .union(exact_matches)
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .join(blocks.hint("merge"), ["value", "first_bit", "block"])
        .withColumn(
            "other_block",
            F.explode(F.sequence(min_other_block, F.col("other_blocks") - 1)),
        )
        .join(other_blocks.hint("merge"), ["other_value", "first_bit", "other_block"])
        .select("members", "other_members")
    )
    verify_candidates = partial(_find_spanning_edges, max_distance=max_distance)
    return tiles.mapInArrow(verify_candidates, "src long, dst long")


def _document_key() -> Column:
    """Return a struct that identifies a document and sorts by `doc_id`, nulls last."""
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        doc_id.isNull().alias("no_id"), doc_id.alias("doc_id"), row_key().alias("key")
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's `identity`, `fingerprint` and `group` (its component's root fingerprint)."""
    fingerprints = stage(
        documents.select(_document_key(), simhash_fingerprint(shingle_words)).toDF(
            "identity", "fingerprint"
        )
    )
    edges = build_fingerprint_edges(
        stage(fingerprints.select("fingerprint").distinct()), max_distance
    )
    roots = connected_components(edges.selectExpr("string(src)", "string(dst)"))
    roots = roots.selectExpr("bigint(node) AS fingerprint", "bigint(root)")
    return fingerprints.join(roots.hint("merge"), "fingerprint", "left").select(
        "identity", "fingerprint", F.coalesce("root", "fingerprint").alias("group")
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint` and `component_id` (its group's smallest ID).

    Documents are connected if their fingerprints differ in at most `max_distance` bits.
    Fingerprints are deduplicated first, so exact duplicates add no cost to the search.

    Null and empty texts have fingerprint 0 and therefore form one group. Every input row produces
    one output row. `component_id` is null only if every ID in the group is null. Other columns
    are dropped.
    """
    components = stage(_assign_components(documents, shingle_words, max_distance))
    component_ids = components.groupBy("group").agg(
        F.min("identity.doc_id").alias("component_id")
    )
    return skewed_join(components, component_ids.hint("merge"), "group").select(
        "identity.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`, preserving all columns.

    The row with the smallest `doc_id` is kept, nulls last. Ties are broken by text hash, and any
    remaining ties arbitrarily.
    """
    components = _assign_components(documents, shingle_words, max_distance)
    representatives = components.groupBy("group").agg(
        F.min("identity").alias("identity")
    )
    keyed_rows = documents.select(
        _document_key().alias("identity"), F.struct("*").alias("row")
    )
    # Plain numeric join keys let the join reuse the shuffle from dropDuplicates.
    join_keys = {"id": F.zeroifnull("identity.doc_id"), "key": F.col("identity.key")}
    return (
        keyed_rows.withColumns(join_keys)
        .dropDuplicates(list(join_keys))
        .join(
            representatives.withColumns(join_keys).hint("merge"),
            list(join_keys),
            "left_semi",
        )
        .select("row.*")
    )
