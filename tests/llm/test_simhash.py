import random

import pyarrow as pa
import pytest
import xxhash

from ledgertide.llm import queries, simhash
from ledgertide.plans.staging import stage
from tests.builders import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_documents_from_texts,
    generate_text,
    save,
)


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[start : start + 3] for start in range(max(1, len(words) - 2))]
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(shingle), 42)
        for shingle in shingles
        if shingle
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_connected_components(nodes, edges) -> dict:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component_by_node.items()}


def test_simhash_groups_match_all_pairs_comparison(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "ONE", "a b c a b c a b"]
    for seed in range(15):
        texts += [
            f"{generate_text(200, seed)} {generate_text(extra, extra)}"
            for extra in range(0, 12, 2)
        ]
    fingerprints = list(map(plain_fingerprint, texts))
    ids = range(len(texts))
    edges = [
        (a, b)
        for a in ids
        for b in range(a)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    component_ids = reference_connected_components(ids, edges)
    groups_df = queries.simhash_groups(
        spark, save(tmp_path, documents=make_documents_from_texts(spark, texts))
    )
    assert sorted(values(groups_df)) == [
        (n, f"{fingerprints[n]:016x}", component_ids[n]) for n in ids
    ]
    assert any(
        hamming_distance(fingerprints[n], fingerprints[component_ids[n]]) > 3
        for n in ids
    )


@pytest.mark.parametrize("max_distance", [1, 3, 4])
def test_edges_preserve_connectivity_with_random_bit_flips_and_skewed_buckets(
    spark, max_distance
):
    rng, unsigned_fingerprints = random.Random(max_distance), set()
    for _ in range(300):
        base = rng.getrandbits(64)
        flipped_bits = rng.sample(range(64), max_distance + rng.randrange(2))
        unsigned_fingerprints |= {base, base ^ sum(1 << bit for bit in flipped_bits)}
    for _ in range(200):
        unsigned_fingerprints.add(
            rng.getrandbits(14 + 2 * max_distance) << 32 | rng.randrange(4)
        )
    fingerprints = sorted(value - 2**63 for value in unsigned_fingerprints)
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    edges = values(
        simhash.build_fingerprint_edges(fingerprints_df, max_distance, block_size=8)
    )
    expected_edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and hamming_distance(a, b) <= max_distance
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, expected_edges)


def test_drop_near_duplicates_shuffles_texts_once(spark, sample_dir, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    simhash.drop_near_duplicates(queries.read_table(spark, sample_dir)).explain()
    assert capsys.readouterr().out.partition("FileScan")[0].count("Exchange") == 1


def test_simhash_groups_avoid_broadcast_joins(
    spark, tmp_path, configure, written_plans
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    texts = [
        generate_text(2000, 1),
        f"{generate_text(2000, 1)} more",
        generate_text(50, 2),
        generate_text(50, 2),
    ]
    groups_df = queries.simhash_groups(
        spark, save(tmp_path, documents=make_documents_from_texts(spark, texts))
    )
    assert dict(values(stage(groups_df), "doc_id", "component_id")) == {
        0: 0,
        1: 0,
        2: 2,
        3: 2,
    }
    assert any("Join" in plan for plan in written_plans)
    assert not any("BroadcastExchange" in plan for plan in written_plans)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text(2000, 1)
    other_text = generate_text(50, 2)
    rows = [
        (None, text),
        (7, text),
        (5, f"{text} more"),
        (5, f"{text} more"),
        (5, other_text),
    ]
    rows += [
        (None, generate_text(50, 3)),
        (20, None),
        (21, ""),
        *((n, other_text) for n in range(100, 3000)),
    ]
    deduplicated_df = simhash.drop_near_duplicates(make_documents_df(spark, rows))
    expected = [
        (5, f"{text} more"),
        (5, other_text),
        (None, generate_text(50, 3)),
        (20, None),
    ]
    assert sorted(values(deduplicated_df, "doc_id", "text"), key=repr) == sorted(
        expected, key=repr
    )
