import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgertide.llm import queries
from ledgertide.llm.decontamination import (
    BenchmarkIndex,
    MatchConfig,
    drop_contaminated,
    find_benchmark_leaks,
)
from ledgertide.llm.edit_distance import find_closest_passage, embed_windows
from tests.builders import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORDS,
    collect_by_id,
    make_documents_from_texts,
    generate_text,
)


def edit_distance(pattern, text, anywhere: bool) -> int:
    row = [0 if anywhere else n for n in range(len(text) + 1)]
    for pattern_word in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, word in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (word != pattern_word),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80), st.lists(st.integers(0, 3))
)
def test_bit_parallel_search_matches_dynamic_programming(pattern, text):
    edits, start, end = find_closest_passage(pattern, text)
    assert edits == edit_distance(pattern, text, anywhere=True)
    assert edits == edit_distance(pattern, text[start:end], anywhere=False)


def test_embedding_emits_words_in_order_then_padding():
    windows = np.random.default_rng(1).integers(1, 2**63, (50, 10), np.uint64)
    for window, embedding in zip(
        windows.tolist(), embed_windows(windows, walk=0).tolist(), strict=True
    ):
        distinct_words = list(dict.fromkeys(embedding))
        assert distinct_words == [*window, 0][: len(distinct_words)]


@pytest.mark.parametrize("lengths", [(5, 15), (15, 60), (150, 200)])
def test_recall_at_max_edit_distance(lengths):
    rng = random.Random(7)
    items = [
        generate_text(rng.randrange(*lengths), seed).split() for seed in range(100)
    ]
    texts = []
    for item_id, item in enumerate(items):
        mutated = list(item)
        for pos in sorted(rng.sample(range(len(item)), len(item) // 5), reverse=True):
            new_word = rng.choice(WORDS)
            mutated[pos : pos + 1] = rng.choice(
                [[], [new_word], [new_word, mutated[pos]]]
            )
        texts.append(
            [
                *generate_text(item_id % 30, 1000 + item_id).split(),
                *mutated,
                *WORDS[: item_id % 7],
            ]
        )
    index = BenchmarkIndex(
        list(range(100)), pa.array(map(" ".join, items)), MatchConfig()
    )
    results = index.search(pa.array(map(" ".join, texts))).to_pylist()
    for item_id, matches in enumerate(results):
        for match in matches:
            assert match["item_id"] == item_id
            assert match["edits"] == edit_distance(
                items[item_id], texts[item_id], anywhere=True
            )
    assert sum(map(len, results)) >= 96


@pytest.mark.parametrize("block_bytes", [400, 2**20])
def test_detects_perturbed_items_and_ignores_near_misses(spark, block_bytes):
    first_words = generate_text(30, 1).split()
    second_text = generate_text(40, 2)
    items = [
        (1, " ".join(first_words)),
        (1, " ".join(first_words)),
        (None, second_text),
        (3, None),
        (4, "one"),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string").coalesce(1)
    texts = [
        f"{generate_text(5, 3)} {' | '.join(first_words).upper()}!!",
        f"{second_text}\n{' '.join(first_words[:12] + first_words[14:])}",
        " ".join(first_words[:20]),
        " ".join(first_words[20:]),
        " ".join(reversed(first_words)),
        *EDGE_CASE_TEXTS,
    ]
    documents = make_documents_from_texts(spark, texts).orderBy("doc_id").coalesce(1)
    results = collect_by_id(
        find_benchmark_leaks(documents, benchmark, block_bytes=block_bytes)
    )
    matches = {
        doc_id: list(map(tuple, row.matches))
        for doc_id, row in results.items()
        if row.matches
    }
    assert matches == {0: [(1, 0, 5, 35)], 1: [(None, 0, 0, 40), (1, 2, 40, 68)]}
    clean_df = drop_contaminated(documents, benchmark, block_bytes=block_bytes)
    assert sorted(values(clean_df, "doc_id")) == list(range(2, len(texts)))
    assert drop_contaminated(documents, benchmark.limit(0)).count() == len(texts)


def test_detects_all_verbatim_leaks_in_sample(spark, sample_dir, sample_texts):
    items = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    verbatim_ids = {
        doc_id
        for doc_id, text in sample_texts.items()
        if any(item in text for item in items)
    }
    flagged_ids = set(
        values(
            queries.benchmark_leaks(spark, sample_dir).filter("contaminated"), "doc_id"
        )
    )
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.1 * len(verbatim_ids)
    )
