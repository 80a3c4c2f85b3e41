import random

import duckdb
import pytest

from ledgertide.llm import queries
from ledgertide.llm.substrings import DIFFERENCE_COVERS, remove_repeated_passages
from tests.builders import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_documents_from_texts,
    generate_text,
)


def reference_substring_dedup(
    texts: list[str | None], window: int
) -> list[list[bytes]]:
    seen_ngrams, deduplicated = set(), []
    for text in texts:
        words, removed_positions = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen_ngrams:
                removed_positions.update(range(start, start + window))
            seen_ngrams.add(ngram)
        deduplicated.append(
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ]
        )
    return deduplicated


def test_difference_covers_generate_every_residue():
    for period, cover in DIFFERENCE_COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window", [3, 20, 50])
def test_removes_window_length_duplicates_at_every_alignment(spark, configure, window):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(window)
    texts = [*EDGE_CASE_TEXTS, "la " * 200, "a b c " * 60]
    for case in range(200):
        passage = generate_text(window - (case % 5 == 0), case)
        for copy_index in range(2):
            prefix, suffix = (
                generate_text(rng.randrange(32), rng.getrandbits(32)) for _ in range(2)
            )
            texts.append(
                f"{prefix}\n{passage.replace(' ', '  ' if copy_index else ' ')} {suffix}"
            )
    rng.shuffle(texts)
    actual = collect_by_id(
        remove_repeated_passages(make_documents_from_texts(spark, texts), window)
    )
    for doc_id, expected in enumerate(reference_substring_dedup(texts, window)):
        row = actual[doc_id]
        assert row.text.encode().split() == expected
        assert row.n_words - row.n_removed == len(expected)


def test_preserves_whitespace_ranks_null_ids_last_and_treats_identical_rows_alike(
    spark,
):
    passage = generate_text(20, 1)
    rows = [
        (None, passage),
        (9, f"Head\n\n{passage}\nTail\tend"),
        (-4, passage),
        (-4, passage),
    ]
    deduplicated_df = remove_repeated_passages(make_documents_df(spark, rows)).orderBy(
        "doc_id"
    )
    expected = [(None, ""), (-4, passage), (-4, passage), (9, "Head\n\nTail\tend")]
    assert values(deduplicated_df, "doc_id", "text") == expected


def test_substring_dedup_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = sorted(connection.sql(queries.SUBSTRING_DEDUP_SQL).fetchall())
    assert sorted(values(queries.substring_dedup(spark, sample_dir))) == expected
    assert any(n_removed for _, _, n_removed, _ in expected)
