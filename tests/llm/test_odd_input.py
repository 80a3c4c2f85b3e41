"""Test every query and stage on nulls, duplicates, long text, column conflicts and empty tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgertide.llm import queries
from tests.builders import values
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text, save
from tests.parallel import run_cases_in_parallel

EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, generate_text(300_000, 1), "long"),
    (21, "x" * 20_000, "long"),
    (30, generate_text(50, 2), "twice"),
    (30, generate_text(50, 2), "twice"),
    (30, generate_text(50, 3), "twice"),
    (None, generate_text(50, 4)),
    (None, None),
]

CONFLICTING_COLUMN_NAMES = """
    key row identity rank score label toxic fingerprint matches spans host kept labels notices
    n_words piece start length ids offset place shard words sample
""".split()

QUERIES = [
    queries.secret_scan,
    queries.substring_dedup,
    queries.simhash_groups,
    queries.toxicity_scores,
    queries.best_fit_packing,
    queries.benchmark_leaks,
    queries.license_scan,
    queries.host_quality,
    queries.token_records,
]
STAGES = [stage for _, stage in corpus_pipeline.STAGES]


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    label_rows = [(0, None), (None, 1), (30, 0), (30, 0), (3, 0), (999, 1)]
    benchmark_rows = [
        (None, None),
        (1, ""),
        (2, generate_text(30, 9)),
        (2, generate_text(30, 9)),
    ]
    conflicting_cols = dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("untouched"))
    tables = {
        "documents": make_documents_df(spark, EDGE_CASE_ROWS).withColumns(
            conflicting_cols
        ),
        "labels": spark.createDataFrame(label_rows, "doc_id long, toxic int").coalesce(
            1
        ),
        "benchmark": spark.createDataFrame(
            benchmark_rows, "item_id long, text string"
        ).coalesce(1),
    }
    empty_tables = {name: df.limit(0) for name, df in tables.items()}
    data_dirs = {
        "odd": save(tmp_path_factory.mktemp("odd"), **tables),
        "empty": save(tmp_path_factory.mktemp("empty"), **empty_tables),
    }

    def run_step(step, tables: str):
        docs = queries.read_table(spark, data_dirs[tables])
        result = step(spark, *[docs] * (step in STAGES), data_dirs[tables])
        if step in STAGES[:-1]:
            assert result.dtypes == docs.dtypes
            assert not Counter(values(result)) - Counter(values(docs))
        return result.collect()

    yield from run_cases_in_parallel(request, run_step)


@pytest.mark.parametrize("tables", ["odd", "empty"])
@pytest.mark.parametrize("step", QUERIES + STAGES)
def test_output_contains_expected_doc_ids(results, step, tables):
    rows = results(step=step, tables=tables)
    expected = [row[0] for row in EDGE_CASE_ROWS] if tables == "odd" else []
    if step in (queries.best_fit_packing, corpus_pipeline.pack_sequences):
        rows = [row for row in rows if row.piece == 0]
    if step is corpus_pipeline.drop_near_copies and expected:
        expected = [0, 3, 4, 5, 6, 20, 21, 30, 30, None]
    assert Counter(row.doc_id for row in rows) == Counter(expected)
