"""Tests that every query runs against an empty input directory."""

import re

import pytest

from ledgertide.queries.catalog import discover_queries
from tests.parallel import run_cases_in_parallel

# Queries that still return rows on empty input: zero totals or just the source wallet.
EXPECTED_ROW_COUNTS = {
    "dashboard_refresh": 4,
    "ecosystem_kpis": 1,
    "live_store_monitoring": 3,
    "multi_hop_reach": 1,
    "parameterized_sql": 4,
    "stored_totals": 1,
    "stream_ecosystem_kpis": 1,
    "transaction_count": 1,
    "transfer_size_histogram": 10,
    "transfer_totals": 1,
    "wallet_profile": 1,
    "wallet_summary": 1,
    "whale_count": 1,
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    empty_dir = str(tmp_path_factory.mktemp("empty"))
    yield from run_cases_in_parallel(
        request, lambda name: discover_queries()[name](spark, empty_dir).collect()
    )


@pytest.mark.parametrize("name", sorted(discover_queries()))
def test_query_runs_without_data(results, name):
    rows = results(name=name)
    assert len(rows) == EXPECTED_ROW_COUNTS.get(name, 0)
    cells = [cell for row in rows for cell in row.asDict().items()]
    assert all(
        value == 0
        for column, value in cells
        if re.search("^total_|_count$|figure", column)
    )
