"""Tests that each query with a SQL definition returns the same rows as that SQL."""

import pytest

from ledgertide.queries.catalog import discover_queries
from ledgertide.queries.definitions import list_sql_queries, load_sql_definition
from tests.comparing import assert_matches_sql
from tests.parallel import run_cases_in_parallel

ORDERED_QUERIES = {
    "largest_transfers",
    "recent_block_stats",
    "stream_top_senders",
    "top_gas_consumers",
    "top_senders",
    "trace_two_hop",
    "trail_report",
    "wallet_eth_history",
    "wallet_token_history",
    "whale_feed",
}


@pytest.fixture(scope="module")
def comparisons(request, spark, tangled_dir, sample_dir):
    def compare_with_sql(name: str, tables: str) -> int:
        data_dir = {"tangled": tangled_dir, "sample": sample_dir}[tables]
        result_df = discover_queries()[name](spark, data_dir)
        return assert_matches_sql(
            result_df, data_dir, load_sql_definition(name), name in ORDERED_QUERIES
        )

    yield from run_cases_in_parallel(request, compare_with_sql)


@pytest.mark.parametrize("tables", ["tangled", "sample"])
@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_sql_definition(comparisons, name, tables):
    matched_row_count = comparisons(name=name, tables=tables)
    assert matched_row_count > 0
