"""Tests that sketch-based estimates stay within their documented error bounds."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from ledgertide.operators.estimates import estimate_active_wallets, find_frequent_routes
from ledgertide.queries import estimates
from ledgertide.queries.definitions import with_shared_tables
from ledgertide.sources.tables import read_published
from tests.builders import address, make_dataframe, make_transfer, values
from tests.comparing import connect_duckdb


@pytest.fixture(params=["tangled_dir", "sample_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def run_reference_sql(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(with_shared_tables(sql)).fetchall()


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_active_wallet_estimates_are_within_tolerance(spark, folder, tmp_path):
    wallets_by_day = defaultdict(set)
    for day, *wallets in run_reference_sql(
        folder,
        """SELECT day, from_address, to_address
           FROM (FROM transactions UNION ALL BY NAME FROM transfers)
           LEFT JOIN block_days USING (block_number)""",
    ):
        wallets_by_day[day] |= set(wallets) - {None}

    def count_active_wallets(start, end) -> int:
        return len(
            set().union(
                *(
                    wallets_by_day[day]
                    for day in wallets_by_day
                    if day and start <= day <= end
                )
            )
        )

    actual = values(estimates.approx_active_wallets(spark, folder, str(tmp_path)))
    assert {day: counts for day, *counts in actual} == {
        day: [
            approx_count(len(wallets)),
            day and approx_count(count_active_wallets(day - timedelta(29), day)),
        ]
        for day, wallets in wallets_by_day.items()
    }
    start, *_, end = sorted(filter(None, wallets_by_day))
    sketches = read_published(spark, str(tmp_path / "wallet_sketches"))
    assert values(estimate_active_wallets(sketches, start, end)) == [
        approx_count(count_active_wallets(start, end))
    ]


def test_gas_quantiles_are_within_rank_error(spark, folder):
    sql = """SELECT day, list_sort(list(gas_price_gwei))
                   FROM eth_transactions LEFT JOIN block_days USING (block_number) GROUP BY day"""
    daily_prices = dict(run_reference_sql(folder, sql))
    actual = values(estimates.approx_gas_quantiles(spark, folder))
    assert {row[0]: row[1] for row in actual} == {
        day: len(prices) for day, prices in daily_prices.items()
    }
    for day, count, *quantiles in actual:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(math.floor((probability - 0.005) * count), 1)
            max_rank = min(math.ceil((probability + 0.005) * count), count)
            assert (
                daily_prices[day][min_rank - 1]
                <= estimate
                <= daily_prices[day][max_rank - 1]
            )


def assert_finds_frequent_routes(result_df, exact_counts: Counter) -> None:
    total_rows = exact_counts.total()
    estimated_counts = {
        (sender, recipient): count for sender, recipient, count in values(result_df)
    }
    assert estimated_counts.keys() >= {
        route for route, count in exact_counts.items() if count >= 0.002 * total_rows
    }
    for route, estimate in estimated_counts.items():
        assert (
            exact_counts[route]
            >= 0.001 * total_rows
            >= abs(estimate - exact_counts[route])
        )


def test_finds_frequent_routes(spark, folder):
    exact_counts = Counter(
        run_reference_sql(folder, "SELECT from_address, to_address FROM transfer_rows")
    )
    assert_finds_frequent_routes(
        estimates.approx_busy_routes(spark, folder), exact_counts
    )


def test_finds_frequent_routes_when_cardinality_exceeds_sketch_capacity(spark):
    recipients = [n % 500 if n % 500 < 3 else n + 10 for n in range(60_000)]
    rows = [
        make_transfer(1, n, address(1), address(recipient), 1)
        for n, recipient in enumerate(recipients)
    ]
    result_df = find_frequent_routes(
        make_dataframe(spark, "token_transfers", rows).coalesce(2)
    )
    assert_finds_frequent_routes(
        result_df, Counter((row.from_address, row.to_address) for row in rows)
    )
