"""Tests that small dashboard panels avoid full table scans without changing their results."""

from unittest.mock import patch

import pytest

from ledgertide.jobs import dashboard
from ledgertide.operators import overview, reports, trails, wallets
from ledgertide.plans import staging
from ledgertide.sources.warehouse import Warehouse
from tests.builders import (
    address,
    make_dataframe,
    make_transaction,
    make_transfer,
    values,
)


def get_scanned_buckets(df) -> set[int]:
    return {int(path.split("/")[-2].partition("=")[2]) for path in df.inputFiles()}


@pytest.mark.parametrize(
    ("heights", "opened"),
    [
        ([], set()),
        ([1, 100_001, 200_000, 200_001, 200_002], {2}),
        ([1, 100_001, 100_002, 200_000, 200_000, 200_000], {1, 2}),
        ([1, 100_001, 900_000], {0, 1, 9}),
    ],
)
def test_scans_older_buckets_only_until_enough_blocks_are_found(
    spark, tmp_path, heights, opened
):
    table = Warehouse(spark, str(tmp_path)).transactions
    rows = [make_transaction(height, 0, address(1), None) for height in heights]
    table.append(make_dataframe(spark, "eth_transactions", rows))
    assert get_scanned_buckets(dashboard._read_latest_buckets(table, 3)) == opened


def test_recent_block_stats_and_first_hops_avoid_full_table_scans(spark, tmp_path):
    wallet = address(1)
    warehouse = Warehouse(spark, str(tmp_path))
    transaction_rows = [
        make_transaction(block, 0, wallet, None)
        for block in (5, *range(100_000, 100_021), 100_020)
    ]
    duplicate_transfer = make_transfer(7, 1, wallet, address(2), 9)
    transfer_rows = [
        duplicate_transfer,
        duplicate_transfer,
        make_transfer(7, 0, wallet, address(3), 9),
        make_transfer(8, 0, wallet, wallet, 4),
        make_transfer(8, 1, wallet, None, 3),
        make_transfer(8, 2, None, wallet, 50),
        make_transfer(9, 0, address(2), address(4), 1),
    ]
    transactions = make_dataframe(spark, "eth_transactions", transaction_rows)
    transfers = make_dataframe(spark, "token_transfers", transfer_rows)
    entities = make_dataframe(spark, "known_entities", [(address(2), "Desk", None)])
    warehouse.transactions.append(transactions)
    warehouse.transfers.append(transfers)

    with (
        patch.object(
            overview, "recent_block_stats", wraps=overview.recent_block_stats
        ) as block_stats_spy,
        patch.object(trails, "stage", wraps=staging.stage) as stage_spy,
    ):
        panels = dashboard.publish_dashboard(warehouse, entities, wallet)
    assert get_scanned_buckets(block_stats_spy.call_args.args[0]) == {1}
    assert "token_transfers" not in " ".join(stage_spy.call_args.args[0].inputFiles())

    expected_history = reports.format_history_report(
        wallets.token_history(transfers, entities, wallet)
    )
    expected_trail = reports.trail_report(
        trails.trace_two_hop(transfers, entities, wallet)
    )
    assert values(panels["token_history"]) == values(expected_history)
    assert values(panels["trail"]) == values(expected_trail)
    assert values(panels["recent_blocks"]) == values(
        overview.recent_block_stats(transactions)
    )
