"""Tests that streaming results are independent of arrival order, batch size, failures and restarts."""

import pytest

from ledgertide.queries.catalog import discover_queries
from ledgertide.queries.definitions import load_sql_definition
from tests.builders import split_into_three_batches, write_tables
from tests.comparing import assert_matches_sql
from tests.faults import delete_last_checkpoint_commit, stopped_before_commit_to
from tests.parallel import run_cases_in_parallel

STREAMING_TABLES = ("token_transfers", "eth_transactions", "block_feed")

# (query, table) pairs. Each stream fails in its second batch, before committing to the given
# table. With None, it fails after all table commits but before the checkpoint commit.
FAILURE_POINTS = [
    ("whale_alerts", None),
    ("stream_risky_contacts", None),
    ("stream_ecosystem_kpis", None),
    ("stream_top_senders", None),
    ("stream_wallet_balances", None),
    ("stream_wallet_balances", "seen"),
    ("stream_wallet_balances", "balances"),
    ("stream_whale_incidents", None),
    ("stream_whale_incidents", "seen"),
    ("stream_block_stats", "block_stats"),
    ("stream_whale_context", "alerts"),
    ("stream_block_upsert", "rejects"),
    ("stream_volume_windows", "counted_blocks"),
]


@pytest.fixture(scope="module")
def recoveries(request, spark, tangled, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("recovery")

    def run_recovery_scenario(name: str, stop: str | None) -> int:
        input_dir, output_dir = (
            base_dir / f"{name}-{stop}" / subdir for subdir in ("arrivals", "output")
        )
        write_tables(
            input_dir, {"known_entities": tangled["known_entities"], "event_logs": []}
        )

        def run_batch(batch_index: int):
            batch = {
                table: split_into_three_batches(tangled[table])[batch_index]
                for table in STREAMING_TABLES
            }
            return discover_queries()[name](
                spark, write_tables(input_dir, batch), output=str(output_dir)
            )

        run_batch(0)
        if stop:
            with stopped_before_commit_to(str(output_dir / stop)):
                run_batch(1)
        else:
            run_batch(1)
            delete_last_checkpoint_commit(output_dir / "_checkpoint")
        return assert_matches_sql(run_batch(2), input_dir, load_sql_definition(name))

    yield from run_cases_in_parallel(request, run_recovery_scenario)


@pytest.mark.parametrize(("name", "stop"), FAILURE_POINTS)
def test_stream_matches_sql_after_out_of_order_batches_and_failure(
    recoveries, name, stop
):
    matched_row_count = recoveries(name=name, stop=stop)
    assert matched_row_count > 0
