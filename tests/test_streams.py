"""Tests for how individual streams handle failures, late data and invalid input."""

import pytest

from ledgertide.jobs.loading import compute_block_totals
from ledgertide.queries import live
from ledgertide.queries.defaults import TOKEN
from ledgertide.queries.definitions import load_sql_definition
from ledgertide.sources.dataset import Dataset
from ledgertide.sources.landing import write_landing, stream_landing
from ledgertide.sources.warehouse import Warehouse
from ledgertide.streaming.ingestion import (
    LiveTransfers,
    start_chain_ingestion,
    start_ingestion,
)
from ledgertide.streaming.windows import LiveVolumeWindows
from tests.builders import (
    address,
    make_delivery,
    make_dataframe,
    make_block_payload,
    make_raw_log,
    split_into_three_batches,
    make_transaction,
    make_transfer,
    values,
    write_tables,
)
from tests.comparing import assert_matches_sql
from tests.faults import stopped_before_commit_to


def test_ingestion_resumes_after_failure_between_table_commits(
    spark, tangled, tangled_dir, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    for batch in split_into_three_batches(tangled["block_feed"]):
        write_landing(
            make_dataframe(spark, "block_feed", batch).coalesce(1), landing_dir
        )

    def ingest():
        deliveries_df = stream_landing(spark, landing_dir, files_per_batch=2)
        start_ingestion(
            deliveries_df, warehouse, token=TOKEN, drain=True
        ).awaitTermination()

    with stopped_before_commit_to("token_transfers"):
        ingest()
    ingest()
    totals_df = compute_block_totals(warehouse, alert_count=warehouse.alerts.read())
    assert_matches_sql(
        totals_df, tangled_dir, load_sql_definition("continuous_ingestion")
    )
    assert_matches_sql(
        warehouse.rejects.read(), tangled_dir, load_sql_definition("rejected_records")
    )
    block_numbers = values(warehouse.headers.read(), "block_number")
    assert len(block_numbers) == len(set(block_numbers)) > 0


def test_polling_ingestion_begins_at_start_block(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    feed = [
        make_delivery(
            block, block, make_block_payload(block, logs=[make_raw_log(0, 50_000)])
        )
        for block in (4, 5)
    ]
    write_landing(make_dataframe(spark, "block_feed", feed), landing_dir)
    query = start_ingestion(
        stream_landing(spark, landing_dir), warehouse, start_block=5, token=TOKEN
    )
    try:
        while query.lastProgress is None:
            assert not query.awaitTermination(0.2)
        assert query.isActive
    finally:
        query.stop()
    assert values(warehouse.alerts.read(), "block_number", "sender", "amount") == [
        (5, address(1), 50_000)
    ]
    assert warehouse.transactions.version() == 0


def test_chain_ingestion_starts_at_head_and_resumes_without_gaps(spark, tmp_path):
    # Fake RPC nodes: one is down, and the other is missing block 12.
    responses = {
        block: make_block_payload(block, logs=[make_raw_log(0)])
        for block in (9, 10, 11, 13, 14)
    }
    warehouse = Warehouse(spark, str(tmp_path))

    def ingest(head_by_endpoint: dict[str, int]) -> None:
        start_chain_ingestion(
            warehouse,
            ["down", "up"],
            lambda endpoint, request, timeout: {"up": responses}[endpoint][
                request["block_number"]
            ],
            lambda endpoint, timeout: head_by_endpoint[endpoint],
            confirmations=1,
            token=TOKEN,
            drain=True,
        ).awaitTermination()

    with pytest.raises(Exception, match="none of the 2 endpoints"):
        ingest({})
    with stopped_before_commit_to("token_transfers"):
        ingest({"up": 11})
    ingest({"up": 12})
    ingest({"up": 14})
    assert sorted(values(warehouse.transfers.read(), "block_number")) == [10, 11, 13]
    assert values(warehouse.rejects.read(), "block_number", "reason") == [
        (12, "no_reply")
    ]


def test_restart_on_lagging_node_does_not_duplicate_blocks(spark, tmp_path):
    responses = {
        block: make_block_payload(block, logs=[make_raw_log(0)])
        for block in range(100, 108)
    }
    warehouse = Warehouse(spark, str(tmp_path))
    for head in (105, 102, 107):
        start_chain_ingestion(
            warehouse,
            ["node"],
            lambda endpoint, request, timeout: responses[request["block_number"]],
            lambda endpoint, timeout, head=head: head,
            first_block=100,
            token=TOKEN,
            drain=True,
        ).awaitTermination()
    assert sorted(values(warehouse.transfers.read(), "block_number")) == list(responses)


def test_late_whale_transfer_merges_two_incidents(spark, tmp_path):
    def ingest_and_get_incidents(*blocks: int) -> list:
        whale_transfers = [
            make_transfer(block, 0, address(1), address(2), 50_000) for block in blocks
        ]
        input_dir = write_tables(
            tmp_path / "arrivals", {"token_transfers": whale_transfers}
        )
        incidents_df = live.stream_whale_incidents(
            spark, input_dir, str(tmp_path / "output")
        )
        return sorted(values(incidents_df, "first_block", "last_block", "alert_count"))

    assert ingest_and_get_incidents(100, 150, 176) == [
        (100, 100, 1),
        (150, 150, 1),
        (176, 176, 1),
    ]
    assert ingest_and_get_incidents(125, 100) == [(100, 150, 3), (176, 176, 1)]


def test_whale_alert_is_emitted_immediately_and_enriched_later(spark, tmp_path):
    def ingest_and_get_initiators(tables: dict) -> list:
        input_dir = write_tables(tmp_path / "arrivals", tables)
        return values(
            live.stream_whale_context(spark, input_dir, str(tmp_path / "out")),
            "initiator",
        )

    whale_transfer = make_transfer(7, 0, address(1), address(2), 50_000)
    assert ingest_and_get_initiators({"token_transfers": [whale_transfer]}) == [None]
    parent_transaction = make_transaction(7, 0, address(9), None)
    assert ingest_and_get_initiators({"eth_transactions": [parent_transaction]}) == [
        address(9)
    ]


def test_latest_delivery_without_transfers_supersedes_older_deliveries(spark, tmp_path):
    table = LiveTransfers(spark, str(tmp_path / "output"), TOKEN)
    for delivery_id, logs, expected_count in (
        (1, [make_raw_log(0)], 1),
        (9, [], 0),
        (5, [make_raw_log(0)], 0),
    ):
        feed = {
            "block_feed": [
                make_delivery(delivery_id, 7, make_block_payload(7, logs=logs))
            ]
        }
        deliveries_df = Dataset(
            spark, write_tables(tmp_path / "arrivals", feed)
        ).stream("block_feed")
        table.start(deliveries_df, drain=True).awaitTermination()
        assert table.read().count() == expected_count


def test_live_transfers_quarantines_invalid_records(spark, tangled_dir, tmp_path):
    live.stream_block_upsert(spark, tangled_dir, output=str(tmp_path))
    rejects_df = LiveTransfers(spark, str(tmp_path)).rejects.read()
    assert_matches_sql(rejects_df, tangled_dir, load_sql_definition("rejected_records"))


def test_late_deliveries_are_routed_to_late_table(spark, tmp_path):
    feed = [
        make_delivery(n, n, make_block_payload(n), delay)
        for n, delay in ((1, 3600), (2, 3600.000001))
    ]
    deliveries_df = Dataset(spark, write_tables(tmp_path, {"block_feed": feed})).stream(
        "block_feed"
    )
    windows = LiveVolumeWindows(spark, str(tmp_path / "output"), TOKEN)
    windows.start(deliveries_df, drain=True).awaitTermination()
    assert values(windows.read(), "block_count") == [1, 1]
    assert values(windows.late.read(), "delivery_id") == [2]
