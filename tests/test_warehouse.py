"""Integration tests for batch and streaming jobs sharing a warehouse during ingestion and repair."""

import os
from unittest.mock import patch

import pytest

from ledgertide.jobs import loading, maintenance, settlement
from ledgertide.jobs.dashboard import ingest_landing_files
from ledgertide.operators import audit
from ledgertide.queries import dashboard, ingestion, live
from ledgertide.queries.defaults import TOKEN
from ledgertide.queries.definitions import load_sql_definition
from ledgertide.queries.maintenance import reconcile_whale_alerts
from ledgertide.sources import tables
from ledgertide.sources.dataset import Dataset
from ledgertide.sources.landing import write_landing, stream_landing
from ledgertide.sources.warehouse import Warehouse
from ledgertide.streaming.ingestion import start_ingestion
from ledgertide.streaming.monitor import StoreMonitor
from tests.builders import (
    address,
    make_delivery,
    make_dataframe,
    make_block_payload,
    make_raw_log,
    make_raw_transaction,
    values,
    hex_word,
    write_tables,
)
from tests.comparing import assert_matches_sql
from tests.faults import delete_last_checkpoint_commit, stopped_before_commit_to

INCREMENTAL_TABLES = ("block_feed", "eth_transactions", "token_transfers")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def make_block_delivery(
    delivery_id: int, block_number: int, *amounts: int, **payload_kwargs: int
) -> tuple:
    logs = [make_raw_log(index, amount) for index, amount in enumerate(amounts)]
    return make_delivery(
        delivery_id,
        block_number,
        make_block_payload(
            block_number, [make_raw_transaction()], logs, **payload_kwargs
        ),
    )


def ingest_deliveries(warehouse, *deliveries: tuple) -> None:
    landing_dir = warehouse.path("landing")
    write_landing(
        make_dataframe(warehouse.spark, "block_feed", deliveries).coalesce(1),
        landing_dir,
    )
    ingest_landing_files(landing_dir, warehouse, TOKEN)


@pytest.mark.parametrize(
    "query",
    [
        ingestion.continuous_ingestion,
        ingestion.stream_ingest_progress,
        ingestion.settle_reorganisations,
        dashboard.dashboard_refresh,
        live.live_store_monitoring,
    ],
)
def test_incremental_run_matches_full_recompute(spark, tangled, tmp_path, query):
    static_tables = {"known_entities": tangled["known_entities"], "event_logs": []}
    data_dir = write_tables(tmp_path / "data", static_tables)
    for batch_index in range(2):
        write_tables(
            tmp_path / "data",
            {name: tangled[name][batch_index::2] for name in INCREMENTAL_TABLES},
        )
        result_df = query(spark, data_dir, output=str(tmp_path / "output"))
    assert_matches_sql(result_df, data_dir, load_sql_definition(query.__name__))


def test_import_loads_each_file_once_across_equivalent_paths(
    spark, tangled, tmp_path, warehouse
):
    export_dir = tmp_path / "export"
    transfers = tangled["token_transfers"]
    (tmp_path / "link").symlink_to(export_dir)
    equivalent_paths = [
        f"file://{export_dir}/",
        os.path.relpath(export_dir),
        str(tmp_path / "link"),
    ]
    for batch_index, path in enumerate(equivalent_paths):
        write_tables(export_dir, {"token_transfers": transfers[batch_index::3]})
        maintenance.import_tables(Dataset(spark, path), warehouse, ["token_transfers"])
    assert warehouse.transfers.read().count() == len(transfers)


def test_land_feed_is_idempotent_on_batch_replay(spark, tmp_path, warehouse):
    dataset = Dataset(
        spark,
        write_tables(
            tmp_path,
            {
                "block_feed": [
                    make_block_delivery(1, 5),
                    make_block_delivery(2, 300_000),
                ]
            },
        ),
    )
    maintenance.land_feed(dataset, warehouse)
    delete_last_checkpoint_commit(*(tmp_path / "warehouse/_checkpoints").iterdir())
    assert spark.read.text(maintenance.land_feed(dataset, warehouse)).count() == 2


def test_range_scan_reads_only_matching_partition_and_unpartitioned_files(
    spark, tmp_path
):
    landing_dir = tmp_path / "block_feed.json"
    mismatched_delivery = make_delivery(4, 5, make_block_payload(200_002))
    deliveries = [
        make_block_delivery(1, 5, 1),
        make_block_delivery(2, 200_001, 1),
        make_block_delivery(3, 900_000, 1),
        mismatched_delivery,
    ]
    write_landing(
        make_dataframe(spark, "block_feed", deliveries).coalesce(1), str(landing_dir)
    )
    (landing_dir / "dump.json").write_text(
        f"{make_block_payload(200_003)}\n{make_block_payload(7)}\n"
    )

    scan_df = ingestion.block_range_scan(spark, str(tmp_path), 200_000, 200_999)
    logs_df = ingestion.block_range_logs(spark, str(tmp_path), 200_000, 200_999)
    assert sorted(values(scan_df, "block_number")) == [200_001, 200_002, 200_003]
    assert values(logs_df, "block_number") == [200_001]
    for df in (scan_df, logs_df):
        scanned_dirs = sorted(path.split("/")[-2] for path in df.inputFiles())
        assert scanned_dirs == ["block_bucket=2", "block_feed.json"]


def test_range_scan_is_empty_when_no_files_match(spark, tmp_path):
    write_landing(
        make_dataframe(spark, "block_feed", [make_block_delivery(1, 5)]),
        str(tmp_path / "block_feed.json"),
    )
    assert ingestion.block_range_scan(spark, str(tmp_path), 200_000, None).isEmpty()


@patch.object(tables, "MERGED_AT_ONCE", 3)
def test_small_batches_are_compacted_in_every_table(spark, tmp_path, warehouse):
    (tmp_path / "landing").mkdir()
    for block_number in range(6):
        payload = make_block_delivery(block_number, block_number, 60_000)[-1]
        (tmp_path / f"landing/{block_number}.json").write_text(
            f"{payload}\n{payload[:9]}\n"
        )
    deliveries_df = stream_landing(spark, str(tmp_path / "landing"), files_per_batch=1)
    start_ingestion(
        deliveries_df, warehouse, token=TOKEN, drain=True
    ).awaitTermination()
    for name in (
        "transactions",
        "transfers",
        "alerts",
        "headers",
        "block_counts",
        "rejects",
    ):
        table = getattr(warehouse, name)
        assert len(table.folders()) < 3 and table.read().count() == 6


def test_live_queries_stay_correct_after_compaction_and_merge(
    spark, tmp_path, warehouse
):
    def get_alert_blocks_and_total() -> tuple:
        alerts_df = live.whale_alerts(spark, warehouse.root, str(tmp_path / "alerts"))
        top_senders_df = live.stream_top_senders(
            spark, warehouse.root, str(tmp_path / "leaders")
        )
        return sorted(values(alerts_df, "block_number")), *values(
            top_senders_df, "total_usdt_sent"
        )

    ingest_deliveries(
        warehouse, make_block_delivery(1, 10, 60_000), make_block_delivery(2, 12, 1)
    )
    assert get_alert_blocks_and_total() == ([10], 60_001)
    ingest_deliveries(warehouse, make_block_delivery(3, 13, 20))
    maintenance.compact_warehouse(warehouse)
    refetched_df = make_dataframe(
        spark,
        "block_feed",
        [make_block_delivery(4, 10, 60_000), make_block_delivery(5, 11, 100_000)],
    )
    loading.merge_feed(refetched_df, warehouse, TOKEN)
    assert get_alert_blocks_and_total() == ([10, 11], 160_021)


def test_backfill_and_merge_keep_alerts_in_sync(spark, warehouse):
    backfill_df = make_dataframe(
        spark,
        "block_feed",
        [make_block_delivery(1, 10, 60_000), make_block_delivery(2, 11, 70_000)],
    )
    loading.backfill(backfill_df, warehouse, token=TOKEN)
    updates_df = make_dataframe(
        spark,
        "block_feed",
        [make_block_delivery(3, 11, 5, fork=1), make_block_delivery(4, 12, 80_000)],
    )
    loading.merge_feed(updates_df, warehouse, TOKEN)
    assert sorted(values(warehouse.alerts.read(), "block_number")) == [10, 12]


def test_compaction_keeps_only_canonical_blocks_after_interruption(spark, warehouse):
    ingest_deliveries(
        warehouse,
        make_block_delivery(1, 10, 7),
        make_block_delivery(2, 10, 7),
        make_block_delivery(3, 11, 8),
    )
    ingest_deliveries(warehouse, make_block_delivery(4, 10, 90_000, 5, fork=1))
    assert sorted(values(warehouse.block_counts.read())) == [(10, 3, 4), (11, 1, 1)]

    with stopped_before_commit_to("alerts"):
        maintenance.compact_warehouse(warehouse)
    maintenance.compact_warehouse(warehouse)
    assert sorted(values(warehouse.transfers.read(), "amount")) == [7, 8]
    assert sorted(values(warehouse.transactions.read(), "block_number")) == [10, 11]
    assert sorted(values(warehouse.headers.read(), "block_hash")) == [
        hex_word(100),
        hex_word(110),
    ]
    assert sorted(values(warehouse.block_counts.read())) == [(10, 1, 1), (11, 1, 1)]
    assert warehouse.alerts.read().isEmpty()


def test_compaction_restores_orphaned_block_that_becomes_canonical(warehouse):
    ingest_deliveries(
        warehouse,
        make_block_delivery(1, 10, 60_000),
        make_block_delivery(2, 10, 5, 6, fork=1),
    )
    maintenance.compact_warehouse(warehouse)
    assert sorted(values(warehouse.transfers.read(), "amount")) == [5, 6]

    ingest_deliveries(warehouse, make_block_delivery(3, 11, 8))
    maintenance.compact_warehouse(warehouse)
    assert sorted(values(warehouse.transfers.read(), "amount")) == [8, 60_000]
    assert values(warehouse.alerts.read(), "amount") == [60_000]
    assert sorted(values(warehouse.headers.read(), "block_hash")) == [
        hex_word(100),
        hex_word(110),
    ]
    assert sorted(values(warehouse.block_counts.read())) == [(10, 1, 1), (11, 1, 1)]


def test_compaction_preserves_rows_of_partially_committed_batch(warehouse):
    ingest_deliveries(warehouse, make_block_delivery(5, 10, 1, fork=1))
    with stopped_before_commit_to("block_counts"):
        ingest_deliveries(
            warehouse, make_block_delivery(2, 10, 7), make_block_delivery(3, 11, 8)
        )
    maintenance.compact_warehouse(warehouse)
    settlement.ingest_and_reconcile(warehouse.path("landing"), warehouse, TOKEN)
    assert sorted(values(warehouse.transfers.read(), "amount")) == [7, 8]


def test_reconciliation_does_not_fall_back_to_orphaned_or_superseded_deliveries(
    warehouse,
):
    delivery_without_logs = make_delivery(
        4, 20, make_block_payload(20, [make_raw_transaction()], logs=None)
    )
    ingest_deliveries(
        warehouse,
        make_block_delivery(1, 10, 7, 9),
        make_block_delivery(2, 10, 7),
        make_block_delivery(3, 20, 5, fork=1),
        delivery_without_logs,
    )
    reconciled_df = settlement.ingest_and_reconcile(
        warehouse.path("landing"), warehouse, TOKEN
    )
    columns = ("delivery_id", "logs_missing", "usdt_volume", "rows_removed")
    assert sorted(values(reconciled_df, *columns)) == [
        (2, False, 7, 3),
        (4, True, 0, 2),
    ]
    assert values(warehouse.blocks_without_logs.read(), "block_number") == [20]


def test_progress_counts_all_deliveries_and_duplicate_keys_are_detected(warehouse):
    failed_deliveries = [make_delivery(1, 10, None), make_delivery(2, 11, "{")]
    mismatched_empty_delivery = make_delivery(3, 10, make_block_payload(12, logs=None))
    ingest_deliveries(
        warehouse,
        *failed_deliveries,
        mismatched_empty_delivery,
        make_block_delivery(4, 10, 7),
        make_block_delivery(5, 10, 7),
    )
    progress = sorted(values(warehouse.block_counts.progress()))
    assert progress == [(10, 2, 0, 1, 2, 2), (11, 0, 0, 1, 0, 0), (12, 1, 1, 0, 0, 0)]
    with pytest.raises(ValueError, match="repeats log_index 0 of block 10"):
        settlement.verify_unique_places(warehouse.transfers, "log_index")


def test_monitor_does_not_double_count_after_interruption_and_compaction(
    spark, warehouse
):
    monitor = StoreMonitor(warehouse)
    landing_dir = warehouse.path("landing")
    entities_df = make_dataframe(spark, "known_entities", [(address(1), "Desk", None)])
    ingest_deliveries(
        warehouse,
        make_block_delivery(1, 10, 60_000),
        make_block_delivery(2, 10, 60_000),
    )
    with stopped_before_commit_to("whale_feed/whales"):
        monitor.start(landing_dir, entities_df, TOKEN, drain=True).awaitTermination()
    maintenance.compact_warehouse(warehouse)
    write_landing(
        make_dataframe(spark, "block_feed", [make_block_delivery(3, 11, 5)]),
        landing_dir,
    )
    monitor.start(landing_dir, entities_df, TOKEN, drain=True).awaitTermination()
    assert sorted(values(monitor.panels())) == [
        ("block", "10", 2, 1, None),
        ("block", "11", 1, 1, None),
        ("kpi", "transactions", 3, 1, None),
        ("kpi", "transfers", 3, 120_005, None),
        ("kpi", "whales", 2, 120_000, None),
        ("sender", address(1), 3, 120_005, "Desk"),
        ("whale", hex_word(1), 2, 120_000, None),
    ]
    assert (
        values(monitor.whales.read(), "from_entity", "to_entity")
        == [("Desk", address(2))] * 2
    )


def test_alert_reconciliation_recovers_from_interruption_and_is_idempotent(
    spark, tangled_dir, warehouse
):
    with stopped_before_commit_to("alerts"):
        reconcile_whale_alerts(spark, tangled_dir, output=warehouse.root)
    recovered_df = reconcile_whale_alerts(spark, tangled_dir, output=warehouse.root)
    assert_matches_sql(
        recovered_df, tangled_dir, load_sql_definition("reconcile_whale_alerts")
    )
    rerun_df = reconcile_whale_alerts(spark, tangled_dir, output=warehouse.root)
    assert rerun_df.filter("alerts_before <> alerts_after").isEmpty()
    whale_transfers_df = (
        warehouse.transfers.read().filter("amount >= 50000").drop("token_symbol")
    )
    assert sorted(values(warehouse.alerts.read())) == sorted(values(whale_transfers_df))


def test_canonical_block_without_logs_does_not_retract_alerts(spark):
    def make_orphaned_delivery(block_number: int) -> tuple:
        whale_log = make_raw_log(0, 60_000, transactionHash=hex_word(block_number))
        return make_delivery(
            block_number,
            block_number,
            make_block_payload(block_number, logs=[whale_log], fork=1),
        )

    canonical_deliveries = [
        make_delivery(101, 10, make_block_payload(10, logs=None)),
        make_delivery(102, 20, make_block_payload(20)),
        make_delivery(
            103,
            21,
            make_block_payload(
                21, [make_raw_transaction(hash=hex_word(20))], logs=None
            ),
        ),
        make_delivery(104, 30, make_block_payload(30)),
        make_delivery(105, 30, make_block_payload(30, logs=None)),
    ]
    feed_df = make_dataframe(
        spark,
        "block_feed",
        [
            make_orphaned_delivery(10),
            make_orphaned_delivery(20),
            make_orphaned_delivery(30),
            *canonical_deliveries,
        ],
    )
    statuses = values(
        audit.check_alert_confirmations(feed_df, TOKEN), "block_number", "status"
    )
    assert sorted(statuses) == [(10, "unknown"), (20, "unknown"), (30, "retracted")]
