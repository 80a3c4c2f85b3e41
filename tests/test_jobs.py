"""Tests for batch job idempotency, failure recovery and auxiliary tables."""

import io
import json
from unittest.mock import patch

import pytest

from ledgertide.jobs import dashboard, loading, maintenance
from ledgertide.jobs.fetch import fetch_blocks
from ledgertide.jobs.registry import EntityRegistry
from ledgertide.operators.reports import TRAIL_HEADINGS
from ledgertide.queries.defaults import TOKEN
from ledgertide.queries.definitions import load_sql_definition
from ledgertide.sources import nodes
from ledgertide.sources.dataset import Dataset
from ledgertide.sources.landing import write_landing, read_landing
from ledgertide.sources.tables import read_published
from ledgertide.sources.warehouse import Warehouse
from tests.builders import (
    address,
    make_delivery,
    make_dataframe,
    make_block_payload,
    make_raw_log,
    make_raw_transaction,
    make_transaction,
    make_transfer,
    values,
)
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.faults import stopped_before_commit_to


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def make_payload_with_transfers(block_number: int, tx_count: int, *amounts: int) -> str:
    logs = [make_raw_log(index, amount) for index, amount in enumerate(amounts)]
    return make_block_payload(block_number, [make_raw_transaction()] * tx_count, logs)


FEED = [
    make_delivery(1, 10, make_payload_with_transfers(10, 1, 5, 6)),
    make_delivery(2, 10, make_payload_with_transfers(10, 2, 60_000)),
    make_delivery(
        3, 10, make_block_payload(10, [make_raw_transaction()] * 3, logs=None)
    ),
    make_delivery(4, 11, make_block_payload(11, [make_raw_transaction()], logs=None)),
    make_delivery(5, 12, make_payload_with_transfers(12, 0)),
    make_delivery(6, 13, None),
    make_delivery(7, 200_000, make_payload_with_transfers(200_000, 1, 8)),
]


def read_block_totals(warehouse) -> list:
    totals_df = loading.compute_block_totals(warehouse)
    return sorted(values(totals_df, "block_number", "tx_count", "usdt_volume"))


def test_overlapping_backfills_do_not_create_duplicates(spark, warehouse):
    feed = make_dataframe(spark, "block_feed", FEED)
    loading.backfill(feed, warehouse, 11, None, TOKEN)
    assert read_block_totals(warehouse) == [(11, 1, 0), (200_000, 1, 8)]
    loading.backfill(feed, warehouse, None, 13, TOKEN)
    assert read_block_totals(warehouse) == [
        (10, 2, 60_000),
        (11, 1, 0),
        (200_000, 1, 8),
    ]
    counts = sorted(values(warehouse.block_counts.read()))
    assert counts == [(10, 2, 1), (11, 1, 0), (12, 0, 0), (200_000, 1, 1)]
    assert sorted(values(warehouse.headers.read(), "block_number")) == [
        10,
        11,
        12,
        200_000,
    ]
    rejects = sorted(values(warehouse.rejects.read(), "delivery_id", "reason"))
    assert rejects == [(3, "logs_missing"), (4, "logs_missing"), (6, "no_reply")]


def test_rerun_completes_merge_interrupted_between_table_commits(spark, warehouse):
    existing_blocks = [9, 9, 10, 11, 12]
    transactions = [
        make_transaction(block, 0, address(1), None) for block in existing_blocks
    ]
    transfers = [
        make_transfer(block, 0, address(1), address(2), 1) for block in existing_blocks
    ]
    warehouse.transactions.append(
        make_dataframe(spark, "eth_transactions", transactions)
    )
    warehouse.transfers.append(make_dataframe(spark, "token_transfers", transfers))

    feed = make_dataframe(spark, "block_feed", FEED)
    with stopped_before_commit_to("token_transfers"):
        loading.merge_feed(feed, warehouse, TOKEN)
    assert (10, 2, 1) in read_block_totals(warehouse)
    loading.merge_feed(feed, warehouse, TOKEN)
    assert read_block_totals(warehouse) == [
        (9, 2, 2),
        (10, 2, 60_000),
        (11, 1, 1),
        (200_000, 1, 8),
    ]


def test_compaction_is_idempotent(spark, tangled_dir, warehouse):
    first_report = maintenance.compact_tables(
        Dataset(spark, tangled_dir), warehouse
    ).collect()
    compacted = warehouse.transfers.read().collect()
    second_report = maintenance.compact_tables(
        Dataset(spark, warehouse.root), warehouse
    ).collect()
    expected = [
        (*row[:2], row.rows_after, row.rows_after, 0, row.sender_count)
        for row in first_report
    ]
    assert_rows_equal(second_report, expected)
    assert_rows_equal(warehouse.transfers.read().collect(), compacted)


def test_compaction_is_crash_safe_and_skips_out_of_range_buckets(spark, warehouse):
    positions = [(1, 0), (1, 1), (200_000, 0), (200_000, 1)]
    rows = [
        make_transfer(*position, address(1), address(2), 1) for position in positions
    ]
    for _ in range(2):
        warehouse.transfers.append(make_dataframe(spark, "token_transfers", rows))
    with stopped_before_commit_to("token_transfers"):
        maintenance.compact_warehouse(warehouse, last_block=5)
    assert read_block_totals(warehouse) == [(1, 0, 4), (200_000, 0, 4)]
    maintenance.compact_warehouse(warehouse, last_block=5)
    assert read_block_totals(warehouse) == [(1, 0, 2), (200_000, 0, 4)]
    assert len(warehouse.transfers.folders()) == 3


def test_import_and_repair_are_idempotent(spark, tangled_dir, warehouse):
    dataset = Dataset(spark, tangled_dir)
    added_counts = []
    reject_reasons = []
    for _ in range(2):
        maintenance.import_tables(dataset, warehouse, ["token_transfers"])
        added_counts.append(
            maintenance.repair_transfers(dataset.event_logs, warehouse, TOKEN).count()
        )
        quarantined = read_published(spark, warehouse.path("rejected_logs"))
        reject_reasons.append(sorted(values(quarantined, "reason")))
    assert added_counts[0] > 0 == added_counts[1]
    assert (
        warehouse.transfers.read().count()
        == dataset.transfers.count() + added_counts[0]
    )
    assert reject_reasons[0] == reject_reasons[1] and set(reject_reasons[0]) == {
        "topics",
        "data",
        "transactionHash",
    }


def test_registry_upsert_handles_out_of_order_and_replayed_updates(
    spark, tangled, tangled_dir, warehouse
):
    registry = EntityRegistry(warehouse)
    registry.seed(Dataset(spark, tangled_dir).entities)
    newest_first = sorted(tangled["entity_updates"], key=lambda update: -update[2])
    for updates in (newest_first[:50], newest_first[40:]):
        registry.apply(make_dataframe(spark, "entity_updates", updates))
    assert_matches_sql(
        registry.read(), tangled_dir, load_sql_definition("registry_upsert")
    )
    rejected = read_published(spark, warehouse.path("rejected_edits"))
    assert set(values(rejected, "reason")) == {"bad_address", "missing_label"}


def test_registry_seed_rejects_duplicate_addresses(spark, warehouse):
    entries = [(address(1), "One", None), (address(1), "Other", None)]
    with pytest.raises(ValueError, match=address(1)):
        EntityRegistry(warehouse).seed(make_dataframe(spark, "known_entities", entries))
    assert not EntityRegistry(warehouse).exists()


def test_dashboard_refresh_ingests_only_new_deliveries(spark, tmp_path, warehouse):
    landing_dir = str(tmp_path / "landing")
    entities = make_dataframe(spark, "known_entities")
    for deliveries, expected_kpis in (
        (FEED[:1], (1, 2, 11, 0)),
        (FEED[1:2], (3, 3, 60_011, 1)),
    ):
        write_landing(make_dataframe(spark, "block_feed", deliveries), landing_dir)
        panels = dashboard.refresh_dashboard(
            landing_dir, warehouse, entities, address(1), TOKEN
        )
        assert values(panels["kpis"])[0][:4] == expected_kpis

    dashboard_dir = warehouse.path("dashboard")
    published = {
        name: read_published(spark, f"{dashboard_dir}/{name}") for name in panels
    }
    assert published["trail"].columns == ["place", *TRAIL_HEADINGS.values()]
    assert values(published["profile"]) == [(address(1), address(1), 3, 3)]
    expected_counts = {"eth_history": 3, "token_history": 3, "whale_feed": 1}
    assert {
        name: published[name].count() for name in expected_counts
    } == expected_counts


def test_ranges_expand_to_one_request_per_block(spark):
    ranges = spark.createDataFrame(
        [(5, 5), (10, 310)], "first_block long, last_block long"
    )
    assert sorted(values(nodes.build_range_requests(ranges, connections=2))) == [
        5,
        *range(10, 311),
    ]


def test_fetch_blocks_fails_over_and_writes_readable_landing_files(spark, tmp_path):
    # Fake nodes: the first has only block 1 and a truncated block 2; the second can serve both.
    responses = {
        ("first", 1): make_payload_with_transfers(1, 1),
        ("first", 2): make_payload_with_transfers(2, 1)[:-5],
        ("second", 1): make_payload_with_transfers(1, 9),
        ("second", 2): make_block_payload(2, logs=None),
        ("second", 3): '{"error": "busy"}',
    }

    def fake_transport(endpoint, request, timeout):
        return responses[endpoint, request["block_number"]] if timeout == 10 else None

    landing_dir = str(tmp_path / "landing")
    failures_dir = str(tmp_path / "failures")
    requests = nodes.build_block_requests(spark, 1, 3, connections=2)
    outcomes = fetch_blocks(
        requests, ["first", "second"], fake_transport, landing_dir, failures_dir
    )
    expected = [(1, "first", 1), (2, "second", 2), (3, None, 2)]
    assert sorted(values(outcomes, "block_number", "endpoint", "attempts")) == expected
    landed = sorted(
        values(read_landing(spark, landing_dir), "requested_block", "payload")
    )
    assert landed == [(1, responses["first", 1]), (2, responses["second", 2])]
    assert values(read_published(spark, failures_dir), "requested_block") == [3]

    with pytest.raises(ConnectionError, match="any of the 3 blocks"):
        fetch_blocks(requests, ["third"], fake_transport, landing_dir, failures_dir)


@pytest.mark.parametrize("logs", [[make_raw_log(0)], None])
def test_json_rpc_transport_embeds_logs_or_null_on_timeout(logs):
    block = {"number": "0x10", "hash": "0xabc", "transactions": []}
    calls = []

    def fake_urlopen(request, timeout):
        calls.append((json.loads(request.data)["params"], timeout))
        if len(calls) == 2 and logs is None:
            raise TimeoutError
        return io.BytesIO(
            json.dumps({"result": block if len(calls) == 1 else logs}).encode()
        )

    with patch("urllib.request.urlopen", fake_urlopen):
        payload = nodes.json_rpc_transport(TOKEN)(
            "https://node.invalid", {"block_number": 16}, 10
        )
    assert json.loads(payload) == {**block, "logs": logs}
    assert calls[0] == (["0x10", True], 10)
    assert calls[1][0][0].items() >= {
        ("address", TOKEN.contract),
        ("blockHash", "0xabc"),
    }


def test_json_rpc_head_parses_hex_block_number():
    with patch(
        "urllib.request.urlopen", return_value=io.BytesIO(b'{"result": "0x1f"}')
    ):
        assert nodes.json_rpc_head("https://node.invalid", 10) == 31
