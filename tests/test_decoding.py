"""Tests for decoding node responses. The malformed payloads are synthetic."""

from decimal import Decimal

import pytest

from ledgertide.operators import audit, blocks
from ledgertide.queries import ingestion
from ledgertide.queries.defaults import TOKEN
from ledgertide.settings import MAINNET_USDT, TRANSFER_TOPIC, Token
from ledgertide.sources.dataset import Dataset
from ledgertide.sources.landing import write_landing, read_landing
from ledgertide.sources.tables import read_published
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
from tests.comparing import assert_rows_equal


def parse_payloads(spark, *payloads):
    rows = [
        make_delivery(delivery_id, 100, payload)
        for delivery_id, payload in enumerate(payloads)
    ]
    return blocks.parse_deliveries(make_dataframe(spark, "block_feed", rows))


def test_transactions_keep_precision_and_index_after_invalid_record(spark):
    records = [
        make_raw_transaction(hash="AB" * 32, to=None, value="0x1", gasPrice="0x1"),
        make_raw_transaction(gasPrice=None),
        make_raw_transaction(to="0x" + "CD" * 20, value=hex(20 * 10**18 + 1)),
    ]
    parsed = parse_payloads(spark, make_block_payload(100, records))
    columns = ("tx_index", "tx_hash", "to_address", "value_eth", "gas_price_gwei")
    assert values(blocks.flatten_transactions(parsed), *columns) == [
        (0, "0x" + "ab" * 32, None, Decimal("1E-18"), Decimal("1E-9")),
        (2, hex_word(1), "0x" + "cd" * 20, Decimal("20.000000000000000001"), 1),
    ]
    assert values(blocks.rejected_records(parsed)) == [
        (0, 100, "transaction", 1, "gasPrice")
    ]


def test_skips_unrelated_logs_and_rejects_only_malformed_transfers(spark):
    logs = [
        make_raw_log(0, 7, topics=[TRANSFER_TOPIC, hex_word(2**200 + 3), hex_word(4)]),
        make_raw_log(1, address=address(9), data="0x"),
        make_raw_log(2, topics=[]),
        make_raw_log(3, topics=[TRANSFER_TOPIC, hex_word(1), hex_word(2), hex_word(3)]),
        make_raw_log(4, topics=[TRANSFER_TOPIC, "0x1", hex_word(2)], data=None),
        make_raw_log(5, data=hex_word(2**124)),
        make_raw_log(6, transactionHash="0x1"),
    ]
    parsed = parse_payloads(spark, make_block_payload(100, logs=logs))
    assert values(blocks.decode_transfers(parsed, TOKEN)) == [
        (0, 100, 0, hex_word(1), "USDT", address(3), address(4), 7)
    ]
    rejects = values(blocks.rejected_records(parsed, TOKEN), "item_index", "reason")
    assert rejects == [(4, "topics"), (5, "data"), (6, "transactionHash")]


def test_token_is_configurable(spark):
    logs = [
        make_raw_log(0, address=MAINNET_USDT.contract),
        make_raw_log(1, address=address(0xAB)),
    ]
    parsed = parse_payloads(spark, make_block_payload(100, logs=logs))
    custom_token = Token(address(0xAB).upper(), "EURC", decimals=2)
    columns = ("log_index", "token_symbol", "amount")
    assert values(blocks.decode_transfers(parsed), *columns) == [(0, "USDT", 1)]
    assert values(blocks.decode_transfers(parsed, custom_token), *columns) == [
        (1, "EURC", 10_000)
    ]
    with pytest.raises(ValueError, match="six decimal places"):
        Token(address(1), decimals=18)


def test_keeps_transactions_when_log_request_fails(spark):
    parsed = parse_payloads(
        spark, make_block_payload(100, [make_raw_transaction()], logs=None)
    )
    assert blocks.flatten_transactions(parsed).count() == 1
    assert values(blocks.rejected_records(parsed)) == [
        (0, 100, "logs", None, "logs_missing")
    ]


def test_malformed_payload_yields_one_reject_and_no_rows(spark):
    payload = make_block_payload(
        100,
        [make_raw_transaction(), make_raw_transaction(value="bad")],
        [make_raw_log(0)],
    )
    malformed = [
        payload[:-1],
        payload + "}",
        payload + "]}",
        f"{payload},{payload}",
        f"[{payload}]",
        "",
        "{}",
    ]
    parsed = parse_payloads(spark, None, *malformed)
    reasons = values(blocks.rejected_records(parsed, TOKEN), "reason")
    assert reasons == ["no_reply"] + ["unreadable"] * len(malformed)
    assert blocks.flatten_transactions(parsed).isEmpty()
    assert blocks.decode_transfers(parsed, TOKEN).isEmpty()


def test_landing_round_trip_is_lossless(spark, tangled_dir, tmp_path):
    deliveries = Dataset(spark, tangled_dir).deliveries
    write_landing(deliveries, str(tmp_path))
    assert_rows_equal(
        read_landing(spark, str(tmp_path)).collect(), deliveries.collect()
    )


def test_read_landing_handles_raw_blocks_and_corrupt_lines(spark, tmp_path):
    lines = [
        make_block_payload(7, [make_raw_transaction()]),
        '{"delivery_id":4,"requested_block":8,"payl',
    ]
    (tmp_path / "dump.json").write_text("\n".join(lines))
    parsed = blocks.parse_deliveries(read_landing(spark, str(tmp_path)))
    assert values(blocks.flatten_transactions(parsed), "block_number") == [7]
    assert values(blocks.rejected_records(parsed), "reason") == ["unreadable"]


def test_json_and_parquet_exports_give_equal_results(spark, tangled_dir, tmp_path):
    dataset = Dataset(spark, tangled_dir)
    write_landing(dataset.deliveries, str(tmp_path / "block_feed.json"))
    dataset.event_logs.write.json(str(tmp_path / "event_logs.json"))
    for query in (ingestion.block_range_scan, ingestion.filter_transfer_logs):
        assert_rows_equal(
            query(spark, str(tmp_path)).collect(), query(spark, tangled_dir).collect()
        )


def test_quarantines_malformed_logs_only_for_tracked_tokens(spark, tmp_path):
    topics = [TRANSFER_TOPIC, hex_word(1), hex_word(2)]
    logs = [("0x1", hex(n), hex_word(1), address(n), topics, "0xzz") for n in (1, 1, 2)]
    tables = {"event_logs": logs, "token_contracts": [(address(1), "ONE", 6)]}
    output_dir = str(tmp_path / "output")
    assert ingestion.decode_listed_tokens(
        spark, write_tables(tmp_path, tables), output_dir
    ).isEmpty()
    quarantined = read_published(spark, f"{output_dir}/rejected_logs")
    assert values(quarantined, "log_index", "log_data", "reason") == [
        (1, "0xzz", "data")
    ]


@pytest.mark.parametrize(
    ("first", "last", "expected"),
    [(2, 3, [2, 3]), (None, 2, [1, 2]), (3, None, [3, 4]), (None, None, [1, 2, 3, 4])],
)
def test_block_range_bounds_are_optional(spark, first, last, expected):
    feed = make_dataframe(
        spark,
        "block_feed",
        [make_delivery(n, n, make_block_payload(n)) for n in range(1, 5)],
    )
    assert values(blocks.scan_blocks(feed, first, last), "block_number") == expected


def test_long_orphaned_fork_is_not_canonical_even_if_delivered_last(spark):
    canonical = [(height, make_block_payload(height)) for height in range(100, 142)]
    orphaned = [
        (height, make_block_payload(height, fork=1, parent_fork=1))
        for height in range(101, 141)
    ]
    feed = [
        make_delivery(delivery_id, *response)
        for delivery_id, response in enumerate(canonical + orphaned)
    ]
    chain = audit.resolve_canonical_chain(make_dataframe(spark, "block_feed", feed))
    assert dict(values(chain, "block_hash", "is_canonical")) == {
        **{hex_word(height * 10): True for height, _ in canonical},
        **{hex_word(height * 10 + 1): False for height, _ in orphaned},
    }
