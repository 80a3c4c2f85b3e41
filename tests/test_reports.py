"""Tests for dashboard metrics, using a dataset small enough to verify by hand."""

from decimal import Decimal

import pytest

from ledgertide.operators import labels, overview, reports, trails, wallets
from ledgertide.operators.registry import create_mainnet_registry
from ledgertide.settings import MAINNET_USDT, MISSING_ADDRESS_LABEL
from tests.builders import (
    make_dataframe,
    make_transaction,
    make_transfer,
    values,
    hex_word,
)

A = "0xac54d27dd345e13f5a923659c43eaf3464471630"
A_LABEL = "Whale / Market Maker Alpha"
UNNORMALIZED_A = f"\t{A.upper()}\n"
B, C, D = ("0x" + digit * 40 for digit in "bcd")
USDT = MAINNET_USDT.contract
JUST_BELOW_THRESHOLD = Decimal("49999.999999")


@pytest.fixture(scope="module")
def entities(spark):
    return create_mainnet_registry(spark).cache()


@pytest.fixture(scope="module")
def transactions(spark):
    rows = [
        make_transaction(100, 0, B, USDT, 0, 10),
        make_transaction(101, 0, A, USDT, 0, 20),
        make_transaction(102, 0, B, USDT, 0, 30),
        make_transaction(102, 1, A, USDT, 0, 50),
        make_transaction(104, 0, B, USDT, 0, 20),
        make_transaction(104, 1, A, None, "1E-18", 20),
        make_transaction(104, 2, C, A, 20, 80),
    ]
    return make_dataframe(spark, "eth_transactions", rows)


@pytest.fixture(scope="module")
def transfers(spark):
    rows = [
        make_transfer(100, 0, B, C, 10),
        make_transfer(101, 0, A, B, 60_000),
        make_transfer(101, 1, A, D, 50_000),
        make_transfer(102, 0, B, A, JUST_BELOW_THRESHOLD),
        make_transfer(102, 1, A, A, 5),
        make_transfer(104, 0, B, C, 0),
    ]
    return make_dataframe(spark, "token_transfers", rows)


def test_totals(transactions, transfers):
    assert values(overview.transaction_count(transactions)) == [7]
    assert values(overview.transfer_totals(transfers)) == [
        (6, Decimal("160014.999999"))
    ]
    assert values(overview.transfer_totals(transfers, round_to=2)) == [(6, 160_015)]
    assert values(
        reports.format_kpi_report(overview.ecosystem_kpis(transactions, transfers))
    ) == [(7, 6, Decimal("160014.999999"), 2, "7", "6", "$160,015.00", "2")]


def test_whale_threshold_is_inclusive_and_unrounded(transfers, entities):
    assert values(overview.whale_count(transfers)) == [2]
    assert values(overview.whale_count(transfers, threshold=49_999.999999)) == [3]
    feed_df = reports.format_whale_report(overview.whale_feed(transfers, entities))
    assert values(feed_df, "amount_text", "from_entity", "to_entity") == [
        ("$60,000.00", A_LABEL, B),
        ("$50,000.00", A_LABEL, D),
    ]


def test_alert_messages(spark):
    whale_df = make_dataframe(
        spark,
        "token_transfers",
        [make_transfer(19_000_123, 4, A, B, 50_000, hex_word(9))],
    )
    link = f"https://etherscan.io/tx/{hex_word(9)}"
    assert values(reports.format_alert_messages(overview.whale_alerts(whale_df))) == [
        (19_000_123, 4, "#19,000,123", "$50,000.00 USDT", A, B, link)
    ]


def test_recent_block_stats_skip_empty_blocks(transactions):
    stats_df = overview.recent_block_stats(transactions, limit=3)
    assert values(stats_df) == [(104, 3, 40.0), (102, 2, 40.0), (101, 1, 20.0)]


def test_leaderboards(transactions, transfers, entities):
    senders_df = reports.format_sender_report(overview.top_senders(transfers, entities))
    assert values(senders_df, "place", "entity_label", "total_text", "avg_text") == [
        (1, A_LABEL, "$110,005.00", "$36,668.33"),
        (2, B, "$50,010.00", "$16,670.00"),
    ]
    gas_consumers_df = reports.format_gas_report(
        overview.top_gas_consumers(transactions, entities)
    )
    assert values(
        gas_consumers_df, "wallet_address", "total_txs", "avg_text", "max_text"
    ) == [
        (C, 1, "80.00 Gwei", "80.00 Gwei"),
        (A, 3, "30.00 Gwei", "50.00 Gwei"),
        (B, 3, "20.00 Gwei", "30.00 Gwei"),
    ]


def test_largest_transfers_are_ranked_before_rounding(transfers):
    largest = values(overview.largest_transfers(transfers), "to_address", "usdt_amount")
    assert largest == [(B, 60_000), (D, 50_000), (A, 50_000), (C, 10), (A, 5)]


def test_wallet_histories_and_summary(transactions, transfers, entities):
    eth_history_df = wallets.eth_history(transactions, entities, UNNORMALIZED_A)
    assert values(eth_history_df, "block_number", "to_label") == [
        (104, MISSING_ADDRESS_LABEL),
        (102, "Tether: USDT Contract"),
        (101, "Tether: USDT Contract"),
    ]
    token_history_df = wallets.token_history(transfers, entities, UNNORMALIZED_A)
    assert values(token_history_df, "amount") == [
        JUST_BELOW_THRESHOLD,
        5,
        60_000,
        50_000,
    ]
    summary_df = wallets.wallet_summary(
        transactions, transfers, entities, UNNORMALIZED_A
    )
    assert values(summary_df) == [(A, A_LABEL, 3, 4)]


def test_unknown_wallet_has_zero_counts_and_raw_input_as_label(
    transactions, transfers, entities
):
    summary_df = wallets.wallet_summary(transactions, transfers, entities, " 0xF00 ")
    assert values(summary_df) == [("0xf00", " 0xF00 ", 0, 0)]


def test_resolve_labels_returns_label_or_raw_input(spark, entities):
    inputs = [UNNORMALIZED_A, None, "", "  ", f" {B.upper()} "]
    lookups_df = make_dataframe(
        spark, "address_lookups", [(i, text, None) for i, text in enumerate(inputs)]
    )
    resolved_df = labels.resolve_labels(lookups_df, entities).orderBy("lookup_id")
    expected = [A_LABEL, MISSING_ADDRESS_LABEL, MISSING_ADDRESS_LABEL, *inputs[3:]]
    assert values(resolved_df, "entity_label") == expected


# The expected paths include a second hop that precedes the first, a cycle, a first hop with
# no second hop, and a self-transfer joined to itself.
TWO_HOP_ROWS = [
    (B, 60_000, A, JUST_BELOW_THRESHOLD),
    (B, 60_000, C, 10),
    (B, 60_000, C, 0),
    (D, 50_000, None, None),
    (A, 5, B, 60_000),
    (A, 5, D, 50_000),
    (A, 5, A, 5),
]
HOP_COLUMNS = ("hop_1_recipient", "hop_1_amount", "hop_2_recipient", "hop_2_amount")


@pytest.mark.parametrize("limit", [2, 5, 20])
def test_limited_trail_is_prefix_of_full_trail(transfers, entities, limit):
    assert (
        values(
            trails.trace_two_hop(transfers, entities, UNNORMALIZED_A, limit),
            *HOP_COLUMNS,
        )
        == TWO_HOP_ROWS[:limit]
    )


def test_full_trail_matches_aggregated_path_counts(transfers):
    paths = values(trails.trace_all_paths(transfers, UNNORMALIZED_A), *HOP_COLUMNS)
    assert len(paths) == len(TWO_HOP_ROWS) and set(paths) == set(TWO_HOP_ROWS)
    assert sum(
        values(
            trails.aggregate_trail_destinations(transfers, UNNORMALIZED_A), "path_count"
        )
    ) == len(TWO_HOP_ROWS)


def test_trail_report_shows_dash_for_zero_or_missing_second_hop(transfers, entities):
    report_df = reports.trail_report(trails.trace_two_hop(transfers, entities, A))
    assert values(report_df)[2:4] == [
        (3, A_LABEL, B, "$60,000.00", C, "—"),
        (4, A_LABEL, D, "$50,000.00", MISSING_ADDRESS_LABEL, "—"),
    ]


def test_trail_is_empty_for_wallet_without_outgoing_transfers(transfers, entities):
    assert trails.trace_two_hop(transfers, entities, D).isEmpty()
