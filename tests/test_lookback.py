"""Tests for rescreening historical transfers after entity registry updates."""

from unittest.mock import patch

import pytest

from ledgertide.operators import registry
from ledgertide.plans import joins
from tests.builders import address, make_dataframe, make_transfer, values

FLAGGED, REMOVED, BLANKED, MOVED, RELENTED, WALLET = map(address, range(10, 16))

ENTITY_LABELS = [
    (REMOVED, "A", "mixer"),
    (BLANKED, "B", "theft"),
    (MOVED, "C", "mixer"),
]
LABEL_EDITS = [
    (1, f"\u00a0{FLAGGED.upper()} ", 100, False, "D", "sanctioned"),
    (2, FLAGGED, 50, True, None, None),
    (3, FLAGGED, 200, False, None, "dex"),
    (4, REMOVED, 100, True, "A", "mixer"),
    (5, BLANKED, 100, False, "B", None),
    (6, MOVED, 100, False, "C", "theft"),
    (7, RELENTED, 100, False, "E", "theft"),
    (8, RELENTED, 100, False, "E", "Theft"),
]


@pytest.fixture
def changes(spark):
    entities = make_dataframe(spark, "known_entities", ENTITY_LABELS)
    updates = LABEL_EDITS * 2
    return registry.detect_risk_changes(
        entities, make_dataframe(spark, "entity_updates", updates)
    )


def test_reports_change_only_when_latest_valid_update_flips_risk_status(changes):
    assert sorted(values(changes, "changed_address", "risk_change", "update_id")) == [
        (FLAGGED, "flagged", 1),
        (REMOVED, "cleared", 4),
        (BLANKED, "cleared", 5),
    ]


@pytest.mark.parametrize("broadcast_limit", [joins.BROADCAST_LIMIT_BYTES, -1])
def test_sent_and_received_totals_are_relative_to_affected_wallet(
    spark, configure, changes, broadcast_limit
):
    rows = [
        make_transfer(99, 0, WALLET, FLAGGED, 5),
        make_transfer(100, 0, FLAGGED, WALLET, 7),
        make_transfer(100, 0, FLAGGED, WALLET, 7),
        make_transfer(101, 0, FLAGGED, FLAGGED, 9),
        make_transfer(102, 0, WALLET, BLANKED, 0),
        make_transfer(1, 0, REMOVED, FLAGGED, 3),
    ]
    configure({"spark.sql.autoBroadcastJoinThreshold": str(broadcast_limit)})
    with patch.object(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit):
        affected = registry.find_affected_wallets(
            make_dataframe(spark, "token_transfers", rows), changes
        )
    assert sorted(values(affected)) == [
        (FLAGGED, REMOVED, "flagged", 1, 1, 3, 0, 0),
        (FLAGGED, WALLET, "flagged", 1, 2, 5, 7, 7),
        (REMOVED, FLAGGED, "cleared", 4, 1, 0, 3, 0),
    ]
