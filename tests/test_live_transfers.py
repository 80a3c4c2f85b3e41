"""Tests for the streaming transfers upsert, which selects each block's latest delivery without shuffling logs."""

from contextlib import nullcontext
from unittest.mock import patch

import pytest

from ledgertide.plans import joins
from ledgertide.plans.staging import cached
from ledgertide.queries import live
from tests.builders import (
    make_delivery,
    make_block_payload,
    make_raw_log,
    values,
    write_tables,
)


def make_block_delivery(delivery_id: int, block_number: int, *amounts: int) -> tuple:
    logs = [make_raw_log(index, amount) for index, amount in enumerate(amounts)]
    return make_delivery(
        delivery_id, block_number, make_block_payload(block_number, logs=logs)
    )


def upsert(spark, tmp_path, *feeds: list):
    for feed in feeds:
        input_dir = write_tables(tmp_path / "arrivals", {"block_feed": feed})
    return live.stream_block_upsert(spark, input_dir, output=str(tmp_path / "output"))


def test_batch_writes_one_file_per_bucket(spark, tmp_path):
    feed = [
        make_block_delivery(n, n, 1)
        for start in (0, 10_000)
        for n in range(start + 1, start + 21)
    ]
    table = upsert(spark, tmp_path, feed[::2], feed[1::2])
    assert table.count() == 40 and len(table.inputFiles()) == 2


@pytest.mark.parametrize("broadcasts", [True, False])
def test_upsert_keeps_latest_valid_delivery_per_block(
    spark, tmp_path, configure, broadcasts
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    duplicate = make_block_delivery(5, 1, 7, 8)
    without_id = (None, *make_block_delivery(0, 2, 3)[1:])
    failed = [
        make_delivery(8, 1, None),
        make_delivery(9, 1, make_block_payload(1, logs=None)),
    ]
    first_feeds = [*failed, duplicate, duplicate, make_block_delivery(1, 3, 2)], [
        make_block_delivery(4, 1, 6),
        duplicate,
        without_id,
    ]
    second_feed = [
        *failed,
        duplicate,
        make_block_delivery(6, 3),
        make_block_delivery(2, 1, 4),
        make_block_delivery(7, 4, 9),
    ]
    with nullcontext() if broadcasts else patch.object(joins, "BROADCAST_LIMIT_IDS", 0):
        assert upsert(spark, tmp_path, []).isEmpty()
        table = upsert(spark, tmp_path, *first_feeds)
        assert sorted(values(table, "block_number", "amount")) == [
            (1, 7),
            (1, 8),
            (2, 3),
            (3, 2),
        ]
        table = upsert(spark, tmp_path, second_feed)
        assert sorted(values(table, "block_number", "amount")) == [
            (1, 7),
            (1, 8),
            (2, 3),
            (4, 9),
        ]


@patch.object(joins, "BROADCAST_LIMIT_IDS", 3)
@pytest.mark.parametrize("count", [3, 4])
def test_broadcasts_ids_only_when_batch_is_within_row_limit(spark, count):
    with cached(spark.range(9).filter(f"id < {count}")) as df:
        assert df.count() == count
        assert (joins.broadcast_ids_if_small(df, among=df) is not df) == (count == 3)
