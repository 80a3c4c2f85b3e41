"""Scalability tests on inputs where a naive join does quadratic work for very little output."""

import random
from fractions import Fraction
from itertools import combinations
from unittest.mock import Mock, patch

import pytest
from pyspark.sql import functions as F

from ledgertide.operators import fifo, laundering, similarity
from ledgertide.plans import joins
from tests.builders import address, make_dataframe, make_transfer, values


@pytest.fixture
def nobody(spark):
    return make_dataframe(spark, "known_entities")


def count_candidate_pairs(join_spy) -> int:
    """Count the rows produced by the recorded `tiled_join` calls, before any filtering."""
    return sum(joins.tiled_join(*call.args).count() for call in join_spy.call_args_list)


def test_tiled_join_distributes_skewed_key_across_partitions(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(300).withColumn("key", F.lit(1))
    with patch.object(joins, "TILE_ROWS", 30):
        pairs = joins.tiled_join(df, df.toDF("other", "key"), ["key"])
    partition_sizes = values(pairs.groupBy(F.spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == pairs.distinct().count() == 300**2
    assert max(partition_sizes) < 300**2 / 4


def test_fifo_matching_stays_linear_when_many_receipts_are_spent_in_one_block(spark):
    wallet = address(1)
    num_receipts = 2_000
    num_payments = 10_000
    rows = [
        make_transfer(1024 * n, 0, address(2), wallet, 5) for n in range(num_receipts)
    ]
    rows += [
        make_transfer(5_000_000, n, wallet, address(3), 1) for n in range(num_payments)
    ]
    with patch.object(fifo, "_overlay", wraps=fifo._overlay) as overlay_spy:
        matches = fifo.match_payments_fifo(
            make_dataframe(spark, "token_transfers", rows)
        )
    wallet_matches = values(
        matches.filter(F.col("wallet_address") == wallet), "out_log_index", "in_block"
    )
    assert sorted(wallet_matches) == [(n, 1024 * (n // 5)) for n in range(num_payments)]
    assert overlay_spy.call_args.args[0].count() < 3 * len(rows)


@patch.object(laundering, "release", Mock())
def test_layering_join_prunes_payments_outside_block_and_amount_bounds(spark, nobody):
    too_early, too_late = (100, 99_000), (127, 99_000)
    rows = []
    for hub, (block, amount) in enumerate(
        [too_early, too_late, (102, 89_999), (102, 100_001)]
    ):
        for n in range(1000 * hub, 1000 * hub + 1000):
            rows.append(make_transfer(101, n, address(8), address(hub), 100_000))
            rows.append(make_transfer(block, n, address(hub), address(9), amount))
    with patch.object(laundering, "tiled_join", wraps=joins.tiled_join) as join_spy:
        assert laundering.find_layering_paths(
            make_dataframe(spark, "token_transfers", rows), nobody
        ).isEmpty()
    assert count_candidate_pairs(join_spy) == 0


@pytest.mark.parametrize("least", [0.35, 0.6])
def test_similar_wallets_match_brute_force_jaccard_across_set_sizes(
    spark, nobody, least
):
    rng, recipient_sets = random.Random(8), []
    for size in [*range(5, 40, 2), 60, 70, 110]:
        pool = rng.sample(range(1000, 1200), size + size // 3)
        recipient_sets += [
            set(rng.sample(pool, rng.randint(size * 3 // 4, len(pool))))
            for _ in range(8)
        ]
    rows = [
        make_transfer(wallet, recipient, address(wallet), address(recipient), 1)
        for wallet, recipients in enumerate(recipient_sets)
        for recipient in recipients
    ]
    result_df = similarity.find_similar_wallets(
        make_dataframe(spark, "token_transfers", rows), nobody, least
    )
    assert sorted(values(result_df, "wallet_a", "wallet_b", "shared_count")) == [
        (address(a), address(b), len(set_a & set_b))
        for (a, set_a), (b, set_b) in combinations(enumerate(recipient_sets), 2)
        if min(len(set_a), len(set_b)) >= 5
        and Fraction(len(set_a & set_b), len(set_a | set_b)) >= Fraction(str(least))
    ]


def test_similarity_join_limits_candidate_pairs_for_popular_recipients(spark, nobody):
    rng, num_wallets = random.Random(9), 8_000
    rows = [
        make_transfer(wallet, recipient, address(1000 + wallet), address(recipient), 1)
        for wallet in range(num_wallets)
        for recipient in rng.sample(range(100), 8)
    ]
    with patch.object(similarity, "tiled_join", wraps=joins.tiled_join) as join_spy:
        similarity.find_similar_wallets(
            make_dataframe(spark, "token_transfers", rows), nobody
        )
    assert count_candidate_pairs(join_spy) < 25 * num_wallets
