"""Tests for model accuracy on held-out data and for data leakage."""

import itertools
import math
import random
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgertide.jobs.scoring import score_with_saved_model
from ledgertide.models import anomalies, gas_forecast, illicit, segments
from ledgertide.operators.communities import detect_wallet_communities
from ledgertide.queries import learning, networks
from ledgertide.queries.definitions import with_shared_tables
from ledgertide.sources.dataset import Dataset
from ledgertide.sources.tables import read_published
from tests.builders import (
    address,
    make_dataframe,
    utc_datetime,
    make_transaction,
    make_transfer,
    values,
)
from tests.comparing import assert_matches_sql, connect_duckdb


def test_illicit_model_meets_auc_threshold_and_can_be_reloaded(
    spark, sample_dir, tmp_path
):
    scores = learning.illicit_wallet_scores(spark, sample_dir, str(tmp_path)).collect()
    held_out = [row for row in scores if row.data_split == "test"]
    positive_scores, negative_scores = (
        np.array([row.illicit_score for row in held_out if row.verdict is verdict])
        for verdict in (True, False)
    )
    auc = np.mean(np.sign(positive_scores[:, None] - negative_scores) + 1) / 2
    assert auc >= 0.8
    metrics_df = read_published(spark, str(tmp_path / "illicit_model")).drop("saved_as")
    assert values(metrics_df) == [
        (len(positive_scores), len(negative_scores), pytest.approx(auc))
    ]

    rescored = dict(
        values(score_with_saved_model(Dataset(spark, sample_dir), str(tmp_path)))
    )
    assert rescored == {row.wallet_address: row.illicit_score for row in scores}


def test_held_out_labels_do_not_leak_into_scores(spark, tangled_dir):
    dataset = Dataset(spark, tangled_dir)
    features = illicit.build_wallet_features(
        dataset.transfers, dataset.transactions, dataset.entities
    )
    is_held_out = F.substring("address", -1, 1).isin(*illicit.TEST_SPLIT_DIGITS)
    flipped_verdicts = dataset.verdicts.withColumn(
        "is_illicit", F.col("is_illicit") != is_held_out
    )
    baseline_scores, flipped_scores = (
        dict(
            values(
                illicit.train(features, verdicts).scores,
                "wallet_address",
                "illicit_score",
            )
        )
        for verdicts in (dataset.verdicts, flipped_verdicts)
    )
    assert baseline_scores == flipped_scores
    assert all(0 <= score <= 1 for score in baseline_scores.values())


def test_keeps_latest_non_null_verdict(spark):
    wallet = address(0xAB)
    verdicts = [
        (9, wallet, False, utc_datetime(1)),
        (1, wallet, False, utc_datetime(2)),
        (2, wallet.upper(), True, utc_datetime(2)),
        (3, wallet, None, utc_datetime(3)),
    ]
    latest = illicit.get_latest_verdicts(
        make_dataframe(spark, "wallet_reviews", verdicts)
    )
    assert values(latest) == [(wallet, True)]


def test_segments_are_compact_and_centroids_are_published(spark, sample_dir, tmp_path):
    result = learning.wallet_segments(spark, sample_dir, str(tmp_path))
    features_sql = """SELECT wallet_address, count(*) FILTER (is_sender) AS sent_count,
                        count(*) FILTER (NOT is_sender) AS received_count,
                        sum(sent) AS usdt_sent, sum(received) AS usdt_received
                 FROM legs GROUP BY ALL"""
    assert_matches_sql(
        result.drop("segment_id"), sample_dir, with_shared_tables(features_sql)
    )

    rows = np.array([row[1:] for row in result.collect()], dtype=float)
    points, labels = np.log1p(rows[:, :4]), rows[:, 4].astype(int)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(8)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.95
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.3 * (points**2).sum()
    )
    assert sorted(values(read_published(spark, str(tmp_path / "segments")))) == [
        (segment, np.sum(labels == segment), pytest.approx(centroids[segment]))
        for segment in range(8)
    ]


def test_segmentation_handles_fewer_distinct_points_than_clusters(spark):
    rows = [make_transfer(1, n, address(n), address(100 + n), 5) for n in range(4)]
    result = segments.segment_wallets(make_dataframe(spark, "token_transfers", rows))
    assert values(result.segments, "wallet_count") == [4, 4]


def test_gas_forecast_beats_previous_block_baseline(spark, sample_dir, tmp_path):
    forecasts = learning.gas_price_forecast(spark, sample_dir, str(tmp_path))
    held_out_sql = """SELECT block_number, avg(gas_price_gwei) AS actual_gas,
                         lag(avg(gas_price_gwei)) OVER (ORDER BY block_number) AS previous_gas
                  FROM transactions GROUP BY block_number
                  QUALIFY row_number() OVER (ORDER BY block_number)
                      > ceil(0.8 * count(*) OVER ())"""
    assert_matches_sql(
        forecasts.drop("predicted_gas"), sample_dir, with_shared_tables(held_out_sql)
    )

    _, actual, previous, predicted = np.array(forecasts.collect()).T
    mean_abs_errors = (
        np.abs(predicted - actual).mean(),
        np.abs(previous - actual).mean(),
    )
    assert mean_abs_errors[0] < 0.9 * mean_abs_errors[1]
    (report,) = values(read_published(spark, str(tmp_path / "forecast_errors")))
    assert report == pytest.approx((len(actual), *mean_abs_errors))


def forecast_gas_prices(spark, prices: list[int]) -> dict[int, float]:
    rows = [
        make_transaction(500 * n, 0, address(1), None, 0, price)
        for n, price in enumerate(prices)
    ]
    forecasts = gas_forecast.forecast_gas_prices(
        make_dataframe(spark, "eth_transactions", rows)
    )
    return {
        block // 500: gas
        for block, gas in values(forecasts, "block_number", "predicted_gas")
    }


def test_gas_forecast_has_no_lookahead_bias(spark):
    prices = random.Random(2).choices(range(20, 40), k=30)
    baseline = forecast_gas_prices(spark, prices)
    perturbed = forecast_gas_prices(spark, prices[:27] + [10**12, 0, 10**12])
    assert sorted(baseline) == list(range(24, 30))
    assert all(
        perturbed[block] == pytest.approx(baseline[block], rel=1e-12)
        for block in range(24, 28)
    )
    assert all(math.isfinite(gas) and gas >= 0 for gas in perturbed.values())


def test_constant_prices_yield_constant_forecast(spark):
    assert forecast_gas_prices(spark, [7] * 5) == {4: pytest.approx(7)}


def test_injected_anomalies_rank_highest_with_expected_reasons(spark):
    rng = random.Random(4)
    wallets = [address(number) for number in range(20)]
    transfers = [
        make_transfer(n, 0, *rng.sample(wallets, 2), rng.randint(80, 200))
        for n in range(600)
    ]
    transfers[100] = transfers[100]._replace(amount=Decimal(9_000_000))
    transactions = [
        make_transaction(n, index, wallets[0], None)
        for n in range(600)
        for index in range(4)
    ]
    transactions[800] = transactions[800]._replace(gas_price_gwei=Decimal(900))
    scores = anomalies.compute_anomaly_scores(
        make_dataframe(spark, "token_transfers", transfers + transfers[:50]),
        make_dataframe(spark, "eth_transactions", transactions),
        make_dataframe(spark, "known_entities"),
    )
    ranked = values(
        scores.orderBy(F.desc("anomaly_score")), "block_number", "main_reason"
    )
    assert len(ranked) == len(transfers)
    assert ranked[0][0] == 100 and ranked[0][1].startswith("amount")
    assert ranked[1] == (200, "gas_premium")


def test_detects_planted_communities_despite_bridge_edges_and_shared_exchange(spark):
    cliques = [
        [address(100 * clique + member) for member in range(1, 7)]
        for clique in range(5)
    ]
    exchange = address(0xE000)
    isolated_wallet = address(0xF000)
    edges = [
        edge for clique in cliques for edge in itertools.combinations(clique, 2)
    ] * 2
    edges += [(left[0], right[1]) for left, right in itertools.pairwise(cliques)]
    edges += [
        (wallet, exchange) for wallet in [isolated_wallet, *itertools.chain(*cliques)]
    ] * 9
    result = detect_wallet_communities(
        make_dataframe(
            spark,
            "token_transfers",
            [make_transfer(1, n, *edge, 5) for n, edge in enumerate(edges)],
        ),
        make_dataframe(spark, "known_entities", [(exchange, "Exchange", "exchange")]),
    ).collect()
    expected = {wallet: (clique[0], 6) for clique in cliques for wallet in clique}
    assert {row[0]: row[1:3] for row in result} == {
        **expected,
        isolated_wallet: (isolated_wallet, 1),
    }
    assert all(
        row.internal_share > 0.95
        for row in result
        if row.wallet_address != isolated_wallet
    )


def test_sample_communities_have_high_modularity(spark, sample_dir):
    result = networks.wallet_communities(spark, sample_dir)
    community_by_wallet = dict(values(result, "wallet_address", "community_id"))
    with connect_duckdb(sample_dir) as connection:
        sql = with_shared_tables(
            "SELECT from_address, to_address FROM unlisted_payments"
        )
        edges = [
            [community_by_wallet[wallet] for wallet in edge]
            for edge in connection.sql(sql).fetchall()
        ]
    internal_share = sum(src == dst for src, dst in edges) / len(edges)
    community_degrees = Counter(itertools.chain(*edges))
    assert (
        internal_share
        - sum(
            (degree / community_degrees.total()) ** 2
            for degree in community_degrees.values()
        )
        > 0.7
    )
