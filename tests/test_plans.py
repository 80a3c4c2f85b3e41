"""Tests for the physical plan properties that performance at scale depends on."""

import io
import re
from contextlib import redirect_stdout
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from ledgertide.jobs.dashboard import build_overview_panels, compute_wallet_totals
from ledgertide.jobs.maintenance import import_tables
from ledgertide.plans import joins, staging
from ledgertide.queries import compliance, dashboard, ingestion, trails, wallets
from ledgertide.queries.defaults import TRADING_DESK
from ledgertide.sources.dataset import Dataset
from ledgertide.sources.warehouse import Warehouse
from ledgertide.streaming.totals import LiveBlockStats

DISABLE_AUTO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def explain_plan(df, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def get_executed_plan(df) -> str:
    df.collect()
    return explain_plan(df, "simple").partition("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "query",
    [
        ingestion.flatten_transactions,
        ingestion.decode_transfers,
        ingestion.block_range_scan,
    ],
)
def test_decoding_parses_json_once_with_codegen_and_no_shuffle(
    spark, tangled_dir, query
):
    decoded_df = query(spark, tangled_dir)
    assert explain_plan(decoded_df).count("from_json(") == 1
    assert not re.search("Exchange|Python", explain_plan(decoded_df))
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", explain_plan(decoded_df, "codegen")
    )
    assert 0 < max(map(int, method_sizes)) < 8000


def test_top_senders_prunes_columns_and_avoids_full_sort(spark, tangled_dir):
    plan = explain_plan(dashboard.top_senders(spark, tangled_dir))
    assert "ReadSchema: struct<from_address:string,amount:decimal(38,6)>" in plan
    assert "TakeOrderedAndProject" in plan and "partial_sum" in plan


def test_whale_threshold_is_pushed_down(spark, tangled_dir):
    feed_df = dashboard.whale_feed(spark, tangled_dir)
    assert "GreaterThanOrEqual(amount,50000.000000)" in explain_plan(feed_df)


def test_address_filter_is_pushed_down_to_warehouse_scan(spark, tangled_dir, tmp_path):
    import_tables(
        Dataset(spark, tangled_dir),
        Warehouse(spark, str(tmp_path)),
        ["token_transfers"],
    )
    history_df = wallets.wallet_token_history(
        spark, str(tmp_path), f" {TRADING_DESK}\n"
    )
    assert f"Or(EqualTo(from_address,{TRADING_DESK.lower()})" in explain_plan(
        history_df
    )


def test_registry_is_broadcast_only_within_size_limit(spark, tangled_dir, configure):
    configure(DISABLE_AUTO_BROADCAST)
    assert "BroadcastHashJoin" in explain_plan(
        wallets.resolve_labels(spark, tangled_dir)
    )
    with patch.object(joins, "BROADCAST_LIMIT_BYTES", 10):
        assert "Broadcast" not in explain_plan(
            wallets.resolve_labels(spark, tangled_dir)
        )


@pytest.mark.parametrize(
    "query",
    [
        wallets.wallet_running_balance,
        wallets.wallet_amount_distribution,
        compliance.unusual_transfers,
        dashboard.gas_volatility,
    ],
)
def test_two_level_plans_scan_source_table_once(spark, tangled_dir, query):
    assert get_executed_plan(query(spark, tangled_dir)).count("FileScan") == 1


def test_net_flows_scan_each_table_once(spark, tangled_dir):
    assert (
        get_executed_plan(trails.transaction_net_flows(spark, tangled_dir)).count(
            "FileScan"
        )
        == 2
    )


def test_dashboard_kpis_and_leaderboards_share_one_scan_per_table(spark, tangled_dir):
    dataset = Dataset(spark, tangled_dir)
    with patch("ledgertide.jobs.dashboard.stage", wraps=staging.stage) as stage_spy:
        totals = compute_wallet_totals(dataset.transactions, dataset.transfers)
    scan_counts = [
        explain_plan(call.args[0], "simple").count("FileScan")
        for call in stage_spy.call_args_list
    ]
    assert scan_counts == [1, 1]
    for panel_df in build_overview_panels(*totals, dataset.entities).values():
        assert not re.search(
            "eth_transactions|token_transfers", " ".join(panel_df.inputFiles())
        )


def test_window_group_limit_is_applied_before_shuffle(spark, tangled_dir):
    plan = explain_plan(wallets.top_counterparties(spark, tangled_dir), "simple")
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_skewed_join_splits_hot_key_between_two_aggregations(spark, configure):
    configure(
        {
            **DISABLE_AUTO_BROADCAST,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        }
    )
    skewed_key = F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(-1)
    df = spark.range(20_000, numPartitions=8).withColumn("key", skewed_key)
    counts_df = df.groupBy("key").count()
    assert "skew=true" not in get_executed_plan(df.join(counts_df, "key").distinct())
    assert "skew=true" in get_executed_plan(
        joins.skewed_join(df, counts_df, "key").distinct()
    )


def test_stream_uses_rocksdb_state_store_without_changing_session_config(
    spark, tangled_dir, tmp_path
):
    transactions_df = Dataset(spark, tangled_dir).stream("eth_transactions")
    query = LiveBlockStats(spark, str(tmp_path)).start(transactions_df, drain=True)
    query.awaitTermination()
    assert "rocksdb" in query.lastProgress.json
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
