"""Jobs that publish the dashboard tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgertide.functions.amounts import is_whale
from ledgertide.operators import overview, reports, trails, wallets
from ledgertide.plans.concurrency import run_concurrently
from ledgertide.plans.joins import union_by_name
from ledgertide.plans.staging import release, stage
from ledgertide.settings import MAINNET_USDT, Token
from ledgertide.sources.landing import stream_landing
from ledgertide.sources.tables import BlockTable, publish
from ledgertide.sources.warehouse import Warehouse
from ledgertide.streaming.ingestion import start_ingestion

_WHALE_FEED_SCHEMA = """
    block_number bigint, usdt_amount decimal(38,6), from_address string, to_address string,
    tx_hash string, from_entity string, to_entity string, amount_text string"""
_RECENT_BLOCK_COUNT = 20


def _publish_tables(
    tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    spark = next(iter(tables.values())).sparkSession
    write_tasks = (
        partial(publish, df, f"{folder}/{name}") for name, df in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, *write_tasks), strict=True))


def publish_profile(
    transactions: DataFrame,
    transfers: DataFrame,
    entities: DataFrame,
    address: str,
    folder: str,
    staged: bool = False,
) -> dict[str, DataFrame]:
    """Publish `eth_history`, `token_history` and `profile` for an address under `folder`.

    `address` may be raw user input. Set `staged` if `transfers` is already the staged output of
    `filter_wallet_transfers` for that address.
    """
    eth_history = wallets.eth_history(transactions, entities, address)
    token_history = reports.format_history_report(
        wallets.token_history(transfers, entities, address, staged)
    )
    published = _publish_tables(
        {"eth_history": eth_history, "token_history": token_history}, folder
    )
    profile = wallets.summarize_histories(*published.values(), entities, address)
    return {**published, "profile": publish(profile, f"{folder}/profile")}


def compute_wallet_totals(
    transactions: DataFrame, transfers: DataFrame
) -> list[DataFrame]:
    """Aggregate both tables by sender and stage the results, scanning each table once."""
    senders = overview.aggregate_by_sender(
        transfers, F.count_if(is_whale()).alias("whales")
    )
    totals = overview.aggregate_by_gas_payer(transactions), senders
    return run_concurrently(
        transfers.sparkSession, *(partial(stage, df) for df in totals)
    )


def build_overview_panels(
    payers: DataFrame, senders: DataFrame, entities: DataFrame
) -> dict[str, DataFrame]:
    """Build the KPIs and both leaderboards from the output of `compute_wallet_totals`."""
    return {
        "kpis": reports.format_kpi_report(
            overview.compute_kpis_from_totals(payers, senders)
        ),
        "top_senders": reports.format_sender_report(
            overview.rank_senders(senders, entities)
        ),
        "top_gas_consumers": reports.format_gas_report(
            overview.rank_gas_payers(payers, entities)
        ),
    }


def _read_latest_buckets(table: BlockTable, num_blocks: int) -> DataFrame:
    """Read enough buckets to cover the latest `num_blocks` blocks. One is usually enough."""
    bucket_starts = table.bucket_starts()
    num_buckets = 1
    while num_buckets < len(bucket_starts):
        df = table.read_range(bucket_starts[-num_buckets], None)
        # Every bucket contains at least one block.
        if (
            num_buckets >= num_blocks
            or len(df.select("block_number").distinct().take(num_blocks)) == num_blocks
        ):
            return df
        num_buckets *= 2
    return table.read()


def _publish_whale_feed(
    transfers: BlockTable, entities: DataFrame, path: str
) -> DataFrame:
    """Refresh the whale feed's buckets that have new transfers, or all if labels changed."""

    def build_feed(df: DataFrame) -> DataFrame:
        return reports.format_whale_report(
            overview.get_labelled_whale_transfers(df, entities)
        )

    (labels_hash,) = entities.agg(
        F.bit_xor(F.xxhash64("address", "entity_label"))
    ).first()
    table = BlockTable(transfers.spark, path, _WHALE_FEED_SCHEMA)
    table.derive_from(transfers, build_feed, recipe=f"labels {labels_hash}")
    return table.read()


def publish_dashboard(
    warehouse: Warehouse, entities: DataFrame, address: str
) -> dict[str, DataFrame]:
    """Publish all panels under `dashboard`, including a user-entered address's profile and trail."""
    spark = warehouse.spark
    folder = warehouse.path("dashboard")
    transactions, transfers = run_concurrently(
        spark, warehouse.transactions.read, warehouse.transfers.read
    )

    def publish_overview() -> dict[str, DataFrame]:
        totals = compute_wallet_totals(transactions, transfers)
        published = _publish_tables(build_overview_panels(*totals, entities), folder)
        release(*totals)
        return published

    def publish_trail(wallet_transfers: DataFrame) -> DataFrame:
        trail = reports.trail_report(
            trails.trace_two_hop(transfers, entities, address, own=wallet_transfers)
        )
        return publish(reports.with_trail_headings(trail), f"{folder}/trail")

    def publish_wallet() -> dict[str, DataFrame]:
        wallet_transfers = stage(wallets.filter_wallet_transfers(transfers, address))
        profile, trail = run_concurrently(
            spark,
            partial(
                publish_profile,
                transactions,
                wallet_transfers,
                entities,
                address,
                folder,
                staged=True,
            ),
            partial(publish_trail, wallet_transfers),
        )
        release(wallet_transfers)
        return {**profile, "trail": trail}

    def publish_recent_blocks() -> DataFrame:
        latest_transactions = _read_latest_buckets(
            warehouse.transactions, _RECENT_BLOCK_COUNT
        )
        block_stats = overview.recent_block_stats(
            latest_transactions, _RECENT_BLOCK_COUNT
        )
        return publish(block_stats, f"{folder}/recent_blocks")

    overview_panels, wallet_panels, recent_blocks, whale_feed = run_concurrently(
        spark,
        publish_overview,
        publish_wallet,
        publish_recent_blocks,
        partial(
            _publish_whale_feed, warehouse.transfers, entities, f"{folder}/whale_feed"
        ),
    )
    return {
        **overview_panels,
        **wallet_panels,
        "recent_blocks": recent_blocks,
        "whale_feed": whale_feed,
    }


def ingest_landing_files(
    landing_dir: str, warehouse: Warehouse, token: Token = MAINNET_USDT
) -> None:
    """Ingest the files added to the landing directory since the last run."""
    deliveries = stream_landing(warehouse.spark, landing_dir)
    start_ingestion(deliveries, warehouse, token=token, drain=True).awaitTermination()


def refresh_dashboard(
    landing_dir: str,
    warehouse: Warehouse,
    entities: DataFrame,
    address: str,
    token: Token = MAINNET_USDT,
) -> dict[str, DataFrame]:
    """Ingest the landing files added since the last run, then publish the panels."""
    ingest_landing_files(landing_dir, warehouse, token)
    return publish_dashboard(warehouse, entities, address)


def get_headline_metrics(panels: Mapping[str, DataFrame]) -> DataFrame:
    """Union the overview and leaderboard metrics into long format: (panel, item, figure)."""

    def select_metrics(
        df: DataFrame, panel: str, item_col: str, value_col: str, *extra_cols: str
    ) -> DataFrame:
        return df.select(
            F.lit(panel).alias("panel"),
            F.col(item_col).cast("string").alias("item"),
            F.col(value_col).cast("double").alias("figure"),
            *extra_cols,
        )

    kpi_cols = ("total_eth_txs", "total_usdt_txs", "total_usdt_vol", "total_alerts")
    kpis = panels["kpis"].select(*(F.col(name).cast("double") for name in kpi_cols))
    senders = panels["top_senders"]
    payers = panels["top_gas_consumers"]
    return union_by_name(
        select_metrics(
            kpis.unpivot([], kpi_cols, "name", "value"), "kpi", "name", "value"
        ),
        select_metrics(panels["recent_blocks"], "block", "block_number", "avg_gas"),
        select_metrics(
            senders, "sender", "wallet_address", "total_usdt_sent", "entity_label"
        ),
        select_metrics(payers, "gas", "wallet_address", "avg_gas_gwei", "entity_label"),
    )
