"""Streaming queries that update a live table from the available files and return its contents.

Rerunning a query with the same `output` resumes from its checkpoint and reads only new files.
With `drain=False`, the query keeps processing incoming files until it is stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgertide.jobs.maintenance import land_feed
from ledgertide.queries.defaults import TOKEN, resolve_output_dir
from ledgertide.settings import Token
from ledgertide.sources.dataset import Dataset
from ledgertide.sources.warehouse import Warehouse
from ledgertide.streaming import alerts, totals
from ledgertide.streaming.ingestion import LiveTransfers
from ledgertide.streaming.monitor import StoreMonitor
from ledgertide.streaming.windows import LiveVolumeWindows


def live_store_monitoring(
    spark: SparkSession, data_dir: str, token: Token = TOKEN, output: str | None = None
) -> DataFrame:
    """Ingest the landing files, update the live views from the stored tables and return them."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, resolve_output_dir(spark, output))
    monitor = StoreMonitor(warehouse)
    monitor.start(
        land_feed(data, warehouse), data.entities, token, drain=True
    ).awaitTermination()
    return monitor.panels()


def whale_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None, drain: bool = True
) -> DataFrame:
    """Emit an alert message for each whale transfer."""
    live_table = alerts.LiveWhaleAlerts(spark, resolve_output_dir(spark, output))
    live_table.start(
        Dataset(spark, data_dir).stream("token_transfers"), drain
    ).awaitTermination()
    return live_table.read()


def stream_risky_contacts(
    spark: SparkSession, data_dir: str, output: str | None = None, drain: bool = True
) -> DataFrame:
    """Emit deduplicated transfers to or from mixers, sanctioned wallets and theft addresses."""
    data = Dataset(spark, data_dir)
    live_table = alerts.LiveRiskyContacts(spark, resolve_output_dir(spark, output))
    live_table.start(
        data.stream("token_transfers"), data.entities, drain
    ).awaitTermination()
    return live_table.read()


def stream_whale_incidents(
    spark: SparkSession, data_dir: str, output: str | None = None, drain: bool = True
) -> DataFrame:
    """Sessionize each sender's closely spaced whale alerts into incidents."""
    live_table = alerts.LiveIncidents(spark, resolve_output_dir(spark, output))
    live_table.start(
        Dataset(spark, data_dir).stream("token_transfers"), drain
    ).awaitTermination()
    return live_table.read()


def stream_whale_context(
    spark: SparkSession, data_dir: str, output: str | None = None, drain: bool = True
) -> DataFrame:
    """Enrich whale transfers with the initiator and gas price of their transactions."""
    data = Dataset(spark, data_dir)
    live_table = alerts.LiveWhaleContext(spark, resolve_output_dir(spark, output))
    transfers = data.stream("token_transfers")
    transactions = data.stream("eth_transactions")
    live_table.start(transfers, transactions, drain).awaitTermination()
    return live_table.read()


def stream_ecosystem_kpis(
    spark: SparkSession, data_dir: str, output: str | None = None, drain: bool = True
) -> DataFrame:
    """Maintain the four overview KPIs."""
    data = Dataset(spark, data_dir)
    live_table = totals.LiveKpis(spark, resolve_output_dir(spark, output))
    transactions = data.stream("eth_transactions")
    transfers = data.stream("token_transfers")
    live_table.start(transactions, transfers, drain).awaitTermination()
    return live_table.read()


def stream_block_stats(
    spark: SparkSession, data_dir: str, output: str | None = None, drain: bool = True
) -> DataFrame:
    """Maintain the transaction count and gas price statistics per block."""
    live_table = totals.LiveBlockStats(spark, resolve_output_dir(spark, output))
    live_table.start(
        Dataset(spark, data_dir).stream("eth_transactions"), drain
    ).awaitTermination()
    return live_table.read()


def stream_top_senders(
    spark: SparkSession, data_dir: str, output: str | None = None, drain: bool = True
) -> DataFrame:
    """Maintain a leaderboard of the top ten senders by volume."""
    data = Dataset(spark, data_dir)
    live_table = totals.LiveTopSenders(spark, resolve_output_dir(spark, output))
    live_table.start(
        data.stream("token_transfers"), data.entities, drain
    ).awaitTermination()
    return live_table.read()


def stream_wallet_balances(
    spark: SparkSession, data_dir: str, output: str | None = None, drain: bool = True
) -> DataFrame:
    """Maintain each wallet's net balance, counting every transfer exactly once."""
    live_table = totals.LiveBalances(spark, resolve_output_dir(spark, output))
    live_table.start(
        Dataset(spark, data_dir).stream("token_transfers"), drain
    ).awaitTermination()
    return live_table.read()


def stream_block_upsert(
    spark: SparkSession,
    data_dir: str,
    token: Token = TOKEN,
    output: str | None = None,
    drain: bool = True,
) -> DataFrame:
    """Upsert the feed's transfers, removing duplicates and replacing reorged blocks."""
    live_table = LiveTransfers(spark, resolve_output_dir(spark, output), token)
    live_table.start(
        Dataset(spark, data_dir).stream("block_feed"), drain
    ).awaitTermination()
    return live_table.read()


def stream_volume_windows(
    spark: SparkSession,
    data_dir: str,
    token: Token = TOKEN,
    output: str | None = None,
    drain: bool = True,
) -> DataFrame:
    """Aggregate the feed's volume and whale activity over ten-minute sliding windows."""
    live_table = LiveVolumeWindows(spark, resolve_output_dir(spark, output), token)
    live_table.start(
        Dataset(spark, data_dir).stream("block_feed"), drain
    ).awaitTermination()
    return live_table.read()
