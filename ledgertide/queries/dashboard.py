"""Dashboard queries for overview KPIs, leaderboards and whale transfers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgertide.jobs.dashboard import (
    get_headline_metrics,
    ingest_landing_files,
    publish_dashboard,
)
from ledgertide.jobs.maintenance import import_tables, land_feed
from ledgertide.operators import gas, overview, reports
from ledgertide.plans.concurrency import run_concurrently
from ledgertide.plans.joins import union_by_name
from ledgertide.queries.defaults import (
    EXCHANGE_WALLET,
    TOKEN,
    TRADING_DESK,
    resolve_output_dir,
)
from ledgertide.settings import WHALE_THRESHOLD, Token
from ledgertide.sources.dataset import Dataset
from ledgertide.sources.warehouse import Warehouse

SENDER_ACTIVITY_SQL = """
    WITH sent AS (
        SELECT * FROM (
            SELECT 'eth_transactions' AS table_name, from_address, block_number
            FROM eth_transactions
            UNION ALL
            SELECT 'token_transfers', from_address, block_number FROM token_transfers
        )
        WHERE from_address = lower(?) AND block_number >= ?
    )
    SELECT table_name, count(block_number) AS row_count, max(block_number) AS last_block
    FROM (
        SELECT table_name, block_number FROM sent
        UNION ALL
        VALUES ('eth_transactions', NULL), ('token_transfers', NULL)
    )
    GROUP BY table_name
"""


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    address: str = TRADING_DESK,
    token: Token = TOKEN,
    output: str | None = None,
) -> DataFrame:
    """Ingest the feed into copies of the tables, publish all panels and return headline metrics."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, resolve_output_dir(spark, output))
    run_concurrently(
        spark,
        lambda: ingest_landing_files(land_feed(data, warehouse), warehouse, token),
        lambda: import_tables(data, warehouse),
    )
    return get_headline_metrics(publish_dashboard(warehouse, data.entities, address))


def ecosystem_kpis(
    spark: SparkSession, data_dir: str, threshold: float = WHALE_THRESHOLD
) -> DataFrame:
    """Return transaction, transfer, volume and whale alert totals, both raw and formatted."""
    data = Dataset(spark, data_dir)
    return reports.format_kpi_report(
        overview.ecosystem_kpis(data.transactions, data.transfers, threshold)
    )


def stored_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored transaction and transfer counts, and the volume rounded to cents."""
    data = Dataset(spark, data_dir)
    return overview.stored_totals(data.transactions, data.transfers)


def transaction_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored transactions without reading the transfers table."""
    return overview.transaction_count(Dataset(spark, data_dir).transactions)


def transfer_totals(
    spark: SparkSession, data_dir: str, round_to: int | None = None
) -> DataFrame:
    """Return the stored transfer count and volume, which is exact unless `round_to` is given."""
    return overview.transfer_totals(Dataset(spark, data_dir).transfers, round_to)


def whale_count(
    spark: SparkSession, data_dir: str, threshold: float = WHALE_THRESHOLD
) -> DataFrame:
    """Count the whale alerts raised at the given threshold."""
    return overview.whale_count(Dataset(spark, data_dir).transfers, threshold)


def recent_block_stats(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Return the transaction count and mean gas price for each of the latest blocks."""
    return overview.recent_block_stats(Dataset(spark, data_dir).transactions, limit)


def top_senders(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the top wallets by USDT volume sent."""
    data = Dataset(spark, data_dir)
    return reports.format_sender_report(
        overview.top_senders(data.transfers, data.entities, limit)
    )


def top_gas_consumers(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the top wallets by mean gas price paid."""
    data = Dataset(spark, data_dir)
    return reports.format_gas_report(
        overview.top_gas_consumers(data.transactions, data.entities, limit)
    )


def largest_transfers(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return the largest stored transfers."""
    return overview.largest_transfers(Dataset(spark, data_dir).transfers, limit)


def whale_feed(
    spark: SparkSession, data_dir: str, threshold: float = WHALE_THRESHOLD
) -> DataFrame:
    """Return all whale transfers with sender and recipient labels, newest and largest first."""
    data = Dataset(spark, data_dir)
    return reports.format_whale_report(
        overview.whale_feed(data.transfers, data.entities, threshold)
    )


def daily_ecosystem_kpis(
    spark: SparkSession, data_dir: str, threshold: float = WHALE_THRESHOLD
) -> DataFrame:
    """Compute the overview KPIs per day, plus mean gas price and active wallet count."""
    data = Dataset(spark, data_dir)
    return overview.compute_daily_kpis(
        data.transactions, data.transfers, data.headers, threshold
    )


def transfer_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transfer count, volume and sender count per transfer size bucket."""
    return overview.compute_size_histogram(Dataset(spark, data_dir).transfers)


def gas_volatility(
    spark: SparkSession, data_dir: str, trend_length: int = 20
) -> DataFrame:
    """Compute the gas price level, dispersion and recent trend for each block."""
    return gas.compute_gas_volatility(
        Dataset(spark, data_dir).transactions, trend_length
    )


def gas_price_outliers(
    spark: SparkSession, data_dir: str, factor: int = 5
) -> DataFrame:
    """Find transactions with a far higher gas price than the rest of their block."""
    return gas.find_gas_price_outliers(Dataset(spark, data_dir).transactions, factor)


def parameterized_sql(
    spark: SparkSession,
    data_dir: str,
    address: str = EXCHANGE_WALLET,
    first_block: int = 19_000_000,
    output: str | None = None,
) -> DataFrame:
    """Query a sender's activity with parameterized SQL in both a loaded and an empty warehouse."""
    output_dir = resolve_output_dir(spark, output)
    import_tables(Dataset(spark, data_dir), Warehouse(spark, f"{output_dir}/loaded"))

    def query_sender_activity(root_name: str) -> DataFrame:
        dataset = Dataset(spark, f"{output_dir}/{root_name}")
        activity = dataset.sql(SENDER_ACTIVITY_SQL, [address, first_block])
        return activity.select(F.lit(root_name).alias("root_name"), "*")

    return union_by_name(
        query_sender_activity("loaded"), query_sender_activity("empty")
    )
