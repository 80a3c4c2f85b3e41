"""Approximate metrics computed from sketches."""

from pyspark.sql import DataFrame, SparkSession

from ledgertide.operators import estimates
from ledgertide.queries.defaults import resolve_output_dir
from ledgertide.sources.dataset import Dataset
from ledgertide.sources.tables import publish


def approx_active_wallets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish daily wallet sketches, and estimate daily and 30-day active wallets from them."""
    data = Dataset(spark, data_dir)
    sketches = estimates.wallet_sketches(
        data.transactions, data.transfers, data.headers
    )
    stored_sketches = publish(
        sketches, f"{resolve_output_dir(spark, output)}/wallet_sketches"
    )
    return estimates.estimate_rolling_active_wallets(stored_sketches)


def approx_gas_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily gas price quantiles."""
    data = Dataset(spark, data_dir)
    return estimates.estimate_gas_quantiles(data.transactions, data.headers)


def approx_busy_routes(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the heavy-hitter sender-recipient pairs by share of all transfers."""
    return estimates.find_frequent_routes(Dataset(spark, data_dir).transfers, min_share)
