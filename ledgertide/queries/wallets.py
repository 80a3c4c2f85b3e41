"""Queries for wallet labels, histories and profiles."""

from pyspark.sql import DataFrame, SparkSession

from ledgertide.jobs.dashboard import publish_profile
from ledgertide.operators import labels, registry, wallets
from ledgertide.operators.reports import format_history_report
from ledgertide.queries.defaults import TRADING_DESK, resolve_output_dir
from ledgertide.settings import WHALE_THRESHOLD
from ledgertide.sources.dataset import Dataset
from ledgertide.sources.tables import publish


def resolve_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the entity label for every address in the analyst lookups."""
    dataset = Dataset(spark, data_dir)
    return labels.resolve_labels(
        dataset.lookups.select("lookup_id", "address_text"), dataset.entities
    )


def whale_labels_as_of(
    spark: SparkSession, data_dir: str, threshold: float = WHALE_THRESHOLD
) -> DataFrame:
    """Return each whale transfer with point-in-time labels for its sender and recipient."""
    dataset = Dataset(spark, data_dir)
    updates_df = dataset.entity_updates
    return registry.get_whale_labels_as_of(
        dataset.transfers, dataset.entities, updates_df, threshold
    )


def wallet_profile(
    spark: SparkSession,
    data_dir: str,
    address: str = TRADING_DESK,
    output: str | None = None,
) -> DataFrame:
    """Publish an address's ETH and token histories, and return its label and their row counts."""
    dataset = Dataset(spark, data_dir)
    output_dir = resolve_output_dir(spark, output)
    published = publish_profile(
        dataset.transactions, dataset.transfers, dataset.entities, address, output_dir
    )
    return published["profile"]


def wallet_summary(
    spark: SparkSession, data_dir: str, address: str = TRADING_DESK
) -> DataFrame:
    """Return an address's label and activity counts without extracting its histories."""
    dataset = Dataset(spark, data_dir)
    return wallets.wallet_summary(
        dataset.transactions, dataset.transfers, dataset.entities, address
    )


def wallet_eth_history(
    spark: SparkSession, data_dir: str, address: str = TRADING_DESK
) -> DataFrame:
    """Return all transactions sent by an address, newest first."""
    dataset = Dataset(spark, data_dir)
    return wallets.eth_history(dataset.transactions, dataset.entities, address)


def wallet_token_history(
    spark: SparkSession, data_dir: str, address: str = TRADING_DESK
) -> DataFrame:
    """Return all transfers sent or received by an address, newest first."""
    dataset = Dataset(spark, data_dir)
    return format_history_report(
        wallets.token_history(dataset.transfers, dataset.entities, address)
    )


def batch_wallet_histories(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the histories of all wallets in the analyst lookups as a single table."""
    dataset = Dataset(spark, data_dir)
    histories_df = wallets.get_lookup_histories(
        dataset.lookups, dataset.transactions, dataset.transfers, dataset.entities
    )
    return publish(histories_df, f"{resolve_output_dir(spark, output)}/case_histories")


def all_wallet_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the profile of every wallet."""
    dataset = Dataset(spark, data_dir)
    profiles_df = wallets.build_wallet_profiles(
        dataset.transactions, dataset.transfers, dataset.entities
    )
    return publish(profiles_df, f"{resolve_output_dir(spark, output)}/wallet_profiles")


def wallet_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wallet's running balance after every block in which it was active."""
    return wallets.compute_running_balances(Dataset(spark, data_dir).transfers)


def wallet_amount_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of the amounts sent by each wallet."""
    return wallets.compute_amount_distributions(Dataset(spark, data_dir).transfers)


def top_counterparties(spark: SparkSession, data_dir: str, limit: int = 3) -> DataFrame:
    """Return each wallet's top counterparties by transfer volume."""
    return wallets.get_top_counterparties(Dataset(spark, data_dir).transfers, limit)


def first_funders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the address that first funded each wallet with ETH for gas."""
    dataset = Dataset(spark, data_dir)
    return wallets.find_first_funders(dataset.transactions, dataset.entities)
