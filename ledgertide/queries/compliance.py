"""Queries for risk screening and money laundering detection."""

from pyspark.sql import DataFrame, SparkSession

from ledgertide.operators import laundering, registry, screening
from ledgertide.queries.defaults import resolve_output_dir
from ledgertide.settings import WHALE_THRESHOLD
from ledgertide.sources.dataset import Dataset
from ledgertide.sources.tables import publish


def wallet_risk_flags(
    spark: SparkSession, data_dir: str, threshold: float = WHALE_THRESHOLD
) -> DataFrame:
    """Compute rule-based risk flags and a risk score for each wallet."""
    data = Dataset(spark, data_dir)
    return screening.compute_risk_flags(data.transfers, data.entities, threshold)


def registry_lookback_screening(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish all past counterparties of newly flagged or cleared addresses for review."""
    data = Dataset(spark, data_dir)
    risk_changes = registry.detect_risk_changes(data.entities, data.entity_updates)
    affected_wallets = registry.find_affected_wallets(data.transfers, risk_changes)
    return publish(
        affected_wallets, f"{resolve_output_dir(spark, output)}/lookback_reviews"
    )


def structuring_alerts(
    spark: SparkSession, data_dir: str, threshold: float = WHALE_THRESHOLD
) -> DataFrame:
    """Detect wallets that split a whale-sized amount into transfers below the alert threshold."""
    data = Dataset(spark, data_dir)
    return screening.detect_structuring(data.transfers, data.entities, threshold)


def unusual_transfers(
    spark: SparkSession, data_dir: str, factor: int = 10
) -> DataFrame:
    """Detect transfers far larger than any of the sender's recent transfers."""
    return screening.detect_unusual_transfers(
        Dataset(spark, data_dir).transfers, factor=factor
    )


def dormant_wallet_wakeups(
    spark: SparkSession, data_dir: str, threshold: float = WHALE_THRESHOLD
) -> DataFrame:
    """Detect whale transfers from wallets that had been inactive for at least a month."""
    data = Dataset(spark, data_dir)
    return screening.detect_dormant_reactivations(
        data.transfers, data.transactions, threshold
    )


def address_poisoning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect dust transfers from look-alike addresses and report the victims' resulting losses."""
    return screening.detect_address_poisoning(Dataset(spark, data_dir).transfers)


def scatter_gather(spark: SparkSession, data_dir: str, min_mules: int = 3) -> DataFrame:
    """Detect funds fanned out to mule wallets that all forward them to a single collector."""
    data = Dataset(spark, data_dir)
    return laundering.detect_scatter_gather(data.transfers, data.entities, min_mules)


def returned_funds(
    spark: SparkSession, data_dir: str, min_amount: float = 10_000
) -> DataFrame:
    """Detect large transfers that the recipient returned almost in full within a day."""
    return laundering.detect_round_trip_transfers(
        Dataset(spark, data_dir).transfers, min_amount
    )


def three_wallet_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find three-wallet transfer cycles, an indicator of wash trading."""
    return laundering.find_three_wallet_cycles(Dataset(spark, data_dir).transfers)


def layering_paths(
    spark: SparkSession, data_dir: str, threshold: float = WHALE_THRESHOLD
) -> DataFrame:
    """Find large amounts forwarded quickly and almost in full through several wallets."""
    data = Dataset(spark, data_dir)
    return laundering.find_layering_paths(data.transfers, data.entities, threshold)


def peel_chains(spark: SparkSession, data_dir: str, min_wallets: int = 3) -> DataFrame:
    """Detect chains of single-use wallets that each split off a small sum and forward the rest."""
    return laundering.detect_peel_chains(
        Dataset(spark, data_dir).transfers, min_wallets
    )
