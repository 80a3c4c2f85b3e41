"""Analyst updates to the entity registry, and point-in-time label lookups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgertide.functions.amounts import total
from ledgertide.functions.chain import LOG_INDEX_LOWER_BOUND
from ledgertide.functions.hexadecimal import is_address, normalize_address
from ledgertide.operators.labels import (
    filter_by_category,
    with_registry_fields,
    with_labels,
)
from ledgertide.operators.transfers import (
    CHAIN_ORDER,
    deduplicate_transfers,
    explode_legs,
    payments,
    filter_whale_transfers,
)
from ledgertide.plans.joins import broadcast_if_small, skewed_join, union_by_name
from ledgertide.plans.ranking import top_per_group
from ledgertide.plans.scans import as_of_join, build_chunk_column
from ledgertide.plans.staging import stage
from ledgertide.settings import MAINNET_ENTITIES, RISKY_CATEGORIES, WHALE_THRESHOLD
from ledgertide.sources import schemas


def create_mainnet_registry(spark: SparkSession) -> DataFrame:
    """Create a seed registry of a few well-known mainnet addresses."""
    return spark.createDataFrame(list(MAINNET_ENTITIES), schemas.ENTITIES)


def _validate_updates(updates: DataFrame) -> DataFrame:
    is_missing_label = ~F.col("is_removal") & F.isnull("entity_label")
    reason = F.when(~is_address("cleaned"), "bad_address").when(
        is_missing_label, "missing_label"
    )
    return updates.withColumn("cleaned", normalize_address("address")).withColumn(
        "reason", reason
    )


def get_valid_updates(updates: DataFrame) -> DataFrame:
    """Return the updates that pass validation, with normalized addresses."""
    valid_updates = _validate_updates(updates).filter(F.isnull("reason"))
    return valid_updates.withColumn("address", F.col("cleaned")).drop(
        "cleaned", "reason"
    )


def get_invalid_updates(updates: DataFrame) -> DataFrame:
    """Return the updates that fail validation, with their raw values and a rejection `reason`."""
    return _validate_updates(updates).filter(F.isnotnull("reason")).drop("cleaned")


def get_latest_updates(valid_updates: DataFrame) -> DataFrame:
    """Return the latest update per address by `effective_block`, then by `update_id`."""
    sort_order = [F.desc("effective_block"), F.desc("update_id")]
    return top_per_group(valid_updates, ["address"], sort_order, 1).drop("place")


def apply_updates(entities: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Apply the output of `get_latest_updates` to the registry as upserts and deletes.

    Each upserted entry carries the `update_id` that produced it.
    """
    columns = ("address", "entity_label", "category")
    unchanged = entities.select(*columns).join(latest_updates, "address", "left_anti")
    return union_by_name(
        unchanged,
        latest_updates.filter(~F.col("is_removal")).select(*columns, "update_id"),
    )


def detect_risk_changes(entities: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the addresses that were `flagged` as risky or `cleared` by their latest valid update.

    `entities` is the registry before any `updates` are applied. Moving from one risky category to
    another does not count as a change.
    """
    risky_entities = filter_by_category(entities, RISKY_CATEGORIES)
    latest = with_registry_fields(
        get_latest_updates(get_valid_updates(updates)),
        risky_entities,
        "address",
        old="category",
    )
    is_risky = (
        ~F.col("is_removal") & F.col("category").isin(*RISKY_CATEGORIES)
    ).eqNullSafe(True)
    return latest.filter(is_risky != F.isnotnull("old")).select(
        F.col("address").alias("changed_address"),
        F.when(is_risky, "flagged").otherwise("cleared").alias("risk_change"),
        "update_id",
        "effective_block",
    )


def find_affected_wallets(transfers: DataFrame, risk_changes: DataFrame) -> DataFrame:
    """Return every counterparty of the addresses from `detect_risk_changes`, with payment totals.

    Totals are from the affected wallet's perspective, and `usdt_since_edit` covers both directions
    from the update's effective block onwards. Duplicate transfers count once. `risk_changes` is
    staged so that its actual size determines whether it is broadcast, which avoids shuffling the
    transfer history.
    """
    legs = explode_legs(
        payments(transfers.select(*CHAIN_ORDER, "from_address", "to_address", "amount"))
    )
    legs = legs.withColumnRenamed("counterparty", "changed_address")
    affected_legs = skewed_join(
        legs, broadcast_if_small(stage(risk_changes)), "changed_address"
    )
    amount_since_update = F.when(
        F.col("block_number") >= F.col("effective_block"), F.col("amount")
    )
    return (
        affected_legs.drop("from_address", "to_address")
        .distinct()
        .groupBy("changed_address", "wallet_address", "risk_change", "update_id")
        .agg(
            F.count("*").alias("transfer_count"),
            total("sent").alias("usdt_sent"),
            total("received").alias("usdt_received"),
            total(amount_since_update).alias("usdt_since_edit"),
        )
    )


def get_whale_labels_as_of(
    transfers: DataFrame,
    entities: DataFrame,
    updates: DataFrame,
    threshold: float = WHALE_THRESHOLD,
) -> DataFrame:
    """Return each whale transfer with its sender and recipient labels as of its block.

    `entities` is the registry before any `updates` are applied.
    """
    updated_label = F.when(F.col("is_removal"), F.col("address")).otherwise(
        F.col("entity_label")
    )
    label_history = (
        get_valid_updates(updates)
        .groupBy(
            F.col("address").alias("wallet_address"),
            F.col("effective_block").alias("block_number"),
        )
        .agg(F.max_by(updated_label, "update_id").alias("name"))
        .withColumn("log_index", F.lit(LOG_INDEX_LOWER_BOUND))
    )
    whales = deduplicate_transfers(filter_whale_transfers(transfers, threshold))
    legs = as_of_join(
        with_labels(explode_legs(whales), entities, first_name="wallet_address"),
        label_history,
        "wallet_address",
        build_chunk_column(transfers),
        CHAIN_ORDER,
        "naming",
    )
    label = F.coalesce("naming.name", "first_name")
    return legs.groupBy(*whales.columns).agg(
        F.max(F.when(F.col("is_sender"), label)).alias("from_entity"),
        F.max(F.when(~F.col("is_sender"), label)).alias("to_entity"),
    )
