"""Compliance screening rules that flag individual wallets and transfers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgertide.functions.amounts import is_whale, usd_literal
from ledgertide.functions.chain import LOG_INDEX_UPPER_BOUND, block_span, position
from ledgertide.operators.labels import (
    filter_by_category,
    filter_unlisted,
    with_registry_fields,
)
from ledgertide.operators.transfers import (
    CHAIN_ORDER,
    is_not_self_transfer,
    deduplicate_transfers,
    explode_legs,
    payments,
    filter_whale_transfers,
)
from ledgertide.plans.joins import broadcast_if_small, skewed_join, union_by_name
from ledgertide.plans.scans import (
    as_of_join,
    build_chunk_column,
    with_previous_values,
    with_overlapping_spans,
)
from ledgertide.plans.staging import shared
from ledgertide.settings import RISKY_CATEGORIES, WHALE_THRESHOLD

# Transfers between this percentage of the whale threshold and the threshold suggest evasion.
NEAR_THRESHOLD_PERCENT = 90
NEAR_THRESHOLD_TRANSFERS = 2
# A pass-through wallet received at least this volume and forwarded at least this percentage of it.
PASS_THROUGH_VOLUME = 10_000
PASS_THROUGH_PERCENT = 95
FAN_OUT_RECIPIENTS = 10

_SENDER_SPAN_KEYS = ["from_address", "span"]


def find_risky_contacts(transfers: DataFrame, entities: DataFrame) -> DataFrame:
    """Return one row per risky sender or recipient of each input row. Supports streaming input."""
    risky_entities = filter_by_category(entities, RISKY_CATEGORIES).withColumnRenamed(
        "address", "wallet_address"
    )
    return (
        explode_legs(transfers)
        .join(broadcast_if_small(risky_entities), "wallet_address")
        .select(
            *CHAIN_ORDER,
            F.when(F.col("is_sender"), "sender").otherwise("recipient").alias("side"),
            F.col("wallet_address").alias("risky_address"),
            "entity_label",
            "category",
            "counterparty",
            "amount",
        )
    )


def compute_risk_flags(
    transfers: DataFrame, entities: DataFrame, threshold: float = WHALE_THRESHOLD
) -> DataFrame:
    """Compute five boolean risk flags per wallet and a `risk_score` counting those that are set.

    Self-transfers are ignored.
    """
    deduplicated = deduplicate_transfers(transfers.filter(is_not_self_transfer()))
    risky_entities = filter_by_category(entities, RISKY_CATEGORIES)
    legs = with_registry_fields(
        explode_legs(deduplicated),
        risky_entities,
        "counterparty",
        counterparty_risk="category",
    )
    fan_out_blocks = (
        deduplicated.groupBy(
            F.col("from_address").alias("wallet_address"), "block_number"
        )
        .agg(F.count_distinct("to_address").alias("burst"))
        .filter(F.col("burst") >= FAN_OUT_RECIPIENTS)
    )

    is_near_threshold = (
        F.col("sent") * 100 >= usd_literal(threshold) * NEAR_THRESHOLD_PERCENT
    )
    sent, received = F.sum("sent"), F.sum("received")
    is_forwarded = (sent * 100).between(received * PASS_THROUGH_PERCENT, received * 100)
    flags = {
        "is_whale": F.bool_or(is_whale(threshold)),
        "near_threshold": F.count_if(is_near_threshold & ~is_whale(threshold))
        >= NEAR_THRESHOLD_TRANSFERS,
        "risky_contact": F.bool_or(
            F.isnotnull("counterparty_risk") & (F.col("amount") > 0)
        ),
        "pass_through": (received >= PASS_THROUGH_VOLUME) & is_forwarded,
        "fan_out": F.count("burst") > 0,
    }
    return (
        union_by_name(legs, fan_out_blocks)
        .groupBy("wallet_address")
        .agg(*(flag.alias(name) for name, flag in flags.items()))
        .withColumn("risk_score", sum(F.col(name).cast("int") for name in flags))
    )


def _aggregate_payments_per_block(
    small_payments: DataFrame, window_blocks: int
) -> DataFrame:
    """Aggregate the payment count (`pieces`), `amount` and recipient `change` per sender and block.

    `change` is the delta in the sliding window's distinct recipient count. A recipient adds 1 at
    the block where it is paid, and subtracts 1 when that block leaves the window or it is paid
    again. A running sum then gives the distinct count without collecting the recipients.
    """
    block = F.col("block_number")
    is_entry = F.col("change") == 1
    next_paid_block = F.lead(block).over(
        Window.partitionBy(*_SENDER_SPAN_KEYS, "to_address").orderBy(block)
    )
    return (
        small_payments.groupBy(*_SENDER_SPAN_KEYS, "to_address", block)
        .agg(F.count("*").alias("pieces"), F.sum("amount").alias("amount"))
        .withColumn("leaves_at", F.least(block + window_blocks, next_paid_block))
        .withColumn("change", F.explode(F.array(F.lit(1), F.lit(-1))))
        .withColumn(
            "block_number", F.when(is_entry, block).otherwise(F.col("leaves_at"))
        )
        .groupBy(*_SENDER_SPAN_KEYS, block)
        .agg(
            F.sum(F.when(is_entry, F.col("pieces"))).alias("pieces"),
            F.sum(F.when(is_entry, F.col("amount"))).alias("amount"),
            F.sum("change").alias("change"),
        )
    )


def detect_structuring(
    transfers: DataFrame,
    entities: DataFrame,
    threshold: float = WHALE_THRESHOLD,
    window_blocks: int = 25,
    min_payments: int = 3,
) -> DataFrame:
    """Detect unlisted wallets whose small payments sum to the whale threshold in a sliding window.

    Returns one row per wallet and block in which a small payment ends a qualifying window. Windows
    are only evaluated for the few senders whose totals over the whole span meet the thresholds.
    """
    meets_thresholds = (F.col("piece_count") >= min_payments) & (
        F.col("total_amount") >= usd_literal(threshold)
    )
    small_payments = filter_unlisted(
        payments(transfers).filter(~is_whale(threshold)), entities, "from_address"
    )
    span_payments = with_overlapping_spans(
        deduplicate_transfers(small_payments), window_blocks - 1
    )
    candidates = (
        span_payments.groupBy(*_SENDER_SPAN_KEYS)
        .agg(F.count("*").alias("piece_count"), F.sum("amount").alias("total_amount"))
        .filter(meets_thresholds)
    )

    running_window = Window.partitionBy(*_SENDER_SPAN_KEYS).orderBy("block_number")
    sliding_window = running_window.rangeBetween(1 - window_blocks, 0)
    metrics = {
        "piece_count": F.sum("pieces").over(sliding_window),
        "total_amount": F.sum("amount").over(sliding_window),
        "recipient_count": F.sum("change").over(running_window),
        "first_block": F.min(F.when(F.isnotnull("pieces"), F.col("block_number"))).over(
            sliding_window
        ),
    }
    return (
        _aggregate_payments_per_block(
            skewed_join(span_payments, candidates, _SENDER_SPAN_KEYS, "left_semi"),
            window_blocks,
        )
        .withColumns(metrics)
        .filter(
            F.isnotnull("pieces") & (F.col("span") == block_span()) & meets_thresholds
        )
        .select(F.col("from_address").alias("wallet_address"), "block_number", *metrics)
    )


def detect_unusual_transfers(
    transfers: DataFrame,
    history_length: int = 20,
    min_history: int = 5,
    factor: int = 10,
) -> DataFrame:
    """Detect transfers that exceed `factor` times the largest of their sender's recent amounts."""
    deduplicated = deduplicate_transfers(transfers, "from_address", "amount")
    chunk = build_chunk_column(transfers)
    with_history = with_previous_values(
        deduplicated, ["from_address"], chunk, CHAIN_ORDER, "amount", history_length
    )
    is_outlier = F.col("amount") > F.col("history_max") * factor
    return with_history.select(
        *CHAIN_ORDER,
        F.col("from_address").alias("wallet_address"),
        "amount",
        F.size("history").alias("history_count"),
        F.array_max("history").alias("history_max"),
    ).filter((F.col("history_count") >= min_history) & is_outlier)


def detect_dormant_reactivations(
    transfers: DataFrame,
    transactions: DataFrame,
    threshold: float = WHALE_THRESHOLD,
    min_idle_blocks: int = 216_000,
) -> DataFrame:
    """Detect whale transfers from wallets that sent nothing for `min_idle_blocks` (default 30 days).

    Zero-value transfers do not count as activity, because anyone can spoof one from any wallet.
    """
    activity_cols = ("from_address", "block_number")
    nonzero_transfers = transfers.filter(F.col("amount") > 0)
    activity = union_by_name(
        transactions.select(*activity_cols), nonzero_transfers.select(*activity_cols)
    ).distinct()
    activity = activity.withColumn("log_index", F.lit(LOG_INDEX_UPPER_BOUND))
    whales = deduplicate_transfers(
        filter_whale_transfers(transfers, threshold), "from_address", "amount"
    )
    with_last_activity = as_of_join(
        whales,
        activity,
        "from_address",
        build_chunk_column(transfers),
        CHAIN_ORDER,
        "last",
    )
    return with_last_activity.select(
        *CHAIN_ORDER,
        F.col("from_address").alias("wallet_address"),
        "amount",
        F.col("last.block_number").alias("last_active_block"),
        (F.col("block_number") - F.col("last.block_number")).alias("idle_blocks"),
    ).filter(F.col("idle_blocks") >= min_idle_blocks)


def _abbreviate_address(address_col: str) -> Column:
    """Return the first and last four hex digits of an address, as displayed by wallet apps."""
    return F.concat(
        F.substring(address_col, 3, 4), F.substring(address_col, -4, 4)
    ).alias("shown")


def detect_address_poisoning(transfers: DataFrame, dust_limit: float = 1) -> DataFrame:
    """Detect dust transfers between a victim and a lookalike of an address it previously paid.

    `lost_amount` is the non-dust total sent to the lookalike after the first such dust transfer.
    """
    deduplicated = deduplicate_transfers(transfers)
    is_dust = F.col("amount") < usd_literal(dust_limit)
    non_dust = deduplicated.filter(~is_dust).select(
        F.col("from_address").alias("victim"),
        "to_address",
        position().alias("paid_at"),
        "amount",
    )
    payees = (
        non_dust.groupBy("victim", F.col("to_address").alias("imitated"))
        .agg(F.min("paid_at").alias("first_paid"))
        .select("*", _abbreviate_address("imitated"))
    )
    dust_legs = explode_legs(
        deduplicated.filter(is_dust & is_not_self_transfer())
    ).select(
        F.col("wallet_address").alias("victim"),
        F.col("counterparty").alias("lookalike"),
        position().alias("bait"),
        _abbreviate_address("counterparty"),
    )
    attempt_keys = ["victim", "lookalike", "imitated"]
    attempts = shared(
        dust_legs.join(payees, ["victim", "shown"])
        .filter(
            (F.col("lookalike") != F.col("imitated"))
            & (F.col("first_paid") < F.col("bait"))
        )
        .groupBy(*attempt_keys)
        .agg(F.count("*").alias("bait_count"), F.min("bait").alias("first_bait"))
    )
    losses = (
        skewed_join(
            non_dust.withColumnRenamed("to_address", "lookalike"),
            attempts,
            attempt_keys[:2],
        )
        .filter(F.col("paid_at") > F.col("first_bait"))
        .select(*attempt_keys, "amount")
    )
    return (
        union_by_name(attempts, losses)
        .groupBy(*attempt_keys)
        .agg(
            F.max("bait_count").alias("bait_count"),
            F.max("first_bait.block_number").alias("first_bait_block"),
            F.coalesce(F.sum("amount"), usd_literal(0)).alias("lost_amount"),
        )
    )
