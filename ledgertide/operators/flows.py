"""Fund flow analysis by owner, by transaction, and downstream of whale transfers.

Duplicate transfers are counted once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgertide.functions.amounts import is_whale
from ledgertide.operators.days import with_day
from ledgertide.operators.labels import (
    filter_by_category,
    with_registry_fields,
    with_owner,
)
from ledgertide.operators.transfers import (
    CHAIN_ORDER,
    deduplicate_transfers,
    explode_legs,
    payments,
    filter_whale_transfers,
)
from ledgertide.plans.joins import skewed_join, union_by_name
from ledgertide.plans.scans import as_of_join, build_chunk_column
from ledgertide.plans.staging import shared
from ledgertide.settings import WHALE_THRESHOLD

UNKNOWN_OWNER = "(unknown)"


def _with_owners(transfers: DataFrame, entities: DataFrame) -> DataFrame:
    owners = with_owner(entities)
    df = with_registry_fields(transfers, owners, "from_address", from_owner="owner")
    return with_registry_fields(df, owners, "to_address", to_owner="owner")


def compute_entity_flow_matrix(
    transfers: DataFrame, entities: DataFrame, threshold: float = WHALE_THRESHOLD
) -> DataFrame:
    """Aggregate transfers by owner pair, grouping all unlisted wallets under `UNKNOWN_OWNER`."""
    return (
        _with_owners(deduplicate_transfers(transfers), entities)
        .fillna(UNKNOWN_OWNER, ["from_owner", "to_owner"])
        .groupBy("from_owner", "to_owner")
        .agg(
            F.count("*").alias("transfer_count"),
            F.sum("amount").alias("usdt_volume"),
            F.count_if(is_whale(threshold)).alias("whale_count"),
            F.count_distinct("from_address").alias("sender_count"),
        )
    )


def compute_exchange_net_flows(
    transfers: DataFrame, entities: DataFrame, headers: DataFrame
) -> DataFrame:
    """Compute inflow, outflow and net flow per exchange and UTC day, excluding internal transfers."""
    with_exchanges = _with_owners(transfers, filter_by_category(entities, ["exchange"]))
    # Replace addresses with exchange names so that each leg maps to one exchange or to null.
    external_transfers = with_exchanges.filter(
        ~F.col("from_owner").eqNullSafe(F.col("to_owner"))
    ).select(
        *CHAIN_ORDER,
        F.col("from_owner").alias("from_address"),
        F.col("to_owner").alias("to_address"),
        "amount",
    )
    return (
        explode_legs(with_day(deduplicate_transfers(external_transfers), headers))
        .filter(F.isnotnull("wallet_address"))
        .groupBy(F.col("wallet_address").alias("exchange_name"), "day")
        .agg(
            F.count("*").alias("transfer_count"),
            F.sum("received").alias("inflow"),
            F.sum("sent").alias("outflow"),
            (F.sum("received") - F.sum("sent")).alias("net_flow"),
        )
    )


def compute_transaction_net_flows(
    transfers: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compute each wallet's net amount per transaction, along with the transaction's initiator.

    Wallets that net to zero, such as pass-through routers and pools, are excluded.
    """
    tx_keys = ["block_number", "tx_hash"]
    per_wallet = shared(
        explode_legs(
            deduplicate_transfers(
                transfers, "tx_hash", "from_address", "to_address", "amount"
            )
        )
        .groupBy(*tx_keys, "wallet_address")
        .agg(
            F.sum(F.col("received") - F.col("sent")).alias("net_amount"),
            F.count_if("is_sender").alias("sent_count"),
        )
    )
    per_transaction = (
        union_by_name(
            per_wallet, transactions.select(*tx_keys, "tx_index", "from_address")
        )
        .groupBy(*tx_keys)
        .agg(
            F.min_by("from_address", "tx_index").alias("initiator"),
            F.sum("sent_count").alias("transfer_count"),
        )
        .filter(F.col("transfer_count") > 0)
    )
    nonzero_flows = per_wallet.filter(F.col("net_amount") != 0).drop("sent_count")
    return skewed_join(nonzero_flows, per_transaction, tx_keys)


def with_parent_transaction(transfers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add the parent transaction's sender, target and gas price to each transfer; null if unmatched."""
    tx_keys = ["block_number", "tx_hash"]
    parent_struct = F.struct(
        F.col("from_address").alias("initiator"),
        F.col("to_address").alias("called_address"),
        "gas_price_gwei",
    )
    parent_txs = transactions.groupBy(*tx_keys).agg(
        F.min_by(parent_struct, "tx_index").alias("parent")
    )
    unique_transfers = deduplicate_transfers(
        transfers, "tx_hash", "from_address", "amount"
    )
    joined = skewed_join(unique_transfers, parent_txs, tx_keys, "left")
    return joined.select(*unique_transfers.columns, "parent.*")


def find_whale_next_hops(
    transfers: DataFrame, threshold: float = WHALE_THRESHOLD
) -> DataFrame:
    """Return each whale transfer with its recipient's next outgoing payment, if any."""
    whales = deduplicate_transfers(
        filter_whale_transfers(transfers, threshold), "to_address", "amount"
    )
    with_next_hop = as_of_join(
        whales.withColumnRenamed("to_address", "recipient"),
        deduplicate_transfers(payments(transfers)).withColumnRenamed(
            "from_address", "recipient"
        ),
        "recipient",
        build_chunk_column(transfers),
        CHAIN_ORDER,
        "next",
        forward=True,
    )
    return with_next_hop.select(
        *CHAIN_ORDER,
        "recipient",
        "amount",
        F.col("next.block_number").alias("next_block"),
        F.col("next.log_index").alias("next_log_index"),
        F.col("next.to_address").alias("next_recipient"),
        F.col("next.amount").alias("next_amount"),
        (F.col("next.block_number") - F.col("block_number")).alias("blocks_waited"),
    )
