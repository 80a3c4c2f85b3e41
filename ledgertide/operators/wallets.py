"""Wallet histories, profiles and balances."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgertide.functions.amounts import total
from ledgertide.functions.chain import block_span
from ledgertide.functions.hexadecimal import address_literal, normalize_address
from ledgertide.operators.labels import resolve_labels, with_labels
from ledgertide.operators.transfers import (
    is_not_self_transfer,
    is_countable_leg,
    deduplicate_transfers,
    explode_legs,
)
from ledgertide.plans.joins import reduce_for_keys, skewed_join, union_by_name
from ledgertide.plans.ranking import (
    compute_order_statistics,
    percentile_position,
    sort_filtered_rows,
    top_per_group,
)
from ledgertide.plans.scans import with_running_aggregates
from ledgertide.plans.staging import shared


def is_sent_by(address: str) -> Column:
    """Return a predicate matching rows sent by the user-supplied `address`."""
    return F.col("from_address") == address_literal(address)


def _involves_address(address: str) -> Column:
    return is_sent_by(address) | (F.col("to_address") == address_literal(address))


def eth_history(
    transactions: DataFrame, entities: DataFrame, address: str
) -> DataFrame:
    """Return all transactions sent by `address`, newest block first."""
    sent = with_labels(
        transactions.filter(is_sent_by(address)), entities, to_label="to_address"
    )
    return sort_filtered_rows(sent, F.desc("block_number"), "tx_index").select(
        "block_number",
        "tx_hash",
        "to_address",
        "value_eth",
        "gas_price_gwei",
        "to_label",
    )


def filter_wallet_transfers(transfers: DataFrame, address: str) -> DataFrame:
    """Filter to transfers sent or received by `address`."""
    return transfers.filter(_involves_address(address))


def token_history(
    transfers: DataFrame, entities: DataFrame, address: str, staged: bool = False
) -> DataFrame:
    """Return all transfers sent or received by `address`, newest block first.

    Set `staged` to skip a shuffle if `transfers` is the staged output of `filter_wallet_transfers`.
    """
    wallet_transfers = filter_wallet_transfers(transfers, address)
    labelled = with_labels(
        wallet_transfers, entities, from_label="from_address", to_label="to_address"
    )
    return sort_filtered_rows(
        labelled, F.desc("block_number"), "log_index", staged=staged
    ).select(
        "block_number",
        "tx_hash",
        "from_address",
        "to_address",
        "amount",
        "from_label",
        "to_label",
    )


def wallet_summary(
    transactions: DataFrame, transfers: DataFrame, entities: DataFrame, address: str
) -> DataFrame:
    """Return one row with an address's label, ETH transaction count and token transfer count."""
    sent = transactions.filter(is_sent_by(address))
    return summarize_histories(
        sent, transfers.filter(_involves_address(address)), entities, address
    )


def summarize_histories(
    eth_history: DataFrame, token_history: DataFrame, entities: DataFrame, address: str
) -> DataFrame:
    """Compute the `wallet_summary` result from already extracted histories."""
    markers = union_by_name(
        eth_history.select(F.lit(1).alias("eth")),
        token_history.select(F.lit(1).alias("token")),
    )
    counts = markers.agg(
        address_literal(address).alias("wallet_address"),
        F.lit(address).alias("address_text"),
        F.count("eth").alias("eth_tx_count"),
        F.count("token").alias("usdt_transfer_count"),
    )
    return resolve_labels(counts, entities).select(
        "wallet_address", "entity_label", "eth_tx_count", "usdt_transfer_count"
    )


def get_lookup_histories(
    lookups: DataFrame,
    transactions: DataFrame,
    transfers: DataFrame,
    entities: DataFrame,
) -> DataFrame:
    """Return the deduplicated ETH and token histories of every wallet in `lookups`."""
    eth_records = transactions.select(
        F.col("from_address").alias("wallet_address"),
        F.lit("ETH").alias("asset"),
        "block_number",
        F.col("tx_index").alias("item_index"),
        "tx_hash",
        F.lit(True).alias("is_sender"),
        F.col("to_address").alias("counterparty"),
        "value_eth",
    )
    token_records = (
        explode_legs(transfers)
        .filter(is_countable_leg())
        .select(
            "wallet_address",
            F.lit("USDT").alias("asset"),
            "block_number",
            F.col("log_index").alias("item_index"),
            "tx_hash",
            "is_sender",
            "counterparty",
            "amount",
        )
    )
    lookup_addresses = lookups.select(normalize_address("address_text"))
    records = reduce_for_keys(
        union_by_name(eth_records, token_records),
        lookup_addresses,
        "wallet_address",
        lambda df: df.distinct(),
    )
    direction = (
        F.when(F.col("counterparty") == F.col("wallet_address"), "self")
        .when(F.col("is_sender"), "out")
        .otherwise("in")
    )
    return with_labels(records, entities, counterparty_label="counterparty").select(
        "wallet_address",
        "asset",
        "block_number",
        "item_index",
        "tx_hash",
        direction.alias("direction"),
        "counterparty",
        "counterparty_label",
        "value_eth",
        "amount",
    )


def build_wallet_profiles(
    transactions: DataFrame, transfers: DataFrame, entities: DataFrame
) -> DataFrame:
    """Build a profile for every wallet that sent a transaction or took part in a transfer."""
    activity = union_by_name(
        transactions.select(
            F.col("from_address").alias("wallet_address"), "block_number", "value_eth"
        ),
        explode_legs(transfers).select(
            "wallet_address",
            "block_number",
            "sent",
            "received",
            is_countable_leg().alias("is_counted"),
            F.when(is_not_self_transfer(), F.col("counterparty")).alias("counterparty"),
        ),
    )
    metrics = {
        "eth_tx_count": F.count("value_eth"),
        "eth_sent": total("value_eth"),
        "usdt_transfer_count": F.count_if("is_counted"),
        "usdt_sent": total("sent"),
        "usdt_received": total("received"),
        "counterparty_count": F.count_distinct("counterparty"),
        "first_block": F.min("block_number"),
        "last_block": F.max("block_number"),
    }
    profiles = activity.groupBy("wallet_address").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    labelled = with_labels(profiles, entities, entity_label="wallet_address")
    return labelled.select("wallet_address", "entity_label", *metrics)


def sum_balance_changes(changes: DataFrame) -> DataFrame:
    """Aggregate `compute_balance_changes` results to one row per wallet, in batch or streaming."""
    return changes.groupBy("wallet_address").agg(
        F.sum("usdt_received").alias("usdt_received"),
        F.sum("usdt_sent").alias("usdt_sent"),
        (F.sum("usdt_received") - F.sum("usdt_sent")).alias("net_balance"),
        F.sum("transfer_count").alias("transfer_count"),
        F.max("last_block").alias("last_block"),
    )


def compute_balance_changes(transfers: DataFrame) -> DataFrame:
    """Compute each wallet's net balance change from already deduplicated transfers."""
    changes = explode_legs(transfers).select(
        "wallet_address",
        F.col("received").alias("usdt_received"),
        F.col("sent").alias("usdt_sent"),
        is_countable_leg().cast("long").alias("transfer_count"),
        F.col("block_number").alias("last_block"),
    )
    return sum_balance_changes(changes)


def compute_running_balances(transfers: DataFrame) -> DataFrame:
    """Compute each wallet's running balance after every block in which it was active.

    Balances start at zero and may be negative, since the opening balance is unknown.
    """
    changes = (
        explode_legs(deduplicate_transfers(transfers))
        .groupBy("wallet_address", "block_number")
        .agg(F.sum(F.col("received") - F.col("sent")).alias("net_change"))
    )
    return with_running_aggregates(
        changes,
        ["wallet_address"],
        block_span(),
        ["block_number"],
        running_balance=(F.sum, F.col("net_change")),
    )


def compute_amount_distributions(transfers: DataFrame) -> DataFrame:
    """Compute the min, max and exact nearest-rank percentiles of each wallet's sent amounts."""
    statistics = compute_order_statistics(
        deduplicate_transfers(transfers, "from_address", "amount"),
        "from_address",
        "amount",
        min_amount=lambda count: F.lit(1),
        p25_amount=percentile_position(25),
        p50_amount=percentile_position(50),
        p75_amount=percentile_position(75),
        p99_amount=percentile_position(99),
        max_amount=lambda count: count,
    )
    return statistics.withColumnsRenamed(
        {"from_address": "wallet_address", "value_count": "transfer_count"}
    )


def get_top_counterparties(transfers: DataFrame, limit: int = 3) -> DataFrame:
    """Return each wallet's top `limit` counterparties by combined sent and received volume."""
    pair_totals = (
        explode_legs(deduplicate_transfers(transfers.filter(is_not_self_transfer())))
        .groupBy("wallet_address", "counterparty")
        .agg(
            F.sum("sent").alias("usdt_sent"),
            F.sum("received").alias("usdt_received"),
            F.count("*").alias("transfer_count"),
        )
    )
    order = [F.desc(F.col("usdt_sent") + F.col("usdt_received")), "counterparty"]
    return top_per_group(pair_totals, ["wallet_address"], order, limit).select(
        "wallet_address",
        "place",
        "counterparty",
        "usdt_sent",
        "usdt_received",
        "transfer_count",
    )


def find_first_funders(transactions: DataFrame, entities: DataFrame) -> DataFrame:
    """Find each wallet's first ETH funder and the number of wallets it was the first to fund.

    A burner wallet needs ETH for gas, so its first funding links it to its operator.
    """
    fundings = transactions.filter(
        (F.col("value_eth") > 0) & is_not_self_transfer()
    ).select(
        F.col("to_address").alias("wallet_address"),
        F.struct(
            "block_number",
            "tx_index",
            F.col("from_address").alias("funder"),
            "value_eth",
        ).alias("funding"),
    )
    first_fundings = fundings.groupBy("wallet_address").agg(
        F.min("funding").alias("funding")
    )
    first_fundings = shared(first_fundings.select("wallet_address", "funding.*"))
    sibling_counts = first_fundings.groupBy("funder").agg(
        F.count("*").alias("sibling_count")
    )
    funded_wallets = skewed_join(first_fundings, sibling_counts, "funder")
    return with_labels(funded_wallets, entities, funder_label="funder").select(
        "wallet_address",
        "funder",
        "block_number",
        "value_eth",
        "funder_label",
        "sibling_count",
    )
