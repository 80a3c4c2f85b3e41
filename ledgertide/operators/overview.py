"""Summary KPIs, leaderboards and whale transfer lists. Input rows are not deduplicated."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgertide.functions.amounts import is_whale, mean, usd_literal, safe_divide, total
from ledgertide.functions.chain import in_block_range
from ledgertide.operators.days import get_daily_wallet_addresses, with_day
from ledgertide.operators.labels import with_labels
from ledgertide.operators.transfers import CHAIN_ORDER, filter_whale_transfers
from ledgertide.plans.joins import union_by_name
from ledgertide.plans.ranking import sort_filtered_rows, top_n
from ledgertide.settings import WHALE_THRESHOLD

# Histogram bucket lower bounds in USD: zero, dust, then up to and beyond the whale threshold.
SIZE_BANDS = (0, "0.000001", 1, 10, 100, 1_000, 10_000, 50_000, 1_000_000, 10_000_000)


def transaction_count(transactions: DataFrame) -> DataFrame:
    """Return a single row with the transaction count."""
    return transactions.agg(F.count("*").alias("tx_count"))


def transfer_totals(transfers: DataFrame, round_to: int | None = None) -> DataFrame:
    """Return a single row with the transfer count and volume, optionally rounded half up."""
    volume = total("amount") if round_to is None else F.round(total("amount"), round_to)
    return transfers.agg(
        F.count("*").alias("transfer_count"), volume.alias("total_volume")
    )


def whale_count(transfers: DataFrame, threshold: float = WHALE_THRESHOLD) -> DataFrame:
    """Return a single row with the whale transfer count."""
    return filter_whale_transfers(transfers, threshold).agg(
        F.count("*").alias("whale_count")
    )


def ecosystem_kpis(
    transactions: DataFrame, transfers: DataFrame, threshold: float = WHALE_THRESHOLD
) -> DataFrame:
    """Return the four KPIs as one row, using a single aggregation over batch or streaming input."""
    combined = union_by_name(
        transactions.select(F.lit(1).alias("transaction")), transfers.select("amount")
    )
    return combined.agg(
        F.count("transaction").alias("total_eth_txs"),
        F.count("amount").alias("total_usdt_txs"),
        total("amount").alias("total_usdt_vol"),
        F.count_if(is_whale(threshold)).alias("total_alerts"),
    )


def compute_table_metrics(
    transactions: DataFrame, transfers: DataFrame, threshold: float = WHALE_THRESHOLD
) -> DataFrame:
    """Compute `row_count` and `figure` for transactions, transfers and whales, omitting empty ones.

    `figure` is the mean gas price for transactions, and the total volume for the other two.
    """
    whale_items = F.when(is_whale(threshold), F.lit(["transfers", "whales"]))
    item = F.explode(whale_items.otherwise(F.lit(["transfers"]))).alias("item")
    combined = union_by_name(
        transactions.select(F.lit("transactions").alias("item"), "gas_price_gwei"),
        transfers.select(item, "amount"),
    )
    metric = F.coalesce(mean("gas_price_gwei"), F.sum("amount").cast("double"))
    return combined.groupBy("item").agg(
        F.count("*").alias("row_count"), metric.alias("figure")
    )


def stored_totals(transactions: DataFrame, transfers: DataFrame) -> DataFrame:
    """Return the row counts of both tables and the volume, rounded to cents after summing."""
    return ecosystem_kpis(transactions, transfers).select(
        F.col("total_eth_txs").alias("tx_count"),
        F.col("total_usdt_txs").alias("transfer_count"),
        F.round("total_usdt_vol", 2).cast("decimal(38,2)").alias("total_volume"),
    )


def block_stats(transactions: DataFrame) -> DataFrame:
    """Compute the transaction count and the mean and maximum gas price per non-empty block."""
    return transactions.groupBy("block_number").agg(
        F.count("*").alias("tx_count"),
        mean("gas_price_gwei").alias("avg_gas"),
        F.max("gas_price_gwei").alias("max_gas"),
    )


def recent_block_stats(transactions: DataFrame, limit: int = 20) -> DataFrame:
    """Return the transaction count and mean gas price of the latest blocks, newest first.

    The lower block bound is computed from the block number column alone, so predicate pushdown
    lets the gas price scan skip every row group below it.
    """
    blocks_desc = (
        transactions.select("block_number").distinct().orderBy(F.desc("block_number"))
    )
    (min_block,) = blocks_desc.limit(limit).agg(F.min("block_number")).first()
    stats = block_stats(
        transactions.filter(in_block_range(F.col("block_number"), min_block, None))
    )
    return stats.drop("max_gas").orderBy(F.desc("block_number")).limit(limit)


def aggregate_by_sender(transfers: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the transfer count and total amount per sender, plus any `extra_aggs`."""
    return transfers.groupBy(F.col("from_address").alias("wallet_address")).agg(
        F.count("*").alias("total_transfers"),
        F.sum("amount").alias("total_usdt_sent"),
        *extra_aggs,
    )


def aggregate_by_gas_payer(transactions: DataFrame) -> DataFrame:
    """Compute the transaction count and the mean and maximum gas price per sender."""
    return transactions.groupBy(F.col("from_address").alias("wallet_address")).agg(
        F.count("*").alias("total_txs"),
        mean("gas_price_gwei").alias("avg_gas_gwei"),
        F.max("gas_price_gwei").alias("max_gas_gwei"),
    )


def compute_kpis_from_totals(
    payer_totals: DataFrame, sender_totals: DataFrame
) -> DataFrame:
    """Compute `ecosystem_kpis` from `aggregate_by_gas_payer` and `aggregate_by_sender` output.

    `sender_totals` must include a `whales` count column.
    """
    return union_by_name(payer_totals, sender_totals).agg(
        total("total_txs").alias("total_eth_txs"),
        total("total_transfers").alias("total_usdt_txs"),
        total("total_usdt_sent").alias("total_usdt_vol"),
        total("whales").alias("total_alerts"),
    )


def build_leaderboard(
    wallets: DataFrame, entities: DataFrame, metric_col: str, limit: int
) -> DataFrame:
    """Return the top wallets by `metric_col` in rank order. Labels are joined after the limit."""
    top_wallets = top_n(wallets, [F.desc(metric_col), "wallet_address"], limit)
    return with_labels(top_wallets, entities, entity_label="wallet_address").orderBy(
        "place"
    )


def rank_senders(
    sender_totals: DataFrame, entities: DataFrame, limit: int = 10
) -> DataFrame:
    """Compute `top_senders` from the output of `aggregate_by_sender`."""
    transfer_count = F.col("total_transfers")
    total_sent = F.col("total_usdt_sent")
    avg_size = safe_divide(total_sent, transfer_count).alias("avg_transfer_size")
    metrics = sender_totals.select(
        "wallet_address", transfer_count, total_sent, avg_size
    )
    return build_leaderboard(metrics, entities, "total_usdt_sent", limit)


def rank_gas_payers(
    payer_totals: DataFrame, entities: DataFrame, limit: int = 10
) -> DataFrame:
    """Compute `top_gas_consumers` from the output of `aggregate_by_gas_payer`."""
    return build_leaderboard(payer_totals, entities, "avg_gas_gwei", limit)


def top_senders(
    transfers: DataFrame, entities: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top wallets by amount sent. Wallets of the same entity are ranked separately."""
    return rank_senders(aggregate_by_sender(transfers), entities, limit)


def top_gas_consumers(
    transactions: DataFrame, entities: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top wallets by mean gas price, with no minimum transaction count."""
    return rank_gas_payers(aggregate_by_gas_payer(transactions), entities, limit)


def largest_transfers(transfers: DataFrame, limit: int = 5) -> DataFrame:
    """Return the largest transfers, ranked before their amounts are rounded to cents."""
    return top_n(transfers, [F.desc("amount"), *CHAIN_ORDER], limit).select(
        "place",
        "block_number",
        "tx_hash",
        "from_address",
        "to_address",
        F.round("amount", 2).cast("decimal(38,2)").alias("usdt_amount"),
    )


def get_labelled_whale_transfers(
    transfers: DataFrame,
    entities: DataFrame,
    threshold: float = WHALE_THRESHOLD,
    *extra_cols: str,
) -> DataFrame:
    """Return whale transfers with sender and recipient labels, unsorted."""
    whales = filter_whale_transfers(transfers, threshold)
    return with_labels(
        whales, entities, from_entity="from_address", to_entity="to_address"
    ).select(
        "block_number",
        F.col("amount").alias("usdt_amount"),
        "from_address",
        "to_address",
        "tx_hash",
        "from_entity",
        "to_entity",
        *extra_cols,
    )


def whale_feed(
    transfers: DataFrame, entities: DataFrame, threshold: float = WHALE_THRESHOLD
) -> DataFrame:
    """Return all labelled whale transfers, sorted by block and then amount, both descending."""
    whales = get_labelled_whale_transfers(transfers, entities, threshold, "log_index")
    sort_order = F.desc("block_number"), F.desc("usdt_amount"), "log_index"
    return sort_filtered_rows(whales, *sort_order).drop("log_index")


def whale_alerts(
    transfers: DataFrame, threshold: float = WHALE_THRESHOLD, *extra_cols: str
) -> DataFrame:
    """Return one alerts table row per whale transfer, without grouping or suppression."""
    return filter_whale_transfers(transfers, threshold).select(
        *CHAIN_ORDER,
        "tx_hash",
        F.col("from_address").alias("sender"),
        F.col("to_address").alias("receiver"),
        "amount",
        *extra_cols,
    )


def compute_daily_kpis(
    transactions: DataFrame,
    transfers: DataFrame,
    headers: DataFrame,
    threshold: float = WHALE_THRESHOLD,
) -> DataFrame:
    """Compute the KPIs per UTC day, along with the mean gas price and active wallet count."""
    facts = union_by_name(
        transactions.select("block_number", "value_eth", "gas_price_gwei"),
        transfers.select("block_number", "amount"),
    )
    metrics = {
        "tx_count": F.count("gas_price_gwei"),
        "eth_value": total("value_eth"),
        "gas_total": total("gas_price_gwei"),
        "transfer_count": F.count("amount"),
        "usdt_volume": total("amount"),
        "whale_count": F.count_if(is_whale(threshold)),
    }
    block_totals = facts.groupBy("block_number").agg(
        *(agg.alias(name) for name, agg in metrics.items())
    )
    daily_wallets = get_daily_wallet_addresses(
        transactions, transfers, headers
    ).distinct()
    daily_totals = (
        union_by_name(with_day(block_totals, headers), daily_wallets)
        .groupBy("day")
        .agg(
            *(F.sum(name).alias(name) for name in metrics),
            F.count("wallet_address").alias("active_wallets"),
        )
    )
    return daily_totals.select(
        "day",
        "tx_count",
        "eth_value",
        safe_divide(F.col("gas_total"), F.col("tx_count")).alias("avg_gas_gwei"),
        "transfer_count",
        "usdt_volume",
        "whale_count",
        "active_wallets",
    )


def compute_size_histogram(
    transfers: DataFrame, bands: Sequence[float | str] = SIZE_BANDS
) -> DataFrame:
    """Compute the transfer count, volume and distinct senders per size band.

    Empty bands are included. `bands` must list the lower bounds in ascending order.
    """
    bounds = [usd_literal(band) for band in bands]
    band = F.coalesce(
        *(F.when(F.col("amount") >= bound, bound) for bound in reversed(bounds))
    )
    all_bands = transfers.sparkSession.tvf.explode(F.array(*bounds)).toDF("band_from")
    histogram = (
        union_by_name(
            transfers.select(band.alias("band_from"), "from_address", "amount"),
            all_bands,
        )
        .groupBy("band_from")
        .agg(
            F.count("amount").alias("transfer_count"),
            total("amount").alias("usdt_volume"),
            F.count_distinct("from_address").alias("sender_count"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per band.
    total_volume = F.sum("usdt_volume").over(Window.partitionBy())
    volume_share = F.try_divide(
        F.col("usdt_volume").cast("double"), total_volume.cast("double")
    )
    return histogram.withColumn("volume_share", volume_share).orderBy("band_from")
