"""Jobs that load delivered blocks into the warehouse, keeping one version per block number."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgertide.functions.amounts import total
from ledgertide.operators import blocks
from ledgertide.operators.audit import count_delivery_records
from ledgertide.operators.overview import whale_alerts
from ledgertide.plans.concurrency import run_concurrently
from ledgertide.plans.joins import broadcast_if_small, union_by_name
from ledgertide.plans.staging import stage
from ledgertide.settings import MAINNET_USDT, WHALE_THRESHOLD, Token
from ledgertide.sources.warehouse import Warehouse


def _load_best_deliveries(
    parsed: DataFrame,
    filter_eligible: Callable[[DataFrame], DataFrame],
    warehouse: Warehouse,
    token: Token,
    threshold: float,
) -> DataFrame:
    """Overwrite each block with its best eligible delivery and return the selected headers."""
    # Stage so that each payload is parsed once and deduplication does not shuffle the records.
    parsed = stage(parsed.withColumn("line", F.monotonically_increasing_id()))
    headers = stage(
        blocks.select_best_deliveries(filter_eligible(parsed)).drop(
            "transactions", "logs"
        )
    )
    best_deliveries = parsed.join(
        broadcast_if_small(headers.select("line")), "line", "left_semi"
    )

    transactions = blocks.flatten_transactions(best_deliveries)
    transfers = blocks.decode_transfers(best_deliveries, token)
    alerts = whale_alerts(transfers, threshold, "delivery_id")
    counts = count_delivery_records(headers, transactions, transfers)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.transactions.replace_blocks(headers, transactions),
        lambda: warehouse.transfers.replace_blocks(headers, transfers),
        lambda: warehouse.alerts.replace_blocks(headers, alerts),
        lambda: warehouse.headers.replace_blocks(headers, headers),
        lambda: warehouse.block_counts.replace_blocks(headers, counts),
        lambda: warehouse.rejects.append_new(blocks.rejected_records(parsed, token)),
    )
    return headers


def backfill(
    deliveries: DataFrame,
    warehouse: Warehouse,
    first_block: int | None = None,
    last_block: int | None = None,
    token: Token = MAINNET_USDT,
    threshold: float = WHALE_THRESHOLD,
) -> None:
    """Load an inclusive block range, with its headers, alerts, block counts and rejected records.

    Each block is overwritten with its latest delivery that has logs, falling back to its latest
    delivery overall. The load is idempotent, so reruns and overlapping ranges add no duplicates.
    """
    parsed = blocks.filter_by_block_range(
        blocks.parse_deliveries(deliveries), first_block, last_block
    )
    _load_best_deliveries(parsed, blocks.readable, warehouse, token, threshold)


def compute_block_totals(
    warehouse: Warehouse, **tables_to_count: DataFrame
) -> DataFrame:
    """Aggregate stored totals per block, adding a row count column for each keyword's table."""
    combined = union_by_name(
        warehouse.transactions.read().select("block_number", "value_eth"),
        warehouse.transfers.read().select("block_number", "amount"),
        *(
            table.select("block_number", F.lit(1).alias(name))
            for name, table in tables_to_count.items()
        ),
    )
    return combined.groupBy("block_number").agg(
        F.count("value_eth").alias("tx_count"),
        total("value_eth").alias("eth_value"),
        F.count("amount").alias("transfer_count"),
        total("amount").alias("usdt_volume"),
        *(F.count(name).alias(name) for name in tables_to_count),
    )


def merge_feed(
    deliveries: DataFrame,
    warehouse: Warehouse,
    token: Token = MAINNET_USDT,
    threshold: float = WHALE_THRESHOLD,
) -> DataFrame:
    """Upsert blocks: insert new ones and fully replace refetched or reorged ones, alerts included.

    Deliveries without logs are ignored because they would delete a block's stored transfers.
    Returns the post-merge `compute_block_totals` with each block's `outcome`: inserted, replaced
    or kept.
    """
    stored = union_by_name(warehouse.transactions.read(), warehouse.transfers.read())
    parsed = blocks.parse_deliveries(deliveries)
    delivered = _load_best_deliveries(
        parsed, blocks.complete, warehouse, token, threshold
    )
    outcome = (
        F.when(F.col("delivered") == 0, "kept")
        .when(F.col("stored") == 0, "inserted")
        .otherwise("replaced")
    )
    return compute_block_totals(warehouse, stored=stored, delivered=delivered).select(
        "block_number",
        outcome.alias("outcome"),
        "tx_count",
        "eth_value",
        "transfer_count",
        "usdt_volume",
    )
