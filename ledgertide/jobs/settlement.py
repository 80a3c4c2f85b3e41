"""Reconcile a warehouse with the canonical chain and validate the result."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgertide.jobs.dashboard import ingest_landing_files
from ledgertide.jobs.loading import compute_block_totals
from ledgertide.jobs.maintenance import compact_warehouse
from ledgertide.plans.concurrency import run_concurrently
from ledgertide.settings import MAINNET_USDT, Token
from ledgertide.sources.tables import BlockTable
from ledgertide.sources.warehouse import Warehouse


def verify_unique_places(table: BlockTable, index: str) -> None:
    """Raise `ValueError` if the table has duplicate (`block_number`, `index`) keys."""
    key_counts = table.read().groupBy("block_number", index).count()
    if duplicate := key_counts.filter(F.col("count") > 1).first():
        raise ValueError(
            f"{table.path} repeats {index} {duplicate[1]} of block {duplicate[0]}"
        )


def ingest_and_reconcile(
    landing_path: str, warehouse: Warehouse, token: Token = MAINNET_USDT
) -> DataFrame:
    """Ingest the landing files, then drop rows from non-canonical forks and duplicate deliveries.

    Canonical blocks that were never delivered with logs are listed in `blocks_without_logs` for
    refetching; transfers from a non-canonical block are never substituted. Returns, for each
    delivered block height, the retained delivery, the totals from `compute_block_totals`, and the
    number of ingested rows that were removed. Safe to rerun after an interruption.
    """
    ingest_landing_files(landing_path, warehouse, token)
    canonical_headers = compact_warehouse(warehouse)
    run_concurrently(
        warehouse.spark,
        partial(verify_unique_places, warehouse.transactions, "tx_index"),
        partial(verify_unique_places, warehouse.transfers, "log_index"),
        partial(
            warehouse.blocks_without_logs.overwrite,
            canonical_headers.filter(~F.col("has_logs")),
        ),
    )
    counts_df = warehouse.block_counts.read_internal()
    removed_counts = counts_df.groupBy("block_number").agg(
        F.sum(F.col("rows_saved") - F.col("tx_count") - F.col("transfer_count")).alias(
            "gone"
        )
    )
    return (
        canonical_headers.join(
            compute_block_totals(warehouse, headers=canonical_headers), "block_number"
        )
        .join(removed_counts, "block_number")
        .select(
            "block_number",
            "block_hash",
            "delivery_id",
            (~F.col("has_logs")).alias("logs_missing"),
            "tx_count",
            "eth_value",
            "transfer_count",
            "usdt_volume",
            F.col("gone").alias("rows_removed"),
        )
    )
