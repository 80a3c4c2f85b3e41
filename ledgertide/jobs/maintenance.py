"""Import, compaction and repair jobs for the warehouse tables."""

import hashlib
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgertide.functions.chain import in_block_range
from ledgertide.operators import audit, logs
from ledgertide.operators.overview import whale_alerts
from ledgertide.operators.transfers import CHAIN_ORDER
from ledgertide.plans.concurrency import run_concurrently
from ledgertide.plans.joins import broadcast_if_small, union_by_name
from ledgertide.plans.ranking import top_per_group
from ledgertide.plans.staging import stage
from ledgertide.settings import MAINNET_USDT, WHALE_THRESHOLD, Token
from ledgertide.sources.dataset import FACT_TABLES, Dataset, normalized_hex_columns
from ledgertide.sources.folders import Folder
from ledgertide.sources.landing import write_landing, read_landing
from ledgertide.sources.tables import (
    BLOCKS_PER_BUCKET,
    BatchId,
    BlockTable,
    Table,
    quarantine,
)
from ledgertide.sources.warehouse import Warehouse
from ledgertide.streaming.running import write_batches


def _process_new_files(
    source: Dataset,
    name: str,
    warehouse: Warehouse,
    write: Callable[[DataFrame, BatchId], None],
) -> None:
    """Call `write` on micro-batches of the table's files that this warehouse has not processed yet."""
    source_hash = hashlib.sha256(
        Folder(source.spark, source.root).uri().encode()
    ).hexdigest()[:16]
    checkpoint = warehouse.checkpoint(f"{name}-from-{source_hash}")
    write_batches(source.stream(name), write, checkpoint, drain=True).awaitTermination()


def import_tables(
    source: Dataset,
    warehouse: Warehouse,
    table_names: Sequence[str] = FACT_TABLES,
    threshold: float | None = None,
) -> None:
    """Append the transactions and transfers from `source` without deduplicating them.

    If `threshold` is set, every transfer at or above it raises an alert. The import is incremental:
    each file is processed once, even if the source is given by a different but equivalent path.
    """

    def append_batch(name: str, df: DataFrame, batch_id: BatchId) -> None:
        warehouse.fact_tables()[name].append(df, batch_id)
        if name == "token_transfers" and threshold is not None:
            warehouse.alerts.append(whale_alerts(df, threshold), batch_id)

    tasks = (
        partial(_process_new_files, source, n, warehouse, partial(append_batch, n))
        for n in table_names
    )
    run_concurrently(warehouse.spark, *tasks)


def land_feed(source: Dataset, warehouse: Warehouse) -> str:
    """Write new deliveries from the recorded feed to the landing folder and return its path."""
    landing_path = warehouse.path("landing")
    start_markers = Folder(source.spark, f"{landing_path}/_begun")
    start_markers.make()

    def write_batch(deliveries: DataFrame, batch_id: BatchId) -> None:
        # An interrupted run may have partially written this batch, so skip deliveries already landed.
        if not start_markers.create_text(f"{batch_id.source}-{batch_id.number}", ""):
            landed_ids = read_landing(source.spark, landing_path).select("delivery_id")
            deliveries = deliveries.join(landed_ids, "delivery_id", "left_anti")
        write_landing(deliveries, landing_path)

    _process_new_files(source, "block_feed", warehouse, write_batch)
    return landing_path


def _build_compaction_report(
    before_df: DataFrame, after_df: DataFrame, bucket: Column
) -> DataFrame:
    normalized_cols = normalized_hex_columns()
    index_col = F.col("tx_index" if "tx_index" in before_df.columns else "log_index")
    changed_index = F.when(
        F.array(*normalized_cols) != F.array(*normalized_cols.values()), index_col
    )
    before_stats = before_df.groupBy(bucket).agg(
        F.count("*").alias("rows_before"),
        F.count_distinct("block_number", changed_index).alias("rows_respelled"),
    )
    after_stats = after_df.groupBy(bucket).agg(
        F.count("*").alias("rows_after"),
        F.count_distinct("from_address").alias("sender_count"),
    )
    return before_stats.join(after_stats, "block_bucket").select(
        "block_bucket", "rows_before", "rows_after", "rows_respelled", "sender_count"
    )


def compact_tables(source: Dataset, warehouse: Warehouse) -> DataFrame:
    """Overwrite the warehouse's fact tables with hex-normalized, deduplicated rows from `source`.

    Returns, per table and bucket, the row counts before and after, the number of retained rows
    changed by normalization, and the number of distinct senders.
    """

    def compact(name: str) -> DataFrame:
        table = warehouse.fact_tables()[name]
        raw_df = source.raw(name)
        table.overwrite(
            table.clustered(raw_df.withColumns(normalized_hex_columns()).distinct())
        )
        report = _build_compaction_report(raw_df, table.read(), table.bucket())
        return report.select(F.lit(name).alias("table_name"), "*")

    return union_by_name(
        *run_concurrently(
            warehouse.spark, *(partial(compact, name) for name in FACT_TABLES)
        )
    )


def _deduplicate_by_position(df: DataFrame, *index_cols: str) -> DataFrame:
    # Prefer rows from the feed over imported rows, which have a null `delivery_id`.
    order = [F.desc_nulls_last(name) for name in ("delivery_id", *df.columns)]
    return top_per_group(df, ["block_number", *index_cols], order, 1)


def compact_warehouse(
    warehouse: Warehouse, first_block: int | None = None, last_block: int | None = None
) -> DataFrame:
    """Deduplicate in place to one canonical row per chain position, and merge small files.

    Each block height keeps the rows, alerts and header from the best delivery of its canonical
    version, and the headers of those deliveries are returned. Rows from non-canonical forks move
    to orphan tables and are restored if later blocks extend the fork, so the result does not
    depend on when or how often this runs.

    Only buckets that overlap the block range are rewritten, and concurrently appended rows are
    preserved. Raises `RewriteConflict` if ingestion merges the same files first.
    """
    first = (
        None
        if first_block is None
        else first_block // BLOCKS_PER_BUCKET * BLOCKS_PER_BUCKET
    )
    last = (
        None
        if last_block is None
        else (last_block // BLOCKS_PER_BUCKET + 1) * BLOCKS_PER_BUCKET - 1
    )
    join_key = audit.DELIVERY_KEY
    is_canonical = F.col("is_canonical")
    saved_deliveries = warehouse.block_counts.read_range(first, None).filter(
        F.col("times_saved") > 0
    )
    best_headers = stage(audit.select_best_header_per_version(saved_deliveries))
    canonical_headers = best_headers.filter(
        is_canonical & in_block_range(F.col("block_number"), first, last)
    )
    # A null `is_canonical` marks a delivery permanently superseded by another of the same version.
    delivery_status = (
        saved_deliveries.select(*join_key)
        .distinct()
        .join(best_headers.select(*join_key, is_canonical), join_key, "left")
    )
    excluded_deliveries = broadcast_if_small(
        stage(delivery_status.filter(~is_canonical.eqNullSafe(True)))
    )

    def reconcile_rows(orphans: Table, index_col: str, df: DataFrame) -> DataFrame:
        orphans.append_new(
            df.join(excluded_deliveries.filter(~is_canonical), join_key, "left_semi")
        )
        orphans.merge_fragments()
        restored_df = orphans.read().join(canonical_headers, join_key, "left_semi")
        retained_df = union_by_name(
            df.join(excluded_deliveries, join_key, "left_anti"), restored_df
        )
        # Defer rows to the next run if ingestion has not yet recorded their batch in `block_counts`.
        unrecorded_keys = (
            df.select(*join_key)
            .dropna()
            .distinct()
            .join(saved_deliveries, join_key, "left_anti")
        )
        pending_keys = broadcast_if_small(
            stage(unrecorded_keys.withColumn("waits", F.col("delivery_id")))
        )
        return _deduplicate_by_position(
            retained_df.join(pending_keys, join_key, "left"), index_col, "waits"
        )

    def compact(table: BlockTable, index_col: str) -> None:
        table.rewrite_buckets(
            partial(reconcile_rows, warehouse.orphans_of(table), index_col), first, last
        )

    def upsert_canonical_headers(headers: DataFrame) -> DataFrame:
        return _deduplicate_by_position(
            union_by_name(
                headers, canonical_headers.select(*headers.columns, "delivery_id")
            )
        )

    run_concurrently(
        warehouse.spark,
        partial(compact, warehouse.transactions, "tx_index"),
        partial(compact, warehouse.transfers, "log_index"),
        partial(compact, warehouse.alerts, "log_index"),
        partial(
            warehouse.headers.rewrite_buckets, upsert_canonical_headers, first, last
        ),
    )

    def recompute_counts(counts_df: DataFrame) -> DataFrame:
        tables = warehouse.fact_tables().values()
        return audit.recompute_delivery_counts(
            counts_df, *(t.read_internal_range(first, last) for t in tables)
        )

    warehouse.block_counts.rewrite_buckets(recompute_counts, first, last)
    return canonical_headers.select(
        *warehouse.headers.schema.names, "delivery_id", "has_logs"
    )


def _find_missing_rows(table: BlockTable, df: DataFrame) -> DataFrame:
    existing_keys = table.read_blocks(df).select(*CHAIN_ORDER).distinct()
    return df.join(existing_keys, list(CHAIN_ORDER), "left_anti")


def repair_transfers(
    event_logs: DataFrame,
    warehouse: Warehouse,
    token: Token = MAINNET_USDT,
    threshold: float = WHALE_THRESHOLD,
) -> DataFrame:
    """Backfill missing transfers from a raw log export and return the inserted rows.

    Inserted whale transfers raise alerts. Existing rows are never updated, even if the export
    differs. The token's malformed Transfer logs are quarantined in the `rejected_logs` table.
    """
    positioned_logs = logs.with_log_position(event_logs)
    transfers = warehouse.transfers
    alerts = warehouse.alerts

    def insert_missing() -> DataFrame:
        missing_df = stage(
            _find_missing_rows(
                transfers,
                stage(logs.decode_token_transfers(positioned_logs, token).distinct()),
            )
        )
        # Write alerts first, so that a rerun after an interruption finds the same transfers missing.
        alerts.append(_find_missing_rows(alerts, whale_alerts(missing_df, threshold)))
        transfers.append(missing_df)
        return missing_df

    invalid_logs = logs.get_invalid_transfer_logs(
        positioned_logs.filter(logs.is_transfer(token))
    )
    quarantine_invalid = partial(
        quarantine, invalid_logs, warehouse.path("rejected_logs")
    )
    return run_concurrently(warehouse.spark, insert_missing, quarantine_invalid)[0]
