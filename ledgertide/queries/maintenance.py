"""Queries that audit the stored tables and repair copies of them."""

from pyspark.sql import DataFrame, SparkSession

from ledgertide.jobs import loading, maintenance
from ledgertide.jobs.registry import EntityRegistry
from ledgertide.operators import audit
from ledgertide.queries.defaults import TOKEN, resolve_output_dir
from ledgertide.settings import WHALE_THRESHOLD, Token
from ledgertide.sources.dataset import Dataset
from ledgertide.sources.warehouse import Warehouse


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored transactions and transfers per block, including blocks with none."""
    data = Dataset(spark, data_dir)
    return audit.summarize_ingestion(data.headers, data.transactions, data.transfers)


def block_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing block ranges that need a backfill."""
    data = Dataset(spark, data_dir)
    return audit.find_block_gaps(data.headers, data.transactions, data.transfers)


def stored_block_audit(
    spark: SparkSession, data_dir: str, token: Token = TOKEN
) -> DataFrame:
    """Find blocks whose stored rows are inconsistent and report their integrity issues."""
    data = Dataset(spark, data_dir)
    return audit.find_integrity_issues(
        data.headers, data.transactions, data.transfers, token
    )


def refetch_ranges(
    spark: SparkSession, data_dir: str, token: Token = TOKEN
) -> DataFrame:
    """Find the missing or corrupt block ranges that the fetch job should request again."""
    data = Dataset(spark, data_dir)
    return audit.find_refetch_ranges(
        data.headers, data.transactions, data.transfers, token
    )


def compact_stored_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write deduplicated, normalized transaction and transfer tables, and report per bucket."""
    warehouse = Warehouse(spark, resolve_output_dir(spark, output))
    return maintenance.compact_tables(Dataset(spark, data_dir), warehouse)


def merge_feed_into_tables(
    spark: SparkSession, data_dir: str, token: Token = TOKEN, output: str | None = None
) -> DataFrame:
    """Upsert the feed into copies of the transaction and transfer tables, and report per block."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, resolve_output_dir(spark, output))
    maintenance.import_tables(data, warehouse)
    return loading.merge_feed(data.deliveries, warehouse, token)


def repair_lost_transfers(
    spark: SparkSession, data_dir: str, token: Token = TOKEN, output: str | None = None
) -> DataFrame:
    """Backfill a copy of the transfers table from the log export and return the inserted rows."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, resolve_output_dir(spark, output))
    maintenance.import_tables(data, warehouse, ["token_transfers"])
    return maintenance.repair_transfers(data.event_logs, warehouse, token)


def reconcile_whale_alerts(
    spark: SparkSession,
    data_dir: str,
    token: Token = TOKEN,
    threshold: float = WHALE_THRESHOLD,
    output: str | None = None,
) -> DataFrame:
    """Merge the feed and log export into a copy of the transfers and return the alert diff."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, resolve_output_dir(spark, output))
    maintenance.import_tables(data, warehouse, ["token_transfers"], threshold)
    previous_alerts = warehouse.alerts.read()
    loading.merge_feed(data.deliveries, warehouse, token, threshold)
    maintenance.repair_transfers(data.event_logs, warehouse, token, threshold)
    return audit.diff_alerts(previous_alerts, warehouse.alerts.read())


def registry_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply analyst updates to a copy of the entity registry and return the result."""
    data = Dataset(spark, data_dir)
    registry = EntityRegistry(Warehouse(spark, resolve_output_dir(spark, output)))
    registry.seed(data.entities)
    registry.apply(data.entity_updates)
    return registry.read()
