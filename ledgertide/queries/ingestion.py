"""Queries that decode and load the recorded node feed and the raw log export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgertide.jobs import loading
from ledgertide.jobs.dashboard import ingest_landing_files
from ledgertide.jobs.maintenance import land_feed
from ledgertide.jobs.settlement import ingest_and_reconcile
from ledgertide.operators import audit, blocks, logs
from ledgertide.plans.joins import union_by_name
from ledgertide.queries.defaults import TOKEN, resolve_output_dir
from ledgertide.settings import Token
from ledgertide.sources.dataset import Dataset
from ledgertide.sources.landing import read_landing, stream_landing
from ledgertide.sources.tables import quarantine
from ledgertide.sources.warehouse import Warehouse
from ledgertide.streaming.ingestion import start_ingestion


def continuous_ingestion(
    spark: SparkSession,
    data_dir: str,
    start_block: int | None = None,
    token: Token = TOKEN,
    output: str | None = None,
) -> DataFrame:
    """Stream the landing files into a warehouse and return the stored totals per block."""
    warehouse = Warehouse(spark, resolve_output_dir(spark, output))
    deliveries = stream_landing(spark, land_feed(Dataset(spark, data_dir), warehouse))
    query = start_ingestion(
        deliveries, warehouse, start_block=start_block, token=token, drain=True
    )
    query.awaitTermination()
    return loading.compute_block_totals(warehouse, alert_count=warehouse.alerts.read())


def stream_ingest_progress(
    spark: SparkSession, data_dir: str, token: Token = TOKEN, output: str | None = None
) -> DataFrame:
    """Stream the landing files into a warehouse and report saved and failed counts per block."""
    warehouse = Warehouse(spark, resolve_output_dir(spark, output))
    ingest_landing_files(
        land_feed(Dataset(spark, data_dir), warehouse), warehouse, token
    )
    return warehouse.block_counts.progress()


def settle_reorganisations(
    spark: SparkSession, data_dir: str, token: Token = TOKEN, output: str | None = None
) -> DataFrame:
    """Ingest the landing files, keep only the canonical chain and report the result per block."""
    warehouse = Warehouse(spark, resolve_output_dir(spark, output))
    return ingest_and_reconcile(
        land_feed(Dataset(spark, data_dir), warehouse), warehouse, token
    )


def block_range_backfill(
    spark: SparkSession,
    data_dir: str,
    first_block: int | None = None,
    last_block: int | None = None,
    token: Token = TOKEN,
    output: str | None = None,
) -> DataFrame:
    """Backfill a block range from the landing files and return all records in the warehouse."""
    warehouse = Warehouse(spark, resolve_output_dir(spark, output))
    landing_dir = land_feed(Dataset(spark, data_dir), warehouse)
    deliveries = read_landing(spark, landing_dir, first_block, last_block)
    loading.backfill(deliveries, warehouse, first_block, last_block, token)

    def tag_records(df: DataFrame, kind: str, index_column: str) -> DataFrame:
        return df.select(F.lit(kind).alias("kind"), "*").withColumnRenamed(
            index_column, "item_index"
        )

    return union_by_name(
        tag_records(warehouse.transactions.read(), "transaction", "tx_index"),
        tag_records(
            warehouse.transfers.read().drop("token_symbol"), "transfer", "log_index"
        ),
    )


def flatten_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all deliveries into valid transactions with exact ETH values and gas prices."""
    return blocks.flatten_transactions(
        blocks.parse_deliveries(Dataset(spark, data_dir).deliveries)
    )


def decode_transfers(
    spark: SparkSession, data_dir: str, token: Token = TOKEN
) -> DataFrame:
    """Decode the sender, recipient and exact amount of each valid token transfer in the feed."""
    parsed = blocks.parse_deliveries(Dataset(spark, data_dir).deliveries)
    return blocks.decode_transfers(parsed, token)


def rejected_records(
    spark: SparkSession, data_dir: str, token: Token = TOKEN, output: str | None = None
) -> DataFrame:
    """Write invalid deliveries and records to the dead-letter table, with rejection reasons."""
    dead_letter_table = Warehouse(spark, resolve_output_dir(spark, output)).rejects
    parsed = blocks.parse_deliveries(Dataset(spark, data_dir).deliveries)
    dead_letter_table.append_new(blocks.rejected_records(parsed, token))
    return dead_letter_table.read()


def block_range_scan(
    spark: SparkSession,
    data_dir: str,
    first_block: int | None = 22_000_000,
    last_block: int | None = 22_400_000,
) -> DataFrame:
    """Return the header and record counts of each delivered block in an inclusive range."""
    deliveries = Dataset(spark, data_dir).deliveries_near(first_block, last_block)
    return blocks.scan_blocks(deliveries, first_block, last_block)


def block_range_logs(
    spark: SparkSession,
    data_dir: str,
    first_block: int | None = None,
    last_block: int | None = None,
) -> DataFrame:
    """Return the feed's event logs in an inclusive block range, with comma-separated topics."""
    deliveries = Dataset(spark, data_dir).deliveries_near(first_block, last_block)
    event_logs = blocks.scan_logs(deliveries, first_block, last_block)
    return event_logs.withColumn("topics", F.array_join("topics", ","))


def filter_transfer_logs(
    spark: SparkSession,
    data_dir: str,
    first_block: int | None = None,
    last_block: int | None = None,
    token: Token = TOKEN,
) -> DataFrame:
    """Return the token's Transfer logs from the raw log export without decoding them."""
    event_logs = logs.with_log_position(Dataset(spark, data_dir).event_logs)
    return logs.filter_transfer_logs(event_logs, token, first_block, last_block)


def decode_listed_tokens(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode the transfers of all listed tokens and quarantine their malformed logs."""
    data = Dataset(spark, data_dir)
    event_logs = logs.with_log_position(data.event_logs)
    invalid_logs = logs.get_invalid_transfer_logs(
        logs.filter_listed_token_logs(event_logs, data.tokens)
    )
    quarantine(invalid_logs, f"{resolve_output_dir(spark, output)}/rejected_logs")
    return logs.decode_listed_tokens(event_logs, data.tokens)


def token_volume_full_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact raw transfer volume per token, supporting the full uint256 range."""
    return logs.compute_token_volumes(
        logs.with_log_position(Dataset(spark, data_dir).event_logs)
    )


def canonical_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve which of the competing blocks delivered at each height is canonical."""
    return audit.resolve_canonical_chain(Dataset(spark, data_dir).deliveries)


def alert_confirmations(
    spark: SparkSession, data_dir: str, token: Token = TOKEN
) -> DataFrame:
    """Check which whale alerts remain valid after chain reorgs and which must be retracted."""
    return audit.check_alert_confirmations(Dataset(spark, data_dir).deliveries, token)


def endpoint_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily failures and delivery latency for each node endpoint."""
    return audit.compute_endpoint_health(Dataset(spark, data_dir).deliveries)
