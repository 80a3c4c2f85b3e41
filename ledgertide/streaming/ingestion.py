"""Streaming ingestion of node deliveries into tables."""

from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgertide.operators import blocks
from ledgertide.operators.audit import count_delivery_records
from ledgertide.operators.overview import whale_alerts
from ledgertide.plans.concurrency import run_concurrently
from ledgertide.plans.joins import broadcast_ids_if_small, union_by_name
from ledgertide.plans.staging import cached
from ledgertide.settings import MAINNET_USDT, WHALE_THRESHOLD, Token
from ledgertide.sources import schemas
from ledgertide.sources.chain_head import HeadReader, stream_chain
from ledgertide.sources.nodes import Transport
from ledgertide.sources.tables import (
    BLOCKS_PER_SMALL_BUCKET,
    BatchId,
    BlockTable,
    Table,
)
from ledgertide.sources.warehouse import Warehouse
from ledgertide.streaming.running import for_each_batch


def start_ingestion(
    deliveries: DataFrame,
    warehouse: Warehouse,
    *,
    source: str = "landing",
    start_block: int | None = None,
    token: Token = MAINNET_USDT,
    threshold: float = WHALE_THRESHOLD,
    drain: bool = False,
) -> StreamingQuery:
    """Append the transactions, transfers, whale alerts, counts and rejects of every delivery.

    A block that is delivered twice is stored twice, until `compact_warehouse` or `merge_feed`
    deduplicates it; only its header is upserted. Small files are compacted after each write. The
    checkpoint is stored in the warehouse under the `source` name, so a restart on the same root
    resumes from it.
    """

    def write_batch(parsed: DataFrame, batch_id: BatchId) -> None:
        def append_and_compact(table: Table, df: DataFrame) -> None:
            table.append(df, batch_id)
            table.merge_fragments()

        def upsert_headers() -> None:
            table = warehouse.headers
            headers = blocks.select_best_deliveries(parsed)
            table.replace_blocks(headers, headers, batch_id)
            table.merge_fragments()

        def append_transfers_alerts_and_counts() -> None:
            with cached(blocks.decode_transfers(parsed, token)) as transfers:
                # This write populates the cache, so the logs are decoded once for all three tables.
                append_and_compact(warehouse.transfers, transfers)
                alerts = whale_alerts(transfers, threshold, "delivery_id")
                counts = count_delivery_records(parsed, transactions, transfers)
                run_concurrently(
                    parsed.sparkSession,
                    lambda: append_and_compact(warehouse.alerts, alerts),
                    lambda: append_and_compact(warehouse.block_counts, counts),
                )

        transactions = blocks.flatten_transactions(parsed)
        run_concurrently(
            parsed.sparkSession,
            lambda: append_and_compact(warehouse.transactions, transactions),
            append_transfers_alerts_and_counts,
            lambda: append_and_compact(
                warehouse.rejects, blocks.rejected_records(parsed, token)
            ),
            upsert_headers,
        )

    parsed = blocks.filter_by_block_range(
        blocks.parse_deliveries(deliveries), start_block, None
    )
    return for_each_batch(parsed, write_batch, warehouse.checkpoint(source), drain)


def start_chain_ingestion(
    warehouse: Warehouse,
    endpoints: Sequence[str],
    transport: Transport,
    read_head: HeadReader,
    *,
    first_block: int | None = None,
    confirmations: int = 0,
    token: Token = MAINNET_USDT,
    threshold: float = WHALE_THRESHOLD,
    drain: bool = False,
) -> StreamingQuery:
    """Ingest each new block from the nodes exactly once, even across restarts."""
    deliveries = stream_chain(
        warehouse.spark,
        endpoints,
        transport,
        read_head,
        checkpoint=warehouse.checkpoint("chain"),
        first_block=first_block,
        confirmations=confirmations,
    )
    return start_ingestion(
        deliveries,
        warehouse,
        source="chain",
        token=token,
        threshold=threshold,
        drain=drain,
    )


class LiveTransfers:
    """A transfers table that keeps only the latest delivery with logs for each block number."""

    _SCHEMA = """
        block_number bigint, log_index int, delivery_id bigint, block_hash string, tx_hash string,
        from_address string, to_address string, amount decimal(38,6)"""

    def __init__(
        self, spark: SparkSession, base_path: str, token: Token = MAINNET_USDT
    ):
        self._rows = BlockTable(
            spark, f"{base_path}/transfers", self._SCHEMA, BLOCKS_PER_SMALL_BUCKET
        )
        self.rejects = Table(spark, f"{base_path}/rejects", schemas.REJECTS)
        self._checkpoint = f"{base_path}/_checkpoint"
        self._token = token

    def start(self, deliveries: DataFrame, drain: bool = False) -> StreamingQuery:
        parsed = blocks.parse_deliveries(deliveries)
        return for_each_batch(parsed, self._take, self._checkpoint, drain)

    def read(self) -> DataFrame:
        return self._rows.read().filter(F.isnotnull("log_index"))

    def _take(self, parsed: DataFrame, batch_id: BatchId) -> None:
        run_concurrently(
            parsed.sparkSession,
            lambda: self._replace_older(parsed, batch_id),
            lambda: self.rejects.append(
                blocks.rejected_records(parsed, self._token), batch_id
            ),
        )
        self.rejects.merge_fragments()

    def _replace_older(self, parsed: DataFrame, batch_id: BatchId) -> None:
        # Select deliveries by header to avoid shuffling logs. `line` distinguishes duplicates.
        deliveries = blocks.complete(
            parsed.withColumn("line", F.monotonically_increasing_id())
        )
        header_columns = ("block_number", "delivery_id", "block_hash", "line")
        candidates = blocks.select_best_deliveries(deliveries).select(*header_columns)
        # Each block has a marker row with a null log index, to track deliveries without transfers.
        existing = self._rows.read_blocks(deliveries).filter(F.isnull("log_index"))
        existing = existing.select(
            "block_number", F.col("delivery_id").alias("standing_id")
        )
        is_newer = F.isnull("standing_id") | (
            F.col("delivery_id") > F.col("standing_id")
        )
        updates = candidates.join(existing, "block_number", "left").filter(is_newer)
        # Skip caching for an empty table: with no blocks to look up, `updates` is used only once.
        with cached(updates) if self._rows.folders() else nullcontext():
            line_ids = broadcast_ids_if_small(updates.select("line"), among=parsed)
            transfers = blocks.decode_transfers(
                deliveries, self._token, "block_hash", "line"
            )
            # A semi join would be pushed into both sides of the union and compute `updates` twice.
            rows = union_by_name(deliveries.select(*header_columns), transfers).join(
                line_ids, "line"
            )
            self._rows.replace_blocks(updates, self._rows.clustered(rows), batch_id)
        self._rows.merge_fragments()
