"""The tables populated by ingestion, under one root folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgertide.sources import schemas
from ledgertide.sources.tables import BlockTable, Table


class BlockCounts(BlockTable):
    """An audit table with each delivery's header, save status and row counts.

    `rows_saved` is the number of rows originally written. `tx_count` and `transfer_count` are the
    numbers that remain in the tables.
    """

    _ENTRY = """
        delivery_id bigint, has_logs boolean, times_saved bigint, times_failed bigint,
        rows_saved bigint, tx_count bigint, transfer_count bigint"""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, f"{schemas.HEADERS}, {self._ENTRY}")

    def progress(self) -> DataFrame:
        """Return delivery outcomes and stored row counts for each delivered or requested block."""
        without_logs = F.when(~F.col("has_logs"), F.col("times_saved")).otherwise(0)
        sum_columns = (
            "times_saved",
            "times_without_logs",
            "times_failed",
            "tx_count",
            "transfer_count",
        )
        entries = self.read_internal().withColumn("times_without_logs", without_logs)
        return entries.groupBy("block_number").agg(
            *(F.sum(name).alias(name) for name in sum_columns)
        )

    def read(self) -> DataFrame:
        """Return the stored row counts for each saved block."""
        saved_blocks = self.progress().filter(F.col("times_saved") > 0)
        return saved_blocks.select("block_number", "tx_count", "transfer_count")


class Warehouse:
    """Write access to a warehouse root. Addresses and hashes are lowercase and `0x`-prefixed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, source: str) -> str:
        """Return the checkpoint location for a stream that writes to this warehouse."""
        return self.path(f"_checkpoints/{source}")

    def _records(
        self, name: str, schema: str, bloom_columns: Sequence[str] = ()
    ) -> BlockTable:
        """Return a table with an internal, nullable `delivery_id` column for lineage."""
        path = self.path(name)
        full_schema = f"{schema}, delivery_id bigint"
        return BlockTable(
            self.spark,
            path,
            full_schema,
            searched=bloom_columns,
            internal=["delivery_id"],
        )

    def orphans_of(self, table: BlockTable) -> Table:
        """Return the table of rows from orphaned forks, kept in case a reorg restores them."""
        return Table(self.spark, f"{table.path}_orphaned", table.schema)

    @property
    def transactions(self) -> BlockTable:
        return self._records("eth_transactions", schemas.TRANSACTIONS, ["from_address"])

    @property
    def transfers(self) -> BlockTable:
        return self._records(
            "token_transfers", schemas.TRANSFERS, ["from_address", "to_address"]
        )

    @property
    def headers(self) -> BlockTable:
        return BlockTable(self.spark, self.path("block_headers"), schemas.HEADERS)

    @property
    def block_counts(self) -> BlockCounts:
        return BlockCounts(self.spark, self.path("block_counts"))

    @property
    def alerts(self) -> BlockTable:
        return self._records("alerts", schemas.ALERTS)

    @property
    def rejects(self) -> Table:
        return Table(self.spark, self.path("rejects"), schemas.REJECTS)

    @property
    def blocks_without_logs(self) -> Table:
        return Table(self.spark, self.path("blocks_without_logs"), schemas.HEADERS)

    def fact_tables(self) -> dict[str, BlockTable]:
        """Return the transactions and transfers tables, keyed by name."""
        return {
            "eth_transactions": self.transactions,
            "token_transfers": self.transfers,
        }
