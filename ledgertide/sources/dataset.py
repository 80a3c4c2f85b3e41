"""Read access to a directory of blockchain tables."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgertide.functions.hexadecimal import normalize_hash
from ledgertide.sources import schemas
from ledgertide.sources.additions import stream_appended_rows
from ledgertide.sources.folders import Folder
from ledgertide.sources.landing import (
    as_deliveries,
    create_file_stream_reader,
    list_paths_in_range,
    read_landing,
)
from ledgertide.sources.tables import Table

FACT_TABLES = ("eth_transactions", "token_transfers")


def normalized_hex_columns() -> dict[str, Column]:
    """Return expressions for the lowercase, `0x`-prefixed transaction hash and addresses."""
    return {
        "tx_hash": normalize_hash("tx_hash"),
        "from_address": F.lower("from_address"),
        "to_address": F.lower("to_address"),
    }


class Dataset:
    """Loads the tables under a root directory as inputs for the operators.

    A table is either an export or a warehouse table `<name>`. An export is `<name>.parquet`,
    `<name>.json` in JSON Lines format, or a Parquet directory `<name>` written by Spark. If none
    of these exists, the table reads as empty.

    Exported transactions and transfers may contain mixed-case addresses and are normalized on
    read. Warehouse tables are already normalized, so address filters are pushed down to the scan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def raw(self, name: str) -> DataFrame:
        """Read a table as stored, without normalization."""
        schema = schemas.SCHEMAS_BY_TABLE[name]
        export_name = self._export(name)
        if export_name is None:
            return Table(self.spark, f"{self.root}/{name}", schema).read()
        path = f"{self.root}/{export_name}"
        if not export_name.endswith(".json"):
            return self.spark.read.schema(schema).parquet(path)
        if name == "block_feed":
            return read_landing(self.spark, path)
        return self.spark.read.json(path, schema, mode="FAILFAST")

    def table(self, name: str) -> DataFrame:
        """Read a table, normalizing hashes and addresses in exported fact tables."""
        df = self.raw(name)
        if name in FACT_TABLES and self._export(name):
            return df.withColumns(normalized_hex_columns())
        return df

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream a table's existing rows, followed by any rows appended later.

        For exports, only new files are picked up; processed files are not reread. A table that
        does not exist yet is expected as a warehouse table if ingestion has started on this root,
        and as `<name>.parquet` otherwise.
        """
        schema = schemas.SCHEMAS_BY_TABLE[name]
        export_name = self._export(name)
        folder = Folder(self.spark, self.root)
        root = folder.full_path()
        if export_name is None and (folder.has(name) or folder.has("_checkpoints")):
            return stream_appended_rows(self.spark, f"{root}/{name}", schema)
        # A glob pattern allows the path to be a directory, a single file or not yet created.
        path_glob = f"{root}/{{{export_name or f'{name}.parquet'}}}"
        reader = create_file_stream_reader(self.spark, files_per_batch)
        if export_name == "block_feed.json":
            return as_deliveries(reader.text(path_glob, recursiveFileLookup=True))
        file_format = "json" if export_name == f"{name}.json" else "parquet"
        df = reader.load(
            path_glob, file_format, schema, mode="FAILFAST", recursiveFileLookup=True
        )
        return df.withColumns(normalized_hex_columns()) if name in FACT_TABLES else df

    def deliveries_near(
        self, first_block: int | None, last_block: int | None
    ) -> DataFrame:
        """Read deliveries, pruning `block_bucket` partitions outside the block range."""
        export_name = self._export("block_feed")
        if export_name is None:
            return self.deliveries
        path = f"{self.root}/{export_name}"
        if export_name.endswith(".json"):
            return read_landing(self.spark, path, first_block, last_block)
        paths = list_paths_in_range(self.spark, path, first_block, last_block)
        return self.spark.read.schema(schemas.DELIVERIES).parquet(
            *paths, recursiveFileLookup=True
        )

    def sql(self, statement: str, parameters: Sequence[Any] = ()) -> DataFrame:
        """Run a SQL statement against the tables, binding `parameters` to the `?` placeholders.

        Tables are registered as temp views in an isolated session with the caller's configuration,
        so the caller's views are unaffected. `transactions` is an alias for `eth_transactions`.
        """
        isolated_dataset = Dataset(self.spark.newSession(), self.root)
        for key, value in (
            self.spark.conf.getAll.items() - isolated_dataset.spark.conf.getAll.items()
        ):
            isolated_dataset.spark.conf.set(key, value)
        tables_by_view = {
            **{name: name for name in schemas.SCHEMAS_BY_TABLE},
            "transactions": "eth_transactions",
        }
        for view_name, name in tables_by_view.items():
            if name in FACT_TABLES or name in statement.lower():
                isolated_dataset.table(name).createTempView(view_name)
        return isolated_dataset.spark.sql(statement, args=list(parameters))

    @property
    def transactions(self) -> DataFrame:
        return self.table("eth_transactions")

    @property
    def transfers(self) -> DataFrame:
        return self.table("token_transfers")

    @property
    def headers(self) -> DataFrame:
        return self.table("block_headers")

    @property
    def deliveries(self) -> DataFrame:
        return self.table("block_feed")

    @property
    def event_logs(self) -> DataFrame:
        return self.table("event_logs")

    @property
    def entities(self) -> DataFrame:
        return self.table("known_entities")

    @property
    def entity_updates(self) -> DataFrame:
        return self.table("entity_updates")

    @property
    def tokens(self) -> DataFrame:
        return self.table("token_contracts")

    @property
    def lookups(self) -> DataFrame:
        return self.table("address_lookups")

    @property
    def verdicts(self) -> DataFrame:
        return self.table("wallet_reviews")

    def _export(self, name: str) -> str | None:
        folder = Folder(self.spark, self.root)
        for export_name in (f"{name}.parquet", f"{name}.json"):
            if folder.has(export_name):
                return export_name
        return name if folder.has(f"{name}/_SUCCESS") else None
