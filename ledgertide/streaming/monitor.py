"""Runs ingestion and its downstream live views as one application."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgertide.plans.joins import union_by_name
from ledgertide.settings import MAINNET_USDT, WHALE_THRESHOLD, Token
from ledgertide.sources.additions import stream_appended_rows
from ledgertide.sources.landing import stream_landing
from ledgertide.sources.tables import BlockTable
from ledgertide.sources.warehouse import Warehouse
from ledgertide.streaming.alerts import LiveWhaleFeed
from ledgertide.streaming.ingestion import start_ingestion
from ledgertide.streaming.running import StreamChain
from ledgertide.streaming.totals import LiveBlockStats, LiveTableMetrics, LiveTopSenders


def _stream_appended_columns(table: BlockTable, *columns: str) -> DataFrame:
    """Stream the rows appended to a table, reading only the given columns from its files."""
    schema = StructType([table.schema[name] for name in columns])
    return stream_appended_rows(table.spark, table.path, schema)


class StoreMonitor:
    """Maintains KPIs, block stats, top senders and the whale feed under `live` in a warehouse.

    The views stream from the two fact tables rather than the feed, so they also include blocks
    that other jobs add. Merged or compacted rows are not counted or alerted on again.
    """

    def __init__(self, warehouse: Warehouse, threshold: float = WHALE_THRESHOLD):
        spark = warehouse.spark
        base_path = warehouse.path("live")
        self.figures = LiveTableMetrics(spark, f"{base_path}/kpis", threshold)
        self.blocks = LiveBlockStats(spark, f"{base_path}/blocks")
        self.senders = LiveTopSenders(spark, f"{base_path}/senders")
        self.whales = LiveWhaleFeed(spark, f"{base_path}/whale_feed", threshold)
        self._warehouse = warehouse
        self._threshold = threshold

    def start(
        self,
        landing_path: str,
        entities: DataFrame,
        token: Token = MAINNET_USDT,
        drain: bool = False,
    ) -> StreamChain:
        """Ingest a landing folder and update the views. Each stream has its own checkpoint."""
        warehouse = self._warehouse
        deliveries = stream_landing(warehouse.spark, landing_path)
        # Each view creates its own sources, so that concurrent streams do not share a reader.
        stream_gas_prices = partial(
            _stream_appended_columns,
            warehouse.transactions,
            "block_number",
            "gas_price_gwei",
        )
        stream_sent_amounts = partial(
            _stream_appended_columns, warehouse.transfers, "from_address", "amount"
        )
        stream_transfers = partial(
            stream_sent_amounts, "block_number", "tx_hash", "to_address"
        )
        return StreamChain(
            drain,
            lambda: start_ingestion(
                deliveries,
                warehouse,
                token=token,
                threshold=self._threshold,
                drain=drain,
            ),
            lambda: self.figures.start(
                stream_gas_prices(), stream_sent_amounts(), drain
            ),
            lambda: self.blocks.start(stream_gas_prices(), drain),
            lambda: self.senders.start(stream_sent_amounts(), entities, drain),
            lambda: self.whales.start(stream_transfers(), entities, drain),
        )

    def panels(self, num_recent_blocks: int = 20) -> DataFrame:
        """Union the published views into rows of `panel`, `item`, `row_count` and `figure`.

        Whale transfers are aggregated by transaction, and sender rows include `entity_label`.
        """

        def to_panel(
            name: str,
            df: DataFrame,
            item_col: str,
            count_col: str,
            metric_col: str,
            *extra_cols: str,
        ):
            return df.select(
                F.lit(name).alias("panel"),
                F.col(item_col).cast("string").alias("item"),
                F.col(count_col).alias("row_count"),
                F.col(metric_col).cast("double").alias("figure"),
                *extra_cols,
            )

        recent_blocks = (
            self.blocks.read().orderBy(F.desc("block_number")).limit(num_recent_blocks)
        )
        aggregations = F.count("*").alias("whales"), F.sum("usdt_amount").alias(
            "volume"
        )
        whales_by_tx = self.whales.read().groupBy("tx_hash").agg(*aggregations)
        sender_columns = (
            "wallet_address",
            "total_transfers",
            "total_usdt_sent",
            "entity_label",
        )
        return union_by_name(
            to_panel("kpi", self.figures.read(), "item", "row_count", "figure"),
            to_panel("block", recent_blocks, "block_number", "tx_count", "avg_gas"),
            to_panel("sender", self.senders.read(), *sender_columns),
            to_panel("whale", whales_by_tx, "tx_hash", "whales", "volume"),
        )
