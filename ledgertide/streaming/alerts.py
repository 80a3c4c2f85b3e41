"""Live alerts on transfer streams. Each job keeps its output and checkpoint in its own folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgertide.operators import incidents, overview, reports, screening
from ledgertide.operators.flows import with_parent_transaction
from ledgertide.operators.transfers import CHAIN_ORDER, filter_whale_transfers
from ledgertide.plans.concurrency import run_concurrently
from ledgertide.plans.joins import union_by_name
from ledgertide.plans.staging import cached
from ledgertide.settings import WHALE_THRESHOLD
from ledgertide.sources import schemas
from ledgertide.sources.tables import (
    BLOCKS_PER_SMALL_BUCKET,
    BatchId,
    BlockTable,
    Table,
)
from ledgertide.streaming.copies import for_each_deduplicated_batch
from ledgertide.streaming.keyed import KeyedTable
from ledgertide.streaming.running import append_to_files, for_each_batch


class LiveWhaleAlerts:
    """Emits one alert message per whale transfer, in the micro-batch in which it arrives."""

    _SCHEMA = """
        block_number bigint, log_index int, block_text string, amount_text string, sender string,
        receiver string, tx_link string"""

    def __init__(
        self, spark: SparkSession, base_path: str, threshold: float = WHALE_THRESHOLD
    ):
        self._spark = spark
        self._path = f"{base_path}/alerts"
        self._checkpoint = f"{base_path}/_checkpoint"
        self._threshold = threshold

    def start(self, transfers: DataFrame, drain: bool = False) -> StreamingQuery:
        messages = reports.format_alert_messages(
            overview.whale_alerts(transfers, self._threshold)
        )
        return append_to_files(messages, self._path, self._checkpoint, drain)

    def read(self) -> DataFrame:
        return self._spark.read.schema(self._SCHEMA).parquet(self._path)


class LiveWhaleFeed:
    """Appends each micro-batch's whale transfers, enriched with sender and receiver labels."""

    _SCHEMA = """
        block_number bigint, usdt_amount decimal(38,6), from_address string, to_address string,
        tx_hash string, from_entity string, to_entity string"""

    def __init__(
        self, spark: SparkSession, base_path: str, threshold: float = WHALE_THRESHOLD
    ):
        self._whales = BlockTable(spark, f"{base_path}/whales", self._SCHEMA)
        self._checkpoint = f"{base_path}/_checkpoint"
        self._threshold = threshold

    def start(
        self, transfers: DataFrame, entities: DataFrame, drain: bool = False
    ) -> StreamingQuery:
        def append_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
            self._whales.append(
                overview.get_labelled_whale_transfers(
                    batch_df, entities, self._threshold
                ),
                batch_id,
            )
            self._whales.merge_fragments()

        whales = filter_whale_transfers(transfers, self._threshold)
        return for_each_batch(whales, append_batch, self._checkpoint, drain)

    def read(self) -> DataFrame:
        return self._whales.read()


class LiveRiskyContacts:
    """Reports transfers to or from risky addresses, deduplicated across micro-batches."""

    _SCHEMA = """
        block_number bigint, log_index int, side string, risky_address string, entity_label string,
        category string, counterparty string, amount decimal(38,6)"""

    def __init__(self, spark: SparkSession, base_path: str):
        self._contacts = Table(spark, f"{base_path}/contacts", self._SCHEMA)
        self._folder = base_path

    def start(
        self, transfers: DataFrame, entities: DataFrame, drain: bool = False
    ) -> StreamingQuery:
        contacts = screening.find_risky_contacts(transfers, entities)
        return for_each_deduplicated_batch(contacts, self._report, self._folder, drain)

    def read(self) -> DataFrame:
        return self._contacts.read()

    def _report(self, contacts: DataFrame, batch_id: BatchId) -> None:
        self._contacts.append(contacts, batch_id)
        self._contacts.merge_fragments()


class LiveIncidents:
    """Sessionizes each sender's whale transfers into incidents, including open ones.

    Session windows would require a watermark. Instead, each batch is merged with the stored
    incidents within the maximum gap, so an arbitrarily late transfer can extend one or merge two.
    Incidents that ended more than that gap before the batch's earliest transfer are not read.
    """

    _SCHEMA = """
        wallet_address string, first_block bigint, last_block bigint, alert_count bigint,
        total_amount decimal(38,6), max_amount decimal(38,6)"""
    _KEY = ["wallet_address", "first_block"]

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        threshold: float = WHALE_THRESHOLD,
        max_gap_blocks: int = incidents.MAX_GAP_BLOCKS,
    ):
        self._incidents = KeyedTable(
            spark,
            f"{base_path}/incidents",
            self._SCHEMA,
            self._KEY,
            F.col("last_block"),
        )
        self._folder = base_path
        self._threshold = threshold
        self._gap = max_gap_blocks

    def start(self, transfers: DataFrame, drain: bool = False) -> StreamingQuery:
        outgoing_transfers = transfers.select(*CHAIN_ORDER, "from_address", "amount")
        whales = filter_whale_transfers(outgoing_transfers, self._threshold)
        return for_each_deduplicated_batch(whales, self._merge, self._folder, drain)

    def read(self) -> DataFrame:
        return self._incidents.read()

    def _merge(self, whales: DataFrame, batch_id: BatchId) -> None:
        new_incidents = incidents.alerts_to_incidents(whales)
        wallet_bounds = new_incidents.groupBy("wallet_address").agg(
            (F.min("first_block") - self._gap).alias("low"),
            (F.max("last_block") + self._gap).alias("high"),
        )
        (min_block,) = whales.agg(F.min("block_number")).first()
        if min_block is None:
            return
        overlapping = (
            self._incidents.read(first_position=min_block - self._gap)
            .join(wallet_bounds, "wallet_address")
            .filter(
                (F.col("last_block") >= F.col("low"))
                & (F.col("first_block") <= F.col("high"))
            )
        )
        with cached(
            incidents.merge_incidents(
                union_by_name(new_incidents, overlapping), self._gap
            )
        ) as merged:
            superseded = overlapping.join(merged, self._KEY, "left_anti")
            self._incidents.upsert(merged, batch_id, deleted=superseded)


class LiveWhaleContext:
    """Enriches whale transfers with the sender, target and gas price of their transactions.

    Either side may arrive arbitrarily late, so a stream-stream join would keep every transaction
    in state indefinitely. Instead, both sides are stored in Parquet by block, and each batch
    recomputes the join for its blocks. An alert is emitted immediately and updated when its
    transaction arrives.
    """

    _SCHEMA = """
        block_number bigint, log_index int, tx_hash string, from_address string,
        amount decimal(38,6), initiator string, called_address string,
        gas_price_gwei decimal(38,9)"""

    def __init__(
        self, spark: SparkSession, base_path: str, threshold: float = WHALE_THRESHOLD
    ):
        self._alerts = KeyedTable(
            spark, f"{base_path}/alerts", self._SCHEMA, CHAIN_ORDER
        )
        self._whales = BlockTable(
            spark, f"{base_path}/whales", schemas.TRANSFERS, BLOCKS_PER_SMALL_BUCKET
        )
        self._transactions = BlockTable(
            spark,
            f"{base_path}/transactions",
            schemas.TRANSACTIONS,
            BLOCKS_PER_SMALL_BUCKET,
        )
        self._checkpoint = f"{base_path}/_checkpoint"
        self._threshold = threshold

    def start(
        self, transfers: DataFrame, transactions: DataFrame, drain: bool = False
    ) -> StreamingQuery:
        combined_stream = union_by_name(
            filter_whale_transfers(transfers, self._threshold), transactions
        )
        return for_each_batch(combined_stream, self._join, self._checkpoint, drain)

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _join(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        run_concurrently(
            batch_df.sparkSession,
            lambda: self._whales.append(
                batch_df.filter(F.isnotnull("log_index")), batch_id
            ),
            lambda: self._transactions.append(
                batch_df.filter(F.isnotnull("tx_index")), batch_id
            ),
        )
        whales = self._whales.read_blocks(batch_df)
        self._alerts.upsert(
            with_parent_transaction(whales, self._transactions.read_blocks(whales)),
            batch_id,
        )
        self._whales.merge_fragments()
        self._transactions.merge_fragments()
