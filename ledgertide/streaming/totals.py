"""Streaming aggregates over transactions and transfers, each stored in its own directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgertide.functions.amounts import total
from ledgertide.operators import overview, wallets
from ledgertide.operators.transfers import CHAIN_ORDER
from ledgertide.plans.joins import union_by_name
from ledgertide.settings import WHALE_THRESHOLD
from ledgertide.sources.additions import stream_appended_rows
from ledgertide.sources.tables import BatchId, Table
from ledgertide.streaming.copies import for_each_deduplicated_batch
from ledgertide.streaming.keyed import KeyedTable
from ledgertide.streaming.running import StreamChain, for_each_batch


class LiveKpis:
    """The four ecosystem KPIs, overwritten after every micro-batch."""

    _SCHEMA = """
        total_eth_txs bigint, total_usdt_txs bigint, total_usdt_vol decimal(38,6),
        total_alerts bigint"""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._figures = Table(spark, f"{base_dir}/kpis", self._SCHEMA)
        self._checkpoint = f"{base_dir}/_checkpoint"

    def start(
        self, transactions: DataFrame, transfers: DataFrame, drain: bool = False
    ) -> StreamingQuery:
        kpis = overview.ecosystem_kpis(transactions, transfers)
        return for_each_batch(
            kpis, self._figures.overwrite, self._checkpoint, drain, "complete"
        )

    def read(self) -> DataFrame:
        """Return exactly one row of KPIs, all zero until data has arrived."""
        kpis = self._figures.read()
        return kpis.agg(*(total(name).alias(name) for name in kpis.columns))


class LiveTableMetrics:
    """Row count and mean gas price or volume for transactions, transfers and whale transfers."""

    _SCHEMA = "item string, row_count bigint, figure double"

    def __init__(
        self, spark: SparkSession, base_dir: str, threshold: float = WHALE_THRESHOLD
    ):
        self._figures = Table(spark, f"{base_dir}/figures", self._SCHEMA)
        self._checkpoint = f"{base_dir}/_checkpoint"
        self._threshold = threshold

    def start(
        self, transactions: DataFrame, transfers: DataFrame, drain: bool = False
    ) -> StreamingQuery:
        metrics = overview.compute_table_metrics(
            transactions, transfers, self._threshold
        )
        return for_each_batch(
            metrics, self._figures.overwrite, self._checkpoint, drain, "complete"
        )

    def read(self) -> DataFrame:
        """Return exactly three rows, with zeros for any item that has no data yet."""
        item_col = F.explode(F.lit(["transactions", "transfers", "whales"])).alias(
            "item"
        )
        items = self._figures.spark.range(1, numPartitions=1).select(item_col)
        return items.join(self._figures.read(), "item", "left").fillna(0)


class LiveBlockStats:
    """Transaction count and gas prices per block, updated no matter how late a row arrives."""

    _SCHEMA = (
        "block_number bigint, tx_count bigint, avg_gas double, max_gas decimal(38,9)"
    )

    def __init__(self, spark: SparkSession, base_dir: str):
        self._blocks = KeyedTable(
            spark, f"{base_dir}/block_stats", self._SCHEMA, ["block_number"]
        )
        self._checkpoint = f"{base_dir}/_checkpoint"

    def start(self, transactions: DataFrame, drain: bool = False) -> StreamingQuery:
        stats = overview.block_stats(transactions)
        return for_each_batch(
            stats, self._blocks.upsert, self._checkpoint, drain, "update"
        )

    def read(self) -> DataFrame:
        return self._blocks.read()


class LiveTopSenders:
    """The leaderboard of top senders, overwritten after every micro-batch.

    Totals never decrease, so the only candidates are the current top senders and the senders in
    the batch. The totals of all other wallets stay in the state store and are not read.
    """

    _SCHEMA = """
        place int, wallet_address string, total_transfers bigint, total_usdt_sent decimal(38,6),
        entity_label string"""

    def __init__(self, spark: SparkSession, base_dir: str, limit: int = 10):
        self._leaders = Table(spark, f"{base_dir}/top_senders", self._SCHEMA)
        self._checkpoint = f"{base_dir}/_checkpoint"
        self._limit = limit

    def start(
        self, transfers: DataFrame, entities: DataFrame, drain: bool = False
    ) -> StreamingQuery:
        def write_leaderboard(updated_totals: DataFrame, batch_id: BatchId) -> None:
            agg_exprs = (
                F.max(name).alias(name)
                for name in ("total_transfers", "total_usdt_sent")
            )
            candidates = (
                union_by_name(updated_totals, self.read())
                .groupBy("wallet_address")
                .agg(*agg_exprs)
            )
            leaderboard = overview.build_leaderboard(
                candidates, entities, "total_usdt_sent", self._limit
            )
            self._leaders.overwrite(leaderboard, batch_id)

        totals = overview.aggregate_by_sender(transfers)
        return for_each_batch(
            totals, write_leaderboard, self._checkpoint, drain, "update"
        )

    def read(self) -> DataFrame:
        return self._leaders.read().orderBy("place").limit(self._limit)


class LiveBalances:
    """Net balance per wallet, with each transfer counted exactly once.

    One stream deduplicates transfers and aggregates each batch by wallet. A second adds those
    changes to the balances in Spark's state store, so a batch updates only the wallets it contains.
    """

    _SCHEMA = """
        wallet_address string, usdt_received decimal(38,6), usdt_sent decimal(38,6),
        net_balance decimal(38,6), transfer_count bigint, last_block bigint"""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._wallets = KeyedTable(
            spark, f"{base_dir}/balances", self._SCHEMA, ["wallet_address"]
        )
        self._changes = Table(spark, f"{base_dir}/changes", self._SCHEMA)
        self._folder = base_dir

    def start(self, transfers: DataFrame, drain: bool = False) -> StreamChain:
        projected = transfers.select(
            *CHAIN_ORDER, "from_address", "to_address", "amount"
        )
        changes = stream_appended_rows(
            transfers.sparkSession, self._changes.path, self._SCHEMA
        )
        balances = wallets.sum_balance_changes(changes)
        checkpoint = f"{self._folder}/_sums_checkpoint"
        return StreamChain(
            drain,
            lambda: for_each_deduplicated_batch(
                projected, self._note_changes, self._folder, drain
            ),
            lambda: for_each_batch(
                balances, self._wallets.upsert, checkpoint, drain, "update"
            ),
        )

    def read(self) -> DataFrame:
        return self._wallets.read()

    def _note_changes(self, new_transfers: DataFrame, batch_id: BatchId) -> None:
        self._changes.append(wallets.compute_balance_changes(new_transfers), batch_id)
        self._changes.merge_fragments()
