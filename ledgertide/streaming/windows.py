"""Transfer volume in sliding windows over block time, computed from raw node deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgertide.functions.amounts import is_whale, total
from ledgertide.functions.chain import floor_divide
from ledgertide.operators import blocks
from ledgertide.plans.concurrency import run_concurrently
from ledgertide.plans.joins import union_by_name
from ledgertide.plans.ranking import top_per_group
from ledgertide.plans.staging import cached
from ledgertide.settings import MAINNET_USDT, POLL_SECONDS, Token
from ledgertide.sources import schemas
from ledgertide.sources.tables import BatchId, Table
from ledgertide.streaming.keyed import KeyedTable
from ledgertide.streaming.running import for_each_batch

WINDOW_LENGTH = "10 minutes"
WINDOW_SLIDE = "5 minutes"
MAX_DELAY_SECONDS = 3600

_METRIC_TYPES = {
    "block_count": "bigint",
    "transfer_count": "bigint",
    "usdt_volume": "decimal(38,6)",
    "whale_count": "bigint",
}
_METRIC_COLUMNS_DDL = ", ".join(
    f"{name} {dtype}" for name, dtype in _METRIC_TYPES.items()
)
_WINDOWS_SCHEMA = f"window_start timestamp, {_METRIC_COLUMNS_DDL}"
_COUNTED_BLOCKS_SCHEMA = f"block_number bigint, delivery_id bigint, block_time timestamp, {_METRIC_COLUMNS_DDL}"
_LATE_DELIVERIES_SCHEMA = f"""
    delivery_id bigint, endpoint string, received_at timestamp, block_number bigint,
    block_hash string, block_time timestamp, logs array<{schemas.RAW_LOG}>"""


class LiveVolumeWindows:
    """Block count, transfer count, volume and whale count per window, including open windows.

    Each block number is counted once, using its first on-time delivery with logs. A delivery
    received more than `MAX_DELAY_SECONDS` after its block time is written to the `late` table.
    Unlike a watermark, this rule does not depend on micro-batch boundaries.
    """

    def __init__(self, spark: SparkSession, base_dir: str, token: Token = MAINNET_USDT):
        start_in_blocks = F.zeroifnull(
            floor_divide(F.unix_seconds("window_start"), POLL_SECONDS)
        )
        self._windows = KeyedTable(
            spark,
            f"{base_dir}/windows",
            _WINDOWS_SCHEMA,
            ["window_start"],
            start_in_blocks,
        )
        self._counted = KeyedTable(
            spark,
            f"{base_dir}/counted_blocks",
            _COUNTED_BLOCKS_SCHEMA,
            ["block_number"],
            F.col("block_number"),
        )
        self.late = Table(spark, f"{base_dir}/late", _LATE_DELIVERIES_SCHEMA)
        self._checkpoint = f"{base_dir}/_checkpoint"
        self._token = token

    def start(self, deliveries: DataFrame, drain: bool = False) -> StreamingQuery:
        complete_deliveries = blocks.complete(blocks.parse_deliveries(deliveries)).drop(
            "transactions"
        )
        return for_each_batch(complete_deliveries, self._take, self._checkpoint, drain)

    def read(self) -> DataFrame:
        return self._windows.read()

    def _take(self, deliveries: DataFrame, batch_id: BatchId) -> None:
        delay_micros = F.unix_micros("received_at") - F.unix_micros("block_time")
        is_late = F.coalesce(delay_micros > MAX_DELAY_SECONDS * 1_000_000, F.lit(False))
        run_concurrently(
            deliveries.sparkSession,
            lambda: self._count(deliveries.filter(~is_late), batch_id),
            lambda: self.late.append(deliveries.filter(is_late), batch_id),
        )
        self.late.merge_fragments()

    def _count(self, on_time: DataFrame, batch_id: BatchId) -> None:
        delivery_keys = ("block_number", "delivery_id", "block_time")
        transfers = blocks.decode_transfers(on_time, self._token, "block_time")
        delivery_metrics = (
            union_by_name(
                on_time.select(*delivery_keys),
                transfers.select(*delivery_keys, "log_index", "amount"),
            )
            .distinct()
            .groupBy(*delivery_keys)
            .agg(
                F.lit(1).alias("block_count"),
                F.count("amount").alias("transfer_count"),
                total("amount").alias("usdt_volume"),
                F.count_if(is_whale()).alias("whale_count"),
            )
        )
        # Retract the metrics already counted for these blocks, then add each block's first delivery.
        previous = self._counted.read_at(on_time)
        retractions = previous.withColumns(
            {name: -F.col(name) for name in _METRIC_TYPES}
        )
        first_deliveries = top_per_group(
            union_by_name(delivery_metrics, previous),
            ["block_number"],
            ["delivery_id"],
            1,
        )
        with cached(first_deliveries):
            window = F.window("block_time", WINDOW_LENGTH, WINDOW_SLIDE)
            changes = union_by_name(first_deliveries, retractions).withColumn(
                "window_start", window["start"]
            )
            windows = (
                union_by_name(changes, self._windows.read_at(changes))
                .groupBy("window_start")
                .agg(*(F.sum(name).alias(name) for name in _METRIC_TYPES))
            )
            # Upsert the windows first: until they are written, a replay needs `previous` unchanged.
            is_empty = F.col("block_count") == 0
            self._windows.upsert(
                windows.filter(~is_empty), batch_id, deleted=windows.filter(is_empty)
            )
            self._counted.upsert(first_deliveries, batch_id)
