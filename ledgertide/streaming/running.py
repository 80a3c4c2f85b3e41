"""Helpers for starting streaming queries.

With `drain`, a query processes the available data and stops; otherwise it keeps polling.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgertide.plans.staging import cached
from ledgertide.session import is_local
from ledgertide.settings import POLL_SECONDS
from ledgertide.sources.folders import Folder
from ledgertide.sources.tables import BatchId

# Without a watermark, state grows with the chain, so store it on disk rather than on the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_START_LOCK = Lock()


@contextmanager
def _apply_stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily set defaults for unset configs while a starting query clones the session."""
    defaults = dict(_STATE_STORE_SETTINGS)
    if is_local(spark):
        # State partitions are never coalesced, and each costs a commit in every batch.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _has_uncommitted_batch(spark: SparkSession, checkpoint: str) -> bool:
    last_started, last_committed = (
        max(
            filter(str.isdigit, Folder(spark, f"{checkpoint}/{log}").names()),
            key=int,
            default="",
        )
        for log in ("offsets", "commits")
    )
    return last_started != last_committed


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, drain: bool
) -> StreamingQuery:
    trigger = (
        {"availableNow": True}
        if drain
        else {"processingTime": f"{POLL_SECONDS} seconds"}
    )

    def start() -> StreamingQuery:
        with _START_LOCK, _apply_stream_defaults(spark):
            return (
                writer.option("checkpointLocation", checkpoint)
                .trigger(**trigger)
                .start()
            )

    # Spark drains a Python source in a single batch, which after a restart is the uncommitted one.
    if drain and _has_uncommitted_batch(spark, checkpoint):
        start().awaitTermination()
    return start()


def append_to_files(
    stream: DataFrame, path: str, checkpoint: str, drain: bool
) -> StreamingQuery:
    """Append a stream to a Parquet folder through Spark's exactly-once file sink."""
    writer = stream.writeStream.format("parquet").option("path", path)
    return _start_query(stream.sparkSession, writer, checkpoint, drain)


def write_batches(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, BatchId], None],
    checkpoint: str,
    drain: bool,
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass every micro-batch, uncached, to `write_batch`, which should evaluate it only once.

    The last batch may be replayed after a restart. Tables skip an already committed `BatchId`.
    """

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(batch_df, BatchId(query_id or checkpoint, batch_number))

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return _start_query(stream.sparkSession, writer, checkpoint, drain)


def _materialize_cache(df: DataFrame) -> int:
    """Materialize a cached DataFrame and return its row count. `count` would rescan and shuffle."""
    observation = Observation()
    observed_df = df.select().observe(observation, F.count("*").alias("rows"))
    observed_df.write.format("noop").mode("append").save()
    return observation.get["rows"]


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, BatchId], None],
    checkpoint: str,
    drain: bool,
    output_mode: str = "append",
) -> StreamingQuery:
    """Like `write_batches`, but cache each batch for reuse and skip empty batches."""

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df):
            # This evaluates every partition, which a stateful stream requires even on a replay.
            if _materialize_cache(batch_df):
                handler(batch_df, batch_id)

    return write_batches(stream, process_batch, checkpoint, drain, output_mode)


class StreamChain:
    """An upstream query and its downstream queries, awaited and stopped as a group."""

    def __init__(
        self,
        drain: bool,
        upstream_factory: Callable[[], StreamingQuery],
        *downstream_factories: Callable[[], StreamingQuery],
    ):
        self._have_ended = all if drain else any
        self._queries = [upstream_factory()]
        try:
            for start_query in downstream_factories:
                if drain:
                    self._queries[-1].awaitTermination()
                self._queries.append(start_query())
        except BaseException:
            self.stop()
            raise

    def awaitTermination(self) -> None:
        """Wait until all queries drain or any polling query ends. On error, stop all and raise."""
        try:
            while not self._have_ended(
                query.awaitTermination(1) for query in self._queries
            ):
                pass
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self._queries:
            query.stop()
