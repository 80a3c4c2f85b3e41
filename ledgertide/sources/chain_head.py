"""Streaming source that follows the chain head."""

import json
import sys
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from ledgertide.settings import REQUEST_TIMEOUT_SECONDS
from ledgertide.sources.folders import Folder
from ledgertide.sources.nodes import (
    Transport,
    fetch_partition,
    fetch_result_schema,
    with_delivery_id,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes an endpoint and a timeout in seconds. Returns the latest block number or raises.
HeadReader = Callable[[str, float], int]


@dataclass
class _BlockStreamReader(DataSourceStreamReader):
    """Stream reader that uses block numbers as offsets.

    An offset holds the `next` block to read, and the `first` block for when there is no prior
    offset.
    """

    endpoints: Sequence[str]
    transport: Transport
    read_head: HeadReader
    first_block: int | None
    confirmations: int
    connections: int
    newest: int | None = None

    def initialOffset(self) -> dict:
        return {"next": None}

    def latestOffset(self) -> dict:
        for endpoint in self.endpoints:
            with suppress(Exception):
                confirmed_head = (
                    self.read_head(endpoint, REQUEST_TIMEOUT_SECONDS)
                    - self.confirmations
                )
                # Keep offsets monotonic even if a node is lagging.
                self.newest = max(confirmed_head, self.newest or 0)
                break
        if self.newest is None:
            raise ConnectionError(
                f"none of the {len(self.endpoints)} endpoints names its head"
            )
        if self.first_block is None:
            self.first_block = self.newest
        return {
            "first": self.first_block,
            "next": max(self.newest + 1, self.first_block),
        }

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        blocks = range(
            end["first"] if start["next"] is None else start["next"], end["next"]
        )
        num_partitions = max(min(self.connections, len(blocks)), 1)
        return [
            InputPartition(blocks[i::num_partitions]) for i in range(num_partitions)
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        requests = ({"block_number": block} for block in partition.value)
        return fetch_partition(requests, self.endpoints, self.transport)


def _read_last_offset(spark: SparkSession, checkpoint: str) -> dict | None:
    """Read the latest checkpointed offset, which Spark does not expose to Python sources."""
    offset_log = Folder(spark, f"{checkpoint}/offsets")
    latest_batch_id = max(
        filter(str.isdigit, offset_log.names()), key=int, default=None
    )
    return (
        json.loads(offset_log.read_text(latest_batch_id).splitlines()[-1])
        if latest_batch_id
        else None
    )


def stream_chain(
    spark: SparkSession,
    endpoints: Sequence[str],
    transport: Transport,
    read_head: HeadReader,
    *,
    checkpoint: str,
    first_block: int | None = None,
    confirmations: int = 0,
    connections: int = 8,
) -> DataFrame:
    """Stream one delivery per block, starting at `first_block` or, if unset, the current head.

    `checkpoint` is the checkpoint location of the consuming query. After a restart, the stream
    resumes from it and never rewinds, even if the node is now lagging. The stream stays
    `confirmations` blocks behind the head and waits while no endpoint responds. A block that no
    endpoint returns has a null payload, so it is rejected and later appears as a gap. Any backlog
    is processed in a single micro-batch; use the fetch job for large backfills instead.
    """
    reader = _BlockStreamReader(
        endpoints, transport, read_head, first_block, confirmations, connections
    )
    if last_offset := _read_last_offset(spark, checkpoint):
        reader.first_block, reader.newest = (
            last_offset["first"],
            last_offset["next"] - 1,
        )
    source_name = f"chain_{uuid.uuid4().hex}"

    # Data source options must be strings, so the callables are passed through this closure.
    class ChainSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return source_name

        def schema(self) -> StructType:
            return fetch_result_schema()

        def streamReader(self, schema: StructType) -> DataSourceStreamReader:
            return reader

    spark.dataSource.register(ChainSource)
    results_df = spark.readStream.format(source_name).load()
    return with_delivery_id(results_df).drop("block_hash", "errors")
