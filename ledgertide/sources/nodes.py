"""Distributed fetching of blocks from Ethereum nodes on the executors."""

import json
import sys
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from datetime import datetime, timezone
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from ledgertide.settings import (
    MAINNET_USDT,
    REQUEST_TIMEOUT_SECONDS,
    TRANSFER_TOPIC,
    Token,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes an endpoint, a request row and a timeout in seconds. Returns the response or raises.
Transport = Callable[[str, Mapping[str, Any], float], str | None]

_FETCH_RESULT_ARROW_SCHEMA = pa.schema(
    {
        "requested_block": pa.int64(),
        "endpoint": pa.string(),
        "received_at": pa.timestamp("us", "UTC"),
        "payload": pa.string(),
        "block_hash": pa.string(),
        "errors": pa.list_(pa.string()),
    }
)
# A response can be several megabytes, so tasks yield them in small batches.
_RESPONSES_PER_BATCH = 64
_BLOCKS_PER_CHUNK = 100


def _call_json_rpc(url: str, method: str, params: list, timeout: float) -> Any:
    body = json.dumps({"jsonrpc": "2.0", "id": 1, "method": method, "params": params})
    request = urllib.request.Request(
        url, body.encode(), {"Content-Type": "application/json"}
    )
    with urllib.request.urlopen(request, timeout=timeout) as response:
        return json.load(response).get("result")


def json_rpc_head(url: str, timeout: float) -> int:
    """Fetch the latest block number from an Ethereum JSON-RPC endpoint."""
    return int(_call_json_rpc(url, "eth_blockNumber", [], timeout), 16)


def json_rpc_transport(token: Token = MAINNET_USDT) -> Transport:
    """Create an Ethereum JSON-RPC transport that nests the token's Transfer logs in each block."""
    log_filter = {"address": token.contract, "topics": [TRANSFER_TOPIC]}

    def fetch_block(url: str, request: Mapping[str, Any], timeout: float) -> str | None:
        block = _call_json_rpc(
            url, "eth_getBlockByNumber", [hex(request["block_number"]), True], timeout
        )
        if block is None:
            return None
        try:
            # Query by hash so the logs match this block even if a reorg occurs between the calls.
            logs = _call_json_rpc(
                url,
                "eth_getLogs",
                [{**log_filter, "blockHash": block["hash"]}],
                timeout,
            )
        except (OSError, ValueError):
            logs = None
        return json.dumps({**block, "logs": logs}, separators=(",", ":"))

    return fetch_block


def build_block_requests(
    spark: SparkSession, first_block: int, last_block: int, connections: int = 8
) -> DataFrame:
    """Build requests for an inclusive block range. Each partition runs one request at a time."""
    return spark.range(first_block, last_block + 1, numPartitions=connections).toDF(
        "block_number"
    )


def build_range_requests(ranges_df: DataFrame, connections: int = 8) -> DataFrame:
    """Build one request per block from each row's `first_block` to its `last_block`.

    Ranges are split into chunks and repartitioned so that a long range uses all connections.
    """
    chunk_start = F.explode(
        F.sequence("first_block", "last_block", F.lit(_BLOCKS_PER_CHUNK))
    )
    chunks_df = ranges_df.select(chunk_start.alias("start"), "last_block").repartition(
        connections, "start"
    )
    chunk_end = F.least(F.col("start") + _BLOCKS_PER_CHUNK - 1, "last_block")
    return chunks_df.select(
        F.explode(F.sequence("start", chunk_end)).alias("block_number")
    )


def _fetch_with_failover(
    request: Mapping[str, Any],
    endpoints: Sequence[str],
    transport: Transport,
    timeout: float,
) -> dict[str, Any]:
    result = {"requested_block": request["block_number"], "errors": []}
    for endpoint in endpoints:
        try:
            payload = transport(endpoint, request, timeout)
            block = json.loads(payload or "null")
            if not isinstance(block, dict) or block.get("number") is None:
                raise ValueError("the reply holds no block")
        except Exception as error:
            # The transport is caller-supplied, so fail over to the next endpoint on any exception.
            result["errors"].append(f"{endpoint}: {type(error).__name__}: {error}")
        else:
            result.update(
                endpoint=endpoint, payload=payload, block_hash=block.get("hash")
            )
            break
    return {**result, "received_at": datetime.now(timezone.utc)}


def fetch_partition(
    requests: Iterable[Mapping[str, Any]],
    endpoints: Sequence[str],
    transport: Transport,
    timeout: float = REQUEST_TIMEOUT_SECONDS,
) -> Iterator[pa.RecordBatch]:
    """Run a partition's requests sequentially, yielding batches matching `fetch_result_schema`."""
    results = (
        _fetch_with_failover(request, endpoints, transport, timeout)
        for request in requests
    )
    while batch := list(islice(results, _RESPONSES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch, _FETCH_RESULT_ARROW_SCHEMA)


def fetch_result_schema() -> StructType:
    """Return the delivery schema without `delivery_id`, plus `block_hash` and fetch `errors`."""
    return from_arrow_schema(_FETCH_RESULT_ARROW_SCHEMA)


def with_delivery_id(results_df: DataFrame) -> DataFrame:
    """Add a `delivery_id` that increases with arrival time.

    The last three digits of the block number break ties within the same microsecond.
    """
    delivery_id = F.unix_micros("received_at") * 1000 + F.pmod("requested_block", 1000)
    return results_df.select(delivery_id.alias("delivery_id"), "*")


def request_blocks(
    requests_df: DataFrame,
    endpoints: Sequence[str],
    transport: Transport,
    timeout: float = REQUEST_TIMEOUT_SECONDS,
) -> DataFrame:
    """Fetch each `block_number`, trying the endpoints in order until one returns a block.

    If all endpoints fail, `endpoint` and `payload` are null. Every action on the result reissues
    the requests, so materialize it before reuse.
    """

    def fetch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        return fetch_partition(rows, endpoints, transport, timeout)

    return with_delivery_id(
        requests_df.mapInArrow(fetch_batches, fetch_result_schema())
    )
