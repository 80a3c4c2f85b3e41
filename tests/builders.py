"""Test data builders. All addresses, hashes and node responses built here are synthetic."""

import json
import random
import uuid
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from ledgertide.queries.defaults import TOKEN
from ledgertide.settings import TRANSFER_TOPIC
from ledgertide.sources.schemas import SCHEMAS_BY_TABLE


class Transfer(NamedTuple):
    block_number: int
    log_index: int
    tx_hash: str
    token_symbol: str
    from_address: str
    to_address: str
    amount: Decimal


class Transaction(NamedTuple):
    block_number: int
    tx_index: int
    tx_hash: str
    from_address: str
    to_address: str | None
    value_eth: Decimal
    gas_price_gwei: Decimal


def address(number: int) -> str:
    return f"0x{number:040x}"


def hex_word(number: int) -> str:
    """Format a number as a 32-byte hex word, for use as a hash, topic or log data."""
    return f"0x{number:064x}"


def block_epoch_seconds(block: int) -> int:
    return 1_476_000_000 + 12 * block


def utc_datetime(seconds: float) -> datetime:
    return datetime.fromtimestamp(seconds, timezone.utc)


def make_transfer(block, index, sender, recipient, amount, tx_hash=None) -> Transfer:
    tx_hash = tx_hash or hex_word(block * 1000 + index)
    return Transfer(block, index, tx_hash, "USDT", sender, recipient, Decimal(amount))


def make_transaction(
    block, index, sender, recipient, value=0, gas_price=10
) -> Transaction:
    tx_hash = hex_word(block * 1000 + index)
    return Transaction(
        block, index, tx_hash, sender, recipient, Decimal(value), Decimal(gas_price)
    )


def make_raw_transaction(**overrides) -> dict:
    defaults = {
        "hash": hex_word(1),
        "from": address(1),
        "to": address(2),
        "value": "0x0",
    }
    return {**defaults, "gasPrice": hex(10**9), **overrides}


def make_raw_log(index: int, dollars: int = 1, **overrides) -> dict:
    return {
        "address": TOKEN.contract,
        "topics": [TRANSFER_TOPIC, hex_word(1), hex_word(2)],
        "data": hex_word(dollars * 10**6),
        "transactionHash": hex_word(1),
        "logIndex": hex(index),
        **overrides,
    }


def make_block_payload(
    block: int, transactions=(), logs=(), fork: int = 0, parent_fork: int = 0
) -> str:
    return json.dumps(
        {
            "number": hex(block),
            "hash": hex_word(block * 10 + fork),
            "parentHash": hex_word((block - 1) * 10 + parent_fork),
            "timestamp": hex(block_epoch_seconds(block) + 200 * fork),
            "transactions": transactions,
            "logs": logs,
        }
    )


def make_delivery(
    delivery_id: int, block: int, payload: str | None, delay: float = 5
) -> tuple:
    endpoint = f"node_{'abc'[delivery_id % 3]}"
    return (
        delivery_id,
        block,
        endpoint,
        utc_datetime(block_epoch_seconds(block) + delay),
        payload,
    )


def make_arrow_table(table_name: str, rows) -> pa.Table:
    """Build an Arrow table from row tuples, using the named table's declared schema."""
    columns = SCHEMAS_BY_TABLE[table_name].replace("array<string>", "string[]")
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE TABLE shape ({columns.replace('timestamp', 'timestamptz')})"
        )
        schema = connection.table("shape").to_arrow_table().schema
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_dataframe(spark, table_name: str, rows=()):
    """Build a DataFrame from row tuples, using the named table's declared schema."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(data_dir: Path, tables: dict[str, list]) -> str:
    """Append one Parquet file to each named table's directory under `data_dir`."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
        )
    return str(data_dir)


def values(df, *columns: str) -> list:
    """Collect a DataFrame's rows in order as tuples, or as scalars if there is one column."""
    rows = (df.select(*columns) if columns else df).collect()
    return [row[0] if len(row) == 1 else tuple(row) for row in rows]


def normalize_transfers(transfers: list[Transfer]) -> list[Transfer]:
    """Lowercase addresses, then deduplicate the transfers and sort them in chain order."""
    lowercased = (
        row._replace(
            from_address=row.from_address.lower(), to_address=row.to_address.lower()
        )
        for row in transfers
    )
    return sorted(set(lowercased))


def split_into_three_batches(rows: list) -> list[list]:
    """Shuffle rows with a fixed seed and split them into three batches."""
    shuffled = random.Random(11).sample(rows, len(rows))
    return [shuffled[start::3] for start in range(3)]
