"""Parse node responses into blocks, transactions, transfers and rejected records.

Parsing is stateless and needs no shuffle, so batch and streaming jobs use the same functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgertide.functions import hexadecimal
from ledgertide.functions.chain import in_block_range
from ledgertide.operators import logs
from ledgertide.plans.ranking import top_per_group
from ledgertide.plans.staging import shared
from ledgertide.settings import MAINNET_USDT, Token
from ledgertide.sources import schemas

_ETH_DECIMALS = 18
_GWEI_DECIMALS = 9

# One short field per record is enough to count array elements without materializing them in full.
_COUNT_ONLY_SCHEMA = "struct<logIndex:string>"


def parse_deliveries(
    deliveries: DataFrame, *extra_columns: str, with_records: bool = True
) -> DataFrame:
    """Parse each delivery's payload once, retaining unreadable deliveries.

    A payload is readable if it is one complete JSON object with a hex `number`; otherwise
    `block_number` is null. `logs` is null if the node's log request failed. If `with_records` is
    false, the `transactions` and `logs` arrays have the correct length but placeholder elements.
    """
    transaction_schema = schemas.RAW_TRANSACTION if with_records else _COUNT_ONLY_SCHEMA
    log_schema = schemas.RAW_LOG if with_records else _COUNT_ONLY_SCHEMA
    schema = f"""
        objects array<struct<
            number:string, hash:string, parentHash:string, timestamp:string,
            transactions:array<{transaction_schema}>, logs:array<{log_schema}>>>,
        closed boolean, malformed string"""

    # from_json stops after the first value, so wrap the payload in an outer document to detect
    # trailing text.
    wrapped_payload = F.concat(
        F.lit('{"objects":['), "payload", F.lit('],"closed":true}')
    )
    options = {"columnNameOfCorruptRecord": "malformed", "allowSingleQuotes": "false"}
    # The generator blocks predicate pushdown, so downstream filters do not re-parse the JSON.
    parsed = deliveries.select(
        "*", F.inline(F.array(F.from_json(wrapped_payload, schema, options)))
    )

    is_well_formed = (
        F.isnull("malformed") & F.col("closed") & (F.array_size("objects") == 1)
    )
    return parsed.withColumn("block", F.get("objects", 0)).select(
        "delivery_id",
        "requested_block",
        "endpoint",
        "received_at",
        F.isnotnull("payload").alias("has_reply"),
        F.when(is_well_formed, hexadecimal.hex_to_long("block.number")).alias(
            "block_number"
        ),
        F.col("block.hash").alias("block_hash"),
        F.col("block.parentHash").alias("parent_hash"),
        hexadecimal.hex_to_long("block.timestamp")
        .try_cast("timestamp")
        .alias("block_time"),
        "block.transactions",
        "block.logs",
        F.isnotnull("block.logs").alias("has_logs"),
        *extra_columns,
    )


def delivery_block_number() -> Column:
    """Return the parsed block number, or the requested block if the delivery is unreadable."""
    return F.coalesce("block_number", "requested_block")


def filter_by_block_range(
    parsed: DataFrame, first_block: int | None, last_block: int | None
) -> DataFrame:
    """Keep parsed deliveries in an inclusive block range, plus those whose block is unknown."""
    block_number = delivery_block_number()
    return parsed.filter(
        block_number.isNull() | in_block_range(block_number, first_block, last_block)
    )


def readable(parsed: DataFrame) -> DataFrame:
    """Keep the parsed deliveries that contain a block."""
    return parsed.filter(F.isnotnull("block_number"))


def complete(parsed: DataFrame) -> DataFrame:
    """Keep the parsed deliveries that contain a block and its logs."""
    return readable(parsed).filter("has_logs")


def select_best_deliveries(parsed: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate to the latest delivery per block number, preferring deliveries with logs.

    Any `extra_keys` columns are added to the deduplication key.
    """
    sort_order = [F.desc("has_logs"), F.desc("delivery_id"), "block_hash"]
    return top_per_group(
        readable(parsed), ["block_number", *extra_keys], sort_order, 1
    ).drop("place")


def scan_blocks(
    deliveries: DataFrame, first_block: int | None = None, last_block: int | None = None
) -> DataFrame:
    """Return the header and record counts of each readable delivery in an inclusive block range."""
    blocks = readable(parse_deliveries(deliveries, with_records=False))
    return blocks.filter(
        in_block_range(F.col("block_number"), first_block, last_block)
    ).select(
        "delivery_id",
        "block_number",
        "block_hash",
        "parent_hash",
        "block_time",
        F.array_size("transactions").alias("tx_count"),
        F.array_size("logs").alias("log_count"),
    )


def _log_index() -> Column:
    return hexadecimal.hex_to_long("log.logIndex").try_cast("int")


def _log_fields() -> dict[str, Column]:
    return {
        "transaction_hash": F.col("log.transactionHash"),
        "contract_address": F.col("log.address"),
        "topics": F.col("log.topics"),
        "log_data": F.col("log.data"),
    }


def explode_logs(parsed: DataFrame) -> DataFrame:
    """Explode readable deliveries to one row per log, in the schema the `logs` module expects."""
    exploded = readable(parsed).select("*", F.explode("logs").alias("log"))
    fields = {"log_index": _log_index(), **_log_fields()}
    return exploded.withColumns(fields).drop("log", "logs", "transactions")


def scan_logs(
    deliveries: DataFrame, first_block: int | None = None, last_block: int | None = None
) -> DataFrame:
    """Return the raw logs of all contracts from the readable deliveries in a block range."""
    in_range = in_block_range(F.col("block_number"), first_block, last_block)
    raw_logs = explode_logs(parse_deliveries(deliveries).filter(in_range))
    return raw_logs.select("delivery_id", "block_number", "log_index", *_log_fields())


def _transaction_reject_reason() -> Column:
    return (
        F.when(~hexadecimal.is_hash("tx.hash"), "hash")
        .when(~hexadecimal.is_address("tx.`from`"), "from")
        .when(F.isnotnull("tx.to") & ~hexadecimal.is_address("tx.`to`"), "to")
        .when(~hexadecimal.is_quantity("tx.value"), "value")
        .when(~hexadecimal.is_quantity("tx.gasPrice"), "gasPrice")
    )


def _convert_from_wei(hex_column: str, decimals: int) -> Column:
    return hexadecimal.scale_units(
        hexadecimal.hex_to_decimal_string(hex_column), decimals, decimals
    )


def flatten_transactions(parsed: DataFrame, *extra_columns: str) -> DataFrame:
    """Return valid transactions with value in ETH and gas price in gwei, at wei precision."""
    return (
        readable(parsed)
        .select("*", F.posexplode("transactions").alias("tx_index", "tx"))
        .filter(_transaction_reject_reason().isNull())
        .select(
            "delivery_id",
            *extra_columns,
            "block_number",
            "tx_index",
            hexadecimal.normalize_hash("tx.hash").alias("tx_hash"),
            F.lower("tx.from").alias("from_address"),
            F.lower("tx.to").alias("to_address"),
            _convert_from_wei("tx.value", _ETH_DECIMALS).alias("value_eth"),
            _convert_from_wei("tx.gasPrice", _GWEI_DECIMALS).alias("gas_price_gwei"),
        )
    )


def decode_transfers(
    parsed: DataFrame, token: Token = MAINNET_USDT, *extra_columns: str
) -> DataFrame:
    """Return one row per valid token transfer, with `delivery_id` and any `extra_columns` first."""
    return logs.decode_token_transfers(
        explode_logs(parsed), token, "delivery_id", *extra_columns
    )


def _zip_transactions_and_logs(parsed: DataFrame) -> DataFrame:
    """Zip each delivery's `tx` and `log` by index (`place`); an empty delivery yields one row."""
    record_arrays = [
        F.coalesce(
            F.when(F.isnotnull("block_number"), F.col(array_column)), F.array()
        ).alias(name)
        for name, array_column in (("tx", "transactions"), ("log", "logs"))
    ]
    return (
        parsed.withColumn("tx_count", F.array_size("transactions"))
        .select(
            "*",
            F.posexplode_outer(F.arrays_zip(*record_arrays)).alias("place", "records"),
        )
        .select("*", "records.*")
    )


def rejected_records(parsed: DataFrame, token: Token = MAINNET_USDT) -> DataFrame:
    """Return each rejected delivery, log list, transaction and transfer, with its reason.

    Invalid records are rejected individually: the rest of the block is still decoded.
    """
    is_readable = F.isnotnull("block_number")
    record_index = F.col("place")
    kind = F.col("kind")
    delivery_reason = (
        F.when(~F.col("has_reply"), "no_reply")
        .when(~is_readable, "unreadable")
        .when(~F.col("has_logs") & (F.zeroifnull(record_index) == 0), "logs_missing")
    )
    # All checks in one projection would generate a method too long for the JVM to compile.
    partially_validated = shared(
        _zip_transactions_and_logs(parsed).select(
            "delivery_id",
            F.coalesce("requested_block", "block_number").alias("block_number"),
            "place",
            "log",
            F.when(is_readable, "logs").otherwise("envelope").alias("delivery_part"),
            delivery_reason.alias("delivery_fault"),
            F.when(
                record_index < F.col("tx_count"), _transaction_reject_reason()
            ).alias("transaction_fault"),
        )
    )
    transfer_reason = F.when(logs.is_transfer(token), logs.transfer_reject_reason())
    reasons_by_kind = F.map_from_arrays(
        F.array("delivery_part", F.lit("transaction"), F.lit("transfer")),
        F.array("delivery_fault", "transaction_fault", transfer_reason),
    )
    item_index = F.when(kind == "transaction", record_index).when(
        kind == "transfer", _log_index()
    )
    return (
        partially_validated.withColumns(_log_fields())
        .select("*", F.explode(reasons_by_kind).alias("kind", "reason"))
        .filter(F.isnotnull("reason"))
        .select(
            "delivery_id",
            "block_number",
            "kind",
            item_index.alias("item_index"),
            "reason",
        )
    )
