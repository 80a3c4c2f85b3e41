"""Filter, validate and decode ERC-20 Transfer logs.

Input logs follow `schemas.EVENT_LOGS` with integer position columns (see `with_log_position`),
whether they are read from an export or extracted from a block.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgertide.functions import hexadecimal, wide_integers
from ledgertide.functions.chain import in_block_range
from ledgertide.plans.joins import broadcast_if_small
from ledgertide.settings import MAINNET_USDT, TRANSFER_TOPIC, Token

_SENDER_TOPIC = "get(topics, 1)"
_RECIPIENT_TOPIC = "get(topics, 2)"


def with_log_position(event_logs: DataFrame) -> DataFrame:
    """Add `block_number` and `log_index` to a raw log export."""
    return event_logs.withColumns(
        {
            "block_number": hexadecimal.hex_to_long("block_number_hex"),
            "log_index": hexadecimal.hex_to_long("log_index_hex").try_cast("int"),
        }
    )


def is_transfer(token: Token | None = None) -> Column:
    """Check whether a log is an ERC-20 Transfer, optionally restricted to `token`.

    NFT transfers share the same first topic but have a fourth topic, so they are excluded.
    """
    is_transfer_event = (F.array_size("topics") == 3) & (
        F.lower(F.get("topics", 0)) == TRANSFER_TOPIC
    )
    if token is None:
        return is_transfer_event
    return (F.lower("contract_address") == token.contract.lower()) & is_transfer_event


def transfer_reject_reason() -> Column:
    """Return the name of a Transfer log's first malformed field, or null if the log is valid."""
    has_valid_topics = hexadecimal.is_word(_SENDER_TOPIC) & hexadecimal.is_word(
        _RECIPIENT_TOPIC
    )
    return (
        F.when(~has_valid_topics, "topics")
        .when(~hexadecimal.is_quantity("log_data"), "data")
        .when(~hexadecimal.is_hash("transaction_hash"), "transactionHash")
    )


def _decode_transfer_logs(transfer_logs: DataFrame) -> DataFrame:
    return transfer_logs.filter(transfer_reject_reason().isNull()).withColumns(
        {
            "tx_hash": hexadecimal.normalize_hash("transaction_hash"),
            "from_address": hexadecimal.topic_to_address(_SENDER_TOPIC),
            "to_address": hexadecimal.topic_to_address(_RECIPIENT_TOPIC),
            "raw_digits": hexadecimal.hex_to_decimal_string("log_data"),
        }
    )


def filter_transfer_logs(
    logs: DataFrame,
    token: Token = MAINNET_USDT,
    first_block: int | None = None,
    last_block: int | None = None,
) -> DataFrame:
    """Return the token's raw Transfer logs in a block range, including duplicate and malformed rows."""
    in_range = in_block_range(F.col("block_number"), first_block, last_block)
    return logs.filter(is_transfer(token) & in_range).select(
        "block_number",
        "log_index",
        "transaction_hash",
        F.expr(_SENDER_TOPIC).alias("sender_topic"),
        F.expr(_RECIPIENT_TOPIC).alias("recipient_topic"),
        "log_data",
    )


def decode_token_transfers(
    logs: DataFrame, token: Token, *extra_cols: str
) -> DataFrame:
    """Decode the token's valid Transfer logs into the transfers schema, with `extra_cols` first."""
    return _decode_transfer_logs(logs.filter(is_transfer(token))).select(
        *extra_cols,
        "block_number",
        "log_index",
        "tx_hash",
        F.lit(token.symbol).alias("token_symbol"),
        "from_address",
        "to_address",
        hexadecimal.scale_units(F.col("raw_digits"), token.decimals, 6).alias("amount"),
    )


def filter_listed_token_logs(logs: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return the listed tokens' Transfer logs, joining on contract since symbols can be spoofed."""
    return (
        logs.filter(is_transfer())
        .withColumn("contract_address", F.lower("contract_address"))
        .join(broadcast_if_small(tokens), "contract_address")
    )


def decode_listed_tokens(logs: DataFrame, tokens: DataFrame) -> DataFrame:
    """Decode and deduplicate the listed tokens' valid transfers, scaled by each token's decimals.

    `amount` is null if the decimals are unknown or exceed 18, or if it would be 10^20 or more.
    """
    decimals = F.when(F.col("token_decimals").between(0, 18), F.col("token_decimals"))
    return (
        _decode_transfer_logs(filter_listed_token_logs(logs, tokens))
        .select(
            "block_number",
            "log_index",
            "tx_hash",
            "contract_address",
            "token_symbol",
            "from_address",
            "to_address",
            F.col("raw_digits").cast("decimal(38,0)").alias("raw_amount"),
            hexadecimal.scale_units(F.col("raw_digits"), decimals, 18).alias("amount"),
        )
        .distinct()
    )


def get_invalid_transfer_logs(transfer_logs: DataFrame) -> DataFrame:
    """Return the malformed Transfer logs, undecoded and with a rejection `reason`."""
    return transfer_logs.select(
        "block_number",
        "log_index",
        F.lower("contract_address").alias("contract_address"),
        "transaction_hash",
        "topics",
        "log_data",
        transfer_reject_reason().alias("reason"),
    ).filter(F.isnotnull("reason"))


def compute_token_volumes(logs: DataFrame) -> DataFrame:
    """Compute each contract's transfer count and its exact raw sum and maximum as decimal strings.

    Scam tokens emit amounts of up to 2^256 - 1, so no range check is applied here.
    """
    amounts = (
        logs.filter(is_transfer() & hexadecimal.is_uint256("log_data"))
        .select(
            "block_number",
            "log_index",
            F.lower("contract_address").alias("contract_address"),
            F.lower(hexadecimal.to_padded_hex_digits("log_data")).alias("word"),
        )
        .distinct()
    )
    limbs = {
        f"limb_{i}": limb
        for i, limb in enumerate(wide_integers.split_into_limbs("word"))
    }
    # Zero-padded lowercase hex strings sort in numeric order.
    totals = amounts.groupBy("contract_address").agg(
        F.count("*").alias("transfer_count"),
        F.max("word").alias("largest"),
        *(F.sum(limb).alias(name) for name, limb in limbs.items()),
    )
    return totals.select(
        "contract_address",
        "transfer_count",
        wide_integers.limbs_to_decimal_string([F.col(name) for name in limbs]).alias(
            "total_raw"
        ),
        wide_integers.limbs_to_decimal_string(
            wide_integers.split_into_limbs("largest")
        ).alias("max_raw"),
    )
