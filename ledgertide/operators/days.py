"""Look up each block's calendar day from its header, the only source of block time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgertide.functions.chain import block_span, to_utc_date
from ledgertide.operators.transfers import explode_parties
from ledgertide.plans.joins import broadcast_if_small, is_broadcastable, union_by_name
from ledgertide.plans.staging import stage


def _compute_day_block_ranges(block_days: DataFrame) -> DataFrame:
    """Collapse consecutive blocks with the same `_span` and `day` into `_first`/`_last` ranges."""
    row_number = F.row_number().over(
        Window.partitionBy("_span", "day").orderBy("block_number")
    )
    return (
        block_days.withColumn("_span", block_span())
        .withColumn("run", F.col("block_number") - row_number)
        .groupBy("_span", "run", "day")
        .agg(
            F.min("block_number").alias("_first"), F.max("block_number").alias("_last")
        )
        .drop("run")
    )


def with_day(df: DataFrame, headers: DataFrame) -> DataFrame:
    """Add the UTC `day` of each row's block; null for a block without a header.

    A long chain has too many headers to broadcast. Collapsing them into block ranges shrinks the
    lookup table about a thousandfold, so `df` still needs no shuffle.
    """
    block_days = headers.select("block_number", to_utc_date("block_time").alias("day"))
    if is_broadcastable(block_days):
        return df.join(F.broadcast(block_days), "block_number", "left")
    in_range = F.col("block_number").between(F.col("_first"), F.col("_last"))
    day_ranges = broadcast_if_small(stage(_compute_day_block_ranges(block_days)))
    joined = df.join(day_ranges, (block_span() == F.col("_span")) & in_range, "left")
    return joined.drop("_span", "_first", "_last")


def get_daily_wallet_addresses(
    transactions: DataFrame, transfers: DataFrame, headers: DataFrame
) -> DataFrame:
    """Return `day` and `wallet_address` for every sender and recipient in either table."""
    columns = ("block_number", "from_address", "to_address")
    records = union_by_name(transactions.select(*columns), transfers.select(*columns))
    return explode_parties(with_day(records, headers), "day")
