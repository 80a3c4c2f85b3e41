"""Sessionize each sender's whale transfers into incidents based on the block gap between them."""

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from ledgertide.functions.chain import floor_divide

MAX_GAP_BLOCKS = 25


def alerts_to_incidents(whales: DataFrame) -> DataFrame:
    """Convert each whale transfer into a single-alert incident. The input must be deduplicated."""
    return whales.select(
        F.col("from_address").alias("wallet_address"),
        F.col("block_number").alias("first_block"),
        F.col("block_number").alias("last_block"),
        F.lit(1).cast("long").alias("alert_count"),
        F.col("amount").alias("total_amount"),
        F.col("amount").alias("max_amount"),
    )


def _merge(grouped: GroupedData) -> DataFrame:
    return grouped.agg(
        F.min("first_block").alias("first_block"),
        F.max("last_block").alias("last_block"),
        F.sum("alert_count").alias("alert_count"),
        F.sum("total_amount").alias("total_amount"),
        F.max("max_amount").alias("max_amount"),
    )


def merge_incidents(
    incidents: DataFrame, max_gap_blocks: int = MAX_GAP_BLOCKS
) -> DataFrame:
    """Merge each wallet's incidents that overlap or are at most `max_gap_blocks` apart.

    Incidents that start in the same bucket of `max_gap_blocks + 1` blocks always merge, so they
    are pre-aggregated before the shuffle. This leaves at most one row per wallet and bucket,
    regardless of the wallet's transfer count.
    """
    bucket = floor_divide(F.col("first_block"), max_gap_blocks + 1).alias("slot")
    wallet_window = Window.partitionBy("wallet_address").orderBy("slot")
    prev_end_block = F.max("last_block").over(
        wallet_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_incident_ids = (
        _merge(incidents.groupBy("wallet_address", bucket))
        .withColumn(
            "follows_gap", F.col("first_block") - prev_end_block > max_gap_blocks
        )
        .withColumn("incident", F.count_if("follows_gap").over(wallet_window))
    )
    return _merge(with_incident_ids.groupBy("wallet_address", "incident")).drop(
        "incident"
    )
