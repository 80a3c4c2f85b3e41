"""Display formatting for results. It is applied last, so it never affects sorting or ranking."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgertide.functions.display import (
    format_usd,
    format_usd_or_dash,
    format_thousands,
    format_gwei,
)
from ledgertide.settings import EXPLORER_TX_URL

# Display headings for the columns of the money trail report shown to investigators.
TRAIL_HEADINGS = {
    "source_entity": "Source Entity",
    "hop_1_target": "Hop 1 Target",
    "hop_1_vol": "Hop 1 Vol ($)",
    "hop_2_target": "Hop 2 Target",
    "hop_2_vol": "Hop 2 Vol ($)",
}


def format_kpi_report(kpis: DataFrame) -> DataFrame:
    """Add display text for the four KPI tiles to the output of `ecosystem_kpis`."""
    return kpis.withColumns(
        {
            "eth_txs_text": format_thousands("total_eth_txs"),
            "usdt_txs_text": format_thousands("total_usdt_txs"),
            "usdt_vol_text": format_usd("total_usdt_vol"),
            "alerts_text": format_thousands("total_alerts"),
        }
    )


def format_sender_report(senders: DataFrame) -> DataFrame:
    """Add the total and mean amounts, formatted as USD, to the output of `top_senders`."""
    return senders.withColumns(
        {
            "total_text": format_usd("total_usdt_sent"),
            "avg_text": format_usd("avg_transfer_size"),
        }
    )


def format_gas_report(consumers: DataFrame) -> DataFrame:
    """Add the mean and maximum prices, formatted as Gwei, to the output of `top_gas_consumers`."""
    return consumers.withColumns(
        {
            "avg_text": format_gwei("avg_gas_gwei"),
            "max_text": format_gwei("max_gas_gwei"),
        }
    )


def format_history_report(history: DataFrame) -> DataFrame:
    """Add the amount, formatted as USD, to the output of `token_history`."""
    return history.withColumn("amount_text", format_usd("amount"))


def format_whale_report(feed: DataFrame) -> DataFrame:
    """Add the amount, formatted as USD, to the output of `whale_feed`."""
    return feed.withColumn("amount_text", format_usd("usdt_amount"))


def trail_report(trail: DataFrame) -> DataFrame:
    """Format `trace_two_hop` output with labels for addresses and a dash where no funds moved."""
    return trail.select(
        "place",
        F.col("source_label").alias("source_entity"),
        F.col("hop_1_label").alias("hop_1_target"),
        format_usd_or_dash("hop_1_amount").alias("hop_1_vol"),
        F.col("hop_2_label").alias("hop_2_target"),
        format_usd_or_dash("hop_2_amount").alias("hop_2_vol"),
    )


def with_trail_headings(report: DataFrame) -> DataFrame:
    """Rename the columns from `trail_report` to their display headings."""
    return report.withColumnsRenamed(TRAIL_HEADINGS)


def format_alert_messages(alerts: DataFrame, symbol: str = "USDT") -> DataFrame:
    """Format whale alerts as notification fields, including a link to the transaction."""
    return alerts.select(
        "block_number",
        "log_index",
        F.concat(F.lit("#"), format_thousands("block_number")).alias("block_text"),
        F.concat(format_usd("amount"), F.lit(f" {symbol}")).alias("amount_text"),
        "sender",
        "receiver",
        F.concat(F.lit(EXPLORER_TX_URL), "tx_hash").alias("tx_link"),
    )
