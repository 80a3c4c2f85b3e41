"""Per-wallet ledger entries and running balances, partitioned by block span.

As in `plans.scans`, `compute_span_balances` provides the opening state of each span. Joining it to
the entries lets `running_span_window` replace a window over the wallet's full history.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgertide.functions.amounts import usd_literal
from ledgertide.operators.transfers import CHAIN_ORDER
from ledgertide.plans.staging import shared

WALLET_SPAN_KEYS = ["wallet_address", "span"]


def build_ledger_entries(legs: DataFrame, span: Column, *extra_cols: str) -> DataFrame:
    """Build ledger entries with a signed `change` from the legs of deduplicated payments.

    `legs` comes from `explode_legs` and `span` from `build_chunk_column`.
    """
    change = F.when(F.col("is_sender"), -F.col("amount")).otherwise(F.col("amount"))
    entries = legs.select(
        "wallet_address",
        span.alias("span"),
        *CHAIN_ORDER,
        change.alias("change"),
        F.greatest(change, usd_literal(0)).alias("received"),
        *extra_cols,
    )
    # A join would otherwise infer this filter on only one branch, preventing shuffle reuse.
    return shared(entries).filter(F.isnotnull("wallet_address") & F.isnotnull("span"))


def running_span_window(end_offset: int = Window.currentRow) -> WindowSpec:
    """Return a per-wallet window from the start of the span to `end_offset` from the current row."""
    span_window = Window.partitionBy(*WALLET_SPAN_KEYS).orderBy(*CHAIN_ORDER)
    return span_window.rowsBetween(Window.unboundedPreceding, end_offset)


def compute_span_balances(entries: DataFrame) -> DataFrame:
    """Compute each wallet's opening and closing balances per span.

    - `received_before`, `received_after`: cumulative amount received.
    - `net_before`, `net_after`: cumulative amount received minus cumulative amount sent.
    - `lowest_before`, `lowest_after`, `lowest_ever`: minimum net balance reached, capped at 0.
    """
    span_totals = (
        entries.withColumn("net", F.sum("change").over(running_span_window()))
        .groupBy(*WALLET_SPAN_KEYS)
        .agg(
            F.sum("received").alias("received"),
            F.sum("change").alias("change"),
            F.min("net").alias("dip"),
        )
    )
    wallet_window = Window.partitionBy("wallet_address").orderBy("span")
    running_totals = span_totals.withColumns(
        {
            "received_after": F.sum("received").over(wallet_window),
            "net_after": F.sum("change").over(wallet_window),
        }
    )
    net_before = F.col("net_after") - F.col("change")
    min_balance = F.min(F.least(net_before + F.col("dip"), usd_literal(0)))
    preceding_window = wallet_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = wallet_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return running_totals.select(
        *WALLET_SPAN_KEYS,
        (F.col("received_after") - F.col("received")).alias("received_before"),
        "received_after",
        net_before.alias("net_before"),
        "net_after",
        F.coalesce(min_balance.over(preceding_window), usd_literal(0)).alias(
            "lowest_before"
        ),
        min_balance.over(wallet_window).alias("lowest_after"),
        min_balance.over(full_window).alias("lowest_ever"),
    )
