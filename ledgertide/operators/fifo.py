"""Match payments to the receipts that funded them in first-in, first-out (FIFO) order.

Matching uses interval overlaps instead of replaying a queue. A wallet's receipts and the funded
parts of its payments each form contiguous intervals on a cumulative amount axis, and each overlap
is a match. The first overlay intersects whole spans, producing bins that each hold receipts from
one span and payments from one span. The second splits each span's transfers at its bin boundaries,
and the third matches them within each bin.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgertide.functions.amounts import usd_literal
from ledgertide.functions.chain import position
from ledgertide.operators.ledger import (
    WALLET_SPAN_KEYS,
    build_ledger_entries,
    running_span_window,
    compute_span_balances,
)
from ledgertide.operators.transfers import deduplicate_transfers, explode_legs, payments
from ledgertide.plans.joins import union_by_name
from ledgertide.plans.scans import build_chunk_column
from ledgertide.plans.staging import shared


def _make_interval(is_payment: bool, start: Column, end: Column) -> Column:
    return F.struct(
        F.lit(is_payment).alias("is_payment"), start.alias("start"), end.alias("end")
    )


def _overlay(
    stretches: DataFrame, keys: Sequence[str], is_upper: Column, label: Column
) -> DataFrame:
    """Split each key's upper intervals at its lower intervals' ends, labeled `upper` and `lower`.

    Both sides must be contiguous and share the same start. The segment just below an endpoint
    then belongs, on each side, to the interval with the nearest end at or above that point.
    """
    descending_window = Window.partitionBy(*keys).orderBy(F.desc("end"))
    interval = F.struct(label.alias("label"), "start")
    segments = stretches.filter(F.col("start") < F.col("end")).select(
        *keys,
        "end",
        F.last(F.when(is_upper, interval), ignorenulls=True)
        .over(descending_window)
        .alias("over"),
        F.last(F.when(~is_upper, interval), ignorenulls=True)
        .over(descending_window)
        .alias("under"),
        F.lag("end")
        .over(descending_window)
        .eqNullSafe(F.col("end"))
        .alias("is_repeat"),
    )
    return segments.filter(F.isnotnull("over") & ~F.col("is_repeat")).select(
        *keys,
        F.col("over.label").alias("upper"),
        F.col("under.label").alias("lower"),
        F.greatest("over.start", "under.start").alias("start"),
        "end",
    )


def _compute_span_intervals(entries: DataFrame) -> DataFrame:
    """Return each span's opening `received_before` and `held` amounts and its two intervals."""
    received_before = F.col("received_before")
    received_after = F.col("received_after")
    opening_balance = F.col("net_before") - F.col("lowest_before")
    closing_balance = F.col("net_after") - F.col("lowest_after")
    intervals = F.array(
        _make_interval(False, received_before, received_after),
        _make_interval(
            True, received_before - opening_balance, received_after - closing_balance
        ),
    )
    return compute_span_balances(entries).select(
        *WALLET_SPAN_KEYS,
        received_before,
        opening_balance.alias("held"),
        intervals.alias("stretches"),
    )


def _build_interval_bins(spans: DataFrame) -> DataFrame:
    """Return two rows per bin: one keyed by its payment span and one by its receipt span."""
    intervals = spans.select(*WALLET_SPAN_KEYS, F.inline("stretches"))
    is_payment = F.col("is_payment")
    return (
        _overlay(intervals, ["wallet_address"], is_payment, F.col("span"))
        .withColumn("is_payment", F.explode(F.array(F.lit(False), F.lit(True))))
        .withColumn(
            "span", F.when(is_payment, F.col("upper")).otherwise(F.col("lower"))
        )
        .select(*WALLET_SPAN_KEYS, "is_payment", "start", "end")
    )


def _assign_entry_intervals(entries: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each entry's interval, plus a row with `rest_of` set for any unfunded remainder."""
    change = F.col("change")
    is_payment = F.col("change") < 0
    received = F.col("received")
    min_net_before = F.least(F.min("net").over(running_span_window(-1)), usd_literal(0))
    unspent = F.col("net") - change - min_net_before
    uncapped_end = F.col("start") + F.abs(change)
    funded_end = F.least(uncapped_end, received)
    is_remainder = F.isnotnull("rest_of")
    return (
        entries.withColumns(
            {
                "net": F.sum(change).over(running_span_window()),
                "received": F.sum(received).over(running_span_window()),
            }
        )
        .join(spans, WALLET_SPAN_KEYS)
        .withColumns(
            {
                "net": F.col("held") + F.col("net"),
                "received": F.col("received_before") + received,
            }
        )
        .withColumn("start", received - F.when(is_payment, unspent).otherwise(change))
        .withColumn("rest_of", F.explode(F.array(F.lit(None), position())))
        .select(
            *WALLET_SPAN_KEYS,
            "rest_of",
            is_payment.alias("is_payment"),
            position().alias("entry"),
            F.when(is_remainder, funded_end).otherwise(F.col("start")).alias("start"),
            F.when(is_remainder, uncapped_end).otherwise(funded_end).alias("end"),
        )
    )


def match_payments_fifo(transfers: DataFrame) -> DataFrame:
    """Return one row per payment and earlier receipt that funds it, using oldest receipts first.

    Any unfunded remainder gets a row with a null receipt and is never matched to later receipts.
    """
    entries = build_ledger_entries(
        explode_legs(deduplicate_transfers(payments(transfers))),
        build_chunk_column(transfers),
    )
    spans = shared(_compute_span_intervals(entries))
    binned_segments = _overlay(
        union_by_name(
            _assign_entry_intervals(entries, spans), _build_interval_bins(spans)
        ),
        [*WALLET_SPAN_KEYS, "is_payment", "rest_of"],
        F.isnotnull("entry"),
        F.struct("entry", "end"),
    ).withColumns({"entry": F.col("upper.entry"), "cell_end": F.col("lower.end")})
    # Unspent receipts fall in no bin, and each unfunded remainder forms its own bin.
    spent_segments = binned_segments.filter(
        F.isnotnull("cell_end") | F.isnotnull("rest_of")
    )
    bin_keys = ["wallet_address", "cell_end", "rest_of"]
    return _overlay(
        spent_segments, bin_keys, F.col("is_payment"), F.col("entry")
    ).select(
        "wallet_address",
        F.col("upper.block_number").alias("out_block"),
        F.col("upper.log_index").alias("out_log_index"),
        F.col("lower.block_number").alias("in_block"),
        F.col("lower.log_index").alias("in_log_index"),
        (F.col("end") - F.col("start")).alias("matched_amount"),
    )
