"""Two-hop fund tracing.

A trail pairs each transfer out of a source with every transfer out of its recipient. It shows
connectivity, not causality: the second hop may precede the first, cycles and duplicates are kept,
and a first hop repeats on each of its rows, so it must not be summed. See `tracing` for
time-ordered tracing.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgertide.functions.amounts import usd_literal
from ledgertide.functions.hexadecimal import normalize_address
from ledgertide.operators.labels import with_labels
from ledgertide.operators.transfers import CHAIN_ORDER
from ledgertide.operators.wallets import is_sent_by
from ledgertide.plans.joins import (
    broadcast_if_small,
    reduce_for_keys,
    skewed_join,
    union_by_name,
    tiled_join,
)
from ledgertide.plans.ranking import top_n, top_per_group
from ledgertide.plans.staging import shared, stage

_HOP_COLUMNS = (*CHAIN_ORDER, "from_address", "to_address", "amount")
_TRAIL_COLUMNS = (
    "place",
    "source_wallet",
    "hop_1_recipient",
    "hop_1_amount",
    "hop_2_recipient",
    "hop_2_amount",
)


def _select_hop_columns(transfers: DataFrame, hop: int) -> DataFrame:
    return transfers.select(
        F.col("from_address").alias("source_wallet" if hop == 1 else "hop_1_recipient"),
        F.col("block_number").alias(f"hop_{hop}_block"),
        F.col("log_index").alias(f"hop_{hop}_log_index"),
        F.col("to_address").alias(f"hop_{hop}_recipient"),
        F.col("amount").alias(f"hop_{hop}_amount"),
    )


def _amount_desc_order() -> list[Column | str]:
    return [F.desc("amount"), *CHAIN_ORDER]


def _trail_order() -> list[Column | str]:
    first_hop_order = [F.desc("hop_1_amount"), "hop_1_block", "hop_1_log_index"]
    return [*first_hop_order, F.desc("hop_2_amount"), "hop_2_block", "hop_2_log_index"]


def _select_recipients(transfers: DataFrame) -> DataFrame:
    return transfers.select("to_address")


def _filter_by_sender(transfers: DataFrame, address: str) -> DataFrame:
    return transfers.select(*_HOP_COLUMNS).filter(is_sent_by(address))


def _reduce_by_senders(
    transfers: DataFrame,
    addresses: DataFrame,
    reduce_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    return reduce_for_keys(
        transfers.select(*_HOP_COLUMNS), addresses, "from_address", reduce_fn
    )


def _top_transfers_per_sender(
    transfers: DataFrame, addresses: DataFrame, limit: int
) -> DataFrame:
    top_k_fn = partial(
        top_per_group, keys=["from_address"], order=_amount_desc_order(), limit=limit
    )
    return _reduce_by_senders(transfers, addresses, top_k_fn)


def trace_two_hop(
    transfers: DataFrame,
    entities: DataFrame,
    address: str,
    limit: int = 20,
    own: DataFrame | None = None,
) -> DataFrame:
    """Return the top `limit` trail rows for an address, by first-hop then second-hop amount.

    Every first hop produces at least one row, so only the `limit` largest first hops and each
    recipient's `limit` largest transfers can appear. This bounds the join at `limit` squared rows.
    If the address's transfers are already extracted, pass them as `own` to supply the first hops.
    """
    sent = _filter_by_sender(transfers if own is None else own, address)
    first_hops = stage(sent.orderBy(*_amount_desc_order()).limit(limit))
    second_hops = _top_transfers_per_sender(
        transfers, _select_recipients(first_hops), limit
    )
    pairs = _select_hop_columns(first_hops, 1).join(
        _select_hop_columns(second_hops, 2), "hop_1_recipient", "left"
    )
    return with_labels(
        top_n(pairs, _trail_order(), limit).select(*_TRAIL_COLUMNS),
        entities,
        source_label="source_wallet",
        hop_1_label="hop_1_recipient",
        hop_2_label="hop_2_recipient",
    ).orderBy("place")


def trace_lookups(
    lookups: DataFrame, transfers: DataFrame, limit: int = 20
) -> DataFrame:
    """Return the top `limit` trail rows per lookup, tracing each distinct address only once."""
    sources = lookups.select(
        "lookup_id", normalize_address("address_text").alias("source_wallet")
    )
    first_hops = stage(
        _top_transfers_per_sender(transfers, sources.select("source_wallet"), limit)
    )
    second_hops = _top_transfers_per_sender(
        transfers, _select_recipients(first_hops), limit
    )
    pairs = skewed_join(
        _select_hop_columns(first_hops, 1),
        _select_hop_columns(second_hops, 2),
        "hop_1_recipient",
        "left",
    )
    trails = top_per_group(pairs, ["source_wallet"], _trail_order(), limit)
    return skewed_join(sources, trails, "source_wallet").select(
        "lookup_id", *_TRAIL_COLUMNS
    )


def trace_all_paths(transfers: DataFrame, address: str) -> DataFrame:
    """Return an address's full trail: one row per transfer pair and one per unmatched first hop.

    A high-degree recipient causes a join explosion that adaptive query execution (AQE) cannot
    detect from input sizes. A tiled join splits its pairs across as many tiles as needed.
    """
    sent = stage(_filter_by_sender(transfers, address))
    recipients = broadcast_if_small(
        _select_recipients(sent).toDF("from_address").distinct()
    )
    downstream = skewed_join(transfers, recipients, "from_address", "left_semi")
    first_hops = _select_hop_columns(sent, 1).drop("source_wallet")
    second_hops = stage(_select_hop_columns(downstream, 2))

    paths = tiled_join(second_hops, first_hops, ["hop_1_recipient"])
    senders = second_hops.select("hop_1_recipient").distinct()
    unmatched = skewed_join(first_hops, senders, "hop_1_recipient", "left_anti")
    return union_by_name(paths, unmatched).select(
        *first_hops.columns, *second_hops.columns[1:]
    )


def aggregate_trail_destinations(transfers: DataFrame, address: str) -> DataFrame:
    """Aggregate an address's full trail by intermediary and destination.

    Each hop is aggregated before the join, which avoids double-counting amounts and counts the
    transfer pairs without materializing them.
    """

    def aggregate_routes(df: DataFrame) -> DataFrame:
        routes = df.groupBy("from_address", "to_address")
        return routes.agg(F.count("*").alias("count"), F.sum("amount").alias("total"))

    outgoing = stage(aggregate_routes(_filter_by_sender(transfers, address)))
    downstream = shared(
        _reduce_by_senders(transfers, _select_recipients(outgoing), aggregate_routes)
    )
    first_hops = outgoing.drop("from_address").toDF(
        "hop_1_recipient", "hop_1_count", "hop_1_total"
    )
    second_hops = downstream.toDF(
        "hop_1_recipient", "hop_2_recipient", "hop_2_count", "hop_2_total"
    )

    # Use an inner join: an outer join could not be split on the side with a skewed intermediary.
    matched = second_hops.join(broadcast_if_small(first_hops), "hop_1_recipient")
    unmatched = first_hops.join(
        second_hops.select("hop_1_recipient").distinct(), "hop_1_recipient", "anti"
    )
    return union_by_name(matched, unmatched).select(
        "hop_1_recipient",
        "hop_2_recipient",
        "hop_1_count",
        "hop_1_total",
        F.coalesce("hop_2_count", F.lit(0)).alias("hop_2_count"),
        F.coalesce("hop_2_total", usd_literal(0)).alias("hop_2_total"),
        (F.col("hop_1_count") * F.coalesce("hop_2_count", F.lit(1))).alias(
            "path_count"
        ),
    )
