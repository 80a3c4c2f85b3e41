"""Multi-hop fund tracing.

Listed services commingle the funds of many customers, so a trace may end at one but never continues
through it. Each hop scans the transfers once. The transfers are not shuffled as long as the
frontier (the wallets reached by the previous hop) is small enough to broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgertide.functions.chain import position
from ledgertide.functions.hexadecimal import address_literal
from ledgertide.operators.labels import (
    filter_listed,
    filter_by_category,
    filter_unlisted,
    with_labels,
)
from ledgertide.operators.ledger import (
    WALLET_SPAN_KEYS,
    build_ledger_entries,
    running_span_window,
    compute_span_balances,
)
from ledgertide.operators.transfers import (
    CHAIN_ORDER,
    deduplicate_transfers,
    explode_legs,
    payments,
)
from ledgertide.operators.wallets import is_sent_by
from ledgertide.plans.joins import (
    broadcast_if_small,
    reduce_for_keys,
    skewed_join,
    union_by_name,
)
from ledgertide.plans.scans import build_chunk_column, with_linear_recurrence
from ledgertide.plans.staging import release, stage, stage_with_metric


def _get_outgoing_transfers(
    transfers: DataFrame, wallets: DataFrame, entities: DataFrame
) -> DataFrame:
    """Join the staged `wallets` to the transfers they sent, excluding listed senders."""
    senders = broadcast_if_small(
        wallets.withColumnRenamed("wallet_address", "from_address")
    )
    return filter_unlisted(transfers, entities, "from_address").join(
        senders, "from_address"
    )


def multi_hop_reach(
    transfers: DataFrame, entities: DataFrame, source: str, max_hops: int = 6
) -> DataFrame:
    """Find every address within `max_hops` payments of `source`, ignoring time order.

    Runs a breadth-first search from `source`, a user-entered address. `via_address` is each
    address's predecessor on a shortest path from the source.
    """
    edges = payments(transfers)
    reached = transfers.sparkSession.range(1, numPartitions=1).select(
        address_literal(source).alias("wallet_address"),
        F.lit(0).alias("hops"),
        F.lit(None).cast("string").alias("via_address"),
    )
    frontier_edges = edges.filter(is_sent_by(source))
    for hop in range(1, max_hops + 1):
        candidates = frontier_edges.select(
            "to_address", F.lit(hop), "from_address"
        ).toDF(*reached.columns)
        is_new = F.col("hops") == hop
        previous_reached = reached
        reached, new_count = stage_with_metric(
            union_by_name(reached, candidates)
            .groupBy("wallet_address")
            .agg(F.min(F.struct("hops", "via_address")).alias("shortest"))
            .select("wallet_address", "shortest.*"),
            F.count_if(is_new),
        )
        release(previous_reached)
        if not new_count:
            break
        frontier_edges = _get_outgoing_transfers(
            edges, reached.filter(is_new).select("wallet_address"), entities
        )
    return with_labels(reached, entities, entity_label="wallet_address")


def compute_time_ordered_reach(
    transfers: DataFrame, entities: DataFrame, source: str, max_hops: int = 6
) -> DataFrame:
    """Find every address reachable from `source` in up to `max_hops` time-ordered payments.

    `source` is a user-entered address. Returns the earliest arrival and the minimum hop count,
    which may come from different paths. An earlier arrival never rules out a path, so each wallet
    is expanded only from its earliest arrival so far.
    """
    edges = payments(transfers).filter(F.col("to_address") != address_literal(source))
    frontier_edges = edges.filter(is_sent_by(source))
    previous_reached = []
    for hop in range(1, max_hops + 1):
        candidates = frontier_edges.select(
            F.col("to_address").alias("wallet_address"),
            position().alias("arrival"),
            F.lit(hop).alias("min_hops"),
        )
        previous_arrival = F.min(F.when(F.col("min_hops") < hop, F.col("arrival")))
        reached, improved_count = stage_with_metric(
            union_by_name(candidates, *previous_reached)
            .groupBy("wallet_address")
            .agg(
                F.min("arrival").alias("arrival"),
                F.min("min_hops").alias("min_hops"),
                (~F.min("arrival").eqNullSafe(previous_arrival)).alias("is_earlier"),
            ),
            F.count_if("is_earlier"),
        )
        release(*previous_reached)
        if not improved_count:
            break
        frontier = reached.filter("is_earlier").select("wallet_address", "arrival")
        frontier_edges = _get_outgoing_transfers(edges, frontier, entities).filter(
            position() > F.col("arrival")
        )
        previous_reached = [reached]
    return reached.select(
        "wallet_address",
        F.col("arrival.block_number").alias("arrival_block"),
        F.col("arrival.log_index").alias("arrival_log_index"),
        "min_hops",
    )


def _find_candidate_holders(
    edges: DataFrame, thefts: DataFrame, entities: DataFrame, max_hops: int
) -> DataFrame:
    """Find the unlisted wallets close enough to a theft to forward its funds within `max_hops`."""
    recipient = F.col("to_address").alias("wallet_address")
    holders = thefts.select(recipient).distinct()
    for _ in range(max_hops - 2):
        next_holders = _get_outgoing_transfers(edges, holders, entities).select(
            recipient
        )
        holders = stage(union_by_name(holders, next_holders).distinct())
    return filter_unlisted(holders, entities, "wallet_address")


def _compute_payment_fractions(legs: DataFrame, chunk: Column) -> DataFrame:
    """Compute the balance fractions spent (`takes`) and retained (`leaves`) per outgoing leg."""
    entries = build_ledger_entries(legs, chunk, "counterparty")
    opening_balance = (F.col("net_before") - F.col("lowest_ever")).alias("opening")
    paid = -F.col("change").cast("double")
    remaining = (F.col("opening") + F.col("net")).cast("double")
    return (
        entries.withColumn("net", F.sum("change").over(running_span_window()))
        .filter(F.col("change") < 0)
        .join(
            compute_span_balances(entries).select(*WALLET_SPAN_KEYS, opening_balance),
            WALLET_SPAN_KEYS,
        )
        .select(
            "wallet_address",
            *CHAIN_ORDER,
            "counterparty",
            (paid / (paid + remaining)).alias("takes"),
            (remaining / (paid + remaining)).alias("leaves"),
        )
    )


def _propagate_taint(
    tainted: DataFrame, payment_fractions: DataFrame, chunk: Column
) -> DataFrame:
    """Compute the next hop's `stolen` amounts from those that each `to_address` received."""
    inflows = tainted.withColumnRenamed("to_address", "wallet_address")
    recipients = broadcast_if_small(inflows.select("wallet_address").distinct())
    tainted_balances = with_linear_recurrence(
        union_by_name(
            skewed_join(payment_fractions, recipients, "wallet_address", "left_semi"),
            inflows,
        ),
        ["wallet_address"],
        chunk,
        CHAIN_ORDER,
        "held",
        keep=F.coalesce("leaves", F.lit(1.0)),
        add=F.zeroifnull("stolen"),
    )
    return tainted_balances.select(
        *CHAIN_ORDER,
        F.col("counterparty").alias("to_address"),
        (F.col("held") * F.col("takes")).alias("stolen"),
    ).filter(F.col("stolen") > 0)


def trace_stolen_funds(
    transfers: DataFrame,
    entities: DataFrame,
    max_hops: int = 4,
    min_amount: float = 0.005,
) -> DataFrame:
    """Compute the stolen amount received per address and hop, using proportional (haircut) taint.

    Everything sent by an address in the `theft` category is fully tainted. An unlisted wallet pays
    out clean and stolen funds in the proportion it holds them, starting from the minimum clean
    opening balance consistent with its history.

    The fraction of the balance that a payment spends is known from the amounts alone. A wallet's
    tainted balance for one hop then depends only on its own payments and that hop's inflows, so
    hops are processed sequentially and wallets in parallel.
    """
    edges = payments(transfers)
    theft_payments = filter_listed(
        edges, filter_by_category(entities, ["theft"]), "from_address"
    )
    thefts = stage(deduplicate_transfers(theft_payments, "to_address", "amount"))
    legs = reduce_for_keys(
        explode_legs(edges).select(
            "wallet_address", *CHAIN_ORDER, "counterparty", "is_sender", "amount"
        ),
        _find_candidate_holders(edges, thefts, entities, max_hops),
        "wallet_address",
        lambda df: df.distinct(),
    )
    chunk = build_chunk_column(transfers)
    payment_fractions = stage(_compute_payment_fractions(legs, chunk))

    taint_by_hop = [
        thefts.withColumn("stolen", F.col("amount").cast("double")).drop("amount")
    ]
    while len(taint_by_hop) < max_hops:
        taint_by_hop.append(
            stage(_propagate_taint(taint_by_hop[-1], payment_fractions, chunk))
        )
    return (
        union_by_name(
            *(
                tainted.withColumn("hop", F.lit(hop))
                for hop, tainted in enumerate(taint_by_hop, 1)
            )
        )
        .groupBy(F.col("to_address").alias("wallet_address"), "hop")
        .agg(F.sum("stolen").alias("stolen_received"))
        .filter(F.col("stolen_received") > min_amount)
    )
