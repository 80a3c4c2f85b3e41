"""Detect money laundering patterns in the transfer graph. Duplicate rows are counted once."""

import math
from decimal import ROUND_FLOOR, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgertide.functions.amounts import is_whale, usd_literal
from ledgertide.functions.chain import floor_divide, position
from ledgertide.operators.labels import filter_unlisted
from ledgertide.operators.transfers import (
    CHAIN_ORDER,
    deduplicate_transfers,
    explode_legs,
    payments,
    compute_route_volumes,
)
from ledgertide.plans.components import connected_components
from ledgertide.plans.joins import skewed_join, union_by_name, tiled_join
from ledgertide.plans.scans import as_of_join, build_chunk_column
from ledgertide.plans.staging import release, stage
from ledgertide.settings import WHALE_THRESHOLD

# A matching outgoing amount falls in the incoming amount's band or up to this many bands below.
_AMOUNT_BANDS_IN_RANGE = 2


def _when_outgoing(value: Column | str) -> Column:
    return F.when(F.col("is_sender"), F.col(value) if isinstance(value, str) else value)


def _when_incoming(value: Column | str) -> Column:
    return F.when(
        ~F.col("is_sender"), F.col(value) if isinstance(value, str) else value
    )


def _is_within_percent_range(part: str, total: str, min_percent: int) -> Column:
    """Check whether `part` is between `min_percent` and 100 percent of `total`, without rounding."""
    return (F.col(part) * 100).between(F.col(total) * min_percent, F.col(total) * 100)


def detect_scatter_gather(
    transfers: DataFrame, entities: DataFrame, min_mules: int = 3
) -> DataFrame:
    """Detect sources that fan funds out to mules, which all forward them to one collector.

    A mule is an unlisted wallet with one payer and one payee that received funds before sending.
    """
    legs = filter_unlisted(
        explode_legs(deduplicate_transfers(payments(transfers))),
        entities,
        "wallet_address",
    )
    payer = _when_incoming("counterparty")
    payee = _when_outgoing("counterparty")
    is_mule = (
        (F.min(payer) == F.max(payer))
        & (F.min(payee) == F.max(payee))
        & (F.min(_when_incoming(position())) < F.min(_when_outgoing(position())))
    )
    wallets = legs.groupBy("wallet_address").agg(
        is_mule.alias("is_mule"),
        F.min(payer).alias("source_wallet"),
        F.min(payee).alias("collector_wallet"),
        F.sum("received").alias("amount_in"),
        F.sum("sent").alias("amount_out"),
        F.min("block_number").alias("first_block"),
        F.max("block_number").alias("last_block"),
    )
    return (
        wallets.filter("is_mule")
        .groupBy("source_wallet", "collector_wallet")
        .agg(
            F.count("*").alias("mule_count"),
            F.sum("amount_in").alias("amount_in"),
            F.sum("amount_out").alias("amount_out"),
            F.min("first_block").alias("first_block"),
            F.max("last_block").alias("last_block"),
        )
        .filter(F.col("mule_count") >= min_mules)
    )


def detect_round_trip_transfers(
    transfers: DataFrame,
    min_amount: float = 10_000,
    max_wait_blocks: int = 7_200,
    min_percent: int = 90,
) -> DataFrame:
    """Detect large transfers returned directly to the sender, the simplest form of wash trading.

    Only payments of at least `min_amount` are considered. A transfer is a round trip if the
    recipient's next such payment to the sender occurs within `max_wait_blocks` (one day by
    default) and is between `min_percent` and 100 percent of the original amount.
    """
    large_payments = deduplicate_transfers(
        payments(transfers).filter(F.col("amount") >= usd_literal(min_amount))
    )
    outbound = large_payments.withColumn(
        "way_back", F.concat("to_address", "from_address")
    )
    inbound = large_payments.select(
        F.concat("from_address", "to_address").alias("way_back"), *CHAIN_ORDER, "amount"
    )
    paired = as_of_join(
        outbound,
        inbound,
        "way_back",
        build_chunk_column(transfers),
        CHAIN_ORDER,
        "back",
        forward=True,
    )
    is_within_wait = (
        F.col("back.block_number") - F.col("block_number") <= max_wait_blocks
    )
    return paired.filter(
        is_within_wait & _is_within_percent_range("back.amount", "amount", min_percent)
    ).select(
        *large_payments.columns,
        F.col("back.block_number").alias("return_block"),
        F.col("back.log_index").alias("return_log_index"),
        F.col("back.amount").alias("returned_amount"),
    )


def find_three_wallet_cycles(transfers: DataFrame) -> DataFrame:
    """Find all directed three-wallet cycles, each rotated to start at its smallest address.

    Each cycle is enumerated only from its lowest-degree wallet. This avoids cross joining the
    payers and payees of a hub such as an exchange, and bounds the work at O(routes^1.5)
    regardless of skew.
    """
    routes = stage(
        compute_route_volumes(transfers).withColumnRenamed("volume", "amount")
    )
    degrees = (
        explode_legs(routes)
        .groupBy("wallet_address")
        .agg(F.count("*").alias("degree"), F.count_if("is_sender").alias("outgoing"))
        .filter(F.col("outgoing").between(1, F.col("degree") - 1))
        .drop("outgoing")
    )
    with_degrees = skewed_join(
        routes, degrees.toDF("from_address", "from_degree"), "from_address"
    )
    with_degrees = skewed_join(
        with_degrees, degrees.toDF("to_address", "to_degree"), "to_address"
    )
    sender_degree = F.col("from_degree")
    recipient_degree = F.col("to_degree")
    is_ascending = (sender_degree < recipient_degree) | (
        (sender_degree == recipient_degree)
        & (F.col("from_address") < F.col("to_address"))
    )

    def select_edges(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
        edges = df.select("from_address", "to_address", "amount")
        return edges.toDF(src_col, dst_col, f"{src_col}_volume")

    cycles = (
        select_edges(with_degrees.filter(~is_ascending), "payer", "pivot")
        .join(
            select_edges(with_degrees.filter(is_ascending), "pivot", "payee"), "pivot"
        )
        .join(select_edges(routes, "payee", "payer"), ["payee", "payer"])
    )
    canonical_rotation = F.least(
        F.array("payer", "pivot", "payee"),
        F.array("pivot", "payee", "payer"),
        F.array("payee", "payer", "pivot"),
    )
    return cycles.select(
        *(
            canonical_rotation[i].alias(f"wallet_{suffix}")
            for i, suffix in enumerate("abc")
        ),
        F.least("payer_volume", "pivot_volume", "payee_volume").alias("cycle_volume"),
    )


def _find_relay_pairs(
    candidates: DataFrame, entities: DataFrame, max_wait_blocks: int, min_percent: int
) -> DataFrame:
    """Find transfer pairs in which an unlisted wallet quickly forwards most of an incoming amount.

    Payments are bucketed by wallet, time slot and logarithmic amount band. An incoming transfer is
    joined only to the few buckets whose min/max bounds allow a match, and skewed buckets are
    joined in tiles.
    """
    block = F.col("block_number")
    blocks_per_slot = max_wait_blocks + 1
    transfer_struct = F.struct(
        F.concat_ws(":", *CHAIN_ORDER).alias("id"),
        position().alias("place"),
        "from_address",
        "to_address",
        "amount",
    )
    # The epsilon prevents rounding errors from placing a match one band too low.
    log_range = -math.log(max(min_percent / 100, 1e-30)) + 1e-6
    band = F.floor(F.log("amount") * _AMOUNT_BANDS_IN_RANGE / log_range)
    bucket_keys = ["wallet", "slot", "band"]
    outgoing = candidates.select(
        "from_address", floor_divide(block, blocks_per_slot), band, transfer_struct
    ).toDF(*bucket_keys, "passed")
    bucket_bounds = outgoing.groupBy(*bucket_keys).agg(
        F.struct(
            F.min("passed.amount").alias("amount"), F.min("passed.place").alias("place")
        ),
        F.struct(
            F.max("passed.amount").alias("amount"), F.max("passed.place").alias("place")
        ),
    )

    def build_relay_condition(min_col: str, max_col: str) -> Column:
        wait_blocks = F.col(f"{min_col}.place.block_number") - F.col(
            "got.place.block_number"
        )
        return (
            (F.col(f"{max_col}.place") > F.col("got.place"))
            & (wait_blocks <= max_wait_blocks)
            & (F.col(f"{max_col}.amount") * 100 >= F.col("got.amount") * min_percent)
            & (F.col(f"{min_col}.amount") <= F.col("got.amount"))
        )

    slots = F.sequence(
        floor_divide(block, blocks_per_slot),
        floor_divide(block + max_wait_blocks, blocks_per_slot),
    )
    incoming = (
        filter_unlisted(candidates, entities, "to_address")
        .withColumn("slot", F.explode(slots))
        .select(
            "to_address",
            "slot",
            F.explode(F.sequence(band - _AMOUNT_BANDS_IN_RANGE, band)),
            transfer_struct,
        )
        .toDF(*bucket_keys, "got")
    )
    pruned_incoming = stage(
        skewed_join(
            incoming, bucket_bounds.toDF(*bucket_keys, "lowest", "highest"), bucket_keys
        )
        .filter(build_relay_condition("lowest", "highest"))
        .select(*bucket_keys, "got")
    )
    pairs = tiled_join(pruned_incoming, outgoing, bucket_keys)
    relays = stage(
        pairs.filter(build_relay_condition("passed", "passed")).select("got", "passed")
    )
    release(pruned_incoming)
    return relays


def find_layering_paths(
    transfers: DataFrame,
    entities: DataFrame,
    threshold: float = WHALE_THRESHOLD,
    min_hops: int = 3,
    max_hops: int = 6,
    max_wait_blocks: int = 25,
    min_percent: int = 90,
) -> DataFrame:
    """Find all paths along which a whale transfer is forwarded quickly and almost in full.

    Paths have no repeated addresses and no listed intermediaries. A path is reported even if a
    longer one contains it. `route` lists its transfers as `block:log_index>block:log_index>...`.
    """
    min_amount = Decimal(str(threshold)) * (Decimal(min_percent) / 100) ** (
        max_hops - 1
    )
    large_payments = payments(transfers).filter(
        F.col("amount") >= usd_literal(min_amount.to_integral(ROUND_FLOOR))
    )
    candidates = stage(deduplicate_transfers(large_payments))
    relays = _find_relay_pairs(candidates, entities, max_wait_blocks, min_percent)
    release(candidates)

    paths = (
        relays.select("got.*")
        .filter(is_whale(threshold))
        .distinct()
        .select(
            F.col("id").alias("route"),
            F.col("id").alias("last_id"),
            F.array("from_address", "to_address").alias("visited"),
            F.col("amount").alias("first_amount"),
        )
    )
    next_hops = relays.select(F.col("got.id").alias("last_id"), "passed")
    qualifying_paths = []
    for hop_count in range(2, max_hops + 1):
        paths = (
            paths.join(next_hops, "last_id")
            .filter(~F.array_contains("visited", F.col("passed.to_address")))
            .select(
                F.concat_ws(">", "route", "passed.id").alias("route"),
                F.col("passed.id").alias("last_id"),
                F.concat("visited", F.array("passed.to_address")).alias("visited"),
                "first_amount",
                F.col("passed.amount").alias("last_amount"),
            )
        )
        if hop_count >= min_hops:
            qualifying_paths.append(paths)
    return union_by_name(*qualifying_paths).select(
        "route",
        (F.size("visited") - 1).alias("hop_count"),
        F.element_at("visited", 1).alias("source_wallet"),
        F.element_at("visited", -1).alias("destination_wallet"),
        "first_amount",
        "last_amount",
    )


def _find_peel_wallets(transfers: DataFrame, min_percent: int) -> DataFrame:
    wallets = (
        explode_legs(deduplicate_transfers(payments(transfers)))
        .groupBy("wallet_address")
        .agg(
            F.count_if(~F.col("is_sender")).alias("receipts"),
            F.count_if("is_sender").alias("payments"),
            F.min(_when_incoming(position())).alias("received_at"),
            F.min(_when_outgoing(position())).alias("first_paid_at"),
            F.min(_when_incoming("counterparty")).alias("payer"),
            F.max("received").alias("receipt"),
            F.min(_when_outgoing("amount")).alias("peel"),
            F.max("sent").alias("bulk"),
            F.max_by("counterparty", "sent").alias("bulk_recipient"),
        )
    )
    return wallets.filter(
        (F.col("receipts") == 1)
        & (F.col("payments") == 2)
        & (F.col("received_at") < F.col("first_paid_at"))
        & (F.col("peel") < F.col("bulk"))
        & _is_within_percent_range("bulk", "receipt", min_percent)
    )


def detect_peel_chains(
    transfers: DataFrame, min_wallets: int = 3, min_percent: int = 80
) -> DataFrame:
    """Detect chains of single-use wallets that each split off a small amount and forward the rest.

    A peel wallet has one incoming payment followed by two outgoing ones. Edges between these
    wallets can only form simple paths, so each connected component is one chain, with no upper
    limit on its length. Ordering by `received_at` identifies its first and last wallet.
    """
    wallets = stage(_find_peel_wallets(transfers, min_percent))
    edges = wallets.select("wallet_address", "bulk_recipient").toDF("src", "dst")
    edges = edges.join(edges.select(F.col("src").alias("dst")), "dst", "left_semi")
    return (
        wallets.join(
            connected_components(edges).toDF("wallet_address", "chain"),
            "wallet_address",
        )
        .groupBy("chain")
        .agg(
            F.min_by("wallet_address", "received_at").alias("first_wallet"),
            F.count("*").alias("wallet_count"),
            F.min_by("payer", "received_at").alias("origin_wallet"),
            F.min_by("receipt", "received_at").alias("amount_in"),
            F.sum("peel").alias("peeled_total"),
            F.max_by("bulk_recipient", "received_at").alias("final_recipient"),
            F.max_by("bulk", "received_at").alias("amount_out"),
        )
        .filter(F.col("wallet_count") >= min_wallets)
        .drop("chain")
    )
