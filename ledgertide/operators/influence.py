"""PageRank and risk propagation over the transfer graph. Duplicate transfers are counted once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgertide.functions.chain import floor_divide
from ledgertide.operators.labels import filter_by_category, filter_unlisted
from ledgertide.operators.transfers import explode_parties, compute_route_volumes
from ledgertide.plans.joins import skewed_join, union_by_name
from ledgertide.plans.staging import cached, release, stage, stage_with_metric
from ledgertide.settings import RISKY_CATEGORIES

# Wallets with at least this many outgoing routes are salted across several tasks to limit skew.
ROUTES_PER_SLICE = 10_000
_ROUTES_PER_TASK = 2_000_000


def _weight_fraction(weight_col: str, total_col: str) -> Column:
    return (F.col(weight_col).cast("double") / F.col(total_col).cast("double")).alias(
        "share"
    )


def _assign_wallet_ids(
    transfers: DataFrame, routes: DataFrame, routes_per_slice: int
) -> DataFrame:
    """Return each address with a numeric `id`, its total outflow (`paid`) and its last slice index."""
    outgoing = routes.select(F.col("from_address").alias("wallet_address"), "volume")
    return (
        union_by_name(explode_parties(transfers), outgoing)
        .groupBy("wallet_address")
        .agg(
            F.sum("volume").alias("paid"),
            floor_divide(F.count("volume"), routes_per_slice).alias("last_slice"),
        )
        .withColumn("id", F.monotonically_increasing_id())
    )


def compute_pagerank(
    transfers: DataFrame,
    iterations: int = 15,
    damping: float = 0.85,
    routes_per_slice: int = ROUTES_PER_SLICE,
) -> DataFrame:
    """Compute each address's PageRank, weighting routes by volume. The ranks sum to 1.

    A rank is the sum of an address's incoming contributions plus a base rank, which evenly
    redistributes the mass lost to damping and dangling nodes.

    The edges are partitioned once, by sender and slice, so each iteration's join shuffles only
    the ranks.
    """
    routes, route_count = stage_with_metric(compute_route_volumes(transfers))
    wallets, wallet_count = stage_with_metric(
        _assign_wallet_ids(transfers, routes, routes_per_slice)
    )
    join_keys = ["sender", "slice"]
    parallelism = transfers.sparkSession.sparkContext.defaultParallelism
    edges = (
        routes.join(
            wallets.alias("payer"),
            F.col("from_address") == F.col("payer.wallet_address"),
        )
        .join(
            wallets.alias("payee"), F.col("to_address") == F.col("payee.wallet_address")
        )
        .select(
            F.col("payer.id").alias("sender"),
            F.pmod(F.xxhash64("payee.id"), F.col("payer.last_slice") + 1).alias(
                "slice"
            ),
            "payee.id",
            "payee.last_slice",
            _weight_fraction("volume", "payer.paid"),
        )
        .repartition(max(parallelism, route_count // _ROUTES_PER_TASK), *join_keys)
        .sortWithinPartitions(*join_keys)
    )

    contribs = wallets.withColumn("passed", F.lit(0.0)).limit(0)
    base_rank = 1 / max(wallet_count, 1)
    exploded_slices = F.explode(F.sequence(F.lit(0), "last_slice")).alias("slice")
    with cached(edges):
        for _ in range(iterations if wallet_count else 0):
            senders = contribs.select(
                F.col("id").alias("sender"), exploded_slices, "passed"
            )
            edge_contrib = (
                (F.zeroifnull("passed") + base_rank) * F.col("share") * damping
            )
            prev_contribs = contribs
            contribs, total_contrib = stage_with_metric(
                edges.join(senders, join_keys, "left")
                .groupBy("id", "last_slice")
                .agg(F.sum(edge_contrib).alias("passed")),
                F.zeroifnull(F.sum("passed")),
            )
            base_rank = (1 - total_contrib) / wallet_count
            release(prev_contribs)
    release(routes)
    return wallets.join(contribs.select("id", "passed"), "id", "left").select(
        "wallet_address", (F.zeroifnull("passed") + base_rank).alias("flow_rank")
    )


def compute_risk_exposure(
    transfers: DataFrame, entities: DataFrame, depth: int = 8
) -> DataFrame:
    """Compute the fraction of each wallet's inflow that originates from risky addresses.

    `direct_exposure` covers one hop and `total_exposure` up to `depth` hops. Risky addresses have
    an exposure of 1 and other listed addresses 0. Only exposed wallets are propagated, and all
    iterations form a single query plan, so the routes are shuffled only once.
    """
    routes = compute_route_volumes(filter_unlisted(transfers, entities, "to_address"))
    inflows = routes.groupBy("to_address").agg(F.sum("volume").alias("income"))
    weighted_edges = stage(
        skewed_join(routes, inflows, "to_address").select(
            F.col("from_address").alias("wallet_address"),
            "to_address",
            _weight_fraction("volume", "income"),
        )
    )
    seed_scores = filter_by_category(entities, RISKY_CATEGORIES).select(
        F.col("address").alias("wallet_address"), F.lit(1.0).alias("score")
    )

    def propagate(current_scores: DataFrame) -> DataFrame:
        by_recipient = weighted_edges.join(current_scores, "wallet_address").groupBy(
            "to_address"
        )
        return seed_scores.union(
            by_recipient.agg(F.sum(F.col("score") * F.col("share")))
        )

    direct_scores = total_scores = propagate(seed_scores)
    for _ in range(depth - 1):
        total_scores = propagate(total_scores)

    scores = union_by_name(
        explode_parties(transfers).withColumn("is_active", F.lit(True)),
        direct_scores.withColumnRenamed("score", "direct"),
        total_scores.withColumnRenamed("score", "total"),
    )
    # Clamp the scores, since floating-point rounding can push the sums slightly out of bounds.
    direct_exposure = F.least(F.zeroifnull(F.max("direct")), F.lit(1.0))
    total_exposure = F.least(F.greatest(F.max("total"), direct_exposure), F.lit(1.0))
    return (
        scores.groupBy("wallet_address")
        .agg(
            F.bool_or("is_active").alias("is_active"),
            direct_exposure.alias("direct_exposure"),
            total_exposure.alias("total_exposure"),
        )
        .filter("is_active")
        .drop("is_active")
    )
