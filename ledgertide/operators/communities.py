"""Detect communities of unlisted wallets that transact mostly with each other."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgertide.operators.labels import filter_unlisted
from ledgertide.operators.transfers import (
    deduplicate_transfers,
    explode_legs,
    explode_parties,
    payments,
)
from ledgertide.plans.components import connected_components, label_components
from ledgertide.plans.ranking import top_per_group
from ledgertide.plans.staging import release, stage, stage_with_metric


def _compute_community_weights(
    edges: DataFrame, total_weight: int
) -> tuple[DataFrame, float]:
    """Return each community's total and internal edge weight, and the overall modularity."""
    internal_weight = F.sum(
        F.when(F.col("src") == F.col("dst"), F.col("weight")).otherwise(0)
    )
    communities = edges.groupBy(F.col("src").alias("root")).agg(
        F.sum("weight").alias("strength"), internal_weight.alias("inside")
    )
    modularity_term = (
        F.col("inside") / total_weight - (F.col("strength") / total_weight) ** 2
    )
    return stage_with_metric(communities, F.zeroifnull(F.sum(modularity_term)))


def _find_best_merge_candidates(
    edges: DataFrame, community_weights: DataFrame, total_weight: int
) -> DataFrame:
    """Return each community's edge with the highest positive modularity gain."""
    strengths = community_weights.select("root", "strength")
    expected_weight = F.col("src_strength") / total_weight * F.col("dst_strength")
    gains = (
        edges.filter(F.col("src") != F.col("dst"))
        .join(strengths.toDF("src", "src_strength"), "src")
        .join(strengths.toDF("dst", "dst_strength"), "dst")
        .select("src", "dst", (F.col("weight") - expected_weight).alias("gain"))
        .filter(F.col("gain") > 0)
    )
    return top_per_group(gains, ["src"], [F.desc("gain"), "dst"], 1)


def _relabel_communities(
    df: DataFrame, merge_mapping: DataFrame, *columns: str
) -> DataFrame:
    for column in columns:
        joined = df.join(merge_mapping.toDF(column, "merged"), column, "left")
        df = joined.withColumn(column, F.coalesce("merged", column)).drop("merged")
    return df


def detect_wallet_communities(
    transfers: DataFrame, entities: DataFrame, min_improvement: float = 0.001
) -> DataFrame:
    """Assign each unlisted wallet to a community, identified by its smallest address.

    Edges are weighted by the number of payments between two wallets. `internal_share` is the
    fraction of a community's edge weight to unlisted wallets that is internal, or null if it has
    no such edges.

    Each iteration merges every community with its best neighbor in parallel and re-aggregates the
    edges, which at least halves the number of mergeable communities. Iteration continues while
    Newman's modularity increases by more than `min_improvement`.
    """
    unlisted_payments = filter_unlisted(
        payments(transfers), entities, "from_address", "to_address"
    )
    edges, total_weight = stage_with_metric(
        explode_legs(deduplicate_transfers(unlisted_payments))
        .groupBy(
            F.col("wallet_address").alias("src"), F.col("counterparty").alias("dst")
        )
        .agg(F.count("*").alias("weight")),
        F.greatest(F.sum("weight"), F.lit(1)),
    )
    wallets = filter_unlisted(
        explode_parties(transfers), entities, "wallet_address"
    ).distinct()
    members = wallets.select("wallet_address", "wallet_address").toDF("node", "root")

    community_weights, modularity = _compute_community_weights(edges, total_weight)
    while True:
        merge_mapping = connected_components(
            _find_best_merge_candidates(edges, community_weights, total_weight)
        )
        merged_edges = _relabel_communities(edges, merge_mapping, "src", "dst").groupBy(
            "src", "dst"
        )
        merged_edges = stage(merged_edges.agg(F.sum("weight").alias("weight")))
        merged_weights, merged_modularity = _compute_community_weights(
            merged_edges, total_weight
        )
        if merged_modularity <= modularity + min_improvement:
            release(edges, merged_edges, merged_weights)
            break
        release(edges, community_weights)
        edges = merged_edges
        community_weights = merged_weights
        modularity = merged_modularity
        members = _relabel_communities(members, merge_mapping, "root")

    return label_components(members.join(community_weights, "root", "left")).select(
        F.col("node").alias("wallet_address"),
        F.col("component").alias("community_id"),
        F.col("size").alias("community_size"),
        (F.col("inside") / F.col("strength")).alias("internal_share"),
    )
