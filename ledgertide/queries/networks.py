"""Graph analytics queries over the full transfer graph."""

from pyspark.sql import DataFrame, SparkSession

from ledgertide.operators import clusters, communities, influence, similarity
from ledgertide.sources.dataset import Dataset


def wallet_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of unlisted wallets, excluding paths through known services."""
    data = Dataset(spark, data_dir)
    return clusters.find_wallet_networks(data.transfers, data.entities)


def deposit_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster wallets by common owner, inferred from shared exchange deposit addresses."""
    data = Dataset(spark, data_dir)
    return clusters.find_deposit_clusters(data.transfers, data.entities)


def circular_flow_groups(
    spark: SparkSession, data_dir: str, min_amount: float = 10_000
) -> DataFrame:
    """Find strongly connected components of unlisted wallets linked by large transfers."""
    data = Dataset(spark, data_dir)
    return clusters.find_circular_flow_groups(data.transfers, data.entities, min_amount)


def wallet_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of unlisted wallets that transact mostly with each other."""
    data = Dataset(spark, data_dir)
    return communities.detect_wallet_communities(data.transfers, data.entities)


def similar_wallets(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.6
) -> DataFrame:
    """Find wallet pairs with similar recipient sets, which suggests a common owner."""
    data = Dataset(spark, data_dir)
    return similarity.find_similar_wallets(
        data.transfers, data.entities, min_similarity
    )


def wallet_pagerank(
    spark: SparkSession, data_dir: str, iterations: int = 15
) -> DataFrame:
    """Compute the PageRank of each address in the transfer graph."""
    return influence.compute_pagerank(Dataset(spark, data_dir).transfers, iterations)


def risk_exposure(spark: SparkSession, data_dir: str, depth: int = 8) -> DataFrame:
    """Compute each wallet's share of inflows coming directly or indirectly from risky addresses."""
    data = Dataset(spark, data_dir)
    return influence.compute_risk_exposure(data.transfers, data.entities, depth)
