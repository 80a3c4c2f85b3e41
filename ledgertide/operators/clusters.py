"""Cluster unlisted wallets. Listed services are excluded because they would link all wallets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgertide.functions.amounts import usd_literal
from ledgertide.operators.labels import (
    filter_by_category,
    filter_unlisted,
    with_registry_fields,
)
from ledgertide.operators.transfers import (
    explode_parties,
    payments,
    compute_route_volumes,
)
from ledgertide.plans.components import (
    connected_components,
    filter_intra_group_edges,
    label_components,
    strongly_connected_components,
)
from ledgertide.plans.joins import skewed_join, union_by_name
from ledgertide.plans.staging import stage

_EDGE_COLUMN_MAPPING = {"from_address": "src", "to_address": "dst"}


def _find_components(
    links: DataFrame, wallets: DataFrame, column_prefix: str
) -> DataFrame:
    """Find the connected components of `links`, including isolated `wallets` as singletons."""
    self_loops = wallets.select("wallet_address", "wallet_address").toDF("src", "dst")
    edges = union_by_name(
        links.select(*_EDGE_COLUMN_MAPPING).withColumnsRenamed(_EDGE_COLUMN_MAPPING),
        self_loops,
    ).distinct()
    components = label_components(connected_components(edges))
    return components.toDF(
        "wallet_address", f"{column_prefix}_id", f"{column_prefix}_size"
    )


def find_wallet_networks(transfers: DataFrame, entities: DataFrame) -> DataFrame:
    """Assign each unlisted wallet to its connected component in the undirected payment graph."""
    links = filter_unlisted(payments(transfers), entities, "from_address", "to_address")
    return _find_components(
        links,
        filter_unlisted(explode_parties(transfers), entities, "wallet_address"),
        "network",
    )


def find_deposit_clusters(transfers: DataFrame, entities: DataFrame) -> DataFrame:
    """Cluster wallets that share exchange deposit addresses and so likely have the same owner.

    An exchange gives each customer a deposit address, which only ever pays that exchange.
    """
    routes = (
        filter_unlisted(payments(transfers), entities, "from_address")
        .select(*_EDGE_COLUMN_MAPPING)
        .distinct()
    )
    single_payee_wallets = (
        routes.groupBy(F.col("from_address").alias("wallet_address"))
        .agg(F.count("*").alias("payees"), F.min("to_address").alias("payee"))
        .filter(F.col("payees") == 1)
    )
    exchanges = filter_by_category(entities, ["exchange"])
    deposit_addresses = stage(
        with_registry_fields(
            single_payee_wallets, exchanges, "payee", exchange_label="entity_label"
        )
        .filter(F.isnotnull("exchange_label"))
        .select("wallet_address", "exchange_label")
    )
    links = routes.join(
        deposit_addresses, F.col("to_address") == F.col("wallet_address"), "left_semi"
    )
    return _find_components(links, deposit_addresses, "cluster").join(
        deposit_addresses, "wallet_address", "left"
    )


def find_circular_flow_groups(
    transfers: DataFrame, entities: DataFrame, min_amount: float = 10_000
) -> DataFrame:
    """Find groups of unlisted wallets strongly connected by transfers of at least `min_amount`."""
    large_transfers = transfers.filter(F.col("amount") >= usd_literal(min_amount))
    routes = compute_route_volumes(
        filter_unlisted(large_transfers, entities, "from_address", "to_address")
    )
    edges = stage(routes.withColumnsRenamed(_EDGE_COLUMN_MAPPING))
    members = strongly_connected_components(edges)
    group_stats = (
        union_by_name(
            members,
            filter_intra_group_edges(edges, members, "root").select("root", "volume"),
        )
        .groupBy("root")
        .agg(
            F.min("node").alias("group_id"),
            F.count("node").alias("group_size"),
            F.sum("volume").alias("group_volume"),
        )
        .filter(F.col("group_size") > 1)
    )
    members_with_stats = skewed_join(members, group_stats, "root")
    return members_with_stats.drop("root").withColumnRenamed("node", "wallet_address")
