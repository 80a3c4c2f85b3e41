"""Queries that trace funds between wallets."""

from pyspark.sql import DataFrame, SparkSession

from ledgertide.operators import fifo, flows, reports, tracing, trails
from ledgertide.queries.defaults import SUSPECT, TRADING_DESK, resolve_output_dir
from ledgertide.settings import WHALE_THRESHOLD
from ledgertide.sources.dataset import Dataset
from ledgertide.sources.tables import publish


def trace_two_hop(
    spark: SparkSession, data_dir: str, address: str = TRADING_DESK, limit: int = 20
) -> DataFrame:
    """Trace a wallet's outgoing funds over two hops, ordered by descending first-hop amount."""
    dataset = Dataset(spark, data_dir)
    return trails.trace_two_hop(dataset.transfers, dataset.entities, address, limit)


def trail_report(
    spark: SparkSession,
    data_dir: str,
    address: str = TRADING_DESK,
    limit: int = 20,
    output: str | None = None,
) -> DataFrame:
    """Publish the two-hop trail as a formatted report for investigators."""
    report_df = reports.trail_report(trace_two_hop(spark, data_dir, address, limit))
    published_df = publish(
        reports.with_trail_headings(report_df),
        f"{resolve_output_dir(spark, output)}/trail",
    )
    return published_df.toDF(*report_df.columns).orderBy("place").limit(limit)


def trail_all_paths(
    spark: SparkSession, data_dir: str, address: str = SUSPECT
) -> DataFrame:
    """Return all outgoing two-hop paths from a wallet."""
    return trails.trace_all_paths(Dataset(spark, data_dir).transfers, address)


def trail_destinations(
    spark: SparkSession, data_dir: str, address: str = TRADING_DESK
) -> DataFrame:
    """Aggregate a wallet's full two-hop trail by intermediary and destination."""
    return trails.aggregate_trail_destinations(
        Dataset(spark, data_dir).transfers, address
    )


def batch_two_hop_trails(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Return the two-hop trail for every address in the analyst lookups."""
    dataset = Dataset(spark, data_dir)
    return trails.trace_lookups(dataset.lookups, dataset.transfers, limit)


def multi_hop_reach(
    spark: SparkSession, data_dir: str, address: str = SUSPECT, max_hops: int = 6
) -> DataFrame:
    """Return each address within `max_hops` downstream of a suspect, with a shortest path."""
    dataset = Dataset(spark, data_dir)
    return tracing.multi_hop_reach(
        dataset.transfers, dataset.entities, address, max_hops
    )


def time_ordered_reach(
    spark: SparkSession, data_dir: str, address: str = SUSPECT, max_hops: int = 6
) -> DataFrame:
    """Return addresses reachable from a suspect by time-ordered paths, with earliest arrivals."""
    dataset = Dataset(spark, data_dir)
    return tracing.compute_time_ordered_reach(
        dataset.transfers, dataset.entities, address, max_hops
    )


def stolen_funds_tracing(
    spark: SparkSession, data_dir: str, max_hops: int = 4
) -> DataFrame:
    """Compute the stolen amount that reached each address, diluted where funds were commingled."""
    dataset = Dataset(spark, data_dir)
    return tracing.trace_stolen_funds(dataset.transfers, dataset.entities, max_hops)


def whale_next_hop(
    spark: SparkSession, data_dir: str, threshold: float = WHALE_THRESHOLD
) -> DataFrame:
    """For each whale transfer, find the recipient's next outgoing transfer and its delay."""
    return flows.find_whale_next_hops(Dataset(spark, data_dir).transfers, threshold)


def fifo_fund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each payment to the earlier incoming transfers that funded it, in FIFO order."""
    return fifo.match_payments_fifo(Dataset(spark, data_dir).transfers)


def transaction_net_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net payers, net recipients and initiator of each transaction."""
    dataset = Dataset(spark, data_dir)
    return flows.compute_transaction_net_flows(dataset.transfers, dataset.transactions)


def entity_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flows between entities, grouping wallets by owner."""
    dataset = Dataset(spark, data_dir)
    return flows.compute_entity_flow_matrix(dataset.transfers, dataset.entities)


def exchange_daily_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily inflow and outflow of each exchange."""
    dataset = Dataset(spark, data_dir)
    return flows.compute_exchange_net_flows(
        dataset.transfers, dataset.entities, dataset.headers
    )
