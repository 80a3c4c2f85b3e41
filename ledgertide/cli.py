"""Command-line interface: `python -m ledgertide <command>`."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ledgertide.jobs import dashboard, loading, maintenance, scoring, settlement
from ledgertide.jobs.fetch import fetch_blocks
from ledgertide.jobs.registry import EntityRegistry
from ledgertide.operators import audit, overview
from ledgertide.operators.registry import create_mainnet_registry
from ledgertide.queries.catalog import discover_queries
from ledgertide.queries.defaults import TRADING_DESK
from ledgertide.session import build_session
from ledgertide.settings import MAINNET_USDT, WHALE_THRESHOLD, Token
from ledgertide.sources import nodes
from ledgertide.sources.dataset import Dataset
from ledgertide.sources.landing import read_landing, stream_landing
from ledgertide.sources.tables import publish
from ledgertide.sources.warehouse import Warehouse
from ledgertide.streaming.ingestion import start_chain_ingestion, start_ingestion
from ledgertide.streaming.monitor import StoreMonitor

_MAX_DISPLAY_ROWS = 20


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _parse_value(text: str) -> Any:
    """Parse `text` as JSON (e.g. a number, boolean or null), falling back to the raw string."""
    try:
        return json.loads(text)
    except ValueError:
        return text


def _parse_setting(text: str) -> tuple[str, Any]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, Token(value) if name == "token" else _parse_value(value)


def _cmd_fetch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch blocks into the landing directory from the first JSON-RPC endpoint that responds."""
    if args.blocks:
        requests = nodes.build_block_requests(spark, *args.blocks, args.connections)
    else:
        data = Dataset(spark, args.root)
        ranges = audit.find_refetch_ranges(
            data.headers, data.transactions, data.transfers, args.token
        )
        missing_logs = Warehouse(spark, args.root).blocks_without_logs.read()
        ranges = ranges.drop("reasons").union(
            missing_logs.select("block_number", "block_number")
        )
        requests = nodes.build_range_requests(ranges.distinct(), args.connections)
    transport = nodes.json_rpc_transport(args.token)
    failures_path = f"{args.root}/failed_blocks"
    results = fetch_blocks(
        requests, args.endpoint, transport, args.landing, failures_path
    )
    _show(results.groupBy("endpoint").count())


def _cmd_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream from a landing directory and append its blocks and whale alerts to a warehouse."""
    start_ingestion(
        stream_landing(spark, args.landing, args.files_per_batch),
        Warehouse(spark, args.root),
        start_block=args.first_block,
        token=args.token,
        threshold=args.threshold,
        drain=args.drain,
    ).awaitTermination()


def _cmd_monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest a landing directory and keep the live views of the warehouse tables up to date."""
    monitor = StoreMonitor(Warehouse(spark, args.root), args.threshold)
    entities = Dataset(spark, args.root).entities
    monitor.start(args.landing, entities, args.token, args.drain).awaitTermination()
    _show(monitor.panels())


def _cmd_follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Follow the chain head through JSON-RPC endpoints and ingest each new block."""
    start_chain_ingestion(
        Warehouse(spark, args.root),
        args.endpoint,
        nodes.json_rpc_transport(args.token),
        nodes.json_rpc_head,
        first_block=args.first_block,
        confirmations=args.confirmations,
        token=args.token,
        threshold=args.threshold,
    ).awaitTermination()


def _cmd_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill a block range from the landing directory, overwriting those blocks' rows."""
    block_range = args.first_block, args.last_block
    deliveries = read_landing(spark, args.landing, *block_range)
    warehouse = Warehouse(spark, args.root)
    loading.backfill(deliveries, warehouse, *block_range, args.token, args.threshold)


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert blocks from the landing directory, skipping deliveries without logs."""
    deliveries = read_landing(spark, args.landing)
    warehouse = Warehouse(spark, args.root)
    merged = loading.merge_feed(deliveries, warehouse, args.token, args.threshold)
    _show(merged.groupBy("outcome").count())


def _cmd_import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import exported transactions and transfers into a warehouse, with their whale alerts."""
    data = Dataset(spark, args.data)
    warehouse = Warehouse(spark, args.root)
    maintenance.import_tables(data, warehouse, threshold=args.threshold)


def _cmd_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remove duplicates and rows from reorged blocks from a warehouse."""
    maintenance.compact_warehouse(
        Warehouse(spark, args.root), args.first_block, args.last_block
    )


def _cmd_settle(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest new landing files, keep only the canonical chain, and verify the tables."""
    reconciled = settlement.ingest_and_reconcile(
        args.landing, Warehouse(spark, args.root), args.token
    )
    _show(reconciled.filter("logs_missing OR rows_removed > 0"))


def _cmd_repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill a warehouse's missing transfers from a raw log export."""
    event_logs = Dataset(spark, args.data).event_logs
    warehouse = Warehouse(spark, args.root)
    added = maintenance.repair_transfers(
        event_logs, warehouse, args.token, args.threshold
    )
    _show(overview.transfer_totals(added))


def _cmd_registry(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply exported updates to a warehouse's entity registry, creating it if needed."""
    registry = EntityRegistry(Warehouse(spark, args.root))
    data = Dataset(spark, args.data)
    if not registry.exists():
        registry.seed(
            create_mainnet_registry(spark) if data.entities.isEmpty() else data.entities
        )
    registry.apply(data.entity_updates)


def _cmd_dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest new landing files and publish all dashboard tables."""
    warehouse = Warehouse(spark, args.root)
    entities = Dataset(spark, args.root).entities
    panels = dashboard.refresh_dashboard(
        args.landing, warehouse, entities, args.address, args.token
    )
    _show(panels["kpis"])


def _cmd_profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the profile, ETH history and token history of an address."""
    data = Dataset(spark, args.root)
    folder = f"{args.root}/dashboard"
    panels = dashboard.publish_profile(
        data.transactions, data.transfers, data.entities, args.address, folder
    )
    _show(panels["profile"])


def _cmd_score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score every wallet's risk with the saved model and publish the wallet_scores table."""
    score_fn = scoring.train_and_score if args.train else scoring.score_with_saved_model
    scores = score_fn(Dataset(spark, args.root), args.root).select(
        "wallet_address", "illicit_score"
    )
    _show(
        publish(scores, f"{args.root}/wallet_scores").orderBy(
            "illicit_score", ascending=False
        )
    )


def _cmd_summary(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the stored totals and the largest transfers."""
    data = Dataset(spark, args.root)
    _show(overview.stored_totals(data.transactions, data.transfers))
    _show(overview.largest_transfers(data.transfers))


def _cmd_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL statement against the tables, binding one parameter to each ? placeholder."""
    result = Dataset(spark, args.root).sql(args.statement, args.parameters)
    _show(publish(result, args.publish) if args.publish else result)


def _cmd_run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the named queries."""
    result = discover_queries()[args.query](spark, args.root, **dict(args.settings))
    _show(publish(result, args.publish) if args.publish else result)


_ARGUMENTS = {
    "--root": {"required": True, "help": "the folder of the tables"},
    "--landing": {"required": True, "help": "the folder of landed node replies"},
    "--data": {"required": True, "help": "a folder of Parquet or JSON exports"},
    "--first-block": {"type": int, "help": "the lowest block to include"},
    "--last-block": {"type": int, "help": "the highest block to include"},
    "--token": {
        "type": Token,
        "default": MAINNET_USDT,
        "help": "the USDT contract's address",
    },
    "--threshold": {
        "type": float,
        "default": WHALE_THRESHOLD,
        "help": "dollars that alert",
    },
    "--address": {"default": TRADING_DESK, "help": "a wallet, in any letter case"},
    "--drain": {
        "action": "store_true",
        "help": "stop once caught up instead of polling",
    },
    "--train": {
        "action": "store_true",
        "help": "first train a new model on the verdicts",
    },
    "--files-per-batch": {
        "type": int,
        "help": "the most files that one micro-batch takes",
    },
    "--blocks": {
        "type": int,
        "nargs": 2,
        "metavar": ("FIRST", "LAST"),
        "help": "an inclusive range; by default, whatever is missing or damaged in the tables",
    },
    "--endpoint": {
        "required": True,
        "action": "append",
        "help": "a URL; repeat for failover",
    },
    "--connections": {"type": int, "default": 8, "help": "requests open at a time"},
    "--confirmations": {
        "type": int,
        "default": 0,
        "help": "blocks to stay behind the head",
    },
    "--publish": {
        "metavar": "PATH",
        "help": "also publish the whole result as a table",
    },
    "statement": {},
    "parameters": {"nargs": "*", "type": _parse_value},
    "query": {"choices": sorted(discover_queries()), "metavar": "QUERY"},
    "settings": {"nargs": "*", "type": _parse_setting, "metavar": "NAME=VALUE"},
}

_COMMANDS: dict[str, tuple[Callable[[SparkSession, argparse.Namespace], None], str]] = {
    "fetch": (_cmd_fetch, "--endpoint --blocks --landing --token --connections"),
    "ingest": (
        _cmd_ingest,
        "--landing --first-block --token --threshold --files-per-batch --drain",
    ),
    "monitor": (_cmd_monitor, "--landing --token --threshold --drain"),
    "follow": (
        _cmd_follow,
        "--endpoint --first-block --confirmations --token --threshold",
    ),
    "backfill": (
        _cmd_backfill,
        "--landing --first-block --last-block --token --threshold",
    ),
    "merge": (_merge, "--landing --token --threshold"),
    "import": (_cmd_import, "--data --threshold"),
    "compact": (_cmd_compact, "--first-block --last-block"),
    "settle": (_cmd_settle, "--landing --token"),
    "repair": (_cmd_repair, "--data --token --threshold"),
    "registry": (_cmd_registry, "--data"),
    "dashboard": (_cmd_dashboard, "--landing --address --token"),
    "profile": (_cmd_profile, "--address"),
    "score": (_cmd_score, "--train"),
    "summary": (_cmd_summary, ""),
    "sql": (_cmd_sql, "statement parameters --publish"),
    "run": (_cmd_run, "query settings --publish"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgertide")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries and their parameters.")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in ["--root", *arguments.split()]:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def _get_parameter_names(query_name: str) -> list[str]:
    return list(inspect.signature(discover_queries()[query_name]).parameters)[2:]


def _list_queries() -> None:
    for name, query in sorted(discover_queries().items()):
        print(
            f"{name}({', '.join(_get_parameter_names(name))})\n    {inspect.getdoc(query)}"
        )


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _list_queries()
        return
    if args.command == "run":
        unknown_params = dict(args.settings).keys() - set(
            _get_parameter_names(args.query)
        )
        if unknown_params:
            parser.error(
                f"{args.query} has no parameter {', '.join(sorted(unknown_params))}"
            )
    handler, _ = _COMMANDS[args.command]
    handler(SparkSession.getActiveSession() or build_session(), args)
