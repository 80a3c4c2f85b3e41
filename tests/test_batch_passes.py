"""Test that ingestion and the live views avoid redundant passes over a micro-batch."""

from unittest.mock import patch

from ledgertide.jobs.dashboard import ingest_landing_files
from ledgertide.queries.defaults import TOKEN
from ledgertide.sources.dataset import Dataset
from ledgertide.sources.landing import write_landing
from ledgertide.sources.tables import Table
from ledgertide.sources.warehouse import Warehouse
from ledgertide.streaming.alerts import LiveWhaleFeed
from ledgertide.streaming.running import for_each_batch
from ledgertide.streaming.totals import LiveBlockStats, LiveTableMetrics
from tests.builders import (
    address,
    make_delivery,
    make_dataframe,
    make_block_payload,
    make_raw_log,
    make_transaction,
    make_transfer,
    values,
    write_tables,
)
from tests.faults import delete_last_checkpoint_commit


def test_alerts_and_block_counts_reuse_decoded_logs(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    source_columns = {}
    original_append = Table.append
    # The last log is intentionally malformed.
    logs = [make_raw_log(0, 60_000), make_raw_log(1), make_raw_log(2, data="0xzz")]
    duplicate = make_delivery(1, 7, make_block_payload(7, logs=logs))
    feed = [
        duplicate,
        duplicate,
        make_delivery(2, 8, make_block_payload(8, logs=None)),
        make_delivery(3, 9, None),
    ]
    write_landing(make_dataframe(spark, "block_feed", feed), warehouse.path("landing"))

    def spy_append(table, df, batch=None) -> None:
        last_source = df._jdf.queryExecution().optimizedPlan().collectLeaves().last()
        source_columns[table.path] = set(last_source.schema().fieldNames())
        original_append(table, df, batch)

    with patch.object(Table, "append", spy_append):
        ingest_landing_files(warehouse.path("landing"), warehouse, TOKEN)
    for table in (warehouse.alerts, warehouse.block_counts):
        assert source_columns[table.path] & {"amount", "logs"} == {"amount"}
    assert values(warehouse.alerts.read(), "amount") == [60_000, 60_000]
    assert sorted(values(warehouse.block_counts.read())) == [(7, 0, 4), (8, 0, 0)]


def test_batch_is_materialized_and_counted_in_one_job_and_skipped_if_empty(
    spark, tmp_path
):
    processed_batch_ids = []
    tracker = spark.sparkContext.statusTracker()
    for transfers in ([make_transfer(7, 0, address(1), address(2), 5)], []):
        dataset = Dataset(
            spark, write_tables(tmp_path / "arrivals", {"token_transfers": transfers})
        )
        query = for_each_batch(
            dataset.stream("token_transfers"),
            lambda df, batch: processed_batch_ids.append(batch.number),
            str(tmp_path / "checkpoint"),
            drain=True,
        )
        query.awaitTermination()
        assert len(tracker.getJobIdsForGroup(str(query.runId))) == 1
    assert processed_batch_ids == [0]


def test_live_views_count_duplicates_and_null_senders_across_replay(spark, tmp_path):
    table_metrics = LiveTableMetrics(spark, str(tmp_path / "figures"))
    block_stats = LiveBlockStats(spark, str(tmp_path / "blocks"))
    whale_feed = LiveWhaleFeed(spark, str(tmp_path / "whales"))

    def update_views(transactions: list, transfers: list) -> None:
        tables = {"eth_transactions": transactions, "token_transfers": transfers}
        dataset = Dataset(spark, write_tables(tmp_path / "arrivals", tables))
        transactions_df, transfers_df = map(dataset.stream, tables)
        table_metrics.start(
            transactions_df, transfers_df, drain=True
        ).awaitTermination()
        block_stats.start(transactions_df, drain=True).awaitTermination()
        whale_feed.start(transfers_df, dataset.entities, drain=True).awaitTermination()

    transaction = make_transaction(7, 0, address(1), None)
    whale_transfer = make_transfer(7, 0, None, address(2), 50_000)
    update_views([transaction], [whale_transfer])
    for view in ("figures", "blocks", "whales"):
        delete_last_checkpoint_commit(tmp_path / view / "_checkpoint")
    update_views([], [])
    update_views([transaction], [whale_transfer])
    assert sorted(values(table_metrics.read())) == [
        ("transactions", 2, 10),
        ("transfers", 2, 100_000),
        ("whales", 2, 100_000),
    ]
    assert values(block_stats.read()) == [(7, 2, 10, 10)]
    assert (
        values(whale_feed.read(), "from_address", "usdt_amount") == [(None, 50_000)] * 2
    )
