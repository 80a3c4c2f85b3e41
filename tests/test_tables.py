from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from ledgertide.plans.staging import release, scratch_folder, stage, stage_with_metric
from ledgertide.sources import tables
from ledgertide.sources.dataset import Dataset
from ledgertide.sources.tables import (
    BatchId,
    BlockTable,
    Table,
    publish,
    read_published,
)
from ledgertide.streaming.keyed import KeyedTable
from tests.builders import address, make_transfer, values, write_tables
from tests.faults import stopped_before_commit_to

SCHEMA = "block_number bigint, note string"


@pytest.fixture
def rows(spark):
    def make_df(note: str | None, *blocks: int):
        blocks_df = spark.range(100, numPartitions=1).filter(F.col("id").isin(*blocks))
        return blocks_df.select("id", F.lit(note).cast("string")).toDF(
            "block_number", "note"
        )

    return make_df


def read_sorted_rows(table) -> list:
    return sorted(values(table.read()))


@pytest.mark.parametrize("kind", [Table, BlockTable])
def test_table_is_created_on_first_non_empty_append(spark, tmp_path, rows, kind):
    table = kind(spark, str(tmp_path / "notes"), SCHEMA)
    assert table.read().dtypes == [("block_number", "bigint"), ("note", "string")]
    table.append(rows("none"))
    assert (table.version(), read_sorted_rows(table)) == (0, [])
    table.append(rows("a", 1))
    assert (table.version(), read_sorted_rows(table)) == (1, [(1, "a")])


def test_append_is_idempotent_per_source_and_batch(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA)
    for source, batch_number in [
        ("x", 0),
        ("x", 0),
        ("x", 1),
        ("y", 0),
        ("x", 1),
        ("y", 1),
        ("y", 2),
    ]:
        table.append(rows(source, batch_number), BatchId(source, batch_number))
    assert read_sorted_rows(table) == [(0, "x"), (0, "y"), (1, "x"), (1, "y"), (2, "y")]
    assert table.version() == 5


def test_append_new_deduplicates_rows_with_nulls(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.append_new(rows(None, 1).union(rows(None, 1)))
    table.append_new(rows(None, 1, 2))
    assert read_sorted_rows(table) == [(1, None), (2, None)]


def test_overwrite_is_atomic_and_readers_keep_their_snapshot(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path / "notes"), SCHEMA)
    table.append(rows("old", 1))
    snapshot_df = table.read()
    with stopped_before_commit_to("notes"):
        table.overwrite(rows("new", 2))
    assert read_sorted_rows(table) == [(1, "old")]
    table.overwrite(rows("new", 2))
    assert (read_sorted_rows(table), values(snapshot_df)) == (
        [(2, "new")],
        [(1, "old")],
    )


def test_rewrite_keeps_concurrent_append_but_conflicts_with_overwrite(
    spark, tmp_path, rows
):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.append(rows("a", 1))

    def make_uppercase_transform(concurrent_write):
        def transform(df):
            concurrent_write(rows("b", 2))
            return df.withColumn("note", F.upper("note"))

        return transform

    table.rewrite(make_uppercase_transform(table.append))
    assert read_sorted_rows(table) == [(1, "A"), (2, "b")]
    with pytest.raises(RuntimeError, match="meanwhile"):
        table.rewrite(make_uppercase_transform(table.overwrite))
    assert read_sorted_rows(table) == [(2, "b")]


def test_replace_blocks_rewrites_only_affected_buckets_and_can_empty_a_bucket(
    spark, tmp_path, rows
):
    table = BlockTable(spark, str(tmp_path), SCHEMA, bucket_blocks=10)
    table.append(rows("old", 1, 2, 11, 21))
    unaffected_folders = {
        folder for folder in table.folders() if folder.endswith("block_bucket=2")
    }
    table.replace_blocks(rows("", 2, 11, 22), rows("new", 2, 22))
    assert read_sorted_rows(table) == [(1, "old"), (2, "new"), (21, "old"), (22, "new")]
    assert unaffected_folders and unaffected_folders < set(table.folders())


def test_block_reads_prune_buckets(spark, tmp_path, rows):
    table = BlockTable(spark, str(tmp_path), SCHEMA, bucket_blocks=10)
    table.append(rows("a", 9, 10, 15, 19, 20))
    for result_df in (
        table.read_range(10, 15),
        table.read_blocks(rows("", 10, 15, 16)),
    ):
        assert sorted(values(result_df, "block_number")) == [10, 15]
        assert all("block_bucket=1" in path for path in result_df.inputFiles())


def test_compaction_merges_only_fragmented_buckets(spark, tmp_path, rows):
    table = BlockTable(spark, str(tmp_path), SCHEMA, bucket_blocks=10)
    for blocks in ((1, 11), (1, 12), (2,)):
        table.append(rows("a", *blocks))
    rows_before = read_sorted_rows(table)
    with patch.object(tables, "MERGED_AT_ONCE", 3):
        table.merge_fragments()
    assert read_sorted_rows(table) == rows_before
    assert sorted(folder[-1] for folder in table.folders()) == ["0", "1", "1"]


def test_compaction_merges_small_folders_and_skips_large_ones(spark, tmp_path, rows):
    table = BlockTable(spark, str(tmp_path), SCHEMA)
    table.append(
        spark.range(60_000).selectExpr("id AS block_number", "sha(string(id)) AS note")
    )
    (large_folder,) = table.folders()
    for block in range(tables.MERGED_AT_ONCE):
        table.append(rows("a", block))
        table.merge_fragments()
    assert len(table.folders()) == 2 and large_folder in table.folders()
    assert table.read().count() == 60_000 + tables.MERGED_AT_ONCE


def test_concurrent_writers_do_not_lose_commits(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)

    def commit(write_id: int) -> None:
        (tmp_path / f"write-{write_id}").mkdir()
        table._commit([], [], [f"write-{write_id}"], None)

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(commit, range(80)))
    assert len(table.folders()) == table.version() == 80


def test_derived_table_recomputes_only_stale_buckets(spark, tmp_path, rows):
    source, derived = (
        BlockTable(spark, str(tmp_path / name), SCHEMA, 10) for name in "ab"
    )

    def refresh_and_list_folders(transform_id: str) -> set[str]:
        derived.derive_from(
            source, lambda df: df.withColumn("note", F.lit(transform_id)), transform_id
        )
        return set(derived.folders())

    source.append(rows("a", 1, 11))
    initial_folders = refresh_and_list_folders("x")
    source.append(rows("a", 12))
    assert [
        folder[-1] for folder in initial_folders & refresh_and_list_folders("x")
    ] == ["0"]
    assert not initial_folders & refresh_and_list_folders("y")
    assert read_sorted_rows(derived) == [(1, "y"), (11, "y"), (12, "y")]


def test_keyed_lookup_prunes_buckets(spark, tmp_path, rows):
    position = F.col("block_number") * tables.BLOCKS_PER_BUCKET
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["block_number"], position)
    table.upsert(rows("a", 1, 2, 3), BatchId("s", 0))
    table.upsert(rows("b", 1, 3), BatchId("s", 1))
    for result_df in (
        table.read_at(rows("", 3)),
        table.read(3 * tables.BLOCKS_PER_BUCKET),
    ):
        assert values(result_df) == [(3, "b")]
        assert all("block_bucket=3" in path for path in result_df.inputFiles())


@patch.object(tables, "MERGED_AT_ONCE", 3)
def test_compaction_preserves_upserts_and_deletes(spark, tmp_path, rows):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["block_number"], F.col("block_number")
    )
    table.upsert(rows("a", 1, 2, 3), BatchId("s", 0))
    table.upsert(rows("b", 2), BatchId("s", 1), deleted=rows("", 3))
    assert read_sorted_rows(table) == [(1, "a"), (2, "b")]
    table.upsert(rows("c", 3), BatchId("s", 2), deleted=rows("", 1))
    table.upsert(rows("d", 2), BatchId("s", 3))
    assert read_sorted_rows(table) == [(2, "d"), (3, "c")]
    assert values(table.read_at(rows("", 1, 2))) == [(2, "d")]


def test_published_table_preserves_schema_when_empty(spark, tmp_path, rows):
    with pytest.raises(FileNotFoundError):
        read_published(spark, str(tmp_path))
    publish(rows("a", 1), str(tmp_path))
    publish(rows("a").toDF("Block", "Vol ($)"), str(tmp_path))
    published_df = read_published(spark, str(tmp_path))
    assert (published_df.columns, published_df.count()) == (["Block", "Vol ($)"], 0)


def test_sql_parameters_are_bound_as_literals(spark, tmp_path):
    transfers = [make_transfer(1, 0, address(0xAB).upper(), address(2), 5)]
    dataset = Dataset(spark, write_tables(tmp_path, {"token_transfers": transfers}))
    statement = (
        "SELECT count(*) FROM token_transfers WHERE from_address = ? AND amount > ?"
    )
    assert values(dataset.sql(statement, [address(0xAB), 4])) == [1]
    assert values(dataset.sql(statement, ["x' OR '1' = '1", 4])) == [0]
    assert values(dataset.sql("SELECT count(value_eth) FROM transactions")) == [0]
    assert not spark.catalog.tableExists("token_transfers")


def test_sql_inherits_caller_session_config(spark, tmp_path, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    assert values(Dataset(spark, str(tmp_path)).sql("SELECT current_timezone()")) == [
        "Asia/Tokyo"
    ]


def test_plain_parquet_folder_is_read_as_export(spark, tangled_dir, tmp_path):
    source_dataset = Dataset(spark, tangled_dir)
    source_dataset.raw("token_transfers").write.parquet(
        str(tmp_path / "token_transfers")
    )
    copied_dataset = Dataset(spark, str(tmp_path))
    assert sorted(values(copied_dataset.transfers)) == sorted(
        values(source_dataset.transfers)
    )


def test_corrupt_table_raises_instead_of_reading_as_empty(spark, tmp_path):
    # Write a deliberately invalid Parquet file.
    (tmp_path / "token_transfers.parquet").write_text("not parquet")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        Dataset(spark, str(tmp_path)).sql(
            "SELECT count(*) FROM token_transfers"
        ).collect()


def test_staging_writes_to_session_checkpoint_dir(spark, rows):
    staged_df, count = stage_with_metric(rows("a", 1, 2))
    assert count == 2
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in staged_df.inputFiles()
    )


def test_release_deletes_only_staging_dir(spark, tmp_path, rows):
    published_df = publish(rows("a", 1), str(tmp_path / "stored"))
    staged_df = stage(published_df)
    staging_dir = Path(urlparse(staged_df.inputFiles()[0]).path).parent
    release(staged_df.select("note"))
    assert staging_dir.exists()
    release(published_df, staged_df)
    assert published_df.count() == 1 and not staging_dir.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(
        master="yarn", applicationId="test", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=spark_context, conf={}), "stage")
