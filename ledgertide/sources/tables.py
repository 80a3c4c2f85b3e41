"""Parquet tables with atomic, idempotent writes, without a table format on the classpath.

Spark's own overwrite deletes before it writes, so an interruption loses rows, and a replayed
append duplicates them. Here every write goes to a new folder and is committed when a versioned
manifest references that folder:

    <table>/<write id>/block_bucket=190/part-*.parquet
    <table>/_listings/0000000007.json

Nothing is modified in place or deleted, so a running reader keeps a consistent snapshot. Folders
that the latest manifest does not reference may be vacuumed, but all manifests must be retained.
"""

from __future__ import annotations

import hashlib
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from contextlib import suppress
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgertide.functions.chain import floor_divide, in_block_range
from ledgertide.plans.joins import skewed_join, union_by_name
from ledgertide.sources.folders import Folder
from ledgertide.sources.listings import Manifest, ManifestLog

BLOCKS_PER_BUCKET = 100_000
# For tables whose buckets a stream reads or rewrites within a micro-batch.
BLOCKS_PER_SMALL_BUCKET = 10_000

# Compact a size tier once it has this many folders. Full-size folders are not compacted.
MERGED_AT_ONCE = 8
_SMALLEST_TIER_BYTES = 2**18
_FULL_FOLDER_BYTES = 2**30
_MAX_BROADCAST_BLOCKS = 1_000_000

Transform = Callable[[DataFrame], DataFrame]


class BatchId(NamedTuple):
    """Idempotency key for one of a source's sequential writes, such as a micro-batch."""

    source: str
    number: int


class RewriteConflict(RuntimeError):
    """A concurrent job rewrote the same rows first. Nothing was committed."""


class Table:
    """A Parquet table with a declared schema. A table that was never written reads as empty.

    The schema's `internal` columns are optional on write, and visible only to rewrites and
    internal reads.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        internal: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._internal = internal
        self._listings = ManifestLog(spark, path)

    def version(self) -> int:
        """Return the current version, which is the number of commits so far."""
        return self._listings.newest().version

    def folders(self) -> list[str]:
        """Return the data paths of the current version. Any Parquet reader can read them."""
        return [f"{self.path}/{folder}" for folder in self._folders()]

    def read(self) -> DataFrame:
        return self.read_internal().drop(*self._internal)

    def read_internal(self) -> DataFrame:
        return self._read(self._folders())

    def append(self, rows: DataFrame, batch_id: BatchId | None = None) -> None:
        """Append rows. An empty input commits nothing, even if the table was never written."""
        if not self._has_taken(batch_id) and (new_folders := self._write(rows)):
            self._commit([], [], new_folders, batch_id)

    def append_new(self, rows: DataFrame) -> None:
        """Append the distinct rows that are not already in the table, so reruns are idempotent."""
        self.append(self._conform(rows).subtract(self.read_internal()))

    def overwrite(self, rows: DataFrame, batch_id: BatchId | None = None) -> None:
        self._swap(self._folders(), rows, batch_id)

    def rewrite(self, transform: Transform, batch_id: BatchId | None = None) -> None:
        """Replace the rows with the result of `transform`. Concurrent appends are preserved."""
        folders = self._folders()
        self._swap(folders, transform(self._read(folders)), batch_id)

    def clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows so that a write produces few, evenly sized files."""
        return rows.hint("rebalance")

    def merge_fragments(self, transform: Transform = lambda df: df) -> None:
        """Run size-tiered compaction, merging small folders in each tier that has enough of them.

        Called after each append, it keeps the folder count low, and rewrites a row only a
        logarithmic number of times. It is abandoned if another job rewrites the same folders first.
        """
        manifest = self._listings.newest()
        tiers = defaultdict(list)
        for folder in manifest.folders:
            if (
                size := manifest.sizes.get(folder, _FULL_FOLDER_BYTES)
            ) < _FULL_FOLDER_BYTES:
                tier = (size // _SMALLEST_TIER_BYTES).bit_length() // 3
                tiers[folder.partition("/")[2], tier].append(folder)
        to_compact = [
            name
            for names in tiers.values()
            if len(names) >= MERGED_AT_ONCE
            for name in names
        ]
        if to_compact:
            with suppress(RewriteConflict):
                self._swap(
                    to_compact, self.clustered(transform(self._read(to_compact)))
                )

    def _folders(self) -> list[str]:
        return self._listings.newest().folders

    def _has_taken(self, batch_id: BatchId | None) -> bool:
        if batch_id is None:
            return False
        return batch_id.number <= self._listings.newest().last_batches.get(
            batch_id.source, -1
        )

    def _conform(self, rows: DataFrame) -> DataFrame:
        missing_internal = set(self._internal) - set(rows.columns)
        columns = [name for name in self.schema.names if name not in missing_internal]
        return rows.select(*columns).to(self.schema.toNullable())

    def _read(self, folders: Collection[str]) -> DataFrame:
        if not folders:
            # The optimizer knows this DataFrame is empty, unlike one created from an empty list.
            return self.spark.range(1).limit(0).select().to(self.schema.toNullable())
        paths = [f"{self.path}/{folder}" for folder in folders]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write(self, rows: DataFrame) -> list[str]:
        folder = uuid.uuid4().hex
        observation = Observation()
        observed_df = self._conform(rows).observe(
            observation, F.count("*").alias("rows")
        )
        observed_df.write.parquet(f"{self.path}/{folder}")
        return [folder] if observation.get["rows"] else []

    def _swap(
        self, replaced: list[str], rows: DataFrame, batch_id: BatchId | None = None
    ) -> None:
        if not self._has_taken(batch_id):
            self._commit(replaced, self._write(rows), [], batch_id)

    def _commit(
        self,
        replaced: list[str],
        rewritten: list[str],
        added: list[str],
        batch_id: BatchId | None,
        origins: dict[str, str] | None = None,
    ) -> None:
        root = Folder(self.spark, self.path)
        new_sizes = {folder: root.size_of(folder) for folder in rewritten + added}

        def update_manifest(current: Manifest) -> Manifest:
            if not set(replaced) <= set(current.folders):
                raise RewriteConflict(
                    f"another job rewrote {self.path} meanwhile; run again"
                )
            retained = set(current.folders) - set(replaced)
            return replace(
                current,
                folders=sorted(retained) + rewritten + added,
                sizes={name: n for name, n in current.sizes.items() if name in retained}
                | new_sizes,
                added=added,
                last_batches=current.last_batches
                | ({batch_id.source: batch_id.number} if batch_id else {}),
                origins=origins or {},
                schema=self.schema.jsonValue(),
            )

        self._listings.advance(update_manifest)


class BlockTable(Table):
    """A table partitioned by `block_bucket`, so that block operations can prune partitions.

    `by` names the block number column. Columns named in `searched` get Parquet bloom filters,
    which let an equality filter skip the row groups that do not contain its value.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        bucket_blocks: int = BLOCKS_PER_BUCKET,
        searched: Sequence[str] = (),
        internal: Sequence[str] = (),
        by: str = "block_number",
    ):
        super().__init__(spark, path, schema, internal)
        self.bucket_blocks = bucket_blocks
        self._searched = searched
        self._by = by

    def bucket(self) -> Column:
        return floor_divide(F.col(self._by), self.bucket_blocks).alias("block_bucket")

    def bucket_starts(self) -> list[int]:
        """Return the start block of each non-empty bucket, in ascending order."""
        return sorted(
            {self._bucket_of(folder) * self.bucket_blocks for folder in self._folders()}
        )

    def clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance and sort rows so that a write produces few, evenly sized files in block order.

        Writes do not shuffle, because blocks arrive nearly in order. Call this on rows that have
        been shuffled, or every task writes a file to every bucket.
        """
        rebalanced_df = rows.select("*", self.bucket()).hint(
            "rebalance", "block_bucket"
        )
        return rebalanced_df.sortWithinPartitions("block_bucket", self._by).drop(
            "block_bucket"
        )

    def read_range(self, first_block: int | None, last_block: int | None) -> DataFrame:
        """Read the rows in an inclusive block range; None leaves that end unbounded."""
        return self.read_internal_range(first_block, last_block).drop(*self._internal)

    def read_internal_range(
        self, first_block: int | None, last_block: int | None
    ) -> DataFrame:
        rows = self._read(self._folders_between(first_block, last_block))
        return rows.filter(in_block_range(F.col(self._by), first_block, last_block))

    def read_blocks(self, blocks: DataFrame) -> DataFrame:
        """Read the rows whose block is in `blocks`, scanning only the matching buckets."""
        folders = self._folders()
        if not folders:
            return self._read(folders).drop(*self._internal)
        bounds = self._extents(blocks)
        first_block = min((first for first, _ in bounds.values()), default=None)
        last_block = max((last for _, last in bounds.values()), default=None)
        rows = self._read(self._in_buckets(folders, bounds)).drop(*self._internal)
        in_range_df = rows.filter(
            in_block_range(F.col(self._by), first_block, last_block)
        )
        block_keys = blocks.select(self._by).distinct()
        if (
            sum(last - first + 1 for first, last in bounds.values())
            <= _MAX_BROADCAST_BLOCKS
        ):
            block_keys = F.broadcast(block_keys)
        return skewed_join(in_range_df, block_keys, self._by, "left_semi")

    def replace_blocks(
        self, blocks: DataFrame, rows: DataFrame, batch_id: BatchId | None = None
    ) -> None:
        """Atomically replace all rows of `blocks` with `rows`.

        Only buckets that already contain one of the blocks are rewritten; new blocks are appended.
        """
        folders = self._folders()
        existing_blocks = self.read_blocks(blocks).select(self._by).distinct()
        bounds = self._extents(existing_blocks) if folders else {}
        replaced = self._in_buckets(folders, bounds)
        if not replaced:
            self.append(rows, batch_id)
        elif not self._has_taken(batch_id):
            if (
                sum(last - first + 1 for first, last in bounds.values())
                <= _MAX_BROADCAST_BLOCKS
            ):
                existing_blocks = F.broadcast(existing_blocks)
            retained_df = self._read(replaced).join(
                existing_blocks, self._by, "left_anti"
            )
            rewritten = self._write(
                union_by_name(
                    retained_df, rows.join(existing_blocks, self._by, "left_semi")
                )
            )
            added = self._write(rows.join(existing_blocks, self._by, "left_anti"))
            self._commit(replaced, rewritten, added, batch_id)

    def rewrite_buckets(
        self, transform: Transform, first_block: int | None, last_block: int | None
    ) -> None:
        """Like `rewrite`, for the whole buckets that overlap an inclusive block range."""
        folders = self._folders_between(first_block, last_block)
        self._swap(folders, self.clustered(transform(self._read(folders))))

    def derive_from(
        self, source: BlockTable, transform: Transform, recipe: str
    ) -> None:
        """Materialize a row-wise transform of `source`, recomputing only the changed buckets.

        `recipe` fingerprints the transform's other dependencies. Changing it forces a full refresh.
        """
        source_folders = source._folders()
        manifest = self._listings.newest()
        digests = defaultdict(lambda: hashlib.sha256(recipe.encode()))
        for folder in sorted(source_folders):
            digests[self._bucket_of(folder)].update(folder.encode())
        origins = {
            str(bucket): digest.hexdigest() for bucket, digest in digests.items()
        }
        stale_buckets = {
            int(bucket) for bucket, _ in origins.items() ^ manifest.origins.items()
        }
        if stale_buckets or not manifest.version:
            rewritten = self._write(
                transform(source._read(self._in_buckets(source_folders, stale_buckets)))
            )
            self._commit(
                self._in_buckets(manifest.folders, stale_buckets),
                rewritten,
                [],
                None,
                origins,
            )

    @staticmethod
    def _bucket_of(folder: str) -> int:
        return int(folder.rpartition("=")[2])

    def _in_buckets(self, folders: list[str], buckets: Collection[int]) -> list[str]:
        return [folder for folder in folders if self._bucket_of(folder) in buckets]

    def _folders_between(
        self, first_block: int | None, last_block: int | None
    ) -> list[str]:
        return [
            folder
            for folder in self._folders()
            if (
                first_block is None
                or self._bucket_of(folder) >= first_block // self.bucket_blocks
            )
            and (
                last_block is None
                or self._bucket_of(folder) <= last_block // self.bucket_blocks
            )
        ]

    def _extents(self, rows: DataFrame) -> dict[int, tuple[int, int]]:
        """Collect the min and max block per bucket. The chain height bounds the result size."""
        per_bucket = rows.groupBy(self.bucket()).agg(F.min(self._by), F.max(self._by))
        return {bucket: (first, last) for bucket, first, last in per_bucket.collect()}

    def _write(self, rows: DataFrame) -> list[str]:
        folder = uuid.uuid4().hex
        options = {
            f"parquet.bloom.filter.enabled#{name}": "true" for name in self._searched
        }
        options["parquet.bloom.filter.adaptive.enabled"] = "true"
        options["parquet.enable.dictionary#tx_hash"] = "false"
        writer = self._conform(rows).select("*", self.bucket()).write.options(**options)
        writer.partitionBy("block_bucket").parquet(f"{self.path}/{folder}")
        names = Folder(self.spark, f"{self.path}/{folder}").names()
        return [
            f"{folder}/{name}" for name in names if name.startswith("block_bucket=")
        ]


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `rows`, and read it back."""
    table = Table(rows.sparkSession, path, rows.schema)
    table.overwrite(rows)
    return table.read()


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of any table, using the schema stored in its manifest."""
    schema = ManifestLog(spark, path).newest().schema
    if schema is None:
        raise FileNotFoundError(f"nothing has been published at {path}")
    return Table(spark, path, StructType.fromJson(schema)).read()


def quarantine(rejects: DataFrame, path: str) -> DataFrame:
    """Append deduplicated rejects to the dead-letter table at `path`, and read the table back."""
    table = Table(rejects.sparkSession, path, rejects.schema)
    table.append_new(rejects)
    return table.read()
