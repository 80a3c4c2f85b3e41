"""Upsert tables for streams that publish one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgertide.plans.joins import union_by_name
from ledgertide.plans.ranking import top_per_group
from ledgertide.sources.tables import BatchId, BlockTable


class KeyedTable:
    """A merge-on-read table: upserts append to a changelog, and reads keep each key's latest row.

    The changelog is partitioned by `position`, a column expression measured roughly in blocks that
    never decreases for a key. This lets a stream look up recent rows without scanning older ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        position: Column | None = None,
    ):
        changelog_schema = (
            f"{schema}, position bigint, revision bigint, is_deleted boolean"
        )
        self.changes = BlockTable(spark, path, changelog_schema, by="position")
        self._key = key
        self._position = F.lit(0) if position is None else position

    def read(self, first_position: int | None = None) -> DataFrame:
        """Read the current rows, optionally only those at or after `first_position`."""
        return self._current(self.changes.read_range(first_position, None))

    def read_at(self, df: DataFrame) -> DataFrame:
        """Read the current rows at the positions in `df`. Assumes a key's position is fixed."""
        return self._current(
            self.changes.read_blocks(df.withColumn("position", self._position))
        )

    def upsert(
        self, df: DataFrame, batch_id: BatchId, deleted: DataFrame | None = None
    ) -> None:
        """Upsert `df` and delete the rows in `deleted`. Keys must be unique across both."""
        changes = df.withColumn("is_deleted", F.lit(False))
        if deleted is not None:
            changes = union_by_name(
                changes, deleted.withColumn("is_deleted", F.lit(True))
            )
        metadata_columns = {
            "position": self._position,
            "revision": F.lit(self.changes.version() + 1),
        }
        self.changes.append(changes.withColumns(metadata_columns), batch_id)
        self.changes.merge_fragments(self._newest)

    def _newest(self, changes: DataFrame) -> DataFrame:
        return top_per_group(changes, self._key, [F.desc("revision")], 1).drop("place")

    def _current(self, changes: DataFrame) -> DataFrame:
        latest_df = self._newest(changes) if self.changes.version() > 1 else changes
        return latest_df.filter(~F.col("is_deleted")).drop(
            "position", "revision", "is_deleted"
        )
