"""Maintenance of the stored registry of known entities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgertide.operators import registry
from ledgertide.plans.concurrency import run_concurrently
from ledgertide.sources import schemas
from ledgertide.sources.tables import Table, quarantine
from ledgertide.sources.warehouse import Warehouse


class EntityRegistry:
    """A warehouse's `known_entities` table and the latest update for each address."""

    def __init__(self, warehouse: Warehouse):
        spark = warehouse.spark
        self._warehouse = warehouse
        schema = f"{schemas.ENTITIES}, update_id bigint"
        self._entries = Table(spark, warehouse.path("known_entities"), schema)
        self._deciding = Table(
            spark, warehouse.path("deciding_edits"), schemas.ENTITY_UPDATES
        )

    def exists(self) -> bool:
        return self._entries.version() > 0

    def read(self) -> DataFrame:
        return self._entries.read()

    def seed(self, entities: DataFrame) -> None:
        """Initialize the registry from `entities` and reapply any earlier updates."""
        self._store(registry.apply_updates(entities, self._deciding.read()))

    def apply(self, updates: DataFrame) -> None:
        """Apply inserts, updates and deletes, quarantining invalid ones in `rejected_edits`.

        The latest update for each address is persisted, including deletes, so a late-arriving
        older update cannot override it. Batches are idempotent and may be applied in any order.
        """
        valid_df = registry.get_valid_updates(updates)
        invalid_df = registry.get_invalid_updates(updates)

        def merge_updates(existing_df: DataFrame) -> DataFrame:
            return registry.get_latest_updates(existing_df.unionByName(valid_df))

        run_concurrently(
            self._warehouse.spark,
            lambda: self._deciding.rewrite(merge_updates),
            lambda: quarantine(invalid_df, self._warehouse.path("rejected_edits")),
        )
        self._store(registry.apply_updates(self.read(), self._deciding.read()))

    def _store(self, entities: DataFrame) -> None:
        # A duplicate address would cause join fan-out in every labelled report.
        duplicate = (
            entities.groupBy("address").count().filter(F.col("count") > 1).first()
        )
        if duplicate:
            raise ValueError(
                f"the registry would list {duplicate.address} more than once"
            )
        self._entries.overwrite(entities)
