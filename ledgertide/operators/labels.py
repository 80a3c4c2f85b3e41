"""Address lookups against the registry of known entities."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgertide.functions.hexadecimal import normalize_address
from ledgertide.plans.joins import broadcast_if_small
from ledgertide.settings import MISSING_ADDRESS_LABEL


def _join_registry(
    df: DataFrame, entries: DataFrame, address: str, how: str
) -> DataFrame:
    registry = broadcast_if_small(entries.withColumnRenamed("address", "_listed"))
    return df.join(registry, F.col(address) == F.col("_listed"), how).drop("_listed")


def with_registry_fields(
    df: DataFrame, entities: DataFrame, address: str, **fields: str
) -> DataFrame:
    """Left join registry fields, given as `alias=field`, on `address`; null if it is unlisted."""
    entries = entities.select(
        "address", *(F.col(field).alias(alias) for alias, field in fields.items())
    )
    return _join_registry(df, entries, address, "left")


def with_labels(df: DataFrame, entities: DataFrame, **address_cols: str) -> DataFrame:
    """Add an entity label for each `label_col=address_col` pair, falling back to the address."""
    for label_col, address in address_cols.items():
        df = with_registry_fields(df, entities, address, **{label_col: "entity_label"})
    missing_label = F.lit(MISSING_ADDRESS_LABEL)
    return df.withColumns(
        {
            label_col: F.coalesce(label_col, address, missing_label)
            for label_col, address in address_cols.items()
        }
    )


def resolve_labels(
    df: DataFrame, entities: DataFrame, text_col: str = "address_text"
) -> DataFrame:
    """Add the `entity_label` for free-text address input, falling back to the text if unmatched."""
    normalized = df.withColumn("_address", normalize_address(text_col))
    joined = with_registry_fields(
        normalized, entities, "_address", entity_label="entity_label"
    )
    label = F.when(F.col(text_col) != "", F.coalesce("entity_label", text_col))
    return joined.withColumn(
        "entity_label", label.otherwise(MISSING_ADDRESS_LABEL)
    ).drop("_address")


def filter_listed(df: DataFrame, entities: DataFrame, address: str) -> DataFrame:
    """Return the rows whose `address` is in the registry."""
    return _join_registry(df, entities.select("address"), address, "left_semi")


def filter_unlisted(
    df: DataFrame, entities: DataFrame, *address_cols: str
) -> DataFrame:
    """Return the rows where none of `address_cols` matches a registry address."""
    for address in address_cols:
        df = _join_registry(df, entities.select("address"), address, "left_anti")
    return df


def filter_by_category(entities: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Return the registry entries in the given categories."""
    return entities.filter(F.col("category").isin(*categories))


def with_owner(entities: DataFrame) -> DataFrame:
    """Add an `owner` column parsed from labels of the form `Owner: Role` or `Owner`."""
    return entities.withColumn("owner", F.substring_index("entity_label", ":", 1))
