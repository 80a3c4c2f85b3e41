"""Skew-tolerant joins and unions."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_LIMIT_BYTES = 10 * 2**20
BROADCAST_LIMIT_IDS = 1_000_000
TILE_ROWS = 1000


def is_broadcastable(df: DataFrame) -> bool:
    """Check if a stored or staged table's file-based size estimate fits the broadcast limit."""
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return size_bytes <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table is within the size limit.

    Larger tables fall back to a shuffle join, where adaptive query execution (AQE) splits skewed
    partitions.
    """
    return F.broadcast(df) if is_broadcastable(df) else df


def broadcast_ids_if_small(ids: DataFrame, among: DataFrame) -> DataFrame:
    """Broadcast `ids` if `among`, the materialized cache they come from, is within the row limit.

    The row count is read from the cache statistics, so checking it does not compute `ids`.
    """
    row_count = (
        among.select("*")._jdf.queryExecution().optimizedPlan().stats().rowCount()
    )
    is_small = row_count.isDefined() and int(row_count.get()) <= BROADCAST_LIMIT_IDS
    return F.broadcast(ids) if is_small else ids


def _clear_output_partitioning(df: DataFrame, key: str) -> DataFrame:
    return df.withColumn(key, F.explode(F.array(key)))


def skewed_join(
    skewed_df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a table that may have hot keys to a table with one or a few rows per key.

    AQE splits a skewed partition only if each side reaches the join through its own shuffle and
    no downstream operator relies on the join's output partitioning. An aggregation on the same key
    before the join, or a finer grouping after it, would silently disable the optimization. Passing
    the key through a single-element `explode` makes the planner treat it as a new column.
    """
    key = on if isinstance(on, str) else on[0]
    return _clear_output_partitioning(
        skewed_df.join(_clear_output_partitioning(lookup_df, key), on, how), key
    )


def tiled_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Perform a many-to-many inner join, salting both sides to spread hot keys.

    AQE detects skew from input sizes, so it misses join explosion. Here each side's rows for a key
    are hashed into buckets of about `TILE_ROWS`, and each pair of buckets is joined independently.
    Both sides are read twice, so stage any input that is expensive to compute.
    """
    sides = {"_left": left, "_right": right}
    markers = union_by_name(
        *(df.select(*on, F.lit(1).alias(side)) for side, df in sides.items())
    )
    bucket_counts = (F.ceil(F.count(side) / TILE_ROWS).alias(side) for side in sides)
    tile_grid = (
        markers.groupBy(*on).agg(*bucket_counts).filter("_left > 0 AND _right > 0")
    )

    def salt_and_replicate(side: str, other_side: str) -> DataFrame:
        df = sides[side]
        return (
            skewed_join(df, tile_grid, on)
            .withColumn(side, F.pmod(F.xxhash64(*df.columns), F.col(side)))
            .withColumn(
                other_side, F.explode(F.sequence(F.lit(0), F.col(other_side) - 1))
            )
            .repartition(get_shuffle_partitions(df), *on, *sides)
        )

    return (
        salt_and_replicate("_left", "_right")
        .join(salt_and_replicate("_right", "_left"), [*on, *sides])
        .drop(*sides)
    )


def reduce_for_keys(
    df: DataFrame, keys: DataFrame, on: str, reduce_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a per-key reduction, such as `distinct` or a top-k, to the rows matching `keys`.

    A small key set is broadcast and applied as a filter first. Otherwise the reduction runs first,
    to shrink hot keys and heavily duplicated rows before the shuffle.
    """
    distinct_keys = keys.toDF(on).distinct()
    if is_broadcastable(distinct_keys):
        return reduce_fn(df.join(F.broadcast(distinct_keys), on, "left_semi"))
    return skewed_join(reduce_fn(df), distinct_keys, on, "left_semi")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def union_by_name(*tables: DataFrame) -> DataFrame:
    """Union tables by column name, filling missing columns with nulls.

    Followed by an aggregation, this replaces a full outer join and allows partial aggregation
    before the shuffle.
    """
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )
