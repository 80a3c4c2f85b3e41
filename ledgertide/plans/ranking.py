"""Sorting, top-k selection and exact order statistics."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgertide.functions.chain import floor_divide
from ledgertide.plans.joins import skewed_join
from ledgertide.plans.staging import shared

# Bins are about 0.3% wide, so roughly 32,000 cover the full range of a decimal column.
_BINS_PER_DOUBLING = 256
_SUB_BINS_PER_BIN = 2**16


def sort_filtered_rows(
    rows: DataFrame, *order: Column | str, staged: bool = False
) -> DataFrame:
    """Sort rows selected from a large table without scanning the table twice.

    A global sort reads its input twice, first to sample it. With a shuffle in between, only the
    selected rows are reread. Ties are broken by source partition ID, so heavily duplicated rows
    can still be split across partitions. Set `staged` to skip the extra shuffle when the input
    is already staged and therefore cheap to reread.
    """
    tagged = rows.withColumn("_found_by", F.spark_partition_id())
    if not staged:
        tagged = tagged.hint("rebalance")
    return tagged.orderBy(*order, "_found_by").drop("_found_by")


def top_n(rows: DataFrame, order: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the top `limit` rows with a 1-based rank, `place`, computed after the limit."""
    rank = F.row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(limit).select(rank.alias("place"), "*")


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group with a 1-based rank, `place`.

    Spark also applies a `row_number` limit of up to 1000 before the shuffle, so each map task
    emits at most `limit` rows for a hot key.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", rank).filter(F.col("place") <= limit)


def percentile_position(percent: int) -> Callable[[Column], Column]:
    """Return a function mapping a count n to the nearest rank, ceil(percent * n / 100)."""
    return lambda count: floor_divide(count * percent + 99, 100)


def compute_order_statistics(
    rows: DataFrame, key: str, value: str, **places: Callable[[Column], Column]
) -> DataFrame:
    """Compute the exact values at given ascending ranks in each group, plus `value_count`.

    Each keyword names an output column and maps the group size to a 1-based rank. Values must be
    non-negative. No group is fully sorted: a logarithmic histogram locates the bins containing
    the target ranks, and only the distinct values in those bins are ranked. Ranking is done per
    sub-bin, so values concentrated in one bin are still spread over many tasks.
    """
    bin_position = F.log2(F.col(value).cast("double") + 1e-18) * _BINS_PER_DOUBLING
    value_counts = rows.groupBy(key, value).agg(F.count("*").alias("_n"))
    value_counts = shared(value_counts.withColumn("_bin", F.floor(bin_position)))

    running_window = Window.partitionBy(key).orderBy("_bin")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram = (
        value_counts.groupBy(key, "_bin")
        .agg(F.sum("_n").alias("_in_bin"))
        .withColumns(
            {
                "_below": F.sum("_in_bin").over(running_window) - F.col("_in_bin"),
                "value_count": F.sum("_in_bin").over(full_window),
            }
        )
    )
    offsets = {
        name: rank_fn(F.col("value_count")) - F.col("_below")
        for name, rank_fn in places.items()
    }
    target_bins = histogram.filter(
        F.exists(
            F.array(*offsets.values()),
            lambda offset: offset.between(1, F.col("_in_bin")),
        )
    )

    sub_bin_keys = [key, "_bin", "_sliver"]
    candidates = skewed_join(value_counts, target_bins, [key, "_bin"])
    candidates = shared(
        candidates.withColumn("_sliver", F.floor(bin_position * _SUB_BINS_PER_BIN))
    )
    preceding_count = F.sum("_n").over(
        Window.partitionBy(key, "_bin").orderBy("_sliver")
    ) - F.col("_n")
    sub_bin_offsets = (
        candidates.groupBy(*sub_bin_keys)
        .agg(F.sum("_n").alias("_n"))
        .select(*sub_bin_keys, preceding_count.alias("_before"))
    )
    cumulative_count = F.col("_before") + F.sum("_n").over(
        Window.partitionBy(*sub_bin_keys).orderBy(value)
    )
    agg_exprs = [
        F.min(F.when(F.col("_reached") >= offset, F.col(value))).alias(name)
        for name, offset in offsets.items()
    ]
    return (
        candidates.join(sub_bin_offsets, sub_bin_keys)
        .withColumn("_reached", cumulative_count)
        .groupBy(key)
        .agg(F.max("value_count").alias("value_count"), *agg_exprs)
    )
