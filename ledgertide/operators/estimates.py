"""Approximate aggregations using small mergeable sketches, which avoid shuffling input rows."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgertide.operators.days import get_daily_wallet_addresses, with_day

# 2^14 registers take 8 KB and have a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# Pre-merge route sketches into this many groups so that no task reads one sketch per input file.
_MERGE_GROUPS = 256


def wallet_sketches(
    transactions: DataFrame, transfers: DataFrame, headers: DataFrame
) -> DataFrame:
    """Build a HyperLogLog `sketch` of the active wallets for each UTC `day`."""
    sketch = F.hll_sketch_agg("wallet_address", _HLL_LG_CONFIG_K)
    wallets_by_day = get_daily_wallet_addresses(
        transactions, transfers, headers
    ).groupBy("day")
    return wallets_by_day.agg(sketch.alias("sketch"))


def estimate_active_wallets(
    sketches: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return one row with the approximate distinct wallet count for an inclusive date range."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    sketches_in_range = sketches.filter(F.col("day").between(first_day, last_day))
    return sketches_in_range.agg(estimate.alias("active_wallets"))


def estimate_rolling_active_wallets(
    sketches: DataFrame, window_days: int = 30
) -> DataFrame:
    """Estimate active wallets per day and over the `window_days` calendar days ending that day."""
    is_current_day = F.col("age") == 0
    rolling_estimate = F.when(
        F.isnotnull("day"), F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    )
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .withColumn("day", F.date_add("day", "age"))
        .groupBy("day")
        .agg(
            F.max(F.when(is_current_day, F.hll_sketch_estimate("sketch"))).alias(
                "active_wallets"
            ),
            rolling_estimate.alias(f"active_wallets_{window_days}d"),
        )
        .filter(F.isnotnull("active_wallets"))
    )


def estimate_gas_quantiles(
    transactions: DataFrame, headers: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the p50, p90 and p99 gas price for each UTC day, within `rank_error`."""
    quantiles = F.percentile_approx(
        "gas_price_gwei", [0.5, 0.9, 0.99], math.ceil(1 / rank_error)
    )
    # The sketch stores doubles, so rounding can push a very large price outside the min/max range.
    min_price = F.min("gas_price_gwei")
    max_price = F.max("gas_price_gwei")
    estimates = [
        F.greatest(F.least(quantiles[index], max_price), min_price).alias(name)
        for index, name in enumerate(("p50_gas", "p90_gas", "p99_gas"))
    ]
    transactions_by_day = with_day(transactions, headers).groupBy("day")
    return transactions_by_day.agg(F.count("*").alias("tx_count"), *estimates)


def find_frequent_routes(transfers: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the sender-recipient pairs that account for at least `min_share` of all rows.

    The count error is at most a quarter of that share, so there are no false negatives and no
    route below half of `min_share` is reported.
    """
    # A frequent-items sketch with m slots has a maximum error of 3.5 / m of the row count.
    sketch_size = math.ceil(14 / min_share)
    share_threshold = 0.75 * min_share
    routes = transfers.select(
        F.concat_ws(">", "from_address", "to_address").alias("route"),
        (F.spark_partition_id() % _MERGE_GROUPS).alias("group"),
    )
    partial_sketches = routes.groupBy("group").agg(
        F.count("*").alias("rows"),
        F.expr(f"approx_top_k_accumulate(route, {sketch_size})").alias("sketch"),
    )
    # Group by a constant so that empty input, which has no sketch to combine, yields no rows.
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.sum("rows").alias("rows"),
        F.expr(f"approx_top_k_combine(sketch, {sketch_size})").alias("sketch"),
    )
    top_routes = F.expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})")
    return (
        merged_sketch.select("rows", F.inline(top_routes))
        .filter(F.col("count") >= F.col("rows") * share_threshold)
        .select(
            F.substring_index("item", ">", 1).alias("from_address"),
            F.substring_index("item", ">", -1).alias("to_address"),
            F.col("count").alias("transfer_count"),
        )
    )
