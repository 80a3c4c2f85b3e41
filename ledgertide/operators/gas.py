"""Gas price statistics, volatility and outliers. Duplicate transactions are counted once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgertide.functions.amounts import mean
from ledgertide.functions.chain import block_span, floor_divide
from ledgertide.plans.joins import skewed_join
from ledgertide.plans.ranking import compute_order_statistics, percentile_position
from ledgertide.plans.scans import with_overlapping_spans
from ledgertide.plans.staging import shared


def get_gas_prices(transactions: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the position, `extra_cols` and gas price of each distinct transaction."""
    prices = transactions.select(
        "block_number", "tx_index", *extra_cols, "gas_price_gwei"
    )
    return shared(prices.distinct())


def compute_gas_volatility(
    transactions: DataFrame, trend_length: int = 20
) -> DataFrame:
    """Compute each block's gas price mean, median and stddev, plus rolling statistics of the mean.

    The rolling window covers the last `trend_length` block heights; empty blocks add no rows to it.
    """
    prices = get_gas_prices(transactions)
    block_stats = prices.groupBy("block_number").agg(
        F.count("*").alias("tx_count"),
        mean("gas_price_gwei").alias("avg_gas"),
        F.stddev_pop("gas_price_gwei").alias("stddev_gas"),
    )
    median_bounds = compute_order_statistics(
        prices,
        "block_number",
        "gas_price_gwei",
        lower_middle=percentile_position(50),
        upper_middle=lambda count: floor_divide(count, 2) + 1,
    )
    median = (
        F.col("lower_middle").cast("double") + F.col("upper_middle").cast("double")
    ) / 2

    lookback = trend_length - 1
    trend_window = (
        Window.partitionBy("span").orderBy("block_number").rangeBetween(-lookback, 0)
    )
    return (
        with_overlapping_spans(
            block_stats.join(median_bounds, "block_number"), lookback
        )
        .select(
            "span",
            "block_number",
            "tx_count",
            "avg_gas",
            median.alias("median_gas"),
            "stddev_gas",
            F.count("*").over(trend_window).cast("int").alias("trend_blocks"),
            F.avg("avg_gas").over(trend_window).alias("trend_avg"),
            F.stddev_pop("avg_gas").over(trend_window).alias("trend_stddev"),
        )
        .filter(F.col("span") == block_span())
        .drop("span")
    )


def find_gas_price_outliers(
    transactions: DataFrame, factor: int = 5, min_transactions: int = 5
) -> DataFrame:
    """Return transactions that paid more than `factor` times their block's lower median gas price."""
    prices = get_gas_prices(transactions, "tx_hash", "from_address")
    medians = compute_order_statistics(
        prices,
        "block_number",
        "gas_price_gwei",
        median_gas_gwei=percentile_position(50),
    )
    eligible_medians = medians.filter(F.col("value_count") >= min_transactions).drop(
        "value_count"
    )

    # Multiplying a max-precision decimal loses scale, so downcast the median when it fits.
    price = F.col("gas_price_gwei")
    median = F.col("median_gas_gwei")
    is_outlier = F.coalesce(
        price > median.try_cast("decimal(27,9)") * factor, price > median * factor
    )
    return skewed_join(prices, eligible_medians, "block_number").filter(is_outlier)
