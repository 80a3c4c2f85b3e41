"""Forecast each block's mean gas price from the preceding blocks."""

import math
from fractions import Fraction

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgertide.functions.amounts import mean
from ledgertide.functions.chain import block_span
from ledgertide.operators.gas import get_gas_prices
from ledgertide.plans.scans import with_previous_values, with_running_aggregates
from ledgertide.plans.staging import stage, stage_with_metric

_LAG_COUNT = 4
# Stored prices never exceed e^67, so forecasts are capped at the same bound.
_MAX_LOG_PRICE = 67.0


def _build_lag_features(blocks: DataFrame) -> DataFrame:
    """Return every block but the first, with its `ordinal` and features from prior blocks only."""
    order_by = ["block_number"]
    numbered = with_running_aggregates(
        blocks, [], block_span(), order_by, ordinal=(F.sum, F.lit(1))
    )
    with_history = with_previous_values(
        numbered, [], block_span(), order_by, "prices", _LAG_COUNT
    )

    # Features and label are relative to the previous mean log price, so any price level works.
    previous = F.get("history", 0)
    lagged_blocks = [
        F.coalesce(F.get("history", lag), previous) for lag in range(_LAG_COUNT)
    ]
    lag_features = [block["level"] for block in lagged_blocks[1:]] + [
        block["floor"] for block in lagged_blocks
    ]
    return with_history.filter(previous.isNotNull()).select(
        "block_number",
        "ordinal",
        F.col("prices.mean").alias("actual_gas"),
        previous["mean"].alias("previous_gas"),
        previous["level"].alias("last_level"),
        (F.col("prices.level") - previous["level"]).alias("label"),
        array_to_vector(
            F.array(*(feature - previous["level"] for feature in lag_features))
        ).alias("features"),
    )


def forecast_gas_prices(
    transactions: DataFrame, train_fraction: float = 0.8
) -> DataFrame:
    """Train on the earliest `train_fraction` of blocks and forecast each remaining block.

    A few outlier bids can skew a block's mean while saying little about the next block. A ridge
    regression therefore predicts the more stable mean log price, from its lagged values and from
    lagged minimum prices, which track the base fee. The median residual against the actual mean is
    then added as a bias correction, since the median minimises absolute error.
    """
    log_price = F.log1p("gas_price_gwei")
    price_stats = F.struct(
        mean("gas_price_gwei").alias("mean"),
        mean(log_price.cast("decimal(18,12)")).alias("level"),
        F.min(log_price).alias("floor"),
    )
    block_stats = (
        get_gas_prices(transactions)
        .groupBy("block_number")
        .agg(price_stats.alias("prices"))
    )
    blocks, block_count = stage_with_metric(block_stats)
    train_count = math.ceil(Fraction(str(train_fraction)) * block_count)

    examples = stage(_build_lag_features(blocks))
    is_training = F.col("ordinal") <= train_count
    output_cols = ("block_number", "actual_gas", "previous_gas")
    if train_count < 2:
        naive_forecast = F.col("previous_gas").alias("predicted_gas")
        return examples.filter(~is_training).select(*output_cols, naive_forecast)

    model = LinearRegression(regParam=0.001, solver="normal").fit(
        examples.filter(is_training)
    )
    predictions = model.transform(examples)
    predicted_level = F.col("last_level") + F.col("prediction")
    # Rounding keeps the residuals low-cardinality, so the exact median needs little memory.
    residual = F.round(F.log1p("actual_gas") - predicted_level, 3)
    (median_residual,) = predictions.filter(is_training).agg(F.median(residual)).first()
    log_forecast = F.greatest(
        F.least(predicted_level + median_residual, F.lit(_MAX_LOG_PRICE)), F.lit(0.0)
    )
    return predictions.filter(~is_training).select(
        *output_cols, F.expm1(log_forecast).alias("predicted_gas")
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the forecast and a previous-block baseline."""
    return forecasts.agg(
        F.count("*").alias("block_count"),
        F.avg(F.abs(F.col("predicted_gas") - F.col("actual_gas"))).alias(
            "forecast_error"
        ),
        F.avg(F.abs(F.col("previous_gas") - F.col("actual_gas"))).alias(
            "previous_block_error"
        ),
    )
