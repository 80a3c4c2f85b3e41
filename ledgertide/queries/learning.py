"""Queries that train models and run inference on the same source tables."""

from pyspark.sql import DataFrame, SparkSession

from ledgertide.jobs.scoring import train_and_score
from ledgertide.models import anomalies, gas_forecast, segments
from ledgertide.queries.defaults import resolve_output_dir
from ledgertide.sources.dataset import Dataset
from ledgertide.sources.tables import publish


def illicit_wallet_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on investigator labels, score every wallet, and save the model and its test metrics."""
    return train_and_score(Dataset(spark, data_dir), resolve_output_dir(spark, output))


def wallet_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign each wallet to a behavioural segment and publish the segment sizes and centroids."""
    segmentation = segments.segment_wallets(Dataset(spark, data_dir).transfers)
    publish(segmentation.segments, f"{resolve_output_dir(spark, output)}/segments")
    return segmentation.wallets


def gas_price_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast the mean gas price for the latest 20% of blocks and publish the error metrics."""
    forecasts = gas_forecast.forecast_gas_prices(Dataset(spark, data_dir).transactions)
    error_metrics = gas_forecast.forecast_errors(forecasts)
    publish(error_metrics, f"{resolve_output_dir(spark, output)}/forecast_errors")
    return forecasts


def transfer_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each transfer and report what drives it."""
    data = Dataset(spark, data_dir)
    return anomalies.compute_anomaly_scores(
        data.transfers, data.transactions, data.entities
    )
