"""Behavioural segmentation of wallets by the count and volume of transfers sent and received."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgertide.operators.transfers import deduplicate_transfers, explode_legs
from ledgertide.plans.staging import stage_with_metric


class SegmentationResult(NamedTuple):
    wallets: DataFrame
    segments: DataFrame


def segment_wallets(
    transfers: DataFrame, segment_count: int = 8, seed: int = 1
) -> SegmentationResult:
    """Cluster wallets with k-means, and report each segment's size and centroid (`mean_point`).

    The features are each wallet's sent and received counts and totals. They span many orders of
    magnitude, so each is transformed with ln(1 + x) and then standardised across all wallets.
    """
    aggregations = {
        "sent_count": F.count_if("is_sender"),
        "received_count": F.count_if(~F.col("is_sender")),
        "usdt_sent": F.sum("sent"),
        "usdt_received": F.sum("received"),
    }
    log_features = [F.log1p(name) for name in aggregations]
    wallets, feature_stats = stage_with_metric(
        explode_legs(deduplicate_transfers(transfers))
        .groupBy("wallet_address")
        .agg(*(expr.alias(name) for name, expr in aggregations.items())),
        F.struct(
            *(
                F.struct(F.avg(feature), F.stddev_pop(feature))
                for feature in log_features
            )
        ),
    )
    scaled_features = [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(log_features, feature_stats, strict=True)
    ]

    if any(stddev for _, stddev in feature_stats):
        vectorized = wallets.withColumn(
            "features", array_to_vector(F.array(*scaled_features))
        )
        model = KMeans(k=segment_count, seed=seed, maxIter=100, tol=0.01).fit(
            vectorized
        )
        assignments = (
            model.setPredictionCol("segment_id").transform(vectorized).drop("features")
        )
    else:
        assignments = wallets.withColumn("segment_id", F.lit(0))
    segments = assignments.groupBy("segment_id").agg(
        F.count("*").alias("wallet_count"),
        F.array(*map(F.avg, scaled_features)).alias("mean_point"),
    )
    return SegmentationResult(assignments, segments)
