"""Wallet risk scoring with a classifier trained on investigators' verdicts."""

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgertide.functions.amounts import is_whale, mean
from ledgertide.operators.labels import with_registry_fields
from ledgertide.operators.transfers import deduplicate_transfers, explode_legs
from ledgertide.plans.joins import union_by_name
from ledgertide.plans.staging import stage
from ledgertide.settings import RISKY_CATEGORIES

# Labelled wallets whose address ends in one of these digits (about 25%) form the test set.
TEST_SPLIT_DIGITS = ("0", "1", "2", "3")
_SCORE_DECIMALS = 5


class TrainingResult(NamedTuple):
    model: LogisticRegressionModel
    scores: DataFrame
    quality: DataFrame


def _fraction_where(condition: Column) -> Column:
    """Return the fraction of a wallet's transfers that satisfy `condition`."""
    return F.try_divide(F.count_if(condition), F.count("amount"))


def _behaviour_features() -> dict[str, Column]:
    amount = F.col("amount")
    is_sender = F.col("is_sender")
    counterparty_category = F.col("partner_category")
    total_sent = F.sum("sent")
    total_received = F.sum("received")
    magnitude_features = {
        "sent_count": F.count_if(is_sender),
        "received_count": F.count_if(~is_sender),
        "sent": total_sent,
        "received": total_received,
        "smallest": F.min(amount),
        "largest": F.max(amount),
        "lifetime_blocks": F.max("block_number") - F.min("block_number"),
        "transactions": F.count("gas_price_gwei"),
        "gas_price": mean("gas_price_gwei"),
        "eth_sent": F.sum("value_eth"),
        "fundings": F.count("is_funding"),
    }
    return {
        **{name: F.log1p(feature) for name, feature in magnitude_features.items()},
        "passed_on": F.try_divide(
            F.least(total_sent, total_received), F.greatest(total_sent, total_received)
        ),
        "zero_share": _fraction_where(amount == 0),
        "dust_share": _fraction_where(amount < 1),
        "whole_hundreds_share": _fraction_where((amount > 0) & (amount % 100 == 0)),
        "large_share": _fraction_where((amount >= 10_000) & ~is_whale()),
        "whale_share": _fraction_where(is_whale()),
        "risky_share": _fraction_where(counterparty_category.isin(*RISKY_CATEGORIES)),
        "deposit_share": _fraction_where(
            is_sender & (counterparty_category == "exchange")
        ),
        "withdrawal_share": _fraction_where(
            ~is_sender & (counterparty_category == "exchange")
        ),
        "listed_share": _fraction_where(F.isnotnull("partner_label")),
    }


def build_wallet_features(
    transfers: DataFrame, transactions: DataFrame, entities: DataFrame
) -> DataFrame:
    """Build a `features` array for every wallet in the transfers, using a single aggregation."""
    legs = with_registry_fields(
        explode_legs(deduplicate_transfers(transfers)),
        entities,
        "counterparty",
        partner_label="entity_label",
        partner_category="category",
    )
    distinct_transactions = transactions.drop("tx_hash").distinct()
    activity = union_by_name(
        legs,
        distinct_transactions.select(
            F.col("from_address").alias("wallet_address"), "value_eth", "gas_price_gwei"
        ),
        distinct_transactions.filter(F.col("value_eth") > 0).select(
            F.col("to_address").alias("wallet_address"), F.lit(True).alias("is_funding")
        ),
    )
    feature_cols = [
        F.zeroifnull(feature.cast("double"))
        for feature in _behaviour_features().values()
    ]
    return (
        activity.groupBy("wallet_address")
        .agg(
            F.count("amount").alias("transfers"),
            F.array(*feature_cols).alias("features"),
        )
        .filter(F.col("transfers") > 0)
        .drop("transfers")
    )


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return each wallet's latest non-null `verdict` from the `wallet_reviews` table."""
    return (
        reviews.filter(F.isnotnull("is_illicit"))
        .groupBy(F.lower("address").alias("wallet_address"))
        .agg(
            F.max_by("is_illicit", F.struct("reviewed_at", "review_id")).alias(
                "verdict"
            )
        )
    )


def _fit_classifier(labelled_wallets: DataFrame) -> LogisticRegressionModel:
    # Add one all-zero example per class as a prior, so the fit is defined when a class is missing.
    zero_features = F.array_repeat(F.lit(0.0), len(_behaviour_features()))
    prior_examples = labelled_wallets.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("double"), zero_features
    )
    examples = labelled_wallets.select(
        F.col("verdict").cast("double"), "features"
    ).union(prior_examples)
    estimator = LogisticRegression(
        labelCol="verdict", family="binomial", regParam=0.01, tol=1e-4
    )
    return estimator.fit(
        examples.withColumn("features", array_to_vector(F.col("features")))
    )


def score_wallets(model: LogisticRegressionModel, features: DataFrame) -> DataFrame:
    """Map `build_wallet_features` output to a 0-1 `illicit_score` via a trained or loaded model."""
    terms = (F.get("features", i) * float(w) for i, w in enumerate(model.coefficients))
    score = F.round(
        1 / (1 + F.exp(-sum(terms, F.lit(model.intercept)))), _SCORE_DECIMALS
    )
    return features.withColumn("illicit_score", score).drop("features")


def evaluate_ranking(scores: DataFrame) -> DataFrame:
    """Return one row with the number of labelled wallets per class and the ROC AUC."""
    # Scores are rounded, which bounds the number of rows in the unpartitioned window.
    counts_by_score = scores.groupBy("illicit_score").agg(
        F.count_if("verdict").alias("illicit"),
        F.count_if(~F.col("verdict")).alias("clean"),
    )
    negatives_below = (
        F.sum("clean").over(Window.orderBy("illicit_score")) - F.col("clean") / 2
    )
    pair_count = F.sum("illicit").cast("double") * F.sum("clean")
    return counts_by_score.withColumn("outranked", negatives_below).agg(
        F.zeroifnull(F.sum("illicit")).alias("illicit_wallets"),
        F.zeroifnull(F.sum("clean")).alias("clean_wallets"),
        F.try_divide(F.sum(F.col("illicit") * F.col("outranked")), pair_count).alias(
            "area_under_roc"
        ),
    )


def train(features: DataFrame, reviews: DataFrame) -> TrainingResult:
    """Fit a logistic regression, score every wallet, and evaluate on the held-out test set."""
    data_split = (
        F.when(F.isnull("verdict"), "unlabelled")
        .when(F.substring("wallet_address", -1, 1).isin(*TEST_SPLIT_DIGITS), "test")
        .otherwise("train")
    )
    with_verdicts = features.join(
        get_latest_verdicts(reviews), "wallet_address", "left"
    )
    wallets = stage(with_verdicts.withColumn("data_split", data_split))
    model = _fit_classifier(wallets.filter(F.col("data_split") == "train"))
    scores = score_wallets(model, wallets)
    return TrainingResult(
        model, scores, evaluate_ranking(scores.filter(F.col("data_split") == "test"))
    )
