"""Training and batch scoring jobs for the wallet risk model."""

import uuid

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgertide.models import illicit
from ledgertide.sources.dataset import Dataset
from ledgertide.sources.tables import publish, read_published


def _build_features(data: Dataset) -> DataFrame:
    return illicit.build_wallet_features(
        data.transfers, data.transactions, data.entities
    )


def train_and_score(data: Dataset, folder: str) -> DataFrame:
    """Train a model, save it under `folder`, and return every wallet's score.

    The `illicit_model` table records the saved model's name and its evaluation metrics on the
    held-out wallets. Earlier models are kept.
    """
    result = illicit.train(_build_features(data), data.verdicts)
    model_name = f"illicit_model_{uuid.uuid4().hex}"
    result.model.save(f"{folder}/{model_name}")
    publish(
        result.quality.withColumn("saved_as", F.lit(model_name)),
        f"{folder}/illicit_model",
    )
    return result.scores


def score_with_saved_model(data: Dataset, folder: str) -> DataFrame:
    """Score every wallet with the latest model saved under `folder`, without retraining."""
    model_name = read_published(data.spark, f"{folder}/illicit_model").first().saved_as
    return illicit.score_wallets(
        LogisticRegressionModel.load(f"{folder}/{model_name}"), _build_features(data)
    )
