"""Unsupervised anomaly detection for transfers.

Implements the histogram-based outlier score (HBOS; Goldstein and Dengel, 2012). Each transfer has
a few binned features, the model is one histogram per feature, and the score is the sum of the
per-feature surprisals. Fitting takes a single aggregation, and each score can be attributed to
the feature that contributed most.
"""

import math
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgertide.operators.labels import filter_by_category, with_registry_fields
from ledgertide.operators.transfers import (
    CHAIN_ORDER,
    deduplicate_transfers,
    explode_parties,
)
from ledgertide.plans.joins import skewed_join
from ledgertide.plans.staging import shared, stage
from ledgertide.settings import RISKY_CATEGORIES

# Feature name -> bin -> fraction of all transfers in that bin.
Histograms = Mapping[str, Mapping[int, float]]

# Features are binned on log scales and clipped to this many bins on either side of zero.
_MAX_BIN = 32
_LOG_SCALE = 1000


def _quantized_log1p(col_name: str) -> Column:
    """Return ln(1 + x) as a scaled integer, so that sums do not depend on row order."""
    return F.floor(F.log1p(col_name) * _LOG_SCALE)


def _add_wallet_context(transfers: DataFrame, entities: DataFrame) -> DataFrame:
    wallet_stats = (
        explode_parties(transfers, "block_number", "size")
        .groupBy("wallet_address")
        .agg(
            F.struct(
                F.count("*").alias("transfers"),
                F.sum("size").alias("sizes"),
                (F.max("block_number") - F.min("block_number")).alias("lifetime"),
            ).alias("habits")
        )
    )
    risky_entities = filter_by_category(entities, RISKY_CATEGORIES)
    for address_col, role in (("from_address", "sender"), ("to_address", "recipient")):
        transfers = skewed_join(
            transfers, wallet_stats.toDF(address_col, role), address_col
        )
        transfers = with_registry_fields(
            transfers, risky_entities, address_col, **{f"{role}_risk": "category"}
        )
    return transfers


def _compute_gas_premiums(transactions: DataFrame) -> DataFrame:
    """Compute each transaction's log gas price minus the mean log gas price of its block."""
    log_price = F.max(_quantized_log1p("gas_price_gwei")).alias("bid")
    tx_prices = shared(transactions.groupBy("block_number", "tx_hash").agg(log_price))
    block_means = tx_prices.groupBy("block_number").agg(F.avg("bid").alias("usual"))
    premium = (F.col("bid") - F.col("usual")).alias("premium")
    return skewed_join(tx_prices, block_means, "block_number").select(
        "block_number", "tx_hash", premium
    )


def build_transfer_features(
    transfers: DataFrame, transactions: DataFrame, entities: DataFrame
) -> DataFrame:
    """Deduplicate transfers and add `traits`, a struct holding the bin of each feature."""
    deduplicated = deduplicate_transfers(
        transfers, "tx_hash", "from_address", "to_address", "amount"
    )
    enriched = _add_wallet_context(
        deduplicated.withColumn("size", _quantized_log1p("amount")), entities
    )
    enriched = enriched.join(
        _compute_gas_premiums(transactions), ["block_number", "tx_hash"], "left"
    )

    def amount_deviation(role: str) -> Column:
        """Return the log amount minus the mean log amount of the wallet's other transfers."""
        log_amount, stats = F.col("size"), F.col(role)
        return (
            log_amount
            - F.try_divide(stats["sizes"] - log_amount, stats["transfers"] - 1)
        ) / _LOG_SCALE

    features = {
        "amount": F.col("size") / _LOG_SCALE,
        "amount_for_sender": amount_deviation("sender"),
        "amount_for_recipient": amount_deviation("recipient"),
        "sender_lifetime": F.log10(F.col("sender.lifetime") + 1),
        "recipient_lifetime": F.log10(F.col("recipient.lifetime") + 1),
        "gas_premium": F.col("premium") * 2 / _LOG_SCALE,
        "risky_party": F.when(
            F.coalesce("sender_risk", "recipient_risk").isNotNull(), _MAX_BIN
        ),
    }
    bins = [
        F.greatest(
            F.least(F.rint(F.zeroifnull(value)), F.lit(_MAX_BIN)), F.lit(-_MAX_BIN)
        )
        .cast("int")
        .alias(name)
        for name, value in features.items()
    ]
    return enriched.select(*deduplicated.columns, F.struct(*bins).alias("traits"))


def fit_histograms(features: DataFrame) -> Histograms:
    """Fit a histogram of at most 65 bins to each feature from `build_transfer_features`."""
    unpivoted = features.select("traits.*").unpivot([], None, "trait", "bin")
    counts = defaultdict(dict)
    for feature, bin_number, count in (
        unpivoted.groupBy("trait", "bin").count().collect()
    ):
        counts[feature][bin_number] = count
    return {
        feature: {
            bin_number: count / sum(bin_counts.values())
            for bin_number, count in bin_counts.items()
        }
        for feature, bin_counts in counts.items()
    }


def _feature_surprisal(feature: str, histogram: Mapping[int, float]) -> Column:
    """Return the log ratio of the feature's peak bin frequency to that of the transfer's bin.

    Each bin is smoothed with its neighbours so that a value just outside a dense bin does not
    look rare. Empty regions get half the frequency of the rarest observed bin.
    """
    min_frequency = min(histogram.values(), default=1) / 2
    smoothed = [
        max(
            min_frequency,
            histogram.get(i, 0)
            + (histogram.get(i - 1, 0) + histogram.get(i + 1, 0)) / 4,
        )
        for i in range(-_MAX_BIN, _MAX_BIN + 1)
    ]
    surprisals = (math.log(max(smoothed) / frequency) for frequency in smoothed)
    lookup_table = F.expr(f"array({', '.join(f'{value}D' for value in surprisals)})")
    return F.get(lookup_table, F.col(f"traits.{feature}") + _MAX_BIN)


def score_transfers(features: DataFrame, histograms: Histograms) -> DataFrame:
    """Compute `anomaly_score` (0 if entirely typical) and its top contributor, `main_reason`."""
    feature_names = features.schema["traits"].dataType.names
    surprisals = [
        _feature_surprisal(name, histograms.get(name, {})) for name in feature_names
    ]
    max_surprisal = F.array_max("surprises")
    top_feature = F.element_at(
        F.lit(feature_names), F.array_position("surprises", max_surprisal).cast("int")
    )
    return features.withColumn("surprises", F.array(*surprisals)).select(
        *CHAIN_ORDER,
        "from_address",
        "to_address",
        "amount",
        sum(surprisals).alias("anomaly_score"),
        F.when(max_surprisal > 0, top_feature).alias("main_reason"),
    )


def compute_anomaly_scores(
    transfers: DataFrame, transactions: DataFrame, entities: DataFrame
) -> DataFrame:
    """Fit histograms on the transfers and score those same transfers."""
    features = stage(
        build_transfer_features(transfers, transactions, entities).drop("tx_hash")
    )
    return score_transfers(features, fit_histograms(features))
