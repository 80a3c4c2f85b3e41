"""Common transformations of the transfers table used by the other operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgertide.functions.amounts import is_whale, usd_literal
from ledgertide.plans.staging import shared
from ledgertide.settings import WHALE_THRESHOLD

CHAIN_ORDER = ("block_number", "log_index")


def deduplicate_transfers(transfers: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate transfers, keeping `CHAIN_ORDER` and `columns` (default: addresses and amount).

    Rows with the same block number and log index are exact duplicates, so `distinct` is enough.
    It uses a hash aggregate where `dropDuplicates` would sort, and it removes duplicates before
    the shuffle. Apply filters before calling this, not after.
    """
    projected = transfers.select(
        *CHAIN_ORDER, *(columns or ("from_address", "to_address", "amount"))
    )
    return shared(projected.distinct())


def is_not_self_transfer() -> Column:
    """Return a predicate that is true when the sender and recipient differ."""
    return F.col("from_address") != F.col("to_address")


def payments(transfers: DataFrame) -> DataFrame:
    """Filter to transfers with a positive amount between different addresses."""
    return transfers.filter((F.col("amount") > 0) & is_not_self_transfer())


def filter_whale_transfers(
    transfers: DataFrame, threshold: float = WHALE_THRESHOLD
) -> DataFrame:
    """Filter to transfers of at least `threshold` dollars."""
    return transfers.filter(is_whale(threshold))


def explode_legs(transfers: DataFrame) -> DataFrame:
    """Explode each transfer into a sender leg and a recipient leg.

    Adds `wallet_address`, `counterparty`, `is_sender`, and the amount as `sent` or `received`
    with zero in the other.
    """
    is_sender = F.col("is_sender")

    def choose_by_leg(sender_value: Column, recipient_value: Column) -> Column:
        return F.when(is_sender, sender_value).otherwise(recipient_value)

    sender = F.col("from_address")
    recipient = F.col("to_address")
    amount = F.col("amount")
    legs = transfers.withColumn(
        "is_sender", F.explode(F.array(F.lit(True), F.lit(False)))
    )
    return legs.withColumns(
        {
            "wallet_address": choose_by_leg(sender, recipient),
            "counterparty": choose_by_leg(recipient, sender),
            "sent": choose_by_leg(amount, usd_literal(0)),
            "received": choose_by_leg(usd_literal(0), amount),
        }
    )


def is_countable_leg() -> Column:
    """Return a predicate matching one leg of a self-transfer and both legs of any other."""
    return F.col("is_sender") | is_not_self_transfer()


def explode_parties(df: DataFrame, *columns: str) -> DataFrame:
    """Explode sender and recipient into `wallet_address`, keeping `columns` and skipping nulls."""
    wallet = F.explode(F.array("from_address", "to_address")).alias("wallet_address")
    return df.select(*columns, wallet).filter(F.isnotnull("wallet_address"))


def compute_route_volumes(transfers: DataFrame) -> DataFrame:
    """Sum deduplicated payments into a `volume` per sender and recipient pair."""
    return (
        deduplicate_transfers(payments(transfers))
        .groupBy("from_address", "to_address")
        .agg(F.sum("amount").alias("volume"))
    )
