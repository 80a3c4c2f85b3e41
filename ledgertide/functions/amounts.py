"""Monetary sums and means that are deterministic regardless of partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgertide.settings import WHALE_THRESHOLD


def usd_literal(value: float | str) -> Column:
    """Return a USD literal in the stored amount type, so comparisons are exact and pushed down."""
    return F.lit(str(value)).cast("decimal(38,6)")


def is_whale(threshold: float = WHALE_THRESHOLD) -> Column:
    """Check whether a transfer's unrounded amount is at or above the threshold."""
    return F.col("amount") >= usd_literal(threshold)


def total(column: Column | str) -> Column:
    """Return the exact sum, or zero if there are no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def safe_divide(decimal_sum: Column, count: Column) -> Column:
    """Divide a decimal sum by a count, returning a double, or null if the count is zero.

    Dividing before casting maps equal means to equal doubles, which preserves ties in rankings.
    Sums of 10^20 or more overflow decimal(38,18) and fall back to double division.
    """
    quotient = F.try_divide(decimal_sum.try_cast("decimal(38,18)"), count)
    return F.coalesce(
        quotient.cast("double"), F.try_divide(decimal_sum.cast("double"), count)
    )


def mean(column: Column | str) -> Column:
    """Return the mean of a decimal column as a double."""
    return safe_divide(F.sum(column), F.count(column))
