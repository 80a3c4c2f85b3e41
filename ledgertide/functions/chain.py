"""Column expressions for chain ordering, block ranges and timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered per-wallet processing is partitioned into spans of this many blocks (a few hours).
BLOCKS_PER_SPAN = 1024

# Sentinel log indexes that sort a block-level event before or after all logs in its block.
LOG_INDEX_LOWER_BOUND = -1
LOG_INDEX_UPPER_BOUND = 2**31 - 1

_MICROS_PER_DAY = 86_400_000_000


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Floor-divide integers without an intermediate cast to double."""
    return F.call_function("div", dividend - F.pmod(dividend, divisor), F.lit(divisor))


def position() -> Column:
    """Return a (block_number, log_index) struct that sorts transfers in chain order."""
    return F.struct("block_number", "log_index")


def block_span(block_col: str = "block_number") -> Column:
    """Return the index of the span of `BLOCKS_PER_SPAN` blocks that contains a block."""
    return floor_divide(F.col(block_col), BLOCKS_PER_SPAN)


def in_block_range(
    block: Column, first_block: int | None, last_block: int | None
) -> Column:
    """Check whether a block is in an inclusive range; None leaves that end unbounded."""
    condition = F.lit(True)
    if first_block is not None:
        condition &= block >= first_block
    if last_block is not None:
        condition &= block <= last_block
    return condition


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    epoch_days = floor_divide(F.unix_micros(timestamp), _MICROS_PER_DAY)
    return F.date_from_unix_date(epoch_days.cast("int"))
