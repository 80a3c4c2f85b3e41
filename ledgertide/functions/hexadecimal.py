"""Validation, normalization and decoding of the hex strings returned by nodes.

`expr` is a column name or any SQL expression, such as `get(topics, 1)`.

The validators run several times for every on-chain record. They slice strings as bytes and check
the digits with `unhex`, which is several times faster than character counting and regex matching.
They are written as SQL strings because streaming jobs rebuild them for every micro-batch, and a
SQL string takes only one call to the JVM.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The lookbehind keeps matching linear-time on long pasted input with internal runs of whitespace.
_SURROUNDING_WHITESPACE_PATTERN = r"(?U)\A\s+|(?<!\s)\s++\z"


def _byte_substring_sql(expr: str, start: int, length: int | str) -> str:
    return f"string(substring(binary({expr}), {start}, {length}))"


def _hex_digits_sql(expr: str) -> str:
    return _byte_substring_sql(expr, 3, 64)


def _padded_digits_sql(expr: str) -> str:
    return f"lpad({_hex_digits_sql(expr)}, 64, '0')"


def _fits_digits_sql(expr: str, max_digits: int) -> str:
    """Build a SQL predicate for a hex value having at most `max_digits` significant digits."""
    leading_digits = _byte_substring_sql(
        expr, 3, f"octet_length({expr}) - {2 + max_digits}"
    )
    return f"startswith(repeat('0', 64), {leading_digits})"


def _is_hex_sql(expr: str) -> str:
    has_prefix = f"startswith({expr}, '0x') OR startswith({expr}, '0X')"
    return f"({has_prefix}) AND unhex({_hex_digits_sql(expr)}) IS NOT NULL"


def is_address(expr: str) -> Column:
    """Check for `0x` followed by 40 hex digits. Like all validators here, false for null."""
    return F.expr(f"octet_length({expr}) = 42 AND {_is_hex_sql(expr)}")


def is_word(expr: str) -> Column:
    """Check for `0x` followed by a full 32-byte word."""
    return F.expr(f"octet_length({expr}) = 66 AND {_is_hex_sql(expr)}")


def is_hash(expr: str) -> Column:
    """Check for 64 hex digits, with or without the `0x` prefix."""
    return is_word(expr) | F.expr(
        f"octet_length({expr}) = 64 AND unhex({expr}) IS NOT NULL"
    )


def is_uint256(expr: str) -> Column:
    """Check for `0x` followed by 1 to 64 hex digits."""
    length = f"octet_length({expr})"
    return F.expr(f"{length} > 2 AND {length} <= 66 AND {_is_hex_sql(expr)}")


def is_quantity(expr: str) -> Column:
    """Check for a hex uint256 below 2^124, which fits in a 38-digit decimal."""
    return is_uint256(expr) & F.expr(_fits_digits_sql(expr, 31))


def normalize_hash(expr: str) -> Column:
    """Normalize a valid hash to lowercase with a `0x` prefix."""
    return F.expr(f"lower(if(octet_length({expr}) = 64, concat('0x', {expr}), {expr}))")


def topic_to_address(expr: str) -> Column:
    """Extract the address from the last 20 bytes of a log topic."""
    return F.expr(f"concat('0x', lower({_byte_substring_sql(expr, -40, 40)}))")


def hex_to_long(expr: str) -> Column:
    """Parse a `0x` number below 2^60, such as a block number or timestamp; null otherwise."""
    digits = F.regexp_extract(F.expr(expr), r"\A0[xX]0*(\p{XDigit}{1,15})\z", 1)
    return F.conv(digits, 16, 10).cast("long")


def to_padded_hex_digits(expr: str) -> Column:
    """Return the hex digits of a `0x` number of up to 256 bits, left-padded with zeros to 64."""
    return F.expr(_padded_digits_sql(expr))


def hex_to_decimal_string(expr: str) -> Column:
    """Convert hex that passes `is_quantity` to a decimal string; undefined for other input.

    `conv` is limited to 64 bits (about 18 ETH in wei), so larger values are converted as high and
    low halves and recombined.
    """
    low = f"conv({_byte_substring_sql(_hex_digits_sql(expr), -16, 16)}, 16, 10)"
    high = f"conv({_byte_substring_sql(_padded_digits_sql(expr), 34, 15)}, 16, 10)"
    combined = (
        f"CAST({high} AS DECIMAL(19, 0)) * {2**64} + CAST({low} AS DECIMAL(20, 0))"
    )
    return F.expr(f"if({_fits_digits_sql(expr, 16)}, {low}, string({combined}))")


def scale_units(digits: Column, decimals: Column | int, scale: int) -> Column:
    """Return `digits / 10^decimals` as decimal(38, scale), or null on overflow.

    Uses a scientific-notation string because decimal division would keep only six decimal places.
    """
    scientific = F.concat(digits, F.lit("E-"), F.lit(decimals).cast("string"))
    return scientific.try_cast(f"decimal(38,{scale})")


def normalize_address(raw_address: Column | str) -> Column:
    """Lowercase a column of user-entered addresses and trim surrounding whitespace."""
    return F.regexp_replace(F.lower(raw_address), _SURROUNDING_WHITESPACE_PATTERN, "")


def address_literal(raw_address: str) -> Column:
    """Return a normalized address literal that Spark can constant-fold and push down."""
    return normalize_address(F.lit(raw_address))
