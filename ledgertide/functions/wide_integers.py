"""Exact arithmetic on 256-bit integers, which exceed every Spark numeric type.

Values are split into 32-bit limbs. Each limb is summed independently with a regular aggregate, and
carries are propagated only once per group, when the total is converted to a decimal string.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

LIMB_COUNT = 8

_INTEGER_DECIMAL_TYPE = "decimal(38,0)"
# Totals are formatted in nine-digit groups; eleven groups fit the sum of 10^19 max uint256 values.
_GROUP_DIGITS = 9
_GROUP_COUNT = 11
_GROUP_BASE = 10**_GROUP_DIGITS


def split_into_limbs(word: Column | str) -> list[Column]:
    """Split 64 hex digits into limbs, least significant first, in a type that is safe to sum."""
    return [
        F.conv(F.substring(word, 57 - 8 * limb_index, 8), 16, 10).cast("decimal(18,0)")
        for limb_index in range(LIMB_COUNT)
    ]


def _limb_weights() -> Column:
    """Return the matrix of each limb's weight in each decimal digit group, one row per group."""
    rows = (
        ", ".join(
            str(2 ** (32 * limb_index) // _GROUP_BASE**group_index % _GROUP_BASE)
            for limb_index in range(LIMB_COUNT)
        )
        for group_index in range(_GROUP_COUNT)
    )
    return F.array(*(F.expr(f"array({row})") for row in rows))


def limbs_to_decimal_string(limb_values: Sequence[Column]) -> Column:
    """Convert limbs, each of which may exceed 32 bits, to a decimal string."""
    zero = F.lit(0).cast(_INTEGER_DECIMAL_TYPE)

    def prepend_digit_group(acc: Column, weights: Column) -> Column:
        products = F.zip_with(
            F.array(*limb_values), weights, lambda limb, weight: limb * weight
        )
        total = F.aggregate(products, acc["carry"], lambda left, right: left + right)
        group_value = total % _GROUP_BASE
        digits = F.lpad(group_value.cast("string"), _GROUP_DIGITS, "0")
        return F.struct(
            ((total - group_value) / _GROUP_BASE)
            .cast(_INTEGER_DECIMAL_TYPE)
            .alias("carry"),
            F.concat(digits, acc["text"]).alias("text"),
        )

    initial = F.struct(zero.alias("carry"), F.lit("").alias("text"))
    padded = F.aggregate(_limb_weights(), initial, prepend_digit_group)["text"]
    return F.regexp_replace(padded, r"\A0+(?=\d)", "")
