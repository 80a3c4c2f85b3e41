from datetime import date
from decimal import Decimal

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgertide.functions import amounts, chain, display, hexadecimal, wide_integers
from tests.builders import utc_datetime, values

few_examples = settings(max_examples=5, deadline=None, database=None)


def make_single_column_df(spark, items, arrow_type=None):
    return spark.createDataFrame(pa.table({"x": pa.array(items, arrow_type)}))


@few_examples
@given(st.lists(st.integers(0, 2**124 - 1), min_size=1, max_size=200))
@example([0, 1, 2**63, 2**64 - 1, 2**64, 2**124 - 1])
def test_decodes_wei_without_precision_loss(spark, numbers):
    hex_strings = [
        template.format(number)
        for number in numbers
        for template in ("0x{:x}", "0X{:064X}")
    ]
    eth_col = hexadecimal.scale_units(hexadecimal.hex_to_decimal_string("x"), 18, 18)
    decoded = values(
        make_single_column_df(spark, hex_strings)
        .filter(hexadecimal.is_quantity("x"))
        .select(eth_col)
    )
    assert decoded == [Decimal(f"{number}E-18") for number in numbers for _ in range(2)]


def test_is_quantity_rejects_malformed_and_oversized_values(spark):
    inputs = [
        None,
        "",
        "0x",
        "ff",
        "0x1zz",
        "0x-1",
        "0x1\n",
        " 0x1",
        hex(2**124),
        "0x" + "0" * 65,
    ]
    assert not any(
        values(
            make_single_column_df(spark, inputs).select(hexadecimal.is_quantity("x"))
        )
    )


def test_hex_to_long_returns_null_for_invalid_input(spark):
    inputs = ["0x10", "0X00Ff", "16", "0x", hex(2**70), None]
    numbers = values(
        make_single_column_df(spark, inputs).select(hexadecimal.hex_to_long("x"))
    )
    assert numbers == [16, 255, None, None, None, None]


def test_normalize_address_trims_whitespace_but_keeps_zero_width_characters(spark):
    inputs = ["\t 0xAB\r\n", "\u00a00xAB\u2003", "0xAB\u200b", " a  b ", "   "]
    normalized = values(
        make_single_column_df(spark, inputs).select(hexadecimal.normalize_address("x"))
    )
    assert normalized == ["0xab", "0xab", "0xab\u200b", "a  b", ""]


@few_examples
@given(st.lists(st.integers(0, 2**256 - 1), min_size=1, max_size=200))
@example([0])
@example([2**256 - 1] * 1000)
def test_uint256_sums_are_exact(spark, numbers):
    hex_df = make_single_column_df(spark, [f"{number:064x}" for number in numbers])
    limb_sums = hex_df.agg(*map(F.sum, wide_integers.split_into_limbs("x"))).toDF(
        *"abcdefgh"
    )
    total_col = wide_integers.limbs_to_decimal_string(
        [F.col(name) for name in limb_sums.columns]
    )
    assert values(limb_sums.select(total_col)) == [str(sum(numbers))]


@few_examples
@given(st.lists(st.decimals(0, 10**12, places=3), min_size=1, max_size=200))
@example(
    [
        Decimal("2.675"),
        Decimal("0.125"),
        Decimal("0.375"),
        Decimal("49999.999"),
        Decimal(0),
    ]
)
def test_format_usd_matches_float_rounding(spark, numbers):
    formatted = values(
        make_single_column_df(spark, numbers, pa.decimal128(38, 6)).select(
            display.format_usd("x")
        )
    )
    assert formatted == [f"${float(number):,.2f}" for number in numbers]


def test_mean_does_not_accumulate_floating_point_error(spark):
    df = make_single_column_df(spark, [Decimal("0.1")] * 3, pa.decimal128(38, 9))
    assert values(df.agg(amounts.mean("x"))) == [0.1]


def test_mean_handles_large_sums_and_empty_input(spark):
    df = make_single_column_df(
        spark, [Decimal(10**25), Decimal(3 * 10**25)], pa.decimal128(38, 9)
    )
    assert values(df.agg(amounts.mean("x"))) == [2e25]
    assert values(df.limit(0).agg(amounts.mean("x"), amounts.total("x"))) == [(None, 0)]


def test_to_utc_date_uses_utc_day_boundaries(spark):
    timestamps_df = make_single_column_df(
        spark, [utc_datetime(86_399.5), utc_datetime(86_400), utc_datetime(-1)]
    )
    expected = [date(1970, 1, 1), date(1970, 1, 2), date(1969, 12, 31)]
    assert values(timestamps_df.select(chain.to_utc_date("x"))) == expected
