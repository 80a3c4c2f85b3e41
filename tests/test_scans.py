"""Tests that compare chunked scans with unchunked per-key reference implementations."""

import math
import random
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgertide.plans import ranking, scans
from tests.builders import values
from tests.comparing import assert_rows_equal

_rng = random.Random(7)
# Rows are (key, time, value). The data is skewed toward one key, and some chunks are empty.
_TIMES = _rng.sample(range(600), 250)
ROWS = sorted((_rng.choice("aaaaaabbc"), time, _rng.randint(-9, 9)) for time in _TIMES)
ROWS.append(("lone", 5, 1))


def chunk_id_expr():
    return F.floor(F.col("time") / 16)


def table(spark, rows, columns=("key", "time", "value")):
    return spark.createDataFrame(
        pa.table(dict(zip(columns, zip(*rows, strict=True), strict=True)))
    )


def get_values_up_to(key, time):
    return [
        value
        for row_key, row_time, value in ROWS
        if row_key == key and row_time <= time
    ]


def test_running_aggregates(spark):
    aggregates = {"total": (F.sum, F.col("value")), "lowest": (F.min, F.col("value"))}
    result_df = scans.with_running_aggregates(
        table(spark, ROWS), ["key"], chunk_id_expr(), ["time"], **aggregates
    )
    expected = [
        (*row, sum(get_values_up_to(*row[:2])), min(get_values_up_to(*row[:2])))
        for row in ROWS
    ]
    assert_rows_equal(result_df.collect(), expected)


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join(spark, forward):
    left_rows = [
        (key, time)
        for key in ("a", "c", "lone", "unknown")
        for time in range(-5, 620, 5)
    ]

    def find_nearest_value(key, time):
        candidates = [
            (abs(row_time - time), value)
            for row_key, row_time, value in ROWS
            if row_key == key and row_time != time and (row_time > time) == forward
        ]
        return min(candidates)[1] if candidates else None

    join_inputs = table(spark, left_rows, ("key", "time")), table(spark, ROWS)
    joined_df = scans.as_of_join(
        *join_inputs, "key", chunk_id_expr(), ["time"], "fact", forward=forward
    )
    expected = [(*row, find_nearest_value(*row)) for row in left_rows]
    assert_rows_equal(values(joined_df, "key", "time", "fact.value"), expected)


@pytest.mark.parametrize("length", [1, 12])
def test_previous_values_span_chunk_boundaries(spark, length):
    result_df = scans.with_previous_values(
        table(spark, ROWS), ["key"], chunk_id_expr(), ["time"], "value", length
    )
    expected = [
        (key, time, get_values_up_to(key, time - 1)[::-1][:length])
        for key, time, _ in ROWS
    ]
    assert_rows_equal(values(result_df, "key", "time", "history"), expected)


def test_linear_recurrence_carries_state_across_chunks_and_arrow_batches(
    spark, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    coefficients = {"keep": F.abs("value") / 9, "add": F.col("value") * 1.0}
    result_df = scans.with_linear_recurrence(
        table(spark, ROWS), ["key"], chunk_id_expr(), ["time"], "x", **coefficients
    )

    def compute_state_before(key, time):
        x = 0.0
        for value in get_values_up_to(key, time - 1):
            x = abs(value) / 9 * x + value
        return x

    assert_rows_equal(
        result_df.collect(), [(*row, compute_state_before(*row[:2])) for row in ROWS]
    )


def test_order_statistics_with_ties_zeros_and_dense_bins(spark):
    groups = {
        "crowded": [100 + Decimal(_rng.randrange(50)) / 10**6 for _ in range(301)],
        "wide": [Decimal(10 ** _rng.randrange(18)) / 10**6 for _ in range(40)]
        + [Decimal(0)] * 9,
        "lone": [Decimal(0)],
        "one bin": [
            1024 + Decimal(_rng.randrange(2 * 10**6)) / 10**6 for _ in range(500)
        ],
    }
    rows = [(key, value) for key, group in groups.items() for value in group]
    percentiles = (1, 25, 50, 99, 100)
    positions = {
        f"p{percentile}": ranking.percentile_position(percentile)
        for percentile in percentiles
    }
    amounts_df = table(spark, rows, ("key", "value"))
    result_df = ranking.compute_order_statistics(
        amounts_df, "key", "value", **positions
    )
    expected = [
        (
            key,
            len(group),
            *(sorted(group)[math.ceil(p * len(group) / 100) - 1] for p in percentiles),
        )
        for key, group in groups.items()
    ]
    assert_rows_equal(result_df.collect(), expected)
