"""Skew-resistant ordered computations per key (prefix scans).

A window partitioned by wallet would sort an exchange's entire history in one task. Instead, each
key's rows are split into ordered chunks. Every chunk is aggregated to one summary row, a window
over those few summaries gives each chunk its initial state, and the chunks are then processed
in parallel.

`chunk_id` must be non-decreasing along `order`, and must bound both a key's rows per chunk and
the number of chunks. Use `block_span` when a key has one row per block, and `build_chunk_column`
when it has one row per transfer.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgertide.functions.chain import BLOCKS_PER_SPAN, block_span, floor_divide
from ledgertide.plans import kernels
from ledgertide.plans.joins import (
    is_broadcastable,
    get_shuffle_partitions,
    union_by_name,
)
from ledgertide.plans.ranking import top_per_group
from ledgertide.plans.staging import stage

# An aggregate function that can merge its own partial results (sum, min or max), and its input.
RunningAggregate = tuple[Callable[[str], Column], Column]

_MIN_CROWDED_ROWS = 100_000
_LOGS_PER_CHUNK = 2**15


def build_chunk_column(transfers: DataFrame) -> Column:
    """Build a chunk ID expression for any chain position, adapted to the skew in `transfers`.

    A chunk is normally a block span. A span with more rows than an average shuffle partition is
    split by block and then by log index range, so that even a burst from one wallet within a
    single block is spread across tasks.
    """
    if is_broadcastable(transfers):
        return block_span()
    num_partitions = get_shuffle_partitions(transfers)
    span_counts = transfers.rollup(block_span().alias("span")).count()
    top_counts = dict(span_counts.orderBy(F.desc("count")).take(num_partitions + 1))
    skew_threshold = max(top_counts.pop(None, 0) / num_partitions, _MIN_CROWDED_ROWS)
    skewed_spans = [
        span for span, count in top_counts.items() if count > skew_threshold
    ]

    chunks_per_block = 2**31 // _LOGS_PER_CHUNK
    chunk_offset = floor_divide(F.col("log_index"), _LOGS_PER_CHUNK)
    fine_chunk_id = F.col("block_number") * chunks_per_block + chunk_offset
    coarse_chunk_id = block_span() * BLOCKS_PER_SPAN * chunks_per_block
    return F.when(block_span().isin(skewed_spans), fine_chunk_id).otherwise(
        coarse_chunk_id
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    chunk_id: Column,
    order: Sequence[Column | str],
    **specs: RunningAggregate,
) -> DataFrame:
    """Add a per-key running aggregate for each keyword argument, including the current row."""
    chunked = df.withColumns(
        {"_chunk": chunk_id, **{name: spec[1] for name, spec in specs.items()}}
    )
    aggregates = {name: spec[0](name) for name, spec in specs.items()}

    preceding_chunks = (
        Window.partitionBy(*keys)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    initial_states = (
        chunked.groupBy(*keys, "_chunk")
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .withColumns(
            {name: value.over(preceding_chunks) for name, value in aggregates.items()}
        )
        .dropna(how="all", subset=list(specs))
        .withColumn("_opening", F.lit(True))
    )

    # Prepend each chunk's initial state as an extra row.
    running_window = (
        Window.partitionBy(*keys, "_chunk")
        .orderBy(F.asc_nulls_last("_opening"), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        union_by_name(chunked, initial_states)
        .withColumns(
            {name: value.over(running_window) for name, value in aggregates.items()}
        )
        .filter(F.isnull("_opening"))
        .drop("_chunk", "_opening")
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    chunk_id: Column,
    order: Sequence[str],
    name: str,
    *,
    forward: bool = False,
) -> DataFrame:
    """Join each left row to the nearest earlier right row by key, or the next one if `forward`.

    Both sides must have the `key` and `order` columns. The right row's non-key columns are added
    as the struct `name`, which is null if there is no match. Exact matches on `order` are
    excluded, and `right` must be unique on `key` and `order`.
    """
    value_columns = [column for column in right.columns if column not in (key, *order)]
    packed_right = right.select(
        key, *order, F.struct(*order, *value_columns).alias(name)
    )
    combined = union_by_name(left, packed_right).withColumn("_probe", F.isnull(name))

    direction = F.desc if forward else F.asc
    scan_order = [*map(direction, order), F.desc("_probe")]
    nearest = {name: (F.min if forward else F.max, F.col(name))}
    scanned = with_running_aggregates(
        combined, [key], -chunk_id if forward else chunk_id, scan_order, **nearest
    )
    return scanned.filter("_probe").drop("_probe")


def with_previous_values(
    df: DataFrame,
    keys: Sequence[str],
    chunk_id: Column,
    order: Sequence[str],
    value: str,
    length: int,
) -> DataFrame:
    """Add a `history` array of up to `length` preceding values per key, most recent first.

    `order` must be unique within a key, and `value` must not be null.
    """
    chunked = df.withColumn("_chunk", chunk_id)
    last_rows = top_per_group(chunked, [*keys, "_chunk"], [*map(F.desc, order)], length)
    tail = F.sort_array(F.collect_list(F.struct("place", value)))[value]
    # Chunks are never empty, so looking back `length` chunks is always enough.
    preceding_chunks = (
        Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(-length, -1)
    )
    preceding_tails = F.reverse(F.collect_list("_tail").over(preceding_chunks))
    initial_states = (
        last_rows.groupBy(*keys, "_chunk")
        .agg(tail.alias("_tail"))
        .select(
            *keys,
            "_chunk",
            F.slice(F.flatten(preceding_tails), 1, length).alias("_opening"),
        )
    )

    lookback_window = (
        Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(-length, -1)
    )
    chunk_history = F.reverse(F.collect_list(value).over(lookback_window))
    history = F.slice(F.concat(chunk_history, "_opening"), 1, length)
    return chunked.join(initial_states, [*keys, "_chunk"]).select(
        *df.columns, history.alias("history")
    )


def _compose_steps(
    steps: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    flagged = steps.withColumns(
        {
            "_opens": F.lag("_keep").over(window).isNull(),
            "_closes": F.lead("_keep").over(window).isNull(),
        }
    )
    schema = (
        StructType(list(flagged.schema)).add("_kept", "double").add("_added", "double")
    )
    return flagged.sortWithinPartitions(*keys, *order).mapInArrow(
        kernels.compose_steps, schema
    )


def with_linear_recurrence(
    df: DataFrame,
    keys: Sequence[str],
    chunk_id: Column,
    order: Sequence[str],
    name: str,
    keep: Column,
    add: Column,
) -> DataFrame:
    """Add the per-key state of the recurrence `x = keep * x + add` before each row, as `name`.

    The state starts at 0. Affine steps compose, so each chunk is summarized as a single step.
    """
    steps = df.withColumns({"_chunk": chunk_id, "_keep": keep, "_add": add})
    chunk_prefixes = stage(_compose_steps(steps, [*keys, "_chunk"], order))
    chunk_summaries = chunk_prefixes.filter("_closes").select(
        *keys,
        "_chunk",
        (F.col("_keep") * F.col("_kept")).alias("_keep"),
        (F.col("_keep") * F.col("_added") + F.col("_add")).alias("_add"),
    )
    initial_states = (
        _compose_steps(chunk_summaries, keys, ["_chunk"])
        .select(*keys, "_chunk", F.col("_added").alias("_opening"))
        .filter(F.col("_opening") != 0)
    )
    state = F.col("_kept") * F.zeroifnull("_opening") + F.col("_added")
    joined = chunk_prefixes.join(initial_states, [*keys, "_chunk"], "left")
    return joined.select(*df.columns, state.alias(name))


def with_overlapping_spans(df: DataFrame, lookback_blocks: int) -> DataFrame:
    """Add `span`, replicating each row into every later span starting within `lookback_blocks`.

    This lets a window that looks back `lookback_blocks` blocks be partitioned by `span`.
    Afterwards, drop the replicas by keeping only rows whose `span` equals their `block_span`.
    """
    last_span = floor_divide(F.col("block_number") + lookback_blocks, BLOCKS_PER_SPAN)
    return df.withColumn("span", F.explode(F.sequence(block_span(), last_span)))
