"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PREFIX_SUM_CHUNK_SIZE = 512
_UTF32_BOM = b"\x00\x00\xfe\xff"


def sanitize_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def row_key() -> Column:
    """Return a 64-bit hash that distinguishes documents even with null or duplicate ids."""
    return F.xxhash64(F.col("doc_id").cast("long"), sanitize_text())


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`, avoiding per-element evaluation in lambdas."""
    return F.transform(F.array(value), func)[0]


def _exclusive_prefix_sums(values: Column, initial: Column) -> Column:
    def append_sum(acc: Column, value: Column) -> Column:
        return F.concat(acc, F.array(F.element_at(acc, -1) + value))

    return F.aggregate(values, F.array(initial).cast("array<long>"), append_sum)


def cumulative_sums(values: Column) -> Column:
    """Return the inclusive prefix sums of an integer array.

    Appending to an array copies it, so long arrays are summed in chunks to avoid quadratic work.
    """

    def split_into_chunks(array: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(array) + 1, F.lit(_PREFIX_SUM_CHUNK_SIZE))
        return F.transform(
            starts, lambda start: F.slice(array, start, _PREFIX_SUM_CHUNK_SIZE)
        )

    def sum_chunk(chunk: Column) -> Column:
        return F.aggregate(chunk, F.lit(0).cast("long"), lambda acc, x: acc + x)

    def accumulate_chunk(chunk: Column, offset: Column) -> Column:
        return F.slice(_exclusive_prefix_sums(chunk, offset), 2, _PREFIX_SUM_CHUNK_SIZE)

    def combine_chunks(chunks: Column) -> Column:
        offsets = F.slice(
            _exclusive_prefix_sums(F.transform(chunks, sum_chunk), F.lit(0)),
            1,
            F.size(chunks),
        )
        return F.flatten(F.zip_with(chunks, offsets, accumulate_chunk))

    return bind_once(bind_once(values, split_into_chunks), combine_chunks)


def extract_substrings(text: Column, starts: Column, ends: Column) -> Column:
    """Return the substring for each pair of code point offsets; empty if start is after end.

    Slices fixed-width UTF-32, since `substring` would rescan UTF-8 from the beginning each time.
    """

    def extract_all(utf32: Column) -> Column:
        def extract_span(start: Column, end: Column) -> Column:
            span_bytes = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_UTF32_BOM), span_bytes), "UTF-32")

        return F.zip_with(starts, ends, extract_span)

    return bind_once(F.encode(text, "UTF-32"), extract_all)


def deterministic_sample(df: DataFrame, key: Column, size: int) -> DataFrame:
    """Reproducibly sample about `size` rows by hashing `key`; return all rows if there are fewer."""
    return df.filter(
        F.pmod(F.xxhash64(key, F.lit("sample")), max(df.count(), 1)) < size
    )
