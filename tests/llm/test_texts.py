"""Test the vectorized splitting and tokenization helpers against per-text reference results."""

from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from ledgertide.llm.columns import (
    deterministic_sample,
    extract_substrings,
    cumulative_sums,
)
from ledgertide.llm.queries import (
    PACKING_TOKENIZER,
    RECORD_TOKENIZER,
    get_tokenizer_path,
)
from ledgertide.llm.texts import TokenizedTexts, tokenize_normalized, slice_by_size
from ledgertide.llm.tokens import CachingEncoder
from tests.builders import values
from tests.llm.corpus import load_reference_encoder

TEXT_FRAGMENTS = [
    *"aB7 \n\t\r.,!'é́ \u0085 　\x1cΣ你\U0001f600",
    "'ll",
    "<|endoftext|>",
]
edge_case_text_lists = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=6
)


@settings(deadline=None, database=None)
@given(edge_case_text_lists)
def test_batch_tokenization_matches_per_text_split(texts):
    tokenized = TokenizedTexts(pa.array(["skipped", *texts], pa.string())[1:])
    actual_words = tokenized.vocabulary.take(tokenized.codes).to_pylist()
    expected = [
        (text_index, position, word.decode())
        for text_index, text in enumerate(texts)
        for position, word in enumerate(text.encode().split())
    ]
    assert (
        list(zip(tokenized.owner, tokenized.position, actual_words, strict=True))
        == expected
    )
    assert len(set(tokenized.hashes())) == len(set(actual_words))


def test_normalization_ignores_case_and_punctuation_and_splits_chinese():
    tokenized = tokenize_normalized(pa.array(["“STRASSE”—Straße, it’s 2x|你好"]))
    normalized_words = tokenized.vocabulary.take(tokenized.codes).to_pylist()
    assert normalized_words == ["strasse", "strasse", "it", "s", "2x", "你", "好"]


def test_slice_by_size_stays_near_limit_and_covers_all_items():
    sizes = np.array([4, 4, 4, 50, 0, 0, 1])
    assert [sizes[chunk].tolist() for chunk in slice_by_size(sizes, 8)] == [
        [4, 4],
        [4, 50],
        [0, 0, 1],
    ]


@cache
def encoders(name: str, cache_bytes: int):
    return CachingEncoder(
        Path(get_tokenizer_path(name)).read_text("utf-8"), cache_bytes
    ), load_reference_encoder(name)


def encode_texts(encoder: CachingEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=9)
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:])[:-1]]


@pytest.mark.parametrize("cache_bytes", [2_000, 2**20])
@pytest.mark.parametrize("name", [PACKING_TOKENIZER, RECORD_TOKENIZER])
@settings(deadline=None, database=None, max_examples=300)
@given(edge_case_text_lists)
def test_per_word_encoding_matches_reference_tokenizer(name, cache_bytes, texts):
    encoder, reference_encode = encoders(name, cache_bytes)
    assert encoder._splits
    assert encode_texts(encoder, texts) == [
        [*reference_encode(text), 9] for text in texts
    ]


def test_encoder_falls_back_to_whole_texts_when_per_word_encoding_is_unsupported():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(RECORD_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    text = "One, two.\nThree"
    assert encode_texts(CachingEncoder(tokenizer.to_str()), [text]) == [
        [*tokenizer.encode(text).ids, 9]
    ]


def test_cumulative_sums_handles_empty_short_and_long_arrays(spark):
    lengths = [0, 1, 511, 512, 513, 1500]
    arrays_df = spark.createDataFrame(
        pa.table({"numbers": [list(range(n)) for n in lengths]})
    )
    totals = values(arrays_df.select(cumulative_sums(F.col("numbers"))))
    assert totals == [list(accumulate(range(n))) for n in lengths]


def test_extract_substrings_indexes_by_code_point_and_preserves_byte_order_marks(spark):
    text = "\ufeffa\U0001f600\ufeffé"
    starts = [0, 2, 3, 4, 5]
    ends = [2, 3, 5, 1, 5]
    (substrings,) = values(
        spark.range(1).select(
            extract_substrings(F.lit(text), F.lit(starts), F.lit(ends))
        )
    )
    assert substrings == [
        text[start:end] for start, end in zip(starts, ends, strict=True)
    ]


def test_deterministic_sample_approximates_target_size_regardless_of_partitioning(
    spark,
):
    def sample_ids(num_rows: int, num_partitions: int) -> list[int]:
        return values(
            deterministic_sample(
                spark.range(0, num_rows, 1, num_partitions), F.col("id"), 500
            )
        )

    assert sample_ids(20_000, 1) == sample_ids(20_000, 7)
    assert 400 < len(sample_ids(20_000, 1)) < 600
    assert sample_ids(300, 2) == list(range(300))
