import math
import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgertide.llm import packing, queries
from tests.builders import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_from_texts,
    load_reference_encoder,
    generate_text,
)


@settings(deadline=None, database=None)
@given(
    st.integers(1, 40).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_packer_always_selects_best_fit_bin(case):
    capacity, sizes = case
    packer = packing.BestFitPacker(capacity)
    bin_usage = defaultdict(int)
    for size in sizes:
        best_fit_usage = max(
            (used for used in bin_usage.values() if used + size <= capacity), default=0
        )
        bin_id, offset = packer.place(size)
        assert offset == bin_usage[bin_id] == best_fit_usage
        bin_usage[bin_id] += size


def test_sample_packing_is_contiguous_and_near_optimal(spark, sample_dir, sample_texts):
    encode = load_reference_encoder(queries.PACKING_TOKENIZER)
    expected = []
    for doc_id, text in sample_texts.items():
        token_ids = np.array([*encode(text), 1], "<u4")
        for chunk_index, start in enumerate(range(0, len(token_ids), 4096)):
            chunk = token_ids[start : start + 4096]
            expected.append((doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk)))
    chunks = queries.best_fit_packing(spark, sample_dir).collect()
    assert sorted(row[:5] for row in chunks) == sorted(expected)

    sequence_lengths = defaultdict(int)
    for row in sorted(chunks, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) == 4096
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths.values()) / 4096) + 1


def test_documents_round_trip_through_sharded_packing(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 31,
        "a " * 32,
        *(generate_text(n % 25, n) for n in range(150)),
    ]
    tokenizer_path = queries.get_tokenizer_path(queries.PACKING_TOKENIZER)
    chunks = packing.chunk_documents(
        make_documents_from_texts(spark, texts), tokenizer_path, end_id=1, capacity=32
    ).cache()
    packed = packing.pack_chunks(chunks, shards=3, capacity=32)
    sequences = dict(values(packing.assemble_sequences(packed), "sequence_id", "ids"))
    assert max(map(len, sequences.values())) == 32 * 4

    reconstructed = defaultdict(list)
    rows = sorted(packed.collect())
    for row in rows:
        sequence = np.frombuffer(sequences[row.sequence_id], "<u4")
        reconstructed[row.doc_id] += sequence[
            row.offset : row.offset + row.length
        ].tolist()
    encode = load_reference_encoder(queries.PACKING_TOKENIZER)
    assert reconstructed == {
        doc_id: [*encode(text), 1] for doc_id, text in enumerate(texts)
    }
    assert sorted(packing.pack_chunks(chunks.repartition(5), 3, 32).collect()) == rows
    chunks.unpersist()


def test_downstream_filter_or_sort_does_not_change_layout(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    chunks = spark.range(200).selectExpr("id AS doc_id", "1 + id * 37 % 50 AS length")
    packed = packing.pack_chunks(chunks, shards=2, capacity=50)
    layout = sorted(packed.collect())
    assert packed.filter("doc_id % 3 = 0").orderBy("doc_id").collect() == layout[::3]
    assert len({(row.sequence_id, row.offset) for row in layout}) == 200
