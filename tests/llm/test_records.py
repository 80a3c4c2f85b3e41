import shutil
import zlib

import numpy as np
import pytest

from ledgertide.llm import queries, records
from tests.builders import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    load_reference_encoder,
    generate_text,
)

ROWS = [
    *enumerate(
        [*EDGE_CASE_TEXTS, *(generate_text(30, seed) for seed in range(120))], -5
    ),
    (None, "last"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("records") / "with space"
    tokenizer_path = queries.get_tokenizer_path(queries.RECORD_TOKENIZER)
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    records.write_records(
        make_documents_df(no_coalesce_session, ROWS),
        str(path),
        tokenizer_path,
        2,
        file_bytes=1500,
    )
    return path


@pytest.mark.parametrize("doc_id", [None, 0, -(2**63)])
@pytest.mark.parametrize("ids", [[], [0, 65_535], [65_536, 2**32 - 1]])
def test_frame_round_trips_and_detects_corruption(doc_id, ids):
    data = records.encode_frame(doc_id, np.array(ids, np.uint32))
    decoded_doc_id, decoded_ids = records.unframe(data)
    assert (decoded_doc_id, decoded_ids.tolist()) == (doc_id, ids)
    for offset in range(len(data)):
        flipped = data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :]
        for corrupted in (flipped, data[:offset]):
            with pytest.raises(records.CorruptRecordError):
                records.unframe(corrupted)


def test_files_can_be_read_sequentially_without_index(folder):
    actual, files = [], sorted(folder.glob("*.rec"))
    for file in files:
        data = file.read_bytes()
        while data:
            frame_size = int.from_bytes(data[:8], "little") + 16
            doc_id, ids = records.unframe(data[:frame_size])
            actual.append((doc_id, ids.tolist()))
            data = data[frame_size:]
    encode = load_reference_encoder(queries.RECORD_TOKENIZER)
    assert len(files) > 8
    assert actual == [(doc_id, [*encode(text), 2]) for doc_id, text in ROWS]


def test_shuffled_reads_return_same_records_in_deterministic_order(spark, folder):
    unshuffled, shuffled, same_seed, other_seed = (
        values(records.read_records(spark, str(folder), seed))
        for seed in (None, 1, 1, 2)
    )
    assert [row[0] for row in unshuffled] == [doc_id for doc_id, _ in ROWS]
    assert [row[1] for row in unshuffled[1:]] == np.cumsum(
        [row[2] for row in unshuffled[:-1]]
    ).tolist()
    assert unshuffled != shuffled == same_seed != other_seed
    assert sorted(shuffled, key=lambda row: row[1]) == unshuffled


def test_read_ignores_orphaned_files_and_raises_on_truncation(spark, folder, tmp_path):
    copy_dir = shutil.copytree(folder, tmp_path / "copy")
    # Simulate a corrupt file left behind by a failed task attempt.
    (copy_dir / "999999-0000-lost.rec").write_bytes(b"half a record")
    assert records.read_records(spark, str(copy_dir)).count() == len(ROWS)
    truncated_file = min(copy_dir.glob("*.rec"))
    truncated_file.write_bytes(truncated_file.read_bytes()[:-1])
    with pytest.raises(Exception, match="cut short"):
        records.read_records(spark, str(copy_dir)).collect()


def test_token_records_query_matches_reference_encoding(
    spark, sample_dir, sample_texts
):
    encode = load_reference_encoder(queries.RECORD_TOKENIZER)
    expected = []
    start = 0
    for doc_id, text in sorted(sample_texts.items()):
        ids = np.array([*encode(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(values(queries.token_records(spark, sample_dir))) == expected
