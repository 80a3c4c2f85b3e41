"""Store token IDs as length-delimited, checksummed records, with an index for shuffled reads.

All numbers are little-endian. A `.rec` file is a sequence of frames:

    u64 length | u32 masked CRC-32 of the length | payload | u32 masked CRC-32 of the payload

A payload is `i64 doc_id | u8 1, or 0 for a null doc_id | u8 bytes per token (2 or 4) | token IDs`.
The sidecar `.idx` file has `u64 offset | u64 preceding token count` for each frame, plus a final
entry for the end of the file. The Parquet table `manifest` lists the files in order; any other
file in the directory is ignored.
"""

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgertide.llm.columns import row_key, sanitize_text
from ledgertide.llm.texts import SLICE_BYTES, slice_by_size, split_batches
from ledgertide.llm.tokens import ENCODING_SLICE_BYTES, EncodeFn, broadcast_encoder
from ledgertide.sources.folders import Folder

TARGET_FILE_BYTES = 256 * 2**20

_LENGTH_BYTES, _CHECKSUM_BYTES = 8, 4
_HEADER_FORMAT = "<q?B"
_CRC_MASK_DELTA = 0xA282EAD8

_MANIFEST_SCHEMA = "task int, part int, name string, records long, tokens long"

Record = tuple[int | None, np.ndarray]


class CorruptRecordError(ValueError):
    """Raised when a record file fails an integrity check."""


def masked_checksum(data: bytes) -> bytes:
    """Return a CRC-32, rotated and offset so it stays reliable on data with embedded checksums."""
    crc = zlib.crc32(data)
    masked = ((crc >> 15 | crc << 17) + _CRC_MASK_DELTA) & 0xFFFFFFFF
    return masked.to_bytes(_CHECKSUM_BYTES, "little")


def encode_frame(doc_id: int | None, token_ids: np.ndarray) -> bytes:
    """Serialize one document's token IDs as a frame."""
    width = 2 if token_ids.max(initial=0) < 2**16 else 4
    header = struct.pack(_HEADER_FORMAT, doc_id or 0, doc_id is not None, width)
    payload = header + token_ids.astype(f"<u{width}").tobytes()
    length = len(payload).to_bytes(_LENGTH_BYTES, "little")
    return b"".join(
        (length, masked_checksum(length), payload, masked_checksum(payload))
    )


def unframe(data: bytes) -> Record:
    """Invert `encode_frame`. Raises `CorruptRecordError` on a length or checksum mismatch."""
    length = data[:_LENGTH_BYTES]
    payload_offset = _LENGTH_BYTES + _CHECKSUM_BYTES
    payload = data[payload_offset:-_CHECKSUM_BYTES]
    if data[_LENGTH_BYTES:payload_offset] != masked_checksum(length):
        raise CorruptRecordError("a record's length does not match its checksum")
    if int.from_bytes(length, "little") != len(payload):
        raise CorruptRecordError("a record is cut short or does not match the index")
    if data[-_CHECKSUM_BYTES:] != masked_checksum(payload):
        raise CorruptRecordError("a record does not match its checksum")
    doc_id, has_id, width = struct.unpack_from(_HEADER_FORMAT, payload)
    token_ids = np.frombuffer(
        payload, f"<u{width}", offset=struct.calcsize(_HEADER_FORMAT)
    )
    return doc_id if has_id else None, token_ids


def _records(batches: Iterable[pa.RecordBatch], encode: EncodeFn) -> Iterator[Record]:
    for batch in split_batches(batches, ENCODING_SLICE_BYTES):
        token_ids, doc_offsets = encode(batch["text"])
        yield from zip(
            batch["doc_id"].to_pylist(),
            np.split(token_ids, doc_offsets[1:-1]),
            strict=True,
        )


def _write_files(
    batches: Iterable[pa.RecordBatch], encode: EncodeFn, uri: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    fs, directory = FileSystem.from_uri(uri)
    partition_id = TaskContext.get().partitionId()
    records = _records(batches, encode)
    for part, first_record in enumerate(records):
        # File names are unique per task attempt, so a retry never collides with a partial file.
        name = f"{partition_id:06d}-{part:04d}-{uuid.uuid4().hex}"
        index = [(0, 0)]
        with fs.open_output_stream(
            f"{directory}/{name}.rec", buffer_size=2**20
        ) as stream:
            for doc_id, token_ids in chain([first_record], records):
                offset, n_tokens = index[-1]
                index.append(
                    (
                        offset + stream.write(encode_frame(doc_id, token_ids)),
                        n_tokens + len(token_ids),
                    )
                )
                if index[-1][0] >= file_bytes:
                    break
        with fs.open_output_stream(f"{directory}/{name}.idx") as stream:
            stream.write(np.array(index, "<u8").tobytes())
        yield pa.record_batch(
            {
                "task": pa.array([partition_id], pa.int32()),
                "part": pa.array([part], pa.int32()),
                "name": [name],
                "records": [len(index) - 1],
                "tokens": [index[-1][1]],
            }
        )


def write_records(
    documents: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Write each document's token IDs, followed by `end_id`, as one record, ordered by `doc_id`.

    Each task tokenizes one `doc_id` range into files of about `file_bytes`. Spark commits the
    manifest last, listing only the files from successful task attempts. `output_dir` must be on a
    filesystem that pyarrow supports (local, HDFS, S3 or GCS), and must not contain a manifest yet.

    A null or empty text yields a record containing only `end_id`. Null `doc_id` values sort last,
    ties are broken by text hash, and duplicate rows are preserved. Other columns are dropped.
    Empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    target = Folder(spark, output_dir)
    target.make()
    encode = broadcast_encoder(spark, tokenizer_path, end_id)
    write_partition = partial(
        _write_files, encode=encode, uri=target.uri(), file_bytes=file_bytes
    )
    sort_keys = F.asc_nulls_last("doc_id"), "key"
    (
        documents.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
        .withColumn("key", row_key())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, _MANIFEST_SCHEMA)
        .write.parquet(f"{output_dir}/manifest")
    )


def _read_file(
    fs: FileSystem, path: str, token_offset: int, seed: int | None
) -> Iterator[pa.RecordBatch]:
    with fs.open_input_stream(f"{path}.idx") as stream:
        byte_offsets, token_starts = (
            np.frombuffer(stream.read(), "<i8").reshape(-1, 2).T
        )
    frame_sizes = np.diff(byte_offsets)
    read_order = np.arange(len(frame_sizes))
    if seed is not None:
        np.random.default_rng([seed, token_offset]).shuffle(read_order)
    with fs.open_input_file(f"{path}.rec") as file:
        for batch_slice in slice_by_size(frame_sizes[read_order], SLICE_BYTES):
            indices = read_order[batch_slice]
            if seed is None:
                reader = pa.BufferReader(
                    file.read_at(
                        frame_sizes[batch_slice].sum(), byte_offsets[batch_slice.start]
                    )
                )
                frames = map(reader.read, frame_sizes[batch_slice].tolist())
            else:
                frames = map(
                    file.read_at,
                    frame_sizes[indices].tolist(),
                    byte_offsets[indices].tolist(),
                )
            doc_ids, token_arrays = zip(*map(unframe, frames), strict=True)
            token_counts = np.array([len(token_ids) for token_ids in token_arrays])
            if (
                token_counts != token_starts[indices + 1] - token_starts[indices]
            ).any():
                raise CorruptRecordError(f"{path}.idx does not match its records")
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, pa.int64()),
                    "start": token_offset + token_starts[indices],
                    "n_tokens": token_counts,
                    "ids": [
                        token_ids.astype("<u4").tobytes() for token_ids in token_arrays
                    ],
                }
            )


def _read_files(
    batches: Iterable[pa.RecordBatch], uri: str, seed: int | None
) -> Iterator[pa.RecordBatch]:
    fs, directory = FileSystem.from_uri(uri)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        remaining = entry["records"]
        for record_batch in _read_file(
            fs, f"{directory}/{entry['name']}", entry["tokens_before"], seed
        ):
            remaining -= len(record_batch)
            yield record_batch
        if remaining:
            raise CorruptRecordError(f"{entry['name']}.idx does not match the manifest")


def read_records(
    spark: SparkSession, input_dir: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read the output of `write_records`, one task per file, and verify every checksum.

    Returns `doc_id`, `start` (the token count of all preceding records), `n_tokens` and `ids` as
    little-endian unsigned 32-bit integers. With a `shuffle_seed`, both the files and the records
    within each file are read in a reproducible random order, using the offsets in the index.
    """
    manifest = spark.read.parquet(f"{input_dir}/manifest")
    write_order = F.struct("task", "part")
    read_order = (
        write_order
        if shuffle_seed is None
        else F.xxhash64(write_order, F.lit(shuffle_seed))
    )
    files = manifest.withColumns(
        {
            "tokens_before": F.sum("tokens").over(Window.orderBy(write_order))
            - F.col("tokens"),
            "turn": F.row_number().over(Window.orderBy(read_order)) - 1,
        }
    )
    return files.repartitionById(max(1, manifest.count()), "turn").mapInArrow(
        partial(_read_files, uri=Folder(spark, input_dir).uri(), seed=shuffle_seed),
        "doc_id long, start long, n_tokens long, ids binary",
    )
