"""The landing directory, where node responses are staged as JSON Lines for ingestion.

Each line is normally a delivery record wrapping the response (`schemas.DELIVERIES`). Any other
line is treated as a raw response. This supports block dumps from other tools and ensures that
malformed lines are quarantined rather than dropped.

Deliveries are partitioned by `block_bucket`, so block range reads can use partition pruning.
Files that other tools write elsewhere in the directory are always read.
"""

import math
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from ledgertide.functions.chain import floor_divide
from ledgertide.operators.blocks import delivery_block_number, parse_deliveries
from ledgertide.sources import schemas
from ledgertide.sources.folders import Folder
from ledgertide.sources.tables import BLOCKS_PER_BUCKET

# Spark's default format would truncate arrival timestamps to milliseconds.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_MAX_BATCH_BYTES = 256 * 2**30


def write_landing(deliveries_df: DataFrame, landing_dir: str) -> None:
    """Append deliveries to a landing directory, partitioned by their payload's block bucket."""
    bucket = floor_divide(delivery_block_number(), BLOCKS_PER_BUCKET).alias(
        "block_bucket"
    )
    bucketed_df = parse_deliveries(deliveries_df, "payload", with_records=False).select(
        "delivery_id", "requested_block", "endpoint", "received_at", "payload", bucket
    )
    writer = bucketed_df.write.mode("append").partitionBy("block_bucket")
    writer.json(landing_dir, timestampFormat=_TIMESTAMP_FORMAT)


def list_paths_in_range(
    spark: SparkSession, base_dir: str, first_block: int | None, last_block: int | None
) -> list[str]:
    """List the paths to read, pruning bucket partitions outside an inclusive block range."""
    min_bucket = -math.inf if first_block is None else first_block // BLOCKS_PER_BUCKET
    max_bucket = math.inf if last_block is None else last_block // BLOCKS_PER_BUCKET

    def may_overlap(name: str) -> bool:
        bucket_match = re.fullmatch(r"block_bucket=(\d+)", name)
        return bucket_match is None or min_bucket <= int(bucket_match[1]) <= max_bucket

    names = [name for name in Folder(spark, base_dir).names() if name[0] not in "_."]
    selected_paths = [f"{base_dir}/{name}" for name in names if may_overlap(name)]
    return [base_dir] if len(selected_paths) == len(names) else selected_paths


def as_deliveries(lines_df: DataFrame) -> DataFrame:
    """Parse lines from landing files into delivery records."""
    parsed_df = lines_df.select(
        "value",
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.inline(F.array(F.from_json("value", schemas.DELIVERIES))),
    )
    # Derive IDs for raw responses from the file modification time, so they are time-ordered like
    # the IDs of fetched responses.
    fallback_id = F.unix_millis("landed_at") * 1_000_000 + F.pmod(
        F.xxhash64("value"), 1_000_000
    )
    payload = F.when(F.isnull("delivery_id"), F.col("value")).otherwise(
        F.col("payload")
    )
    columns = {
        "delivery_id": F.coalesce("delivery_id", fallback_id),
        "payload": payload,
    }
    return parsed_df.withColumns(columns).drop("value", "landed_at")


def read_landing(
    spark: SparkSession,
    landing_dir: str,
    first_block: int | None = None,
    last_block: int | None = None,
) -> DataFrame:
    """Read deliveries from all files that may contain blocks in an inclusive range."""
    paths = list_paths_in_range(spark, landing_dir, first_block, last_block)
    return as_deliveries(spark.read.text(paths, recursiveFileLookup=True))


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader with bounded micro-batches to limit reprocessing after a restart."""
    if files_per_batch:
        return spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.option("maxBytesPerTrigger", _MAX_BATCH_BYTES)


def stream_landing(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream deliveries from a landing directory, which may be empty or not exist yet."""
    Folder(spark, landing_dir).make()
    lines_df = create_file_stream_reader(spark, files_per_batch).text(
        landing_dir, recursiveFileLookup=True
    )
    return as_deliveries(lines_df)
