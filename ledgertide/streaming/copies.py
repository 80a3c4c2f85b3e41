"""Deduplication of transfer streams, no matter how late the duplicates arrive."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgertide.operators.transfers import CHAIN_ORDER
from ledgertide.plans.staging import cached
from ledgertide.sources.tables import BLOCKS_PER_SMALL_BUCKET, BatchId, BlockTable
from ledgertide.streaming.running import for_each_batch


def for_each_deduplicated_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, BatchId], None],
    base_path: str,
    drain: bool,
) -> StreamingQuery:
    """Call `handler` with each batch's distinct rows whose key was not in an earlier batch.

    The key is `(block_number, log_index)`. Without a watermark, `dropDuplicates` would keep every
    key in the state store indefinitely, and it shuffles all duplicates of a row to one task. Here
    the keys are stored in a Parquet table under `base_path`, from which a batch reads only its own
    blocks, and duplicates are dropped before the shuffle.
    """
    key_schema = "block_number bigint, log_index int"
    seen_keys = BlockTable(
        stream.sparkSession, f"{base_path}/seen", key_schema, BLOCKS_PER_SMALL_BUCKET
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        new_df = batch_df.distinct().join(
            seen_keys.read_blocks(batch_df), list(CHAIN_ORDER), "left_anti"
        )
        with cached(new_df):
            # Commit the keys last, so that a replay after a failure treats the same rows as new.
            handler(new_df, batch_id)
            seen_keys.append(seen_keys.clustered(new_df.select(*CHAIN_ORDER)), batch_id)
        seen_keys.merge_fragments()

    return for_each_batch(stream, process_batch, f"{base_path}/_checkpoint", drain)
