"""Job that fetches blocks from nodes into a landing directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgertide.plans.staging import stage_with_metric
from ledgertide.sources.landing import write_landing
from ledgertide.sources.nodes import Transport, request_blocks
from ledgertide.sources.tables import quarantine


def fetch_blocks(
    requests: DataFrame,
    endpoints: Sequence[str],
    transport: Transport,
    landing_dir: str,
    failures_path: str,
) -> DataFrame:
    """Fetch the requested blocks in parallel and write the raw responses to `landing_dir`.

    Blocks that fail on every endpoint are quarantined in `failures_path` without affecting others.
    Returns one row per block, with the endpoint that responded and the number of attempts.

    Raises ConnectionError if every requested block fails.
    """
    results, counts = stage_with_metric(
        request_blocks(requests, endpoints, transport),
        F.struct(F.count("*").alias("asked"), F.count("payload").alias("answered")),
    )
    if counts.answered < counts.asked:
        failed = results.filter(F.isnull("payload"))
        quarantine(failed.select("requested_block", "errors"), failures_path)
    if counts.asked and not counts.answered:
        raise ConnectionError(
            f"none of the {len(endpoints)} endpoints delivered any of the {counts.asked} blocks;"
            f" their errors are in {failures_path}"
        )
    write_landing(
        results.filter(F.isnotnull("payload")).drop("block_hash", "errors"), landing_dir
    )
    return results.select(
        F.col("requested_block").alias("block_number"),
        "endpoint",
        (F.size("errors") + F.isnotnull("endpoint").cast("int")).alias("attempts"),
        "block_hash",
        F.length("payload").alias("payload_length"),
    )
