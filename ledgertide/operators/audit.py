"""Data quality checks for node deliveries and stored tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgertide.functions.chain import block_span, to_utc_date
from ledgertide.operators.blocks import (
    select_best_deliveries,
    complete,
    decode_transfers,
    delivery_block_number,
    flatten_transactions,
    parse_deliveries,
    readable,
)
from ledgertide.operators.transfers import filter_whale_transfers
from ledgertide.plans.joins import broadcast_if_small, skewed_join, union_by_name
from ledgertide.plans.staging import shared, stage, stage_with_metric
from ledgertide.settings import MAINNET_USDT, WHALE_THRESHOLD, Token

DELIVERY_KEY = ["block_number", "delivery_id"]


def summarize_ingestion(
    headers: DataFrame, transactions: DataFrame, transfers: DataFrame
) -> DataFrame:
    """Return row counts, including zeros, for each block present in any of the tables."""
    records = union_by_name(
        headers.select("block_number", F.lit(1).alias("header")),
        transactions.select("block_number", F.lit(1).alias("transaction")),
        transfers.select("block_number", F.lit(1).alias("transfer")),
    )
    return records.groupBy("block_number").agg(
        F.count("transaction").alias("tx_count"),
        F.count("transfer").alias("transfer_count"),
        (F.count("header") > 0).alias("has_header"),
    )


def recompute_delivery_counts(
    entries: DataFrame, transactions: DataFrame, transfers: DataFrame
) -> DataFrame:
    """Merge `count_delivery_records` entries into one row per delivery and recount its records."""
    records = union_by_name(
        entries,
        transactions.select(*DELIVERY_KEY, F.lit(1).alias("transaction")),
        transfers.select(*DELIVERY_KEY, F.lit(1).alias("transfer")),
    )
    delivery_counts = records.groupBy(*DELIVERY_KEY).agg(
        *(
            F.max(name).alias(name)
            for name in ("block_hash", "parent_hash", "block_time", "has_logs")
        ),
        *(
            F.sum(name).alias(name)
            for name in ("times_saved", "times_failed", "rows_saved")
        ),
        F.count("transaction").alias("tx_count"),
        F.count("transfer").alias("transfer_count"),
    )
    return delivery_counts.filter(F.isnotnull("times_saved"))


def count_delivery_records(
    parsed: DataFrame, transactions: DataFrame, transfers: DataFrame
) -> DataFrame:
    """Return one row per parsed delivery, with its header fields and record counts.

    An unreadable delivery counts as a failure for the requested block. If that block is also
    unknown, as for a corrupt line in a block dump, the delivery appears only in the rejects.
    """
    is_readable = F.isnotnull("block_number")
    header_columns = ("block_hash", "parent_hash", "block_time", "has_logs")
    entries = parsed.filter(delivery_block_number().isNotNull()).select(
        "delivery_id",
        *(F.when(is_readable, F.col(name)).alias(name) for name in header_columns),
        is_readable.cast("long").alias("times_saved"),
        (~is_readable).cast("long").alias("times_failed"),
        F.lit(0).alias("rows_saved"),
        delivery_block_number().alias("block_number"),
    )
    delivery_counts = recompute_delivery_counts(entries, transactions, transfers)
    return delivery_counts.withColumn(
        "rows_saved", F.col("tx_count") + F.col("transfer_count")
    )


def _pair_with_previous_block(blocks: DataFrame) -> DataFrame:
    """Pair each distinct `block_number` (`after`) with the next lower one present (`before`)."""
    spans = (
        blocks.distinct()
        .groupBy(block_span().alias("span"))
        .agg(F.sort_array(F.collect_list("block_number")).alias("blocks"))
    )
    intra_span_pairs = (
        spans.select("blocks", F.posexplode("blocks").alias("index", "after"))
        .filter(F.col("index") > 0)
        .select(F.get("blocks", F.col("index") - 1).alias("before"), "after")
    )
    # The unpartitioned window only reads each span's min and max, regardless of table size.
    span_bounds = spans.select(
        F.array_min("blocks").alias("after"), F.array_max("blocks").alias("last")
    )
    previous_block = F.lag("last").over(Window.orderBy("after"))
    return union_by_name(
        intra_span_pairs, span_bounds.select(previous_block.alias("before"), "after")
    )


def find_block_gaps(*tables: DataFrame) -> DataFrame:
    """Return the block ranges missing from all tables, between the lowest and highest block."""
    block_pairs = _pair_with_previous_block(
        union_by_name(*(table.select("block_number") for table in tables))
    )
    return block_pairs.select(
        (F.col("before") + 1).alias("first_missing"),
        (F.col("after") - 1).alias("last_missing"),
        (F.col("after") - F.col("before") - 1).alias("missing_count"),
    ).filter(F.col("missing_count") > 0)


def find_integrity_issues(
    headers: DataFrame,
    transactions: DataFrame,
    transfers: DataFrame,
    token: Token = MAINNET_USDT,
) -> DataFrame:
    """Return one row per block and issue type, with the number of records `affected`.

    - `repeated_transactions`, `repeated_transfers`: duplicates left by a restart.
    - `orphan_transfers`: transfers whose transaction is not stored.
    - `logs_suspect`: calls to the token in a block without transfers, whose logs were likely lost.
    - `no_header`: the block has records but no header.
    - `reorganised`: the next block's parent hash does not match this block's hash.
    """
    calls_token = (F.col("to_address") == token.contract.lower()).alias("calls_token")
    records = union_by_name(
        transactions.select("block_number", "tx_hash", "tx_index", calls_token),
        transfers.select("block_number", "tx_hash", "log_index"),
    )
    is_transaction = F.isnotnull("tx_index")
    duplicate_count = F.col("count") - 1
    counts_by_tx = (
        records.groupBy(*records.columns)
        .count()
        .groupBy("block_number", "tx_hash")
        .agg(
            F.count("tx_index").alias("transactions"),
            F.count("log_index").alias("transfers"),
            F.count_if("calls_token").alias("token_calls"),
            F.sum(F.when(is_transaction, duplicate_count)).alias("transaction_copies"),
            F.sum(F.when(~is_transaction, duplicate_count)).alias("transfer_copies"),
        )
    )
    check_inputs = union_by_name(
        counts_by_tx,
        headers.select("block_number", "block_hash"),
        headers.select(
            (F.col("block_number") - 1).alias("block_number"), "parent_hash"
        ),
    )
    checks = {
        "repeated_transactions": F.sum("transaction_copies"),
        "repeated_transfers": F.sum("transfer_copies"),
        "orphan_transfers": F.sum(
            F.when(F.col("transactions") == 0, F.col("transfers"))
        ),
        "logs_suspect": F.when(F.sum("transfers") == 0, F.sum("token_calls")),
        "no_header": (F.count("transfers") > 0) & (F.count("block_hash") == 0),
        "reorganised": F.max("block_hash") != F.max("parent_hash"),
    }
    return (
        check_inputs.groupBy("block_number")
        .agg(*(count.cast("long").alias(name) for name, count in checks.items()))
        .unpivot("block_number", list(checks), "finding", "affected")
        .filter(F.col("affected") > 0)
    )


def find_refetch_ranges(
    headers: DataFrame,
    transactions: DataFrame,
    transfers: DataFrame,
    token: Token = MAINNET_USDT,
) -> DataFrame:
    """Return the inclusive block ranges to refetch from the nodes, with their `reasons`.

    The ranges cover gaps and blocks with issues that compaction cannot fix. They never overlap.
    """
    gaps = find_block_gaps(headers, transactions, transfers)
    invalid_blocks = (
        find_integrity_issues(headers, transactions, transfers, token)
        .filter(~F.col("finding").startswith("repeated_"))
        .groupBy("block_number")
        .agg(
            F.array_join(F.sort_array(F.collect_list("finding")), ",").alias("reasons")
        )
    )
    return (
        gaps.select("first_missing", "last_missing", F.lit("missing"))
        .union(invalid_blocks.select("block_number", "block_number", "reasons"))
        .toDF("first_block", "last_block", "reasons")
    )


def compute_endpoint_health(deliveries: DataFrame) -> DataFrame:
    """Compute failure counts and lag from block time to arrival, per endpoint and UTC day."""
    is_readable = F.isnotnull("block_number")
    lag_seconds = F.when(
        is_readable, (F.unix_micros("received_at") - F.unix_micros("block_time")) / 1e6
    )
    return (
        parse_deliveries(deliveries, with_records=False)
        .groupBy("endpoint", to_utc_date("received_at").alias("day"))
        .agg(
            F.count("*").alias("deliveries"),
            F.count_if(~F.col("has_reply")).alias("no_reply"),
            F.count_if(F.col("has_reply") & ~is_readable).alias("unreadable"),
            F.count_if(is_readable & ~F.col("has_logs")).alias("logs_missing"),
            F.avg(lag_seconds).alias("avg_lag_seconds"),
            F.max(lag_seconds).alias("max_lag_seconds"),
        )
    )


def resolve_canonical_chain(deliveries: DataFrame) -> DataFrame:
    """Return every delivered block version with an `is_canonical` flag."""
    return resolve_canonical_versions(
        readable(parse_deliveries(deliveries, with_records=False))
    )


def resolve_canonical_versions(headers: DataFrame) -> DataFrame:
    """Flag each block version as canonical or not, given headers with a `delivery_id`.

    The canonical version at a height is the parent of the canonical block at the next height. If
    there is no next block, or its parent was never delivered, the latest delivery is used.

    Each version therefore points to the version that it would make canonical one height below.
    Heights with a single version or no successor are resolved from the start. Pointer jumping
    resolves the rest, taking log2(n) passes over only the forked heights for a fork of n blocks.
    """
    version_key = F.struct("block_number", "block_hash")
    versions = stage(
        headers.groupBy("block_number", "block_hash", "parent_hash")
        .agg(
            F.count("*").alias("delivery_count"),
            F.max("delivery_id").alias("last_delivery"),
        )
        .withColumn("version", version_key)
    )
    forked_heights = (
        versions.groupBy("block_number")
        .agg(
            F.count("*").alias("rivals"),
            F.max_by("version", "last_delivery").alias("latest"),
        )
        .filter(F.col("rivals") > 1)
    )
    child_links = versions.select(
        (F.col("block_number") - 1).alias("block_number"),
        F.col("parent_hash").alias("block_hash"),
        F.col("version").alias("picker"),
    )
    heights_with_forked_child = forked_heights.select(
        (F.col("block_number") - 1).alias("block_number"), F.lit(True).alias("is_open")
    )
    # A null `picker` marks a resolved pointer.
    pointers = (
        forked_heights.join(child_links, "block_number", "left")
        .join(versions, ["block_number", "block_hash"], "left")
        .join(heights_with_forked_child, "block_number", "left")
        .select(
            F.when(F.col("is_open"), F.col("picker")).alias("picker"),
            F.coalesce("version", "latest").alias("picked"),
        )
    )
    pointers, unresolved_count = stage_with_metric(pointers, F.count("picker"))
    while unresolved_count:
        first_hops = pointers.select("picker", F.col("picked").alias("via"))
        two_hops = first_hops.join(
            pointers.withColumnRenamed("picker", "via"), "via"
        ).drop("via")
        resolved = pointers.filter(F.isnull("picker"))
        pointers, unresolved_count = stage_with_metric(
            union_by_name(resolved, two_hops), F.count("picker")
        )

    canonical_versions = pointers.select("picked.block_number", "picked")
    return versions.join(canonical_versions, "block_number", "left").select(
        "block_number",
        "block_hash",
        "parent_hash",
        "delivery_count",
        F.coalesce(F.col("picked") == F.col("version"), F.lit(True)).alias(
            "is_canonical"
        ),
    )


def select_best_header_per_version(headers: DataFrame) -> DataFrame:
    """Return the header of each block version's best delivery, with an `is_canonical` flag."""
    join_keys = ["block_number", "block_hash"]
    canonical_flags = resolve_canonical_versions(headers).select(
        *join_keys, "is_canonical"
    )
    return select_best_deliveries(headers, "block_hash").join(
        canonical_flags, join_keys
    )


def diff_alerts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct alert in two versions of the alert table."""
    versions = {"alerts_before": before, "alerts_after": after}
    tagged_alerts = union_by_name(
        *(alerts.withColumn(name, F.lit(1)) for name, alerts in versions.items())
    )
    return tagged_alerts.groupBy(*before.columns).agg(
        *(F.count(name).alias(name) for name in versions)
    )


def check_alert_confirmations(
    deliveries: DataFrame,
    token: Token = MAINNET_USDT,
    threshold: float = WHALE_THRESHOLD,
) -> DataFrame:
    """Return each whale transfer in the deliveries with its alert count and confirmation status.

    Alerts are raised as a block arrives. `status` is `confirmed` if that block is canonical, and
    `moved` if it is not but the transaction made a whale transfer in a canonical block. It is
    `unknown` if the canonical block at that height, or one containing the transaction, was never
    delivered with logs. Otherwise it is `retracted`.
    """
    parsed = parse_deliveries(deliveries)
    alert_columns = ("block_number", "block_hash", "log_index", "tx_hash", "amount")
    versions = resolve_canonical_chain(deliveries).select("block_hash", "is_canonical")
    transfers = decode_transfers(parsed, token, "block_hash")
    alert_counts = (
        filter_whale_transfers(transfers, threshold).groupBy(*alert_columns).count()
    )
    alerts = shared(skewed_join(alert_counts, versions, "block_hash"))

    hashes_with_logs = complete(
        parse_deliveries(deliveries, with_records=False)
    ).select("block_hash")
    hashes_without_logs = stage(
        versions.filter("is_canonical").join(
            hashes_with_logs, "block_hash", "left_anti"
        )
    )
    blocks_without_logs = stage(
        readable(parsed).join(
            broadcast_if_small(hashes_without_logs), "block_hash", "left_semi"
        )
    )
    heights_without_logs = blocks_without_logs.select(
        "block_number", F.lit(True).alias("is_blind")
    ).distinct()
    txs_without_logs = flatten_transactions(blocks_without_logs).select(
        "tx_hash", F.lit(True).alias("is_unseen")
    )
    tx_flags = union_by_name(alerts, txs_without_logs).groupBy("tx_hash")
    tx_flags = tx_flags.agg(
        F.bool_or("is_canonical").alias("survives"), F.max("is_unseen").alias("may")
    )
    status = (
        F.when(F.col("is_canonical"), "confirmed")
        .when(F.col("survives"), "moved")
        .when(F.col("is_blind") | F.col("may"), "unknown")
        .otherwise("retracted")
    )
    enriched_alerts = skewed_join(alerts, tx_flags, "tx_hash").join(
        heights_without_logs, "block_number", "left"
    )
    return enriched_alerts.select(
        *alert_columns, F.col("count").alias("times_raised"), status.alias("status")
    )
