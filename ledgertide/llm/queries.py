"""Queries that run the corpus operators on a data directory and return compact output summaries.

The directory contains `documents.parquet`; some queries also need `labels.parquet` or
`benchmark.parquet`. Tokenizer files are loaded from `tokenizer_dir`, which defaults to the
TOKENIZER_DIR environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgertide.llm import (
    chat,
    decontamination,
    licenses,
    packing,
    quality,
    records,
    secrets,
    simhash,
    substrings,
    toxicity,
)
from ledgertide.plans.staging import scratch_folder

PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
RECORD_TOKENIZER = "byte_bpe_50k.json"
RECORD_END_ID = 2

# DuckDB SQL equivalent of `substring_dedup`.
SUBSTRING_DEDUP_SQL = r"""
WITH words AS MATERIALIZED (
    SELECT doc_id, unnest(found) AS word, generate_subscripts(found, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS found FROM documents)
), windows AS (
    SELECT *, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS run
    FROM words
), repeats AS (
    SELECT *, len(run) = 20
              AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS is_repeat
    FROM windows
), judged AS (
    SELECT *, bool_or(is_repeat) OVER (
        PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS is_removed
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return whether a document is in the 25% test split, whose labels are held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels that are not held out."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def _format_structs(structs: Column | str, *fields: str) -> Column:
    entries = F.transform(
        structs, lambda entry: F.concat_ws(":", *(entry[f] for f in fields))
    )
    return F.array_join(entries, ",")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts, a digest of the rule-based matches, and all spans."""
    documents = read_table(spark, data_dir)
    model = secrets.train_secret_model(secrets.generate_training_samples(documents))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def count_spans(kind: str) -> Column:
        return F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    rule_spans = _format_structs(
        filter_spans(*secrets.RULE_KINDS), "kind", "start", "end"
    )
    return secrets.find_secrets(documents, model).select(
        "doc_id",
        *map(count_spans, secrets.RULE_KINDS),
        F.sha2(rule_spans, 256).alias("base_sha256"),
        _format_structs("spans", "kind", "start", "end").alias("spans"),
        count_spans("random"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of duplicate words removed per document, and a digest of the rest."""
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return substrings.remove_repeated_passages(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_table(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format flat chat logs, parse them back, and hash the turns and the loss-mask text."""
    formatted = F.col("formatted")
    parsed_df = chat.format_chat_logs(turns).select(
        "conv_id",
        chat.parse_turns(formatted).alias("turns"),
        chat.extract_loss_text(formatted, F.col("loss_spans")).alias("trained"),
        F.length(formatted).cast("long").alias("formatted_chars"),
    )
    lines = F.transform("turns", lambda t: F.concat_ws("\n", t.role, t.text, F.lit("")))
    return parsed_df.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained without the held-out labels."""
    documents = read_table(spark, data_dir)
    model = toxicity.train_toxicity_model(documents, training_labels(spark, data_dir))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def build_packed_chunks(
    documents: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = True
) -> DataFrame:
    """Chunk and pack documents, returning each chunk's sequence position and token ID checksum."""
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    chunks = packing.chunk_documents(documents, tokenizer_path, PACKING_END_ID)
    metadata_cols = ["doc_id", "piece", "start", "length", "ids_crc32"]
    token_cols = ["ids"] * with_ids
    chunks = chunks.withColumn("ids_crc32", F.crc32("ids")).select(
        *metadata_cols, *token_cols
    )
    packed_chunks = packing.pack_chunks(chunks, packing.compute_shard_count(documents))
    return packed_chunks.select(*metadata_cols, "sequence_id", "offset", *token_cols)


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the layout of all documents in 4096-token sequences, without the token IDs."""
    return build_packed_chunks(
        read_table(spark, data_dir), tokenizer_dir, with_ids=False
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, listing matches as item:start:end:edits."""
    leaks = decontamination.find_benchmark_leaks(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return leaks.select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").cast("long").alias("n_items"),
        _format_structs("matches", "item_id", "start", "end", "edits").alias("matches"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and score, and the positions of common notices."""
    common_notices = F.filter(
        "notices", lambda notice: notice.found.isin(*licenses.COMMON_LICENSE_PHRASES)
    )
    common_labels = F.sort_array(F.array_distinct(F.flatten(common_notices["labels"])))
    return licenses.scan_licenses(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(common_notices).cast("long").alias("n_base"),
        F.array_min(common_notices["word"]).alias("first_word"),
        F.array_max(common_notices["word"]).alias("last_word"),
        F.array_join(common_labels, ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using `source` as the host."""
    return quality.evaluate_documents(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", F.lit(["too_short", "repetitive"])).alias(
            "base_failed"
        ),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "host",
        "host_failure_rate",
        "host_rejected",
    )


def token_records(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as binary records, then read them back and summarize each record."""
    output_dir = output or scratch_folder(spark, "records")
    tokenizer_path = get_tokenizer_path(RECORD_TOKENIZER, tokenizer_dir)
    records.write_records(
        read_table(spark, data_dir), output_dir, tokenizer_path, RECORD_END_ID
    )
    return records.read_records(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
