"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the directory containing `labels.parquet`
and `benchmark.parquet`. All stages but the last preserve the input columns, including extra ones.
Null and empty texts are treated as clean, so only deduplication removes them. Null ids are passed
through, texts are not truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgertide.llm import decontamination, queries, secrets, simhash, toxicity
from ledgertide.plans.staging import release, stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity model on `docs` and drop the documents it classifies as toxic."""
    model = toxicity.train_toxicity_model(docs, queries.training_labels(spark, sf_dir))
    return toxicity.drop_toxic(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per SimHash cluster, the one with the smallest id, even if rows repeat."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or lightly edited."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars` for redacted texts. No rows are dropped."""
    model = secrets.train_secret_model(secrets.generate_training_samples(docs))
    redacted = secrets.redact_secrets(docs, model)
    new_length = F.when(
        F.col("text").contains(secrets.REDACTION_PLACEHOLDER), F.length("text")
    )
    return redacted.withColumn("n_chars", F.coalesce(new_length, "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    return queries.build_packed_chunks(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents.parquet`, materializing each stage's output as Parquet."""
    docs = queries.read_table(spark, sf_dir)
    for _, transform in STAGES:
        previous = docs
        docs = stage(transform(spark, docs, sf_dir))
        release(previous)
    return docs
