"""Rule-based quality filtering for documents and their source hosts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgertide.llm.texts import (
    TokenizedTexts,
    ranges_to_mask,
    compute_text_features,
    byte_membership_mask,
    mark_duplicates,
    to_struct_array,
    hash_windows,
)
from ledgertide.plans.joins import skewed_join
from ledgertide.plans.staging import stage

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 8

_METRICS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long,
    n_repeat_words long"""


@dataclass(frozen=True)
class QualityRules:
    """Per-document thresholds, and the failure rate above which a host is rejected."""

    min_words: int = 20
    max_repeat_word_percent: int = 30
    max_symbols_per_100_words: int = 10
    max_duplicate_line_percent: int = 30
    mean_word_chars: tuple[int, int] = (2, 15)
    max_host_failure_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        """Map each rule name to a condition that is true when a document's metrics fail it."""
        n_words, (min_chars, max_chars) = F.col("n_words"), self.mean_word_chars
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * F.col("n_repeat_words")
            > self.max_repeat_word_percent * n_words,
            "symbols": 100 * F.col("n_symbols")
            > self.max_symbols_per_100_words * n_words,
            "duplicate_lines": (
                100 * F.col("n_dup_lines")
                > self.max_duplicate_line_percent * F.col("n_lines")
            ),
            "word_length": ~F.col("word_chars").between(
                min_chars * n_words, max_chars * n_words
            ),
        }


DEFAULT_QUALITY_RULES = QualityRules()


def _count_lines(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))


def _compute_metrics(texts: pa.Array) -> pa.StructArray:
    words = TokenizedTexts(texts)
    whitespace_counts = np.diff(words.offsets) - words.total(words.ends - words.starts)
    symbol_positions = np.flatnonzero(byte_membership_mask(words.data, SYMBOLS))
    line_counts = [
        _count_lines(text) for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    n_lines, n_dup_lines = np.array(line_counts, np.int64).reshape(-1, 2).T

    window_starts = np.flatnonzero(words.fits(REPEAT_WINDOW_WORDS))
    window_hashes = hash_windows(
        words.hashes(), window_starts, REPEAT_WINDOW_WORDS
    ).view(np.int64)
    repeat_starts = window_starts[
        mark_duplicates(window_hashes + words.owner[window_starts])[0]
    ]
    return to_struct_array(
        n_words=words.counts,
        word_chars=pc.utf8_length(texts).to_numpy() - whitespace_counts,
        n_symbols=np.diff(np.searchsorted(symbol_positions, words.offsets)),
        n_lines=n_lines,
        n_dup_lines=n_dup_lines,
        n_repeat_words=words.total(
            ranges_to_mask(
                len(words), repeat_starts, repeat_starts + REPEAT_WINDOW_WORDS
            )
        ),
    )


def extract_host(column: str) -> Column:
    """Return the host of a URL or plain name, lowercased and without `www.`, or null if blank."""
    url_or_name = F.trim(F.col(column).cast("string"))
    host = F.lower(F.coalesce(F.try_parse_url(url_or_name, F.lit("HOST")), url_or_name))
    return F.nullif(F.regexp_replace(host, r"^www\.", ""), F.lit(""))


def fit_beta_prior(
    host_stats: DataFrame, max_weight: float = 1000
) -> tuple[float, float]:
    """Fit (alpha, beta) to per-host `failures` out of `documents` by the method of moments.

    Uses Kleinman's estimator, which corrects for the sampling variance of small hosts, with equal
    weights so that large hosts do not dominate. The prior's weight ranges from 2 to `max_weight`
    documents. Falls back to a uniform prior unless there are at least two comparable hosts.
    """
    failure_rate = F.col("failures") / F.col("documents")
    n_hosts, mean, variance, mean_inverse_size = host_stats.agg(
        F.count("*"),
        F.avg(failure_rate),
        F.var_samp(failure_rate),
        F.avg(1 / F.col("documents")),
    ).first()
    if n_hosts < 2 or mean_inverse_size == 1 or mean in (0, 1):
        return 1.0, 1.0
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
        1 - mean_inverse_size
    )
    weight = max(2, 1 / max(correlation, 1 / (max_weight + 1)) - 1)
    return mean * weight, (1 - mean) * weight


def evaluate_hosts(
    metrics_df: DataFrame, rules: QualityRules = DEFAULT_QUALITY_RULES
) -> DataFrame:
    """Aggregate `failed_rules` by `host` and flag the hosts to reject.

    Returns each host's `documents` count, its `failures` in total and per rule, and a
    `host_failure_rate` shrunk towards the mean across hosts. The shrinkage keeps a host from
    being rejected on the evidence of only a few bad pages.
    """
    rule_failure_counts = [
        F.count_if(F.array_contains("failed_rules", rule)).alias(rule)
        for rule in rules.failures()
    ]
    failure_count = F.count_if(F.size("failed_rules") > 0).alias("failures")
    host_stats = stage(
        metrics_df.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count("*").alias("documents"), failure_count, *rule_failure_counts)
    )
    alpha, beta = fit_beta_prior(host_stats)
    smoothed_rate = (F.col("failures") + alpha) / (F.col("documents") + alpha + beta)
    return host_stats.withColumns(
        {
            "host_failure_rate": smoothed_rate,
            "host_rejected": smoothed_rate > rules.max_host_failure_rate,
        }
    )


def evaluate_documents(
    documents: DataFrame,
    host_column: str = "source",
    rules: QualityRules = DEFAULT_QUALITY_RULES,
) -> DataFrame:
    """Compute metrics, and mark a document `kept` if it fails no rule and its host is not rejected.

    Returns `doc_id`, `host`, the metrics, `failed_rules`, `host_failure_rate`, `host_rejected`
    and `kept`. Words are split on ASCII whitespace. `n_dup_lines` counts non-blank lines that
    duplicate an earlier line, and `n_repeat_words` counts words covered by any 8-gram that occurs
    more than once in the text. Only the metrics are shuffled, never the text.

    A null or empty text has all-zero metrics and fails `too_short`. A document with a null or
    blank host is evaluated on the document rules only. Duplicate rows are counted separately, and
    other columns are dropped.
    """
    failed_rules = [
        F.when(condition, rule) for rule, condition in rules.failures().items()
    ]
    host = extract_host(host_column).alias("host")
    features_df = compute_text_features(
        documents, _compute_metrics, _METRICS_SCHEMA, "doc_id", host
    )
    metrics_df = stage(
        features_df.withColumn("failed_rules", F.array_compact(F.array(*failed_rules)))
    )
    hosts_df = evaluate_hosts(metrics_df, rules).select(
        "host", "host_failure_rate", "host_rejected"
    )
    return (
        skewed_join(metrics_df, hosts_df, "host", "left")
        .fillna({"host_rejected": False})
        .select(
            *metrics_df.columns,
            "host_failure_rate",
            "host_rejected",
            ((F.size("failed_rules") == 0) & ~F.col("host_rejected")).alias("kept"),
        )
    )
