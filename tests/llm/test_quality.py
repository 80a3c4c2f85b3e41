import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgertide.llm import quality, queries
from tests.builders import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_documents_from_texts,
    generate_text,
    save,
)


def reference_quality_metrics(text: str) -> tuple:
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_quality_metrics_match_reference(spark, tmp_path, sample_texts):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\na\r\na\n \n \na",
        "x " * 9,
        generate_text(8, 1),
        generate_text(8, 1),
    ]
    texts += sample_texts.values()
    actual = collect_by_id(
        queries.host_quality(
            spark, save(tmp_path, documents=make_documents_from_texts(spark, texts))
        )
    )
    for doc_id, text in enumerate(texts):
        assert actual[doc_id][1:7] == reference_quality_metrics(text or "")
        assert not (actual[doc_id].base_failed and actual[doc_id].kept)


def test_fit_beta_prior_recovers_parameters_with_skewed_host_sizes(spark):
    rng = np.random.default_rng(1)
    sizes = np.append(rng.integers(1, 30, 20_000), 10**7)
    failures = rng.binomial(sizes, rng.beta(2, 8, len(sizes)))
    hosts_df = spark.createDataFrame(
        pa.table({"documents": sizes, "failures": failures})
    )
    assert quality.fit_beta_prior(hosts_df) == pytest.approx((2, 8), rel=0.1)
    assert quality.fit_beta_prior(hosts_df.limit(1)) == (1, 1)


def test_rejects_large_host_but_keeps_small_host_with_same_failure_rate(spark):
    counts_by_host = {
        "https://www.Spam.example/a": (140, 70),
        "small": (2, 1),
        None: (50, 1),
        " ": (50, 1),
    }
    counts_by_host |= {f"fine{n}": (n % 4, 20) for n in range(40)}
    rows = [
        (0, text, host)
        for host, (bad_count, good_count) in counts_by_host.items()
        for text in ["buy now"] * bad_count + [generate_text(40, 1)] * good_count
    ]
    evaluated_df = quality.evaluate_documents(
        make_documents_df(spark, [*rows, (0, "ok", "http://spam.example/b")])
    )
    host_results = set(values(evaluated_df.filter("n_words = 40"), "host", "kept"))
    assert {host for host, kept in host_results if not kept} == {"spam.example"}
    assert {("small", True), (None, True)} < host_results
    assert values(evaluated_df.filter("n_words < 40").select("kept").distinct()) == [
        False
    ]
