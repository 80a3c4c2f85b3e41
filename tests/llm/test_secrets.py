"""Tests for secret detection and redaction. All credentials in this file are fake."""

import hashlib
import random
import re
import string

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgertide.llm import queries, secrets
from tests.builders import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_from_texts,
    generate_text,
    save,
)

HEX_SECRET = "0123456789abcdef01234567"
FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
HIGH_ENTROPY_SECRET = "q7ZkP0xVb3RtY9wLm2NcH5sJ"

RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def reference_secret_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return secrets.train_secret_model(
        secrets.generate_training_samples(
            make_documents_from_texts(spark, [generate_text(300, 1)])
        )
    )


def test_rule_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(1)
    fragments = [*"=: '\"\né\U0001f600", "token", "API_key", "toKen", "abc", "AKIA"]
    fragments += [HEX_SECRET, HEX_SECRET[1:], FAKE_ACCESS_KEY]
    texts = [
        *EDGE_CASE_TEXTS,
        "token=token: abcdefgh",
        f'\U0001f600 Password" = "{HEX_SECRET}"',
        " ".join([HEX_SECRET] * 1200),
        *("".join(rng.choices(fragments, k=30)) for _ in range(200)),
    ]
    actual = collect_by_id(
        queries.secret_scan(
            spark, save(tmp_path, documents=make_documents_from_texts(spark, texts))
        )
    )
    for doc_id, text in enumerate(texts):
        spans = reference_secret_spans(text or "")
        formatted_spans = [":".join(map(str, span)) for span in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in RULES]
        digest = hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        assert actual[doc_id][1:5] == (*counts, digest)
        assert (
            re.findall(r"(?:assign|access|hex):\d+:\d+", actual[doc_id].spans)
            == formatted_spans
        )


def test_assignment_span_covers_full_match_but_only_value_is_redacted(spark, model):
    documents_df = make_documents_from_texts(
        spark, [f'\U0001f600 token = "{HEX_SECRET}"', f"{HEX_SECRET}api_key: hunter22"]
    )
    actual = collect_by_id(
        secrets.find_secrets(documents_df, model, min_log_ratio=float("inf"))
    )
    assert [span[:3] for span in actual[0].spans] == [
        ("assign", 2, 35),
        ("hex", 11, 35),
    ]
    assert [span[:3] for span in actual[1].spans] == [
        ("hex", 0, 25),
        ("assign", 24, 41),
    ]
    assert [span.value_start for span in actual[0].spans + actual[1].spans] == [
        11,
        11,
        0,
        33,
    ]
    redacted_df = secrets.redact_secrets(
        documents_df, model, min_log_ratio=float("inf")
    ).orderBy("doc_id")
    assert values(redacted_df, "text") == [
        '\U0001f600 token = "[REDACTED]"',
        "[REDACTED]pi_key: [REDACTED]",
    ]


def test_markov_model_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(2)
    alphanumeric = string.ascii_letters + string.digits
    alphabets = (
        alphanumeric,
        alphanumeric + "+/",
        alphanumeric + "-_",
        string.ascii_uppercase + string.digits,
    )
    keys = ["".join(rng.choices(rng.choice(alphabets), k=32)) for _ in range(400)]
    identifiers = {
        name
        for module in (F, pa, pytest, re)
        for name in dir(module)
        if len(name) >= 16
    }
    identifiers |= {
        "Donaudampfschifffahrt",
        "4000123412341234",
        "/usr/local/share/doc/python3",
    }

    def compute_flagged_rate(tokens) -> float:
        tokens_df = spark.createDataFrame(pa.table({"token": list(tokens)}))
        ratios = values(tokens_df.select(model.log_ratio(F.col("token"))))
        return sum(ratio >= secrets.MIN_LOG_RATIO for ratio in ratios) / len(ratios)

    assert len(identifiers) > 100
    assert compute_flagged_rate(keys) >= 0.95
    assert compute_flagged_rate(identifiers) <= 0.01


def test_markov_model_learns_from_training_labels(spark):
    rows = [("aaaa", True), ("bbbb", False), (None, True), ("", False), ("aaaa", None)]
    samples_df = spark.createDataFrame(rows, "sample string, is_secret boolean")
    log_ratio = secrets.train_secret_model(samples_df).log_ratio
    ((secret_score, non_secret_score),) = values(
        spark.range(1).select(log_ratio(F.lit("aaa")), log_ratio(F.lit("bbb")))
    )
    assert secret_score > 0 > non_secret_score
    assert set(secrets.train_secret_model(samples_df.limit(0)).log_ratios) == {0}


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, model):
    cases = {
        f'é token = "{HEX_SECRET}" and {HIGH_ENTROPY_SECRET}.': 'é token = "[REDACTED]" and [REDACTED].',
        f"{FAKE_ACCESS_KEY}{HEX_SECRET}": "[REDACTED]",
        f"{HEX_SECRET} \U0001f600 {HEX_SECRET}": "[REDACTED] \U0001f600 [REDACTED]",
        "password: short, getUserAccountBalance": "password: short, getUserAccountBalance",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    redacted_df = secrets.redact_secrets(
        make_documents_from_texts(spark, cases), model
    ).orderBy("doc_id")
    assert values(redacted_df, "text") == list(cases.values())


def test_find_secrets_plan_has_no_python_udf_or_shuffle(
    spark, model, sample_dir, capsys
):
    secrets.find_secrets(queries.read_table(spark, sample_dir), model).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
