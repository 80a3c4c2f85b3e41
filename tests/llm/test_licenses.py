"""The licence notices in this file are synthetic test data and do not apply to the file itself."""

import random
import re

import pytest

from ledgertide.llm import queries
from ledgertide.llm.license_expressions import evaluate_postfix, to_postfix
from ledgertide.llm.licenses import COMMON_LICENSE_PHRASES, scan_licenses
from tests.builders import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_from_texts,
    save,
)

SPDX_TAG = "SPDX-License-Identifier:"


@pytest.mark.parametrize(
    ("line", "postfix"),
    [
        ("A OR B AND C", "a b c and or"),
        ("(A or B) AND C-1.0+ */", "a b or c-1.0+ and"),
        ("A AND B WITH X OR C. More text", "a b x with and c or"),
        ("A OR B OR ((C))) OR D", "a b or c or"),
    ],
)
def test_to_postfix_handles_precedence_parentheses_and_trailing_text(line, postfix):
    assert to_postfix(line) == postfix.split()


@pytest.mark.parametrize(
    "line",
    [
        "",
        "A OR",
        "OR A",
        "(A",
        "()",
        "(A OR B) WITH X",
        "A WITH (X)",
        "A WITH X WITH Y",
    ],
)
def test_rejects_malformed_expressions(line):
    with pytest.raises(ValueError):
        to_postfix(line)


def test_random_expressions_match_reference_evaluation():
    rng = random.Random(1)
    license_scores = {"a": 0.1, "b": 0.4, "c": 0.9}

    def generate_expression(depth: int) -> tuple[str, float]:
        if not depth:
            name = rng.choice("abc")
            with_exception = f"{name} WITH x", 0.25 + 0.75 * license_scores[name]
            return rng.choice([(name, license_scores[name]), with_exception])
        (left, left_score), (right, right_score) = generate_expression(
            depth - 1
        ), generate_expression(rng.randrange(depth))
        operator, combine = rng.choice([("AND", min), ("OR", max)])
        return f"({left} {operator} {right})", combine(left_score, right_score)

    for line, expected in map(generate_expression, [4] * 200):
        score, names = evaluate_postfix(to_postfix(line), license_scores.get)
        assert score == pytest.approx(expected) and names == set(line) & set("abc")


def test_scan_assigns_labels_and_scores(spark):
    cases = {
        f"// é {SPDX_TAG} MIT OR GPL-3.0-only\nAll rights reserved.": (
            ["all-rights-reserved", "gpl", "mit"],
            0.9,
        ),
        f"<!-- {SPDX_TAG} Apache-2.0 AND CC-BY-NC-SA-4.0 -->": (
            ["apache-2", "cc-by-nc"],
            0.1,
        ),
        f"{SPDX_TAG} GPL-2.0+ WITH Classpath-exception-2.0": (["gpl"], 0.55),
        f"{SPDX_TAG} CC0-1.0 {SPDX_TAG} LicenseRef-Own": (
            ["licenseref-own", "public-domain"],
            0.2,
        ),
        f"{SPDX_TAG} (MIT\n)": (["unreadable-tag"], 0.2),
        "All rights reserved. Under the MIT\n * License.": (
            ["all-rights-reserved", "mit"],
            0.9,
        ),
        "ALL RIGHTS RESERVED": (["all-rights-reserved"], 0.0),
        "Add an SPDX license identifier. Thunder the mit licenses.": ([], 0.5),
        None: ([], 0.5),
    }
    actual = values(
        scan_licenses(make_documents_from_texts(spark, cases)).orderBy("doc_id"),
        "labels",
        "score",
    )
    assert actual == [
        (labels, pytest.approx(score)) for labels, score in cases.values()
    ]


def test_phrase_positions_match_brute_force_search(spark, tmp_path):
    rng = random.Random(2)
    fragments = [
        *COMMON_LICENSE_PHRASES,
        "CC-BY_NC",
        "Apache License, Version 2.0",
        "cc by",
        *"éx  \n.`",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=20)) for _ in range(200)),
    ]
    results = collect_by_id(
        queries.license_scan(
            spark, save(tmp_path, documents=make_documents_from_texts(spark, texts))
        )
    )
    for doc_id, text in enumerate(texts):
        words = re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
        labels_by_position = {
            start: label
            for phrase, label in COMMON_LICENSE_PHRASES.items()
            for start in range(len(words))
            if words[start:][: phrase.count(" ") + 1] == phrase.encode().split()
        }
        first = min(labels_by_position, default=None)
        last = max(labels_by_position, default=None)
        labels = ",".join(sorted(set(labels_by_position.values())))
        assert results[doc_id][1:7] == (
            len(words),
            len(labels_by_position),
            first,
            last,
            labels,
            labels,
        )
