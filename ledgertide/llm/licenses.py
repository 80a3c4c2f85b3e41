"""Detect license notices and SPDX tags in a single Aho-Corasick pass over each text."""

import re
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import islice

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgertide.llm.license_expressions import evaluate_postfix, to_postfix
from ledgertide.llm.texts import ASCII_NON_ALPHANUMERIC, compute_text_features

# Notice phrases mapped to license labels. Matching ignores case and punctuation between words.
COMMON_LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
LICENSE_PHRASES = {
    **COMMON_LICENSE_PHRASES,
    "under the mit licence": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache org licenses license 2 0": "apache-2",
    "redistribution and use in source and binary forms": "bsd",
    "under the bsd license": "bsd",
    "under the isc license": "isc",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu library general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "cc by 3 0": "cc-by",
    "cc by 4 0": "cc-by",
    "creative commons attribution 4 0": "cc-by",
    "cc by sa": "cc-by-sa",
    "creative commons attribution sharealike": "cc-by-sa",
    "creativecommons org licenses by sa": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creativecommons org licenses by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution noderivatives": "cc-by-nd",
    "cc0 1 0": "public-domain",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}

# Permissiveness of each license label, from 0 (no reuse) to 1 (unrestricted reuse).
PERMISSIVENESS_SCORES = {
    "public-domain": 1.0,
    **dict.fromkeys(("mit", "bsd", "isc", "zlib", "apache-2", "cc-by"), 0.9),
    **dict.fromkeys(("mpl", "epl", "lgpl"), 0.6),
    **dict.fromkeys(("gpl", "gfdl", "cc-by-sa"), 0.4),
    "agpl": 0.3,
    **dict.fromkeys(("cc-by-nc", "cc-by-nd"), 0.1),
    "all-rights-reserved": 0.0,
}
UNKNOWN_LICENSE_PERMISSIVENESS = 0.2
NO_LICENSE_PERMISSIVENESS = 0.5

_SPDX_TAG = "spdx license identifier"
_SPDX_VALUE_PATTERN = re.compile(rb"""["' \t]*[:=]["' \t]*([^\r\n]*)""")
_LICENSE_ALIASES = {"cc0": "public-domain", "unlicense": "public-domain", "0bsd": "bsd"}
_ALL_RIGHTS_RESERVED = "all-rights-reserved"

_NON_ALPHANUMERIC_TO_SPACE = bytes.maketrans(
    ASCII_NON_ALPHANUMERIC, b" " * len(ASCII_NON_ALPHANUMERIC)
)

_SCAN_RESULT_SCHEMA = """n_words long,
    notices array<struct<word: long, found: string, labels: array<string>, freedom: double>>"""
_NOTICE_ARROW_TYPE = pa.struct(
    {
        "word": pa.int64(),
        "found": pa.string(),
        "labels": pa.list_(pa.string()),
        "freedom": pa.float64(),
    }
)


def _normalize_text(text: bytes) -> str:
    """Return the lowercased words with a single space around each, one character per byte."""
    return b" ".join(
        [b"", *text.lower().translate(_NON_ALPHANUMERIC_TO_SPACE).split(), b""]
    ).decode("latin-1")


def _find_phrase_positions(
    normalized: str, automaton: ahocorasick.Automaton
) -> Iterator[tuple[int, str]]:
    matches = sorted(
        (last + 1 - length, phrase)
        for last, (length, phrase) in automaton.iter(normalized)
    )
    word_index = prev_start = 0
    for start, phrase in matches:
        word_index += normalized.count(" ", prev_start, start)
        prev_start = start
        yield word_index, phrase


def _extract_spdx_values(
    text: bytes, tag_indices: list[int]
) -> Iterator[tuple[int, str]]:
    """Yield each tag's word index and value, which runs to the end of the line or the next tag."""
    words = re.finditer(b"[^ ]+", text.translate(_NON_ALPHANUMERIC_TO_SPACE))
    consumed = 0
    tags = []
    for word_index in tag_indices:
        first, _, last = islice(words, word_index - consumed, word_index - consumed + 3)
        tags.append((word_index, first.start(), last.end()))
        consumed = word_index + 3
    limits = [start for _, start, _ in tags[1:]] + [len(text)]
    for (word_index, _, end), limit in zip(tags, limits, strict=True):
        if value_match := _SPDX_VALUE_PATTERN.match(text, end, limit):
            yield word_index, value_match[1].decode().strip()


def _resolve_license_label(identifier: str, freedom: Mapping[str, float]) -> str:
    """Return the label for an SPDX identifier's longest known prefix, or else the identifier."""
    for boundary in reversed([*re.finditer("[-.+]|$", identifier)]):
        prefix = identifier[: boundary.start()]
        if (label := _LICENSE_ALIASES.get(prefix, prefix)) in freedom:
            return label
    return identifier


def _parse_spdx_expression(
    expression: str, freedom: Mapping[str, float]
) -> tuple[list[str], float]:
    try:
        postfix = to_postfix(expression)
    except ValueError:
        return ["unreadable-tag"], UNKNOWN_LICENSE_PERMISSIVENESS
    score, license_ids = evaluate_postfix(
        postfix,
        lambda name: freedom.get(
            _resolve_license_label(name, freedom), UNKNOWN_LICENSE_PERMISSIVENESS
        ),
    )
    return (
        sorted({_resolve_license_label(name, freedom) for name in license_ids}),
        score,
    )


def _scan_texts(
    texts: pa.Array, phrases: Mapping[str, str], freedom: Mapping[str, float]
) -> pa.Array:
    automaton = ahocorasick.Automaton()
    for phrase in (*phrases, _SPDX_TAG):
        normalized = _normalize_text(phrase.encode())
        automaton.add_word(normalized, (len(normalized), phrase))
    automaton.make_automaton()

    def scan_text(text: bytes) -> tuple[int, list[tuple]]:
        normalized = _normalize_text(text)
        matches = list(_find_phrase_positions(normalized, automaton))
        notices = [
            (
                word_index,
                phrase,
                [phrases[phrase]],
                freedom.get(phrases[phrase], UNKNOWN_LICENSE_PERMISSIVENESS),
            )
            for word_index, phrase in matches
            if phrase != _SPDX_TAG
        ]
        if tag_indices := [
            word_index for word_index, phrase in matches if phrase == _SPDX_TAG
        ]:
            for word_index, value in _extract_spdx_values(text, tag_indices):
                notices.append(
                    (
                        word_index,
                        f"{_SPDX_TAG}: {value}",
                        *_parse_spdx_expression(value, freedom),
                    )
                )
        return normalized.count(" ") - 1, sorted(notices)

    rows = [scan_text(text) for text in texts.cast(pa.large_binary()).to_pylist()]
    return pa.array(
        rows,
        pa.struct({"n_words": pa.int64(), "notices": pa.list_(_NOTICE_ARROW_TYPE)}),
    )


def scan_licenses(
    documents: DataFrame,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    freedom: Mapping[str, float] = PERMISSIVENESS_SCORES,
) -> DataFrame:
    """Find every notice phrase and `SPDX-License-Identifier:` tag, without a shuffle.

    Returns `doc_id`, `n_words`, the `notices` in order (first `word` from 0, what was `found`, its
    `labels` and `freedom`), all distinct `labels`, and a `score` for how freely the text may be
    reused. Words are runs of letters, digits and characters beyond ASCII; only A-Z are lower-cased.

    The score is the lowest freedom among the tags, whose expressions are evaluated. Without tags
    it is the lowest among the phrases, where "all rights reserved" counts only if no licence is
    granted. An unknown identifier is its own label, and a broken expression is `unreadable-tag`;
    both have `UNKNOWN_FREEDOM`. A text without notices, be it null or empty, has
    `UNMARKED_FREEDOM`. Every input row gives one row, and other columns are left out.
    """
    scan = partial(_scan_texts, phrases=dict(phrases), freedom=dict(freedom))
    tags = F.filter("notices", lambda notice: notice.found.startswith(_SPDX_TAG))
    grants = F.filter(
        "notices", lambda notice: ~F.array_contains(notice.labels, _ALL_RIGHTS_RESERVED)
    )
    min_scores = [
        F.array_min(notices["freedom"]) for notices in (tags, grants, F.col("notices"))
    ]
    return compute_text_features(
        documents, scan, _SCAN_RESULT_SCHEMA, "doc_id"
    ).withColumns(
        {
            "labels": F.sort_array(F.array_distinct(F.flatten("notices.labels"))),
            "score": F.coalesce(*min_scores, F.lit(NO_LICENSE_PERMISSIVENESS)),
        }
    )
