"""Secret detection in text using only built-in Spark functions.

Three regex rules detect well-known credential formats. Any other long token is flagged if it is
far more likely under a character-level Markov model of random strings than under one of ordinary
identifiers.
"""

import json
import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgertide.llm.columns import (
    deterministic_sample,
    extract_substrings,
    bind_once,
    row_key,
    cumulative_sums,
    sanitize_text,
)

RULE_KINDS = ("assign", "access", "hex")
SECRET_KINDS = (*RULE_KINDS, "random")

SAMPLE_DOCUMENTS = 500
MIN_LOG_RATIO = 10.0
REDACTION_PLACEHOLDER = "[REDACTED]"

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_CHARS = 6
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_HEX_KEY_PATTERN = "[0-9a-f]{24,}"
_LONG_TOKEN_PATTERN = "[A-Za-z0-9+/_-]{16,}={0,2}"
# Excludes placeholders such as xxxx, which look nothing like identifiers but are not secrets.
_MIN_DISTINCT_CHARS = 8

_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
_ALPHABET = "".join(_CHARACTER_CLASSES)
# States are 1-based alphabet indices. State 0 is both the start state and any unknown character.
_STATE_TO_CLASS = (
    -1,
    *(class_id for class_id, chars in enumerate(_CHARACTER_CLASSES) for _ in chars),
)
_STATE_COUNT = len(_STATE_TO_CLASS)
_BACKOFF_WEIGHT = 0.15

_SYNTHETIC_SAMPLE_COUNT = 10_000

# Common identifier words, so the model recognizes code even when the corpus is only prose.
_CODE_WORDS = """
    account add address array async auth backup balance base block buffer build by byte cache
    callback check class click client close column config connection context copy count create
    data debug default delete dialog document download element equals error event exception
    execute export factory field file find flag folder format from function get global graph group
    handler hash header http id image index info input item job json key layout length link list
    load lock lookup manager map max message method model module name network next null number
    object offset open option output package parse path pixel project property proxy public query
    queue quick read remove request response result row schema search service session set size
    socket source sql start status stream string submit sync system table task test text thread
    time to type update url user util value vector version view widget window work write xml zone
""".split()


@dataclass(frozen=True)
class SecretModel:
    """Per-transition log P(next | previous) for random strings minus that for identifiers."""

    log_ratios: tuple[float, ...]

    def log_ratio(self, token: Column) -> Column:
        """Return the token's log-likelihood ratio in nats. Positive means more likely random."""
        lookup = F.from_json(F.lit(json.dumps(self.log_ratios)), "array<double>")
        return F.aggregate(
            _bigram_indices(token), F.lit(0.0), lambda acc, bigram: acc + lookup[bigram]
        )


def _bigram_indices(token: Column) -> Column:
    """Return the flattened transition matrix index of each (previous, current) character pair."""
    states = F.transform(
        F.split(token, ""), lambda char: F.instr(F.lit(_ALPHABET), char)
    )

    def to_bigrams(bound_states: Column) -> Column:
        def bigram_index(state: Column, i: Column) -> Column:
            return (
                F.coalesce(F.get(bound_states, i - 1), F.lit(0)) * _STATE_COUNT + state
            )

        return F.transform(bound_states, bigram_index)

    return bind_once(states, to_bigrams)


def _compute_transition_log_probs(counts: Counter) -> list[float]:
    """Compute transition log probabilities, with backoff to character classes such as digits."""
    transitions = [divmod(bigram, _STATE_COUNT) for bigram in range(_STATE_COUNT**2)]
    class_sizes = Counter(_STATE_TO_CLASS)
    state_totals = Counter()
    class_counts = Counter()
    class_totals = Counter()
    for bigram, (prev_state, next_state) in enumerate(transitions):
        state_totals[prev_state] += counts[bigram]
        class_counts[
            _STATE_TO_CLASS[prev_state], _STATE_TO_CLASS[next_state]
        ] += counts[bigram]
        class_totals[_STATE_TO_CLASS[prev_state]] += counts[bigram]

    def transition_prob(bigram: int, prev_state: int, next_state: int) -> float:
        prev_class = _STATE_TO_CLASS[prev_state]
        next_class = _STATE_TO_CLASS[next_state]
        class_prob = (class_counts[prev_class, next_class] + 1) / (
            class_totals[prev_class] + len(class_sizes)
        )
        backoff_prob = (1 - _BACKOFF_WEIGHT) * class_prob / class_sizes[
            next_class
        ] + _BACKOFF_WEIGHT / _STATE_COUNT
        bigram_prob = (counts[bigram] + backoff_prob) / (state_totals[prev_state] + 1)
        return (1 - _BACKOFF_WEIGHT) * bigram_prob + _BACKOFF_WEIGHT * backoff_prob

    return [
        math.log(transition_prob(bigram, *states))
        for bigram, states in enumerate(transitions)
    ]


def train_secret_model(samples: DataFrame) -> SecretModel:
    """Fit both Markov chains on the `sample` column, using `is_secret` as the label.

    Rows with a null sample or label are ignored. Only bigram counts are collected to the driver,
    at most 2 x 67 x 67 rows. With no samples the chains are identical and the model flags nothing.
    """
    bigrams = samples.filter(
        F.col("is_secret").isNotNull() & (F.length("sample") > 0)
    ).select(
        F.col("is_secret").cast("boolean"),
        F.explode(_bigram_indices(F.col("sample"))).alias("step"),
    )
    counts = {True: Counter(), False: Counter()}
    for is_secret, bigram, count in (
        bigrams.groupBy("is_secret", "step").count().collect()
    ):
        counts[is_secret][bigram] = count
    log_probs = zip(
        _compute_transition_log_probs(counts[True]),
        _compute_transition_log_probs(counts[False]),
        strict=True,
    )
    return SecretModel(
        tuple(round(secret - non_secret, 2) for secret, non_secret in log_probs)
    )


def _choose_by_hash(choices: Column, *seed: Column | str) -> Column:
    return bind_once(
        choices, lambda arr: arr[F.pmod(F.xxhash64(*seed), F.size(arr)).cast("int")]
    )


def _generate_identifier(words: Column) -> Column:
    """Format lowercase words as a typical identifier or path, sometimes with a numeric suffix."""
    pascal_case = F.replace(F.initcap(F.array_join(words, " ")), F.lit(" "), F.lit(""))
    case_styles = F.array(
        *(F.array_join(words, sep) for sep in ("", "_", "-", "/")),
        *(F.upper(F.array_join(words, sep)) for sep in ("", "_")),
        pascal_case,
        F.overlay(pascal_case, words[0], 1),
    )
    num_digits = _choose_by_hash(F.lit([1, 2, 4, 8, 14]), words, F.lit("digits"))
    number = F.right(F.xxhash64(words).cast("string"), num_digits)
    suffixes = [F.concat(F.lit(sep), number) for sep in ("", "_", "-", "/")] + [
        F.lit("")
    ] * 16
    suffix = _choose_by_hash(F.array(*suffixes), words, F.lit("ending"))
    return F.concat(_choose_by_hash(case_styles, words, F.lit("spelling")), suffix)


def _generate_random_secret(seed: Column) -> Column:
    """Generate a synthetic secret: the seed's SHA-256 digest in a common key encoding."""
    hex_key = F.sha2(seed.cast("string"), 256)
    base64_key = F.left(F.base64(F.unhex(hex_key)), F.lit(42))
    alnum = F.translate(base64_key, "+/", "")
    url_safe = F.translate(base64_key, "+/", "-_")
    encodings = (
        hex_key,
        F.upper(hex_key),
        base64_key,
        url_safe,
        alnum,
        F.upper(alnum),
        F.lower(alnum),
    )
    return _choose_by_hash(F.array(*encodings), seed)


def generate_training_samples(
    documents: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS
) -> DataFrame:
    """Generate synthetic training samples for an unlabeled corpus.

    Positive samples are digests in common key encodings. Negative samples are identifiers built
    from common code words and from the words of about `sample_documents` documents, so that long
    words in the corpus's own languages do not cause false positives.
    """
    ids = documents.sparkSession.range(_SYNTHETIC_SAMPLE_COUNT, numPartitions=1)
    phrase_pattern = F.lit(
        r"(?<![A-Za-z0-9])[A-Za-z]{1,30} [A-Za-z]{1,30} [A-Za-z]{1,30}(?![A-Za-z0-9])"
    )
    corpus_phrases = (
        deterministic_sample(documents, row_key(), sample_documents)
        .select(
            F.explode(F.regexp_extract_all(sanitize_text(), phrase_pattern, 0)).alias(
                "phrase"
            )
        )
        .distinct()
        .select(F.split(F.lower("phrase"), " ").alias("words"))
    )
    code_words = F.split(F.lit(" ".join(_CODE_WORDS)), " ")
    code_phrases = ids.select(
        F.array(*(_choose_by_hash(code_words, "id", F.lit(n)) for n in range(3)))
    )
    negatives = corpus_phrases.union(code_phrases).select(
        _generate_identifier(F.col("words")), F.lit(False)
    )
    positives = ids.select(_generate_random_secret(F.col("id")), F.lit(True))
    return negatives.union(positives).toDF("sample", "is_secret")


def _find_pattern_spans(
    text: Column,
    kind: str,
    pattern: str,
    group: int = 0,
    is_secret: Callable[[Column], Column] = lambda value: value.isNotNull(),
) -> Column:
    """Return spans of matches whose capture `group` passes `is_secret`. The group must end the match."""

    def combined_length(gap: Column, match: Column) -> Column:
        return F.length(gap) + F.coalesce(F.length(match), F.lit(0))

    # Spark does not return match offsets, so derive them from the lengths of matches and gaps.
    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    ends = cumulative_sums(F.zip_with(F.split(text, pattern), matches, combined_length))

    def match_bounds(match: Column, end: Column) -> Column:
        return F.struct((end - F.length(match)).alias("start"), end.alias("end"))

    def build_span(value_length: Column, match: Column) -> Column:
        fields = {
            "start": match["start"],
            "rank": F.lit(SECRET_KINDS.index(kind)),
            "end": match["end"],
            "value_start": match["end"] - value_length,
        }
        return F.when(
            value_length > 0,
            F.struct(*(value.alias(name) for name, value in fields.items())),
        )

    def build_spans(value_lengths: Column) -> Column:
        spans = F.array_compact(
            F.zip_with(
                value_lengths, F.zip_with(matches, ends, match_bounds), build_span
            )
        )
        return F.when(F.array_max(value_lengths) > 0, spans).otherwise(F.array())

    values = F.regexp_extract_all(text, F.lit(pattern), group)
    value_lengths = F.transform(
        values, lambda value: F.when(is_secret(value), F.length(value))
    )
    return bind_once(value_lengths, build_spans)


def find_secret_spans(
    text: Column, model: SecretModel, min_log_ratio: float = MIN_LOG_RATIO
) -> Column:
    """Return an array of (`kind`, `start`, `end`, `value_start`), sorted by start and then kind.

    - `assign`: a password, secret, token or API key assigned a value of 6 or more characters.
    - `access`: a cloud access key ID of 20 or more characters.
    - `hex`: 24 or more lowercase hex digits.
    - `random`: 16 or more base64 characters, with enough distinct characters and a log ratio of
      at least `min_log_ratio`.

    Offsets are in code points and `end` is exclusive. A span covers the whole match, while the
    secret itself runs from `value_start` to `end`. The two differ only for assignments, which
    start at the keyword. Spans of the same kind never overlap, but one secret may match several
    kinds.
    """

    def is_random(token: Column) -> Column:
        has_enough_distinct_chars = (
            F.size(F.array_distinct(F.split(token, ""))) >= _MIN_DISTINCT_CHARS
        )
        return has_enough_distinct_chars & (model.log_ratio(token) >= min_log_ratio)

    def find_all_spans(bound_text: Column) -> Column:
        return F.concat(
            _find_pattern_spans(
                bound_text,
                "assign",
                _ASSIGNMENT_PATTERN,
                2,
                lambda v: F.length(v) >= _MIN_ASSIGNED_CHARS,
            ),
            _find_pattern_spans(bound_text, "access", _ACCESS_KEY_PATTERN),
            _find_pattern_spans(bound_text, "hex", _HEX_KEY_PATTERN),
            _find_pattern_spans(
                bound_text, "random", _LONG_TOKEN_PATTERN, 0, is_random
            ),
        )

    def label_span(span: Column) -> Column:
        kind = F.lit(list(SECRET_KINDS))[span["rank"]]
        offsets = (span[name].alias(name) for name in ("start", "end", "value_start"))
        return F.struct(kind.alias("kind"), *offsets)

    return F.transform(F.sort_array(bind_once(text, find_all_spans)), label_span)


def find_secrets(
    documents: DataFrame, model: SecretModel, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Return each document's `doc_id` and `spans` (see `find_secret_spans`), without a shuffle.

    Null or empty text has no spans. Every input row produces one output row regardless of its ID.
    Other columns are dropped.
    """
    spans = find_secret_spans(sanitize_text(), model, min_log_ratio)
    # The explode stops the optimizer from re-evaluating the expression for every use of `spans`.
    return documents.select("doc_id", F.explode(F.array(spans)).alias("spans"))


def redact_secrets(
    documents: DataFrame,
    model: SecretModel,
    min_log_ratio: float = MIN_LOG_RATIO,
    placeholder: str = REDACTION_PLACEHOLDER,
) -> DataFrame:
    """Replace each secret in `text` with the placeholder, merging overlapping or adjacent secrets.

    Assignments keep their keyword. All rows and other columns are preserved, and text without
    secrets (including null text) is unchanged.
    """

    def redact(text: Column, spans: Column) -> Column:
        # With starts and ends sorted independently, no secret lies between an end and the next start.
        ends = F.concat(F.array(F.lit(0)), F.sort_array(spans["end"]))
        starts = F.concat(F.sort_array(spans["value_start"]), F.array(F.length(text)))
        gaps = extract_substrings(text, ends, starts)
        clean_segments = F.filter(
            gaps, lambda gap, i: (gap != "") | (i == 0) | (i == F.size(spans))
        )
        return F.when(F.size(spans) > 0, F.array_join(clean_segments, placeholder))

    def find_and_redact(text: Column) -> Column:
        return bind_once(
            find_secret_spans(text, model, min_log_ratio),
            lambda spans: redact(text, spans),
        )

    return documents.withColumn(
        "text", F.coalesce(bind_once(sanitize_text(), find_and_redact), "text")
    )
