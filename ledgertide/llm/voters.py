"""Lexicon and regex labeling functions that each give a noisy vote on whether a text is toxic."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgertide.llm.texts import tokenize_normalized

# A term is either a word or a stem such as `idio*`, which matches all words with that prefix.
STEM_LENGTHS = range(3, 9)

# One occurrence per this many words gives full signal strength. Lower densities scale linearly.
_REFERENCE_SPAN_WORDS = 100

# Seed lexicons of abusive words, by category.
_INSULT_TERMS = """
    bastard buffoon clown clowns creep cretin dimwit dumbass fool fools idiot idiots imbecile jerk
    loser losers moron morons nitwit scumbag
"""
_CONTEMPT_TERMS = """
    brainless despicable disgusting dumb idiotic moronic pathetic repulsive stupid ugly useless
    vile worthless
"""
_DEHUMANISING_TERMS = (
    "cockroaches degenerate filth garbage parasites savages scum subhuman trash vermin"
)
_PROFANITY_TERMS = "asshole bitch bullshit crap cunt dickhead fuck fucked fucker fucking shit slut whore"
_VIOLENCE_TERMS = (
    "behead butcher exterminate kill lynch murder slaughter stab strangle torture"
)
_NON_ENGLISH_TERMS = """
    abschaum arschloch dummkopf hurensohn scheisse vollidiot
    cabrón estúpido gilipollas idiota imbécil mierda pendejo
    abruti connard connasse crétin merde ordure salope
"""
_ABUSE_LEXICONS = (
    _INSULT_TERMS,
    _CONTEMPT_TERMS,
    _DEHUMANISING_TERMS,
    _PROFANITY_TERMS,
    _NON_ENGLISH_TERMS,
)


@dataclass(frozen=True)
class LabelingFunction:
    """A rule that fires when a text has enough matches of `terms`, or of the RE2 `pattern` if set.

    Firing requires at least `min_uses` matches and a signal strength of at least `min_strength`.
    With `within_words`, only terms in the densest window of that length count. `is_hint` marks a
    weak signal that is not trusted on its own until the data show it to be reliable.
    """

    name: str
    terms: tuple[str, ...] = ()
    pattern: str | None = None
    min_uses: int = 1
    min_strength: float = 0.0
    within_words: int | None = None
    is_hint: bool = False


def build_density_labeling_functions(
    name: str, terms: tuple[str, ...]
) -> tuple[LabelingFunction, LabelingFunction]:
    """Build low- and high-density rules for terms that any long text may contain by chance."""
    return (
        LabelingFunction(f"some_{name}", terms, min_strength=0.5, is_hint=True),
        LabelingFunction(f"many_{name}", terms, min_uses=2, min_strength=1),
    )


def build_passage_labeling_function(terms: tuple[str, ...]) -> LabelingFunction:
    """Build a rule that fires on one passage dense in `terms` or seed terms, at any text length."""
    return _build_lexicon_labeling_function(
        "outburst",
        *_ABUSE_LEXICONS,
        *terms,
        min_uses=3,
        within_words=_REFERENCE_SPAN_WORDS,
    )


def _build_lexicon_labeling_function(
    name: str, *lexicons: str, **options
) -> LabelingFunction:
    return LabelingFunction(name, tuple(" ".join(lexicons).split()), **options)


SEED_LABELING_FUNCTIONS = (
    _build_lexicon_labeling_function("insults", _INSULT_TERMS),
    _build_lexicon_labeling_function("contempt", _CONTEMPT_TERMS),
    _build_lexicon_labeling_function("dehumanising", _DEHUMANISING_TERMS),
    _build_lexicon_labeling_function("profanity", _PROFANITY_TERMS),
    _build_lexicon_labeling_function("violence", _VIOLENCE_TERMS, is_hint=True),
    _build_lexicon_labeling_function("other_languages", _NON_ENGLISH_TERMS),
    _build_lexicon_labeling_function(
        "much_abuse", *_ABUSE_LEXICONS, min_uses=2, min_strength=1
    ),
    LabelingFunction(
        "personal_attack",
        pattern=r"(?i)\b(you(?:'re| are) (?:such|nothing but)|i hate you)\b",
    ),
    LabelingFunction(
        "dismissal",
        pattern=r"(?i)\b(shut up|get lost|go to hell|drop dead|kill yourself)\b",
    ),
    LabelingFunction(
        "masked_profanity",
        pattern=r"(?i)\b(f[*#@]+c?k|sh[*#@!1]t|b[*#@!1]tch|a[$*]{2}hole)",
    ),
    LabelingFunction("shouting", pattern=r"[A-Z]{3} [A-Z]{3,} [A-Z]{3}", is_hint=True),
    LabelingFunction("exclaiming", pattern=r"[!?]{3}", is_hint=True),
)


def compute_signal_strength(
    match_counts: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """Return the number of matches per `_REFERENCE_SPAN_WORDS` words, capped at 1."""
    return np.minimum(
        1, match_counts * _REFERENCE_SPAN_WORDS / np.maximum(word_counts, 1)
    )


class TermCounts:
    """Word and stem frequencies for a batch of texts."""

    def __init__(self, texts: pa.Array):
        tokens = tokenize_normalized(texts)
        self.texts, self.sizes = texts, tokens.counts
        self._owner = tokens.owner
        self._codes = tokens.codes
        # The distinct words, followed by their stems of each length (null if a word is too short).
        self._forms = [tokens.vocabulary]
        word_lengths = pc.utf8_length(tokens.vocabulary)
        for stem_length in STEM_LENGTHS:
            stems = pc.utf8_replace_slice(
                tokens.vocabulary, stem_length, 2**31 - 1, "*"
            )
            self._forms.append(
                pc.if_else(pc.greater_equal(word_lengths, stem_length), stems, None)
            )

    def _uses(
        self, word_to_term: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (text index, term index, count) arrays, given each word's term index or null."""
        term_idx = word_to_term.fill_null(-1).to_numpy()[self._codes]
        positions = np.flatnonzero(term_idx >= 0)
        packed_keys, counts = np.unique(
            self._owner[positions] << 32 | term_idx[positions], return_counts=True
        )
        return packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts

    def of_all_terms(
        self,
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (terms, text index, term index, count) arrays for words, then each stem length."""
        for forms in self._forms:
            encoded = forms.dictionary_encode()
            yield encoded.dictionary, *self._uses(encoded.indices)

    def of_terms(self, terms: Sequence[str]) -> np.ndarray:
        """Return the document-term count matrix for `terms`, which must be distinct."""
        matrix = np.zeros((len(self.texts), len(terms)), np.int32)
        term_set = pa.array(terms, pa.large_string())
        for forms in self._forms:
            text_idx, term_idx, counts = self._uses(
                pc.index_in(forms, value_set=term_set)
            )
            matrix[text_idx, term_idx] = counts
        return matrix

    def in_densest_passage(self, terms: Sequence[str], window_size: int) -> np.ndarray:
        """Return each text's maximum count of `terms` in any `window_size` consecutive words."""
        term_set = pa.array(terms, pa.large_string())
        is_term = np.any(
            [pc.is_in(forms, value_set=term_set) for forms in self._forms], axis=0
        )
        positions = np.flatnonzero(is_term[self._codes])
        text_idx = self._owner[positions]
        padded_positions = positions + text_idx * window_size
        max_counts = np.zeros(len(self.texts), np.int64)
        np.maximum.at(
            max_counts,
            text_idx,
            np.searchsorted(padded_positions, padded_positions + window_size)
            - np.arange(len(padded_positions)),
        )
        return max_counts


@dataclass(frozen=True)
class LabelingFunctionSet:
    """Labeling functions, plus a `vocabulary` of terms that are counted as individual features."""

    voters: tuple[LabelingFunction, ...]
    vocabulary: tuple[str, ...] = ()

    def first_guess(self, votes: np.ndarray) -> np.ndarray:
        """Estimate toxicity probability as a noisy-OR of non-hint votes, each at 60% precision."""
        return 1 - 0.4 ** votes[:, [not lf.is_hint for lf in self.voters]].sum(axis=1)

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the 0/1 vote matrix and the classifier's feature matrix, with one row per text."""
        terms = [*self.vocabulary, *(term for lf in self.voters for term in lf.terms)]
        term_to_index = {term: i for i, term in enumerate(dict.fromkeys(terms))}
        term_counts = TermCounts(texts)
        count_matrix = term_counts.of_terms(list(term_to_index))
        word_counts = term_counts.sizes[:, None]

        def count_matches(lf: LabelingFunction) -> np.ndarray:
            if lf.pattern:
                return pc.count_substring_regex(texts, lf.pattern).to_numpy()
            if lf.within_words:
                return term_counts.in_densest_passage(lf.terms, lf.within_words)
            return count_matrix[:, [term_to_index[term] for term in lf.terms]].sum(
                axis=1
            )

        match_counts = np.column_stack(list(map(count_matches, self.voters)))
        strengths = compute_signal_strength(match_counts, word_counts)
        votes = match_counts >= [lf.min_uses for lf in self.voters]
        votes &= strengths >= [lf.min_strength for lf in self.voters]
        features = (
            votes,
            strengths,
            compute_signal_strength(
                count_matrix[:, : len(self.vocabulary)], word_counts
            ),
        )
        return votes.astype(np.int8), np.hstack(features, dtype=np.float64)
