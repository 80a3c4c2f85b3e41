"""Toxicity scoring with weak supervision (based on Ratner et al., "Data Programming", 2016).

Lexicon and regex labeling functions vote on every document. A generative label model estimates
their accuracies and correlations, and its posteriors train the linear classifier used for scoring.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ledgertide.llm.columns import deterministic_sample, row_key, sanitize_text
from ledgertide.llm.label_model import LabelModel, fit_label_model
from ledgertide.llm.texts import (
    TokenizedTexts,
    compute_text_features,
    apply_text_udf,
    split_batches,
    to_struct_array,
    hash_windows,
)
from ledgertide.llm.voters import (
    SEED_LABELING_FUNCTIONS,
    LabelingFunctionSet,
    TermCounts,
    LabelingFunction,
    build_density_labeling_functions,
    build_passage_labeling_function,
    compute_signal_strength,
)
from ledgertide.plans.joins import broadcast_if_small, skewed_join, union_by_name
from ledgertide.plans.ranking import top_per_group
from ledgertide.plans.staging import release, stage, stage_with_metric

TOXICITY_THRESHOLD = 0.3
SAMPLE_DOCUMENTS = 20_000
MAX_TERMS = 400

# Bounds the number of distinct vote patterns, which are aggregated and collected to the driver.
MAX_LABELING_FUNCTIONS = 20

_MINED_LABELING_FUNCTION_COUNT = 6
# Repeating a term increases its weight in a text, capped at the equivalent of this many texts.
_MAX_TERM_WEIGHT = 2.5
_MIN_TERM_EVIDENCE = 5.0
_MIN_TERM_PRECISION = 0.5
_HIGH_CONFIDENCE_PRECISION = 0.85


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over the features from `panel`, and the label model used to train it."""

    panel: LabelingFunctionSet
    label_model: LabelModel
    weights: np.ndarray
    intercept: float

    def score(self) -> Column:
        """Return a column with the probability that `text` is toxic."""
        lf_set = self.panel
        weights = self.weights
        intercept = self.intercept

        def predict_proba(texts: pa.Array) -> pa.Array:
            margins = (lf_set.read(texts)[1] * weights).sum(axis=1) + intercept
            return pa.array(np.exp(-np.logaddexp(0, -margins)))

        return apply_text_udf(predict_proba, "double")


def _compute_min_hashes(texts: pa.Array) -> pa.Array:
    tokens = TokenizedTexts(texts)
    hashes = tokens.hashes()
    shingle_starts = np.flatnonzero(tokens.fits(5))
    min_hashes = tokens.total(hashes.view(np.int64))
    min_hashes[tokens.counts >= 5] = np.iinfo(np.int64).max
    np.minimum.at(
        min_hashes,
        tokens.owner[shingle_starts],
        hash_windows(hashes, shingle_starts, 5).view(np.int64),
    )
    return pa.array(min_hashes)


def _deduplicate_sample(sample: DataFrame) -> tuple[DataFrame, float | None]:
    """Return one text per MinHash value and the mean `label`. Duplicates would inflate evidence."""
    hashed = sample.withColumn("min_hash", apply_text_udf(_compute_min_hashes, "long"))
    deduplicated = top_per_group(hashed, ["min_hash"], [F.xxhash64("text"), "label"], 1)
    num_partitions = sample.sparkSession.sparkContext.defaultParallelism
    return stage_with_metric(
        deduplicated.select("text", "label").coalesce(num_partitions), F.avg("label")
    )


def _compute_term_weights(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        term_counts, labels = TermCounts(batch["text"]), batch["label"].to_numpy()
        for terms, text_idx, term_idx, counts in term_counts.of_all_terms():
            tf_weights = np.minimum(np.log2(1 + counts), _MAX_TERM_WEIGHT)
            weights = (
                compute_signal_strength(counts, term_counts.sizes[text_idx])
                * tf_weights
            )
            toxic_weights, total_weights = (
                np.bincount(term_idx, values, len(terms)).astype(float)
                for values in (weights * labels[text_idx], weights)
            )
            yield pa.record_batch(
                {
                    "term": terms.cast(pa.string()),
                    "toxic": toxic_weights,
                    "seen": total_weights,
                }
            )


def _stem_matches(stem: str, term: str) -> bool:
    return stem.endswith("*") and term.startswith(stem[:-1])


def _mine_discriminative_terms(
    sample: DataFrame, toxic_rate: float | None, max_terms: int
) -> list[Row]:
    """Return the words and stems most predictive of a high `label`, each with its `precision`.

    Terms are ranked by the log-likelihood ratio of their toxic rate against the sample's base rate.
    When several terms match the same word, only the highest-ranked one is kept.
    """
    if not toxic_rate or toxic_rate == 1:
        return []
    toxic_weight = F.col("toxic")
    total_weight = F.col("seen")
    precision = F.col("precision")
    log_likelihood_ratio = toxic_weight * F.log(precision / toxic_rate) + (
        total_weight - toxic_weight
    ) * F.log((1 - precision) / (1 - toxic_rate))
    ranked = (
        sample.mapInArrow(
            _compute_term_weights, "term string, toxic double, seen double"
        )
        .groupBy("term")
        .agg(*(F.round(F.sum(name), 6).alias(name) for name in ("toxic", "seen")))
        .withColumn("precision", (toxic_weight + toxic_rate) / (total_weight + 1))
        .filter(precision >= max(_MIN_TERM_PRECISION, toxic_rate))
        .filter(log_likelihood_ratio >= _MIN_TERM_EVIDENCE)
        .orderBy(log_likelihood_ratio.desc(), F.length("term").desc(), "term")
        .limit(8 * max_terms)
    )
    selected = []
    for row in ranked.collect():
        if not any(
            _stem_matches(row.term, other.term) or _stem_matches(other.term, row.term)
            for other in selected
        ):
            selected.append(row)
    return selected[:max_terms]


def _build_mined_labeling_functions(
    mined_terms: list[Row],
) -> tuple[LabelingFunction, ...]:
    high_precision_terms = tuple(
        row.term for row in mined_terms if row.precision >= _HIGH_CONFIDENCE_PRECISION
    )
    all_terms = tuple(row.term for row in mined_terms)
    return (
        LabelingFunction("sure_terms", high_precision_terms, min_strength=0.25),
        *build_density_labeling_functions("learned_terms", all_terms),
        build_passage_labeling_function(high_precision_terms),
    )


def _train_label_model(
    documents: DataFrame, gold_labels: DataFrame, lf_set: LabelingFunctionSet
) -> LabelModel:
    """Fit the label model to the labeling function votes on all documents."""
    bit_positions = np.arange(len(lf_set.voters))
    vote_bitmask = apply_text_udf(
        lambda texts: pa.array(lf_set.read(texts)[0] @ (1 << bit_positions)), "long"
    )
    vote_patterns = documents.select("doc_id", vote_bitmask.alias("ballot"))
    pattern_counts = (
        skewed_join(vote_patterns, gold_labels, "doc_id", "left")
        .groupBy("ballot", "label")
        .count()
    )
    table = pattern_counts.toArrow().sort_by(
        [("ballot", "ascending"), ("label", "ascending")]
    )
    votes = table["ballot"].to_numpy()[:, None] >> bit_positions & 1
    counts = table["count"].to_numpy()
    labels = table["label"].to_numpy()
    return fit_label_model(votes, counts, labels, lf_set.first_guess(votes))


def _fit_classifier(
    sample: DataFrame, lf_set: LabelingFunctionSet, label_model: LabelModel
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on soft labels: one row per text and class, weighted by posterior.

    A text's `label`, when present, takes precedence over the label model's posterior.
    """

    def featurize(texts: pa.Array) -> pa.Array:
        votes, features = lf_set.read(texts)
        feature_rows = pa.FixedSizeListArray.from_arrays(
            features.ravel(), features.shape[1]
        )
        posteriors = label_model.posterior(votes).clip(1e-4, 1 - 1e-4)
        return to_struct_array(
            features=feature_rows.cast(pa.list_(pa.float64())), posterior=posteriors
        )

    schema = "features array<double>, posterior double"
    soft_label = F.coalesce("label", "posterior")
    training_data = compute_text_features(sample, featurize, schema, "label").select(
        array_to_vector("features").alias("features"),
        F.posexplode(F.array(1 - soft_label, soft_label)).alias("label", "weight"),
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=1e-4, standardization=False, maxIter=30, tol=1e-4
    )
    model = estimator.fit(training_data)
    return model.coefficients.toArray(), model.intercept


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame | None = None,
    labeling_functions: Sequence[LabelingFunction] = SEED_LABELING_FUNCTIONS,
    sample_size: int = SAMPLE_DOCUMENTS,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Train a toxicity model, with optional `labels` (`doc_id`, `toxic` 0 or 1) for some documents.

    1. Mine up to `max_terms` words and stems from labelled texts to build more labeling functions.
    2. Mine up to `max_terms` more that correlate with the existing votes on unlabelled texts.
    3. Apply the labeling functions to all documents and fit the label model to vote pattern counts.
    4. Train the classifier on its posteriors, using labeling function and per-term features.

    Steps 1, 2 and 4 fit on samples of about `sample_size` whole documents. Label rows containing
    a null are ignored, and conflicting labels are averaged. If there are no documents, the
    model gives every text the same low score.
    """
    if (
        len(labeling_functions) + _MINED_LABELING_FUNCTION_COUNT
        > MAX_LABELING_FUNCTIONS
    ):
        raise ValueError(
            f"at most {MAX_LABELING_FUNCTIONS - _MINED_LABELING_FUNCTION_COUNT} voters can be given"
        )
    documents = documents.select("doc_id", sanitize_text().alias("text"))
    if labels is None:
        labels = documents.select("doc_id", F.lit(0).alias("toxic")).limit(0)
    gold_labels = stage(
        labels.select("doc_id", F.col("toxic").cast("double"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.round(F.avg("toxic"), 1).alias("label"))
    )
    sampled_labels = stage(
        deterministic_sample(gold_labels, F.col("doc_id"), sample_size).repartition(1)
    )
    labelled_sample, toxic_rate = _deduplicate_sample(
        documents.join(broadcast_if_small(sampled_labels), "doc_id")
    )
    mined_terms = _mine_discriminative_terms(labelled_sample, toxic_rate, max_terms)
    initial_lf_set = LabelingFunctionSet(
        (*labeling_functions, *_build_mined_labeling_functions(mined_terms))
    )

    weak_label = apply_text_udf(
        lambda texts: pa.array(
            initial_lf_set.first_guess(initial_lf_set.read(texts)[0])
        ),
        "double",
    )
    sampled_documents = deterministic_sample(documents, row_key(), sample_size)
    weak_sample, toxic_rate = _deduplicate_sample(
        sampled_documents.withColumn("label", weak_label)
    )
    related_terms = tuple(
        row.term
        for row in _mine_discriminative_terms(weak_sample, toxic_rate, max_terms)
    )
    vocabulary = tuple(
        dict.fromkeys([*(row.term for row in mined_terms), *related_terms])
    )
    lf_set = LabelingFunctionSet(
        (
            *initial_lf_set.voters,
            *build_density_labeling_functions("related_terms", related_terms),
        ),
        vocabulary,
    )

    label_model = _train_label_model(documents, gold_labels, lf_set)
    if toxic_rate is None:
        prior = label_model.positive_share
        classifier_params = np.zeros(1), np.log(prior / (1 - prior))
    else:
        classifier_params = _fit_classifier(
            union_by_name(labelled_sample, weak_sample.drop("label")),
            lf_set,
            label_model,
        )
    release(gold_labels, sampled_labels, labelled_sample, weak_sample)
    return ToxicityModel(lf_set, label_model, *classifier_params)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document's `doc_id` and a `score` from 0 to 1 that depends only on its text.

    A null or empty text scores the same as any text with no abuse signals. Each input row produces
    exactly one output row regardless of its id, and all other columns are dropped.
    """
    return documents.select("doc_id", F.explode(F.array(model.score())).alias("score"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all columns."""
    return documents.filter(model.score() < threshold)
