"""Tests for toxicity scoring. The abusive texts in this file are synthetic test data."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgertide.llm import queries, toxicity
from ledgertide.llm.label_model import fit_label_model
from ledgertide.llm.voters import (
    SEED_LABELING_FUNCTIONS,
    LabelingFunctionSet,
    LabelingFunction,
    build_passage_labeling_function,
)
from tests.builders import values
from tests.llm.corpus import collect_by_id, make_documents_from_texts, generate_text


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(1)
    y_true = rng.random(100_000) < 0.2
    vote_rates = np.where(
        y_true[:, None], [0.8, 0.7, 0.6, 0.6, 0.3], [0.02, 0.05, 0.03, 0.2, 0.3]
    )
    votes = rng.random(vote_rates.shape) < vote_rates
    correlated_votes = votes[:, 3] ^ (rng.random(len(y_true)) < 0.02)
    votes = np.column_stack([votes, correlated_votes]).astype(int)
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)

    missing_labels = np.full(len(vote_patterns), np.nan)
    model = fit_label_model(
        vote_patterns, counts, missing_labels, first_guess=vote_patterns.mean(axis=1)
    )
    assert model.positive_share == pytest.approx(0.2, abs=0.03)
    assert model.accuracies == pytest.approx(
        y_true @ votes / votes.sum(axis=0), abs=0.08
    )
    assert model.parents[5] == 3 or model.parents[3] == 5
    assert model.correlations[3, 5] > 0.9 > 0.1 > abs(model.correlations[0, 4])
    assert model.posterior(np.array([[0, 0, 0, 1, 0, 1]]))[0] < 0.1


def test_labeling_functions_match_on_words_stems_patterns_and_density():
    labeling_functions = LabelingFunctionSet(
        (
            *SEED_LABELING_FUNCTIONS,
            LabelingFunction("stem", ("grün*",)),
            build_passage_labeling_function(("grün*",)),
        )
    )
    cases = {
        "An IDIOT, a stupid one": {"insults", "contempt", "much_abuse"},
        f"idiot idiot {generate_text(900, 1)}": {"insults"},
        f"{generate_text(900, 1)} scum and grüner scum": {
            "dehumanising",
            "stem",
            "outburst",
        },
        "Oh shut up!!! Grünling": {"dismissal", "exclaiming", "stem"},
        "The idiom is scummed over": set(),
        "": set(),
    }
    votes, _ = labeling_functions.read(pa.array(list(cases)))
    names = np.array([lf.name for lf in labeling_functions.voters])
    assert [set(names[row == 1]) for row in votes] == list(cases.values())


def test_held_out_f1_score_on_sample_data(spark, sample_dir):
    scores = collect_by_id(queries.toxicity_scores(spark, sample_dir))
    for doc_id, row in scores.items():
        assert row.held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    labeled_scores = [(row["toxic"], scores[row["doc_id"]]) for row in labels]
    y_true, y_pred = np.array(
        [(toxic, row.predicted) for toxic, row in labeled_scores if row.held_out]
    ).T
    assert 2 * (y_true @ y_pred) / (y_true.sum() + y_pred.sum()) >= 0.85
    training_ids = values(queries.training_labels(spark, sample_dir), "doc_id")
    assert not any(scores[doc_id].held_out for doc_id in training_ids)


def test_classifier_generalizes_beyond_labeling_functions_without_labels(spark):
    rng = random.Random(3)
    abusive_words = [
        "idiot",
        "moron",
        "stupid",
        "pathetic",
        "scum",
        "zorblax",
        "zorblax",
    ]
    texts = [generate_text(60, seed) for seed in range(400)]
    texts += [
        f"{generate_text(60, -seed)} {' '.join(rng.sample(abusive_words, 3))}"
        for seed in range(500, 580)
    ]
    model = toxicity.train_toxicity_model(make_documents_from_texts(spark, texts))

    unseen_texts = [
        generate_text(60, 999),
        f"{generate_text(60, 999)} zorblax",
        "You stupid, pathetic moron",
        None,
        "",
    ]
    scores = values(
        toxicity.score_toxicity(
            make_documents_from_texts(spark, unseen_texts), model
        ).orderBy("doc_id")
    )
    clean_score, learned_word_score, abusive_score, null_score, empty_score = (
        score for _, score in scores
    )
    assert clean_score == null_score == empty_score < learned_word_score < abusive_score
    filtered_df = toxicity.drop_toxic(make_documents_from_texts(spark, texts), model)
    assert sorted(values(filtered_df, "doc_id")) == list(range(400))
