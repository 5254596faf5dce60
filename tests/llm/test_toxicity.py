"""Tests for the toxicity classifier."""

import math
import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest

from reelfit.functions.literals import create_small_df
from reelfit.llm import jobs
from reelfit.llm.corpus import read_corpus
from reelfit.llm.toxicity import (
    ToxicitySettings,
    cross_validate,
    fit_toxicity,
    labelled_texts,
)
from tests.llm.support import (
    assert_same_rows,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import get_test_data_dir

EXAMPLES_SCHEMA = "text string, label int"

# A synthetic insult used only in tests.
TOXIC_WORD = "grobblewort"


def test_holdout_accuracy_on_sample_corpus(spark, monkeypatch):
    data_dir = get_test_data_dir("sf0.1")
    train_ids = []

    def spy_labelled_texts(docs, labels):
        train_ids.extend(row.doc_id for row in labels.collect())
        return labelled_texts(docs, labels)

    monkeypatch.setattr(jobs, "labelled_texts", spy_labelled_texts)
    scores = (
        jobs.toxicity_scores(spark, data_dir).toArrow().to_pandas().set_index("doc_id")
    )
    assert len(scores) == read_corpus(spark, data_dir).count()
    assert list(scores.held_out) == [
        zlib.crc32(str(i).encode()) % 5 == 0 for i in scores.index
    ]
    assert train_ids and not scores.held_out[train_ids].any()
    assert (scores.predicted == (scores.score >= 0.5)).all() and scores.score.between(
        0, 1
    ).all()

    labels = (
        read_corpus(spark, data_dir, "labels").toArrow().to_pandas().set_index("doc_id")
    )
    positive_rate = (
        scores[scores.held_out]
        .join(labels, how="inner")
        .groupby("toxic")
        .predicted.mean()
    )
    assert positive_rate[1] > 0.9 and positive_rate[0] < 0.01


@pytest.mark.parametrize("uses_clean_ngrams", [False, True])
def test_features_weights_and_scores_match_numpy_reference(spark, uses_clean_ngrams):
    rng = Random(7)
    settings = ToxicitySettings(ngram_sizes=(4,), uses_clean_ngrams=uses_clean_ngrams)
    labels = np.array([1] * 60 + [0] * 140)
    suffixes = [
        rng.choices([TOXIC_WORD, "kindly", ""], [1 + 9 * y, 9 - 8 * y, 9], k=2)
        for y in labels
    ]
    texts = [" ".join([generate_text(rng, 12), *suffix]) for suffix in suffixes]
    ngram_counts = [Counter(settings.ngrams(text).tolist()) for text in texts]
    class_sizes = np.array([140, 60])
    log_ratios = {}
    for ngram in sorted(set().union(*ngram_counts)):
        doc_freq = np.bincount(labels, [ngram in counts for counts in ngram_counts])
        observed = np.array([doc_freq, class_sizes - doc_freq])
        g_statistic = (
            2
            * np.log(
                (observed / np.outer(observed.sum(axis=1), class_sizes / 200))
                ** observed
            ).sum()
        )
        clean_rate, toxic_rate = doc_freq / class_sizes
        if g_statistic > 16 and (
            toxic_rate >= 2 * clean_rate
            or uses_clean_ngrams
            and clean_rate >= 2 * toxic_rate
        ):
            log_ratios[ngram] = math.log(
                (doc_freq[1] + 1) / 62 / ((doc_freq[0] + 1) / 142)
            )
    assert (min(log_ratios.values()) < 0) == uses_clean_ngrams

    length_norm = np.sqrt(1 + np.array([[len(text)] for text in texts]) / 3000)
    log_tf = np.log2(
        1
        + [[counts[ngram] for ngram in log_ratios] for counts in ngram_counts]
        / length_norm
    )
    design = np.column_stack([log_tf * list(log_ratios.values()), np.ones(200)])
    sample_weights = np.sqrt(140 / class_sizes)[labels]
    coefficients = np.zeros(len(log_ratios) + 1)
    penalty = np.diag(
        [settings.penalty * sample_weights.mean()] * len(log_ratios) + [0]
    )
    for _ in range(30):
        expected = 1 / (1 + np.exp(-design @ coefficients))
        gradient = (
            design.T @ (sample_weights * (expected - labels)) + penalty @ coefficients
        )
        hessian = (
            design.T * (sample_weights * expected * (1 - expected)) @ design + penalty
        )
        coefficients -= np.linalg.solve(hessian, gradient)

    model = fit_toxicity(
        create_small_df(spark, zip(texts, labels), EXAMPLES_SCHEMA), settings
    )
    scores = sorted(model.score(documents(spark, enumerate(texts))).collect())
    assert model.features.tolist() == list(log_ratios)
    assert model.weights == pytest.approx(
        coefficients[:-1] * list(log_ratios.values()), rel=2e-3
    )
    assert [row.score for row in scores] == pytest.approx(expected, abs=1e-3)


def test_cross_validation_scores_each_example_once_out_of_fold(spark):
    rng = Random(8)
    examples = [
        (f"{generate_text(rng, 9)} {TOXIC_WORD * (i % 2)}", i % 2) for i in range(120)
    ]
    examples += [("an insult that nobody else uses", 1)] * 9
    confusion = cross_validate(
        create_small_df(spark, examples, EXAMPLES_SCHEMA), ToxicitySettings(), n_folds=2
    )
    assert confusion == (60, 9, 0, 60)


def test_sampled_fit_detects_unseen_spellings_at_any_position(spark):
    rng = Random(6)
    examples = [
        (f"{generate_text(rng, 30)} {TOXIC_WORD * (i % 2)}", i % 2) for i in range(300)
    ]
    examples += [(None, 0), ("", None), (TOXIC_WORD, 7)]
    settings = ToxicitySettings(max_fit_values=6000)
    model = fit_toxicity(create_small_df(spark, examples, EXAMPLES_SCHEMA), settings)
    toxic_rows = [
        (-1, f"{generate_text(rng, 500)} {TOXIC_WORD.upper()}S"),
        (-2, f"you {TOXIC_WORD[:-1]}!"),
    ]
    scores = model.score(documents(spark, make_edge_case_rows() + toxic_rows)).collect()
    assert_same_rows(
        [row[:1] for row in scores],
        [row[:1] for row in make_edge_case_rows() + toxic_rows],
    )
    assert {row.doc_id for row in scores if row.score >= 0.5} == {-1, -2}


@pytest.mark.parametrize(
    "examples, score", [([], 1 / 3), ([("a", 0), ("a", 0), ("b", 0)], 1 / 5)]
)
def test_score_is_constant_when_a_class_is_missing(spark, examples, score):
    model = fit_toxicity(create_small_df(spark, examples, EXAMPLES_SCHEMA))
    scores = model.score(documents(spark, [(1, TOXIC_WORD), (2, None)])).collect()
    assert [row.score for row in scores] == pytest.approx([score] * 2)


def test_handles_conflicting_duplicate_and_null_labels(spark):
    label_rows = [(1, 0), (1, 1), (2, None), (3, 0), (3, 0), (None, 1), (9, 1)]
    docs = documents(spark, [(1, "both"), (2, "none"), (3, None), (None, "no id")])
    labelled_df = labelled_texts(
        docs, create_small_df(spark, label_rows, "doc_id bigint, toxic int")
    )
    assert_same_rows(labelled_df.collect(), [("both", 1), ("", 0)])


def test_ngram_hashes_are_consistent_and_collision_free():
    text = " ab ab🎬 ab🎬 ba "
    ngrams = np.array(
        [text[i : i + n] for n in (2, 3) for i in range(len(text) - n + 1)], object
    )
    hashes = ToxicitySettings(ngram_sizes=(2, 3)).ngrams(text.strip().upper())
    assert np.array_equal(hashes[:, None] == hashes, ngrams[:, None] == ngrams)
