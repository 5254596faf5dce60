"""Test text statistics, robust covariance estimation and the quality filter built on them."""

import math
import re
from collections import Counter
from itertools import count
from random import Random

import numpy as np
import pytest

from reelfit.functions.literals import create_small_df
from reelfit.llm import jobs, robust_covariance
from reelfit.llm.corpus import read_corpus
from reelfit.llm.jobs_sql import BASE_QUALITY_COUNTS_SQL
from reelfit.llm.quality import QualityRules, drop_low_quality, judge_quality
from reelfit.llm.robust_covariance import (
    chi_square_quantile,
    fit_mcd,
    with_mahalanobis_distance,
)
from reelfit.operators.lookup import join_lookups
from tests.llm.support import (
    assert_matches_sql,
    assert_same_rows,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import get_test_data_dir

# For six degrees of freedom: the chi-square cutoffs for tail probabilities of 1e-6 and 2.5%, and
# the covariance consistency factors for the central 60% and 97.5% of a normal distribution.
LIMIT, NEAR = 38.258336, 14.449375
INFLATION_FACTORS = {
    fraction: robust_covariance._consistency_factor(fraction, 6)
    for fraction in (0.6, 0.975)
}


def compute_expected_counts(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeats = len(
        {i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)}
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        n_repeats,
        len(words) < 10 or 100 * n_repeats > 20 * len(words),
    )


def compute_feature_vector(text: str) -> list[float]:
    n_words, n_chars, n_symbols, n_dup_lines, n_repeats, _ = compute_expected_counts(
        text
    )
    char_class_counts = (
        n_symbols,
        sum(map(str.isupper, text)),
        n_chars - sum(map(str.isalpha, text)),
    )
    return [
        math.log((n_chars + 50) / (n_words + 10)) / 0.12,
        *(
            math.sqrt(n / (n_chars + 100)) / scale
            for n, scale in zip(char_class_counts, (0.03, 0.06, 0.08))
        ),
        math.sqrt(n_dup_lines / (len(text.splitlines()) + 5)) / 0.14,
        math.sqrt(n_repeats / (n_words + 10)) / 0.14,
    ]


def squared_mahalanobis_distances(
    points: np.ndarray, mean: np.ndarray, cholesky_factor: np.ndarray
) -> np.ndarray:
    return (np.linalg.solve(cholesky_factor, (points - mean).T) ** 2).sum(axis=0)


def fit_reference_mcd(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the reweighted MCD mean and Cholesky factor, using C-steps from three initial fits."""

    def fit_weighted(
        weights: np.ndarray, consistency_factor: float
    ) -> tuple[np.ndarray, np.ndarray]:
        covariance = consistency_factor * np.cov(
            points.T, aweights=weights, ddof=0
        ) + np.eye(6)
        return np.average(points, 0, weights), np.linalg.cholesky(covariance)

    def run_c_steps(fit: tuple, restart_from_farthest: bool) -> tuple[float, tuple]:
        previous_log_det = math.inf
        for step in count():
            sign, fraction = (
                (-1, 0.4) if restart_from_farthest and step == 1 else (1, 0.6)
            )
            distance_bin = sign * np.floor(
                32 * np.log1p(squared_mahalanobis_distances(points, *fit))
            )
            n_remaining = math.ceil(fraction * len(points)) - (
                distance_bin[:, None] > distance_bin
            ).sum(axis=1)
            weights = np.clip(
                n_remaining / (distance_bin[:, None] == distance_bin).sum(axis=1), 0, 1
            )
            fit = fit_weighted(weights, INFLATION_FACTORS[0.6])
            log_det = 2 * np.log(np.diag(fit[1])).sum()
            if sign == 1 and log_det >= previous_log_det - 0.005:
                return log_det, fit
            previous_log_det = log_det

    median_fit = np.median(points.round(1), axis=0), np.eye(6)
    starts = [
        (fit_weighted(np.ones(len(points)), 1), False),
        (median_fit, False),
        (median_fit, True),
    ]
    _, raw_fit = min(
        (run_c_steps(*start) for start in starts), key=lambda result: result[0]
    )
    return fit_weighted(
        1.0 * (squared_mahalanobis_distances(points, *raw_fit) <= NEAR),
        INFLATION_FACTORS[0.975],
    )


def test_per_group_estimates_match_numpy_for_all_group_sizes(spark):
    rng, rows = Random(4), []
    group_sizes = {
        ("en", "a"): 49,
        ("en", "b"): 50,
        ("en", "c"): 7,
        ("de", "a"): 12,
        ("fr", "a"): 1,
    }
    for n_symbols, (group, size) in enumerate(group_sizes.items()):
        plain_texts = (generate_text(rng, rng.randint(40, 200)) for _ in range(size))
        texts = [text.replace(" ", " # ", n_symbols) for text in plain_texts]
        rows += [(text, *group) for text in [texts[0].replace(" ", "$$ "), *texts[1:]]]
    points, expected = np.array([compute_feature_vector(row[0]) for row in rows]), []
    for group, size in group_sizes.items():
        fit = fit_reference_mcd(points)
        for n_keys in (1, 2):
            group_points = points[[row[1:][:n_keys] == group[:n_keys] for row in rows]]
            fit = [
                (len(group_points) * a + 10 * b) / (len(group_points) + 10)
                for a, b in zip(fit_reference_mcd(group_points), fit)
            ]
        expected += np.sqrt(squared_mahalanobis_distances(group_points, *fit)).tolist()
        assert np.flatnonzero(np.square(expected[-size:]) > LIMIT).tolist() == [0]

    actual = sorted(
        judge_quality(documents(spark, [(i, *r) for i, r in enumerate(rows)])).collect()
    )
    assert [row.distance for row in actual] == pytest.approx(expected, rel=1e-6)
    assert [row.kept for row in actual] == [
        distance**2 <= LIMIT for distance in expected
    ]


def test_results_are_stable_when_corpus_grows_by_one_document(spark):
    rng = Random(5)
    texts = [
        generate_text(rng, 80).replace(" ", "$$ "),
        *(generate_text(rng, 80) for _ in range(49)),
    ]
    smaller, larger = (
        sorted(judge_quality(documents(spark, enumerate(texts[:n]))).collect())
        for n in (49, 50)
    )
    assert [row.doc_id for row in smaller + larger if not row.kept] == [0, 0]
    assert smaller[0].distance == pytest.approx(larger[0].distance, rel=0.02)


def test_quality_job_matches_sql_and_labels(spark):
    data_dir = get_test_data_dir("sf0.01")
    quality_df = jobs.quality_rules(spark, data_dir)
    assert_matches_sql(
        quality_df.drop("kept", "distance"), data_dir, BASE_QUALITY_COUNTS_SQL
    )
    assert quality_df.where("base_failed AND kept").isEmpty()
    labelled_df = quality_df.where("NOT base_failed").join(
        read_corpus(spark, data_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.selectExpr("quality", "int(kept) k")
        .groupBy("quality")
        .avg("k")
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1


def test_counts_handle_edge_cases_and_overlapping_repeats(spark):
    rng = Random(2)
    repetitive_texts = [" ".join(rng.choices("ab", k=n)) for n in range(60)]
    other_texts = [
        "a " * 6,
        "x\n \nx\n \nx \n#<>",
        "ab c d e f . a bc d e f",
        "a b c d e " * 20_000,
    ]
    rows = make_edge_case_rows() + list(enumerate(repetitive_texts + other_texts, 1000))
    actual = judge_quality(documents(spark, rows)).collect()
    expected = [(doc_id, *compute_expected_counts(text or "")) for doc_id, text in rows]
    assert_same_rows([row[:7] for row in actual], expected)
    assert all(row.base_failed == (row.distance is None) for row in actual)
    assert all(
        row.kept == (not row.base_failed and row.distance**2 <= LIMIT) for row in actual
    )


def test_outliers_are_detected_relative_to_their_source(spark, without_broadcast):
    rng = Random(3)

    def generate_table_text() -> str:
        return generate_text(rng, 80).replace(" ", " | ")

    valid_rows = [(generate_text(rng, 80), "en", "web") for _ in range(120)]
    valid_rows += [(generate_table_text(), "en", None) for _ in range(50)]
    valid_rows += [
        (generate_text(rng, 80), "en", "rare"),
        (generate_text(rng, 30_000), None, None),
    ]
    low_quality_rows = [(generate_table_text(), "en", "web") for _ in range(15)] + [
        (generate_table_text(), "en", "rare")
    ]
    low_quality_rows += [
        (generate_text(rng, 80).upper(), "xx", "web"),
        (None, "en", "web"),
    ]
    docs_df = documents(
        spark, [(i, *row) for i, row in enumerate(valid_rows + low_quality_rows)]
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert sorted(row.doc_id for row in filtered_df.select("doc_id").collect()) == list(
        range(len(valid_rows))
    )


def test_mcd_tolerates_one_third_outliers_and_captures_correlation(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[400.0, 380.0], [380.0, 400.0]])
    inliers = rng.multivariate_normal([50, -20], covariance, 3000)
    # These are within the inlier range on each axis and only stand out by violating the correlation.
    outliers = rng.normal([80, -50], 3, (1000, 2))
    rows = [(1, *p) for p in inliers] + [
        (2, *p) for p in np.vstack([inliers[:2000], outliers])
    ]
    points_df = create_small_df(spark, rows, "group bigint, x double, y double")
    fits = fit_mcd(points_df, ["x", "y"], 0.6)

    estimates = {row.group: row for row in fits.table.collect()}
    for fit in estimates.values():
        assert (fit.mean_0, fit.mean_1) == pytest.approx((50, -20), abs=2)
    fit = estimates[1]
    cholesky_factor = np.array([[fit.root_0_0, 0], [fit.root_1_0, fit.root_1_1]])
    assert cholesky_factor @ cholesky_factor.T == pytest.approx(covariance, rel=0.15)

    distances_pdf = (
        with_mahalanobis_distance(join_lookups(points_df, fits), ["x", "y"])
        .toArrow()
        .to_pandas()
    )
    group_pdf = distances_pdf[distances_pdf.group == 1]
    whitened = np.linalg.solve(
        cholesky_factor, (group_pdf[["x", "y"]].to_numpy() - [fit.mean_0, fit.mean_1]).T
    )
    assert group_pdf.squared_distance.to_numpy() == pytest.approx(
        (whitened**2).sum(axis=0)
    )
    assert (
        distances_pdf.squared_distance > chi_square_quantile(1 - 1e-6, 2)
    ).sum() == len(outliers)


def test_converged_groups_are_skipped_in_later_iterations(spark, monkeypatch):
    groups_by_step = []
    original_concentrate = robust_covariance._concentrate

    def concentrate_spy(distances_df, *args):
        groups_by_step.append(
            {group for (group,) in distances_df.select("fit.group").collect()}
        )
        return original_concentrate(distances_df, *args)

    monkeypatch.setattr(robust_covariance, "_concentrate", concentrate_spy)
    skewed_values = np.random.default_rng(1).lognormal(5, 1, 500)
    rows = [(1, 7.0)] * 100 + [(2, x) for x in skewed_values]
    fits = fit_mcd(create_small_df(spark, rows, "group bigint, x double"), ["x"], 0.6)
    assert groups_by_step[:4] == [{1, 2}] * 3 + [{2}]
    assert fits.table.where("group = 1").collect() == [
        (1, pytest.approx(7), pytest.approx(1))
    ]


@pytest.mark.parametrize(
    "share, degrees, value", [(0.95, 1, 3.8415), (0.999, 6, 22.4577)]
)
def test_chi_square_quantiles(share, degrees, value):
    assert chi_square_quantile(share, degrees) == pytest.approx(value, abs=1e-4)


def test_rejects_support_fraction_below_half():
    with pytest.raises(ValueError, match="support"):
        QualityRules(support=0.4)
