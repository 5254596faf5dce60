"""Tests for the core behavior of boosted trees, using only a few boosting rounds."""

from dataclasses import replace
from datetime import datetime

import numpy as np
import pytest

from reelfit.concurrency import map_concurrently
from reelfit.functions.literals import create_small_df
from reelfit.functions.metrics import error, rmse
from reelfit.models.binning import compute_bin_edges
from reelfit.models.boosting import BoostedModel, TreeSettings, feature_importance
from reelfit.models.comparison import ScoringError, score_holdout
from reelfit.models.families import BASIC_FAMILY
from reelfit.models.totals import compute_training_totals
from reelfit.models.tree_blocks import BLOCK_ROWS, FeatureEncoding
from reelfit.operators.features import Catalog
from reelfit.plans.inputs import Inputs
from reelfit.plans.prediction_sql import ADDITIVE_PREDICTIONS
from reelfit.sources.tables import SCHEMAS
from tests.support import configured, get_test_data_dir

SMALL_TREE_SETTINGS = TreeSettings(n_rounds=2, max_depth=3)


def make_ratings_by_year(spark, rating_fn):
    """Return ratings that depend only on release year and review year, and their catalog."""
    movies = [(0, "Old (1950)", None), (1, "New (2000)", None)]
    rows = [
        (i, 1, i % 2, rating_fn(i % 2, i // 2 % 2), datetime(2010 + i // 2 % 2, 1, 1))
        for i in range(40)
    ]
    ratings = create_small_df(spark, rows, SCHEMAS["ratings"])
    return ratings, Catalog.of(create_small_df(spark, movies, SCHEMAS["movies"]))


def fit(ratings, catalog, settings: TreeSettings) -> BoostedModel:
    totals = compute_training_totals(ratings, catalog)
    return BoostedModel.fit(
        ratings, totals, BASIC_FAMILY, BASIC_FAMILY.preset, settings
    )


def test_trees_are_independent_of_partitioning_and_concurrent_fits(spark):
    inputs = Inputs(spark, get_test_data_dir("sf0.1"))
    ratings = inputs.usable_ratings().filter("user_id % 5 = 0")
    catalog = inputs.catalog()
    assert ratings.count() > BLOCK_ROWS

    def fit_and_predict(n_partitions: int) -> np.ndarray:
        model = fit(
            ratings.repartition(n_partitions), catalog, TreeSettings(n_rounds=3)
        )
        return (
            model.predict(ratings).toArrow().sort_by("row_id")["prediction"].to_numpy()
        )

    expected = fit_and_predict(1)
    with configured(spark, {"spark.sql.shuffle.partitions": "7"}):
        for actual in map_concurrently(spark, fit_and_predict, [2, 9]):
            assert np.abs(actual - expected).max() < 1e-9


def test_bins_are_equal_frequency_and_separate_rare_values(spark):
    df = spark.range(10_000).selectExpr(
        "id / 1000 AS even",
        "CASE id WHEN 0 THEN 1999D WHEN 1 THEN NULL ELSE 2000 END AS year",
    )
    weighted_df = df.selectExpr(
        "*", "0 AS fit", "explode(sequence(1, IF(even < 5, 3, 1)))"
    )
    [edges] = compute_bin_edges(weighted_df, df.columns, [5])
    assert edges[0] == pytest.approx([5 / 3, 10 / 3, 5], abs=0.01)
    [year_codes] = FeatureEncoding(edges[1:], []).encode(
        *df.selectExpr("0L", "year").toArrow().columns
    )
    assert year_codes[:3].tolist() == [1, 0, 2] and np.bincount(
        year_codes
    ).tolist() == [1, 1, 9998]


def test_trees_capture_interaction_missed_by_additive_effects(spark):
    ratings, catalog = make_ratings_by_year(
        spark, lambda new_movie, recent_review: 2.0 + 2 * (new_movie and recent_review)
    )
    scores = (
        fit(ratings, catalog, SMALL_TREE_SETTINGS)
        .predict(ratings)
        .agg(rmse(error("baseline")), rmse(error()))
    )
    baseline_rmse, tree_rmse = scores.first()
    assert baseline_rmse > 0.7 and tree_rmse < 1e-9


def test_learning_rate_and_feature_importance_with_two_independent_effects(
    spark, tmp_path
):
    ratings, catalog = make_ratings_by_year(
        spark, lambda new_movie, recent_review: 1.0 + new_movie + 2 * recent_review
    )
    model = fit(ratings, catalog, TreeSettings(n_rounds=3, max_depth=1))
    # The first stump fits the review year effect; each later one removes 30% of the residual.
    assert model.rmse_per_round(model.examples(ratings)) == pytest.approx(
        [0.5, 0.35, 0.245]
    )
    importances = dict(
        row[:2] for row in feature_importance(model.save(str(tmp_path))).collect()
    )
    assert importances["review_year"] == pytest.approx(1 / (1 + 0.5**2 + 0.35**2))


def test_holdout_row_without_prediction_raises_scoring_error(spark):
    ratings, catalog = make_ratings_by_year(spark, lambda new_movie, recent_review: 3.0)
    unseen_user_ratings = ratings.withColumn("user_id", ratings.row_id)
    with pytest.raises(ScoringError):
        score_holdout(fit(ratings, catalog, SMALL_TREE_SETTINGS), unseen_user_ratings)


@pytest.fixture(scope="module")
def shared_output(tmp_path_factory) -> str:
    """Return an output directory shared across jobs, so data splits are computed only once."""
    return str(tmp_path_factory.mktemp("trees"))


@pytest.mark.parametrize(
    "limit, splits",
    [
        ({"min_leaf_rows": 20}, True),
        ({"min_leaf_rows": 21}, False),
        ({"min_gain": 1.1}, False),
    ],
)
def test_split_requires_min_leaf_rows_and_min_gain(spark, limit, splits):
    ratings, catalog = make_ratings_by_year(
        spark, lambda new_movie, recent_review: 1.0 + 2 * recent_review
    )
    predictions = fit(ratings, catalog, TreeSettings(1, 1, **limit)).predict(ratings)
    assert {row.prediction for row in predictions.collect()} == (
        {1, 3} if splits else {2}
    )


@pytest.mark.parametrize(
    "name, value",
    [
        ("n_rounds", 0),
        ("min_gain", -1),
        ("column_share", 0),
        ("min_leaf_rows", 0),
        ("row_share", 2),
    ],
)
def test_rejects_out_of_range_setting(name, value):
    with pytest.raises(ValueError, match=name):
        TreeSettings(**{name: value})
