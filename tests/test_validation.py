"""Tests that the model validation tools recover known results from small synthetic datasets."""

import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelfit.functions.literals import create_small_df
from reelfit.models.backtest import backtest
from reelfit.models.effects import EffectModel, Shrinkage, ModelVariant, fit_variants
from reelfit.models.families import BASIC_FAMILY, TWO_GENRE_FAMILY
from reelfit.models.ranking import ndcg
from reelfit.models.significance import compute_paired_gains
from reelfit.models.totals import compute_subset_totals, compute_training_totals
from reelfit.models.variances import estimate_shrinkage
from reelfit.operators.drift import measure_drift
from reelfit.operators.features import Catalog
from reelfit.operators.lookup import Lookup
from reelfit.plans.inputs import Inputs
from reelfit.sources.tables import RATING_FIELDS_DDL, SCHEMAS
from tests.support import assert_rows_equal, rows_of

RATINGS_SCHEMA_NO_TIMESTAMP = "user_id bigint, movie_id bigint, rating double"


@pytest.fixture
def catalog(spark) -> Catalog:
    movies = [(1, "Old (1955)", "Drama"), (2, "New (2005)", "Horror")]
    return Catalog.of(create_small_df(spark, movies, SCHEMAS["movies"]))


def test_batch_fitted_variants_match_individual_fits(spark, odd_data):
    inputs = Inputs(spark, odd_data)
    ratings = inputs.usable_ratings()
    subsets = [F.expr("row_id % 5 = 0"), F.expr("row_id > 900")]
    totals = compute_subset_totals(ratings, subsets, inputs.catalog())
    variants = [
        ModelVariant(totals[0], Shrinkage(), (), subsets[0]),
        ModelVariant(
            totals[1], TWO_GENRE_FAMILY.preset, TWO_GENRE_FAMILY.genres, subsets[1]
        ),
    ]
    for variant, model in zip(variants, fit_variants(ratings, variants), strict=True):
        train_df = ratings.filter(variant.trains)
        expected_model = EffectModel.fit(
            train_df, variant.shrinkage, inputs.catalog(), variant.genres
        )
        for name, table in expected_model.tables().items():
            assert_rows_equal(model.tables()[name], rows_of(table))
    with pytest.raises(ValueError, match="share one table"):
        fit_variants(
            ratings,
            [*variants, ModelVariant(compute_training_totals(ratings), Shrinkage())],
        )


def test_backtest_does_not_train_on_future_data(spark, catalog):
    start = datetime(2020, 1, 1, 23, 59, 59)
    rows = [(1, 1, 2.0, start + timedelta(days=i)) for i in range(9)]
    rows += [(2, 1, 5.0, start + timedelta(days=9)), (2, 1, 5.0, None)]
    folds = backtest(
        create_small_df(spark, rows, RATING_FIELDS_DDL),
        catalog,
        BASIC_FAMILY,
        n_folds=2,
    )
    jan_9 = date(2020, 1, 9)
    jan_10 = date(2020, 1, 10)
    assert_rows_equal(
        folds,
        [
            (1, jan_9, jan_9, 8, 1, 0, 0.0, 0.0, 0.0),
            (2, jan_10, jan_10, 9, 1, 1, 3.0, None, 3.0),
        ],
    )


def test_duplicating_user_ratings_does_not_reduce_standard_error(spark, odd_data):
    ratings = Inputs(spark, odd_data).usable_ratings()
    totals = compute_training_totals(ratings)
    regularized, unregularized = fit_variants(
        ratings, [ModelVariant(totals, Shrinkage(n, n)) for n in (1000, 0)]
    )
    models = {"stiff": regularized, "plain": unregularized, "same": unregularized}
    original_gains, duplicated_gains = (
        compute_paired_gains(models, df).select("model", "gain", "se", "gain_low")
        for df in (ratings, ratings.union(ratings))
    )
    improved_row, unchanged_row = rows_of(original_gains)
    assert improved_row[3] > 0 and unchanged_row == ("same", 0, 0, 0)
    assert_rows_equal(duplicated_gains, [improved_row, unchanged_row])


def test_ndcg_matches_manual_calculation_and_filters_by_rank_before_shuffle(
    spark, capsys
):
    scores = [(1, 3.0, 1.0), (2, 2.0, 2.0), (3, 1.0, 2.0)]
    scores_df = create_small_df(
        spark, scores, "movie_id bigint, best double, poor double"
    )
    # Users 2 and 3 are excluded: one rated a single movie, the other has no positive gain.
    rows = [(1, 1, 5.0), (1, 2, 4.0), (1, 2, 2.0), (1, 3, 1.0), (2, 1, 5.0)]
    rows += [(3, 1, 0.0), (3, 2, -1.0)]
    result = ndcg(
        Lookup(scores_df, "movie_id"),
        create_small_df(spark, rows, RATINGS_SCHEMA_NO_TIMESTAMP),
        k=2,
    )
    poor_ndcg = (3 + 1 / math.log2(3)) / (5 + 3 / math.log2(3))
    assert_rows_equal(result, [("best", 1, 1.0), ("poor", 1, poor_ndcg)])
    result.explain()
    assert "row_number(), 2, Partial" in capsys.readouterr().out


def test_estimated_shrinkage_matches_true_variance_ratio(spark):
    rng = np.random.default_rng(0)
    user_ids, movie_ids = rng.integers(2000, size=(2, 60_000))
    rating_values = (
        3 + rng.normal(0, 0.4, 2000)[user_ids] + rng.normal(0, 0.5, 2000)[movie_ids]
    )
    rating_values += rng.normal(0, 0.8, len(rating_values))
    ratings = create_small_df(
        spark, zip(user_ids, movie_ids, rating_values), RATINGS_SCHEMA_NO_TIMESTAMP
    )
    estimates = estimate_shrinkage(ratings, compute_training_totals(ratings)).select(
        "kind", "shrinkage"
    )
    # Between-user variance counts as noise when estimating a movie's effect.
    expected = {"movie": (0.8**2 + 0.4**2) / 0.5**2, "user": 0.8**2 / 0.4**2}
    assert dict(estimates.collect()) == pytest.approx(expected, rel=0.15)


def test_shrinkage_is_null_when_noise_explains_all_variance(spark):
    rows = [
        (user, movie, 1.0 + 4 * (user == movie)) for user in (1, 2) for movie in (1, 2)
    ]
    ratings = create_small_df(spark, rows, RATINGS_SCHEMA_NO_TIMESTAMP)
    estimates = estimate_shrinkage(ratings, compute_training_totals(ratings))
    assert_rows_equal(
        estimates, [(kind, 2, 8.0, -4.0, None) for kind in ("movie", "user")]
    )


def test_drift_equals_total_variation_distance(spark, catalog):
    history = create_small_df(spark, [(1, 1, 4.0)] * 8, RATINGS_SCHEMA_NO_TIMESTAMP)
    incoming = create_small_df(
        spark,
        [(1, 1, 4.0), (1, 1, 4.0), (1, 2, 4.0), (1, 9, 1e300)],
        RATINGS_SCHEMA_NO_TIMESTAMP,
    )
    drift = dict(measure_drift(history, incoming, catalog).drop("rank_no").collect())
    features = ("rating", "release_decade", "Drama", "Horror", "War")
    assert [drift[feature] for feature in features] == [0.25, 0.5, 0.5, 0.5, 0.25]
    empty_input_drift = measure_drift(history, incoming.limit(0), catalog)
    assert {row.distance for row in empty_input_drift.collect()} == {None}
