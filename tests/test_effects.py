"""Tests for the additive effects model and the models built on it."""

import numpy as np
import pytest

from reelfit.functions.columns import is_valid_rating
from reelfit.functions.genres import STANDARD_GENRES, GenreVocabulary
from reelfit.functions.literals import create_small_df
from reelfit.functions.metrics import error, rmse
from reelfit.models.diagnostics import coverage_and_error
from reelfit.models.effects import EffectModel, Shrinkage
from reelfit.models.joint import fit_joint_effects
from reelfit.models.neighbors import NeighborhoodModel
from reelfit.models.recommend import recommend
from reelfit.models.tastes import FactorSettings, fit_latent_factors
from reelfit.operators.features import Catalog
from reelfit.plans import evaluation, prediction
from reelfit.plans.inputs import Inputs
from reelfit.plans.prediction_sql import COLD_START_PREDICTIONS
from reelfit.sources.tables import SCHEMAS
from reelfit.storage.bundles import load_bundle
from tests import brute_force
from tests.support import assert_rows_equal, get_test_data_dir, rows_of, run_sql

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double"
MOVIES = [
    (10, "Harbour Lights (1994)", "Drama"),
    (20, "Night Signal (1982)", "Horror|Sci-Fi"),
    (30, "Cellar, The (2001)", "Drama|Horror"),
    (40, "Paper Boats (1999)", "Children|Comedy"),
]
TRAIN = [
    *[(1, 10, 5.0), (1, 20, 3.0), (1, 30, 4.0)],
    *[(2, 10, 4.0), (2, 20, 1.0), (2, 40, 3.5)],
    *[(3, 10, 4.5), (3, 30, 3.0)],
]
TEST = [(1, 40, 4.0), (2, 30, 2.5), (3, 20, 2.0)]


def fit_small_model(spark, shrinkage: Shrinkage, genres) -> EffectModel:
    catalog = Catalog.of(create_small_df(spark, MOVIES, SCHEMAS["movies"]))
    return EffectModel.fit(
        create_small_df(spark, TRAIN, RATINGS_SCHEMA), shrinkage, catalog, genres
    )


@pytest.mark.parametrize(
    "genres, lambdas, b_movie, b_user, rmse",
    [
        (
            STANDARD_GENRES.labels,
            (0, 0),
            [1, -1.5, 0, 0],
            [0.666667, -0.5, -0.25],
            0.336788,
        ),
        ((), (1, 2), [0.75, -1, 0, 0], [0.35, -0.35, -0.0625], 0.460582),
        (
            ("Drama", "Horror"),
            (1, 2),
            [1.0375, -1.516667, 0.016667, -0.225],
            [0.3925, -0.259167, -0.138542],
            0.485953,
        ),
        (
            STANDARD_GENRES.labels,
            (1, 2),
            [1.033333, -1.5, 0.011111, -0.233333],
            [0.391111, -0.26, -0.136111],
            0.482980,
        ),
    ],
)
def test_restored_model_matches_expected_values(
    spark, tmp_path, genres, lambdas, b_movie, b_user, rmse
):
    fitted = fit_small_model(spark, Shrinkage(*lambdas), genres)
    fitted.save(str(tmp_path))
    model = EffectModel.restore(load_bundle(spark, str(tmp_path)))
    assert (model.movies.mu, model.shrinkage) == (3.5, Shrinkage(*lambdas))
    assert model.movies.genre_effects == fitted.movies.genre_effects
    movies, users = model.tables().values()
    assert_rows_equal(
        movies.select("movie_id", "b_movie"), zip([10, 20, 30, 40], b_movie), 1e-6
    )
    assert_rows_equal(users.select("user_id", "b_user"), zip([1, 2, 3], b_user), 1e-6)
    metrics = coverage_and_error(model, create_small_df(spark, TEST, RATINGS_SCHEMA))
    assert_rows_equal(metrics, [(3, 0, rmse, rmse)], 1e-6)


def test_overall_rmse_is_null_when_rows_are_unscored(spark):
    test_df = create_small_df(
        spark, [*TEST, (9, 10, 3.0), (1, 90, 3.0)], RATINGS_SCHEMA
    )
    metrics = coverage_and_error(fit_small_model(spark, Shrinkage(), ()), test_df)
    assert_rows_equal(metrics, [(5, 2, 0.336788, None)], 1e-6)


def test_fallback_rejects_mismatched_vocabulary(spark):
    catalog = Catalog.of(
        create_small_df(spark, MOVIES, SCHEMAS["movies"]), GenreVocabulary(("Drama",))
    )
    model = fit_small_model(spark, Shrinkage(), ["Drama"])
    with pytest.raises(ValueError, match="vocabulary"):
        model.predict_with_fallback(
            create_small_df(spark, TEST, RATINGS_SCHEMA), catalog
        )


def test_rejects_invalid_settings():
    with pytest.raises(ValueError):
        Shrinkage(0, -1)
    with pytest.raises(ValueError):
        GenreVocabulary(("Sci-Fi", "sci fi"))
    with pytest.raises(ValueError):
        GenreVocabulary(tuple(f"genre {i}" for i in range(64)))


@pytest.mark.parametrize("k", [10, 70])
def test_recommendations_for_users_with_few_unrated_movies(spark, k):
    movies = range(300)
    rated_by_user = {
        1: set(movies),
        2: set(movies) - {0, 63, 64, 299},
        3: set(range(128)),
        4: set(range(60)) | set(range(64, 250)),
        5: set(range(54)),
        6: {299},
    }
    rows = [
        (user, movie, 5 - movie / 100)
        for user in rated_by_user
        for movie in rated_by_user[user]
    ]
    ratings = create_small_df(spark, rows + rows[::7], RATINGS_SCHEMA)
    expected = [
        (user, rank, movie, 5 - movie / 100)
        for user in rated_by_user
        for rank, movie in enumerate(sorted(set(movies) - rated_by_user[user])[:k], 1)
    ]
    assert_rows_equal(
        recommend(EffectModel.fit(ratings, Shrinkage()), ratings, k), expected
    )


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_joint_effects_converge_to_fixed_point(spark, odd_data, scale):
    data_dir = odd_data if scale == "odd" else get_test_data_dir(scale)
    ratings = brute_force.load_usable_ratings(data_dir)
    actual = prediction.joint_effects(spark, data_dir).toArrow().to_pandas()
    actual = actual.set_index(["kind", "entity_id"]).sort_index()
    assert np.allclose(actual.mu, ratings.rating.mean())
    for kind, other_kind, shrinkage in (("movie", "user", 4.3), ("user", "movie", 5.3)):
        residuals = (
            ratings.rating
            - actual.mu.iloc[0]
            - ratings[f"{other_kind}_id"].map(actual.effect[other_kind])
        )
        groups = residuals.groupby(ratings[f"{kind}_id"])
        assert actual.n_ratings[kind].to_dict() == groups.size().to_dict()
        assert (
            np.abs(
                groups.sum() / (groups.size() + shrinkage) - actual.effect[kind]
            ).max()
            < 1e-3
        )


def test_joint_effects_raise_when_not_converged(spark):
    with pytest.raises(RuntimeError, match="sweeps"):
        fit_joint_effects(
            create_small_df(spark, TRAIN, RATINGS_SCHEMA),
            Shrinkage(1, 1),
            1e-12,
            max_sweeps=1,
        )


def test_iterative_models_handle_empty_input(spark, empty_data):
    assert prediction.joint_effects(spark, empty_data).isEmpty()
    assert prediction.neighborhood_predictions(spark, empty_data).isEmpty()


def test_neighborhood_model_reduces_holdout_rmse_for_sparse_and_dense_segments(spark):
    metrics = (
        evaluation.neighborhood_holdout_rmse(spark, get_test_data_dir("sf0.01"))
        .toArrow()
        .to_pandas()
    )
    for _, segment in metrics.groupby(metrics.sparse_user | metrics.sparse_movie):
        baseline_sse, model_sse = (
            segment.n_test @ segment[name] ** 2 for name in ("baseline_rmse", "rmse")
        )
        assert model_sse < 0.99 * baseline_sse


def test_neighborhood_model_reduces_feed_rmse_for_sparse_users_and_movies(spark):
    events = prediction.neighborhood_predictions(
        spark, get_test_data_dir("sf0.01")
    ).where(is_valid_rating())
    for predicate in ("user_ratings < 10", "user_ratings = 0", "movie_ratings < 10"):
        rmse_ratio = (
            events.where(predicate)
            .agg(rmse(error()) / rmse(error("baseline")))
            .first()[0]
        )
        assert rmse_ratio < 0.999, predicate


def test_latent_factors_raise_when_not_converged(spark):
    residuals = create_small_df(spark, TRAIN, RATINGS_SCHEMA).withColumnRenamed(
        "rating", "residual"
    )
    with pytest.raises(RuntimeError, match="settled"):
        fit_latent_factors(
            residuals,
            fit_small_model(spark, Shrinkage(), ()),
            FactorSettings(max_sweeps=1),
        )


def test_neighborhood_model_scores_every_event_using_fallback_baseline(spark, odd_data):
    scored = prediction.neighborhood_predictions(spark, odd_data).toArrow()
    fallback = run_sql(
        odd_data, f"SELECT event_id, prediction FROM ({COLD_START_PREDICTIONS})"
    )
    assert_rows_equal(scored.select(["event_id", "baseline"]), rows_of(fallback))
    assert np.isfinite(scored["prediction"].to_numpy()).all()


def test_user_factors_match_ridge_regression_solution(
    spark, odd_data, without_broadcast
):
    inputs = Inputs(spark, odd_data)
    settings = FactorSettings(3, 0.5, tolerance=0.5)
    ratings = inputs.usable_ratings()
    catalog = inputs.catalog()
    effects = EffectModel.fit(ratings, Shrinkage(5, 5), catalog)
    model = NeighborhoodModel.fit(ratings, effects, catalog, settings)
    user_factors, movie_factors = (
        factors.table.toArrow().to_pandas().set_index(factors.key)
        for factors in (model.tastes.users, model.tastes.movies)
    )
    for user_id, rows in (
        model.predict(ratings).toArrow().to_pandas().groupby("user_id")
    ):
        x = movie_factors.loc[rows.movie_id].to_numpy()
        y = rows.rating - rows.baseline - rows.b_peers
        expected_factors = np.linalg.solve(x.T @ x + 0.5 * np.eye(3), x.T @ y)
        assert np.allclose(user_factors.loc[user_id], expected_factors)
        assert np.allclose(rows.b_taste, x @ expected_factors)
