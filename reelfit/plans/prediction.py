"""Jobs that fit the additive model on all historical ratings and run batch inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelfit.functions.columns import is_valid_rating
from reelfit.functions.literals import double
from reelfit.models.effects import (
    EffectModel,
    MovieEffects,
    fit_movie_effects,
    fit_user_effects,
)
from reelfit.models.families import ALL_GENRE_PRESET, BASIC_PRESET, Lambdas
from reelfit.models.joint import fit_joint_effects
from reelfit.models.neighbors import NeighborhoodModel
from reelfit.models.recommend import recommend
from reelfit.models.refresh import refresh_model
from reelfit.models.similarity import compute_movie_residuals, find_nearest_movies
from reelfit.models.totals import compute_training_totals
from reelfit.operators.features import Catalog
from reelfit.plans.inputs import Inputs
from reelfit.storage.bundles import find_bundle, load_bundle
from reelfit.storage.scratch import frees_scratch, generate_scratch_path

_EVENT = ("event_id", "user_id", "movie_id")


def sequential_genre_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit genre effects sequentially, each on the residuals of the previous ones."""
    return _fit_genre_and_movie_effects(Inputs(spark, data_dir)).genre_effects.table(
        spark
    )


def movie_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each movie's regularized deviation from the global mean rating."""
    totals = compute_training_totals(Inputs(spark, data_dir).usable_ratings())
    effects = fit_movie_effects(totals, BASIC_PRESET.movie).lookup.table
    return effects.select(
        "movie_id", double(totals.mu).alias("mu"), "movie_ratings", "b_movie"
    )


def movie_effects_genre_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit movie effects that shrink toward the movie's summed genre effect instead of zero."""
    effects = _fit_genre_and_movie_effects(Inputs(spark, data_dir)).lookup.table
    return effects.select("movie_id", "movie_ratings", "b_genre", "b_movie")


def user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each user's regularized rating bias after subtracting the movie effects."""
    ratings = Inputs(spark, data_dir).usable_ratings()
    fitted_movie_effects = fit_movie_effects(
        compute_training_totals(ratings), BASIC_PRESET.movie
    )
    return fit_user_effects(ratings, fitted_movie_effects, BASIC_PRESET.user).drop(
        "residual_sum"
    )


@frees_scratch
def joint_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alternately refit movie and user effects until they converge."""
    return fit_joint_effects(Inputs(spark, data_dir).usable_ratings(), BASIC_PRESET)


def additive_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lambdas: Lambdas = None,
) -> DataFrame:
    """Fit and save the all-genre model, then reload it and score each feed event."""
    inputs = Inputs(spark, data_dir)
    location = output_dir or generate_scratch_path(spark, "additive-model")
    _fit_all_genre_model(inputs, inputs.catalog(), lambdas).save(location)
    restored_model = EffectModel.restore(load_bundle(spark, location))
    return restored_model.predict(inputs.events().select(*_EVENT))


def cold_start_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each feed event, falling back to genre effects and the mean for unseen users and movies."""
    inputs = Inputs(spark, data_dir)
    catalog = inputs.catalog()
    scored = _fit_all_genre_model(inputs, catalog).predict_with_fallback(
        inputs.events(), catalog
    )
    return scored.select("event_id", "user_known", "movie_known", "prediction")


@frees_scratch
def neighborhood_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each feed event, using similar users and movies where ratings are sparse."""
    inputs = Inputs(spark, data_dir)
    catalog = inputs.catalog()
    effects = _fit_all_genre_model(inputs, catalog)
    model = NeighborhoodModel.fit(inputs.usable_ratings(), effects, catalog)
    return model.predict(inputs.events()).drop("rated_at", "received_at")


def top_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten unrated movies by predicted rating."""
    ratings = Inputs(spark, data_dir).usable_ratings()
    return recommend(EffectModel.fit(ratings, BASIC_PRESET), ratings)


@frees_scratch
def effects_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the saved model with feed events and report how each effect changed.

    The first run saves a model fitted on historical ratings; later runs apply only new events.
    """
    inputs = Inputs(spark, data_dir)
    location = output_dir or generate_scratch_path(spark, "refreshed-model")
    history = inputs.usable_ratings()
    bundle = find_bundle(spark, location) or EffectModel.fit(
        history, BASIC_PRESET
    ).save(location)
    return refresh_model(bundle, history, inputs.events().filter(is_valid_rating()))[
        "moves"
    ]


def _fit_genre_and_movie_effects(inputs: Inputs) -> MovieEffects:
    totals = compute_training_totals(inputs.usable_ratings(), inputs.catalog())
    return fit_movie_effects(totals, ALL_GENRE_PRESET.movie, inputs.genres.labels)


def _fit_all_genre_model(
    inputs: Inputs, catalog: Catalog, lambdas: Lambdas = None
) -> EffectModel:
    family = inputs.family("all_genre", lambdas)
    return EffectModel.fit(
        inputs.usable_ratings(), family.preset, catalog, family.genres
    )


@frees_scratch
def similar_movies(
    spark: SparkSession, data_dir: str, lambdas: Lambdas = None
) -> DataFrame:
    """Return each movie's ten nearest neighbors by cosine similarity of rating residuals."""
    inputs = Inputs(spark, data_dir)
    ratings = inputs.usable_ratings()
    effects = EffectModel.fit(ratings, inputs.family("basic", lambdas).preset)
    return find_nearest_movies(compute_movie_residuals(ratings, effects))
