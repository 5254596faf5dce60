"""Jobs that profile the ratings: summaries, counts, correlations, curves and report bundles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelfit.functions.genres import STANDARD_GENRES, GenreVocabulary
from reelfit.operators import correlations, densities, exploration, profiles, trends
from reelfit.plans.inputs import Inputs
from reelfit.storage.bundles import load_bundle, save_bundle
from reelfit.storage.scratch import frees_scratch, materialize, generate_scratch_path


def movie_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize every rated movie: mean, count, release year and genre flags, ordered by id."""
    return profiles.add_genre_flags(
        _build_movie_profile(Inputs(spark, data_dir), STANDARD_GENRES), STANDARD_GENRES
    )


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize every user: rating count and mean rating."""
    return profiles.compute_user_stats(Inputs(spark, data_dir).usable_ratings())


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings and rated movies per genre."""
    inputs = Inputs(spark, data_dir)
    return profiles.count_genres(
        _build_movie_profile(inputs, inputs.genres), inputs.genres
    )


def rating_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank release year, review year and genres by their correlation with individual ratings."""
    inputs = Inputs(spark, data_dir)
    return correlations.correlate_ratings(inputs.usable_ratings(), inputs.catalog())


def movie_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank popularity, release year and genres by their correlation with mean movie rating."""
    inputs = Inputs(spark, data_dir)
    return correlations.correlate_movies(
        _build_movie_profile(inputs, inputs.genres), inputs.genres
    )


def trend_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a smoothed trend of mean movie rating by release year, with a 95% confidence band."""
    return trends.trend_by_year(
        _build_movie_profile(Inputs(spark, data_dir), GenreVocabulary(()))
    )


def trend_movie_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a smoothed trend of mean movie rating by rating count, with a 95% confidence band."""
    movie_stats = profiles.compute_movie_stats(Inputs(spark, data_dir).usable_ratings())
    return trends.trend_by_count(movie_stats, "movie_ratings")


def trend_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a smoothed trend of mean user rating by rating count, with a 95% confidence band."""
    return trends.trend_by_count(user_profile(spark, data_dir), "user_ratings")


def genre_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate mean movie rating densities in and outside Drama, Horror, Fantasy and Thriller."""
    genres = GenreVocabulary(densities.REPORT_GENRES)
    return densities.density_curves(
        materialize(_build_movie_profile(Inputs(spark, data_dir), genres)), genres
    )


def genre_density_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between the mean movie rating densities in and outside each genre."""
    inputs = Inputs(spark, data_dir)
    return densities.density_overlaps(
        materialize(_build_movie_profile(inputs, inputs.genres)), inputs.genres
    )


def approx_profile_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of ratings, popularity, activity and mean ratings."""
    return profiles.estimate_quantiles(Inputs(spark, data_dir).usable_ratings())


def approx_genre_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and movie counts per genre and review year."""
    inputs = Inputs(spark, data_dir)
    return profiles.estimate_audience(inputs.usable_ratings(), inputs.catalog())


@frees_scratch
def exploration_bundle(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the development set, save all report tables, and return the summary metrics."""
    inputs = Inputs(spark, data_dir)
    tables = exploration.explore(
        inputs.holdout().train(), inputs.table("movies"), inputs.catalog()
    )
    bundle = save_bundle(
        spark, output_dir or generate_scratch_path(spark, "exploration"), tables
    )
    return exploration.headline_figures(bundle)


def report_bundle_reload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the preview, genres and both profiles, then reload and describe the saved tables."""
    inputs = Inputs(spark, data_dir)
    bundle_path = output_dir or generate_scratch_path(spark, "report")
    tables = {
        "preview": exploration.preview(inputs.table("ratings"), inputs.table("movies")),
        "genres": inputs.table("genre_list"),
        "movie_profile": movie_profile(spark, data_dir),
        "user_profile": user_profile(spark, data_dir),
    }
    save_bundle(spark, bundle_path, tables)
    return exploration.describe_tables(load_bundle(spark, bundle_path))


def _build_movie_profile(inputs: Inputs, genres: GenreVocabulary) -> DataFrame:
    return profiles.profile_movies(inputs.usable_ratings(), inputs.catalog(genres))
