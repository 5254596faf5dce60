"""Jobs that join, index, sample and split the stored ratings."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.functions.genres import STANDARD_GENRES
from reelfit.operators.exploration import preview
from reelfit.operators.features import add_features, join_movies
from reelfit.operators.holdout import check_holdout, holdout_tables
from reelfit.operators.ordering import first_per_key, add_row_numbers
from reelfit.operators.profiles import add_movie_stats
from reelfit.operators.sampling import get_sampled_rows
from reelfit.operators.splits import RESAMPLING_CONFIG, audit_splits, require_known_ids
from reelfit.plans.inputs import Inputs
from reelfit.storage.bundles import save_bundle
from reelfit.storage.scratch import frees_scratch, generate_scratch_path

_RATING = ("row_id", "user_id", "movie_id", "rating")


def ratings_with_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every stored rating with its movie's title and genres."""
    inputs = Inputs(spark, data_dir)
    return join_movies(inputs.table("ratings"), inputs.table("movies"))


def ratings_with_movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the movie's mean rating and rating count to each valid rating."""
    return add_movie_stats(Inputs(spark, data_dir).usable_ratings().select(*_RATING))


def prepare_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add release year, review year and genre flags to every stored rating.

    Saves the table as ``prepared``.
    """
    inputs = Inputs(spark, data_dir)
    tables = {
        "prepared": add_features(
            inputs.table("ratings"), inputs.catalog(STANDARD_GENRES)
        )
    }
    return save_bundle(
        spark, output_dir or generate_scratch_path(spark, "features"), tables
    )["prepared"]


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five stored ratings with their titles and genres."""
    inputs = Inputs(spark, data_dir)
    return preview(inputs.table("ratings"), inputs.table("movies"))


def row_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive row numbers to all stored ratings in ingestion order, for index lookups."""
    ratings = Inputs(spark, data_dir).table("ratings")
    return add_row_numbers(ratings.select("row_id", "user_id", "movie_id"), ["row_id"])


def first_rating_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ingested rating for each movie, with all its columns."""
    ratings = Inputs(spark, data_dir).table("ratings")
    return first_per_key(
        ratings.filter(F.col("movie_id").isNotNull()), "movie_id", "row_id"
    )


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw three reproducible samples, each with exactly 10% of every rating stratum."""
    ratings = Inputs(spark, data_dir).usable_ratings()
    return get_sampled_rows(ratings.select("row_id", "rating"), RESAMPLING_CONFIG)


@frees_scratch
def holdout_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create a stratified 10% holdout whose users and movies all appear in the development set.

    Saves ``development``, ``holdout`` and a ``quarantine`` table of invalid ratings, after
    validating that the first two are disjoint and complete.
    """
    inputs = Inputs(spark, data_dir)
    ratings = inputs.table("ratings")
    bundle = save_bundle(
        spark,
        output_dir or generate_scratch_path(spark, "holdout"),
        holdout_tables(ratings, inputs.table("movies")),
        check=partial(check_holdout, ratings),
    )
    development, holdout = (
        bundle[name].select(
            *_RATING, "is_candidate", F.lit(name == "holdout").alias("is_holdout")
        )
        for name in ("development", "holdout")
    )
    return development.union(holdout)


@frees_scratch
def repeated_splits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create three independent 90/10 train/test splits of the development set.

    The splits are saved with one row per rating and reused by all jobs given the same directory.
    """
    splits = Inputs(spark, data_dir).pairs(
        output_dir or generate_scratch_path(spark, "splits")
    )
    return splits.stacked().select("split_id", *_RATING, "is_test")


@frees_scratch
def split_audit(
    spark: SparkSession, data_dir: str, splits_dir: str | None = None
) -> DataFrame:
    """Report the three splits' sizes, balance and overlap; fail on test ids unseen in training."""
    splits = Inputs(spark, data_dir).pairs(splits_dir)
    require_known_ids(splits)
    return audit_splits(splits)
