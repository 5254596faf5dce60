"""Tests for diagnostic reports, using datasets small enough to verify by hand.

Without shrinkage the four training ratings give a mean of 3, effects of +1 and -1 for movies 1 and
2, and of +1.25 and -1.25 for users 1 and 2. The predictions are 5.25, 3.25, 2.75 and 0.75.
"""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from reelfit.functions.genres import GenreVocabulary
from reelfit.functions.literals import create_small_df
from reelfit.models import diagnostics
from reelfit.models.effects import EffectModel, Shrinkage
from reelfit.operators.features import Catalog
from reelfit.plans import evaluation, ingestion
from reelfit.sources.tables import RATING_FIELDS_DDL, SCHEMAS
from tests.support import assert_rows_equal, write_tables

EARLY = datetime(2010, 6, 1)
LATE = datetime(2020, 6, 1)
MOVIES = [(1, "One (1994)", "Drama"), (2, "Two (2001)", "Horror")]
TRAIN = [(1, 1, 5.0, EARLY), (1, 2, 3.5, EARLY), (2, 1, 3.0, LATE), (2, 2, 0.5, EARLY)]
# The prediction errors on these rows are +0.25, +1.25 and -0.75.
TEST = [(1, 1, 5.0, None), (1, 1, 4.0, None), (2, 2, 1.5, None)]


def root_mean_of_squares(*squared_errors: float) -> float:
    return math.sqrt(sum(squared_errors) / len(squared_errors))


@pytest.fixture(scope="module")
def train(spark):
    return create_small_df(spark, TRAIN, RATING_FIELDS_DDL)


@pytest.fixture(scope="module")
def held_out(spark):
    return create_small_df(spark, TEST, RATING_FIELDS_DDL)


@pytest.fixture(scope="module")
def catalog(spark) -> Catalog:
    movies = create_small_df(spark, MOVIES, SCHEMAS["movies"])
    return Catalog.of(movies, GenreVocabulary(("Drama", "Horror", "War")))


@pytest.fixture(scope="module")
def model(train, catalog) -> EffectModel:
    return EffectModel.fit(train, Shrinkage(), catalog, ["Drama"])


def test_error_per_stage(model, train, held_out):
    split_df = train.union(held_out).withColumn("is_test", F.isnull("rated_at"))
    movie_stage_rmses = (
        root_mean_of_squares(1, 2.25, 1, 2.25),
        root_mean_of_squares(1, 0, 0.25),
    )
    assert_rows_equal(
        diagnostics.error_per_stage(model, split_df),
        [
            (
                "mean",
                3,
                root_mean_of_squares(4, 0.25, 0, 6.25),
                root_mean_of_squares(4, 1, 2.25),
            ),
            ("genres", 3, *movie_stage_rmses),
            ("movie", 3, *movie_stage_rmses),
            ("user", 3, 0.25, root_mean_of_squares(0.0625, 1.5625, 0.5625)),
        ],
    )


def test_error_per_support(spark, held_out):
    # Both users rate the movies 4 and 2; user 1's ratings appear five times.
    rows = [(1, 1, 4.0, None), (1, 2, 2.0, None)] * 5 + [
        (2, 1, 4.0, None),
        (2, 2, 2.0, None),
    ]
    no_user_bias_model = EffectModel.fit(
        create_small_df(spark, rows, RATING_FIELDS_DDL), Shrinkage()
    )
    expected = [(10, 1, 2, root_mean_of_squares(1, 0), -0.5), (1, 1, 1, 0.5, 0.5)]
    assert_rows_equal(
        diagnostics.error_per_support(no_user_bias_model, held_out), expected
    )


def test_error_per_genre(model, train, held_out, catalog):
    # Shrinkage adds two pseudo-ratings, halving all effects. Predictions become 4.125 and 1.875.
    regularized_model = EffectModel.fit(train, Shrinkage(2, 2), catalog)
    assert_rows_equal(
        diagnostics.error_per_genre(
            {"plain": model, "halved": regularized_model}, held_out
        ),
        [
            (
                "Drama",
                2,
                root_mean_of_squares(0.0625, 1.5625),
                root_mean_of_squares(0.875**2, 0.125**2),
            ),
            ("Horror", 1, 0.75, 0.375),
            ("War", 0, None, None),
        ],
    )


def test_calibration(model, held_out):
    assert_rows_equal(
        diagnostics.calibration(model, held_out),
        [
            (
                5.0,
                2,
                5.25,
                4.5,
                root_mean_of_squares(0.0625, 1.5625),
                root_mean_of_squares(0, 1),
            ),
            (0.5, 1, 0.75, 1.5, 0.75, 0.75),
        ],
    )


def test_residual_per_decade_and_year(model, train, held_out):
    expected = [
        (1990, 2010, 1, 5.0, -0.25),
        (1990, 2020, 1, 3.0, 0.25),
        (2000, 2010, 2, 2.0, 0.0),
    ]
    assert_rows_equal(
        diagnostics.residual_per_decade_and_year(model, train.union(held_out)), expected
    )


def test_strongest_genres_model_selects_genres_that_fully_explain_ratings(
    spark, tmp_path
):
    rating_by_genres = {
        "Crime": 2.0,
        "Crime|Comedy": 3.0,
        "Crime|War": 4.0,
        "Crime|War|Comedy": 5.0,
    }
    movies = [
        (movie_id, "Film (2000)", genres)
        for movie_id, genres in enumerate(rating_by_genres)
    ]
    # A tenth of each movie's ratings is held out, so the two genres stay independent.
    ratings = [
        (i, 1, i % 4, list(rating_by_genres.values())[i % 4], None) for i in range(80)
    ]
    data_dir = write_tables(tmp_path, ratings=ratings, movies=movies)
    assert_rows_equal(
        evaluation.strongest_genres_model(spark, data_dir), [("War", "Comedy", 8, 0.0)]
    )


def test_input_quality_report(spark, tmp_path):
    rows = [
        (1, 1, 4.0, EARLY),
        (1, 1, 3.25, None),
        (None, 1, None, LATE),
        (None, 1, 6.0, LATE),
    ]
    rows += [(2, None, 1.0, LATE), (2, 9, 1.0, LATE)]
    movies = [*MOVIES, (3, "No Year", "Widescreen"), (4, None, "War")]
    data_dir = write_tables(
        tmp_path, ratings=[(i, *row) for i, row in enumerate(rows)], movies=movies
    )
    rating_issues = {
        "null_user": 2,
        "null_movie": 1,
        "null_rating": 1,
        "null_time": 1,
        "off_scale": 2,
    }
    rating_issues |= {"unlisted_movie": 1, "repeated_pair": 1}
    movie_issues = {"no_release_year": 2, "no_known_genre": 1, "unrated_movie": 3}
    expected = [(name, 6, n) for name, n in rating_issues.items()]
    expected += [(name, 4, n) for name, n in movie_issues.items()]
    assert_rows_equal(ingestion.input_quality_report(spark, data_dir), expected)
