"""Row-level features: release year, review year and genre flags."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from reelfit.functions.columns import release_year, review_year
from reelfit.functions.genres import STANDARD_GENRES, GenreVocabulary
from reelfit.functions.literals import create_small_df
from reelfit.operators.lookup import Lookup, join_lookups


@dataclass(frozen=True)
class Catalog:
    """A movie dimension table of ``release_year`` and ``genre_bits``, with its genre vocabulary.

    Titles and genre strings are parsed here, once per movie rather than once per rating.
    """

    table: DataFrame
    genres: GenreVocabulary

    @classmethod
    def of(
        cls, movies: DataFrame, genres: GenreVocabulary = STANDARD_GENRES
    ) -> Catalog:
        """Build a catalog from a table of ``title`` and ``genres`` with one row per ``movie_id``."""
        feature_cols = [
            release_year().alias("release_year"),
            genres.pack().alias("genre_bits"),
        ]
        return cls(movies.select("movie_id", *feature_cols), genres)

    def genre_list(self) -> DataFrame:
        """Return the vocabulary as a DataFrame of ``genre`` and ``genre_no``."""
        rows = [
            (label, genre_no) for genre_no, label in enumerate(self.genres.labels, 1)
        ]
        return create_small_df(
            self.table.sparkSession, rows, "genre string, genre_no int"
        )


def join_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Left join each movie's ``title`` and ``genres`` to the ratings; null for unmatched movies."""
    return join_lookups(
        ratings, Lookup(movies.select("movie_id", "title", "genres"), "movie_id")
    )


def add_features(ratings: DataFrame, catalog: Catalog) -> DataFrame:
    """Add ``release_year``, ``review_year`` and one flag per genre, and drop ``rated_at``."""
    passthrough_cols = [name for name in ratings.columns if name != "rated_at"]
    return join_lookups(ratings, Lookup(catalog.table, "movie_id")).select(
        *passthrough_cols,
        "release_year",
        review_year().alias("review_year"),
        *catalog.genres.flags(),
    )
