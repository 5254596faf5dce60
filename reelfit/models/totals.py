"""Training aggregates of an effect model that don't depend on shrinkage or the choice of genres."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfit.functions.genres import GenreVocabulary
from reelfit.functions.literals import typed_literal
from reelfit.models.genre_effects import GenreTotals, GroupTotals
from reelfit.operators.features import Catalog
from reelfit.operators.lookup import Lookup
from reelfit.storage.scratch import materialize

# A group's id is its genre's bit index. These two cover all movies with known or unknown genres.
_KNOWN, _UNKNOWN = -1, -2


@dataclass(frozen=True, eq=False)
class TrainingTotals:
    """One training set, aggregated per movie and per genre.

    ``movies`` has a row per rated movie with its ``release_year`` and ``genre_bits``. Several
    training sets may share it; ``n_ratings`` and ``rating_sum`` are this set's columns in it.
    """

    movies: Lookup
    n_ratings: Column
    rating_sum: Column
    by_genre: GenreTotals

    @property
    def mu(self) -> float | None:
        """The mean training rating, or None if the training set is empty."""
        return self.by_genre.mean

    def profile(self) -> DataFrame:
        """Return the training set's movie profile without rescanning its ratings."""
        return self.movies.table.filter(self.n_ratings > 0).select(
            "movie_id",
            (self.rating_sum / self.n_ratings).alias("avg_rating"),
            self.n_ratings.alias("movie_ratings"),
            "release_year",
            "genre_bits",
        )


def compute_training_totals(
    ratings: DataFrame, catalog: Catalog | None = None
) -> TrainingTotals:
    """Aggregate valid ratings. Without a catalogue, all years and genres are treated as unknown."""
    return compute_subset_totals(ratings, [F.lit(True)], catalog)[0]


def compute_subset_totals(
    ratings: DataFrame, subsets: Sequence[Column], catalog: Catalog | None = None
) -> list[TrainingTotals]:
    """Aggregate several training sets, each defined by a filter on ``ratings``, in a single pass."""
    agg_exprs, subset_structs = [], []
    for i, in_subset in enumerate(subsets):
        agg_exprs.append(F.count_if(in_subset).alias(f"n_{i}"))
        agg_exprs.append(
            F.sum(F.when(in_subset, F.col("rating")).otherwise(0.0)).alias(f"sum_{i}")
        )
        subset_structs.append(
            f"named_struct('subset', {i}, 'n', n_{i}, 'rating_sum', sum_{i})"
        )
    movies = ratings.groupBy("movie_id").agg(*agg_exprs)
    if catalog is None:
        genres = GenreVocabulary(())
        movies = movies.selectExpr(
            "*", "int(NULL) AS release_year", "bigint(NULL) AS genre_bits"
        )
    else:
        genres = catalog.genres
        movies = movies.join(catalog.table, "movie_id", "left")
    movies = materialize(movies)

    unpivoted = movies.selectExpr(
        "genre_bits", f"inline(array({', '.join(subset_structs)}))"
    )
    rows = {
        (row.subset, row.group): row
        for row in _aggregate_group_totals(unpivoted, genres).collect()
    }
    n_movies = sum(
        rows[0, group].n_movies for group in (_KNOWN, _UNKNOWN) if (0, group) in rows
    )

    def get_group_totals(subset: int, group: int) -> GroupTotals:
        row = rows.get((subset, group))
        if row is None:
            return GroupTotals(0, 0.0, dict.fromkeys(genres.labels, 0))
        return GroupTotals(
            row.n, row.rating_sum, dict(zip(genres.labels, row.n_inside))
        )

    def build_genre_totals(subset: int) -> GenreTotals:
        per_genre = {
            label: get_group_totals(subset, bit)
            for bit, label in enumerate(genres.labels)
        }
        known = get_group_totals(subset, _KNOWN)
        unknown = get_group_totals(subset, _UNKNOWN)
        return GenreTotals(genres, known, unknown, per_genre)

    lookup = Lookup(movies, "movie_id", n_movies)
    return [
        TrainingTotals(
            lookup, F.col(f"n_{i}"), F.col(f"sum_{i}"), build_genre_totals(i)
        )
        for i in range(len(subsets))
    ]


def _aggregate_group_totals(movies: DataFrame, genres: GenreVocabulary) -> DataFrame:
    """Return one row per training set and movie group: a few dozen rows for any input size."""
    bits = range(len(genres.labels))
    in_group = f"""CASE `group`
        WHEN {_UNKNOWN} THEN genre_bits IS NULL
        WHEN {_KNOWN} THEN genre_bits IS NOT NULL
        ELSE getbit(genre_bits, `group`) = 1 END"""
    genre_counts = ", ".join(
        f"coalesce(sum(n * getbit(genre_bits, {bit})), 0)" for bit in bits
    )
    return (
        movies.withColumn(
            "group", F.explode(typed_literal([_UNKNOWN, _KNOWN, *bits], "array<int>"))
        )
        .filter(in_group)
        .groupBy("subset", "group")
        .agg(
            F.count("*").alias("n_movies"),
            F.sum("n").alias("n"),
            F.sum("rating_sum").alias("rating_sum"),
            F.expr(f"array({genre_counts})").alias("n_inside"),
        )
    )
