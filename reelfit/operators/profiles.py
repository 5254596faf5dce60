"""Summary statistics of usable ratings per movie, user and genre."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfit.functions.columns import review_year
from reelfit.functions.genres import GenreVocabulary
from reelfit.functions.literals import typed_literal
from reelfit.operators.features import Catalog
from reelfit.operators.lookup import Lookup, join_lookups

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# 2^14 registers give a distinct count with a standard error of 0.8%.
_SKETCH_BITS = 14


def compute_movie_stats(ratings: DataFrame) -> DataFrame:
    """Compute ``avg_rating`` and ``movie_ratings`` per rated movie."""
    return ratings.groupBy("movie_id").agg(
        F.avg("rating").alias("avg_rating"), F.count("*").alias("movie_ratings")
    )


def compute_user_stats(ratings: DataFrame) -> DataFrame:
    """Compute ``user_ratings`` and ``avg_rating`` per user."""
    return ratings.groupBy("user_id").agg(
        F.count("*").alias("user_ratings"), F.avg("rating").alias("avg_rating")
    )


def profile_movies(ratings: DataFrame, catalog: Catalog) -> DataFrame:
    """Return movie stats with ``release_year`` and ``genre_bits``, null if not in the catalog."""
    return compute_movie_stats(ratings).join(catalog.table, "movie_id", "left")


def add_genre_flags(profile: DataFrame, genres: GenreVocabulary) -> DataFrame:
    """Replace ``genre_bits`` with one flag column per genre and sort by ``movie_id``."""
    return profile.orderBy("movie_id").select("*", *genres.flags()).drop("genre_bits")


def add_movie_stats(ratings: DataFrame) -> DataFrame:
    """Add the movie's ``avg_rating`` and ``movie_ratings`` to each rating.

    Aggregates and joins back, since a window would send all of a popular movie's rows to one task.
    """
    return join_lookups(
        ratings, Lookup.stored(compute_movie_stats(ratings), "movie_id")
    )


def count_genres(profile: DataFrame, genres: GenreVocabulary) -> DataFrame:
    """Compute ``n_ratings`` and ``n_movies`` per genre from a movie profile, including zeros."""
    placeholder_df = profile.sparkSession.sql(
        "SELECT 0L AS genre_bits, 0L AS movie_ratings"
    )
    movies = profile.select("genre_bits", "movie_ratings").union(placeholder_df)
    return (
        genres.unpivot(movies)
        .groupBy("genre")
        .agg(
            F.expr("sum(IF(in_genre, movie_ratings, 0))").alias("n_ratings"),
            F.count_if("in_genre").alias("n_movies"),
        )
    )


def estimate_quantiles(
    ratings: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate quantiles of the ratings and of the per-movie and per-user counts and means."""
    probabilities = typed_literal(
        [percentile / 100 for percentile in percentiles], "array<double>"
    )

    def sketch_quantiles(df: DataFrame, **measures: str) -> DataFrame:
        sketches = [
            F.struct(
                F.lit(measure).alias("measure"),
                F.count("*").alias("n_values"),
                F.percentile_approx(
                    F.col(name).cast("double"), probabilities, _QUANTILE_ACCURACY
                ).alias("estimates"),
            )
            for measure, name in measures.items()
        ]
        return df.agg(F.array(*sketches).alias("sketches"))

    movie_stats = compute_movie_stats(ratings)
    user_stats = compute_user_stats(ratings)
    return (
        sketch_quantiles(ratings, rating="rating")
        .union(
            sketch_quantiles(
                movie_stats,
                movie_ratings="movie_ratings",
                movie_avg_rating="avg_rating",
            )
        )
        .union(
            sketch_quantiles(
                user_stats, user_ratings="user_ratings", user_avg_rating="avg_rating"
            )
        )
        .select(F.inline("sketches"))
        .select(
            "measure", "n_values", F.posexplode("estimates").alias("index", "estimate")
        )
        .withColumn(
            "pct", typed_literal(list(percentiles), "array<int>")[F.col("index")]
        )
        .select("measure", "pct", "n_values", "estimate")
    )


def estimate_audience(ratings: DataFrame, catalog: Catalog) -> DataFrame:
    """Count ratings and estimate distinct users and movies per genre and review year.

    Rows are grouped by year only, with two HyperLogLog sketches per genre. This avoids exploding
    rows by genre and leaves each task few enough groups to aggregate without sorting.
    """
    genres = catalog.genres
    genre_lookup = Lookup(catalog.table, "movie_id").select("genre_bits")
    joined_df = join_lookups(
        ratings.filter(F.col("rated_at").isNotNull()), genre_lookup, how="inner"
    )

    def aggregate_genre(label: str) -> Column:
        in_genre = f"genre_bits & {genres.bit(label)} != 0"
        distinct_sql = f"hll_sketch_estimate(hll_sketch_agg(IF({in_genre}, {{}}, NULL), {_SKETCH_BITS}))"
        return F.struct(
            F.lit(label).alias("genre"),
            F.expr(f"count_if({in_genre}) AS n_ratings"),
            F.expr(f"{distinct_sql.format('user_id')} AS approx_users"),
            F.expr(f"{distinct_sql.format('movie_id')} AS approx_movies"),
        )

    return (
        joined_df.groupBy(review_year().alias("review_year"))
        .agg(F.array(*map(aggregate_genre, genres.labels)).alias("audiences"))
        .select("review_year", F.inline("audiences"))
        .filter("n_ratings > 0")
        .select("genre", "review_year", "n_ratings", "approx_users", "approx_movies")
    )
