"""Effect models for a second site, which shares the catalogue but none of the users.

A user's effect depends only on that user's own ratings and on the movie effects. Users from
different sites are therefore never combined in one table, so their ids may safely collide.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfit.models.effects import (
    EffectModel,
    MovieEffects,
    Shrinkage,
    fit_movie_effects,
    fit_user_effects,
)
from reelfit.models.totals import compute_training_totals
from reelfit.operators.features import Catalog
from reelfit.operators.lookup import Lookup


def transferred(
    source: EffectModel, ratings: DataFrame, catalog: Catalog
) -> EffectModel:
    """Fit user effects on another site's ratings, reusing the mean and movie effects of ``source``.

    A movie rated only on the new site falls back to the effect of its genres.
    """
    known_movies = source.movies.lookup.table
    genre_effect = source.movies.genre_effects.total()
    new_movies = (
        ratings.select("movie_id")
        .distinct()
        .join(known_movies, "movie_id", "left_anti")
        .join(catalog.table, "movie_id", "left")
        .withColumns(
            {
                "movie_ratings": F.lit(0),
                "b_genre": genre_effect,
                "b_movie": genre_effect,
            }
        )
    )
    movies = replace(
        source.movies,
        lookup=Lookup.stored(known_movies.unionByName(new_movies), "movie_id"),
    )
    return _fit_user_effects(movies, ratings, source.shrinkage)


def pooled(
    site_ratings: Sequence[DataFrame],
    shrinkage: Shrinkage,
    catalog: Catalog,
    genres: Sequence[str],
) -> list[EffectModel]:
    """Fit movie effects on all sites' valid ratings; return a model per site with its own users."""
    all_ratings = site_ratings[0].select("movie_id", "rating")
    for ratings in site_ratings[1:]:
        all_ratings = all_ratings.union(ratings.select("movie_id", "rating"))
    movies = fit_movie_effects(
        compute_training_totals(all_ratings, catalog), shrinkage.movie, genres
    )
    return [_fit_user_effects(movies, ratings, shrinkage) for ratings in site_ratings]


def _fit_user_effects(
    movies: MovieEffects, ratings: DataFrame, shrinkage: Shrinkage
) -> EffectModel:
    users = fit_user_effects(ratings, movies, shrinkage.user)
    return EffectModel(shrinkage, movies, Lookup.stored(users, "user_id"))
