"""Additive model: a global mean plus genre, movie and user effects, each fitted once in that order.

::

    b_movie    = b_genre + sum(rating - mu - b_genre) / (movie_ratings + shrinkage.movie)
    b_user     = sum(rating - mu - b_movie) / (user_ratings + shrinkage.user)
    prediction = mu + b_movie + b_user

Movies with few ratings are shrunk toward their genre effect, and users with few ratings toward
zero. Predictions are not clipped to the rating scale.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfit.functions.genres import GenreVocabulary
from reelfit.functions.literals import double
from reelfit.models.genre_effects import GenreEffect, GenreEffects, fit_genre_effects
from reelfit.models.totals import TrainingTotals, compute_training_totals
from reelfit.operators.features import Catalog
from reelfit.operators.lookup import (
    Lookup,
    join_lookups,
    get_layout_columns,
    merge_lookups_by_key,
)
from reelfit.storage.bundles import Bundle, save_bundle


@dataclass(frozen=True)
class Shrinkage:
    """Regularization strengths, as pseudo-counts of zero-residual ratings per movie and per user."""

    movie: float = 0.0
    user: float = 0.0

    def __post_init__(self) -> None:
        if min(self.movie, self.user) <= -1:
            raise ValueError(
                f"{self} must stay above -1, or a single rating divides by zero"
            )


@dataclass(frozen=True, eq=False)
class MovieEffects:
    """The global mean and the fitted genre and movie effects.

    ``lookup`` has ``movie_ratings``, ``b_genre``, ``b_movie``, ``release_year`` and ``genre_bits``
    for each ``movie_id`` with training rows.
    """

    mu: float | None
    genre_effects: GenreEffects
    lookup: Lookup

    def residual(self) -> Column:
        """Return the residual used to fit user effects. Rows must be joined with ``lookup``."""
        return F.col("rating") - double(self.mu) - F.col("b_movie")


def fit_movie_effects(
    totals: TrainingTotals, shrinkage: float, genres: Sequence[str] = ()
) -> MovieEffects:
    """Fit genre effects and then movie effects from ``totals``, without rescanning the ratings."""
    genre_effects = fit_genre_effects(totals.by_genre, genres)
    effects_df = (
        totals.movies.table.filter(totals.n_ratings > 0)
        .withColumn("b_genre", genre_effects.total())
        .select(
            "movie_id",
            totals.n_ratings.alias("movie_ratings"),
            "b_genre",
            _movie_effect(totals, F.col("b_genre"), shrinkage).alias("b_movie"),
            "release_year",
            "genre_bits",
        )
    )
    return MovieEffects(
        totals.mu, genre_effects, Lookup(effects_df, "movie_id", totals.movies.max_rows)
    )


def user_effect(shrinkage: float) -> Column:
    """Return the ``b_user`` expression, computed from ``residual_sum`` and ``user_ratings``."""
    return F.col("residual_sum") / (F.col("user_ratings") + shrinkage)


def fit_user_effects(
    ratings: DataFrame, movie_effects: MovieEffects, shrinkage: float
) -> DataFrame:
    """Compute ``user_ratings``, ``residual_sum`` and ``b_user`` per user, skipping unseen movies."""
    projected_df = ratings.select(
        "user_id", "movie_id", "rating", *get_layout_columns(ratings)
    )
    return (
        join_lookups(projected_df, movie_effects.lookup.select("b_movie"), how="inner")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("user_ratings"),
            F.sum(movie_effects.residual()).alias("residual_sum"),
        )
        .withColumn("b_user", user_effect(shrinkage))
    )


@dataclass(frozen=True, eq=False)
class EffectModel:
    """A fitted additive model. Its movie and user effects are distributed tables."""

    shrinkage: Shrinkage
    movies: MovieEffects
    users: Lookup

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        shrinkage: Shrinkage,
        catalog: Catalog | None = None,
        genres: Sequence[str] = (),
    ) -> EffectModel:
        """Fit on valid ratings, with an effect for each of ``genres`` in the order given."""
        return cls.from_totals(
            ratings, compute_training_totals(ratings, catalog), shrinkage, genres
        )

    @classmethod
    def from_totals(
        cls,
        ratings: DataFrame,
        totals: TrainingTotals,
        shrinkage: Shrinkage,
        genres: Sequence[str] = (),
    ) -> EffectModel:
        """Fit using precomputed totals, so that several models can share one aggregation pass."""
        movie_effects = fit_movie_effects(totals, shrinkage.movie, genres)
        user_effects_df = fit_user_effects(ratings, movie_effects, shrinkage.user)
        return cls(shrinkage, movie_effects, Lookup.stored(user_effects_df, "user_id"))

    @property
    def genres(self) -> GenreVocabulary:
        """The vocabulary used to encode the model's ``genre_bits``."""
        return self.movies.genre_effects.genres

    def predict(
        self,
        df: DataFrame,
        extra_columns: Sequence[str] = (),
        also: Sequence[Lookup] = (),
    ) -> DataFrame:
        """Add ``mu``, ``b_movie``, ``b_user`` and ``prediction``.

        For an unseen ID, its effect and the prediction are null. ``extra_columns`` lists additional
        columns to include from the movie and user tables. The lookups in ``also`` are joined in the
        same shuffles.
        """
        lookups = [
            lookup.select(
                effect,
                *(name for name in extra_columns if name in lookup.table.columns),
            )
            for lookup, effect in (
                (self.movies.lookup, "b_movie"),
                (self.users, "b_user"),
            )
        ]
        joined_df = join_lookups(
            df.withColumn("mu", double(self.movies.mu)), *lookups, *also
        )
        return joined_df.withColumn("prediction", F.expr("mu + b_movie + b_user"))

    def predict_with_fallback(
        self,
        df: DataFrame,
        catalog: Catalog,
        extra_columns: Sequence[str] = (),
        also: Sequence[Lookup] = (),
    ) -> DataFrame:
        """Like ``predict``, but with cold-start fallbacks for unseen IDs.

        Unseen users get a zero effect, and unseen movies get their genre effect. Also adds
        ``user_known``, ``movie_known`` and the catalog's columns.
        """
        if self.movies.genre_effects.effects and catalog.genres != self.genres:
            raise ValueError(
                "the catalogue must use the vocabulary that the model was fitted with"
            )
        scored_df = self.predict(
            df, extra_columns, [Lookup(catalog.table, "movie_id"), *also]
        )
        return scored_df.withColumns(
            {
                "user_known": F.col("b_user").isNotNull(),
                "movie_known": F.col("b_movie").isNotNull(),
                "prediction": self.fallback_prediction("b_movie", "b_user"),
            }
        )

    def fallback_prediction(self, b_movie: str, b_user: str) -> Column:
        """Return the prediction expression from two nullable effect columns and ``genre_bits``."""
        movie_effect = F.coalesce(b_movie, self.movies.genre_effects.total())
        return double(self.movies.mu) + movie_effect + F.coalesce(b_user, F.lit(0.0))

    def tables(self) -> dict[str, DataFrame]:
        """Return the model's tables, keyed by their names in a bundle."""
        return {
            "movie_effects": self.movies.lookup.table,
            "user_effects": self.users.table,
        }

    def notes(self) -> dict[str, Any]:
        """Return the model's non-tabular state as bundle metadata."""
        return {
            "mu": self.movies.mu,
            "shrinkage": astuple(self.shrinkage),
            "genres": self.genres.labels,
            "genre_effects": self.movies.genre_effects.effects,
            "max_movies": self.movies.lookup.max_rows,
            "max_users": self.users.max_rows,
        }

    def save(self, location: str) -> Bundle:
        """Save the model as a bundle, fully replacing any existing model at ``location``."""
        spark = self.users.table.sparkSession
        return save_bundle(spark, location, self.tables(), notes=self.notes())

    @classmethod
    def restore(cls, bundle: Bundle) -> EffectModel:
        """Load the model from a bundle."""
        metadata = bundle.notes
        genre_effects = GenreEffects(
            GenreVocabulary(tuple(metadata["genres"])),
            tuple(map(GenreEffect._make, metadata["genre_effects"])),
        )
        movie_lookup = Lookup(
            bundle["movie_effects"], "movie_id", metadata["max_movies"]
        )
        return cls(
            Shrinkage(*metadata["shrinkage"]),
            MovieEffects(metadata["mu"], genre_effects, movie_lookup),
            Lookup(bundle["user_effects"], "user_id", metadata["max_users"]),
        )


@dataclass(frozen=True, eq=False)
class ModelVariant:
    """One of several additive models to fit together.

    ``trains`` is a predicate selecting the training rows that ``totals`` was computed from.
    """

    totals: TrainingTotals
    shrinkage: Shrinkage
    genres: Sequence[str] = ()
    trains: Column = field(default_factory=lambda: F.lit(True))

    def movie_level(self) -> Column:
        """Return ``mu + b_movie`` over the totals table, null for movies with no training rows."""
        b_genre = fit_genre_effects(self.totals.by_genre, self.genres).total()
        b_movie = _movie_effect(self.totals, b_genre, self.shrinkage.movie)
        return F.when(self.totals.n_ratings > 0, double(self.totals.mu) + b_movie)


def compute_user_totals(ratings: DataFrame, variants: Sequence[ModelVariant]) -> Lookup:
    """Compute each user's training row count ``n_<i>`` and residual sum ``sum_<i>`` for variant i.

    All variants share one join and one aggregation. Their totals must come from the same pass over
    ``ratings``.
    """
    movie_totals = variants[0].totals.movies
    if any(variant.totals.movies is not movie_totals for variant in variants):
        raise ValueError(
            "models that are fitted together must share one table of totals"
        )
    level_columns, agg_exprs = [], []
    for i, variant in enumerate(variants):
        level_columns.append(variant.movie_level().alias(f"level_{i}"))
        residual = F.when(variant.trains, F.col("rating") - F.col(f"level_{i}"))
        agg_exprs += [
            F.count(residual).alias(f"n_{i}"),
            F.sum(residual).alias(f"sum_{i}"),
        ]
    user_totals_df = (
        join_lookups(ratings, movie_totals.select(*level_columns), how="inner")
        .groupBy("user_id")
        .agg(*agg_exprs)
    )
    return Lookup.stored(user_totals_df, "user_id")


def fit_variants(
    ratings: DataFrame, variants: Sequence[ModelVariant]
) -> list[EffectModel]:
    """Fit several models using a single shared join and aggregation of the ratings."""
    user_totals = compute_user_totals(ratings, variants)

    def build_model(i: int, variant: ModelVariant) -> EffectModel:
        user_effects_df = (
            user_totals.table.selectExpr(
                "user_id", f"n_{i} AS user_ratings", f"sum_{i} AS residual_sum"
            )
            .filter("user_ratings > 0")
            .withColumn("b_user", user_effect(variant.shrinkage.user))
        )
        return EffectModel(
            variant.shrinkage,
            fit_movie_effects(variant.totals, variant.shrinkage.movie, variant.genres),
            Lookup(user_effects_df, "user_id", user_totals.max_rows),
        )

    return [build_model(i, variant) for i, variant in enumerate(variants)]


def predict_variants(
    df: DataFrame, models: Sequence[EffectModel], also: Sequence[Lookup] = ()
) -> DataFrame:
    """Add ``b_movie_<i>``, ``b_user_<i>`` and ``prediction_<i>`` for model i, all in one pass."""
    effect_lookups = [
        lookup.select(F.col(effect).alias(f"{effect}_{i}"))
        for i, model in enumerate(models)
        for lookup, effect in (
            (model.movies.lookup, "b_movie"),
            (model.users, "b_user"),
        )
    ]
    predictions = {
        f"prediction_{i}": double(model.movies.mu)
        + F.col(f"b_movie_{i}")
        + F.col(f"b_user_{i}")
        for i, model in enumerate(models)
    }
    return join_lookups(
        df, *merge_lookups_by_key([*effect_lookups, *also])
    ).withColumns(predictions)


def _movie_effect(totals: TrainingTotals, b_genre: Column, shrinkage: float) -> Column:
    residual_sum = totals.rating_sum - totals.n_ratings * (double(totals.mu) + b_genre)
    return b_genre + residual_sum / (totals.n_ratings + shrinkage)
