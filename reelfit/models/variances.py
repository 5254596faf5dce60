"""Estimate shrinkage from variance components in three passes, with no holdout split or search.

If true effects vary around their prior with variance ``between``, and individual ratings around
their effect with variance ``within``, the optimal estimate shrinks the mean residual as if adding
``within / between`` pseudo-observations at the prior (Efron and Morris, 1975).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfit.functions.literals import create_small_df
from reelfit.models.effects import MovieEffects, fit_movie_effects
from reelfit.models.totals import TrainingTotals
from reelfit.operators.lookup import join_lookups


class VarianceComponents(NamedTuple):
    """Residual variance within and between movies or users; None if none has multiple ratings."""

    n_entities: int
    within: float | None
    between: float | None

    @property
    def strength(self) -> float | None:
        """The implied shrinkage strength, or None if noise explains all between-group variance."""
        if self.between is None or self.between <= 0:
            return None
        return self.within / self.between


def estimate_shrinkage(
    ratings: DataFrame, totals: TrainingTotals, genres: Sequence[str] = ()
) -> DataFrame:
    """Estimate both variances and the ``shrinkage`` per ``kind`` from valid ratings and their totals.

    Movie variances use the residuals after genre effects, and user variances use the residuals
    after the shrunk movie effects.
    """
    genre_effects = fit_movie_effects(totals, math.inf, genres)
    movie_var = _estimate_variances(ratings, genre_effects, "movie_id")
    movie_shrinkage = math.inf if movie_var.strength is None else movie_var.strength
    user_var = _estimate_variances(
        ratings, fit_movie_effects(totals, movie_shrinkage, genres), "user_id"
    )
    return create_small_df(
        ratings.sparkSession,
        [
            ("movie", *movie_var, movie_var.strength),
            ("user", *user_var, user_var.strength),
        ],
        "kind string, n_entities bigint, within_variance double, between_variance double,"
        " shrinkage double",
    )


def _estimate_variances(
    ratings: DataFrame, effects: MovieEffects, group_key: str
) -> VarianceComponents:
    """Estimate the variance components of the residuals, grouped by ``group_key``.

    Groups are weighted equally in ``between``, so a blockbuster or guest account can't dominate it.
    """
    residual = effects.residual()
    group_stats = (
        join_lookups(
            ratings.select("user_id", "movie_id", "rating"),
            effects.lookup.select("b_movie"),
        )
        .groupBy(group_key)
        .agg(
            F.count("*").alias("n"),
            F.avg(residual).alias("mean"),
            F.var_pop(residual).alias("variance"),
        )
    )
    within = F.expr("try_divide(sum(n * variance), sum(n - 1))")
    between = F.expr("avg(mean * mean)") - within * F.expr("avg(1 / n)")
    return VarianceComponents(
        *group_stats.agg(F.count("*"), within, between).collect()[0]
    )
