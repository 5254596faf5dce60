"""Latent factors: low-dimensional user and movie vectors whose dot product predicts a residual.

They are fitted by alternating least squares (Koren, Bell and Volinsky, 2009). MLlib's ``ALS`` would
collect all ratings of a hot key, such as a shared account or a blockbuster, in one task. Here the
iterations run without a shuffle over stored blocks that spread such ratings across tasks (see
``taste_sides``). Every block reads all of the other side's factors, so when those far outnumber a
block's ratings, the fit falls back to DataFrame aggregations.
"""

from __future__ import annotations

import math
from contextlib import closing
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfit.models.effects import EffectModel
from reelfit.models.taste_sides import BlockedFactorSolver
from reelfit.operators.blocked_join import KeyBlocks, count_blocks
from reelfit.operators.lookup import Lookup, attaching_to
from reelfit.storage.scratch import materialize


@dataclass(frozen=True)
class FactorSettings:
    """ALS hyperparameters: the rank, the L2 regularization strength and the stopping criteria.

    The fit converges when an iteration lowers the regularized loss by less than ``tolerance`` times
    the initial error. It raises ``RuntimeError`` if that takes over ``max_sweeps`` iterations.
    """

    n_dimensions: int = 4
    shrinkage: float = 10.0
    tolerance: float = 1e-3
    max_sweeps: int = 200


@dataclass(frozen=True, eq=False)
class LatentFactors:
    """A factor vector for each user and for each movie."""

    users: Lookup
    movies: Lookup

    def affinity(self) -> Column:
        """Return the dot product for rows joined to both tables, or zero if a vector is missing."""
        pairs = zip(self.users.table.columns[1:], self.movies.table.columns[1:])
        return F.expr(
            f"coalesce({' + '.join(f'{user} * {movie}' for user, movie in pairs)}, 0D)"
        )


def fit_latent_factors(
    residuals: DataFrame,
    effects: EffectModel,
    settings: FactorSettings = FactorSettings(),
) -> LatentFactors:
    """Fit factors on the ``user_id``, ``movie_id`` and ``residual`` of ``effects``' training set.

    ``residuals`` is read several times, so materialize it first if it is expensive to compute.
    """
    df = residuals.select("user_id", "movie_id", "residual")
    n_rows, initial_error = df.selectExpr(
        "count(*)", "coalesce(sum(residual * residual), 0D)"
    ).first()
    initial_movie_factors = effects.movies.lookup.select(
        *(
            (F.xxhash64("movie_id", F.lit(i)) / 2.0**64).alias(f"movie_id_taste_{i}")
            for i in range(settings.n_dimensions)
        )
    )
    sides = (effects.users, initial_movie_factors)
    min_gain = settings.tolerance * max(initial_error, 1.0)
    n_keys = max(side.max_rows or side.table.count() for side in sides)
    if n_blocks := count_blocks(df, [side.key for side in sides], n_rows, n_keys):
        key_blocks = (
            KeyBlocks.of(df.dropna(), side.key, n_rows, n_blocks) for side in sides
        )
        factors = _fit_in_blocks(df.dropna(), *sides, *key_blocks, settings, min_gain)
    else:
        factors = _fit_by_aggregates(df, *sides, settings, min_gain)
    if factors is None:
        raise RuntimeError(
            f"the tastes haven't settled after {settings.max_sweeps} sweeps"
        )
    return factors


def _fit_in_blocks(
    residuals: DataFrame,
    users: Lookup,
    movies: Lookup,
    user_keys: KeyBlocks,
    movie_keys: KeyBlocks,
    settings: FactorSettings,
    min_gain: float,
) -> LatentFactors | None:
    loss_reduction = -math.inf
    squared_norm = movies.table.agg(F.sum(_squared_norm(movies))).first()[0] or 0.0
    with (
        closing(BlockedFactorSolver(residuals, user_keys, movie_keys)) as user_solver,
        closing(BlockedFactorSolver(residuals, movie_keys, user_keys)) as movie_solver,
    ):
        movie_solver.start_from(movies)
        for _ in range(settings.max_sweeps):
            explained, _ = user_solver.place(movie_solver, settings.shrinkage)
            loss_reduction, prev_reduction = (
                explained - settings.shrinkage * squared_norm,
                loss_reduction,
            )
            if loss_reduction - prev_reduction <= min_gain:
                users = replace(users, table=user_solver.table())
                return LatentFactors(users, replace(movies, table=movie_solver.table()))
            _, squared_norm = movie_solver.place(user_solver, settings.shrinkage)
    return None


def _fit_by_aggregates(
    residuals: DataFrame,
    users: Lookup,
    movies: Lookup,
    settings: FactorSettings,
    min_gain: float,
) -> LatentFactors | None:
    loss_reduction = -math.inf
    with attaching_to(residuals) as join_factors:
        for _ in range(settings.max_sweeps):
            users, explained = _solve_factors(
                users, join_factors(movies), settings.shrinkage
            )
            gains = explained.union(
                movies.table.select(-settings.shrinkage * _squared_norm(movies))
            )
            loss_reduction, prev_reduction = (
                gains.agg(F.sum("explained")).collect()[0][0] or 0.0,
                loss_reduction,
            )
            if loss_reduction - prev_reduction <= min_gain:
                return LatentFactors(users, movies)
            movies, _ = _solve_factors(movies, join_factors(users), settings.shrinkage)
    return None


def _squared_norm(factors: Lookup) -> Column:
    return sum(F.col(name) ** 2 for name in factors.table.columns[1:])


def _solve_factors(
    side: Lookup, residuals: DataFrame, shrinkage: float
) -> tuple[Lookup, DataFrame]:
    """Return one side's factors and the ``explained`` error per key.

    ``residuals`` must already be joined to the other side's factors. This is a ridge regression per
    key. Its normal equations are plain sums, so even hot keys are partially aggregated before the
    shuffle. Entry (i, j) of a key's augmented matrix is the column ``a_i_j``.
    """
    terms = [*(name for name in residuals.columns if "_taste_" in name), "residual"]
    rank = len(terms) - 1
    matrix_exprs = [
        f"sum({terms[min(i, j)]} * {terms[max(i, j)]}) + {shrinkage * (i == j)}D AS a_{i}_{j}"
        for i in range(rank)
        for j in range(rank + 1)
    ]
    system = residuals.groupBy(side.key).agg(
        *map(F.expr, [*matrix_exprs, "0D AS explained"])
    )
    # Gauss-Jordan elimination. The matrix is positive definite, so no pivot is zero.
    for p in range(rank):
        matrix_exprs = [
            ("" if i == p else f"a_{i}_{j} - a_{i}_{p} * ")
            + f"a_{p}_{j} / a_{p}_{p} AS a_{i}_{j}"
            for i in range(rank)
            for j in range(p + 1, rank + 1)
        ]
        explained_expr = (
            f"explained + a_{p}_{rank} * a_{p}_{rank} / a_{p}_{p} AS explained"
        )
        system = system.selectExpr(side.key, *matrix_exprs, explained_expr)
    factor_exprs = [f"a_{i}_{rank} AS {side.key}_taste_{i}" for i in range(rank)]
    solved = materialize(system.selectExpr(side.key, *factor_exprs, "explained"))
    return Lookup(solved.drop("explained"), side.key, side.max_rows), solved.select(
        "explained"
    )
