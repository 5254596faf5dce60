"""Joint ridge regression of movie and user effects, alternating updates until convergence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfit.functions.literals import double
from reelfit.models.effects import Shrinkage, fit_movie_effects
from reelfit.models.totals import compute_training_totals
from reelfit.operators.lookup import Lookup, attaching_to
from reelfit.storage.scratch import materialize


def fit_joint_effects(
    ratings: DataFrame,
    shrinkage: Shrinkage,
    tolerance: float = 1e-3,
    max_sweeps: int = 500,
) -> DataFrame:
    """Return ``mu``, ``n_ratings`` and the jointly fitted ``effect`` per ``kind`` and ``entity_id``.

    Refitting either kind against the returned effects of the other changes no effect by more than
    ``tolerance``. Raises ``RuntimeError`` if the fit does not converge within ``max_sweeps``.

    Plain alternating updates converge slowly in one direction: adding a constant to all movie
    effects and subtracting it from all user effects changes the penalty but not the predictions.
    Each sweep therefore also applies the shift that minimizes the penalty, which reduces the
    number of sweeps from dozens to a few.
    """
    if min(shrinkage.movie, shrinkage.user) <= 0:
        raise ValueError("joint effects are only defined for positive shrinkage")
    train_df = ratings.select("user_id", "movie_id", "rating")
    initial_fit = fit_movie_effects(compute_training_totals(train_df), shrinkage.movie)
    mu = double(initial_fit.mu)
    n_movies = initial_fit.lookup.max_rows
    n_users = None
    movies = initial_fit.lookup.table.selectExpr(
        "movie_id", "movie_ratings AS n_ratings", "b_movie AS effect"
    )
    with attaching_to(train_df) as join_lookup:

        def refit(key: str, other_effects: Lookup, reg_param: float) -> DataFrame:
            effect = F.sum(F.col("rating") - mu - F.col("effect")) / (
                F.count("*") + reg_param
            )
            grouped = join_lookup(other_effects.select("effect")).groupBy(key)
            return materialize(
                grouped.agg(F.count("*").alias("n_ratings"), effect.alias("effect"))
            )

        for _ in range(max_sweeps):
            users = refit(
                "user_id", Lookup(movies, "movie_id", n_movies), shrinkage.user
            )
            new_movies = refit(
                "movie_id", Lookup(users, "user_id", n_users), shrinkage.movie
            )
            max_delta, movie_sum, user_sum, n_users = _compute_convergence_stats(
                movies, new_movies, users
            )
            if max_delta is None or max_delta < tolerance:
                return _label_effects(movies, "movie", mu).union(
                    _label_effects(users, "user", mu)
                )
            imbalance = shrinkage.user * user_sum - shrinkage.movie * movie_sum
            shift = imbalance / (shrinkage.movie * n_movies + shrinkage.user * n_users)
            movies = new_movies.withColumn("effect", F.col("effect") + shift)
    raise RuntimeError(
        f"the effects still move by over {tolerance} after {max_sweeps} sweeps"
    )


def _label_effects(effects: DataFrame, kind: str, mu: Column) -> DataFrame:
    entity_id = F.col(f"{kind}_id").alias("entity_id")
    return effects.select(
        F.lit(kind).alias("kind"), entity_id, mu.alias("mu"), "n_ratings", "effect"
    )


def _compute_convergence_stats(
    movies: DataFrame, new_movies: DataFrame, users: DataFrame
) -> tuple:
    """Return the max absolute movie effect change, movie and user effect sums, and user count."""
    joined = new_movies.join(
        movies.selectExpr("movie_id", "effect AS before"), "movie_id"
    )
    combined = joined.selectExpr(
        "abs(effect - before) AS move", "effect AS movie"
    ).unionByName(users.selectExpr("effect AS user"), allowMissingColumns=True)
    return combined.agg(
        F.max("move"), F.sum("movie"), F.sum("user"), F.count("user")
    ).collect()[0]
