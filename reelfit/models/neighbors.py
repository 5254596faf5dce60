"""Corrections to the additive model based on similar users and movies.

Two kinds of similarity are used, and neither enumerates user pairs or movie pairs:

* **Peer groups** bucket movies by age at rating time or by rating count. A group's mean residual
  recovers the signal that shrinkage removed from its individual members. Age is known for any
  movie in the catalog, so it helps no matter how few ratings the user or movie has.
* **Latent factors** capture similar rating behavior: a few ratings are enough to place a user near
  others and infer preferences from them. See ``tastes``.

Users are not bucketed by rating count. In historical data a low count indicates a user who churned
early, while in a feed it usually indicates a new user, and the two groups rate differently.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfit.functions.metrics import error, rmse
from reelfit.models.effects import EffectModel
from reelfit.models.tastes import LatentFactors, FactorSettings, fit_latent_factors
from reelfit.operators.features import Catalog
from reelfit.storage.scratch import materialize

# Log-scale buckets: age buckets grow by a factor of 1.4, rating count buckets by a factor of 4.
# The corresponding bucket is null for a movie with an unknown age or no ratings.
_PEER_GROUPS = {
    "age": """IF(release_year IS NULL OR rated_at IS NULL, NULL,
        floor(2 * log2(greatest(year(rated_at) - release_year, 0) + 1)))""",
    "popularity": "IF(movie_ratings > 0, floor(log2(movie_ratings + 0.5) / 2), NULL)",
}
_PEER_EFFECTS_SQL = " + ".join(f"coalesce(b_{kind}, 0D)" for kind in _PEER_GROUPS)

LOW_SUPPORT_THRESHOLD = 10


@dataclass(frozen=True, eq=False)
class NeighborhoodModel:
    """An additive model extended with peer-group effects and user and movie latent factors."""

    effects: EffectModel
    catalog: Catalog
    peers: dict[str, DataFrame]
    tastes: LatentFactors

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        effects: EffectModel,
        catalog: Catalog,
        settings: FactorSettings = FactorSettings(),
        peer_shrinkage: float = 25.0,
    ) -> NeighborhoodModel:
        """Fit on the residuals of ``effects``, which must be trained on these ratings and catalog."""
        residuals = materialize(_compute_residuals(ratings, effects), "zstd")
        peer_effects = {}
        residual_col = F.col("held_out_residual")
        for kind in _PEER_GROUPS:
            effect = (F.sum(residual_col) / (F.count("*") + peer_shrinkage)).alias(
                f"b_{kind}"
            )
            # Safe to broadcast: log-scale bucketing of a 64-bit value gives a few dozen rows at most.
            peer_effects[kind] = F.broadcast(
                materialize(residuals.groupBy(kind).agg(effect))
            )
            residuals = residuals.join(peer_effects[kind], kind, "left")
            residual_col -= F.coalesce(f"b_{kind}", F.lit(0.0))
        adjusted_df = residuals.withColumn(
            "residual", F.col("residual") - F.expr(_PEER_EFFECTS_SQL)
        )
        return cls(
            effects,
            catalog,
            peer_effects,
            fit_latent_factors(adjusted_df, effects, settings),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the training counts, ``baseline``, ``b_peers``, ``b_taste`` and ``prediction``.

        ``prediction`` is ``baseline + b_peers + b_taste``. Unseen users and movies are also scored,
        without a latent factor term.
        """
        count_cols = ["user_ratings", "movie_ratings"]
        factors = [self.tastes.users, self.tastes.movies]
        scored = self.effects.predict_with_fallback(
            df, self.catalog, count_cols, factors
        )
        for kind, bucket_sql in _PEER_GROUPS.items():
            scored = scored.withColumn(kind, F.expr(bucket_sql)).join(
                self.peers[kind], kind, "left"
            )
        return scored.select(
            *df.columns,
            *(F.coalesce(name, F.lit(0)).alias(name) for name in count_cols),
            F.col("prediction").alias("baseline"),
            F.expr(_PEER_EFFECTS_SQL).alias("b_peers"),
            self.tastes.affinity().alias("b_taste"),
        ).selectExpr("*", "baseline + b_peers + b_taste AS prediction")


def evaluate_gain_by_support(model: NeighborhoodModel, test_df: DataFrame) -> DataFrame:
    """Compare baseline and corrected test RMSE, grouped by user and movie training sparsity."""
    return (
        model.predict(test_df)
        .groupBy(
            (F.col("user_ratings") < LOW_SUPPORT_THRESHOLD).alias("sparse_user"),
            (F.col("movie_ratings") < LOW_SUPPORT_THRESHOLD).alias("sparse_movie"),
        )
        .agg(
            F.count("*").alias("n_test"),
            rmse(error("baseline")).alias("baseline_rmse"),
            rmse(error()).alias("rmse"),
        )
    )


def _compute_residuals(ratings: DataFrame, effects: EffectModel) -> DataFrame:
    """Compute each rating's peer groups, ``residual`` and ``held_out_residual``.

    The held-out residual is leave-one-out: it excludes the rating from its own user and movie
    effects, as would be the case for a new rating. The in-sample residual underestimates the error
    on new ratings, especially for users and movies with few ratings.
    """

    def leave_one_out_sql(
        kind: str, effect: str, contribution: str, shrinkage: float
    ) -> str:
        numerator = f"({effect}) * ({kind}_ratings + {shrinkage}D) - ({contribution})"
        return (
            f"coalesce(try_divide({numerator}, {kind}_ratings - 1 + {shrinkage}D), 0D)"
        )

    movie_sql = leave_one_out_sql(
        "movie", "b_movie - b_genre", "rating - mu - b_genre", effects.shrinkage.movie
    )
    user_sql = leave_one_out_sql(
        "user", "b_user", "rating - mu - b_movie", effects.shrinkage.user
    )
    # Peer groups only need the year, so truncate the timestamp to reduce shuffle size.
    ratings = ratings.withColumn("rated_at", F.trunc("rated_at", "year"))
    scored = effects.predict(
        ratings, ["release_year", "b_genre", "movie_ratings", "user_ratings"]
    )
    return scored.selectExpr(
        "user_id",
        "movie_id",
        *(f"{bucket_sql} AS {kind}" for kind, bucket_sql in _PEER_GROUPS.items()),
        "rating - prediction AS residual",
        f"rating - mu - b_genre - {movie_sql} - {user_sql} AS held_out_residual",
    )
