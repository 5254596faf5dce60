"""Personalized predictions and recommendations using latent factors on top of the additive model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfit.functions.literals import double
from reelfit.models.best_movies import TopKRecommendations, recommend_top_k
from reelfit.models.effects import EffectModel
from reelfit.models.tastes import LatentFactors, FactorSettings, fit_latent_factors
from reelfit.operators.lookup import Lookup
from reelfit.storage.bundles import Bundle, save_bundle
from reelfit.storage.scratch import materialize


@dataclass(frozen=True, eq=False)
class PersonalizedModel:
    """Additive effects plus latent factors. Unlike the tree model, it needs no timestamp to predict."""

    effects: EffectModel
    tastes: LatentFactors

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        effects: EffectModel,
        settings: FactorSettings = FactorSettings(),
    ) -> PersonalizedModel:
        """Fit on the residuals of ``effects``, which must be trained on these ratings."""
        columns = "user_id", "movie_id", "rating - prediction AS residual"
        residuals = materialize(effects.predict(ratings).selectExpr(*columns))
        return cls(effects, fit_latent_factors(residuals, effects, settings))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the additive ``baseline`` and the ``prediction``. Both are null for unseen IDs."""
        scored = self.effects.predict(df, also=[self.tastes.users, self.tastes.movies])
        prediction = (F.col("prediction") + self.tastes.affinity()).alias("prediction")
        return scored.select(
            *df.columns, F.col("prediction").alias("baseline"), prediction
        )

    def recommend(
        self, ratings: DataFrame, k: int = 10, block_size: int = 8192
    ) -> TopKRecommendations:
        """Return the top ``k`` movies for each user in the model, excluding their ``ratings``.

        Each task holds about ``block_size`` users and at most ``block_size`` movies.
        """
        user_baseline = (double(self.effects.movies.mu) + F.col("b_user")).alias(
            "level"
        )
        users, movies = (
            effects.table.join(factors.table, factors.key).select(
                factors.key,
                bias_col,
                F.array(*factors.table.columns[1:]).alias("taste"),
            )
            for effects, factors, bias_col in (
                (self.effects.users, self.tastes.users, user_baseline),
                (self.effects.movies.lookup, self.tastes.movies, "b_movie"),
            )
        )
        return recommend_top_k(users, movies, ratings, k, block_size)

    def save(self, location: str) -> Bundle:
        """Save the effects and latent factors as one bundle, fully replacing any existing model."""
        factor_tables = {
            "user_tastes": self.tastes.users.table,
            "movie_tastes": self.tastes.movies.table,
        }
        spark = self.tastes.users.table.sparkSession
        tables = self.effects.tables() | factor_tables
        return save_bundle(spark, location, tables, notes=self.effects.notes())

    @classmethod
    def restore(cls, bundle: Bundle) -> PersonalizedModel:
        """Load the model from a bundle."""
        effects = EffectModel.restore(bundle)
        users = Lookup(bundle["user_tastes"], "user_id", effects.users.max_rows)
        movies = Lookup(
            bundle["movie_tastes"], "movie_id", effects.movies.lookup.max_rows
        )
        return cls(effects, LatentFactors(users, movies))


def _make_tile_top_k_fn(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build a top-k closure that is serialized with tasks, so executors don't need this package."""

    def select_top_k(users: pa.Table, movies: pa.Table) -> pa.Table:
        movies = movies.sort_by("movie_id")
        movie_ids = movies["movie_id"].to_numpy()
        movie_matrix = np.array(movies["vector"].to_pylist()).T
        results = [(movie_ids[:0], movie_ids[:0], np.zeros(0))]
        for batch in users.to_batches(_USERS_PER_PRODUCT) if len(movies) else ():
            scores = (
                np.array(batch["vector"].to_pylist()).reshape(-1, len(movie_matrix))
                @ movie_matrix
            )
            rated_indices = np.searchsorted(movie_ids, batch["rated"].flatten())
            scores[pc.list_parent_indices(batch["rated"]).to_numpy(), rated_indices] = (
                -np.inf
            )
            top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            rows, ranks = np.nonzero(
                np.take_along_axis(scores, top_indices, axis=1) > -np.inf
            )
            user_ids = batch["user_id"].to_numpy()[rows]
            columns = top_indices[rows, ranks]
            results.append((user_ids, movie_ids[columns], scores[rows, columns]))
        names = ["user_id", "movie_id", "prediction"]
        return pa.table([np.concatenate(chunks) for chunks in zip(*results)], names)

    return select_top_k
