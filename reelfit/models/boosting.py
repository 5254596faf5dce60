"""Gradient-boosted regression trees stacked on the additive model.

The target is the raw rating. The features are the release and review years, the additive
prediction, the movie and user effects, the movie and user rating counts, and optional genre flags.
Effects and counts are computed from training rows only and include each training row's own rating.
Predictions are not clipped to the rating scale.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfit.functions.columns import review_year
from reelfit.functions.genres import GenreVocabulary, flag_name
from reelfit.functions.literals import create_small_df
from reelfit.models import ensembles
from reelfit.models.binning import compute_bin_edges
from reelfit.models.effects import EffectModel, Shrinkage
from reelfit.models.ensembles import BASE_FEATURES, FitSpec
from reelfit.models.families import ModelFamily
from reelfit.models.totals import TrainingTotals
from reelfit.models.tree_blocks import FeatureEncoding, Ensemble
from reelfit.models.tree_growth import TreeSettings
from reelfit.operators.lookup import row_hash
from reelfit.storage.bundles import Bundle, save_bundle
from reelfit.storage.scratch import scratch_space


def feature_names(flag_genres: Sequence[str]) -> list[str]:
    """Return the ordered feature column names, including a flag for each given genre."""
    return [*BASE_FEATURES, *map(flag_name, flag_genres)]


def build_tree_features(
    effects: EffectModel, df: DataFrame, flag_genres: Sequence[str]
) -> DataFrame:
    """Add the features to ``df`` as doubles, null where a year, genre or effect is unknown."""
    flag_columns = effects.genres.flags(flag_genres, "double")
    return _with_features(effects, df).select(
        *df.columns, *BASE_FEATURES, *flag_columns
    )


def create_empty_ensemble(
    edges: list[list[float]], genres: GenreVocabulary, flag_genres: Sequence[str]
) -> Ensemble:
    """Create an ensemble with no trees, using the given bin ``edges`` and genre flags."""
    return Ensemble(
        FeatureEncoding(edges, [genres.labels.index(label) for label in flag_genres])
    )


@dataclass(frozen=True, eq=False)
class BoostedModel:
    """Additive effects fitted on ``n_train`` ratings, plus a tree ``ensemble`` on their features.

    Without an ensemble (e.g. after fitting on empty data), it returns the additive prediction.
    """

    effects: EffectModel
    n_train: int
    flags: tuple[str, ...] = ()
    ensemble: Ensemble | None = None

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        totals: TrainingTotals,
        family: ModelFamily,
        shrinkage: Shrinkage,
        settings: TreeSettings = TreeSettings(),
        on_progress: Callable[[BoostedModel], object] = lambda model: None,
    ) -> BoostedModel:
        """Fit on valid ratings and their totals. The result depends only on the data and settings."""
        effects = EffectModel.from_totals(
            ratings, totals, shrinkage, family.genres_under_trees
        )
        initial_model = cls(effects, totals.by_genre.n_ratings, family.genres)
        return initial_model.continued(ratings, settings, on_progress)

    @property
    def n_rounds(self) -> int:
        """The number of trees in the ensemble."""
        return 0 if self.ensemble is None else len(self.ensemble.trees)

    def continued(
        self,
        ratings: DataFrame,
        settings: TreeSettings,
        on_progress: Callable[[BoostedModel], object] = lambda model: None,
    ) -> BoostedModel:
        """Resume boosting up to ``settings.n_rounds`` on the model's original training ratings.

        ``on_progress`` is called with the current model every few rounds and on completion.
        """
        if self.n_train == 0 or self.n_rounds >= settings.n_rounds:
            return self
        with scratch_space(ratings.sparkSession):
            examples, initial_ensemble = self.examples(ratings), self.ensemble
            if initial_ensemble is None:
                examples = ensembles.materialize_examples(examples, settings)
                [edges] = compute_bin_edges(
                    examples, BASE_FEATURES, [settings.max_bins]
                )
                initial_ensemble = create_empty_ensemble(
                    edges, self.effects.genres, self.flags
                )
            [trained_ensemble] = ensembles.boost(
                examples,
                [FitSpec(initial_ensemble, settings, self.n_train)],
                lambda snapshots: on_progress(replace(self, ensemble=snapshots[0])),
            )
        return replace(self, ensemble=trained_ensemble)

    def cut_to(self, n_rounds: int) -> BoostedModel:
        """Return the model truncated to its first ``n_rounds`` trees."""
        if self.n_rounds <= n_rounds:
            return self
        return replace(
            self, ensemble=self.ensemble._replace(trees=self.ensemble.trees[:n_rounds])
        )

    def examples(self, ratings: DataFrame) -> DataFrame:
        """Convert ratings to examples for a single fit, in the schema ``ensembles`` expects."""
        hashed_df = ratings.withColumn("row_hash", row_hash(ratings))
        columns = ("rating", "row_hash", "movie_id", "genre_bits", *BASE_FEATURES)
        return _with_features(self.effects, hashed_df).select(
            F.lit(0).alias("fit"), *columns
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the additive ``baseline`` and the boosted ``prediction``, null for unseen IDs."""
        prediction = baseline = F.col("baseline")
        if self.ensemble is not None:
            prediction = F.when(
                baseline.isNotNull(), ensembles.prediction(self.ensemble)
            )
        features_df = _with_features(self.effects, df)
        return features_df.select(*df.columns, baseline, prediction.alias("prediction"))

    def rmse_per_round(self, examples: DataFrame) -> list[float]:
        """Return the RMSE after each round. ``examples`` must be non-empty, with no unseen IDs."""
        scores = ensembles.rmse_per_round(examples, [self.ensemble], [examples.count()])
        return [scores[0, round_idx + 1] for round_idx in range(self.n_rounds)]

    def save(
        self,
        location: str,
        tables: Mapping[str, DataFrame] | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> Bundle:
        """Save the model with any extra tables and metadata, fully replacing any existing bundle."""
        spark = self.effects.users.table.sparkSession
        trees_df = ensembles.ensembles_to_df(
            spark, {} if self.ensemble is None else {"own": self.ensemble}
        )
        metadata = {
            "n_train": self.n_train,
            "flags": self.flags,
            "n_rounds": self.n_rounds,
        }
        return save_bundle(
            spark,
            location,
            {**(tables or {}), **self.effects.tables(), "trees": trees_df},
            notes={**(notes or {}), **self.effects.notes(), **metadata},
        )

    @classmethod
    def restore(cls, bundle: Bundle) -> BoostedModel:
        """Load the model from a bundle."""
        effects = EffectModel.restore(bundle)
        metadata = bundle.notes
        ensemble = ensembles.from_table(bundle["trees"]).get("own")
        return cls(effects, metadata["n_train"], tuple(metadata["flags"]), ensemble)


def feature_importance(model: Bundle) -> DataFrame:
    """Return each feature's share of a saved model's total split gain (squared error reduction)."""
    names = feature_names(model.notes["flags"])
    gains = np.zeros(len(names))
    for ensemble in ensembles.from_table(model["trees"]).values():
        gains += sum(
            np.bincount(tree.feature, tree.gain, len(names)) for tree in ensemble.trees
        )
    importances = dict(zip(names, (gains / (gains.sum() or 1)).tolist()))
    ranked_names = sorted(names, key=lambda name: (-importances[name], name))
    rows = [
        (name, importances[name], rank) for rank, name in enumerate(ranked_names, 1)
    ]
    return create_small_df(
        model.spark, rows, "feature string, importance double, rank_no int"
    )


def _with_features(effects: EffectModel, df: DataFrame) -> DataFrame:
    scored_df = effects.predict(
        df, ["movie_ratings", "user_ratings", "release_year", "genre_bits"]
    )
    features_df = scored_df.withColumns(
        {"review_year": review_year(), "baseline": F.col("prediction")}
    )
    feature_columns = (F.col(name).cast("double") for name in BASE_FEATURES)
    return features_df.select(*df.columns, "genre_bits", *feature_columns)
