"""Hyperparameter tuning per family, model ranking, and hold-out evaluation of the final model."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import astuple, dataclass
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfit.concurrency import map_concurrently, run_concurrently
from reelfit.functions.literals import create_small_df
from reelfit.functions.metrics import error, rmse
from reelfit.models.boosting import BoostedModel, TreeSettings
from reelfit.models.effects import EffectModel, Shrinkage
from reelfit.models.experiment import Experiment, summarize_split_scores
from reelfit.models.families import (
    ModelFamily,
    collect_shrinkage_by_family,
    get_study_families,
)
from reelfit.models.grid import AdditiveScorer
from reelfit.models.resumable import FitCheckpoint
from reelfit.models.search import tune_additive
from reelfit.models.totals import compute_training_totals
from reelfit.models.trials import Trial, score_trials
from reelfit.operators.features import Catalog
from reelfit.operators.splits import Splits, get_or_create_splits
from reelfit.storage.bundles import Bundle
from reelfit.storage.stages import StageCache

FINAL_MODEL = "boosted_all_genre"

_MODEL_KEYS = ("model", "lambda_movie", "lambda_user")
_SPLIT_SCORE_COLUMNS = ("split_id", "n_train", "n_test", "baseline_rmse", "rmse")


class ScoringError(RuntimeError):
    """Raised when a hold-out row has a missing, duplicate or non-finite prediction."""


def compare_regularization(scorer: AdditiveScorer, family: ModelFamily) -> DataFrame:
    """Score the additive model per split, without shrinkage and with the family's preset."""
    scores_df = scorer.pairs(family.genres, [Shrinkage(), family.preset])
    is_regularized = F.expr("lambda_movie != 0 OR lambda_user != 0").alias(
        "regularized"
    )
    return scores_df.select("split_id", is_regularized, *scores_df.columns[1:])


@dataclass(frozen=True, eq=False)
class ModelComparison:
    """Tunes and ranks the study's model families on the same splits, in resumable stages.

    ``draw_splits`` is called only if the stage cache has no splits yet.
    """

    stages: StageCache
    draw_splits: Callable[[], Splits]
    catalog: Catalog

    def lambdas(self) -> DataFrame:
        """Return the result of each family's shrinkage search."""

        def tune_all() -> dict[str, DataFrame]:
            result_dfs = self._per_family(partial(self._tune, self._scorer))
            return {"lambdas": reduce(DataFrame.union, result_dfs)}

        return self.stages.run("lambdas", tune_all, self._families)["lambdas"]

    def scores(self, tree_settings: TreeSettings) -> Bundle:
        """Return the ``leaderboard`` and ``split_scores`` tables for four models per family.

        The additive and boosted models are each scored without shrinkage and with the shrinkage
        tuned for the additive model (``reg_`` prefix).
        """
        return self.stages.run(
            "scores",
            lambda: self._score_all(tree_settings),
            (self._families, tree_settings),
        )

    @property
    def _families(self) -> tuple[ModelFamily, ...]:
        return get_study_families(self.catalog.genres)

    @cached_property
    def _scorer(self) -> AdditiveScorer:
        splits = get_or_create_splits(self.stages, self.draw_splits)
        return AdditiveScorer.on(Experiment.on(splits, self.catalog))

    def _per_family(self, func: Callable[[ModelFamily], DataFrame]) -> list[DataFrame]:
        return map_concurrently(self.stages.spark, func, self._families)

    def _tune(self, scorer: AdditiveScorer, family: ModelFamily) -> DataFrame:
        def run_search() -> dict[str, DataFrame]:
            spark = self.stages.spark
            result = tune_additive(scorer, family.genres)
            return {
                "outcome": result.outcome(spark, family.name),
                "steps": result.trace(spark),
            }

        return self.stages.within("tuning").run(family.name, run_search, family)[
            "outcome"
        ]

    def _score_all(self, tree_settings: TreeSettings) -> dict[str, DataFrame]:
        tuned_shrinkage = collect_shrinkage_by_family(self.lambdas())
        scorer = self._scorer
        stages = self.stages.within("models")
        split_ids = scorer.experiment.splits.ids
        variants = [
            (prefix, family, shrinkage)
            for family in self._families
            for prefix, shrinkage in (
                ("", Shrinkage()),
                ("reg_", tuned_shrinkage[family.name]),
            )
        ]

        def score_additive(variant: tuple[str, ModelFamily, Shrinkage]) -> DataFrame:
            prefix, family, shrinkage = variant
            name = f"{prefix}additive_{family.name}"
            scores_df = stages.run(
                name,
                lambda: {"scores": scorer.pairs(family.genres, [shrinkage])},
                variant,
            )["scores"]
            return scores_df.withColumns(
                {"model": F.lit(name), "baseline_rmse": F.col("rmse")}
            )

        trials = [
            Trial(f"{prefix}boosted_{family.name}", family, shrinkage, tree_settings)
            for prefix, family, shrinkage in variants
        ]
        additive_dfs, boosted_df = run_concurrently(
            stages.spark,
            lambda: map_concurrently(stages.spark, score_additive, variants),
            lambda: score_trials(stages, scorer.experiment, trials),
        )
        split_scores_df = reduce(
            DataFrame.union,
            (
                df.select(*_MODEL_KEYS, *_SPLIT_SCORE_COLUMNS)
                for df in [*additive_dfs, boosted_df]
            ),
        )
        leaderboard_df = summarize_split_scores(
            split_scores_df, _MODEL_KEYS, split_ids, ["baseline_rmse"]
        )
        return {"leaderboard": leaderboard_df, "split_scores": split_scores_df}


@dataclass(frozen=True)
class ModelSpec:
    """A model family with its preset shrinkage: boosted if ``trees`` is set, otherwise additive."""

    family: ModelFamily
    trees: TreeSettings | None

    def fit(
        self,
        ratings: DataFrame,
        catalog: Catalog,
        checkpoint: FitCheckpoint | None = None,
    ) -> BoostedModel:
        """Fit on valid ratings. With ``checkpoint``, boosting can resume after an interruption."""
        family = self.family
        totals = compute_training_totals(ratings, catalog)
        if self.trees is not None and checkpoint is not None:
            return checkpoint.fit(ratings, totals, family, self.trees)
        if self.trees is not None:
            return BoostedModel.fit(ratings, totals, family, family.preset, self.trees)
        effects = EffectModel.from_totals(ratings, totals, family.preset, family.genres)
        return BoostedModel(effects, totals.by_genre.n_ratings)


def score_holdout(model: BoostedModel, holdout_df: DataFrame) -> DataFrame:
    """Score the hold-out set once with a model fitted on the full development set.

    Returns a single row of metrics. Raises ``ScoringError`` unless every hold-out row gets exactly
    one finite prediction.
    """
    is_finite = F.abs("prediction") < math.inf
    n_scored, n_finite, *scores = (
        model.predict(holdout_df)
        .agg(
            F.count("*"), F.count_if(is_finite), rmse(error("baseline")), rmse(error())
        )
        .collect()[0]
    )
    n_test = holdout_df.count()
    if not n_test == n_scored == n_finite:
        raise ScoringError(
            f"{n_test} rows got {n_scored} predictions, {n_finite} of them finite"
        )
    return create_small_df(
        holdout_df.sparkSession,
        [(*astuple(model.effects.shrinkage), model.n_train, n_test, *scores)],
        "lambda_movie double, lambda_user double, n_train bigint, n_test bigint,"
        " baseline_rmse double, rmse double",
    )
