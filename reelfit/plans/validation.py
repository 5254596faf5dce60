"""Jobs that validate model predictions before and after deployment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelfit.functions.columns import is_valid_rating
from reelfit.models.backtest import backtest
from reelfit.models.diagnostics import calibration
from reelfit.models.effects import EffectModel, Shrinkage, ModelVariant, fit_variants
from reelfit.models.families import all_genre, get_study_families
from reelfit.models.ranking import build_ranking_scores, ndcg
from reelfit.models.significance import compute_paired_gains
from reelfit.models.totals import compute_training_totals
from reelfit.models.variances import estimate_shrinkage
from reelfit.operators.drift import measure_drift
from reelfit.plans.inputs import Inputs
from reelfit.storage.scratch import frees_scratch


@frees_scratch
def temporal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each of the last three time deciles with a model trained on all earlier ratings."""
    inputs = Inputs(spark, data_dir)
    return backtest(inputs.usable_ratings(), inputs.catalog(), all_genre(inputs.genres))


@frees_scratch
def model_gain_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% CIs for the holdout RMSE gains from shrinkage, two genres and all genres."""
    inputs = Inputs(spark, data_dir)
    holdout = inputs.holdout(with_times=False)
    totals = compute_training_totals(holdout.train(), inputs.catalog())
    variants = {"additive_basic": ModelVariant(totals, Shrinkage())} | {
        f"reg_additive_{family.name}": ModelVariant(
            totals, family.preset, family.genres
        )
        for family in get_study_families(inputs.genres)
    }
    models = fit_variants(holdout.train(), list(variants.values()))
    return compute_paired_gains(dict(zip(variants, models)), holdout.test())


@frees_scratch
def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model with simpler baselines by NDCG on each user's holdout ratings."""
    model, test = _prepare_model_and_holdout(Inputs(spark, data_dir))
    return ndcg(build_ranking_scores(model), test)


@frees_scratch
def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report holdout calibration per half-star bucket, and RMSE with and without clipping."""
    return calibration(*_prepare_model_and_holdout(Inputs(spark, data_dir)))


@frees_scratch
def estimated_lambdas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate movie and user shrinkage from variances, to check or skip hyperparameter tuning."""
    inputs = Inputs(spark, data_dir)
    ratings = inputs.usable_ratings()
    totals = compute_training_totals(ratings, inputs.catalog())
    return estimate_shrinkage(ratings, totals, inputs.genres.labels)


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank rating, release decade and genres by distribution drift between history and feed."""
    inputs = Inputs(spark, data_dir)
    events = inputs.events().filter(is_valid_rating())
    return measure_drift(inputs.usable_ratings(), events, inputs.catalog())


def _prepare_model_and_holdout(inputs: Inputs) -> tuple[EffectModel, DataFrame]:
    holdout = inputs.holdout(with_times=False)
    family = all_genre(inputs.genres)
    model = EffectModel.fit(
        holdout.train(), family.preset, inputs.catalog(), family.genres
    )
    return model, holdout.test()
