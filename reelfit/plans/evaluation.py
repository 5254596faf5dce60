"""Jobs that evaluate the additive models, tune their regularization and analyze their errors.

Jobs that use the three train/test splits regenerate them, unless ``splits_dir`` points to the
output directory of a job that saves them, such as ``repeated_splits``. ``lambdas`` overrides the
preset regularization with either a pair of values or a directory written by ``tuned_lambdas``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.functions.columns import is_valid_rating
from reelfit.functions.genres import GenreVocabulary
from reelfit.models import diagnostics
from reelfit.models.comparison import compare_regularization
from reelfit.models.effects import (
    EffectModel,
    Shrinkage,
    ModelVariant,
    fit_variants,
    predict_variants,
)
from reelfit.models.experiment import Experiment, summarize_split_scores
from reelfit.models.families import (
    BASIC_FAMILY,
    TWO_GENRE_FAMILY,
    Lambdas,
    all_genre,
    get_study_families,
    override_lambdas,
)
from reelfit.models.grid import AdditiveScorer
from reelfit.models.neighbors import NeighborhoodModel, evaluate_gain_by_support
from reelfit.models.search import tune_additive
from reelfit.models.totals import compute_training_totals
from reelfit.operators.correlations import strongest_genres
from reelfit.operators.features import Catalog
from reelfit.operators.lookup import Lookup
from reelfit.operators.ordering import add_row_numbers
from reelfit.operators.splits import (
    Splits,
    audit_splits,
    split_at_positions,
    add_rejection_reason,
)
from reelfit.plans.inputs import Inputs
from reelfit.storage.bundles import save_bundle
from reelfit.storage.scratch import frees_scratch, generate_scratch_path

_GRID_LAMBDAS = range(11)
_LIST_FIGURES = ("n_rejected", "n_returned", "n_train", "n_test", "rmse")


@frees_scratch
def additive_basic_rmse(
    spark: SparkSession,
    data_dir: str,
    splits_dir: str | None = None,
    lambdas: Lambdas = None,
) -> DataFrame:
    """Evaluate movie and user effects on the three splits, with and without regularization."""
    family = override_lambdas(spark, BASIC_FAMILY, lambdas)
    return compare_regularization(
        _scorer(Inputs(spark, data_dir).pairs(splits_dir)), family
    )


@frees_scratch
def additive_two_genre_rmse(
    spark: SparkSession,
    data_dir: str,
    splits_dir: str | None = None,
    lambdas: Lambdas = None,
) -> DataFrame:
    """Evaluate the Drama and Horror model on the three splits, with and without regularization."""
    inputs = Inputs(spark, data_dir)
    family = override_lambdas(spark, TWO_GENRE_FAMILY, lambdas)
    scorer = _scorer(
        inputs.pairs(splits_dir), inputs.catalog(GenreVocabulary(family.genres))
    )
    return compare_regularization(scorer, family)


@frees_scratch
def additive_all_genre_rmse(
    spark: SparkSession,
    data_dir: str,
    splits_dir: str | None = None,
    lambdas: Lambdas = None,
) -> DataFrame:
    """Evaluate the all-genre model on the three splits, with and without regularization."""
    inputs = Inputs(spark, data_dir)
    family = inputs.family("all_genre", lambdas)
    return compare_regularization(
        _scorer(inputs.pairs(splits_dir), inputs.catalog()), family
    )


@frees_scratch
def index_list_rmse(
    spark: SparkSession,
    data_dir: str,
    positions_dir: str,
    output_dir: str | None = None,
    lambdas: Lambdas = None,
    n_lists: int = 3,
) -> DataFrame:
    """Evaluate the three additive families on given index lists to reproduce another tool's results.

    ``positions_dir`` is a Parquet table of ``split_id`` and ``position``, the 1-based index of a
    development row in ``row_id`` order. Writes ``scores`` and a ``quarantine`` table of entries
    that reference a nonexistent list or row.
    """
    inputs = Inputs(spark, data_dir)
    families = [
        override_lambdas(spark, family, lambdas)
        for family in get_study_families(inputs.genres)
    ]
    indexed_ratings = add_row_numbers(
        inputs.holdout(with_times=False).train(), ["row_id"]
    )
    entries = add_rejection_reason(
        spark.read.parquet(positions_dir), indexed_ratings.count(), n_lists
    )
    rejected = entries.filter("reason IS NOT NULL")
    splits = split_at_positions(
        indexed_ratings, entries.filter("reason IS NULL"), n_lists
    )

    scorer = _scorer(splits, inputs.catalog())
    scores = (
        scorer.pairs(family.genres, [family.preset]).withColumn(
            "family", F.lit(family.name)
        )
        for family in families
    )
    rejected_counts = rejected.groupBy("split_id").agg(F.count("*").alias("n_rejected"))
    summary = (
        reduce(DataFrame.union, scores)
        .join(audit_splits(splits).select("split_id", "n_returned"), "split_id")
        .join(rejected_counts, "split_id", "left")
        .fillna(0, ["n_rejected"])
        .select("split_id", "family", "lambda_movie", "lambda_user", *_LIST_FIGURES)
    )
    location = output_dir or generate_scratch_path(spark, "index-lists")
    return save_bundle(spark, location, {"scores": summary, "quarantine": rejected})[
        "scores"
    ]


@frees_scratch
def split_predictions(
    spark: SparkSession,
    data_dir: str,
    splits_dir: str | None = None,
    lambdas: Lambdas = None,
) -> DataFrame:
    """Return every test row of the saved splits with its title and all-genre prediction.

    Intended for row-level error analysis. Creates and saves the splits if they don't exist yet.
    """
    inputs = Inputs(spark, data_dir)
    splits = inputs.pairs(splits_dir or generate_scratch_path(spark, "splits"))
    family = inputs.family("all_genre", lambdas)
    variants = [
        ModelVariant(totals, family.preset, family.genres, ~splits.is_test(split_id))
        for split_id, totals in Experiment.on(splits, inputs.catalog()).totals.items()
    ]
    titles = Lookup(inputs.table("movies").select("movie_id", "title"), "movie_id")
    test_rows = splits.table.filter(
        F.greatest(F.lit(False), *map(splits.is_test, splits.ids))
    )
    scored = predict_variants(test_rows, fit_variants(splits.table, variants), [titles])
    split_prediction = F.array(*(f"prediction_{i}" for i in range(len(variants))))[
        F.col("split_id") - 1
    ]
    rows = (
        Splits(scored)
        .stacked()
        .filter("is_test")
        .withColumn("prediction", split_prediction)
    )
    return rows.select(
        "split_id", "row_id", "user_id", "movie_id", "title", "rating", "prediction"
    )


@frees_scratch
def lambda_grid_scores(
    spark: SparkSession, data_dir: str, splits_dir: str | None = None
) -> DataFrame:
    """Grid-search integer movie and user lambdas from 0 to 10 on the splits, in a single pass."""
    splits = Inputs(spark, data_dir).pairs(splits_dir)
    keys = ["lambda_movie", "lambda_user"]
    scores = _scorer(splits).grid(BASIC_FAMILY.genres, _GRID_LAMBDAS, _GRID_LAMBDAS)
    int_casts = {key: F.col(key).cast("int") for key in keys}
    return summarize_split_scores(scores, keys, splits.ids).withColumns(int_casts)


@frees_scratch
def lambda_search_trace(
    spark: SparkSession, data_dir: str, splits_dir: str | None = None
) -> DataFrame:
    """Return every step of the all-genre lambda search, showing where and why it stopped."""
    inputs = Inputs(spark, data_dir)
    scorer = _scorer(inputs.pairs(splits_dir), inputs.catalog())
    return tune_additive(scorer, inputs.genres.labels).trace(spark)


def feed_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on historical ratings and evaluate on the feed, counting events that can't be scored."""
    inputs = Inputs(spark, data_dir)
    ratings = inputs.usable_ratings()
    events = inputs.events().filter(is_valid_rating())
    totals = compute_training_totals(ratings)
    variants = [
        ModelVariant(totals, Shrinkage()),
        ModelVariant(totals, BASIC_FAMILY.preset),
    ]

    def evaluate(model: EffectModel) -> DataFrame:
        scores = diagnostics.coverage_and_error(model, events)
        return scores.select(
            F.lit(model.shrinkage == BASIC_FAMILY.preset).alias("regularized"), "*"
        )

    unregularized, regularized = map(evaluate, fit_variants(ratings, variants))
    return unregularized.union(regularized).withColumnRenamed("n_ratings", "n_events")


@frees_scratch
def strongest_genres_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout RMSE using the two genres most correlated with mean movie rating."""
    inputs = Inputs(spark, data_dir)
    holdout = inputs.holdout(with_times=False)
    totals = compute_training_totals(holdout.train(), inputs.catalog())
    top_genres = strongest_genres(totals.profile(), inputs.genres, 2)
    model = EffectModel.from_totals(
        holdout.train(), totals, TWO_GENRE_FAMILY.preset, top_genres
    )
    first, second, *_ = (
        F.lit(label).cast("string") for label in (*top_genres, None, None)
    )
    return diagnostics.coverage_and_error(model, holdout.test()).select(
        first.alias("first_genre"),
        second.alias("second_genre"),
        F.col("n_ratings").alias("n_test"),
        "rmse",
    )


@frees_scratch
def effect_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much each model stage reduces holdout error: mean, genres, movie and user."""
    inputs = Inputs(spark, data_dir)
    holdout = inputs.holdout(with_times=False)
    family = all_genre(inputs.genres)
    model = EffectModel.fit(
        holdout.train(), family.preset, inputs.catalog(), family.genres
    )
    return diagnostics.error_per_stage(model, holdout.pair())


@frees_scratch
def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down holdout error by the number of training ratings per user and per movie."""
    holdout = Inputs(spark, data_dir).holdout(with_times=False)
    model = EffectModel.fit(holdout.train(), BASIC_FAMILY.preset)
    return diagnostics.error_per_support(model, holdout.test())


@frees_scratch
def error_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-genre holdout error with and without genre effects."""
    inputs = Inputs(spark, data_dir)
    holdout = inputs.holdout(with_times=False)
    train = holdout.train()
    families = [BASIC_FAMILY, all_genre(inputs.genres)]
    totals = compute_training_totals(train, inputs.catalog())
    variants = [
        ModelVariant(totals, family.preset, family.genres) for family in families
    ]
    models_by_name = {
        family.name: model
        for family, model in zip(families, fit_variants(train, variants))
    }
    return diagnostics.error_per_genre(models_by_name, holdout.test())


@frees_scratch
def neighborhood_holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the neighborhood model's holdout gain over the additive model, by rating support."""
    inputs = Inputs(spark, data_dir)
    holdout = inputs.holdout()
    catalog = inputs.catalog()
    family = all_genre(inputs.genres)
    effects = EffectModel.fit(holdout.train(), family.preset, catalog, family.genres)
    return evaluate_gain_by_support(
        NeighborhoodModel.fit(holdout.train(), effects, catalog), holdout.test()
    )


def residual_by_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the additive model's residuals by release decade and review year."""
    inputs = Inputs(spark, data_dir)
    ratings = inputs.usable_ratings()
    model = EffectModel.fit(
        ratings, BASIC_FAMILY.preset, inputs.catalog(GenreVocabulary(()))
    )
    return diagnostics.residual_per_decade_and_year(model, ratings)


def _scorer(splits: Splits, catalog: Catalog | None = None) -> AdditiveScorer:
    return AdditiveScorer.on(Experiment.on(splits, catalog))
