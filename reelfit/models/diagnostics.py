"""Error analysis for additive models."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfit.functions.columns import decade, order_of_magnitude, review_year
from reelfit.functions.metrics import COMPARISON_DECIMALS, error, rmse
from reelfit.models.effects import EffectModel, predict_variants
from reelfit.operators.quality import RATING_SCALE

# SQL expression for the prediction after each model stage.
_STAGE_EXPRESSIONS = {
    "mean": "mu",
    "genres": "mu + b_genre",
    "movie": "mu + b_movie",
    "user": "mu + b_movie + b_user",
}


def coverage_and_error(model: EffectModel, ratings: DataFrame) -> DataFrame:
    """Return one row with ``n_ratings``, ``n_unscored``, ``rmse_scored`` and ``rmse``.

    ``rmse`` is null if any rating has an unseen user or movie, so a model can't improve its score
    by skipping rows. ``rmse_scored`` excludes those rows.
    """
    n_unscored = F.count_if(F.col("prediction").isNull())
    return model.predict(ratings).agg(
        F.count("*").alias("n_ratings"),
        n_unscored.alias("n_unscored"),
        rmse(error()).alias("rmse_scored"),
        F.when(n_unscored == 0, rmse(error())).alias("rmse"),
    )


def error_per_stage(model: EffectModel, split_df: DataFrame) -> DataFrame:
    """Compute training and test RMSE after each stage, from ratings with an ``is_test`` column."""
    is_test = F.col("is_test")
    stage_metrics = [
        F.struct(
            F.lit(stage).alias("stage"),
            F.count_if(is_test).alias("n_test"),
            rmse(F.when(~is_test, F.expr(f"{prediction} - rating"))).alias(
                "train_rmse"
            ),
            rmse(F.when(is_test, F.expr(f"{prediction} - rating"))).alias("test_rmse"),
        )
        for stage, prediction in _STAGE_EXPRESSIONS.items()
    ]
    scored_df = model.predict(split_df, ["b_genre"])
    return scored_df.agg(F.array(*stage_metrics).alias("stages")).select(
        F.inline("stages")
    )


def error_per_support(model: EffectModel, test_df: DataFrame) -> DataFrame:
    """Compute test error by the order of magnitude of the user and movie training row counts."""
    return (
        model.predict(test_df, ["user_ratings", "movie_ratings"])
        .groupBy(
            order_of_magnitude("user_ratings").alias("user_support"),
            order_of_magnitude("movie_ratings").alias("movie_support"),
        )
        .agg(
            F.count("*").alias("n_test"),
            rmse(error()).alias("rmse"),
            F.avg(error()).alias("mean_error"),
        )
    )


def error_per_genre(models: Mapping[str, EffectModel], test_df: DataFrame) -> DataFrame:
    """Compute ``n_test`` and each model's ``rmse_<name>`` per genre.

    Genres with no test rows are included. All models must have been fitted on the same rows and
    catalog.
    """
    first_model = next(iter(models.values()))
    errors = [error(f"prediction_{i}") for i in range(len(models))]
    combination_totals_df = (
        predict_variants(
            test_df,
            list(models.values()),
            [first_model.movies.lookup.select("genre_bits")],
        )
        .groupBy("genre_bits")
        .agg(
            F.count("prediction_0").alias("n"),
            *(F.sum(e * e).alias(f"squares_{name}") for name, e in zip(models, errors)),
        )
    )
    placeholder_df = test_df.sparkSession.sql("SELECT bigint(NULL) AS genre_bits")
    unpivoted_df = first_model.genres.unpivot(
        combination_totals_df.unionByName(placeholder_df, allowMissingColumns=True)
    )

    def sum_in_genre(column: str) -> Column:
        return F.sum(F.when(F.col("in_genre"), F.col(column)))

    return unpivoted_df.groupBy("genre").agg(
        F.coalesce(sum_in_genre("n"), F.lit(0)).alias("n_test"),
        *(
            F.sqrt(sum_in_genre(f"squares_{name}") / sum_in_genre("n")).alias(
                f"rmse_{name}"
            )
            for name in models
        ),
    )


def calibration(model: EffectModel, test_df: DataFrame) -> DataFrame:
    """Compare predicted and actual ratings, bucketed by the prediction floored to ``half_stars``.

    ``clipped_rmse`` is the RMSE after clipping predictions to the rating scale.
    """
    min_rating = F.lit(min(RATING_SCALE))
    max_rating = F.lit(max(RATING_SCALE))
    return (
        model.predict(test_df)
        .filter("prediction IS NOT NULL")
        .withColumn(
            "clipped", F.least(F.greatest("prediction", min_rating), max_rating)
        )
        .groupBy(
            (F.floor(2 * F.round("prediction", COMPARISON_DECIMALS)) / 2).alias(
                "half_stars"
            )
        )
        .agg(
            F.count("*").alias("n_test"),
            F.avg("prediction").alias("avg_prediction"),
            F.avg("rating").alias("avg_rating"),
            rmse(error()).alias("rmse"),
            rmse(error("clipped")).alias("clipped_rmse"),
        )
    )


def residual_per_decade_and_year(model: EffectModel, ratings: DataFrame) -> DataFrame:
    """Compute mean rating and residual by release decade and review year, where both are known."""
    return (
        model.predict(ratings, ["release_year"])
        .dropna(subset=["release_year", "rated_at"])
        .groupBy(
            decade(F.col("release_year")).alias("release_decade"),
            review_year().alias("review_year"),
        )
        .agg(
            F.count("*").alias("n_ratings"),
            F.avg("rating").alias("avg_rating"),
            F.avg(-error()).alias("avg_residual"),
        )
    )
