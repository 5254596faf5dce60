"""Time-based backtesting: evaluate models on ratings that are later than all training rows.

A random split leaks future data into training and tests only on known users and movies. A deployed
model has neither advantage, so backtest metrics are the better estimate of production performance.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfit.functions.literals import double
from reelfit.functions.metrics import rmse
from reelfit.models.effects import ModelVariant, fit_variants, predict_variants
from reelfit.models.families import ModelFamily
from reelfit.models.totals import compute_subset_totals
from reelfit.operators.features import Catalog
from reelfit.operators.lookup import Lookup
from reelfit.operators.quantiles import compute_exact_quantiles


def backtest(
    ratings_df: DataFrame,
    catalog: Catalog,
    family: ModelFamily,
    n_folds: int = 3,
    n_periods: int = 10,
) -> DataFrame:
    """Evaluate each of the last ``n_folds`` periods with an additive model fit on all earlier ones.

    Valid ratings are split at day boundaries into ``n_periods`` of roughly equal size; ratings
    without a timestamp are excluded. Returns one row per ``fold_no``. ``rmse`` covers all test
    rows, using the fallback prediction for the ``n_cold`` cold-start rows whose user or movie is
    new. ``warm_rmse`` covers the remaining rows, and ``mean_only_rmse`` is the baseline of always
    predicting the training mean.
    """
    if not 0 < n_folds < n_periods:
        raise ValueError(
            f"{n_periods} periods don't give {n_folds} folds with rows to train on"
        )
    dated_df = ratings_df.withColumn("day", F.unix_date(F.col("rated_at").cast("date")))
    day = F.col("day")
    period_ends = _compute_period_ends(dated_df, n_folds + 1, n_periods)
    train_filters = [day <= end for end in period_ends[:-1]]
    totals = compute_subset_totals(dated_df, train_filters, catalog)
    models = fit_variants(
        dated_df,
        [
            ModelVariant(sums, family.preset, family.genres, is_train)
            for sums, is_train in zip(totals, train_filters)
        ],
    )

    def build_fold_metrics(fold: int) -> Column:
        model = models[fold]
        is_test = (day > period_ends[fold]) & (day <= period_ends[fold + 1])
        warm_prediction = F.col(f"prediction_{fold}")

        def compute_test_rmse(prediction: Column) -> Column:
            return rmse(F.when(is_test, prediction - F.col("rating")))

        return F.struct(
            F.lit(fold + 1).alias("fold_no"),
            F.date_from_unix_date(F.min(F.when(is_test, day))).alias("first_day"),
            F.date_from_unix_date(F.max(F.when(is_test, day))).alias("last_day"),
            F.lit(totals[fold].by_genre.n_ratings).cast("long").alias("n_train"),
            F.count_if(is_test).alias("n_test"),
            F.count_if(is_test & warm_prediction.isNull()).alias("n_cold"),
            compute_test_rmse(double(model.movies.mu)).alias("mean_only_rmse"),
            compute_test_rmse(warm_prediction).alias("warm_rmse"),
            compute_test_rmse(
                model.fallback_prediction(f"b_movie_{fold}", f"b_user_{fold}")
            ).alias("rmse"),
        )

    test_df = dated_df.filter(day > period_ends[0])
    predictions_df = predict_variants(
        test_df, models, [Lookup(catalog.table, "movie_id")]
    )
    metrics_df = predictions_df.agg(
        F.array(*map(build_fold_metrics, range(n_folds))).alias("folds")
    )
    return metrics_df.select(F.inline("folds"))


def _compute_period_ends(
    dated_df: DataFrame, n_last: int, n_periods: int
) -> tuple[float, ...]:
    """Return the final ``day`` of the last ``n_last`` periods, or placeholders for empty input."""
    probabilities = [
        Fraction(i + 1, n_periods) for i in range(n_periods - n_last, n_periods)
    ]
    quantiles = compute_exact_quantiles(dated_df, "day", probabilities)
    return quantiles[0].values if quantiles else (0.0,) * n_last
