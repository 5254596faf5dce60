"""Statistical significance of RMSE differences between models.

Comparisons are paired on the same test rows, so shared noise cancels out. Errors are correlated
within a user, so standard errors are clustered by user (Liang and Zeger, 1986).
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfit.functions.metrics import error
from reelfit.models.effects import EffectModel, predict_variants


def compute_paired_gains(
    models: Mapping[str, EffectModel], test_df: DataFrame, confidence: float = 0.95
) -> DataFrame:
    """Compute each model's RMSE reduction over the previous model, with a confidence interval.

    Every model must cover all users and movies in ``test_df``. The standard error ``se`` and the
    interval bounds ``gain_low`` and ``gain_high`` are null if there are fewer than two users.
    """
    stats_df = (
        _squared_errors_per_user(models, test_df)
        .withColumn("saved", F.col("before") - F.col("after"))
        .groupBy("model", "compared_with")
        .agg(
            F.sum("n").alias("n_test"),
            F.count("*").alias("n_users"),
            F.expr("sqrt(sum(before) / sum(n)) AS rmse_before"),
            F.expr("sqrt(sum(after) / sum(n)) AS rmse"),
            F.expr("sum(saved) / sum(n) AS mean_saved"),
            F.expr("sum(saved * saved) AS ss"),
            F.expr("sum(saved * n) AS sn"),
            F.expr("sum(double(n) * n) AS nn"),
        )
    )
    # Sum of (saved - n * mean_saved)^2 over users, expanded so it can be computed in a single pass.
    sum_sq_dev = F.expr(
        "greatest(ss - 2 * mean_saved * sn + mean_saved * mean_saved * nn, 0D)"
    )
    n_users = F.col("n_users")
    mse_gain_se = F.sqrt(sum_sq_dev * F.try_divide(n_users, n_users - 1)) / F.col(
        "n_test"
    )
    # Convert from the MSE to the RMSE scale: sqrt(a) - sqrt(b) = (a - b) / (sqrt(a) + sqrt(b)).
    se = F.try_divide(mse_gain_se, F.col("rmse_before") + F.col("rmse"))
    gain = F.col("rmse_before") - F.col("rmse")
    margin = se * NormalDist().inv_cdf((1 + confidence) / 2)
    return stats_df.select(
        "model",
        "compared_with",
        "n_test",
        "n_users",
        "rmse",
        gain.alias("gain"),
        se.alias("se"),
        (gain - margin).alias("gain_low"),
        (gain + margin).alias("gain_high"),
    )


def _squared_errors_per_user(
    models: Mapping[str, EffectModel], test_df: DataFrame
) -> DataFrame:
    """Return row count ``n`` and squared error sums ``before`` and ``after`` per user and model pair."""

    def sum_squared_errors(i: int) -> Column:
        return F.sum(error(f"prediction_{i}") * error(f"prediction_{i}"))

    comparisons = [
        F.struct(
            F.lit(name).alias("model"),
            F.lit(previous).alias("compared_with"),
            F.count("*").alias("n"),
            sum_squared_errors(i).alias("before"),
            sum_squared_errors(i + 1).alias("after"),
        )
        for i, (previous, name) in enumerate(pairwise(models))
    ]
    per_user = predict_variants(test_df, list(models.values())).groupBy("user_id")
    return per_user.agg(F.array(*comparisons).alias("comparisons")).select(
        F.inline("comparisons")
    )
