"""Minimum covariance determinant (MCD) estimates for any number of groups at once, in SQL.

A group's estimate is the mean and covariance of the fixed-size subset of its points whose
covariance has the smallest determinant. It is found by concentration steps (C-steps; Rousseeuw and
Van Driessen, 1999) from three deterministic initializations. The identity matrix is added to every
covariance, as in the regularized MCD of Boudt et al. (2020), so constant features are allowed.
Scale the features so that a deviation of 1 is insignificant.

Each C-step is a single aggregation over all points. It bins them into narrow shells by distance
from the current estimate and takes the innermost shells, so no group is ever sorted or collected.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from itertools import combinations_with_replacement, count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelfit.llm.corpus import stored
from reelfit.operators.lookup import Lookup, join_lookups

# The squared distance grows by about 3% from one shell to the next.
_SHELLS_PER_E_FOLD = 32

# A fit has converged once a step lowers its log determinant (never negative) by less than this.
_TOLERANCE = 0.005

# Initializations: the sample mean and covariance, and an identity covariance centered on the
# medians. A tight cluster of outliers can attract both, so a third fit restarts from the points
# that the median-based fit excluded in its first step.
_PLAIN, _BALL, _LEFT_OUT = range(3)

# The fraction of a normal distribution treated as inliers when reweighting the raw estimate.
_NEAR = 0.975


def fit_mcd(points: DataFrame, names: Sequence[str], support: float) -> Lookup:
    """Fit an MCD estimate per ``group`` on columns ``names``, using a ``support`` fraction of points.

    Converged fits take no further steps, so a slowly converging group neither changes the other
    groups' estimates nor causes their distances to be recomputed.
    """
    fit_keys = F.explode(F.array(*map(_fit_key, (_PLAIN, _BALL, _LEFT_OUT))))
    candidates = points.select(fit_keys.alias("fit"), *names)
    fits = Lookup.stored(_initial_estimates(points, names), "fit")
    is_improving = F.col("log_det") < F.col("lowest_before") - _TOLERANCE
    for step in count():
        active_fits = replace(fits, table=fits.table.filter(is_improving))
        if active_fits.table.isEmpty():
            break
        measured = with_mahalanobis_distance(
            join_lookups(candidates, active_fits, how="inner"), names
        )
        starts_over = (F.col("fit.start") == _LEFT_OUT) & F.lit(step == 1)
        updated_fits = _concentrate(measured, names, support, starts_over)
        fits = replace(
            fits,
            table=stored(updated_fits.unionByName(fits.table.filter(~is_improving))),
        )
    best_params = F.min_by(
        F.struct(*_parameter_columns(names)), F.struct("log_det", "fit")
    ).alias("best")
    best_fits = fits.table.groupBy(F.col("fit.group").alias("group")).agg(best_params)
    raw_fits = Lookup(best_fits.select("group", "best.*"), "group", fits.max_rows)
    measured = with_mahalanobis_distance(
        join_lookups(points.select("group", *names), raw_fits, how="inner"), names
    )
    return replace(raw_fits, table=stored(_reweight_estimates(measured, names)))


def with_mahalanobis_distance(points: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace each point's joined estimate columns with its Mahalanobis ``squared_distance``."""
    passthrough_columns = [
        name for name in points.columns if name not in _parameter_columns(names)
    ]
    for i, name in enumerate(names):
        substitution_terms = "".join(f" - root_{i}_{j} * z_{j}" for j in range(i))
        points = points.selectExpr(
            "*", f"({name} - mean_{i}{substitution_terms}) / root_{i}_{i} AS z_{i}"
        )
    sum_of_squares = " + ".join(f"z_{i} * z_{i}" for i in range(len(names)))
    return points.select(
        *passthrough_columns, F.expr(sum_of_squares).alias("squared_distance")
    )


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square quantile by bisection.

    This is the squared Mahalanobis distance enclosing that ``probability`` of a normal distribution.
    """
    low, high = 0.0, 100.0 + 10 * degrees_of_freedom
    while high - low > 1e-9:
        mid = (low + high) / 2
        is_below = _chi_square_cdf(mid, degrees_of_freedom) < probability
        low, high = (mid, high) if is_below else (low, mid)
    return high


def _chi_square_cdf(value: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square CDF from the series expansion of the incomplete gamma function."""
    powers = (degrees_of_freedom / 2 + i for i in range(100 + int(2 * value)))
    return sum(
        math.exp(p * math.log(value / 2) - value / 2 - math.lgamma(p + 1))
        for p in powers
    )


def _initial_estimates(points: DataFrame, names: Sequence[str]) -> DataFrame:
    """Initialize each group's fits: sample mean and covariance, or medians and identity covariance."""
    # An exact median only stores the distinct values, so rounding keeps its memory use low.
    medians = [
        f"median(round({name}, 1)) AS median_{i}" for i, name in enumerate(names)
    ]
    means = [
        f"avg({term}) AS {moment}"
        for moment, term in _moment_expressions(names).items()
    ]
    summary = points.groupBy("group").agg(*map(F.expr, medians + means))
    sample_estimates = _with_cholesky(summary, names, 1.0)
    median_init = [F.col(f"median_{i}") for i in range(len(names))]
    median_init += [F.lit(float(i == j)) for j, i in _pairs(names)]
    median_init = [
        value.alias(name) for value, name in zip(median_init, _parameter_columns(names))
    ]
    initial_params = {
        _PLAIN: _parameter_columns(names),
        _BALL: median_init,
        _LEFT_OUT: median_init,
    }
    fits = (
        F.struct(_fit_key(start).alias("fit"), *values)
        for start, values in initial_params.items()
    )
    # Initial estimates aren't fitted on a subset, so use a sentinel determinant that any step lowers.
    return sample_estimates.select(F.inline(F.array(*fits))).withColumns(
        {"log_det": F.lit(1e300), "lowest_before": F.lit(math.inf)}
    )


def _concentrate(
    measured: DataFrame, names: Sequence[str], support: float, starts_over: Column
) -> DataFrame:
    """Run one C-step: refit on the nearest points, or on the farthest where ``starts_over`` is true.

    The last shell needed to reach the subset size gets a fractional weight.
    """
    moments = _moment_expressions(names)
    shell = F.floor(F.log1p("squared_distance") * _SHELLS_PER_E_FOLD)
    min_log_det = F.when(starts_over, math.inf).otherwise(
        F.least("log_det", "lowest_before")
    )
    shells = measured.groupBy(
        "fit",
        min_log_det.alias("lowest_before"),
        F.when(starts_over, -shell).otherwise(shell).alias("shell"),
    ).agg(
        F.count("*").alias("n"),
        *(F.expr(f"sum({t}) AS {m}") for m, t in moments.items()),
    )
    fit_window = Window.partitionBy("fit")
    target_fraction = F.when(starts_over, 1 - support).otherwise(support)
    n_preceding = F.sum("n").over(fit_window.orderBy("shell")) - F.col("n")
    n_needed = F.ceil(F.sum("n").over(fit_window) * target_fraction) - n_preceding
    subset_moments = (
        shells.withColumn("share", F.least(n_needed / F.col("n"), F.lit(1.0)))
        .filter("share > 0")
        .groupBy("fit", "lowest_before")
        .agg(*(F.expr(f"sum(share * {m}) / sum(share * n) AS {m}") for m in moments))
    )
    factorized = _with_cholesky(
        subset_moments, names, _consistency_factor(support, len(names))
    )
    return factorized.select(
        "fit", *_parameter_columns(names), "log_det", "lowest_before"
    )


def _reweight_estimates(measured: DataFrame, names: Sequence[str]) -> DataFrame:
    """Apply standard MCD reweighting: refit on all inliers of the raw estimate for better precision."""
    inliers = measured.filter(
        F.col("squared_distance") <= chi_square_quantile(_NEAR, len(names))
    )
    means = (
        F.expr(f"avg({term}) AS {moment}")
        for moment, term in _moment_expressions(names).items()
    )
    factorized = _with_cholesky(
        inliers.groupBy("group").agg(*means),
        names,
        _consistency_factor(_NEAR, len(names)),
    )
    return factorized.select("group", *_parameter_columns(names))


def _consistency_factor(share: float, degrees_of_freedom: int) -> float:
    """Return the ratio of a normal distribution's covariance to that of its central ``share``."""
    return share / _chi_square_cdf(
        chi_square_quantile(share, degrees_of_freedom), degrees_of_freedom + 2
    )


def _with_cholesky(moments: DataFrame, names: Sequence[str], scale: float) -> DataFrame:
    """Add the Cholesky factor (``root_i_j``) and ``log_det`` of ``scale * covariance + identity``."""

    def build_residual_sql(i: int, j: int) -> str:
        covariance = (
            f"{scale}D * (product_{i}_{j} - mean_{i} * mean_{j}) + {int(i == j)}"
        )
        return covariance + "".join(f" - root_{i}_{k} * root_{j}_{k}" for k in range(j))

    for j in range(len(names)):
        pivot = f"sqrt({build_residual_sql(j, j)})"
        column_exprs = (
            f"({build_residual_sql(i, j)}) / {pivot} AS root_{i}_{j}"
            for i in range(j, len(names))
        )
        moments = moments.selectExpr("*", *column_exprs)
    diagonal_product = " * ".join(f"root_{i}_{i}" for i in range(len(names)))
    return moments.selectExpr("*", f"2 * ln({diagonal_product}) AS log_det")


def _fit_key(start: int) -> Column:
    return F.struct("group", F.lit(start).alias("start"))


def _pairs(names: Sequence[str]) -> list[tuple[int, int]]:
    """Return the ``(column, row)`` indices of a lower triangular matrix."""
    return list(combinations_with_replacement(range(len(names)), 2))


def _moment_expressions(names: Sequence[str]) -> dict[str, str]:
    """Map each first and second moment's column name to the SQL expression to average."""
    products = {
        f"product_{i}_{j}": f"{names[i]} * {names[j]}" for j, i in _pairs(names)
    }
    return {f"mean_{i}": name for i, name in enumerate(names)} | products


def _parameter_columns(names: Sequence[str]) -> list[str]:
    return [f"mean_{i}" for i in range(len(names))] + [
        f"root_{i}_{j}" for j, i in _pairs(names)
    ]
