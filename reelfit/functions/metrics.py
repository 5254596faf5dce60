"""Prediction error metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fitted values are rounded to this many decimals before ranking or bucketing, so that results
# don't depend on floating-point summation order.
COMPARISON_DECIMALS = 9


def error(prediction_col: str = "prediction") -> Column:
    """Return prediction minus rating, or null for a row that could not be scored."""
    return F.col(prediction_col) - F.col("rating")


def rmse(errors: Column) -> Column:
    """Aggregate the non-null errors into an RMSE, or null if there are none."""
    return F.sqrt(F.avg(errors * errors))


def mean_score(scores: Sequence[Column]) -> Column:
    """Return the mean of a model's per-split scores, or null if any score is null."""
    return sum(scores[1:], scores[0]) / len(scores)


def lambda_score(scores: Sequence[Column]) -> Column:
    """Return the tuning objective: ``2 * sum + max - min`` of the scores, or null if any is null.

    With three splits this weights the scores 3, 2 and 1 from worst to best, which favours
    hyperparameters that perform consistently over those that excel on a single split.
    """
    score_array = F.array(*scores)
    return (
        2 * sum(scores[1:], scores[0])
        + F.array_max(score_array)
        - F.array_min(score_array)
    )
