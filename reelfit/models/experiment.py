"""Shared inputs for model comparison, and aggregation of per-split scores."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfit.functions.metrics import lambda_score, mean_score
from reelfit.models.totals import TrainingTotals, compute_subset_totals
from reelfit.operators.features import Catalog
from reelfit.operators.splits import Splits


@dataclass(frozen=True, eq=False)
class Experiment:
    """Train/test splits and their training totals, keyed by split ID."""

    splits: Splits
    totals: dict[int, TrainingTotals]

    @classmethod
    def on(cls, splits: Splits, catalog: Catalog | None = None) -> Experiment:
        """Create an experiment, aggregating the training rows of all splits in a single pass."""
        train_filters = [~splits.is_test(split_id) for split_id in splits.ids]
        return cls(
            splits,
            dict(
                zip(
                    splits.ids,
                    compute_subset_totals(splits.table, train_filters, catalog),
                )
            ),
        )


def summarize_split_scores(
    scores: DataFrame,
    keys: Sequence[str],
    split_ids: Sequence[int],
    mean_cols: Sequence[str] = (),
) -> DataFrame:
    """Pivot split scores to one row per model, adding ``mean_rmse`` and ``lambda_score``.

    ``mean_cols`` lists additional columns to average. An aggregate is null if any input is null.
    """

    def pivot_by_split(name: str) -> list[Column]:
        return [F.max(F.when(F.col("split_id") == i, F.col(name))) for i in split_ids]

    rmses = pivot_by_split("rmse")
    return scores.groupBy(*keys).agg(
        *(rmse.alias(f"rmse_{i}") for i, rmse in zip(split_ids, rmses)),
        mean_score(rmses).alias("mean_rmse"),
        lambda_score(rmses).alias("lambda_score"),
        *(mean_score(pivot_by_split(name)).alias(name) for name in mean_cols),
    )
