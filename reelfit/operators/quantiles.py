"""Exact quantiles by iterative histogram refinement.

Spark's exact ``percentile`` collects every distinct value of a group in one task. Here each pass
only counts rows into a fixed number of buckets, and the next subdivides the buckets that contain a
target rank. Star ratings need one pass; continuous values need three or four.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from reelfit.functions.literals import typed_literal

_N_BUCKETS = 1024


@dataclass(frozen=True)
class Quantiles:
    """A group's row count, its quantiles, and the number of rows at or below each quantile."""

    n_rows: int
    values: tuple[float, ...]
    n_at_or_below: tuple[int, ...]


@dataclass(frozen=True)
class _Bucket:
    """A bucket of values from ``low`` to ``high``, at 0-based ranks ``start`` to ``end - 1``."""

    low: float
    high: float
    start: int
    end: int


def compute_exact_quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Sequence[Fraction | float],
    group: Column | None = None,
) -> dict[int, Quantiles]:
    """Compute linearly interpolated quantiles of a column of finite numbers per non-empty group.

    ``group`` is a 0-based index into a small, fixed set of groups; by default all rows are group 0.
    """
    values_df = df.select(
        (F.lit(0) if group is None else group).alias("group"),
        F.col(value_col).cast("double").alias("value"),
    ).dropna()
    # atan is monotonic and bounded, so the first pass doesn't need to know the value range.
    initial_bucket = F.floor(F.atan("value") / math.pi * _N_BUCKETS)
    histograms = _compute_histograms(
        values_df.withColumn("low", F.lit(0.0)), initial_bucket
    )

    group_sizes, rank_buckets = {}, {}
    for (group_id, _), histogram in histograms.items():
        group_sizes[group_id] = sum(row.n for row in histogram)
        for probability in probabilities:
            position = (group_sizes[group_id] - 1) * Fraction(probability)
            for rank in (math.floor(position), math.ceil(position)):
                rank_buckets[group_id, rank] = _find_bucket_for_rank(rank, histogram, 0)
    while any(bucket.low < bucket.high for bucket in rank_buckets.values()):
        rank_buckets |= _refine_buckets(
            values_df, {key: b for key, b in rank_buckets.items() if b.low < b.high}
        )

    def interpolate_quantile(
        group_id: int, probability: Fraction | float
    ) -> tuple[float, int]:
        position = (group_sizes[group_id] - 1) * Fraction(probability)
        lower = rank_buckets[group_id, math.floor(position)]
        upper = rank_buckets[group_id, math.ceil(position)]
        quantile = lower.low + (upper.low - lower.low) * float(position % 1)
        return quantile, upper.end if quantile >= upper.low else lower.end

    return {
        group_id: Quantiles(
            n_rows, *zip(*(interpolate_quantile(group_id, p) for p in probabilities))
        )
        for group_id, n_rows in group_sizes.items()
    }


def _refine_buckets(
    values_df: DataFrame, rank_buckets: dict[tuple[int, int], _Bucket]
) -> dict[tuple[int, int], _Bucket]:
    """Replace the bucket of each (group, rank) with the sub-bucket that contains the rank."""
    ranges: list[list[dict[str, float]]] = [[] for _ in range(max(rank_buckets)[0] + 1)]
    for group_id, bucket in {
        (group_id, bucket) for (group_id, _), bucket in rank_buckets.items()
    }:
        ranges[group_id].append({"low": bucket.low, "high": bucket.high})
    group_ranges = F.get(
        typed_literal(ranges, "array<array<struct<low:double,high:double>>>"), "group"
    )
    in_range_df = values_df.select("*", F.inline(group_ranges)).filter(
        "value BETWEEN low AND high"
    )
    histograms = _compute_histograms(
        in_range_df, F.expr(f"floor((value - low) / (high - low) * {_N_BUCKETS})")
    )
    return {
        (group_id, rank): _find_bucket_for_rank(
            rank, histograms[group_id, bucket.low], bucket.start
        )
        for (group_id, rank), bucket in rank_buckets.items()
    }


def _compute_histograms(
    values_df: DataFrame, bucket: Column
) -> dict[tuple[int, float], list[Row]]:
    """Return the non-empty buckets of each group and value range, in ascending order."""
    counts_df = values_df.groupBy("group", "low", bucket).agg(
        F.count("*").alias("n"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    )
    histograms = defaultdict(list)
    for row in sorted(counts_df.collect(), key=lambda row: row.least):
        histograms[row.group, row.low].append(row)
    return histograms


def _find_bucket_for_rank(rank: int, histogram: Iterable[Row], start: int) -> _Bucket:
    for row in histogram:
        if rank < start + row.n:
            return _Bucket(row.least, row.greatest, start, start + row.n)
        start += row.n
    raise RuntimeError("the rows changed between two passes")
