"""Train/test splits in which every test user and movie also occurs in the training set."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfit.operators.lookup import (
    Lookup,
    join_lookups,
    get_broadcast_threshold,
    build_salted_layout,
)
from reelfit.operators.sampling import SamplingConfig, add_sample_flags
from reelfit.storage.bundles import Bundle, save_bundle
from reelfit.storage.scratch import materialize
from reelfit.storage.stages import StageCache

# The study uses a 10% final holdout, then three 90/10 train/test splits of the remainder.
HOLDOUT_SAMPLING = SamplingConfig(seed=1, times=1, share=0.1)
RESAMPLING_CONFIG = SamplingConfig(seed=2, times=3, share=0.1)

_KEY_COLUMNS = ("user_id", "movie_id")

# Approximate lookup size per movie: its title and genres, or its aggregates for three splits.
_BYTES_PER_MOVIE = 100


class SplitError(RuntimeError):
    """Raised when a split has missing or duplicate rows, or a test id unseen in training."""


@dataclass(frozen=True)
class Splits:
    """Multiple splits of the same ratings, stored as flag columns on a single copy of each row.

    For split n, ``table`` has ``is_candidate_<n>`` (sampled) and ``is_test_<n>`` (in the test set).
    """

    table: DataFrame

    @property
    def ids(self) -> range:
        """The 1-based split ids."""
        return range(
            1, 1 + sum(name.startswith("is_test_") for name in self.table.columns)
        )

    def is_test(self, split_id: int) -> Column:
        """Return the flag column that marks the split's test rows in ``table``."""
        return F.col(f"is_test_{split_id}")

    def pair(self, split_id: int = 1) -> DataFrame:
        """Return all ratings with one split's ``is_candidate`` and ``is_test`` flags."""
        return self.table.select(*self._rating_columns(), *self._flags(split_id))

    def train(self, split_id: int = 1) -> DataFrame:
        """Return the training rows of one split."""
        return self.table.filter(~self.is_test(split_id)).select(
            *self._rating_columns()
        )

    def test(self, split_id: int = 1) -> DataFrame:
        """Return the test rows of one split."""
        return self.table.filter(self.is_test(split_id)).select(*self._rating_columns())

    def stacked(self) -> DataFrame:
        """Unpivot to one row per split and rating, with ``split_id`` and that split's flags."""
        split_structs = [
            F.struct(F.lit(i).alias("split_id"), *self._flags(i)) for i in self.ids
        ]
        return self.table.select(
            *self._rating_columns(), F.inline(F.array(*split_structs))
        )

    def _flags(self, split_id: int) -> list[Column]:
        return [
            F.col(f"{flag}_{split_id}").alias(flag)
            for flag in ("is_candidate", "is_test")
        ]

    def _rating_columns(self) -> list[str]:
        flag_prefixes = ("is_candidate_", "is_test_")
        return [
            name for name in self.table.columns if not name.startswith(flag_prefixes)
        ]


def split_ratings(ratings: DataFrame, config: SamplingConfig) -> Splits:
    """Sample stratified test candidates and move cold-start candidates back to the training set.

    A candidate stays in the test set if both its user and its movie occur among the unsampled
    rows. The result is cheap to reuse.
    """
    flags = [f"is_candidate_{n}" for n in config.sample_numbers]
    return _filter_scorable_candidates(
        add_sample_flags(ratings, config).select(*ratings.columns, *flags), flags
    )


def split_at_positions(
    numbered_df: DataFrame, positions: DataFrame, n_splits: int
) -> Splits:
    """Like ``split_ratings``, but take the candidates from index lists, e.g. from another tool.

    ``numbered_df`` comes from ``add_row_numbers``. ``positions`` has a 1-based ``split_id`` and a
    ``position`` per candidate. Raises ``SplitError`` if either is null or out of range.
    """
    validated_df = add_rejection_reason(positions, numbered_df.count(), n_splits)
    for row in validated_df.filter("reason IS NOT NULL").take(1):
        raise SplitError(
            f"position {row.position} of list {row.split_id}: {row.reason}"
        )
    flags = {
        f"is_candidate_{n}": F.col("split_id") == n for n in range(1, n_splits + 1)
    }
    candidates_df = positions.groupBy(F.col("position").alias("row_no")).agg(
        *(F.bool_or(in_split).alias(name) for name, in_split in flags.items())
    )
    flagged_df = numbered_df.join(candidates_df, "row_no", "left").fillna(
        False, list(flags)
    )
    return _filter_scorable_candidates(materialize(flagged_df), list(flags))


def add_rejection_reason(positions: DataFrame, n_rows: int, n_splits: int) -> DataFrame:
    """Add a ``reason`` column explaining why an index list entry is invalid, or null if valid."""
    reason_sql = f"""CASE WHEN split_id IS NULL OR split_id NOT BETWEEN 1 AND {n_splits}
            THEN 'no such list'
        WHEN position IS NULL THEN 'no position'
        WHEN position NOT BETWEEN 1 AND {n_rows} THEN 'no such row' END"""
    return positions.withColumn("reason", F.expr(reason_sql))


def get_or_create_splits(
    stages: StageCache, create_splits: Callable[[], Splits]
) -> Splits:
    """Return splits that are computed and saved once for all jobs and restarts sharing ``stages``.

    If there are too many movies to broadcast their lookups, the rows are bucketed by movie and
    salt. Later jobs can then join titles and movie effects without shuffling the ratings.
    """

    def save_splits(location: str, notes: dict[str, str]) -> Bundle:
        splits_df, buckets = create_splits().table, {}
        [n_movies] = splits_df.agg(F.approx_count_distinct("movie_id", 0.2)).first()
        if n_movies * _BYTES_PER_MOVIE > get_broadcast_threshold(stages.spark):
            splits_df, buckets["splits"] = build_salted_layout(splits_df, "movie_id")
        return save_bundle(
            stages.spark, location, {"splits": splits_df}, notes=notes, buckets=buckets
        )

    return Splits(stages.saving("splits", save_splits)["splits"])


def require_known_ids(splits: Splits) -> None:
    """Raise ``SplitError`` if a test user or movie is missing from the split's training set."""
    flags = [f"is_test_{split_id}" for split_id in splits.ids]
    for row in _find_fully_flagged_ids(splits.table, flags).take(1):
        raise SplitError(
            f"{_KEY_COLUMNS[row.kind]} {row.id} has test rows but no training rows"
        )


def require_exact_partition(source_df: DataFrame, parts: Sequence[DataFrame]) -> None:
    """Raise ``SplitError`` unless ``parts`` contain each ``row_id`` of ``source_df`` exactly once.

    Compares row counts and an XOR checksum of the ids' 64-bit hashes, so no rows are shuffled.
    """
    signed_dfs = [source_df.select("row_id", F.lit(-1).alias("sign"))]
    signed_dfs += [part.select("row_id", F.lit(1).alias("sign")) for part in parts]
    checksum_df = reduce(DataFrame.union, signed_dfs).agg(
        F.sum("sign"), F.bit_xor(F.xxhash64("row_id"))
    )
    if any(checksum_df.collect()[0]):
        raise SplitError(
            "the parts overlap, or don't add up to the ratings they were split from"
        )


def audit_splits(splits: Splits) -> DataFrame:
    """Summarize each split: sizes, candidates moved to training, test overlap and mean ratings."""
    n_test_sets = sum(splits.is_test(split_id).cast("int") for split_id in splits.ids)

    def aggregate_split(split_id: int) -> Column:
        is_test = splits.is_test(split_id)
        return F.struct(
            F.lit(split_id).alias("split_id"),
            F.count_if(~is_test).alias("n_train"),
            F.count_if(is_test).alias("n_test"),
            F.count_if(F.col(f"is_candidate_{split_id}") & ~is_test).alias(
                "n_returned"
            ),
            F.count_if(is_test & (n_test_sets > 1)).alias("n_shared"),
            F.avg(F.when(~is_test, F.col("rating"))).alias("train_mean"),
            F.avg(F.when(is_test, F.col("rating"))).alias("test_mean"),
        )

    summary_df = splits.table.agg(
        F.array(*map(aggregate_split, splits.ids)).alias("splits")
    )
    return summary_df.select(F.inline("splits"))


def _filter_scorable_candidates(flagged_df: DataFrame, flags: Sequence[str]) -> Splits:
    """Flag the test rows, joining only the cold-start ids (those whose rows are all candidates)."""
    cold_start_df = materialize(_find_fully_flagged_ids(flagged_df, flags))
    n_cold_start_ids = cold_start_df.count()
    lookups = [
        Lookup(
            cold_start_df.filter(F.col("kind") == kind).select(
                F.col("id").alias(key),
                *(F.col(flag).alias(f"{key}_{flag}") for flag in flags),
            ),
            key,
            n_cold_start_ids,
        )
        for kind, key in enumerate(_KEY_COLUMNS)
    ]
    if all(lookup.fits_broadcast for lookup in lookups):
        joined_df = join_lookups(flagged_df, *lookups)
    else:
        # Shuffle-join only the candidate rows, and materialize them so the joins run once.
        candidates_df = materialize(
            join_lookups(flagged_df.filter(_any_flag_set(flags)), *lookups)
        )
        joined_df = candidates_df.unionByName(
            flagged_df.filter(~_any_flag_set(flags)), allowMissingColumns=True
        )

    def is_scorable_candidate(flag: str) -> Column:
        is_cold_user, is_cold_movie = (
            F.col(f"{key}_{flag}").eqNullSafe(True) for key in _KEY_COLUMNS
        )
        return F.col(flag) & ~is_cold_user & ~is_cold_movie

    test_flags = [
        is_scorable_candidate(flag).alias(f"is_test_{n}")
        for n, flag in enumerate(flags, 1)
    ]
    return Splits(joined_df.select(*flagged_df.columns, *test_flags))


def _find_fully_flagged_ids(ratings: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Return users (``kind`` 0) and movies (1) with a flag set on all their rows, and the flags."""
    ids_df = ratings.select(*_KEY_COLUMNS, *flags).select(
        *flags, F.posexplode(F.array(*_KEY_COLUMNS)).alias("kind", "id")
    )
    id_flags_df = ids_df.groupBy("kind", "id").agg(
        *(F.bool_and(flag).alias(flag) for flag in flags)
    )
    return id_flags_df.filter(_any_flag_set(flags))


def _any_flag_set(flags: Sequence[str]) -> Column:
    return reduce(operator.or_, map(F.col, flags))
