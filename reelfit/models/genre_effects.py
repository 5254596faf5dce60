"""Genre effects, fitted sequentially on the residuals of the preceding genres.

Each step groups the ratings by genre membership (yes, no or unknown) and computes each group's
mean residual. A group's residual sum can be derived from its rating sum and its overlap with the
groups of earlier steps. A single aggregation of those co-occurrence counts therefore supports any
subset and order of genres, avoiding one pass per genre.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.functions.genres import GenreVocabulary
from reelfit.functions.literals import create_small_df

YES, NO, UNKNOWN = "yes", "no", "unknown"


class GroupTotals(NamedTuple):
    """The count, sum and per-genre counts of a group of ratings."""

    n_ratings: int
    rating_sum: float
    n_inside: Mapping[str, int]

    def without(self, subset: GroupTotals) -> GroupTotals:
        """Return this group's totals minus those of ``subset``."""
        return GroupTotals(
            self.n_ratings - subset.n_ratings,
            self.rating_sum - subset.rating_sum,
            {label: n - subset.n_inside[label] for label, n in self.n_inside.items()},
        )


@dataclass(frozen=True)
class GenreTotals:
    """Rating totals for known genres, unknown genres, and each individual genre."""

    genres: GenreVocabulary
    known: GroupTotals
    unknown: GroupTotals
    inside: Mapping[str, GroupTotals]

    @property
    def n_ratings(self) -> int:
        """The total number of ratings."""
        return self.known.n_ratings + self.unknown.n_ratings

    @property
    def mean(self) -> float | None:
        """The mean rating, or None if there are no ratings."""
        rating_sum = self.known.rating_sum + self.unknown.rating_sum
        return rating_sum / self.n_ratings if self.n_ratings else None


class GenreEffect(NamedTuple):
    """The additive effect for one combination of genre and membership flag."""

    genre: str
    flag: str
    n_ratings: int
    effect: float


@dataclass(frozen=True)
class GenreEffects:
    """Genre effects in fitting order. Empty groups are omitted and contribute zero."""

    genres: GenreVocabulary
    effects: tuple[GenreEffect, ...]

    @property
    def labels(self) -> tuple[str, ...]:
        """The genre labels, in fitting order."""
        return tuple(dict.fromkeys(step.genre for step in self.effects))

    def total(self) -> Column:
        """Return an expression that sums a movie's genre effects from its ``genre_bits``."""
        effect_map = defaultdict(
            float, {(step.genre, step.flag): step.effect for step in self.effects}
        )
        unknown_effect, base_effect = (
            sum((effect_map[label, flag] for label in self.labels), 0.0)
            for flag in (UNKNOWN, NO)
        )
        genre_terms_sql = "".join(
            f" + getbit(genre_bits, {self.genres.labels.index(label)})"
            f" * {effect_map[label, YES] - effect_map[label, NO]!r}D"
            for label in self.labels
        )
        return F.expr(
            f"IF(genre_bits IS NULL, {unknown_effect!r}D, {base_effect!r}D{genre_terms_sql})"
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per non-empty (genre, flag) group."""
        rows = [
            (genre, flag, self.genres.labels.index(genre) + 1, n_ratings, effect)
            for genre, flag, n_ratings, effect in self.effects
        ]
        schema = (
            "genre string, flag string, genre_no int, n_ratings bigint, effect double"
        )
        return create_small_df(spark, rows, schema)


def fit_genre_effects(totals: GenreTotals, labels: Sequence[str]) -> GenreEffects:
    """Fit each genre once, in the given order, without shrinkage."""
    fitted: list[GenreEffect] = []
    for label in labels:
        in_genre = totals.inside[label]
        groups = {
            YES: in_genre,
            NO: totals.known.without(in_genre),
            UNKNOWN: totals.unknown,
        }
        previous_steps = tuple(fitted)
        for flag, group in groups.items():
            if group.n_ratings:
                explained = sum(
                    step.effect * _count_overlap(flag, group, step)
                    for step in previous_steps
                )
                effect = (group.rating_sum - explained) / group.n_ratings - totals.mean
                fitted.append(GenreEffect(label, flag, group.n_ratings, effect))
    return GenreEffects(totals.genres, tuple(fitted))


def _count_overlap(flag: str, group: GroupTotals, previous: GenreEffect) -> int:
    """Count the ratings in ``group`` to which a previously fitted effect applies."""
    if UNKNOWN in (flag, previous.flag):
        return group.n_ratings if flag == previous.flag else 0
    n_in_genre = group.n_inside[previous.genre]
    return n_in_genre if previous.flag == YES else group.n_ratings - n_in_genre
