"""Array expressions that run in near-linear time in the length of their input."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once per row.

    The optimizer may inline a named column into a lambda, which then recomputes it per element.
    """
    return F.transform(F.array(value), body)[0]


def partition_point(
    items: Column, n_items: int, predicate: Callable[[Column], Column]
) -> Column:
    """Count the leading array items that satisfy ``predicate``, using binary search.

    Once the predicate fails for an item, it must fail for all later items.
    """
    steps = [1 << bit for bit in reversed(range(max(n_items, 1).bit_length()))]
    return F.aggregate(
        F.lit(steps),
        F.lit(0),
        lambda acc, step: F.when(
            predicate(F.get(items, acc + step - 1)), acc + step
        ).otherwise(acc),
    )


def prefix_sums(values: Column) -> Column:
    """Compute the inclusive prefix sums of an array in log(n) passes."""

    def add_shifted(sums: Column, bit: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), bit)
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def scan(items: Column) -> Column:
        highest_bit = F.floor(F.log2(F.greatest(F.size(items), F.lit(1)))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), highest_bit), items, add_shifted)

    return let(values, scan)


def filter_duplicate_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """Keep the items whose ``key`` occurs more than once. Items must sort by their key first."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(F.get(sorted_items, i - 1)))
            | (key(item) == key(F.get(sorted_items, i + 1))),
        )

    return let(F.sort_array(items), keep_adjacent_duplicates)


def count_matched_chars(text: Column, pattern: str) -> Column:
    """Count the code points in ``text`` covered by matches of ``pattern``."""
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))
