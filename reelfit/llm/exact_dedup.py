"""Sort-based exact deduplication that compares full content instead of relying on hash equality.

The normalized bytes are range-partitioned using sampled bounds, each range is sorted by Spark's
external sorter, and every row is compared in full with the previous one. A bound can fall inside a
duplicate group, which spreads very large groups across many tasks. Groups split this way are then
merged by comparing one text from each range.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelfit.functions.literals import typed_literal
from reelfit.llm.corpus import (
    WHITESPACE_CHARS,
    apply_dedup_decisions,
    row_key,
    stored,
    text_or_empty,
)
from reelfit.llm.expressions import partition_point
from reelfit.operators.lookup import get_shuffle_partitions

Normalizer = Callable[[Column], Column]

# Sampling only affects which task sorts a row, not the result.
_SAMPLES_PER_RANGE = 100
_MOST_SAMPLES = 1_000_000

# A range bound stores this many leading bytes plus a digest, so its size is fixed for long texts.
_SPLITTER_BYTES = 16


def without_spaces(text: Column) -> Column:
    """Remove spaces, tabs and line breaks from the text."""
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), WHITESPACE_CHARS, text)


def find_exact_duplicates(
    docs: DataFrame, normalize: Normalizer = without_spaces
) -> DataFrame:
    """Group documents with identical normalized text and choose one to keep from each group.

    The longest original text is kept, with ties broken by smallest id (nulls last). Returns one row
    per input row, with ``doc_id``, ``keep_id``, ``group_size``, ``kept``, the ``text_sha256`` of
    the normalized text, and ``row_key``. Null, empty and blank texts form one group. Identical rows
    all count toward ``group_size``, and only one of them is ``kept``.
    """
    rows = docs.select(row_key(), text_or_empty())
    runs_df = stored(
        _find_sorted_runs(
            _normalize_contents(rows, normalize), _compute_range_bounds(rows, normalize)
        )
    )
    merged_df = runs_df.join(
        F.broadcast(_resolve_boundary_groups(runs_df)), ["range_no", "run_no"], "left"
    )
    is_interior_run = F.col("winner").isNull()
    return merged_df.select(
        "row_key.doc_id",
        F.coalesce("winner.row_key", "first_key")["doc_id"].alias("keep_id"),
        F.coalesce("group_size", "run_size").alias("group_size"),
        (
            F.col("is_first") & (is_interior_run | F.expr("winner.range_no = range_no"))
        ).alias("kept"),
        "text_sha256",
        "row_key",
    )


def drop_exact_duplicates(
    docs: DataFrame, normalize: Normalizer = without_spaces
) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, with all their original columns."""
    return apply_dedup_decisions(docs, find_exact_duplicates(docs, normalize))


def _normalize_contents(rows: DataFrame, normalize: Normalizer) -> DataFrame:
    """Compute the normalized ``content``, a compact ``content_key`` and a salted ``range_key``."""
    contents_df = rows.select(
        "row_key",
        (-F.length("text")).alias("shortness"),
        normalize(F.col("text")).cast("binary").alias("content"),
    ).withColumn("text_sha256", F.sha2("content", 256))
    prefix = F.hex(F.substring("content", 1, _SPLITTER_BYTES))
    salt = F.hex(F.xxhash64("row_key", F.spark_partition_id()))
    return contents_df.withColumn(
        "content_key", F.concat_ws(" ", prefix, "text_sha256")
    ).withColumn("range_key", F.concat("content_key", salt))


def _compute_range_bounds(rows: DataFrame, normalize: Normalizer) -> list[str]:
    """Sample bounds that split the rows into roughly equal ranges, one per shuffle partition."""
    n_ranges = get_shuffle_partitions(rows.sparkSession)
    fraction = min(_SAMPLES_PER_RANGE * n_ranges, _MOST_SAMPLES) / max(rows.count(), 1)
    sample_df = _normalize_contents(
        rows.sample(fraction=min(fraction, 1.0), seed=0), normalize
    )
    keys = sorted(key for (key,) in sample_df.select("range_key").collect())
    return sorted({keys[len(keys) * i // n_ranges] for i in range(1, n_ranges) if keys})


def _find_sorted_runs(contents_df: DataFrame, range_bounds: list[str]) -> DataFrame:
    """Sort each range and annotate every row with its run of consecutive equal contents.

    If a run may continue in another range, its first row retains the content as ``edge_content``.
    """
    bounds_array = typed_literal(range_bounds, "array<string>")
    range_no = F.col("range_no")
    with_range_df = contents_df.withColumn(
        "range_no",
        partition_point(
            bounds_array, len(range_bounds), lambda key: key <= F.col("range_key")
        ),
    )
    at_lower_bound, at_upper_bound = (
        F.get(bounds_array, range_no + i).startswith(F.col("content_key"))
        for i in (-1, 0)
    )
    partitioned_df = (
        with_range_df.withColumn("is_at_edge", at_lower_bound | at_upper_bound)
        .drop("content_key", "range_key")
        .repartitionById(len(range_bounds) + 1, "range_no")
    )

    content_window = Window.partitionBy("range_no").orderBy(
        "content", "shortness", "row_key"
    )
    flagged_df = (
        partitioned_df.withColumns(
            {
                "is_first": ~F.lag("content")
                .over(content_window)
                .eqNullSafe(F.col("content")),
                "position": F.row_number().over(content_window),
            }
        )
        .withColumn(
            "edge_content", F.expr("IF(is_first AND is_at_edge, content, NULL)")
        )
        .drop("content", "is_at_edge")
    )
    cumulative_window = Window.partitionBy("range_no").orderBy("position")
    run_window = Window.partitionBy("range_no", "run_no")
    return flagged_df.withColumn(
        "run_no", F.count_if("is_first").over(cumulative_window)
    ).withColumns(
        {
            "run_size": F.count("*").over(run_window),
            "first_key": F.min_by("row_key", "position").over(run_window),
        }
    )


def _resolve_boundary_groups(runs_df: DataFrame) -> DataFrame:
    """Return the ``winner`` and ``group_size`` of each boundary run, at most two rows per range."""
    return (
        runs_df.filter(F.col("edge_content").isNotNull())
        .groupBy("edge_content")
        .agg(
            F.min(F.struct("shortness", "row_key", "range_no")).alias("winner"),
            F.sum("run_size").alias("group_size"),
            F.collect_list(F.struct("range_no", "run_no")).alias("parts"),
        )
        .select(F.inline("parts"), "winner", "group_size")
    )
