"""Row numbering, top-N and deduplication without sending a whole table or key to one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelfit.functions.literals import typed_literal
from reelfit.storage.scratch import materialize

# monotonically_increasing_id stores the row index in this many low bits and the partition id above.
INDEX_BITS = 33


def index_in_partition() -> Column:
    """Return each row's 0-based index within its partition."""
    return F.monotonically_increasing_id().bitwiseAND((1 << INDEX_BITS) - 1)


def add_row_numbers(
    df: DataFrame, order: Sequence[Column | str], output_col: str = "row_no"
) -> DataFrame:
    """Add a global 1-based row number. ``order`` must have no ties.

    Rows are numbered within each range partition, then offset by the sizes of the preceding ones.
    The sorted data is materialized first so that counting and numbering see the same partitions.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumns(
            {"range_no": F.spark_partition_id(), output_col: index_in_partition() + 1}
        )
    )
    row_counts = dict(sorted_df.groupBy("range_no").count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
    )
    offset = typed_literal(list(offsets), "array<bigint>")[F.col("range_no")]
    return sorted_df.withColumn(output_col, F.col(output_col) + offset).drop("range_no")


def take_first_rows(df: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows by ``order``, with ``row_no`` as the first column."""
    row_no = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).select(row_no.alias("row_no"), "*")


def first_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the lowest ``order`` (unique and non-null)."""
    value_columns = [name for name in df.columns if name != key]
    return df.groupBy(key).agg(
        *(F.min_by(name, order).alias(name) for name in value_columns)
    )


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row that sorts last by ``order``; nulls sort first.

    Uses an aggregate rather than a window so that hot keys are reduced before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in (*keys, *order)]
    deduplicated_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order, *value_columns)).alias("last")
    )
    return deduplicated_df.select(*keys, "last.*").select(*df.columns)
