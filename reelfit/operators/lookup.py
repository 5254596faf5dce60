"""Many-to-one joins that handle large lookup tables and skewed join keys.

A lookup table whose measured size is under the broadcast threshold is broadcast. If it is larger
but the fact table is small, it is first filtered to the fact table's keys. Otherwise a shuffle join
is used, with hot keys (including null) salted across many tasks. Facts stored in that salted layout
(see ``build_salted_layout``) are not shuffled again; only the lookup table is.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from reelfit.functions.literals import create_literal_df
from reelfit.operators.ordering import index_in_partition
from reelfit.storage.buckets import BucketSpec
from reelfit.storage.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.reelfit.maxBroadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 << 20

# A key is hot if its rows alone would fill half a shuffle partition. Hot keys are detected from a
# sample, which affects only how rows are partitioned, never the join result.
_HOT_KEYS_PER_PARTITION = 2
_SAMPLED_SHARE = 0.01

# Salts can hash to the same partition. Using many salts with few rows each balances the load.
_SALTS_PER_PARTITION = 32
_FEWEST_ROWS_PER_SALT = 50

# Unique row identifier. If present, the salt can be computed without reading the other columns.
_ROW_ID = "row_id"

# Metadata key under which a stored salt column records which keys were salted.
_LAYOUT = "reelfit.layout"


@dataclass(frozen=True, eq=False)
class Lookup:
    """A lookup table with at most one row per ``key``, to be joined to a much larger fact table.

    ``max_rows`` is a known upper bound on the row count, which avoids running a count.
    """

    table: DataFrame
    key: str
    max_rows: int | None = None

    @classmethod
    def stored(cls, table: DataFrame, key: str) -> Lookup:
        """Materialize a derived table as a lookup so that repeated joins don't recompute it."""
        materialized_df = materialize(table)
        return cls(materialized_df, key, materialized_df.count())

    def select(self, *columns: Column | str) -> Lookup:
        """Return a lookup with the join key and the given columns."""
        return Lookup(self.table.select(self.key, *columns), self.key, self.max_rows)

    @cached_property
    def size_in_bytes(self) -> int:
        """The in-memory size. String and binary columns are unbounded, so they are measured."""
        length_sums = [
            F.coalesce(F.sum(F.octet_length(field.name)), F.lit(0))
            for field in self.table.schema
            if isinstance(field.dataType, StringType | BinaryType)
        ]
        n_rows, variable_bytes = self.max_rows, []
        if length_sums or n_rows is None:
            n_rows, *variable_bytes = self.table.agg(
                F.count("*"), *length_sums
            ).collect()[0]
        return n_rows * _fixed_width(self.table.schema) + sum(variable_bytes)

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is known to fit within the broadcast threshold."""
        threshold = get_broadcast_threshold(self.table.sparkSession)
        return threshold > 0 and self.size_in_bytes <= threshold

    @property
    def shuffle_strategy(self) -> str:
        """The join strategy hint for a shuffle join.

        A shuffle hash join avoids sorting the fact table but can't spill, so each lookup partition
        must fit within the broadcast threshold. Keys are unique, so partitions are evenly sized.
        """
        spark = self.table.sparkSession
        max_bytes = get_broadcast_threshold(spark) * get_shuffle_partitions(spark)
        return (
            "shuffle_hash"
            if max_bytes > 0 and self.size_in_bytes <= max_bytes
            else "merge"
        )

    def narrowed_to(self, keys: Lookup) -> Lookup:
        """Filter the lookup to ``keys`` if that avoids a shuffle; otherwise return it unchanged."""
        if self.fits_broadcast or not keys.fits_broadcast:
            return self
        return Lookup(
            join_lookups(self.table, keys, how="left_semi"), self.key, keys.max_rows
        )


@dataclass(frozen=True, eq=False)
class KeySample:
    """Sampled statistics for a join key: the column's estimated total size and its hot keys.

    ``hot`` lists each ``hot_key`` with its ``n_salts``, in under two rows per shuffle partition.
    ``has_hot_rows`` is true if duplicates of a single row are enough to overload a task, and
    ``is_stored`` is true if the rows already have a stored salt column.
    """

    key: str
    estimated_bytes: float
    hot: DataFrame
    has_hot_rows: bool = False
    is_stored: bool = False

    def salt(self, facts: DataFrame) -> DataFrame:
        """Add a ``salt`` column that spreads the rows of each hot key across partitions.

        Unlike a random salt, it is independent of input row order, so a retried task sends every
        row to the same partition. It is based on the row hash or, because hashing can't separate
        duplicate rows, on the row's index after sorting within its partition.
        """
        if self.is_stored:
            return facts.withColumn("salt", F.col(f"{self.key}_salt"))
        base_salt = row_hash(facts)
        if self.has_hot_rows:
            facts = facts.sortWithinPartitions(base_salt)
            base_salt = index_in_partition()
        raw_salt_df = facts.withColumn("salt", base_salt + F.spark_partition_id())
        return self._with_salt(raw_salt_df, F.pmod("salt", "n_salts").cast("int"))

    def replicate(self, table: DataFrame) -> DataFrame:
        """Replicate each hot key's row once per ``salt`` value."""
        return self._with_salt(table, F.expr("explode(sequence(0, n_salts - 1))"))

    def join(
        self, salted_df: DataFrame, lookups: Sequence[Lookup], how: str
    ) -> DataFrame:
        """Join the lookups to already salted rows, shuffling those rows only once."""
        for lookup in lookups:
            # The hint also stops Spark from auto-broadcasting based on the compressed file size.
            replicated_df = self.replicate(lookup.table).hint(lookup.shuffle_strategy)
            salted_df = salted_df.join(replicated_df, [self.key, "salt"], how)
        return salted_df.drop("salt")

    def _with_salt(self, df: DataFrame, salt: Column) -> DataFrame:
        is_hot = F.col(self.key).eqNullSafe(F.col("hot_key"))
        joined_df = df.join(F.broadcast(self.hot), is_hot, "left").fillna(
            1, ["n_salts"]
        )
        return joined_df.withColumn("salt", salt).drop("hot_key", "n_salts")


def join_lookups(facts: DataFrame, *lookups: Lookup, how: str = "left") -> DataFrame:
    """Join each lookup to ``facts``; ``how`` is left, inner, left_semi or left_anti.

    Lookups with the same join key share one key sample and one shuffle, so pass them in one call.
    """
    joined_df = facts
    join_keys = dict.fromkeys(lookup.key for lookup in lookups)
    # The first shuffle discards a stored layout, so join on the bucketed key first.
    for key in sorted(
        join_keys, key=lambda key: f"{key}_salt" not in get_layout_columns(facts)
    ):
        joined_df = _join_on_key(
            key,
            joined_df,
            [lookup for lookup in lookups if lookup.key == key],
            facts,
            how,
        )
    value_columns = (
        name
        for lookup in lookups
        for name in lookup.table.columns
        if name != lookup.key
    )
    return joined_df.select(
        *facts.columns, *(value_columns if how in ("left", "inner") else ())
    )


def merge_lookups_by_key(lookups: Sequence[Lookup]) -> list[Lookup]:
    """Merge lookups that share a key into one materialized table, for a left ``join_lookups``.

    The broadcast threshold applies per table, so many tables just under it would exhaust driver and
    executor memory. Once merged, they count against the threshold together and share a hash table.
    """

    def merge_for_key(key: str) -> Lookup:
        first, *others = (lookup for lookup in lookups if lookup.key == key)
        tables = (lookup.table.hint("merge") for lookup in others)
        merged_df = reduce(
            lambda left, right: left.join(right, key, "full"), tables, first.table
        )
        return Lookup.stored(merged_df, key) if others else first

    return [
        merge_for_key(key) for key in dict.fromkeys(lookup.key for lookup in lookups)
    ]


def shuffle_join_lookups(
    facts: DataFrame, *lookups: Lookup, how: str = "left"
) -> DataFrame:
    """Like ``join_lookups``, for tables that grow with the data: never measured or broadcast."""
    joined_df = facts
    for lookup in lookups:
        key_sample = sample_keys(facts, lookup.key)
        replicated_df = key_sample.replicate(lookup.table).hint("merge")
        joined_df = (
            key_sample.salt(joined_df)
            .join(replicated_df, [lookup.key, "salt"], how)
            .drop("salt")
        )
    return joined_df


@contextmanager
def attaching_to(facts: DataFrame) -> Iterator[Callable[[Lookup], DataFrame]]:
    """Yield a left-join function for iterative fits that join updated lookups to the same rows.

    The rows are shuffled once per key and cached with that partitioning until the ``with`` block
    exits, so later joins shuffle only the lookup. A lost partition is recomputed from ``facts``.
    """
    layouts: dict[str, tuple[KeySample, DataFrame]] = {}

    def join_lookup(lookup: Lookup) -> DataFrame:
        if lookup.fits_broadcast:
            return join_lookups(facts, lookup)
        if lookup.key not in layouts:
            key_sample = sample_keys(facts, lookup.key)
            join_keys = (lookup.key, "salt")
            partitioned_df = key_sample.salt(facts).repartition(
                get_shuffle_partitions(facts.sparkSession), *join_keys
            )
            layouts[lookup.key] = (
                key_sample,
                partitioned_df.sortWithinPartitions(*join_keys).persist(),
            )
        key_sample, salted_df = layouts[lookup.key]
        return key_sample.join(salted_df, [lookup], "left")

    try:
        yield join_lookup
    finally:
        for _, salted_df in layouts.values():
            salted_df.unpersist()


def sample_keys(facts: DataFrame, key: str) -> KeySample:
    """Sample the join key to detect hot keys that would overload a task."""
    n_partitions = get_shuffle_partitions(facts.sparkSession)
    max_hot_keys = _HOT_KEYS_PER_PARTITION * n_partitions
    keys_df = facts.select(
        F.col(key).alias("hot_key"), row_hash(facts).alias("row_hash")
    )
    # Rollup levels: 3 = grand total, 1 = key, 0 = row. The limit covers every possible hot group.
    counts = (
        keys_df.sample(fraction=_SAMPLED_SHARE, seed=0)
        .rollup("hot_key", "row_hash")
        .agg(F.grouping_id().alias("level"), F.count("*").alias("n"))
        .orderBy(F.desc("n"), F.desc("level"))
        .take(2 * max_hot_keys + 1)
    )
    n_sampled = counts[0].n if counts else 0
    hot_groups = [row for row in counts if row.n * max_hot_keys > n_sampled]
    salt_counts = [
        {
            "hot_key": row.asDict(recursive=True)["hot_key"],
            "n_salts": min(
                math.ceil(_SALTS_PER_PARTITION * n_partitions * row.n / n_sampled),
                math.ceil(row.n / _SAMPLED_SHARE / _FEWEST_ROWS_PER_SALT),
            ),
        }
        for row in hot_groups
        if row.level == 1
    ]
    return KeySample(
        key,
        n_sampled / _SAMPLED_SHARE * _fixed_width(facts.select(key).schema),
        _build_hot_key_table(facts, key, salt_counts),
        any(row.level == 0 and row.n > 1 for row in hot_groups),
    )


def repartition_by_keys(facts: DataFrame, key_sample: KeySample) -> DataFrame:
    """Cluster rows by key, splitting each hot key across several partitions."""
    partitioned_df = (
        key_sample.salt(facts).repartition(key_sample.key, "salt").drop("salt")
    )
    return partitioned_df.sortWithinPartitions(key_sample.key)


def build_salted_layout(facts: DataFrame, key: str) -> tuple[DataFrame, BucketSpec]:
    """Return the rows with a ``<key>_salt`` column, and the bucket spec to write them with.

    The key must be an id or a string. Once the rows are stored this way, ``join_lookups`` can join
    on that key in any later job without sampling or shuffling them. The layout survives filters and
    projections that keep the columns from ``get_layout_columns``. Drop those columns before
    changing a row's key or unioning the rows with others.
    """
    key_sample = sample_keys(facts, key)
    salt_name = f"{key}_salt"
    layout_json = json.dumps(
        [key_sample.estimated_bytes, [row.asDict() for row in key_sample.hot.collect()]]
    )
    salt_col = F.col("salt").alias(salt_name, metadata={_LAYOUT: layout_json})
    max_buckets = int(
        facts.sparkSession.conf.get("spark.sql.sources.bucketing.maxBuckets")
    )
    n_buckets = min(get_shuffle_partitions(facts.sparkSession), max_buckets)
    return key_sample.salt(facts).select(*facts.columns, salt_col), BucketSpec(
        (key, salt_name), n_buckets
    )


def get_layout_columns(facts: DataFrame) -> list[str]:
    """Return the names of any columns that have stored layout metadata."""
    return [field.name for field in facts.schema if _LAYOUT in field.metadata]


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum broadcast table size in bytes, or 0 if broadcasting is disabled."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return 0
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_BYTES)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def row_hash(facts: DataFrame) -> Column:
    """Return a per-row hash, shifted right so that adding an offset doesn't overflow."""
    columns = [
        F.to_json(facts[f"`{name}`"]) if "map<" in data_type else facts[f"`{name}`"]
        for name, data_type in facts.dtypes
        if name == _ROW_ID or _ROW_ID not in facts.columns
    ]
    return F.shiftright(F.xxhash64(*columns), 1)


def _join_on_key(
    key: str,
    joined_df: DataFrame,
    lookups: Sequence[Lookup],
    facts: DataFrame,
    how: str,
) -> DataFrame:
    """Join lookups to ``joined_df``, sampling keys from its source ``facts``, which is cheaper."""
    if not all(lookup.fits_broadcast for lookup in lookups):
        key_sample = _get_stored_key_sample(facts, key) or sample_keys(facts, key)
        if key_sample.estimated_bytes < get_broadcast_threshold(facts.sparkSession):
            distinct_keys = Lookup.stored(facts.select(key).distinct(), key)
            lookups = [lookup.narrowed_to(distinct_keys) for lookup in lookups]
        if large_lookups := [lookup for lookup in lookups if not lookup.fits_broadcast]:
            joined_df = key_sample.join(key_sample.salt(joined_df), large_lookups, how)
    for lookup in lookups:
        if lookup.fits_broadcast:
            joined_df = joined_df.join(F.broadcast(lookup.table), key, how)
    return joined_df


def _get_stored_key_sample(facts: DataFrame, key: str) -> KeySample | None:
    if f"{key}_salt" not in get_layout_columns(facts):
        return None
    estimated_bytes, salt_counts = json.loads(
        facts.schema[f"{key}_salt"].metadata[_LAYOUT]
    )
    return KeySample(
        key,
        estimated_bytes,
        _build_hot_key_table(facts, key, salt_counts),
        is_stored=True,
    )


def _build_hot_key_table(
    facts: DataFrame, key: str, salt_counts: list[dict]
) -> DataFrame:
    schema = f"hot_key {dict(facts.dtypes)[key]}, n_salts int"
    return create_literal_df(facts.sparkSession, salt_counts, schema)


def _fixed_width(data_type: DataType, nested: bool = False) -> int:
    """Return bytes per value in Spark's row format, excluding top-level string and binary data."""
    if not isinstance(data_type, StructType):
        return 8
    unbounded_types = (
        ArrayType | MapType | StringType | BinaryType if nested else ArrayType | MapType
    )
    if any(isinstance(field.dataType, unbounded_types) for field in data_type):
        raise TypeError(
            f"cannot bound the size of a lookup holding {data_type.simpleString()}"
        )
    return 16 + sum(_fixed_width(field.dataType, nested=True) for field in data_type)
