"""Helpers for reading documents, building row keys and applying filter and dedup decisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.operators.lookup import Lookup, join_lookups
from reelfit.session import trim_driver_memory
from reelfit.sources.tables import table_path
from reelfit.storage.scratch import materialize

# Word separator characters, and a regex that matches a single word.
WHITESPACE_CHARS = " \t\n\v\f\r"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(
    spark: SparkSession, folder: str, table_name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``conversations`` table from a data folder."""
    return spark.read.parquet(table_path(folder, table_name))


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def row_key(*extra_cols: Column) -> Column:
    """Build a row key from the id and a hash of the text and ``extra_cols``.

    Ids may be null or duplicated. Keys sort by id with nulls last, and are null-safe in joins.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("lacks_id"),
        doc_id(),
        F.xxhash64(text_or_empty(), *extra_cols).alias("hash"),
    ).alias("row_key")


def stored(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame to the shared folder and clean up its shuffle files.

    Spark would otherwise keep them until the next garbage collection, leaving several copies of the
    corpus on disk at once. Also releases the native driver memory used by query planning.
    """
    conf = frame.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        materialized_df = materialize(frame, compression="zstd")
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    trim_driver_memory(frame.sparkSession)
    return materialized_df


def exclude_rows(docs: DataFrame, excluded_df: DataFrame, key: Column) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose ``key`` is not in ``excluded_df.row_key``."""
    excluded_keys = Lookup.stored(excluded_df.select("row_key").distinct(), "row_key")
    return join_lookups(
        _wrap_with_row_key(docs, key), excluded_keys, how="left_anti"
    ).select("row.*")


def apply_dedup_decisions(docs: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` using the ``row_key`` and ``kept`` flag given for each row.

    Rows with the same id and text share a key. If any of them is kept, exactly one is returned.
    """
    affected_keys_df = stored(
        decisions_df.groupBy("row_key")
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows"))
        .filter("NOT kept OR n_rows > 1")
    )
    unaffected_df = exclude_rows(docs, affected_keys_df, row_key())
    duplicate_keys_df = affected_keys_df.filter("kept").select("row_key")
    if duplicate_keys_df.isEmpty():
        return unaffected_df
    duplicates_df = join_lookups(
        _wrap_with_row_key(docs, row_key()),
        Lookup(duplicate_keys_df, "row_key"),
        how="left_semi",
    )
    canonical_row = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    return unaffected_df.union(
        duplicates_df.groupBy("row_key").agg(canonical_row).select("row.*")
    )


def _wrap_with_row_key(docs: DataFrame, key: Column) -> DataFrame:
    """Select ``key`` and nest the original columns in a struct to avoid name collisions."""
    return docs.select(key, F.struct("*").alias("row"))
