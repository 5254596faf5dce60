"""Read the input tables from ``<folder>/<name>.parquet`` with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RATING_FIELDS_DDL = (
    "user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz"
)
MOVIE_FIELDS_DDL = "movie_id bigint, title string, genres string"
_LINES_SCHEMA = "line_id bigint, file_name string, raw_line string"

SCHEMAS = {
    "ratings": f"row_id bigint, {RATING_FIELDS_DDL}",
    "movies": MOVIE_FIELDS_DDL,
    "genre_list": "genre string, genre_no int",
    "rating_feed": f"event_id bigint, {RATING_FIELDS_DDL}, received_at timestamp_ntz",
    "rating_lines": _LINES_SCHEMA,
    "movie_lines": _LINES_SCHEMA,
    "export_archives": "archive_id bigint, file_name string, zip_bytes binary",
}

BATCH_BYTES_SETTING = "spark.reelfit.maxBytesPerBatch"
_DEFAULT_BATCH_BYTES = 64 << 30


def table_path(folder: str, name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a directory."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table as a batch DataFrame."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table as a streaming DataFrame."""
    # The file stream source rejects a single-file path but accepts a glob that matches one file.
    pattern = table_path(folder, f"{{{name}}}")
    reader = spark.readStream.schema(SCHEMAS[name])
    return reader.option("maxBytesPerTrigger", get_max_bytes_per_batch(spark)).parquet(
        pattern
    )


def get_max_bytes_per_batch(spark: SparkSession) -> int:
    """Return the input size limit per micro-batch, which lets a backlog commit incrementally."""
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(_DEFAULT_BATCH_BYTES)))
