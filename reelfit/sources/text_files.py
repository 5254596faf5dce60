"""Read a directory of UTF-8 text files as a DataFrame of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.operators.lookup import Lookup, join_lookups
from reelfit.operators.ordering import INDEX_BITS, index_in_partition, add_row_numbers
from reelfit.sources.tables import get_max_bytes_per_batch
from reelfit.storage.scratch import materialize

# Only a line feed ends a line, so a stray carriage return stays in the text.
_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}
_COLUMNS = ("_metadata.file_name AS file_name", "value AS raw_line")


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every line under a directory as ``line_id``, ``file_name`` and ``raw_line``.

    ``line_id`` is unique and increases by file path, then by position in the file. Large files are
    read in parallel blocks; only the block keys are sorted, never the lines.
    """
    block_key = F.format_string(
        "%s\x01%020d", "_metadata.file_path", "_metadata.file_block_start"
    )
    lines_df = materialize(
        spark.read.text(folder, **_READ_OPTIONS).select(
            *map(F.expr, _COLUMNS),
            block_key.alias("block"),
            index_in_partition().alias("index"),
        )
    )
    block_lookup = Lookup(
        add_row_numbers(lines_df.select("block").distinct(), ["block"], "block_no"),
        "block",
    )
    line_id = F.shiftleft("block_no", INDEX_BITS) + F.col("index")
    return join_lookups(lines_df, block_lookup).select(
        line_id.alias("line_id"), "file_name", "raw_line"
    )


def stream_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lines of files as they arrive under a directory. ``line_id`` is always null."""
    reader = spark.readStream.option(
        "maxBytesPerTrigger", get_max_bytes_per_batch(spark)
    )
    return reader.text(folder, **_READ_OPTIONS).selectExpr(
        "bigint(NULL) AS line_id", *_COLUMNS
    )
