"""Read files of any size and content as byte chunks, using Spark's built-in readers.

Spark's binary file source loads a file as a single value of at most 2 GB. The text reader has no
such limit and preserves the raw bytes, so files are read as lines and reassembled into chunks. This
works on every file system the session can access, uses the session's credentials, and splits large
files across tasks. A read error fails the task, which Spark then retries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelfit.operators.lookup import Lookup, join_lookups
from reelfit.storage.scratch import materialize

_CHUNK_SCHEMA = (
    "uri string, length bigint, split_start bigint, chunk_id bigint, bytes binary"
)


def read_chunks(
    spark: SparkSession, folder: str, pattern: str, min_length: int = 1
) -> DataFrame:
    """Read matching files of at least ``min_length`` bytes, one row per chunk.

    The columns are ``uri``, ``length``, ``offset`` and ``bytes``.
    """
    lines_df = (
        spark.read.options(ignoreCorruptFiles=False, ignoreMissingFiles=False)
        .text(folder, lineSep="\n", pathGlobFilter=pattern, recursiveFileLookup=True)
        .filter(F.col("_metadata.file_size") >= min_length)
        .selectExpr(
            "_metadata.file_path AS uri",
            "_metadata.file_size AS length",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS chunk_id",
            "concat(binary(value), X'0A') AS bytes",
        )
    )
    concatenated_df = lines_df.mapInArrow(_make_line_joiner(), _CHUNK_SCHEMA)
    chunks_df = materialize(concatenated_df.withColumn("size", F.length("bytes")))
    file_window = Window.partitionBy("uri")
    offsets_df = chunks_df.select(
        "chunk_id",
        F.sum("size").over(file_window.orderBy("split_start", "chunk_id")).alias("end"),
        F.sum("size").over(file_window).alias("total"),
    )
    # Restore the byte order mark if the reader stripped one, and trim the final line feed if the
    # file didn't end with one.
    return (
        join_lookups(chunks_df, Lookup.stored(offsets_df, "chunk_id"))
        .selectExpr(
            "*", "IF(total < length, X'EFBBBF', X'') AS mark", "end = size AS is_first"
        )
        .selectExpr("*", "IF(is_first, 0, end - size + length(mark)) AS offset")
        .withColumn("bytes", F.expr("IF(is_first, concat(mark, bytes), bytes)"))
        .withColumn(
            "bytes", F.expr("substr(bytes, 1, least(length(bytes), length - offset))")
        )
        .select("uri", "length", "offset", "bytes")
    )


def _make_line_joiner() -> (
    Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Return a function that concatenates a batch's lines into one chunk per file split.

    A closure is pickled by value, so executors don't need this package installed.
    """

    def concat_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            split_keys = np.array(
                [batch["uri"].dictionary_encode().indices, batch["split_start"]]
            )
            start_indices = np.flatnonzero(np.diff(split_keys, prepend=-1).any(axis=0))
            for start, end in pairwise([*start_indices, len(batch)]):
                content = b"".join(
                    batch["bytes"][start:end].to_numpy(zero_copy_only=False)
                )
                chunk_metadata = batch.slice(start, 1).drop_columns("bytes")
                yield chunk_metadata.append_column("bytes", pa.array([content]))

    return concat_lines
