"""Read zip archives of rating and movie files, extracting them in parallel on the executors."""

from __future__ import annotations

from dataclasses import astuple, dataclass
from functools import partial
from urllib.parse import unquote

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelfit.operators.lookup import Lookup, join_lookups
from reelfit.operators.ordering import add_row_numbers
from reelfit.sources import unzip
from reelfit.sources.chunks import read_chunks
from reelfit.storage.scratch import materialize

cloudpickle.register_pickle_by_value(unzip)

ZIP_GLOB = "*.[zZ][iI][pP]"

INLINE_BYTES_SETTING = "spark.reelfit.maxInlineArchiveBytes"
_DEFAULT_INLINE_BYTES = 128 << 20

# Large enough for the end-of-central-directory records plus a maximum-length archive comment.
_TAIL_BYTES = 1 << 17

_UNZIPPED_SCHEMA = """archive_id bigint, file_name string, damage string, n_members int,
    n_lines array<bigint>, member string, first_line_no bigint, text string"""


@dataclass(frozen=True)
class Members:
    """Exact member names of the ratings file and the movies file inside an archive."""

    ratings: str = "export/ratings.dat"
    movies: str = "export/movies.dat"


def read_zip_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``*.zip`` files under a directory as ``archive_id``, ``file_name``, ``zip_bytes``.

    Archives are numbered from 1 in path order. A file too large for one row is split into chunks,
    one per row, each with its ``zip_offset`` and the file's ``zip_length``. A zero-byte file, such
    as one left by a failed upload, gets a row like any other corrupt archive.
    """
    reader = spark.read.options(ignoreCorruptFiles=False, ignoreMissingFiles=False)
    files_df = reader.load(
        folder, "binaryFile", pathGlobFilter=ZIP_GLOB, recursiveFileLookup=True
    )
    listed_uris = files_df.inputFiles()
    if not listed_uris:
        raise FileNotFoundError(f"no zip files under {folder}")
    files_df = files_df.selectExpr(
        "_metadata.file_path AS uri", "path", "length", "content"
    )
    numbered_df = add_row_numbers(
        _add_empty_files(files_df.drop("content"), listed_uris), ["path"], "archive_id"
    )
    file_name = F.substring_index("path", "/", -1).alias("file_name")
    archive_lookup = Lookup(numbered_df.select("uri", "archive_id", file_name), "uri")
    max_inline_bytes = int(
        spark.conf.get(INLINE_BYTES_SETTING, str(_DEFAULT_INLINE_BYTES))
    )
    content_df = files_df.where(F.col("length") <= max_inline_bytes).selectExpr(
        "uri", "content AS zip_bytes"
    )
    content_df = content_df.union(
        numbered_df.where("length = 0").selectExpr("uri", "X'' AS zip_bytes")
    )
    if not numbered_df.where(F.col("length") > max_inline_bytes).isEmpty():
        chunks_df = read_chunks(spark, folder, ZIP_GLOB, max_inline_bytes + 1)
        large_files_df = chunks_df.toDF("uri", "zip_length", "zip_offset", "zip_bytes")
        content_df = content_df.unionByName(large_files_df, allowMissingColumns=True)
    return join_lookups(content_df, archive_lookup).select(
        "archive_id", "file_name", *content_df.columns[1:]
    )


def check_archives(archives_df: DataFrame, members: Members = Members()) -> DataFrame:
    """Report whether each archive is readable and complete, with its member and line counts."""
    n_rating_lines = F.col("n_lines")[0]
    n_movie_lines = F.col("n_lines")[1]
    return _unzip(archives_df, members, with_text=False).select(
        "archive_id",
        F.col("damage").isNull().alias("is_readable"),
        (n_rating_lines.isNotNull() & n_movie_lines.isNotNull()).alias("is_complete"),
        "n_members",
        n_rating_lines.alias("n_rating_lines"),
        n_movie_lines.alias("n_movie_lines"),
    )


def read_archive_lines(
    archives_df: DataFrame, members: Members = Members()
) -> DataFrame:
    """Return one row per line of the two members, plus one ``damage`` row per corrupt archive.

    The other columns are ``archive_id``, ``file_name``, ``member``, ``line_no`` and ``raw_line``.
    Only decompression is limited to one task per archive. The text is then repartitioned in
    blocks, so a very large archive is split into lines and parsed in parallel.
    """
    blocks_df = _unzip(archives_df, members, with_text=True).repartition(
        "archive_id", "first_line_no"
    )
    return blocks_df.select(
        "*", F.posexplode_outer(F.split("text", "\n")).alias("index", "raw_line")
    ).select(
        "archive_id",
        "file_name",
        "damage",
        "member",
        (F.col("first_line_no") + F.col("index")).alias("line_no"),
        "raw_line",
    )


def _add_empty_files(scanned_df: DataFrame, listed_uris: list[str]) -> DataFrame:
    """Add ``uri``, ``path`` and ``length`` rows for zero-byte files, which the file scan skips."""
    if scanned_df.count() == len(listed_uris):
        return scanned_df
    # Normalize the URIs: the listing includes an empty authority, while the scan omits it.
    uris = (uri.replace(":///", ":/", 1) for uri in listed_uris)
    rows = [(uri, unquote(uri), 0) for uri in uris]
    placeholders_df = scanned_df.sparkSession.createDataFrame(rows, scanned_df.schema)
    return scanned_df.unionByName(placeholders_df.join(scanned_df, "uri", "left_anti"))


def _unzip(archives_df: DataFrame, members: Members, with_text: bool) -> DataFrame:
    schema = StructType.fromDDL(_UNZIPPED_SCHEMA)
    options = dict(
        members=astuple(members), with_text=with_text, schema=to_arrow_schema(schema)
    )
    has_chunks = "zip_offset" in archives_df.columns
    inline_df = archives_df.where("zip_offset IS NULL") if has_chunks else archives_df
    unzipped_inline_df = inline_df.select(
        "archive_id", "file_name", "zip_bytes"
    ).mapInArrow(partial(unzip.unzip_batches, **options), schema)
    if not has_chunks:
        return unzipped_inline_df
    chunks_df = _sort_chunks_directory_first(
        archives_df.where("zip_offset IS NOT NULL")
    )
    streamed_df = materialize(
        chunks_df.mapInArrow(partial(unzip.unzip_chunks, **options), schema)
    )
    corrupt_lookup = Lookup(
        streamed_df.where("damage IS NOT NULL").select("archive_id"), "archive_id"
    )
    valid_text_df = join_lookups(
        streamed_df.where("text IS NOT NULL"), corrupt_lookup, how="left_anti"
    )
    return unzipped_inline_df.union(streamed_df.where("text IS NULL")).union(
        valid_text_df
    )


def _sort_chunks_directory_first(chunks_df: DataFrame) -> DataFrame:
    """Sort each archive's chunks into zip read order: central directory first, then by offset."""
    end_offset = F.col("zip_offset") + F.length("zip_bytes")
    directory_starts_df = (
        chunks_df.where(end_offset > F.col("zip_length") - _TAIL_BYTES)
        .groupBy("archive_id")
        .applyInArrow(unzip.find_directory, "archive_id bigint, directory_start bigint")
    )
    is_directory = (end_offset > F.col("directory_start")).alias("is_directory")
    return (
        join_lookups(chunks_df, Lookup.stored(directory_starts_df, "archive_id"))
        .select("archive_id", "file_name", is_directory, "zip_offset", "zip_bytes")
        .repartition("archive_id")
        .sortWithinPartitions("archive_id", F.desc("is_directory"), "zip_offset")
    )
