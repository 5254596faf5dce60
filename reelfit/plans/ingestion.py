"""Jobs that ingest rating files, catalog files and zip archives, and validate the stored data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.operators.quality import count_defects
from reelfit.plans.inputs import Inputs
from reelfit.sources import parsing
from reelfit.sources.archives import Members, check_archives
from reelfit.storage.bundles import save_bundle
from reelfit.storage.scratch import frees_scratch, generate_scratch_path


def archive_check(
    spark: SparkSession, data_dir: str, members: Members = Members()
) -> DataFrame:
    """Check that each archive is readable and contains both members, and report line counts."""
    return check_archives(Inputs(spark, data_dir).archives(), members)


@frees_scratch
def archive_import(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    members: Members = Members(),
) -> DataFrame:
    """Extract archives into a single typed table of ratings with their titles and genres.

    Writes ``ratings``, ``movies`` and a ``quarantine`` table of corrupt archives and rejected lines.
    """
    tables = parsing.import_archives(Inputs(spark, data_dir).archives(), members)
    return save_bundle(
        spark, output_dir or generate_scratch_path(spark, "import"), tables
    )["ratings"]


@frees_scratch
def rating_lines_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse non-blank ``user::movie::rating::epoch`` lines and flag each as valid or invalid.

    Writes valid lines to ``ratings`` and invalid lines to ``quarantine``.
    """
    parsed = parsing.parse_rating_lines(Inputs(spark, data_dir).lines("rating_lines"))
    location = output_dir or generate_scratch_path(spark, "rating-lines")
    return _save_and_reload(parsed, "ratings", parsing.LOADED_RATINGS, location)


@frees_scratch
def movie_lines_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load ``movie::title::genres`` lines, and tell for each non-blank one if it is valid.

    Saves the valid lines as ``movies`` and the others as ``quarantine``.
    """
    parsed = parsing.parse_movie_lines(Inputs(spark, data_dir).lines("movie_lines"))
    location = output_dir or generate_scratch_path(spark, "movie-lines")
    return _save_and_reload(parsed, "movies", parsing.LOADED_MOVIES, location)


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in the stored ratings and catalog that affect features or fitting."""
    inputs = Inputs(spark, data_dir)
    return count_defects(inputs.table("ratings"), inputs.catalog())


def _save_and_reload(
    parsed: DataFrame, name: str, schema: str, location: str
) -> DataFrame:
    """Write the valid and rejected rows, then read both back as a single DataFrame."""
    tables = {
        name: parsing.valid_rows(parsed, schema),
        "quarantine": parsing.rejected_rows(parsed),
    }
    bundle = save_bundle(parsed.sparkSession, location, tables)
    valid = bundle[name].withColumn("is_valid", F.lit(True))
    rejected = (
        bundle["quarantine"].drop("raw_line").withColumn("is_valid", F.lit(False))
    )
    return valid.unionByName(rejected).drop("file_name")
