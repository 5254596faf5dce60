"""Jobs that compare incoming batches with the stored tables and merge them in.

A merge job initializes its table in ``output_dir`` from the stored table. Later runs resume from
that output, so reprocessing a batch is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelfit.functions.columns import is_valid_rating
from reelfit.operators import merges
from reelfit.operators.merges import PAIR, RATING_COLUMNS
from reelfit.operators.quality import unusable_rows
from reelfit.plans.inputs import Inputs
from reelfit.sources import parsing
from reelfit.storage.bundles import find_bundle, save_bundle
from reelfit.storage.scratch import frees_scratch, materialize, generate_scratch_path

_EVENT = ("event_id", *RATING_COLUMNS)
_FOLDED_SHARE = 0.25


def feed_known_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events whose user and movie both appear in the history, so a model can score them."""
    inputs = Inputs(spark, data_dir)
    return merges.with_known_ids(
        inputs.events().select(*_EVENT), inputs.usable_ratings()
    )


def feed_new_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events whose (user, movie) key has no stored rating."""
    inputs = Inputs(spark, data_dir)
    return merges.not_stored(
        inputs.events().select(*_EVENT), inputs.table("ratings"), PAIR
    )


@frees_scratch
def ratings_touched_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored ratings that the feed duplicates or updates, for review before a merge."""
    inputs = Inputs(spark, data_dir)
    return merges.touched_by(
        inputs.table("ratings"), inputs.events().filter(is_valid_rating())
    )


def feed_new_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append events that do not duplicate a stored rating, and return all events appended so far.

    Saves ``ratings``, in which original rows have a ``row_id`` and appended rows an ``event_id``.
    """
    inputs = Inputs(spark, data_dir)
    bundle_path = output_dir or generate_scratch_path(spark, "all-ratings")
    bundle = find_bundle(spark, bundle_path)
    if bundle is None:
        history = inputs.table("ratings").selectExpr("bigint(NULL) AS event_id", "*")
        bundle = save_bundle(spark, bundle_path, {"ratings": history})
    events = inputs.events().selectExpr(
        "event_id", "bigint(NULL) AS row_id", *RATING_COLUMNS
    )
    tables_to_append = {
        "ratings": merges.not_stored(events, bundle["ratings"], RATING_COLUMNS)
    }
    ratings = save_bundle(spark, bundle_path, tables_to_append, append_to=bundle)[
        "ratings"
    ]
    return ratings.filter("event_id IS NOT NULL").select(*_EVENT)


def ratings_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into a table of the latest rating per user and movie.

    Saves ``current_ratings``, the ``changes`` that ``merges.with_changes`` applies on read, and a
    ``quarantine`` table of invalid feed events. Each batch rewrites only the changes, until they
    exceed 25% of the base table's size and are compacted into it.
    """
    inputs = Inputs(spark, data_dir)
    bundle_path = output_dir or generate_scratch_path(spark, "current-ratings")
    bundle = find_bundle(spark, bundle_path) or save_bundle(
        spark,
        bundle_path,
        {"current_ratings": merges.current_ratings(inputs.usable_ratings())},
    )
    base_bundle = bundle.only("current_ratings")
    feed = inputs.table("rating_feed")
    events = feed.filter(is_valid_rating()).select(*_EVENT)
    tables = {"quarantine": unusable_rows(feed).distinct()}
    base_ratings = bundle["current_ratings"]
    pending_changes = bundle["changes"] if "changes" in bundle else None
    pending_bytes = (
        0 if pending_changes is None else bundle.only("changes").size_in_bytes()
    )
    changes = merges.changes_by(base_ratings, events, pending_changes)
    if pending_bytes > _FOLDED_SHARE * base_bundle.size_in_bytes():
        base_bundle, tables["current_ratings"] = None, merges.with_changes(
            base_ratings, materialize(changes)
        )
        changes = changes.limit(0)
    new_bundle = save_bundle(
        spark, bundle_path, tables | {"changes": changes}, append_to=base_bundle
    )
    return merges.with_merge_outcome(
        merges.with_changes(new_bundle["current_ratings"], new_bundle["changes"])
    )


def catalog_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse incoming movie lines and upsert them into the catalog.

    Saves ``movies`` and a ``quarantine`` table of non-blank lines without a valid id.
    """
    inputs = Inputs(spark, data_dir)
    bundle_path = output_dir or generate_scratch_path(spark, "catalog")
    bundle = find_bundle(spark, bundle_path)
    movies = inputs.table("movies") if bundle is None else bundle["movies"]
    parsed_lines = parsing.parse_movie_lines(inputs.table("movie_lines"))
    merged = merges.merge_catalog(
        movies, parsing.valid_rows(parsed_lines, parsing.LOADED_MOVIES)
    )
    tables = {"movies": merged, "quarantine": parsing.rejected_rows(parsed_lines)}
    return save_bundle(spark, bundle_path, tables)["movies"]
