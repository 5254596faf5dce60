"""Streaming sinks for the rating event feed and for incoming rating files.

Events can arrive arbitrarily late and be redelivered at any time, so there is no watermark. The
only streaming state is the deduplication state. Lookup joins run inside each micro-batch, where the
lookup size is checked and that batch's hot keys are salted.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfit.functions.columns import is_valid_rating
from reelfit.functions.metrics import error
from reelfit.models.effects import EffectModel, fit_user_effects, user_effect
from reelfit.operators.features import Catalog
from reelfit.operators.lookup import Lookup, join_lookups
from reelfit.operators.ordering import last_per_key
from reelfit.sources import parsing
from reelfit.streaming.live_tables import StreamingTableSink

_RATING_COLUMNS = ("user_id", "movie_id", "rating")


def build_latest_ratings_sink(feed_df: DataFrame, location: str) -> StreamingTableSink:
    """Build the ``current_ratings`` sink: the latest event per user and movie.

    Ties go to the higher event id. The upsert is idempotent, so no deduplication state is needed.
    """
    events_df = feed_df.filter(is_valid_rating()).select(
        "user_id", "movie_id", "event_id", "rating", "rated_at"
    )
    return StreamingTableSink(
        events_df,
        location,
        lambda batch_df: {"current_ratings": batch_df},
        lambda df: last_per_key(df, ["user_id", "movie_id"], ["rated_at", "event_id"]),
    )


def movie_profile(
    feed_df: DataFrame, history_df: DataFrame, location: str
) -> StreamingTableSink:
    """Build the ``movie_profile`` sink: count and mean per movie over usable history and events."""
    merge = _make_sum_merge(
        ["movie_id"], {"avg_rating": F.expr("rating_sum / movie_ratings")}
    )

    def to_profile_rows(ratings_df: DataFrame, is_new: bool) -> DataFrame:
        return ratings_df.selectExpr(
            "movie_id",
            "1L AS movie_ratings",
            f"{int(is_new)}L AS n_new",
            "rating AS rating_sum",
            "rating AS avg_rating",
        )

    return StreamingTableSink(
        _deduplicate_events(feed_df.filter(is_valid_rating()), "movie_id", "rating"),
        location,
        lambda batch_df: {"movie_profile": to_profile_rows(batch_df, is_new=True)},
        merge,
        {"movie_profile": merge(to_profile_rows(history_df, is_new=False))},
    )


def build_daily_genre_counts_sink(
    feed_df: DataFrame, catalog: Catalog, location: str
) -> StreamingTableSink:
    """Build the ``daily_genres`` sink: count and mean per genre and rating date.

    Late events update the aggregates of earlier dates.
    """
    movie_lookup = Lookup(catalog.table, "movie_id").select("genre_bits")

    def build_increments(batch_df: DataFrame) -> dict[str, DataFrame]:
        genre_df = catalog.genres.unpivot(
            join_lookups(batch_df, movie_lookup, how="inner")
        ).filter("in_genre")
        return {
            "daily_genres": genre_df.selectExpr(
                "date(rated_at) AS rated_day",
                "genre",
                "1L AS n_ratings",
                "rating AS rating_sum",
                "rating AS avg_rating",
            )
        }

    valid_df = feed_df.filter(is_valid_rating() & F.col("rated_at").isNotNull())
    events_df = _deduplicate_events(valid_df, "movie_id", "rating", "rated_at")
    merge = _make_sum_merge(
        ["rated_day", "genre"], {"avg_rating": F.expr("rating_sum / n_ratings")}
    )
    return StreamingTableSink(events_df, location, build_increments, merge)


def scored_events(
    feed_df: DataFrame, model: EffectModel, location: str
) -> StreamingTableSink:
    """Build the ``scored_events`` sink: unique events with a fixed model's prediction and residual."""

    def build_increments(batch_df: DataFrame) -> dict[str, DataFrame]:
        columns = [*batch_df.columns, "prediction", "rating - prediction AS residual"]
        return {"scored_events": model.predict(batch_df).selectExpr(*columns)}

    events_df = _deduplicate_events(feed_df, *_RATING_COLUMNS)
    return StreamingTableSink(events_df, location, build_increments)


def daily_errors(
    feed_df: DataFrame, model: EffectModel, location: str
) -> StreamingTableSink:
    """Build the ``daily_errors`` sink: a fixed model's coverage, RMSE and mean error per arrival date."""
    metrics = {
        "rmse": F.expr("sqrt(try_divide(square_sum, n_scored))"),
        "mean_error": F.expr("try_divide(error_sum, n_scored)"),
    }

    def build_increments(batch_df: DataFrame) -> dict[str, DataFrame]:
        errors_df = model.predict(batch_df).select(
            F.col("received_at").cast("date").alias("received_day"),
            error().isNotNull().cast("long").alias("n_scored"),
            error().isNull().cast("long").alias("n_unscored"),
            error().alias("error_sum"),
            (error() * error()).alias("square_sum"),
        )
        return {"daily_errors": errors_df.withColumns(metrics)}

    events_df = _deduplicate_events(
        feed_df.filter(is_valid_rating()), *_RATING_COLUMNS, "received_at"
    )
    return StreamingTableSink(
        events_df,
        location,
        build_increments,
        _make_sum_merge(["received_day"], metrics),
    )


def user_effects(
    feed_df: DataFrame, model: EffectModel, location: str
) -> StreamingTableSink:
    """Build the ``user_effects`` sink, which updates user effects while movie effects stay fixed.

    New users can be scored without a refit. Events for a movie without an effect are ignored.
    """
    shrinkage = model.shrinkage.user

    def build_increments(batch_df: DataFrame) -> dict[str, DataFrame]:
        user_sums_df = fit_user_effects(batch_df, model.movies, shrinkage)
        return {"user_effects": user_sums_df.withColumn("n_new", F.col("user_ratings"))}

    return StreamingTableSink(
        _deduplicate_events(feed_df.filter(is_valid_rating()), *_RATING_COLUMNS),
        location,
        build_increments,
        _make_sum_merge(["user_id"], {"b_user": user_effect(shrinkage)}),
        {"user_effects": model.users.table.selectExpr("*", "0L AS n_new")},
    )


def build_ingestion_sink(lines_df: DataFrame, location: str) -> StreamingTableSink:
    """Build a sink that parses rating files into ``ratings``, ``quarantine`` and ``blank_lines``.

    The three tables are committed atomically.
    """

    def build_increments(batch_df: DataFrame) -> dict[str, DataFrame]:
        parsed_df = parsing.parse_rating_lines(batch_df)
        blanks_by_file = batch_df.filter(parsing.is_blank_line()).groupBy("file_name")
        return {
            "ratings": parsing.valid_rows(parsed_df, parsing.LOADED_RATINGS),
            "quarantine": parsing.rejected_rows(parsed_df),
            "blank_lines": blanks_by_file.agg(F.count("*").alias("n_blank")),
        }

    return StreamingTableSink(lines_df, location, build_increments)


def summarize_files(sink: StreamingTableSink) -> DataFrame:
    """Return per-file line counts and rating statistics from a ``build_ingestion_sink`` sink."""
    loaded_df = sink.read("ratings").selectExpr(
        "file_name", "rating", "rated_at", "1 AS n_loaded"
    )
    rejected_df = sink.read("quarantine").selectExpr("file_name", "1 AS n_rejected")
    count_columns = ["n_blank", "n_loaded", "n_rejected"]
    return (
        loaded_df.unionByName(rejected_df, allowMissingColumns=True)
        .unionByName(sink.read("blank_lines"), allowMissingColumns=True)
        .fillna(0, count_columns)
        .groupBy("file_name")
        .agg(
            sum(map(F.sum, count_columns)).alias("n_lines"),
            *(F.sum(name).alias(name) for name in count_columns),
            F.avg("rating").alias("avg_rating"),
            F.max("rated_at").alias("last_rated_at"),
        )
    )


def _deduplicate_events(events_df: DataFrame, *columns: str) -> DataFrame:
    """Emit each event's id and ``columns`` once, in the first micro-batch that contains it.

    Streaming ``dropDuplicates`` would shuffle all duplicates of an event to one task, whereas an
    aggregation combines them map-side. An event is new if it has appeared in only one batch.
    """
    return (
        events_df.withColumn("batch_time", F.current_timestamp())
        .groupBy("event_id", *columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def _make_sum_merge(
    keys: Sequence[str], derived_columns: Mapping[str, Column]
) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that sums the other columns per key and recomputes derived columns."""

    def merge(df: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).alias(name)
            for name in df.columns
            if name not in (*keys, *derived_columns)
        ]
        return df.groupBy(*keys).agg(*sums).withColumns(dict(derived_columns))

    return merge
