"""Streaming jobs. Each processes all available data, stops, and returns its output table.

Rerunning a job with the same ``output_dir`` resumes from its checkpoint. To run one continuously,
build it from ``reelfit.streaming.feeds`` and call ``start`` with a trigger interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelfit.models.effects import EffectModel
from reelfit.models.families import BASIC_PRESET
from reelfit.plans.inputs import Inputs
from reelfit.storage.bundles import find_bundle
from reelfit.storage.scratch import generate_scratch_path
from reelfit.streaming import feeds


def stream_lines_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest rating files as they arrive, quarantine malformed lines, and summarize each file."""
    lines = Inputs(spark, data_dir).line_stream("rating_lines")
    sink = feeds.build_ingestion_sink(
        lines, output_dir or generate_scratch_path(spark, "live-lines")
    )
    return feeds.summarize_files(sink.catch_up())


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest rating for each user and movie from the feed."""
    feed = Inputs(spark, data_dir).feed_stream()
    sink = feeds.build_latest_ratings_sink(
        feed, output_dir or generate_scratch_path(spark, "live-ratings")
    )
    return sink.catch_up().read("current_ratings")


def stream_movie_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each movie's rating count and mean, seeded from historical ratings."""
    inputs = Inputs(spark, data_dir)
    location = output_dir or generate_scratch_path(spark, "live-profile")
    sink = feeds.movie_profile(inputs.feed_stream(), inputs.usable_ratings(), location)
    return sink.catch_up().read("movie_profile").drop("rating_sum")


def stream_daily_genre_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the count and mean of feed ratings by genre and rating date."""
    inputs = Inputs(spark, data_dir)
    location = output_dir or generate_scratch_path(spark, "live-genres")
    sink = feeds.build_daily_genre_counts_sink(
        inputs.feed_stream(), inputs.catalog(), location
    )
    return sink.catch_up().read("daily_genres").drop("rating_sum")


def stream_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each feed event with a fixed model and record the residual."""
    inputs = Inputs(spark, data_dir)
    location = output_dir or generate_scratch_path(spark, "live-scores")
    sink = feeds.scored_events(
        inputs.feed_stream(), _get_or_fit_deployed_model(inputs, location), location
    )
    return sink.catch_up().read("scored_events")


def stream_daily_rmse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor a fixed model's error and coverage on the feed, by arrival date."""
    inputs = Inputs(spark, data_dir)
    location = output_dir or generate_scratch_path(spark, "live-errors")
    sink = feeds.daily_errors(
        inputs.feed_stream(), _get_or_fit_deployed_model(inputs, location), location
    )
    return sink.catch_up().read("daily_errors").drop("error_sum", "square_sum")


def stream_user_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update user effects with movie effects held fixed, and return the users updated by the feed."""
    inputs = Inputs(spark, data_dir)
    location = output_dir or generate_scratch_path(spark, "live-users")
    sink = feeds.user_effects(
        inputs.feed_stream(), _get_or_fit_deployed_model(inputs, location), location
    )
    updated_users = sink.catch_up().read("user_effects").filter("n_new > 0")
    return updated_users.select("user_id", "user_ratings", "n_new", "b_user")


def _get_or_fit_deployed_model(inputs: Inputs, location: str) -> EffectModel:
    """Load the stream's model, fitting and saving it on the first run so that restarts reuse it."""
    model_dir = f"{location}/model"
    bundle = find_bundle(inputs.spark, model_dir)
    if bundle is None:
        bundle = EffectModel.fit(inputs.usable_ratings(), BASIC_PRESET).save(model_dir)
    return EffectModel.restore(bundle)
