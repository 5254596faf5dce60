"""Refresh a saved additive model with batches of new ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfit.models.effects import EffectModel
from reelfit.operators.features import Catalog
from reelfit.storage.bundles import Bundle, save_bundle
from reelfit.storage.scratch import materialize

_RATING_COLUMNS = ("user_id", "movie_id", "rating")


def refresh_model(
    bundle: Bundle,
    history: DataFrame,
    events: DataFrame,
    catalog: Catalog | None = None,
) -> Bundle:
    """Refit and overwrite a model of ``history`` to include deduplicated, validated ``events``.

    The bundle stores the ingested ``events``, which makes replays idempotent, and a ``moves`` table
    with the changes from the latest refresh. All effects are refitted, because new ratings shift
    the global mean and therefore also affect movies and users with no new ratings. ``catalog`` is
    required if the model has genre effects.
    """
    all_events = events.select("event_id", *_RATING_COLUMNS)
    if "events" in bundle:
        new_events = all_events.join(bundle["events"], "event_id", "left_anti")
        if new_events.isEmpty():
            return bundle
        all_events = bundle["events"].union(new_events)
    all_events = materialize(all_events)

    old_model = EffectModel.restore(bundle)
    ratings = history.select(*_RATING_COLUMNS).union(
        all_events.select(*_RATING_COLUMNS)
    )
    new_model = EffectModel.fit(
        ratings, old_model.shrinkage, catalog, old_model.movies.genre_effects.labels
    )
    tables = {
        **new_model.tables(),
        "events": all_events,
        "moves": compare_effects(old_model, new_model),
    }
    return save_bundle(bundle.spark, bundle.location, tables, notes=new_model.notes())


def compare_effects(old_model: EffectModel, new_model: EffectModel) -> DataFrame:
    """Return the added rating count and old and new effect per movie and user in the new model."""

    def diff_effects(kind: str) -> DataFrame:
        old_df, new_df = (
            model.tables()[f"{kind}_effects"].select(
                f"{kind}_id", f"{kind}_ratings", f"b_{kind}"
            )
            for model in (old_model, new_model)
        )
        return (
            new_df.toDF("entity_id", "n_ratings", "effect")
            .join(
                old_df.toDF("entity_id", "n_before", "old_effect"), "entity_id", "left"
            )
            .select(
                F.lit(kind).alias("kind"),
                "entity_id",
                "n_ratings",
                F.expr("n_ratings - coalesce(n_before, 0) AS n_added"),
                "old_effect",
                "effect",
            )
        )

    return diff_effects("movie").union(diff_effects("user"))
