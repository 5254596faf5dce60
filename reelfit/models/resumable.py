"""Boosted model training that checkpoints every few rounds so a later run can resume it.

Each checkpoint is a complete model (including effects, counts and settings) in its own bundle
version. An interrupted write therefore leaves the previous checkpoint usable, runs that share a
location never mix their trees, and a partially trained model can already be used for prediction.
"""

from __future__ import annotations

import json
import logging
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import DataFrame

from reelfit.models.boosting import BoostedModel, TreeSettings
from reelfit.models.families import ModelFamily
from reelfit.models.totals import TrainingTotals
from reelfit.operators.lookup import row_hash
from reelfit.storage.bundles import find_bundle
from reelfit.storage.scratch import materialize

_log = logging.getLogger(__name__)


class ResumeError(RuntimeError):
    """Raised when a checkpoint does not match the current training data or settings."""


@dataclass(frozen=True)
class FitCheckpoint:
    """The checkpoint location for a fit. If ``stop_after`` is set, the run ends after that round.

    A checkpoint from a different fit raises ``ResumeError``, unless ``may_replace`` allows
    overwriting it.
    """

    location: str
    stop_after: int | None = None
    may_replace: bool = False

    def fit(
        self,
        ratings: DataFrame,
        totals: TrainingTotals,
        family: ModelFamily,
        settings: TreeSettings,
    ) -> BoostedModel:
        """Fit the remaining rounds, producing the same model as an uninterrupted run."""
        if (
            self.stop_after is not None
            and not 1 <= self.stop_after <= settings.n_rounds
        ):
            raise ValueError(
                f"cannot stop after {self.stop_after} of {settings.n_rounds} rounds"
            )
        run_settings = replace(settings, n_rounds=self.stop_after or settings.n_rounds)
        fingerprint = _build_fit_fingerprint(ratings, totals, family, settings)

        def save_checkpoint(model: BoostedModel) -> None:
            model.save(self.location, notes=fingerprint)

        if saved_model := self._saved_model(ratings, fingerprint):
            return saved_model.continued(ratings, run_settings, save_checkpoint).cut_to(
                run_settings.n_rounds
            )
        model = BoostedModel.fit(
            ratings, totals, family, family.preset, run_settings, save_checkpoint
        )
        if model.n_rounds == 0:
            save_checkpoint(model)
        return model

    def _saved_model(
        self, ratings: DataFrame, fingerprint: dict[str, Any]
    ) -> BoostedModel | None:
        bundle = find_bundle(ratings.sparkSession, self.location)
        if bundle is None:
            return None
        if mismatches := [
            name
            for name, value in fingerprint.items()
            if bundle.notes.get(name) != value
        ]:
            if self.may_replace:
                return None
            raise ResumeError(
                f"the fit at {self.location} has other {', '.join(mismatches)}"
            )
        model = BoostedModel.restore(bundle.require_intact())
        _log.info("resuming %s after round %d", self.location, model.n_rounds)
        # Materialize the effect tables so they stay readable after the next checkpoint replaces this one.
        movies, users = (
            replace(lookup, table=materialize(lookup.table))
            for lookup in (model.effects.movies.lookup, model.effects.users)
        )
        movies = replace(model.effects.movies, lookup=movies)
        return replace(
            model, effects=replace(model.effects, movies=movies, users=users)
        )


def get_fit_checkpoint(
    output_dir: str | None, name: str = "progress"
) -> FitCheckpoint | None:
    """Return a checkpoint for a job that overwrites its output on rerun, or None without ``output_dir``."""
    return (
        FitCheckpoint(f"{output_dir}/{name}", may_replace=True) if output_dir else None
    )


def _build_fit_fingerprint(
    ratings: DataFrame,
    totals: TrainingTotals,
    family: ModelFamily,
    settings: TreeSettings,
) -> dict[str, Any]:
    """Fingerprint all inputs to a fit, normalized to match a JSON round trip through bundle notes."""
    train_df = ratings.select(
        row_hash(ratings), "user_id", "movie_id", "rating", "rated_at"
    )
    movies = totals.movies.table.select("movie_id", "release_year", "genre_bits")
    config = {"family": asdict(family), "settings": asdict(settings)}
    return {
        "ratings": _compute_checksum(train_df),
        "movies": _compute_checksum(movies),
    } | json.loads(json.dumps(config))


def _compute_checksum(df: DataFrame) -> str:
    """Compute a checksum that is independent of row order."""
    return "{}:{}".format(
        *df.selectExpr("count(*)", "sum(xxhash64(*) :: decimal(28))").first()
    )
