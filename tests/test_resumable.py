"""Tests for checkpointing a fit and resuming it in a later run."""

from dataclasses import replace

import pytest

from reelfit.concurrency import map_concurrently
from reelfit.models import ensembles
from reelfit.models.boosting import BoostedModel, TreeSettings
from reelfit.models.effects import Shrinkage
from reelfit.models.families import TWO_GENRE_FAMILY
from reelfit.models.resumable import FitCheckpoint, ResumeError
from reelfit.models.totals import compute_training_totals
from reelfit.models.tree_growth import TreeGrower
from reelfit.plans.inputs import Inputs
from reelfit.storage import files
from reelfit.storage.bundles import load_bundle
from tests.support import assert_matches_sql, assert_rows_equal, rows_of
from tests.test_ensembles import nodes_of

# One pass per boosting round, with both row and column subsampling.
STUMP_SETTINGS = TreeSettings(n_rounds=4, max_depth=1, column_share=0.6, row_share=0.8)


@pytest.fixture(scope="module")
def training(spark, odd_data):
    inputs = Inputs(spark, odd_data)
    return inputs.usable_ratings(), compute_training_totals(
        inputs.usable_ratings(), inputs.catalog()
    )


@pytest.fixture(scope="module")
def unstopped(training) -> list:
    return nodes_of(
        BoostedModel.fit(
            *training, TWO_GENRE_FAMILY, TWO_GENRE_FAMILY.preset, STUMP_SETTINGS
        ).ensemble
    )


@pytest.fixture
def fitted_rounds(monkeypatch) -> list[int]:
    """Record each boosting round fitted after this fixture is set up."""
    rounds, original_absorb = [], TreeGrower.absorb

    def spy_absorb(grower, sums):
        original_absorb(grower, sums)
        rounds.append(len(grower.ensemble.trees))

    monkeypatch.setattr(TreeGrower, "absorb", spy_absorb)
    return rounds


def test_resume_fits_only_remaining_rounds(
    training, unstopped, fitted_rounds, tmp_path
):
    partial_model = FitCheckpoint(str(tmp_path), stop_after=2).fit(
        *training, TWO_GENRE_FAMILY, STUMP_SETTINGS
    )
    assert nodes_of(partial_model.ensemble) == unstopped[:2]
    for _ in range(2):
        resumed_model = FitCheckpoint(str(tmp_path)).fit(
            *training, TWO_GENRE_FAMILY, STUMP_SETTINGS
        )
        assert nodes_of(resumed_model.ensemble) == unstopped and fitted_rounds == [
            1,
            2,
            3,
            4,
        ]


def test_interrupted_save_preserves_previous_checkpoint(
    spark, training, unstopped, fitted_rounds, tmp_path, monkeypatch
):
    original_create_text = files.create_text

    def interrupt_in_round_3(*args):
        if fitted_rounds == [1, 2, 3]:
            raise KeyboardInterrupt
        original_create_text(*args)

    monkeypatch.setattr(ensembles, "_PASSES_PER_REPORT", 1)
    monkeypatch.setattr(files, "create_text", interrupt_in_round_3)
    with pytest.raises(KeyboardInterrupt):
        FitCheckpoint(str(tmp_path)).fit(*training, TWO_GENRE_FAMILY, STUMP_SETTINGS)
    assert (tmp_path / "v000003" / "trees").exists()
    assert BoostedModel.restore(load_bundle(spark, str(tmp_path))).n_rounds == 2
    resumed_model = FitCheckpoint(str(tmp_path)).fit(
        *training, TWO_GENRE_FAMILY, STUMP_SETTINGS
    )
    assert nodes_of(resumed_model.ensemble) == unstopped and fitted_rounds == [
        1,
        2,
        3,
        3,
        4,
    ]


def test_resume_rejects_changed_data_or_settings(training, tmp_path):
    (ratings, totals), checkpoint = training, FitCheckpoint(str(tmp_path), stop_after=1)
    checkpoint.fit(ratings.repartition(3), totals, TWO_GENRE_FAMILY, STUMP_SETTINGS)
    changed_ratings = ratings.replace(5.0, 4.5, "rating")
    for reason, *args in [
        ("ratings", changed_ratings, totals, TWO_GENRE_FAMILY, STUMP_SETTINGS),
        (
            "movies",
            ratings,
            compute_training_totals(ratings),
            TWO_GENRE_FAMILY,
            STUMP_SETTINGS,
        ),
        (
            "family",
            ratings,
            totals,
            replace(TWO_GENRE_FAMILY, preset=Shrinkage(1, 1)),
            STUMP_SETTINGS,
        ),
        (
            "settings",
            ratings,
            totals,
            TWO_GENRE_FAMILY,
            replace(STUMP_SETTINGS, seed=1),
        ),
    ]:
        with pytest.raises(ResumeError, match=f"other {reason}$"):
            checkpoint.fit(*args)
    with pytest.raises(ValueError, match="5 of 4"):
        replace(checkpoint, stop_after=5).fit(
            *training, TWO_GENRE_FAMILY, STUMP_SETTINGS
        )


def test_concurrent_runs_on_same_path_leave_consistent_checkpoint(
    spark, training, tmp_path
):
    def run_fit(strength: int) -> tuple:
        family = replace(TWO_GENRE_FAMILY, preset=Shrinkage(strength, strength))
        model = FitCheckpoint(str(tmp_path), may_replace=True).fit(
            *training, family, STUMP_SETTINGS
        )
        return nodes_of(model.ensemble), rows_of(model.effects.users.table)

    results = dict(zip((1, 50), map_concurrently(spark, run_fit, (1, 50))))
    saved_model = BoostedModel.restore(load_bundle(spark, str(tmp_path)))
    expected_nodes, expected_user_effects = results[saved_model.effects.shrinkage.user]
    assert nodes_of(saved_model.ensemble) == expected_nodes
    assert_rows_equal(saved_model.effects.users.table, expected_user_effects)
