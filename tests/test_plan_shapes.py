"""Tests for physical plan properties that affect performance on a large cluster."""

import inspect
import re

import pytest

from reelfit.operators import lookup
from reelfit.plans import (
    evaluation,
    ingestion,
    prediction,
    preparation,
    profiling,
    validation,
)


@pytest.fixture
def plan_of(spark, odd_data, capsys):
    def explain(job) -> str:
        # Unwrap jobs that materialize their result, or the plan would show only a scan.
        inspect.unwrap(job)(spark, odd_data).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(profiling.user_profile)
    assert re.search(
        r"PushedFilters: .*IsNotNull\(user_id\).*LessThan\(rating,Infinity\)", plan
    )
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:double>" in plan


def test_quality_report_scans_each_table_once(plan_of):
    assert plan_of(ingestion.input_quality_report).count("ReadSchema") == 2


def test_lambda_grid_scans_ratings_once(plan_of):
    plan = plan_of(evaluation.lambda_grid_scores)
    assert len(re.findall("ReadSchema: .*rating:double", plan)) == 1


def test_correlations_scan_ratings_once(plan_of):
    plan = plan_of(profiling.rating_correlations)
    assert len(re.findall("ReadSchema: .*rating:double", plan)) == 1


@pytest.mark.parametrize(
    "job",
    [
        preparation.ratings_with_movie_stats,
        preparation.row_positions,
        preparation.first_rating_per_movie,
        profiling.genre_counts,
        profiling.genre_density,
        profiling.genre_density_overlap,
    ],
)
def test_plan_has_no_cross_join_window_single_partition_or_python_udf(
    plan_of, without_broadcast, job
):
    assert not re.search(
        "Cartesian|NestedLoop|Window|SinglePartition|Python", plan_of(job)
    )


@pytest.mark.parametrize(
    "job, n_samples",
    [
        (prediction.cold_start_predictions, 3),
        (validation.temporal_backtest, 3),
        (validation.model_gain_intervals, 5),
    ],
)
def test_each_table_is_sampled_once_per_join_key(
    spark, odd_data, without_broadcast, monkeypatch, job, n_samples
):
    """Fitting joins on movie; scoring and holdout validation each join on user and movie."""
    sampled_keys = []
    original_sample_keys = lookup.sample_keys

    def spy_sample_keys(df, key):
        sampled_keys.append(key)
        return original_sample_keys(df, key)

    monkeypatch.setattr(lookup, "sample_keys", spy_sample_keys)
    job(spark, odd_data)
    assert len(sampled_keys) == n_samples
