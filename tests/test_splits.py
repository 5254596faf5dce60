"""Tests for stratified sampling and the train/test splits built on it."""

import hashlib

import numpy as np
import pytest

from reelfit.functions.genres import STANDARD_GENRES
from reelfit.functions.literals import create_small_df
from reelfit.models.effects import Shrinkage
from reelfit.models.families import get_study_families
from reelfit.operators.ordering import add_row_numbers
from reelfit.operators.sampling import SamplingConfig, get_sampled_rows
from reelfit.operators.splits import (
    SplitError,
    Splits,
    require_known_ids,
    require_exact_partition,
    split_at_positions,
    split_ratings,
)
from reelfit.plans import evaluation, preparation, preparation_sql
from reelfit.plans.inputs import Inputs
from reelfit.storage.bundles import load_bundle
from tests import brute_force
from tests.support import assert_matches_sql, assert_rows_equal, rows_of, run_sql

POSITIONS_SCHEMA = "split_id int, position bigint"


def compute_expected_sample(rows: list[tuple], config: SamplingConfig) -> list[tuple]:
    quartiles = np.quantile([rating for _, rating in rows], [0.25, 0.5, 0.75])
    sampled_rows = []
    for stratum in range(4):
        stratum_rows = [row for row in rows if np.sum(row[1] > quartiles) == stratum]
        for sample_no in config.sample_numbers:
            rows_by_key = {
                f"{config.seed}:{sample_no}:{row[0]}": row for row in stratum_rows
            }
            sorted_keys = sorted(
                rows_by_key, key=lambda key: hashlib.md5(key.encode()).digest()
            )
            quota = config.quota(len(stratum_rows))
            sampled_rows += [
                (sample_no, *rows_by_key[key], stratum, len(stratum_rows))
                for key in sorted_keys[:quota]
            ]
    return sampled_rows


def test_quotas_are_not_inflated_by_floating_point_error():
    assert [SamplingConfig(1, share=0.07).quota(n) for n in (0, 1, 100, 101)] == [
        0,
        1,
        7,
        8,
    ]
    assert SamplingConfig(1).quota(30) == 3


@pytest.mark.parametrize("times, share", [(0, 0.1), (1, 0), (1, 1.5)])
def test_rejects_invalid_sampling_config(times, share):
    with pytest.raises(ValueError):
        SamplingConfig(1, times, share)


@pytest.mark.parametrize("draw", [SamplingConfig(5, 2, 0.3), SamplingConfig(6, 1, 1.0)])
def test_samples_continuous_ratings_with_string_ids_after_repartition(spark, draw):
    values = np.random.default_rng(0).normal(3, 1, 3000)
    rows = [(f"{i % 7}:{i}", float(value)) for i, value in enumerate(values)]
    df = create_small_df(spark, rows, "row_id string, rating double").repartition(5)
    assert_rows_equal(get_sampled_rows(df, draw), compute_expected_sample(rows, draw))


def test_resamples_remaining_rows_with_same_seed(spark):
    rows = [(i, 1.0 + i % 2) for i in range(12_000)]
    config = SamplingConfig(1, 2)
    sampled_ids = {row[1] for row in compute_expected_sample(rows, SamplingConfig(1))}
    remaining_rows = [row for row in rows if row[0] not in sampled_ids]
    df = create_small_df(spark, remaining_rows, "row_id bigint, rating double")
    assert_rows_equal(
        get_sampled_rows(df, config), compute_expected_sample(remaining_rows, config)
    )


def test_candidates_move_to_train_when_user_has_no_other_rows(spark):
    sampled_ids = sorted(
        row[1]
        for row in compute_expected_sample(
            [(i, 3.0) for i in range(40)], SamplingConfig(1)
        )
    )
    user_by_row = {sampled_ids[0]: 2, sampled_ids[1]: 2}
    movie_by_row = {sampled_ids[2]: 2}
    rows = [(i, user_by_row.get(i, 1), movie_by_row.get(i, 1), 3.0) for i in range(40)]
    df = create_small_df(
        spark, rows, "row_id long, user_id long, movie_id long, rating double"
    )
    split_df = (
        split_ratings(df, SamplingConfig(1))
        .pair()
        .select("row_id", "is_candidate", "is_test")
    )
    assert_rows_equal(
        split_df, [(i, i in sampled_ids, i == sampled_ids[3]) for i in range(40)]
    )


def test_index_lists_select_rows_by_position(spark):
    rows = [(50, 1, 1), (10, 1, 1), (30, 2, 1), (20, 1, 1)]
    ratings_df = create_small_df(
        spark, rows, "row_id long, user_id long, movie_id long"
    )
    positions_df = create_small_df(
        spark, [(1, 1), (1, 1), (1, 3), (2, 4), (2, 5)], POSITIONS_SCHEMA
    )
    numbered_df = add_row_numbers(ratings_df, ["row_id"])
    with pytest.raises(SplitError, match="position 5 of list 2: no such row"):
        split_at_positions(numbered_df, positions_df, 2)
    splits = split_at_positions(numbered_df, positions_df.filter("position < 5"), 2)
    candidates_df = (
        splits.stacked().filter("is_candidate").select("split_id", "row_id", "is_test")
    )
    assert_rows_equal(candidates_df, [(1, 10, True), (1, 30, False), (2, 50, True)])
    assert splits.train(1).count() == 3


def test_custom_index_lists_are_scored_and_invalid_entries_quarantined(
    spark, odd_data, tmp_path
):
    ratings_pdf = brute_force.build_train_test_splits(odd_data)[0].sort_values(
        "row_id", ignore_index=True
    )
    invalid_entries = [
        (1, 0),
        (1, len(ratings_pdf) + 1),
        (1, None),
        (1, None),
        (3, 1),
        (None, 1),
    ]
    valid_entries = [(1, position) for position in range(len(ratings_pdf), 0, -7)]
    positions_path = str(tmp_path / "positions")
    output_path = str(tmp_path / "output")
    create_small_df(
        spark, invalid_entries + valid_entries + valid_entries[:5], POSITIONS_SCHEMA
    ).write.parquet(positions_path)
    scores_df = evaluation.index_list_rmse(
        spark, odd_data, positions_path, output_path, Shrinkage(2, 3), 2
    )

    is_candidate = (ratings_pdf.index + 1).isin(
        [position for _, position in valid_entries]
    )
    ratings_pdf["is_test"] = is_candidate
    for key in ("user_id", "movie_id"):
        ratings_pdf["is_test"] &= ratings_pdf[key].isin(ratings_pdf[key][~is_candidate])
    n_test, expected = ratings_pdf.is_test.sum(), []
    for family in get_study_families(STANDARD_GENRES):
        counts = (4, len(valid_entries) - n_test, len(ratings_pdf) - n_test, n_test)
        rmse = brute_force.make_additive_rmse_fn(ratings_pdf, family.genres)(2, 3)
        expected.append((1, family.name, 2.0, 3.0, *counts, rmse))
        expected.append((2, family.name, 2.0, 3.0, 0, 0, len(ratings_pdf), 0, None))
    assert_rows_equal(scores_df, expected)
    assert_rows_equal(
        load_bundle(spark, output_path)["quarantine"].drop("reason"), invalid_entries
    )


def test_rejects_test_user_without_training_rows(spark):
    rows = [(1, 1, False), (2, 1, True)]
    df = create_small_df(spark, rows, "user_id long, movie_id long, is_test_1 boolean")
    with pytest.raises(SplitError, match="user_id 2"):
        require_known_ids(Splits(df))


@pytest.mark.parametrize(
    "parts", [([1], [3]), ([1, 2], [2, 3]), ([1, 1], [3]), ([1, 2, 3], [2, 2])]
)
def test_rejects_missing_or_duplicate_rows(spark, parts):
    full_df, *part_dfs = (
        create_small_df(spark, zip(ids), "row_id long") for ids in ([1, 2, 3], *parts)
    )
    with pytest.raises(SplitError):
        require_exact_partition(full_df, part_dfs)


def test_holdout_tables_account_for_every_rating_after_rerun(spark, odd_data, tmp_path):
    for _ in range(2):
        preparation.holdout_split(spark, odd_data, str(tmp_path))
    bundle = load_bundle(spark, str(tmp_path))
    columns = ["row_id", "rated_at", "title", "genres"]
    usable_predicate = (
        "coalesce(user_id + movie_id IS NOT NULL AND isfinite(rating), false)"
    )
    join_sql = (
        f"SELECT {', '.join(columns)} FROM ratings LEFT JOIN movies USING (movie_id)"
    )
    assert_rows_equal(
        bundle["development"].union(bundle["holdout"]).select(columns),
        rows_of(run_sql(odd_data, f"{join_sql} WHERE {usable_predicate}")),
    )
    assert_rows_equal(
        bundle["quarantine"].select("row_id"),
        rows_of(
            run_sql(
                odd_data, f"SELECT row_id FROM ratings WHERE NOT {usable_predicate}"
            )
        ),
    )


def test_saved_splits_are_reused_by_downstream_jobs(
    spark, odd_data, tmp_path, monkeypatch
):
    preparation.repeated_splits(spark, odd_data, str(tmp_path))
    monkeypatch.setattr(Inputs, "resampled", None)
    audit_df = preparation.split_audit(spark, odd_data, str(tmp_path))
    assert_matches_sql(audit_df, odd_data, preparation_sql.SPLIT_AUDIT)
