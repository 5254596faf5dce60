"""Tests for nearest-neighbor movies, checked against a dense product of the full rating matrix."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from reelfit.functions.literals import create_small_df
from reelfit.models import similarity_blocks
from reelfit.models.similarity import (
    TilingConfig,
    find_nearest_movies,
    build_tile_inputs,
)
from tests.support import assert_rows_equal, counting_bytes

GUEST, REGULAR, BLOCKBUSTER = 0, 1, 0
SMALL_TILING = TilingConfig(tile_products=4000, slice_movies=16)


@pytest.fixture(scope="module")
def matrix() -> np.ndarray:
    """User-by-movie residual matrix, with NaN for missing ratings."""
    rng = np.random.default_rng(0)
    is_rated = rng.random((200, 150)) < 0.07
    is_rated[GUEST] = is_rated[REGULAR, :70] = is_rated[:, BLOCKBUSTER] = True
    residuals = rng.normal(size=is_rated.shape)
    # Twelve identical movies tie for the top ten ranks, and one movie has a near-zero norm.
    residuals[:, 2:14], is_rated[:, 2:14] = residuals[:, [2]], is_rated[:, [2]]
    residuals[:, 20] = 1e-12
    return np.where(is_rated, residuals, np.nan)


def matrix_to_df(spark, matrix: np.ndarray):
    rows = [
        (*map(int, cell), matrix[tuple(cell)])
        for cell in np.argwhere(~np.isnan(matrix))
    ]
    return create_small_df(
        spark, rows, "user_id bigint, movie_id bigint, residual double"
    )


def compute_expected_neighbors(
    matrix: np.ndarray, k: int, min_shared: int
) -> list[tuple]:
    is_rated = 1 - np.isnan(matrix)
    residuals = np.nan_to_num(matrix)
    norms = np.linalg.norm(residuals, axis=0)
    unit_vectors = residuals / norms * (norms >= 1e-9)
    similarity = unit_vectors.T @ unit_vectors
    n_shared = is_rated.T @ is_rated
    rounded = similarity.round(9) * (n_shared >= min_shared) * (1 - np.eye(len(norms)))
    return [
        (movie, rank, neighbor, n_shared[movie, neighbor], similarity[movie, neighbor])
        for movie, scores in enumerate(rounded)
        for rank, neighbor in enumerate(np.argsort(-scores, kind="stable")[:k], 1)
        if scores[neighbor] > 0
    ]


@pytest.mark.parametrize(
    "k, min_shared, tiling",
    [(10, 5, TilingConfig()), (3, 2, SMALL_TILING), (2, 1, SMALL_TILING)],
)
def test_neighbors_match_brute_force(spark, matrix, k, min_shared, tiling):
    expected = compute_expected_neighbors(matrix, k, min_shared)
    assert min(row[3] for row in expected) == min_shared
    assert_rows_equal(
        find_nearest_movies(matrix_to_df(spark, matrix), k, min_shared, tiling),
        expected,
    )


def test_handles_more_heavy_users_than_can_be_isolated(
    spark, matrix, without_broadcast
):
    skewed_matrix = np.vstack(
        [matrix[:60], np.random.default_rng(1).normal(size=(5, 150))]
    )
    actual = find_nearest_movies(
        matrix_to_df(spark, skewed_matrix), tiling=SMALL_TILING
    )
    assert_rows_equal(actual, compute_expected_neighbors(skewed_matrix, 10, 5))


def test_tiling_excludes_heaviest_user_and_splits_remaining_skew(spark, matrix):
    rows = build_tile_inputs(matrix_to_df(spark, matrix), 5, SMALL_TILING).collect()
    assert GUEST not in {row.user_id for row in rows}
    assert max(len(row.others.movie_id) for row in rows) < 2 * SMALL_TILING.slice_movies
    assert len({row.home for row in rows if row.user_id == REGULAR}) > 5
    assert len({row.piece for row in rows if BLOCKBUSTER in row.own.movie_id}) > 1
    products_per_tile = Counter()
    for row in rows:
        products_per_tile[row.home, row.piece] += len(row.own.movie_id) * len(
            row.others.movie_id
        )
    assert max(products_per_tile.values()) < 2 * SMALL_TILING.tile_products


@pytest.mark.parametrize(
    "block_cells", [700, 100], ids=["blocks", "a movie overfills a block"]
)
def test_neighbors_are_independent_of_block_size(
    spark, matrix, monkeypatch, block_cells
):
    monkeypatch.setattr(similarity_blocks, "_PRODUCTS_PER_RUN", 200)
    monkeypatch.setattr(similarity_blocks, "_PAIRS_BEFORE_PRUNING", 20)
    actual = find_nearest_movies(
        matrix_to_df(spark, matrix),
        3,
        4,
        replace(SMALL_TILING, block_cells=block_cells),
    )
    assert_rows_equal(actual, compute_expected_neighbors(matrix, 3, 4))


def test_shuffle_size_scales_with_ratings_not_pairwise_products(spark):
    dense_matrix = np.random.default_rng(2).normal(size=(20, 400))
    with counting_bytes(spark) as byte_counts:
        actual = find_nearest_movies(
            matrix_to_df(spark, dense_matrix), tiling=TilingConfig(40_000)
        ).toArrow()
    assert_rows_equal(actual, compute_expected_neighbors(dense_matrix, 10, 5))
    assert 0 < byte_counts["shuffled"] < 200 * dense_matrix.size


def test_rejects_out_of_range_settings(spark, matrix):
    with pytest.raises(ValueError, match="min_shared=0"):
        find_nearest_movies(matrix_to_df(spark, matrix), min_shared=0)
