"""Tests for the pruned top-k search, checked against brute-force scoring of all pairs."""

import numpy as np
import pytest

from reelfit.functions.literals import create_small_df
from reelfit.models.best_movies import TopKRecommendations, recommend_top_k
from tests.support import assert_rows_equal, counting_bytes


def run_and_verify_search(
    spark,
    user_baselines,
    user_factors,
    movie_biases,
    movie_factors,
    rated_pairs,
    **options,
) -> TopKRecommendations:
    result = recommend_top_k(
        create_small_df(
            spark,
            zip(range(len(user_baselines)), user_baselines, user_factors),
            "user_id bigint, level double, taste array<double>",
        ),
        create_small_df(
            spark,
            zip(range(len(movie_biases)), movie_biases, movie_factors),
            "movie_id bigint, b_movie double, taste array<double>",
        ),
        create_small_df(spark, rated_pairs, "user_id bigint, movie_id bigint"),
        **options,
    )
    scores = user_baselines[:, None] + movie_biases + user_factors @ movie_factors.T
    for user, movie in rated_pairs:
        scores[user, movie] = -np.inf
    expected = [
        (user, movie, user_scores[movie], rank)
        for user, user_scores in enumerate(scores)
        for rank, movie in enumerate(
            np.argsort(-user_scores, kind="stable")[: options.get("k", 10)], 1
        )
        if user_scores[movie] > -np.inf
    ]
    assert_rows_equal(result.ranked, expected)
    return result


def test_prunes_most_tiles_and_prunes_more_as_catalog_grows(spark):
    rng, costs = np.random.default_rng(0), []
    for n_movies in (2000, 20_000):
        users = rng.normal(3.5, 0.4, 100), rng.normal(0, 0.2, (100, 4))
        movies = rng.normal(0, 0.4, n_movies), rng.normal(0, 0.2, (n_movies, 4))
        rated_pairs = [
            (user, int(movie)) for user in range(100) for movie in rng.choice(2000, 30)
        ]
        costs.append(
            run_and_verify_search(
                spark, *users, *movies, rated_pairs, block_size=256
            ).cost.first()
        )
    small_catalog_ratio, large_catalog_ratio = (
        cost.n_pairs_scored / cost.n_pairs for cost in costs
    )
    assert (
        costs[1].n_pairs == 2_000_000
        and large_catalog_ratio < small_catalog_ratio / 3 < 0.1
    )
    assert costs[1].n_tiles_scored < costs[1].n_tiles / 10


@pytest.mark.parametrize("k", [1, 4])
def test_handles_ties_outliers_and_users_with_few_unrated_movies(spark, k):
    rng = np.random.default_rng(1)
    # Multiples of 0.25 sum without floating-point error, so many scores tie exactly.
    user_baselines = np.zeros(30)
    movie_biases = rng.integers(-2, 3, 300) / 4
    user_factors, movie_factors = (rng.integers(-2, 3, (n, 2)) / 4 for n in (30, 300))
    user_factors[3], user_factors[4] = 0, (64, -64)
    movie_biases[7], movie_factors[7] = -8, (32, 0)
    rated_pairs = [(0, movie) for movie in range(300)] * 2 + [
        (1, movie) for movie in range(2, 300)
    ]
    rated_pairs += [(2, int(movie)) for movie in np.flatnonzero(movie_biases >= 0)]
    run_and_verify_search(
        spark,
        user_baselines,
        user_factors,
        movie_biases,
        movie_factors,
        rated_pairs,
        k=k,
        block_size=16,
    )


def test_ratings_in_pruned_blocks_are_not_shuffled(spark):
    n_rated = 400_000
    users = spark.range(200).selectExpr(
        "id AS user_id", "3D AS level", "array(0D) AS taste"
    )
    movies = spark.range(4000).selectExpr("id AS movie_id", "-id / 1D AS b_movie")
    movies = movies.selectExpr("*", "array(0D) AS taste")
    rated_pairs = spark.range(n_rated).selectExpr(
        "id % 200 AS user_id", "2000 + id DIV 200 AS movie_id"
    )
    with counting_bytes(spark) as byte_counts:
        ranked = recommend_top_k(users, movies, rated_pairs, k=1).ranked.collect()
    assert sorted(map(tuple, ranked)) == [(user, 0, 3.0, 1) for user in range(200)]
    assert byte_counts["shuffled"] < 2 * n_rated
