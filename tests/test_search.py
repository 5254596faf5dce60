"""Tests for the shrinkage search: stopping criterion, scores and restart."""

import pytest
from hypothesis import settings

from reelfit.functions.genres import STANDARD_GENRES
from reelfit.plans import evaluation
from tests import brute_force
from tests.support import assert_rows_equal, get_test_data_dir


def make_quadratic_objective(movie_optimum: float, user_optimum: float):
    return lambda m, u: (m - movie_optimum) ** 2 + (u - user_optimum) ** 2


def test_search_trace_matches_brute_force(spark):
    data_dir = get_test_data_dir("sf0.001")
    expected = brute_force.trace_shrinkage_search(
        brute_force.make_split_objective(data_dir, STANDARD_GENRES.labels)
    )
    assert_rows_equal(evaluation.lambda_search_trace(spark, data_dir), expected)
