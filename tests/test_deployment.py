"""Tests for model selection, refresh and recommendation."""

import numpy as np
import pytest
from reelfit.models.boosting import TreeSettings
from reelfit.models.effects import EffectModel, Shrinkage
from reelfit.models.personal import PersonalizedModel
from reelfit.models.tastes import FactorSettings
from reelfit.plans.inputs import Inputs

SMALL_TREE_SETTINGS = TreeSettings(n_rounds=1, max_depth=3)


def test_blockwise_recommendations_match_brute_force(spark, odd_data):
    ratings = Inputs(spark, odd_data).usable_ratings()
    effects = EffectModel.fit(ratings, Shrinkage(5, 5))
    model = PersonalizedModel.fit(
        ratings, effects, FactorSettings(2, 0.5, tolerance=0.5)
    )
    users, movies = (ratings.select(key).distinct() for key in ("user_id", "movie_id"))
    unrated_pairs = users.crossJoin(movies).join(
        ratings, ["user_id", "movie_id"], "left_anti"
    )
    all_scores = model.predict(unrated_pairs).toArrow().to_pandas()
    expected_scores = all_scores.groupby("user_id").prediction.nlargest(10)

    ranked = model.recommend(ratings, block_size=40).ranked
    actual = ranked.orderBy("user_id", "rank_no").toArrow().to_pandas()
    assert np.allclose(actual.prediction, expected_scores)
    joined = actual.merge(all_scores, on=["user_id", "movie_id"], validate="1:1")
    assert len(joined) == len(actual) and np.allclose(
        joined.prediction_x, joined.prediction_y
    )
