"""Tests for latent factors fitted over stored blocks, compared with aggregation-based fits."""

import pytest

from reelfit.models.effects import EffectModel, Shrinkage
from reelfit.models.tastes import FactorSettings, fit_latent_factors
from reelfit.storage.scratch import materialize
from tests.support import counting_bytes


@pytest.fixture(scope="module")
def fitted(spark):
    """Residuals and their effect model. One user has a third of the rows, one movie a quarter."""
    ratings_df = spark.range(3000).selectExpr(
        "IF(id % 3 = 0, -7, pmod(xxhash64(id), 150)) AS user_id",
        "IF(id % 4 = 0, 5000000000, pmod(xxhash64(id, 1), 200)) AS movie_id",
        "pmod(xxhash64(id, 2), 10) / 2 AS rating",
    )
    effects = EffectModel.fit(ratings_df, Shrinkage(5, 5))
    residuals_df = effects.predict(ratings_df).selectExpr(
        "*", "rating - prediction AS residual"
    )
    return materialize(residuals_df), effects


def test_additional_iterations_do_not_shuffle(spark, fitted):
    def measure_shuffle_bytes(n_iterations: int) -> int:
        with counting_bytes(spark) as byte_counts, pytest.raises(
            RuntimeError, match="settled"
        ):
            fit_latent_factors(
                *fitted, FactorSettings(tolerance=-1, max_sweeps=n_iterations)
            )
        return byte_counts["shuffled"]

    assert 0 < measure_shuffle_bytes(3) < 1.05 * measure_shuffle_bytes(1)
