"""Tests for distributed row numbering, first and last rows per key, and exact quantiles."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelfit.functions.literals import create_small_df
from reelfit.operators.ordering import first_per_key, last_per_key, add_row_numbers
from reelfit.operators.quantiles import compute_exact_quantiles
from tests.support import assert_rows_equal, configured

QUANTILE_PROBABILITIES = (0, 0.25, 0.5, 0.75, 1)


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    df = spark.range(5000, numPartitions=7).selectExpr("id", "least(id % 5, 1) AS tied")
    expected = sorted(
        ((i, min(i % 5, 1)) for i in range(5000)), key=lambda r: (-r[1], r[0])
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = add_row_numbers(df, [F.desc("tied"), "id"])
    assert_rows_equal(
        numbered_df, [(*row, row_number) for row_number, row in enumerate(expected, 1)]
    )


def test_first_and_last_per_key_preserve_nulls(spark):
    rows = [(1, 1, None), (1, 2, "b"), (2, 3, "c"), (2, 4, None)]
    df = create_small_df(spark, rows, "key int, position int, value string")
    assert_rows_equal(first_per_key(df, "key", "position"), [rows[0], rows[2]])
    assert_rows_equal(last_per_key(df, ["key"], ["position"]), [rows[1], rows[3]])


def assert_quantiles_match_numpy(spark, groups) -> None:
    rows = [
        (group_id, float(value))
        for group_id, values in enumerate(groups)
        for value in values
    ]
    df = create_small_df(spark, [*rows, (0, None)], "no int, value double")
    actual = compute_exact_quantiles(df, "value", QUANTILE_PROBABILITIES, F.col("no"))
    assert set(actual) == {
        group_id for group_id, values in enumerate(groups) if len(values)
    }
    for group_id, quantiles in actual.items():
        values = np.array(groups[group_id])
        assert quantiles.n_rows == len(values)
        assert quantiles.values == pytest.approx(
            np.quantile(values, QUANTILE_PROBABILITIES), rel=1e-12, abs=1e-9
        )
        assert list(quantiles.n_at_or_below) == [
            np.sum(values <= q) for q in quantiles.values
        ]


def test_quantiles_of_continuous_tied_and_nearly_equal_values(spark):
    rng = np.random.default_rng(0)
    assert_quantiles_match_numpy(
        spark,
        [
            rng.normal(3, 1, 20_000),
            rng.integers(1, 11, 5_000) / 2,
            1e9 + rng.random(3_000) * 1e-5,
            np.exp(rng.normal(0, 20, 1_000)),
            [3.0, np.nextafter(3.0, 4.0)],
            [],
            [-0.0, 0.0, 0.0],
        ],
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.floats(-1e6, 1e6), max_size=12), min_size=3, max_size=6))
def test_quantiles_of_arbitrary_values(spark, groups):
    assert_quantiles_match_numpy(spark, groups)
