"""Tests for the Bloom filter used to pre-filter rows when merging a large batch."""

import math
from datetime import datetime

import pytest

from reelfit.functions.literals import create_small_df
from reelfit.operators.bloom import BloomFilter
from reelfit.operators.lookup import BROADCAST_LIMIT_SETTING, Lookup
from tests.support import configured


@pytest.mark.parametrize(
    "limit, most_strays", [(1 << 20, 0.006), (20_000, 0.07), (6000, 0.45)]
)
def test_no_false_negatives_and_bounded_false_positive_rate(spark, limit, most_strays):
    with configured(spark, {BROADCAST_LIMIT_SETTING: str(limit)}):
        bloom = BloomFilter.of(Lookup(spark.range(20_000), "id"))
    filtered_df = bloom.screen(spark.range(220_000).selectExpr("int(id)"), "id")
    n_true_positives, n_false_positives = filtered_df.selectExpr(
        "count_if(id < 20000)", "count_if(id >= 20000)"
    ).first()
    assert n_true_positives == 20_000 and n_false_positives < most_strays * 200_000
    assert 0 < bloom.size_in_bytes <= limit


def test_passes_all_rows_when_broadcast_limit_is_too_small(spark):
    with configured(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        bloom = BloomFilter.of(Lookup(spark.range(20_000), "id"))
    assert (
        bloom.size_in_bytes == 0 and bloom.screen(spark.range(-9, 0), "id").count() == 9
    )
    assert (
        BloomFilter.of(Lookup(spark.range(0), "id"))
        .screen(spark.range(9), "id")
        .isEmpty()
    )


def test_key_matching_follows_join_equality(spark):
    def make_keys_df(*rows):
        df = create_small_df(
            spark, rows, "id bigint, rating double, rated_at timestamp_ntz"
        )
        return df.selectExpr("struct(*) AS key")

    shared_keys = [(None, None, None), (1, math.nan, datetime(2020, 1, 1))]
    bloom = BloomFilter.of(Lookup(make_keys_df(*shared_keys, (2, 0.0, None)), "key"))
    assert (
        bloom.screen(
            make_keys_df(*shared_keys, (2, -0.0, None), (3, 1.0, None)), "key"
        ).count()
        == 3
    )
