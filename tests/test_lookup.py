"""Tests for size-aware broadcast joins and salted joins."""

import re

import pytest
from pyspark.sql import functions as F

from reelfit.functions.literals import create_literal_df, create_small_df
from reelfit.operators.lookup import (
    BROADCAST_LIMIT_SETTING,
    Lookup,
    join_lookups,
    shuffle_join_lookups,
    attaching_to,
    repartition_by_keys,
    sample_keys,
)
from tests.support import assert_rows_equal, configured, rows_of

N_FACT_ROWS = 60_000
SKEWED_KEY_EXPR = (
    "CASE WHEN id % 3 = 0 THEN 1 WHEN id % 6 = 1 THEN NULL ELSE id % 997 END AS key"
)


@pytest.fixture
def facts(spark):
    """Skewed fact table: a third of the keys are identical, a sixth null, and the rest uniform."""
    return spark.range(N_FACT_ROWS, numPartitions=16).selectExpr(SKEWED_KEY_EXPR)


@pytest.fixture
def lookup(spark):
    return Lookup(spark.range(900).selectExpr("id AS key", "id * 2 AS value"), "key")


def get_max_partition_rows(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def assert_same_rows(actual_df, expected_df) -> None:
    assert actual_df.columns == expected_df.columns
    actual_counts, expected_counts = (
        df.groupBy(df.columns).count() for df in (actual_df, expected_df)
    )
    assert_rows_equal(actual_counts, rows_of(expected_counts))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "limit, method", [("0", "SortMergeJoin"), ("10000", "ShuffledHashJoin")]
)
def test_salted_join_matches_plain_join(
    spark, facts, lookup, capsys, how, limit, method
):
    with configured(spark, {BROADCAST_LIMIT_SETTING: limit}):
        salted_df = join_lookups(facts, lookup, how=how)
    assert_same_rows(salted_df, facts.join(lookup.table, "key", how))
    salted_df.explain()
    assert method in capsys.readouterr().out


def test_repeated_joins_shuffle_fact_table_once(
    spark, facts, lookup, without_broadcast, capsys
):
    with attaching_to(facts) as join_to_facts:
        for factor in (1, 3):
            scaled_lookup = lookup.select((F.col("value") * factor).alias("value"))
            joined_df = join_to_facts(scaled_lookup)
            assert_same_rows(joined_df, facts.join(scaled_lookup.table, "key", "left"))
        joined_df.explain()
        plan_above_cache, cache_scan, _ = capsys.readouterr().out.partition(
            "InMemoryTableScan"
        )
        assert cache_scan and "Exchange" not in plan_above_cache
    joined_df.select("*").explain()
    assert "InMemoryTableScan" not in capsys.readouterr().out


def test_hot_and_null_keys_are_spread_across_partitions(
    spark, facts, lookup, without_broadcast
):
    conf = {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"}
    with configured(spark, conf):
        key_sample = sample_keys(facts, "key")
        assert {row.hot_key for row in key_sample.hot.collect()} == {1, None}
        assert get_max_partition_rows(facts.repartition("key")) > N_FACT_ROWS / 3
        assert get_max_partition_rows(join_lookups(facts, lookup)) < N_FACT_ROWS / 8
        assert (
            get_max_partition_rows(repartition_by_keys(facts, key_sample))
            < N_FACT_ROWS / 8
        )


@pytest.mark.parametrize("n_sources", [1, 2, 16])
@pytest.mark.parametrize(
    "others",
    [
        [],
        ["IF(id % 3 = 0, 5, id) AS movie_id", "4.0 AS rating"],
        ["5 AS movie_id", "id AS row_id"],
    ],
    ids=["bare keys", "one repeated rating", "one repeated pair"],
)
def test_largest_partition_is_under_twice_the_average(
    spark, lookup, without_broadcast, n_sources, others
):
    df = spark.range(N_FACT_ROWS, numPartitions=n_sources).selectExpr(
        SKEWED_KEY_EXPR, *others
    )
    conf = {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"}
    with configured(spark, conf):
        assert get_max_partition_rows(join_lookups(df, lookup)) < 2 * N_FACT_ROWS / 32


def test_hot_key_supports_timestamp_binary_nan_and_null_fields(spark):
    values = "TIMESTAMP_NTZ '2020-06-01 12:00:00.123456', X'00FF', double('NaN'), bigint(NULL)"
    df = spark.range(5000).selectExpr("id", f"struct({values}) AS key")
    hot_key_df = create_literal_df(
        spark, [df.first().asDict(recursive=True)], df.schema.toDDL()
    )
    assert df.join(hot_key_df, "key").count() == 5000


def test_key_sampling_is_deterministic(facts):
    first, second = (sample_keys(facts.select("*"), "key") for _ in range(2))
    assert first.estimated_bytes == second.estimated_bytes
    assert_rows_equal(first.hot, rows_of(second.hot))


@pytest.mark.parametrize("how", ["left", "left_semi"])
def test_shuffle_join_lookups_uses_sort_merge_join(facts, lookup, capsys, how):
    joined_df = shuffle_join_lookups(facts, lookup, how=how)
    assert_same_rows(joined_df, facts.join(lookup.table, "key", how))
    joined_df.explain()
    assert "SortMergeJoin" in capsys.readouterr().out


def test_salt_is_independent_of_row_order_within_partition(spark):
    df = spark.range(5000, numPartitions=3).selectExpr("id", "1L AS key")
    key_sample = sample_keys(df, "key")
    salted_rows = rows_of(key_sample.salt(df))
    assert len({salt for _, _, salt in salted_rows}) > 1
    assert_rows_equal(
        key_sample.salt(df.sortWithinPartitions(F.desc("id"))), salted_rows
    )


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_small_input_avoids_shuffling_large_lookup(spark, lookup, capsys, how):
    small_df = create_small_df(spark, [(3,), (3,), (950,), (None,)], "key bigint")
    with configured(spark, {BROADCAST_LIMIT_SETTING: "10000"}):
        assert not lookup.fits_broadcast
        joined_df = join_lookups(small_df, lookup, how=how)
    assert_rows_equal(joined_df, rows_of(small_df.join(lookup.table, "key", how)))
    joined_df.explain()
    assert not re.search("SortMergeJoin|ShuffledHashJoin", capsys.readouterr().out)


def test_string_size_counts_toward_broadcast_limit(spark):
    short_lookup, long_lookup = (
        Lookup(spark.range(10).selectExpr("id", f"repeat('é', {length}) AS text"), "id")
        for length in (1, 1000)
    )
    with configured(spark, {BROADCAST_LIMIT_SETTING: "15000"}):
        assert short_lookup.fits_broadcast
        assert not long_lookup.fits_broadcast


def test_respects_disabled_auto_broadcast(spark, lookup):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not lookup.fits_broadcast


def test_broadcast_check_rejects_column_of_unknown_width(spark):
    with pytest.raises(TypeError):
        assert Lookup(
            spark.range(3).selectExpr("id", "array(id) AS ids"), "id"
        ).fits_broadcast
