"""Tests for scoring the same rows with multiple additive models."""

from reelfit.models.effects import (
    Shrinkage,
    ModelVariant,
    fit_variants,
    predict_variants,
)
from reelfit.models.totals import compute_training_totals
from reelfit.operators.lookup import (
    BROADCAST_LIMIT_SETTING,
    Lookup,
    join_lookups,
    merge_lookups_by_key,
)
from tests.support import assert_rows_equal, configured, iter_plan_nodes, rows_of


def test_models_share_one_broadcast_join_per_key(spark):
    df = spark.range(60).selectExpr(
        "id % 7 AS user_id", "id % 11 AS movie_id", "id % 5D rating"
    )
    train_df = df.filter("user_id > 0 AND movie_id > 0")
    totals = compute_training_totals(train_df)
    models = fit_variants(
        train_df, [ModelVariant(totals, Shrinkage(i, i)) for i in range(4)]
    )
    scored_df = predict_variants(df, models)
    assert (
        sum(name == "BroadcastHashJoin" for name, _, _ in iter_plan_nodes(scored_df))
        == 2
    )
    for i, model in enumerate(models):
        expected_df = model.predict(df).select(*df.columns, "prediction")
        assert_rows_equal(
            scored_df.select(*df.columns, f"prediction_{i}"), rows_of(expected_df)
        )


def test_broadcast_limit_applies_to_merged_lookups_with_different_key_sets(spark):
    df = spark.range(200).selectExpr("nullif(id, 60) AS key")
    tables = (df.filter(f"key % {n} = 0 OR key IS NULL") for n in (2, 3))
    lookups = [
        Lookup(t.selectExpr("key", f"-key AS v_{i}"), "key")
        for i, t in enumerate(tables)
    ]
    with configured(spark, {BROADCAST_LIMIT_SETTING: "4000"}):
        [merged] = merge_lookups_by_key(lookups)
        assert (
            all(lookup.fits_broadcast for lookup in lookups)
            and not merged.fits_broadcast
        )
        assert_rows_equal(join_lookups(df, merged), rows_of(join_lookups(df, *lookups)))
