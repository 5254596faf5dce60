"""Tests for tree ensembles trained in shared passes, checked against MLlib and brute force."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from reelfit.functions.literals import create_small_df
from reelfit.models import ensembles, tree_blocks, tree_growth
from reelfit.models.binning import compute_bin_edges
from reelfit.models.ensembles import BASE_FEATURES, FitSpec, boost
from reelfit.models.tree_blocks import FeatureEncoding, Ensemble
from reelfit.models.tree_growth import TreeGrower, TreeSettings
from reelfit.storage import files
from reelfit.storage.scratch import materialize, get_checkpoint_dir
from tests import brute_force
from tests.support import counting_bytes

N_ROWS = 1500
FLAG_BITS = [0, 3, 4, 5, 6, 7, 9, 11, 62]
SMALL_TREE_SETTINGS = TreeSettings(n_rounds=3, max_depth=3)


@pytest.fixture(scope="module")
def examples(spark):
    """Ratings driven by two numeric features and two flags, with nulls and duplicate features."""
    rng, rows = np.random.default_rng(0), []
    for row_idx in range(N_ROWS):
        values = rng.integers(0, 12, len(BASE_FEATURES)) * float(row_idx % 3 > 0)
        bits = int(rng.integers(1 << 63)) * (row_idx % 3 > 0)
        rating = (
            np.sin(values[0]) * (values[2] > 4)
            + (bits >> 62)
            - (bits >> 3 & 1)
            + row_idx % 7 // 6
        )
        features = [
            None if row_idx % 7 == 6 and i == 1 else value
            for i, value in enumerate(values)
        ]
        row_hash = int(rng.integers(1 << 62))
        rows.append(
            (
                0,
                rating + rng.normal() / 3,
                row_hash,
                bits if row_idx % 11 else None,
                *features,
            )
        )
    fields = ", ".join(f"{name} double" for name in BASE_FEATURES)
    schema = f"fit int, rating double, row_hash bigint, genre_bits bigint, {fields}"
    return materialize(create_small_df(spark, rows, schema))


@pytest.fixture(scope="module")
def start(examples) -> Ensemble:
    return Ensemble(
        FeatureEncoding(compute_bin_edges(examples, BASE_FEATURES, [256])[0], FLAG_BITS)
    )


def grown(
    examples, initial_ensemble: Ensemble, *all_settings: TreeSettings
) -> list[Ensemble]:
    replicated_df = examples.withColumn(
        "fit", F.explode(F.lit(list(range(len(all_settings)))))
    )
    return boost(
        replicated_df,
        [FitSpec(initial_ensemble, settings, N_ROWS) for settings in all_settings],
    )


def score_examples(
    examples, ensemble: Ensemble
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the binned features, ratings and predictions for the examples."""
    scored = examples.withColumn("prediction", ensembles.prediction(ensemble)).toArrow()
    codes = ensemble.coding.encode(
        *scored.select(["genre_bits", *BASE_FEATURES]).columns
    )
    flags = [
        [
            -1 if bits is None else bits >> bit & 1
            for bits in scored["genre_bits"].to_pylist()
        ]
        for bit in FLAG_BITS
    ]
    bins = np.array([*codes[: len(BASE_FEATURES)], *flags], float).T
    return bins, scored["rating"].to_numpy(), scored["prediction"].to_numpy()


def nodes_of(ensemble: Ensemble) -> list:
    return [[array.tolist() for array in tree] for tree in ensemble.trees]


def test_predictions_match_brute_force(examples, start):
    all_settings = [
        SMALL_TREE_SETTINGS,
        replace(SMALL_TREE_SETTINGS, max_depth=4, min_leaf_rows=40),
        replace(SMALL_TREE_SETTINGS, learning_rate=1.0, min_gain=0.02),
    ]
    for settings, ensemble in zip(all_settings, grown(examples, start, *all_settings)):
        bins, ratings, predictions = score_examples(examples, ensemble)
        expected = brute_force.compute_boosted_predictions(bins, ratings, settings)
        assert np.abs(predictions - expected).max() < 1e-8


def test_predictions_match_mllib(spark, examples, start):
    bins, ratings, predictions = score_examples(
        examples, *grown(examples, start, SMALL_TREE_SETTINGS)
    )
    schema = "bins array<double>, label double, own double"
    df = create_small_df(spark, zip(bins, ratings, predictions), schema)
    df = df.withColumn("features", array_to_vector("bins"))
    # Halve the step size because MLlib fits every tree after the first to twice the residual.
    regressor = GBTRegressor(
        maxIter=3, maxDepth=3, stepSize=SMALL_TREE_SETTINGS.learning_rate / 2
    )
    max_diff_df = (
        regressor.fit(df).transform(df).selectExpr("max(abs(prediction - own))")
    )
    assert max_diff_df.first()[0] < 1e-8


def test_batched_fits_share_passes_and_match_standalone_fit(
    examples, start, monkeypatch
):
    subsample_settings = replace(
        SMALL_TREE_SETTINGS, row_share=0.7, column_share=0.5, seed=-4
    )
    [standalone] = grown(examples, start, subsample_settings)
    requests_per_pass = []
    original_histograms = ensembles._BlockCache.histograms

    def spy_histograms(blocks, requests):
        requests_per_pass.append(len(requests))
        return original_histograms(blocks, requests)

    monkeypatch.setattr(ensembles._BlockCache, "histograms", spy_histograms)
    reseeded_settings = [replace(subsample_settings, seed=seed) for seed in range(8)]
    _, batched, *reseeded = grown(
        examples, start, TreeSettings(2, 1), subsample_settings, *reseeded_settings
    )
    assert requests_per_pass == [10] * 2 + [9] * 7
    assert nodes_of(batched) == nodes_of(standalone) not in map(nodes_of, reseeded)


@pytest.mark.parametrize(
    "limits",
    [
        {"_MOST_TASK_ROWS": 400, "_PASSES_PER_REWRITE": 2},
        {"_MOST_TASK_ROWS": 400, "_DIRECT_TASKS": 1, "_FAN_IN": 2},
    ],
)
def test_trees_are_identical_across_partition_layouts(
    examples, start, monkeypatch, limits
):
    settings = replace(SMALL_TREE_SETTINGS, n_rounds=2, row_share=0.8)
    [expected] = grown(examples, start, settings)
    for name, value in limits.items():
        monkeypatch.setattr(ensembles, name, value)
    assert nodes_of(*grown(examples.repartition(5), start, settings)) == nodes_of(
        expected
    )


def test_block_cache_refresh_does_not_change_trees(spark, examples, start, monkeypatch):
    [expected], get_cached_rdds = (
        grown(examples, start, SMALL_TREE_SETTINGS),
        spark.sparkContext._jsc.getPersistentRDDs,
    )
    cached_before = set(get_cached_rdds())
    monkeypatch.setattr(ensembles, "_PASSES_PER_REFRESH", 4)
    assert nodes_of(*grown(examples, start, SMALL_TREE_SETTINGS)) == nodes_of(expected)
    assert set(get_cached_rdds()) <= cached_before


def test_partition_count_is_a_multiple_of_core_count(spark, examples):
    n_cores = spark.sparkContext.defaultParallelism
    repartitioned_df = ensembles._repartition_examples(
        examples, [ensembles._MOST_TASK_ROWS * n_cores + 1]
    )
    assert repartitioned_df.rdd.getNumPartitions() == 2 * n_cores


def test_trees_are_evaluated_only_on_rows_aggregated_in_each_pass(
    examples, start, monkeypatch
):
    table = examples.select(
        "fit", "rating", "row_hash", "genre_bits", *BASE_FEATURES
    ).toArrow()
    blocks = list(tree_blocks.pack(table.to_batches(), [start.coding], [False]))
    grower = TreeGrower(start, TreeSettings(2, 2))
    row_counts = []
    original_predict = tree_blocks.Tree.predict

    def spy_predict(tree, bins):
        row_counts.append(len(bins[0]))
        return original_predict(tree, bins)

    monkeypatch.setattr(tree_blocks.Tree, "predict", spy_predict)
    while not grower.is_done:
        request = grower.request(0)
        [(_, compressed)] = tree_blocks.histograms(blocks, {0: request})
        node_histograms = np.split(tree_blocks.expanded(compressed), len(request.nodes))
        grower.absorb(dict(zip(request.nodes, node_histograms)))
    assert row_counts[0] == N_ROWS and 0 < row_counts[1] <= N_ROWS / 2


def test_histograms_sent_to_driver_are_compressed(spark, examples, start):
    with counting_bytes(spark) as byte_counts:
        [ensemble] = grown(examples, start, TreeSettings(n_rounds=2))
    n_histograms = sum((tree.left > 0).sum() for tree in ensemble.trees) / 2
    assert (
        0
        < byte_counts["to_driver"]
        < n_histograms * 2 * 9 * tree_blocks.N_CODES * 8 / 4
    )


def test_splitting_wide_level_across_passes_preserves_predictions(
    examples, start, monkeypatch
):
    deep_settings = TreeSettings(n_rounds=1, max_depth=9)
    [expected] = grown(examples, start, deep_settings)
    monkeypatch.setattr(tree_growth, "_NODES_PER_PASS", 12)
    [actual] = grown(examples, start, deep_settings)
    assert len(actual.trees[0].left) > 256
    assert np.array_equal(
        score_examples(examples, actual)[2], score_examples(examples, expected)[2]
    )


def test_rows_are_sampled_independently_for_each_tree(examples, start, monkeypatch):
    sample_sizes = []
    original_absorb = TreeGrower.absorb

    def spy_absorb(grower, sums):
        sample_sizes.append(sums[0][:256].sum())
        original_absorb(grower, sums)

    monkeypatch.setattr(TreeGrower, "absorb", spy_absorb)
    # If rows with identical features were sampled together, a tree would get all of these or none.
    constant_features_df = examples.withColumns(
        dict.fromkeys(["genre_bits", *BASE_FEATURES], F.lit(1))
    )
    grown(constant_features_df, start, TreeSettings(5, 1, row_share=0.8))
    assert len(set(sample_sizes)) > 3 and sample_sizes == pytest.approx(
        [0.8 * N_ROWS] * 5, rel=0.05
    )


def test_evicted_cache_is_rebuilt_and_block_files_are_cleaned_up(
    spark, examples, start, monkeypatch
):
    [expected], original_absorb = (
        grown(examples, start, SMALL_TREE_SETTINGS),
        TreeGrower.absorb,
    )

    def evict_cache_and_absorb(grower, sums):
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        original_absorb(grower, sums)

    monkeypatch.setattr(TreeGrower, "absorb", evict_cache_and_absorb)
    assert nodes_of(*grown(examples, start, SMALL_TREE_SETTINGS)) == nodes_of(expected)
    remaining_names = files.list_names(spark, f"{get_checkpoint_dir(spark)}/reelfit")
    assert not [name for name in remaining_names if name.startswith("tree-blocks")]


def test_ensembles_round_trip_through_dataframe(spark, examples, start):
    originals = {
        "grown": grown(examples, start, SMALL_TREE_SETTINGS)[0],
        "bare": Ensemble(FeatureEncoding([[]], [])),
    }
    restored = ensembles.from_table(
        materialize(ensembles.ensembles_to_df(spark, originals))
    )
    for name, ensemble in originals.items():
        assert restored[name].coding == ensemble.coding
        assert nodes_of(restored[name]) == nodes_of(ensemble)


@pytest.mark.parametrize("share", [0, 0.1, 0.4])
def test_empty_histogram_cells_compress_to_under_one_bit_each(share):
    rng = np.random.default_rng(0)
    cells = tree_blocks.quantize(rng.normal(0, 3, 80_003)) * (
        rng.random(80_003) < share
    )
    compressed = tree_blocks.compress_histograms(cells)
    assert np.array_equal(tree_blocks.expanded(compressed), cells)
    assert len(compressed) < 4.9 * np.count_nonzero(cells) + len(cells) / 8
