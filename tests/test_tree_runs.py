"""Tests for tree training blocks, which store movie features once per run of examples."""

import pickle
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelfit.models import ensembles, tree_blocks
from reelfit.models.binning import compute_bin_edges
from reelfit.models.ensembles import BASE_FEATURES, FitSpec, boost
from reelfit.models.tree_blocks import BLOCK_ROWS, N_CODES, FeatureEncoding, Ensemble
from reelfit.models.tree_growth import TreeGrower, TreeSettings
from tests.support import counting_bytes

INITIAL_ENSEMBLE = Ensemble(
    FeatureEncoding(
        [np.linspace(0, 1, 200).tolist()] * len(BASE_FEATURES), list(range(18))
    )
)


def make_synthetic_examples(n_rows: int, n_movies: int) -> pa.Table:
    rng = np.random.default_rng(0)
    movie_ids = rng.integers(n_movies, size=n_rows)
    columns = {
        "fit": np.zeros(n_rows, np.int32),
        "rating": rng.integers(1, 11, n_rows) / 2,
        "row_hash": rng.integers(-(1 << 62), 1 << 62, n_rows),
        "genre_bits": pa.array(
            rng.integers(1 << 18, size=n_movies)[movie_ids], mask=movie_ids % 9 == 8
        ),
    }
    for name in BASE_FEATURES:
        is_movie_feature = name in ("release_year", "movie_ratings", "b_movie")
        columns[name] = (
            rng.random(n_movies)[movie_ids] if is_movie_feature else rng.random(n_rows)
        )
    return pa.table(columns)


def test_movie_features_are_stored_once():
    rows = make_synthetic_examples(2 * BLOCK_ROWS + 5, 2000)
    blocks = list(
        tree_blocks.pack(rows.to_batches(10_000), [INITIAL_ENSEMBLE.coding], [False])
    )
    assert len(pickle.dumps(blocks)) < 12.5 * len(rows)


@pytest.mark.parametrize("row_share", [1.0, 0.6, 1e-9])
@pytest.mark.parametrize("n_movies", [1, 256, 1_000_000])
def test_run_histograms_match_per_example_histograms(n_movies, row_share):
    rows = make_synthetic_examples(BLOCK_ROWS + 5, n_movies)
    blocks = list(
        tree_blocks.pack(rows.to_batches(10_000), [INITIAL_ENSEMBLE.coding], [True])
    )
    codes = INITIAL_ENSEMBLE.coding.encode(*rows.columns[3:])
    hashes = rows["row_hash"].to_numpy()
    bins = INITIAL_ENSEMBLE.coding.bins(codes)
    grower = TreeGrower(INITIAL_ENSEMBLE, TreeSettings(2, 4, row_share=row_share))
    while not grower.is_done:
        request = grower.request(0)
        [(_, sums)] = tree_blocks.histograms(blocks, {0: request})
        node_histograms = dict(
            zip(request.nodes, np.split(tree_blocks.expanded(sums), len(request.nodes)))
        )
        residuals = rows["rating"].to_numpy() - sum(
            t.predict(bins) for t in request.pending.trees
        )
        nodes = request.tree.route(
            bins, np.arange(len(request.tree.left), dtype=np.uint8)
        )
        is_sampled = (
            tree_blocks._hash_to_uniform(hashes.view(np.uint64), request.draw_key)
            < row_share
        )
        for node, histogram in node_histograms.items():
            in_node = is_sampled & (nodes == node)
            weights = None, residuals[in_node]
            expected = [
                np.bincount(row[in_node], weight, N_CODES)
                for weight in weights
                for row in codes
            ]
            assert np.array_equal(histogram, np.concatenate(expected))
        grower.absorb(node_histograms)


def test_repartition_colocates_each_movie_unless_skewed(spark, monkeypatch):
    monkeypatch.setattr(ensembles, "_MOST_TASK_ROWS", 50_000)
    is_hot_key = F.col("id") < 100_000
    examples = spark.range(200_000).withColumns(
        dict.fromkeys(["fit", "rating", *BASE_FEATURES], F.lit(0))
        | dict.fromkeys(
            ["movie_id", "genre_bits"], F.when(~is_hot_key, F.col("id") % 2000)
        )
        | {
            "row_hash": F.xxhash64("id"),
            "movie_ratings": F.when(is_hot_key, 1e5).otherwise(50.0),
        }
    )
    repartitioned = ensembles._repartition_examples(examples, [200_000])
    assignments = repartitioned.select(
        "genre_bits", F.spark_partition_id().alias("task")
    ).toPandas()
    partition_sizes = assignments.groupby("task").size()
    assert len(partition_sizes) == 4 and partition_sizes.max() < 65_000
    assert assignments.groupby("genre_bits")["task"].nunique().max() == 1


def test_histogram_passes_have_no_pending_trees_at_default_depth(spark, monkeypatch):
    n_pending = []
    original_histograms = ensembles._BlockCache.histograms

    def spy_histograms(cache, requests):
        n_pending.append(len(requests[0].pending.trees))
        return original_histograms(cache, requests)

    monkeypatch.setattr(ensembles._BlockCache, "histograms", spy_histograms)
    monkeypatch.setattr(ensembles, "_MANY_CORE_ROWS", 0)
    boost(
        spark.createDataFrame(make_synthetic_examples(500, 20)),
        [FitSpec(INITIAL_ENSEMBLE, TreeSettings(3), 500)],
    )
    assert n_pending == [0] * 18


def test_small_dataset_is_not_recached_every_round(spark, monkeypatch):
    n_applied = []
    original_advance = ensembles._BlockCache.advance

    def spy_advance(cache, pending, rewrites):
        n_applied.append(len(pending[0].trees))
        original_advance(cache, pending, rewrites)

    monkeypatch.setattr(ensembles._BlockCache, "advance", spy_advance)
    boost(
        spark.createDataFrame(make_synthetic_examples(500, 20)),
        [FitSpec(INITIAL_ENSEMBLE, TreeSettings(5), 500)],
    )
    assert n_applied == [0, 4]


def test_rmse_per_round_does_not_shuffle_examples(spark):
    examples = spark.createDataFrame(make_synthetic_examples(20_000, 20))
    [ensemble] = boost(
        examples, [FitSpec(INITIAL_ENSEMBLE, TreeSettings(1, 1), 20_000)]
    )
    with counting_bytes(spark) as byte_counts:
        scores = ensembles.rmse_per_round(examples, [ensemble], [20_000])
    squared_error = (F.col("rating") - ensembles.prediction(ensemble)) ** 2
    assert scores == {
        (0, 1): pytest.approx(examples.agg(F.sqrt(F.avg(squared_error))).first()[0])
    }
    assert byte_counts["shuffled"] < 20_000


def build_full_tree(depth: int, features: list[int]) -> tree_blocks.Tree:
    nodes = np.arange(2 ** (depth + 1) - 1)
    rng = np.random.default_rng(1)
    left = np.where(nodes < len(nodes) // 2, 2 * nodes + 1, 0)
    splits = rng.choice(features, len(nodes)), rng.integers(1, 200, len(nodes))
    return tree_blocks.Tree(*splits, left, nodes * 16.0, np.zeros(len(nodes)))


def test_block_skips_empty_branches_of_movie_splits(monkeypatch):
    rows = make_synthetic_examples(8 * BLOCK_ROWS, 5000)
    tree = build_full_tree(6, [0, 3, 4])
    blocks = list(
        tree_blocks.pack(rows.to_batches(), [INITIAL_ENSEMBLE.coding], [False])
    )
    visited, visit = [], tree_blocks._labels_below
    monkeypatch.setattr(
        tree_blocks,
        "_labels_below",
        lambda *args: visited.append(args[0]) or visit(*args),
    )
    list(tree_blocks.advance(blocks, {0: INITIAL_ENSEMBLE._replace(trees=(tree,))}))
    assert len(blocks) == 8 and len(visited) < len(blocks) * len(tree.left) / 3


@pytest.mark.parametrize("depth", [0, 6, 7, 9])
def test_block_routing_matches_naive_tree_traversal(depth):
    rows = make_synthetic_examples(3 * BLOCK_ROWS, 500)
    tree = build_full_tree(depth, list(range(7)))
    codes = INITIAL_ENSEMBLE.coding.encode(*rows.columns[3:])
    node = np.zeros(len(rows), int)
    for _ in range(depth):
        bins = codes[tree.feature[node], np.arange(len(rows))]
        node = tree.left[node] + (bins > tree.threshold[node])
    blocks = tree_blocks.pack(rows.to_batches(), [INITIAL_ENSEMBLE.coding], [False])
    updated_blocks = tree_blocks.advance(
        blocks, {0: INITIAL_ENSEMBLE._replace(trees=(tree,))}
    )
    actual = np.sort(
        np.concatenate([residuals for _, _, residuals, _ in updated_blocks])
    )
    assert np.array_equal(actual, np.sort(rows["rating"].to_numpy() - tree.value[node]))


@pytest.mark.parametrize("row_share", [1.0, 0.8])
def test_materialized_examples_give_same_trees_with_half_the_shuffle(
    spark, monkeypatch, row_share
):
    monkeypatch.setattr(ensembles, "_MOST_TASK_ROWS", 8000)
    df = spark.createDataFrame(make_synthetic_examples(20_000, 2000))
    df = df.withColumn("movie_id", F.xxhash64("b_movie"))
    fit = FitSpec(INITIAL_ENSEMBLE, TreeSettings(1, 3, row_share=row_share), 20_000)
    results = []
    for examples in df, ensembles.materialize_examples(df, fit.settings):
        with counting_bytes(spark) as byte_counts:
            [(_, [tree])] = boost(examples, [fit])
        results.append((np.array(tree), byte_counts["shuffled"]))
    (expected, raw_bytes), (tree, encoded_bytes) = results
    assert np.array_equal(tree, expected) and 0 < encoded_bytes < raw_bytes / 2


def test_only_bin_edges_are_collected_to_driver(spark):
    df = spark.range(100_000).selectExpr("0 AS fit", "sinh(id / 4096D) AS spread")
    with counting_bytes(spark) as byte_counts:
        [[edges]] = compute_bin_edges(df, ["spread"], [3])
    assert (
        edges == pytest.approx([np.sinh(49_999.5 / 4096)])
        and byte_counts["to_driver"] < 200_000
    )


def count_examples_by_fit_and_task(
    all_settings: list[TreeSettings], n_tasks: int
) -> np.ndarray:
    n_rows, n_fits = 1024, len(all_settings)
    partition_keys = pa.array(
        range(0, tree_blocks.N_PLACES, tree_blocks.N_PLACES // n_rows)
    )
    [batch] = (
        make_synthetic_examples(n_rows, 20)
        .append_column("place", partition_keys)
        .to_batches()
    )
    batches = [
        batch.set_column(0, "fit", pa.array([fit] * n_rows)) for fit in range(n_fits)
    ]
    fits = [FitSpec(INITIAL_ENSEMBLE, settings, n_rows) for settings in all_settings]
    task_ranges = ensembles._assign_task_ranges(fits, [n_rows] * n_fits, n_tasks)
    counts = np.zeros((n_fits, n_tasks))
    assigned_blocks = tree_blocks.deal(
        batches, [INITIAL_ENSEMBLE.coding] * n_fits, [False] * n_fits, task_ranges
    )
    for task, (fit, _, ratings, _) in assigned_blocks:
        counts[fit, task] += len(ratings)
    return counts


def test_no_task_is_idle_after_shallow_fits_finish():
    deep = TreeSettings()
    shallow = TreeSettings(max_depth=3)
    counts = count_examples_by_fit_and_task([deep, deep, shallow, shallow], n_tasks=4)
    assert counts.tolist() == [[512, 512, 0, 0], [0, 0, 512, 512]] * 2


def test_subsampled_or_early_stopping_fits_span_all_tasks():
    all_settings = [
        TreeSettings(),
        TreeSettings(min_gain=0.001),
        TreeSettings(row_share=0.8),
    ]
    assert (
        count_examples_by_fit_and_task(all_settings, n_tasks=4).tolist()
        == [[256] * 4] * 3
    )


def test_large_partition_is_sorted_in_chunks(monkeypatch):
    monkeypatch.setattr(tree_blocks, "_MOST_SORTED_ROWS", 1000)
    rows = make_synthetic_examples(2500, 20)
    blocks = list(
        tree_blocks.pack(rows.to_batches(500), [INITIAL_ENSEMBLE.coding], [True])
    )
    assert [len(ratings) for _, _, ratings, _ in blocks] == [1000, 1000, 500]
    hashes = np.concatenate([hashes for *_, hashes in blocks]).view(np.int64)
    assert sorted(hashes) == sorted(rows["row_hash"].to_pylist())


def test_twelve_million_examples_per_core_use_one_task_per_core(spark):
    n_cores = spark.sparkContext.defaultParallelism
    assert ensembles._choose_num_tasks(spark, 12_000_000 * n_cores) == n_cores


def count_additions_per_example(
    monkeypatch, tree: tree_blocks.Tree, nodes: list[int]
) -> float:
    rows = make_synthetic_examples(BLOCK_ROWS, 50)
    n_added = []
    original_add = np.add
    blocks = list(
        tree_blocks.pack(rows.to_batches(), [INITIAL_ENSEMBLE.coding], [False])
    )

    def spy_add_at(sums, indices, weights):
        n_added.append(len(indices))
        original_add.at(sums, indices, weights)

    mock_add = SimpleNamespace(at=spy_add_at, reduceat=original_add.reduceat)
    monkeypatch.setattr(
        tree_blocks, "np", SimpleNamespace(**vars(np) | {"add": mock_add})
    )
    list(
        tree_blocks.histograms(
            blocks,
            {0: tree_blocks.HistogramRequest(INITIAL_ENSEMBLE, tree, nodes, 1.0, 0)},
        )
    )
    return sum(n_added) / len(rows)


def test_root_histogram_accumulates_two_features_per_addition(monkeypatch):
    assert (
        2
        <= count_additions_per_example(monkeypatch, build_full_tree(0, [0]), [0])
        < 2.1
    )


def test_user_splits_do_not_multiply_movie_feature_additions(monkeypatch):
    tree = build_full_tree(3, [1, 5, 6])
    leaves = list(range(7, 15))
    assert 5 <= count_additions_per_example(monkeypatch, tree, leaves) < 5.1


def test_block_skips_empty_branches_of_user_splits(monkeypatch):
    rows = make_synthetic_examples(1000, 20)
    tree = build_full_tree(6, [5, 6])
    tree = tree._replace(threshold=np.zeros_like(tree.threshold))
    blocks = list(
        tree_blocks.pack(rows.to_batches(), [INITIAL_ENSEMBLE.coding], [False])
    )
    visited, visit = [], tree_blocks._labels_below
    monkeypatch.setattr(
        tree_blocks,
        "_labels_below",
        lambda *args: visited.append(args[0]) or visit(*args),
    )
    list(tree_blocks.advance(blocks, {0: INITIAL_ENSEMBLE._replace(trees=(tree,))}))
    assert visited == [0, 2, 6, 14, 30, 62, 126]


@pytest.mark.parametrize(
    "extreme", [-128, 127, -(2.0**-32), 128, -128.5, 1e30, np.inf, np.nan]
)
def test_residual_compaction_is_lossless(extreme):
    rows = make_synthetic_examples(1000, 20)
    [(fit, runs, _, hashes)] = tree_blocks.pack(
        rows.to_batches(), [INITIAL_ENSEMBLE.coding], [False]
    )
    residuals = tree_blocks.quantize(
        np.append(np.random.default_rng(0).normal(0, 9, 999), extreme)
    )
    blocks = tree_blocks.compacted([(fit, runs, residuals, hashes)])
    [(_, _, actual, _)] = tree_blocks.advance(blocks, {fit: INITIAL_ENSEMBLE})
    assert np.array_equal(actual, residuals, equal_nan=True)


def test_histogram_pass_reads_under_ten_bytes_per_example(spark, monkeypatch):
    n_bytes = []
    original_histograms = ensembles._BlockCache.histograms

    def spy_histograms(cache, requests):
        n_bytes.append(len(pickle.dumps(cache._versions[-1].collect())))
        return original_histograms(cache, requests)

    monkeypatch.setattr(ensembles._BlockCache, "histograms", spy_histograms)
    examples = spark.createDataFrame(make_synthetic_examples(20_000, 20))
    boost(examples, [FitSpec(INITIAL_ENSEMBLE, TreeSettings(1, 1), 20_000)])
    assert 0 < max(n_bytes) < 10 * 20_000
