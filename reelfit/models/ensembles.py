"""Gradient boosting of multiple tree ensembles in shared passes over their training examples.

Each tree level needs example counts and residual sums by node, feature and bin. A single Spark
aggregation computes them for all fits, so comparing 27 models takes as many jobs as fitting one.
Only these histograms are collected to the driver, where ``tree_growth`` selects the splits.

Examples are held in an RDD of blocks (see ``tree_blocks``) that is checkpointed to shared storage
and cached. Each pass applies any trees completed since the last cache refresh. The blocks are
re-cached with updated residuals every few passes and checkpointed less often, so recovering from
executor loss only requires rereading that executor's files and reapplying some trees.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise
from operator import add

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.functions.literals import typed_literal, create_small_df
from reelfit.models import tree_blocks
from reelfit.models.tree_blocks import (
    N_PLACES,
    FeatureEncoding,
    Ensemble,
    HistogramRequest,
    Tree,
)
from reelfit.models.tree_growth import TREE_TYPES, TreeGrower, TreeSettings
from reelfit.storage.arrays import ArrowBatches, StoredBlocks, to_block_rdd

cloudpickle.register_pickle_by_value(tree_blocks)

BASE_FEATURES = (
    "release_year",
    "review_year",
    "baseline",
    "movie_ratings",
    "b_movie",
    "user_ratings",
    "b_user",
)

_CODED = ("genre_bits", *BASE_FEATURES)
_PACKED = ("fit", "rating", "row_hash", *_CODED)
_ENSEMBLE = """name string, edges array<array<double>>, flag_bits array<int>,
    trees array<struct<feature array<smallint>, threshold array<smallint>, left array<int>,
        value array<double>, gain array<float>>>"""

# Cache refresh, checkpoint and progress intervals: 4, 20 and 10 rounds at the default depth.
_PASSES_PER_REFRESH = 24
_PASSES_PER_REWRITE = 120
_PASSES_PER_REPORT = 60

# At or above this many examples per core, reapplying a tree costs more than re-caching every round.
_MANY_CORE_ROWS = 500_000
_PASSES_PER_LARGE_REFRESH = 6

# Examples per task: enough to amortize task startup, but few enough to cache comfortably.
_FEWEST_TASK_ROWS = 200_000
_MOST_TASK_ROWS = 16_000_000

# Colocate a movie's examples in groups of about this size, so popular movies don't cause skew.
_ROWS_TOGETHER = 512

# With up to _DIRECT_TASKS tasks, histograms are collected directly to the driver. With more, they
# are first summed by a tree reduction that merges up to _FAN_IN into one at each shuffle.
_DIRECT_TASKS, _FAN_IN = 16, 256


@dataclass(frozen=True)
class FitSpec:
    """An initial ensemble (often empty), its tree settings and its number of training examples."""

    start: Ensemble
    settings: TreeSettings
    n_rows: int


def boost(
    examples: DataFrame | ArrowBatches,
    fits: Sequence[FitSpec],
    on_progress: Callable[[list[Ensemble]], object] = lambda ensembles: None,
) -> list[Ensemble]:
    """Train each fit up to its ``n_rounds``. Fits with no examples get no new trees.

    Each example has a ``fit`` index, a ``rating``, a ``row_hash`` for row subsampling,
    ``genre_bits`` and the ``BASE_FEATURES``. An optional ``movie_id`` makes passes faster.
    ``examples`` is a DataFrame, or batches like those returned by ``materialize_examples``.

    A fit's trees depend only on its own examples and settings. ``on_progress`` is called with all
    completed trees every few rounds and at the end of training.
    """
    growers = [TreeGrower(fit.start, fit.settings) for fit in fits]
    n_applied = [0] * len(fits)

    def get_active_growers() -> dict[int, TreeGrower]:
        return {
            i: grower
            for i, grower in enumerate(growers)
            if fits[i].n_rows and not grower.is_done
        }

    if not get_active_growers():
        return [fit.start for fit in fits]
    row_counts = [
        fit.n_rows if i in get_active_growers() else 0 for i, fit in enumerate(fits)
    ]
    spark = (
        examples.spark if isinstance(examples, ArrowBatches) else examples.sparkSession
    )
    block_cache = _BlockCache(spark, _packed(examples, fits, row_counts))
    is_large = (
        sum(row_counts) >= _MANY_CORE_ROWS * spark.sparkContext.defaultParallelism
    )
    n_passes = 0
    refresh_interval = _PASSES_PER_LARGE_REFRESH if is_large else _PASSES_PER_REFRESH
    try:
        while active := get_active_growers():
            should_checkpoint = n_passes % _PASSES_PER_REWRITE == 0
            if should_checkpoint or n_passes % refresh_interval == 0:
                pending = {
                    i: grower.trees_after(n_applied[i]) for i, grower in active.items()
                }
                block_cache.advance(pending, should_checkpoint)
                n_applied = [len(grower.ensemble.trees) for grower in growers]
            requests = {i: grower.request(n_applied[i]) for i, grower in active.items()}
            histograms = block_cache.histograms(requests)
            for i, grower in active.items():
                grower.absorb(histograms[i])
            n_passes += 1
            if n_passes % _PASSES_PER_REPORT == 0 or not get_active_growers():
                on_progress([grower.ensemble for grower in growers])
    finally:
        block_cache.release()
    return [grower.ensemble for grower in growers]


def materialize_examples(examples: DataFrame, settings: TreeSettings) -> ArrowBatches:
    """Store a single fit's examples as Arrow batches for cheap rereads. Requires ``movie_id``."""
    examples = examples.withColumns(
        build_hash_columns(F.col("movie_ratings"), [settings])
    )
    return ArrowBatches.stored(examples.select(*_PACKED, "place"), "examples")


def build_hash_columns(
    movie_ratings: Column, all_settings: Iterable[TreeSettings]
) -> dict[str, Column]:
    """Return the ``place`` (hash bucket) and ``row_hash`` columns that example batches need.

    ``row_hash`` is a constant zero unless at least one of the settings uses row subsampling.
    """
    uses_subsampling = any(settings.row_share < 1 for settings in all_settings)
    return {
        "place": F.pmod(_movie_hash(movie_ratings), N_PLACES).cast("int"),
        "row_hash": F.col("row_hash") if uses_subsampling else F.lit(0).cast("tinyint"),
    }


def prediction(ensemble: Ensemble) -> Column:
    """Return the ensemble's prediction column, computed from ``genre_bits`` and ``BASE_FEATURES``."""
    return F.arrow_udf(lambda *columns: ensemble.predict(*columns), "double")(*_CODED)


def rmse_per_round(
    examples: DataFrame | ArrowBatches,
    ensembles: Sequence[Ensemble],
    row_counts: Sequence[int],
) -> dict[tuple[int, int], float]:
    """Compute the RMSE by fit and number of trees in one pass, given each fit's row count."""
    encodings = [ensemble.coding for ensemble in ensembles]
    subsample_flags = [False] * len(ensembles)

    def compute_partition_errors(batches):
        encoded = tree_blocks.encode(batches, encodings, subsample_flags)
        return tree_blocks.compute_squared_errors(encoded, ensembles)

    sse_rdd = (
        ArrowBatches.of(examples, _PACKED)
        .rdd.mapPartitions(compute_partition_errors)
        .reduceByKey(add)
    )
    return {
        (fit_idx, n_trees): math.sqrt(sse / row_counts[fit_idx])
        for fit_idx, sse_per_round in sse_rdd.collect()
        for n_trees, sse in enumerate(sse_per_round if row_counts[fit_idx] else (), 1)
    }


def ensembles_to_df(
    spark: SparkSession, ensembles: Mapping[str, Ensemble]
) -> DataFrame:
    """Serialize named ensembles to a DataFrame with one row per ensemble."""
    rows = [
        (name, *encoding, [tree._asdict() for tree in trees])
        for name, (encoding, trees) in ensembles.items()
    ]
    return create_small_df(spark, rows, _ENSEMBLE)


def from_table(table: DataFrame) -> dict[str, Ensemble]:
    """Deserialize the output of ``ensembles_to_df`` into ensembles keyed by name."""
    return {
        row["name"]: Ensemble(
            FeatureEncoding(row["edges"], row["flag_bits"]),
            tuple(
                Tree(*map(np.array, tree.values(), TREE_TYPES)) for tree in row["trees"]
            ),
        )
        for row in table.toArrow().to_pylist()
    }


class _BlockCache:
    """Cache of the block RDD. Each version is unpersisted once the next one is materialized."""

    def __init__(self, spark: SparkSession, packed: RDD) -> None:
        self._spark, self._versions = spark, [packed]
        self._stored: StoredBlocks | None = None

    def advance(self, pending: Mapping[int, Ensemble], should_checkpoint: bool) -> None:
        """Keep only the fits in ``pending`` and subtract their trees' predictions from the residuals."""
        updated_rdd = self._versions[-1].mapPartitions(
            partial(tree_blocks.advance, pending=pending)
        )
        updated_rdd = updated_rdd.mapPartitions(tree_blocks.compacted)
        if should_checkpoint:
            checkpoint = StoredBlocks(self._spark, updated_rdd, "tree-blocks")
            self.release()
            self._stored, updated_rdd = checkpoint, checkpoint.read()
        self._versions.append(updated_rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER))

    def histograms(
        self, requests: Mapping[int, HistogramRequest]
    ) -> dict[int, dict[int, np.ndarray]]:
        """Aggregate the requested histograms over all blocks, keyed by fit and node."""
        hist_rdd = self._versions[-1].mapPartitions(
            partial(tree_blocks.histograms, requests=requests)
        )
        if self._stored.n_parts > _DIRECT_TASKS:
            hist_rdd = _reduce_by_shuffle(hist_rdd, len(requests))
        totals = defaultdict(float)
        for fit_idx, hist in hist_rdd.collect():
            totals[fit_idx] += tree_blocks.expanded(hist).reshape(
                len(requests[fit_idx].nodes), -1
            )
        self._uncache(n_kept=1)
        return {
            fit_idx: dict(zip(requests[fit_idx].nodes, hist))
            for fit_idx, hist in totals.items()
        }

    def release(self) -> None:
        """Unpersist all cached versions and free the checkpoint's disk space."""
        self._uncache(n_kept=0)
        if self._stored is not None:
            self._stored.close()

    def _uncache(self, n_kept: int) -> None:
        while len(self._versions) > n_kept:
            self._versions.pop(0).unpersist()


def _reduce_by_shuffle(hist_rdd: RDD, n_fits: int) -> RDD:
    n_tasks = n_partitions = hist_rdd.getNumPartitions()
    hist_rdd = hist_rdd.mapPartitionsWithIndex(
        lambda part_idx, records: (
            ((fit_idx, part_idx), hist) for fit_idx, hist in records
        )
    )
    while n_partitions > 1:
        n_partitions = math.ceil(n_partitions / _FAN_IN)
        keyed_rdd = hist_rdd.map(
            lambda kv, n=n_partitions: ((kv[0][0], kv[0][1] % n), kv[1])
        )
        hist_rdd = keyed_rdd.groupByKey(min(n_partitions * n_fits, n_tasks)).mapValues(
            tree_blocks.add_up
        )
    return hist_rdd.map(lambda kv: (kv[0][0], kv[1]))


def _packed(
    examples: DataFrame | ArrowBatches,
    fits: Sequence[FitSpec],
    row_counts: Sequence[int],
) -> RDD:
    """Build the block RDD for fits with a nonzero row count. Batches are encoded before shuffling."""
    encoding_kwargs = {
        "codings": [fit.start.coding for fit in fits],
        "draws_rows": [fit.settings.row_share < 1 for fit in fits],
    }
    if not isinstance(examples, ArrowBatches):
        return to_block_rdd(
            _repartition_examples(examples, row_counts),
            partial(tree_blocks.pack, **encoding_kwargs),
        )
    n_tasks = _choose_num_tasks(examples.spark, sum(row_counts))
    assign_to_tasks = partial(
        tree_blocks.deal,
        spans=_assign_task_ranges(fits, row_counts, n_tasks),
        **encoding_kwargs,
    )
    partitioned_rdd = examples.rdd.mapPartitions(assign_to_tasks).partitionBy(
        n_tasks, int
    )
    return partitioned_rdd.values().mapPartitions(tree_blocks.pack_encoded)


def _assign_task_ranges(
    fits: Sequence[FitSpec], row_counts: Sequence[int], n_tasks: int
) -> dict[int, tuple[float, float]]:
    """Assign a fractional (start, end) range of tasks to each fit with a nonzero row count.

    Fits of equal cost get consecutive ranges, so each task handles few fits and returns few
    histograms. Each cost group spans all tasks to keep the load balanced.
    """
    cost_groups, task_ranges = defaultdict(list), {}
    for i in np.flatnonzero(row_counts).tolist():
        settings = fits[i].settings
        n_levels = (settings.n_rounds - len(fits[i].start.trees)) * settings.max_depth
        # Row subsampling makes every pass more expensive, and a minimum gain stops most trees early.
        cost_groups[n_levels, settings.row_share < 1, settings.min_gain > 0].append(i)
    for group in cost_groups.values():
        offsets = np.cumsum([0, *(row_counts[i] for i in group)])
        task_ranges.update(
            zip(group, pairwise((offsets / offsets[-1] * n_tasks).tolist()))
        )
    return task_ranges


def _repartition_examples(examples: DataFrame, row_counts: Sequence[int]) -> DataFrame:
    """Repartition the examples evenly, dropping fits whose row count is zero.

    Fits are laid out consecutively, so each task handles few fits and returns few histograms.
    """
    n_rows = max(sum(row_counts), 1)
    n_tasks = _choose_num_tasks(examples.sparkSession, n_rows)
    offset = _lookup_by_fit(accumulate(row_counts, initial=0))
    row_count = _lookup_by_fit(row_counts)
    partition_hash = F.col("row_hash")
    if "movie_id" in examples.columns:
        partition_hash = _movie_hash(F.col("movie_ratings"))
    task_id = (offset + F.pmod(partition_hash, row_count)) / n_rows * n_tasks
    assigned_df = examples.filter(row_count > 0).select(
        *_PACKED, task_id.cast("int").alias("task")
    )
    return assigned_df.repartitionById(n_tasks, F.col("task")).drop("task")


def _choose_num_tasks(spark: SparkSession, n_rows: int) -> int:
    """Choose a task count, using full waves when tasks outnumber cores to avoid idle cores."""
    n_cores = spark.sparkContext.defaultParallelism
    min_tasks = math.ceil(n_rows / _MOST_TASK_ROWS)
    max_tasks = max(math.ceil(n_rows / _FEWEST_TASK_ROWS), min_tasks)
    return min(math.ceil(min_tasks / n_cores) * n_cores, max_tasks)


def _movie_hash(movie_ratings: Column) -> Column:
    """Return a salted hash that colocates a movie's examples, producing long runs in the blocks."""
    n_salts = F.greatest(F.ceil(movie_ratings / _ROWS_TOGETHER), F.lit(1))
    return F.xxhash64("movie_id", F.pmod("row_hash", n_salts))


def _lookup_by_fit(values: Iterable[int]) -> Column:
    return typed_literal(list(values), "array<bigint>")[F.col("fit")]
