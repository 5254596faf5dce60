"""Approximately equal-frequency binning of tree features, computed from all training rows.

Sampled bin edges would make the model depend on data partitioning, and therefore on cluster size.
Instead, a single pass builds a histogram of all rows on a fixed, fine-grained grid, and the edges
are selected from the grid's cell boundaries.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from reelfit.storage.arrays import ArrowBatches

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The grid is uniform in asinh(value). It resolves consecutive years and effects 0.0003 stars apart.
_CELLS_PER_UNIT = 4096

# Infinite values are clipped to a cell just beyond that of the largest finite value.
_MAX_CELL = 711 * _CELLS_PER_UNIT

# Sparse histogram: grid cell indices in ascending order, and the number of values in each cell.
_CellCounts = tuple[np.ndarray, np.ndarray]


def compute_bin_edges(
    examples: DataFrame | ArrowBatches, names: Sequence[str], max_bins: Sequence[int]
) -> list[list[list[float]]]:
    """Return ascending bin edges for each ``fit`` and each column in ``names``.

    One of each fit's ``max_bins`` is reserved for nulls. Only the edges are collected to the driver.
    """
    edges = (
        ArrowBatches.of(examples, ["fit", *names])
        .rdd.mapPartitions(partial(_count_cells, names=names))
        .reduceByKey(_added)
        .map(
            lambda kv: (
                kv[0],
                _edges_from_counts(*kv[1], max_bins[kv[0] // len(names)] - 1),
            )
        )
        .collectAsMap()
    )
    return [
        [
            edges.get(key, [])
            for key in range(fit_idx * len(names), (fit_idx + 1) * len(names))
        ]
        for fit_idx in range(len(max_bins))
    ]


def _count_cells(
    batches: Iterable[pa.RecordBatch], names: Sequence[str]
) -> Iterator[tuple[int, _CellCounts]]:
    """Yield a partition's cell counts, keyed by the flattened (fit, column) index."""
    counts_by_key = {}
    for batch in batches:
        fit_indices = batch["fit"].unique().to_pylist()
        for fit_idx in fit_indices:
            fit_batch = (
                batch
                if len(fit_indices) == 1
                else batch.filter(batch["fit"].to_numpy() == fit_idx)
            )
            for key, name in enumerate(names, fit_idx * len(names)):
                values = (
                    fit_batch[name]
                    .to_numpy(zero_copy_only=False)
                    .astype(float, copy=False)
                )
                cells = np.rint(np.arcsinh(values[~np.isnan(values)]) * _CELLS_PER_UNIT)
                if len(cells):
                    counts = _counted(cells.clip(-_MAX_CELL, _MAX_CELL).astype(np.intp))
                    counts_by_key[key] = (
                        _added(counts_by_key[key], counts)
                        if key in counts_by_key
                        else counts
                    )
    yield from counts_by_key.items()


def _added(*parts: _CellCounts) -> _CellCounts:
    return _counted(*map(np.concatenate, zip(*parts)))


def _counted(cells: np.ndarray, weights: np.ndarray | None = None) -> _CellCounts:
    min_cell = cells.min()
    counts = np.bincount(cells - min_cell, weights)
    nonzero_idx = np.flatnonzero(counts > 0)
    return nonzero_idx + min_cell, counts[nonzero_idx]


def _edges_from_counts(
    cells: np.ndarray, weights: np.ndarray, n_bins: int
) -> list[float]:
    """Return the grid boundaries midway between each bin's last cell and the next bin's first."""
    bin_ends = np.arange(len(cells))
    if len(cells) > n_bins:
        cum_weights = np.cumsum(weights)
        bin_ends = np.unique(
            np.searchsorted(
                cum_weights, np.arange(1, n_bins) / n_bins * cum_weights[-1]
            )
        )
    bin_ends = bin_ends[bin_ends < len(cells) - 1]
    return np.sinh(
        ((cells[bin_ends] + cells[bin_ends + 1]) // 2 + 0.5) / _CELLS_PER_UNIT
    ).tolist()
