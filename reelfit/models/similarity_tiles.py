"""NumPy routines that compute the dot products for one tile of the similarity join.

This module imports nothing from the package, so it can be pickled by value and run on executors
where the package isn't installed.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# A tile's movies are processed in chunks of about this many products.
_PRODUCTS_PER_RUN = 1 << 17


class _CellLists(NamedTuple):
    """Flattened lists of matrix entries. ``movie`` indexes ``ids`` and ``apart``."""

    sizes: np.ndarray
    movie: np.ndarray
    weight: np.ndarray
    ids: np.ndarray
    apart: np.ndarray


def compute_neighbor_sums(
    tile: pa.Table, k: int, min_shared: int, decimals: int
) -> pa.Table:
    """Count and sum the products per movie pair, for regular (``listed``) and heavy (``apart``) users.

    A tile that holds all raters of its movies returns only each movie's top ``k`` neighbours.
    """
    own = _unpacked(tile["own"])
    others = _unpacked(tile["others"])
    order = np.argsort(own.movie, kind="stable")
    movie_idx = own.movie[order]
    weight = own.weight[order]
    row_idx = np.repeat(np.arange(len(tile)), own.sizes)[order]
    sizes = others.sizes[row_idx]
    starts = (np.cumsum(others.sizes) - others.sizes)[row_idx]

    movie_starts = np.flatnonzero(np.diff(movie_idx, prepend=-1))
    chunk_ids = (np.cumsum(sizes) - sizes)[movie_starts] // _PRODUCTS_PER_RUN
    chunk_starts = movie_starts[np.diff(chunk_ids, prepend=-1) > 0]
    parts = []
    for chunk in (
        slice(*bounds) for bounds in pairwise([*chunk_starts, len(movie_idx)])
    ):
        counts = sizes[chunk]
        other_idx = np.repeat(
            starts[chunk] - (np.cumsum(counts) - counts), counts
        ) + np.arange(counts.sum())
        keys = (
            np.repeat(movie_idx[chunk], counts) * len(others.ids)
            + others.movie[other_idx]
        )
        sums = _sum_by_pair(
            keys,
            np.repeat(weight[chunk], counts) * others.weight[other_idx],
            own,
            others,
        )
        is_complete = tile["piece"][0].as_py() < 0
        is_candidate = sums["movie_id"] != sums["neighbor_id"]
        selected = (
            _best(sums, is_candidate, k, min_shared, decimals)
            if is_complete
            else is_candidate
        )
        parts.append(
            pa.table({name: values[selected] for name, values in sums.items()})
        )
    return pa.concat_tables(parts).combine_chunks()


def _unpacked(lists: pa.ChunkedArray) -> _CellLists:
    fields = lists.combine_chunks().flatten()
    movie_ids, weight, *heavy_cols = (field.flatten().to_numpy() for field in fields)
    ids, first_idx, movie_idx = np.unique(
        movie_ids, return_index=True, return_inverse=True
    )
    heavy_weights = np.array([values[first_idx] for values in heavy_cols]).reshape(
        len(heavy_cols), len(ids)
    )
    return _CellLists(
        fields[0].value_lengths().to_numpy(), movie_idx, weight, ids, heavy_weights
    )


def _sum_by_pair(
    keys: np.ndarray, products: np.ndarray, own: _CellLists, others: _CellLists
) -> dict[str, np.ndarray]:
    encoded = pa.array(keys).dictionary_encode()
    pair_idx = encoded.indices.to_numpy()
    movie_idx, neighbor_idx = np.divmod(encoded.dictionary.to_numpy(), len(others.ids))
    heavy_products = own.apart[:, movie_idx] * others.apart[:, neighbor_idx]
    return {
        "movie_id": own.ids[movie_idx],
        "neighbor_id": others.ids[neighbor_idx],
        "n_listed": np.bincount(pair_idx),
        "listed": np.bincount(pair_idx, products),
        "n_apart": (~np.isnan(heavy_products)).sum(axis=0),
        "apart": np.nansum(heavy_products, axis=0),
    }


def _best(
    sums: dict[str, np.ndarray],
    is_candidate: np.ndarray,
    k: int,
    min_shared: int,
    decimals: int,
) -> np.ndarray:
    """Return the indices of each movie's top ``k`` pairs."""
    similarity = np.round(sums["listed"] + sums["apart"], decimals)
    qualifies = (sums["n_listed"] + sums["n_apart"] >= min_shared) & (similarity > 0)
    rows = np.flatnonzero(is_candidate & qualifies)
    rows = rows[
        np.lexsort(
            (sums["neighbor_id"][rows], -similarity[rows], sums["movie_id"][rows])
        )
    ]
    movie_ids = sums["movie_id"][rows]
    return rows[np.arange(len(rows)) - np.searchsorted(movie_ids, movie_ids) < k]
