"""NumPy routines that compute the similarities between two blocks of movies.

This module imports nothing from the package, so it can be pickled by value and run on executors
where the package isn't installed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Movies are processed in chunks of about this many products. The movies per chunk are capped so
# that a product's two movie indices and its position fit into one 64-bit integer.
_PRODUCTS_PER_RUN = 1 << 16
_MOVIES_PER_RUN = 1 << 12

# Pairs outside the top k of both their movies are pruned once this many are buffered.
_PAIRS_BEFORE_PRUNING = 1 << 21


class _Block(NamedTuple):
    """All entries of a set of movies, sorted by user. ``movie`` indexes ``ids`` and ``apart``."""

    no: int
    users: np.ndarray
    sizes: np.ndarray
    movie: np.ndarray
    weight: np.ndarray
    ids: np.ndarray
    apart: np.ndarray


class _Pairs(NamedTuple):
    movie_id: np.ndarray
    neighbor_id: np.ndarray
    n_shared: np.ndarray
    similarity: np.ndarray

    def take(self, rows: np.ndarray) -> _Pairs:
        return _Pairs(*(values[rows] for values in self))

    def mirrored(self) -> _Pairs:
        return self._replace(movie_id=self.neighbor_id, neighbor_id=self.movie_id)


def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Build a block from ``block``, ``user_id``, ``movie_id``, ``weight`` and heavy-user weights."""
    if batches := [batch for batch in batches if len(batch)]:
        columns = (
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        )
        block_ids, user_ids, movie_ids, weight, *heavy_cols = columns
        ids, first_idx, movie_idx = np.unique(
            movie_ids, return_index=True, return_inverse=True
        )
        heavy_weights = np.array([values[first_idx] for values in heavy_cols]).reshape(
            len(heavy_cols), len(ids)
        )
        order, (users, sizes) = np.argsort(user_ids), np.unique(
            user_ids, return_counts=True
        )
        sizes = sizes.astype(np.int32)
        movie_idx = movie_idx.astype(np.int32)
        yield int(block_ids[0]), users, sizes, movie_idx[order], weight[
            order
        ], ids, heavy_weights


def best_pairs(
    blocks: Iterable[tuple], k: int, min_shared: int, decimals: int
) -> pa.Table:
    """For each movie in either of two blocks, return its top ``k`` neighbours in the other."""
    own, other = map(_Block._make, blocks)
    buffer = [_Pairs(own.ids[:0], own.ids[:0], np.zeros(0, np.int64), np.zeros(0))]
    n_buffered = 0
    max_buffered = _PAIRS_BEFORE_PRUNING
    for pairs in _find_qualifying_pairs(own, other, min_shared):
        is_positive = pairs.similarity.round(decimals) > 0
        buffer.append(pairs.take(is_positive & (pairs.movie_id != pairs.neighbor_id)))
        n_buffered += len(buffer[-1].movie_id)
        if n_buffered > max_buffered:
            pairs = _concat_pairs(buffer)
            rows = np.union1d(
                _best(pairs, k, decimals), _best(pairs.mirrored(), k, decimals)
            )
            buffer = [pairs.take(rows)]
            n_buffered = len(rows)
            max_buffered = max(max_buffered, 2 * len(rows))
    pairs = _concat_pairs(buffer)
    sides = [pairs] if own.no == other.no else [pairs, pairs.mirrored()]
    return pa.table(
        _concat_pairs([side.take(_best(side, k, decimals)) for side in sides])._asdict()
    )


def _find_qualifying_pairs(
    own: _Block, other: _Block, min_shared: int
) -> Iterator[_Pairs]:
    """Yield the pairs with enough shared users. Most have too few, and are never multiplied."""
    user_idx = np.searchsorted(other.users, own.users) % len(other.users)
    sizes = np.repeat(
        other.sizes[user_idx] * (other.users[user_idx] == own.users), own.sizes
    )
    starts = np.repeat(_start_offsets(other.sizes)[user_idx], own.sizes)
    own_idx = np.flatnonzero(sizes)
    movie_idx, order = _sort_with_indices(own.movie[own_idx].astype(np.int64))
    own_idx = own_idx[order]
    sizes = sizes[own_idx]
    starts = starts[own_idx]
    weight = own.weight[own_idx]

    movie_starts = np.flatnonzero(np.diff(movie_idx, prepend=-1))
    chunk_ids = (
        _start_offsets(sizes)[movie_starts] // _PRODUCTS_PER_RUN
        + movie_idx[movie_starts] // _MOVIES_PER_RUN
    )
    chunk_starts = movie_starts[np.diff(chunk_ids, prepend=-1) > 0]
    for chunk in (
        slice(*bounds) for bounds in pairwise([*chunk_starts, len(movie_idx)])
    ):
        counts = sizes[chunk]
        first_movie = movie_idx[chunk.start]
        other_idx = _concat_ranges(starts[chunk], counts)
        keys = (
            np.repeat((movie_idx[chunk] - first_movie) * len(other.ids), counts)
            + other.movie[other_idx]
        )
        keys, order = _sort_with_indices(keys)
        key_starts, key_counts = _find_frequent_keys(
            keys, max(min_shared - len(own.apart), 1)
        )
        selected = order[_concat_ranges(key_starts, key_counts)]
        products = (
            np.repeat(weight[chunk], counts)[selected]
            * other.weight[other_idx[selected]]
        )
        left, right = np.divmod(
            keys[key_starts] + first_movie * len(other.ids), len(other.ids)
        )
        heavy_products = own.apart[:, left] * other.apart[:, right]
        n_shared = key_counts + (~np.isnan(heavy_products)).sum(axis=0)
        similarity = np.add.reduceat(products, _start_offsets(key_counts)) + np.nansum(
            heavy_products, axis=0
        )
        pairs = _Pairs(own.ids[left], other.ids[right], n_shared, similarity)
        yield pairs.take(n_shared >= min_shared)


def _find_frequent_keys(
    keys: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index and count of each sorted key with at least ``min_count`` occurrences."""
    shifted = keys[min_count - 1 :]
    matches = np.flatnonzero(keys[: len(shifted)] == shifted)
    group_starts = np.flatnonzero(np.diff(keys[matches], prepend=-1))
    return (
        matches[group_starts],
        np.diff(group_starts, append=len(matches)) + min_count - 1,
    )


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices.

    Packing the indices into the low bits and sorting is several times faster than ``argsort``.
    """
    n_bits = len(keys).bit_length()
    packed = np.sort(keys << n_bits | np.arange(len(keys)))
    return packed >> n_bits, packed & (1 << n_bits) - 1


def _start_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.repeat(starts - _start_offsets(sizes), sizes) + np.arange(sizes.sum())


def _concat_pairs(parts: list[_Pairs]) -> _Pairs:
    return _Pairs(*map(np.concatenate, zip(*parts)))


def _best(pairs: _Pairs, k: int, decimals: int) -> np.ndarray:
    """Return the indices of each movie's top ``k`` pairs."""
    order = np.lexsort(
        (pairs.neighbor_id, -pairs.similarity.round(decimals), pairs.movie_id)
    )
    movie_ids = pairs.movie_id[order]
    return order[np.arange(len(order)) - np.searchsorted(movie_ids, movie_ids) < k]
