"""Executor-side ALS routines that solve the latent factors of one block of users or movies.

Each block returns its partial sums of the hot keys' normal equations, and the few hot-key factors
are sent in the task closure. Everything this module imports from the package is pickled by value,
so executors don't need the package installed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np

from reelfit.operators.tile_arrays import Piece, joined, values_of


def place(
    pieces: Iterable[Piece], hot_others: Piece, hot_ids: np.ndarray, shrinkage: float
) -> Iterator[Piece]:
    """Solve a block's factors from its own pieces and the other side's factors, in any order.

    The result includes a ``summary``: the explained error, the factors' sum of squares, and the
    block's partial sums of the hot keys' normal equations.
    """
    rank = len(hot_others["values"])
    keys = None
    sums = None
    for piece in joined(chain([hot_others], pieces)):
        if piece["kind"] == "keys":
            keys = piece
        else:
            sums = np.zeros((rank, rank + 1, piece["n_keys"])) if sums is None else sums
            _accumulate_tile(sums, piece)
    if keys is None:
        return
    ids = keys["ids"]
    is_hot = np.isin(keys["ids"], hot_ids)
    sums = np.zeros((rank, rank + 1, len(ids))) if sums is None else sums
    hot_sums = np.zeros((rank, rank + 1, len(hot_ids)))
    hot_sums[..., np.searchsorted(hot_ids, ids[is_hot])] = sums[..., is_hot]
    factors, explained = solve_ridge(sums.compress(~is_hot, axis=-1), shrinkage)
    summary = explained, np.square(factors).sum(), hot_sums
    yield values_of(keys["block"], ids[~is_hot], factors) | {"summary": summary}


def solve_ridge(sums: np.ndarray, shrinkage: float) -> tuple[np.ndarray, float]:
    """Solve a ridge regression per key and return the factors and the total explained error.

    ``sums`` holds the upper triangle of each key's augmented matrix. Gaussian elimination is
    vectorized over all keys. The matrices are positive definite, so no pivot is zero.
    """
    rank = len(sums)
    system = sums + shrinkage * np.eye(rank, rank + 1)[..., None]
    for p in range(rank):
        for i in range(p + 1, rank):
            system[i, i:] -= system[p, i] / system[p, p] * system[p, i:]
    factors = np.zeros(sums[:, rank].shape)
    for i in reversed(range(rank)):
        solved_terms = (system[i, i + 1 : rank] * factors[i + 1 :]).sum(axis=0)
        factors[i] = (system[i, rank] - solved_terms) / system[i, i]
    return factors, float((factors * sums[:, rank]).sum())


def _accumulate_tile(sums: np.ndarray, tile: Piece) -> None:
    """Add a tile, whose only column is the residual, to the normal equations in place."""
    terms = [
        *(np.repeat(values, tile["sizes"]) for values in tile["values"]),
        *tile["columns"],
    ]
    key_idx = tile["own"].astype(np.intp)
    for i, j in zip(*np.triu_indices(len(sums), m=len(terms))):
        sums[i, j] += np.bincount(key_idx, terms[i] * terms[j], tile["n_keys"])
