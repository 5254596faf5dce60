"""One side (users or movies) of an ALS fit, with its ratings stored in blocks.

The ratings are shuffled once per side, and iterations need no further shuffle: each block's task
streams the other side's factors from shared storage and writes its own (see ``taste_blocks``).
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from reelfit.models import taste_blocks
from reelfit.operators.blocked_join import BlockedRows, KeyBlocks
from reelfit.operators.lookup import Lookup
from reelfit.operators.tile_arrays import HOT, Piece, values_of
from reelfit.storage.arrays import StoredBlocks, to_dataframe
from reelfit.storage.scratch import materialize

cloudpickle.register_pickle_by_value(taste_blocks)


class BlockedFactorSolver:
    """Solves the latent factors of the ``own`` keys. The residuals must not contain nulls."""

    def __init__(self, residuals: DataFrame, own: KeyBlocks, other: KeyBlocks) -> None:
        self._spark = residuals.sparkSession
        self._own = own
        self._rows = BlockedRows(residuals, own, other)
        self._hot_ids = np.array(own.hot, np.int64)
        self._tastes: StoredBlocks | None = None
        self._hot_tastes: Piece | None = None

    def start_from(self, factors: Lookup) -> None:
        """Initialize this side with the given factors."""
        rank = len(factors.table.columns) - 1
        factors_by_key = {
            row[0]: row[1:]
            for row in factors.table.filter(self._own.is_hot()).collect()
        }
        hot_factors = [factors_by_key.get(key, [0.0] * rank) for key in self._own.hot]
        self._hot_tastes = values_of(
            HOT, self._hot_ids, np.reshape(hot_factors, (-1, rank)).T
        )
        self._replace(self._own.store_values(factors))

    def place(
        self, other: BlockedFactorSolver, shrinkage: float
    ) -> tuple[float, float]:
        """Solve the factors with ``other`` fixed; return the explained error and their squared norm."""
        hot_kwargs = {"hot_others": other._hot_tastes, "hot_ids": self._hot_ids}
        solve_block = partial(taste_blocks.place, shrinkage=shrinkage, **hot_kwargs)
        factors_rdd = self._rows.beside(other._tastes).mapPartitions(solve_block)
        self._replace(StoredBlocks(self._spark, factors_rdd, "tastes"))
        rank = len(other._hot_tastes["values"])
        zero_summary = 0.0, 0.0, np.zeros((rank, rank + 1, len(self._hot_ids)))
        summaries = self._tastes.read().map(lambda piece: piece["summary"]).collect()
        explained, squared_norm, hot_sums = map(sum, zip(zero_summary, *summaries))
        hot_factors, hot_explained = taste_blocks.solve_ridge(hot_sums, shrinkage)
        self._hot_tastes = values_of(HOT, self._hot_ids, hot_factors)
        return explained + hot_explained, squared_norm + np.square(hot_factors).sum()

    def table(self) -> DataFrame:
        """Return the current factors as a materialized DataFrame that stays valid after ``close``."""
        key = self._own.key
        rank = len(self._hot_tastes["values"])
        factor_cols = [f"{key}_taste_{i}" for i in range(rank)]
        hot_rdd = self._spark.sparkContext.parallelize([self._hot_tastes], 1)

        def to_arrow(piece: Piece) -> pa.Table:
            return pa.table([piece["ids"], *piece["values"]], [key, *factor_cols])

        tables = self._tastes.read().map(to_arrow).union(hot_rdd.map(to_arrow))
        schema = ", ".join(
            [f"{key} bigint", *(f"{name} double" for name in factor_cols)]
        )
        return materialize(to_dataframe(self._spark, tables, schema))

    def close(self) -> None:
        """Release the disk space used by the stored ratings and factors."""
        self._rows.close()
        self._replace(None)

    def _replace(self, factors: StoredBlocks | None) -> None:
        previous, self._tastes = self._tastes, factors
        if previous is not None:
            previous.close()
