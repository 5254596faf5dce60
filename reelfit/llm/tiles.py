"""Tiled cross joins within a bucket, with bounded task size and no materialized pair rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfit.operators.lookup import get_shuffle_partitions

_TILE_KEYS = ("bucket", "tile")


def deal_to_tiles(sides: DataFrame, height: Column, width: Column) -> DataFrame:
    """Split each ``bucket`` into a ``height`` by ``width`` grid, then partition and sort by tile.

    A ``node`` with ``is_row`` set is hashed to one grid row and replicated to all its tiles; any
    other node is replicated along one column. Each row/column pair thus shares exactly one tile.
    """
    height = F.ceil(height)
    width = F.ceil(width)
    node_hash = F.xxhash64("node")
    row_start = F.pmod(node_hash, height) * width
    column_index = F.pmod(node_hash, width)
    row_tiles = F.sequence(row_start, row_start + width - 1)
    column_tiles = F.sequence(column_index, height * width - 1, width)
    tile = F.explode(F.when(F.col("is_row"), row_tiles).otherwise(column_tiles))
    # Tiles cost far more to process than their size suggests, so partitions must not be coalesced.
    tiled_df = sides.withColumn("tile", tile).repartition(
        get_shuffle_partitions(sides.sparkSession), *_TILE_KEYS
    )
    return tiled_df.sortWithinPartitions(*_TILE_KEYS)


def iter_tile_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[tuple[np.ndarray, np.ndarray]]]]:
    """Yield batches of tiled records with the row-side and column-side indices of each full tile.

    Most tiles hold two or three nodes, too few to justify one UDF call each. Tiles with an empty
    side are skipped.
    """
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        keys = np.stack([batch[key].to_numpy() for key in _TILE_KEYS])
        tile_starts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        *complete_tiles, last_tile = np.split(np.arange(len(batch)), tile_starts)
        yield batch, _split_tile_sides(batch, complete_tiles)
        remainder = batch[last_tile[0] :]
    if remainder is not None:
        yield remainder, _split_tile_sides(remainder, [np.arange(len(remainder))])


def _split_tile_sides(
    batch: pa.RecordBatch, tiles: list[np.ndarray]
) -> list[tuple[np.ndarray, np.ndarray]]:
    is_row = np.asarray(batch["is_row"])
    sides = ((tile[is_row[tile]], tile[~is_row[tile]]) for tile in tiles)
    return [(rows, columns) for rows, columns in sides if len(rows) and len(columns)]
