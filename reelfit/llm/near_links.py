"""Find near-duplicate edges within buckets: filter by signature, then verify by exact Jaccard.

A *node* is a distinct shingle set with its ``n_shingles`` and ``signature``. Its ``root``
identifies its current connected component. Only edges between different components are considered.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import cache, lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfit.llm.corpus import stored
from reelfit.llm.minhash import MinHash
from reelfit.llm.tiles import deal_to_tiles, iter_tile_batches
from reelfit.operators.lookup import Lookup, join_lookups, shuffle_join_lookups

# Approximate limits per tile side. The shingle limit only applies to tiles that include texts.
TILE_NODES = 256
_TILE_SHINGLES = 1 << 19

# An estimate this far above the threshold is almost always a true match.
_SAFE_LEAD = 0.05

_LINK = "a bigint, b bigint"


def find_candidate_pairs(
    sides_df: DataFrame, n_rows: Column, n_columns: Column, minhash: MinHash
) -> DataFrame:
    """Return distinct pairs ``(a, b)`` from opposite sides of a bucket with similar signatures.

    A node gets only its best candidate across all buckets where it has both ``is_row`` and
    ``tries_one`` set. ``n_rows`` and ``n_columns`` are the sizes of the two sides.
    """
    pairs_df = deal_to_tiles(
        sides_df, n_rows / TILE_NODES, n_columns / TILE_NODES
    ).mapInArrow(
        partial(_find_tile_candidates, minhash=minhash),
        f"{_LINK}, estimate double, tries_one boolean",
    )
    # Among high-confidence candidates, prefer the smallest node ID to keep component trees shallow.
    sort_key = -F.least("estimate", F.lit(minhash.min_percent / 100 + _SAFE_LEAD))
    grouped_pairs = pairs_df.groupBy("a", F.when(~F.col("tries_one"), F.col("b")))
    selected_df = grouped_pairs.agg(F.min_by("b", F.struct(sort_key, "b")).alias("b"))
    return selected_df.selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct()


def confirm_pairs(pairs: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Keep the pairs that meet the exact Jaccard threshold, given each ``node``'s ``text``."""

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Pairs with the same ``b`` are adjacent after the join, so a small cache is enough.
        get_shingles = lru_cache(maxsize=2)(minhash.shingles)
        for batch in batches:
            match_mask = [
                minhash.are_linked(get_shingles(a.as_py()), get_shingles(b.as_py()))
                for a, b in zip(batch["text_a"], batch["text_b"])
            ]
            yield batch.select(["a", "b"]).filter(pa.array(match_mask, pa.bool_()))

    text_lookups = (
        Lookup(texts.toDF(join_key, f"text_{join_key}"), join_key) for join_key in "ab"
    )
    return shuffle_join_lookups(pairs, *text_lookups).mapInArrow(verify_batches, _LINK)


def find_spanning_edges(
    sides_df: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return enough edges to connect all matches between the two sides of a bucket of any size.

    Texts are shuffled to the tiles, so pairs are filtered and verified there without being
    materialized as rows.
    """
    tile_size = F.greatest(
        F.least(_TILE_SHINGLES / F.max("n_shingles"), F.lit(TILE_NODES)), F.lit(1)
    )
    grid_sizes_df = sides_df.groupBy("bucket").agg(
        (F.count_if("is_row") / tile_size).alias("height"),
        (F.count_if(~F.col("is_row")) / tile_size).alias("width"),
    )
    joined_df = join_lookups(sides_df, Lookup(stored(grid_sizes_df), "bucket")).join(
        texts.hint("merge"), "node"
    )
    tiles_df = deal_to_tiles(joined_df, F.col("height"), F.col("width"))
    return tiles_df.mapInArrow(partial(_find_tile_edges, minhash=minhash), _LINK)


def _find_tile_candidates(
    batches: Iterable[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    for batch, tiles in iter_tile_batches(batches):
        filter_pairs = _make_signature_filter(batch, minhash)
        candidates = []
        nodes = np.asarray(batch["node"])
        best_only = np.asarray(batch["tries_one"])
        for rows, columns in tiles:
            estimates, candidate_mask = filter_pairs(rows, columns)
            if best_only[rows[0]] and len(columns) > 1:
                best_indices = np.where(candidate_mask, estimates, -np.inf).argmax(
                    axis=1, keepdims=True
                )
                candidate_mask &= best_indices == np.arange(len(columns))
            i, j = np.nonzero(candidate_mask)
            candidates.append((rows[i], columns[j], estimates[i, j]))
        if candidates:
            a, b, estimates = map(np.concatenate, zip(*candidates))
            yield pa.record_batch(
                {
                    "a": nodes[a],
                    "b": nodes[b],
                    "estimate": estimates,
                    "tries_one": best_only[a],
                }
            )


def _find_tile_edges(
    batches: Iterable[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    for batch, tiles in iter_tile_batches(batches):
        filter_pairs = _make_signature_filter(batch, minhash)
        edges = []
        for rows, columns in tiles:
            edges += _verify_tile_pairs(
                batch, rows, columns, filter_pairs(rows, columns)[1], minhash
            )
        a, b = batch["node"].to_numpy()[np.array(edges, np.int64).reshape(-1, 2).T]
        yield pa.record_batch({"a": a, "b": b})


def _verify_tile_pairs(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    columns: np.ndarray,
    candidate_mask: np.ndarray,
    minhash: MinHash,
) -> Iterator[tuple[int, int]]:
    """Yield verified candidate pairs, skipping those already connected by the tile's edges."""
    texts = batch["text"]
    roots = batch["root"].to_numpy().copy()

    def get_shingles(index: int) -> set[bytes]:
        return minhash.shingles(texts[index].as_py())

    get_row_shingles = lru_cache(maxsize=1)(get_shingles)
    get_column_shingles = cache(get_shingles)
    for i, j in zip(*np.nonzero(candidate_mask)):
        a, b = rows[i], columns[j]
        if roots[a] != roots[b] and minhash.are_linked(
            get_row_shingles(a), get_column_shingles(b)
        ):
            roots[roots == roots[b]] = roots[a]
            yield a, b


def _make_signature_filter(
    batch: pa.RecordBatch, minhash: MinHash
) -> Callable[..., tuple[np.ndarray, np.ndarray]]:
    """Build a function that returns a tile's similarity estimates and a mask of pairs to verify."""
    signatures = batch["signature"].flatten().to_numpy().reshape(len(batch), -1)
    sizes = batch["n_shingles"].to_numpy()
    roots = batch["root"].to_numpy()

    def filter_pairs(
        rows: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        estimates = minhash.estimate(signatures[rows, None], signatures[columns])
        candidate_mask = minhash.could_link(
            estimates, sizes[rows, None], sizes[columns]
        )
        return estimates, candidate_mask & (roots[rows, None] != roots[columns])

    return filter_pairs
