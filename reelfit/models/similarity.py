"""Exact top-k nearest neighbours of each movie, by cosine similarity of user residuals.

This is a sparse product of the rating matrix with itself, of which only the top few entries per row
are needed. Tasks compute it in NumPy arrays and return each movie's top neighbours, so the movie
pairs within a user's ratings are never materialized as rows.

A pair needs ``min_shared`` common users, so up to ``min_shared - 1`` of the heaviest users, such as
a guest account, can be excluded from candidate generation without losing a pair. Their residuals
are attached to each movie and added to the candidate pairs generated by the other users.

The matrix entries are distributed to tasks by whichever of two strategies moves less data:

* Movies are hash-partitioned into *blocks*, which are written once, and one task reads each pair of
  blocks. Every entry is stored on disk once, however many products it contributes to.
* If there would be too many blocks for how little they overlap, or one movie would exceed the block
  size, movies are partitioned into *tiles* of bounded work, and a shuffle sends each tile the movie
  lists of the users who rated its movies. Long lists are split into slices, handled by different
  tasks. A movie that would overload a tile is split across dedicated tiles, whose partial sums are
  combined in another shuffle.
"""

from __future__ import annotations

import math
from contextlib import closing
from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelfit.functions.metrics import COMPARISON_DECIMALS
from reelfit.models import similarity_blocks, similarity_tiles
from reelfit.models.effects import EffectModel
from reelfit.operators.lookup import Lookup, join_lookups
from reelfit.storage.arrays import StoredBlocks, to_block_rdd, to_dataframe
from reelfit.storage.scratch import materialize

cloudpickle.register_pickle_by_value(similarity_blocks)
cloudpickle.register_pickle_by_value(similarity_tiles)

# A residual vector with a smaller L2 norm is treated as zero and cannot be normalized.
_MIN_NORM = 1e-9

# Excluding a heavy user adds a column to every list, so it must save this share of all products.
_HEAVY_USER_SHARE = 0.1

# Shuffling one entry to a tile costs about as much as reading this many from a stored block.
_READS_PER_SHUFFLE = 4

_PAIRS_SCHEMA = (
    "movie_id bigint, neighbor_id bigint, n_shared bigint, similarity double"
)
_SUMS_SCHEMA = """movie_id bigint, neighbor_id bigint, n_listed bigint, listed double, n_apart bigint,
    apart double"""


@dataclass(frozen=True)
class TilingConfig:
    """Products per tile, movies per slice and entries per block. These only affect performance."""

    tile_products: int = 4_000_000
    slice_movies: int = 512
    block_cells: int = 4_000_000


def compute_movie_residuals(ratings: DataFrame, effects: EffectModel) -> DataFrame:
    """Return the mean ``residual`` per user and movie, given a model fitted on ``ratings``."""
    mean_ratings = ratings.groupBy("user_id", "movie_id").agg(
        F.avg("rating").alias("rating")
    )
    scored = effects.predict(mean_ratings)
    return scored.selectExpr("user_id", "movie_id", "rating - prediction AS residual")


def find_nearest_movies(
    residuals: DataFrame,
    k: int = 10,
    min_shared: int = 5,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return ``neighbor_id``, ``n_shared`` and ``similarity`` per ``movie_id`` and ``rank_no``.

    ``residuals`` has one row per user and movie. The similarity of two movies is the dot product of
    their residuals over shared users, divided by both movies' L2 norms over all their users. A
    movie's neighbours are the ``k`` most similar with at least ``min_shared`` shared users and a
    positive similarity. Similarities are compared at nine decimals, and ties go to the lower id.
    """
    if min(k, min_shared) < 1:
        raise ValueError(f"k={k} and min_shared={min_shared} must be positive")
    entries, n_products = _select_candidate_cells(
        _normalize_vectors(residuals, min_shared), min_shared - 1
    )
    if n_blocks := _choose_block_count(entries, n_products, tiling):
        pairs = _pairs_from_blocks(entries, n_blocks, k, min_shared)
    else:
        pairs = _pairs_from_tiles(
            _assign_to_tiles(entries, n_products, tiling), k, min_shared
        )
    rounded = F.round("similarity", COMPARISON_DECIMALS)
    rank_window = Window.partitionBy("movie_id").orderBy(rounded.desc(), "neighbor_id")
    return (
        pairs.filter((F.col("n_shared") >= min_shared) & (rounded > 0))
        .withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= k)
        .select("movie_id", "rank_no", "neighbor_id", "n_shared", "similarity")
    )


def build_tile_inputs(
    residuals: DataFrame, min_shared: int, tiling: TilingConfig
) -> DataFrame:
    """Return one row per tile, user and slice.

    ``own`` holds the user's movies in the tile, and ``others`` their movies in the slice. A tile is
    keyed by ``home`` and ``piece``; ``piece`` is -1 if the tile yields complete sums for its movies.
    """
    return _assign_to_tiles(
        *_select_candidate_cells(
            _normalize_vectors(residuals, min_shared), min_shared - 1
        ),
        tiling,
    )


def _choose_block_count(
    entries: DataFrame, n_products: float, tiling: TilingConfig
) -> int:
    """Return the number of blocks to partition the movies into, or 0 to use tiles instead."""
    movie_counts = entries.groupBy("movie_id").count()
    n_entries, max_raters = movie_counts.agg(F.sum("count"), F.max("count")).first()
    if not n_entries or max_raters > tiling.block_cells:
        return 0
    n_cores = entries.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(n_products / tiling.tile_products, n_cores)
    n_blocks = math.ceil(max(n_entries / tiling.block_cells, math.sqrt(2 * n_tasks)))
    return n_blocks if n_blocks * n_entries <= _READS_PER_SHUFFLE * n_products else 0


def _pairs_from_blocks(
    entries: DataFrame, n_blocks: int, k: int, min_shared: int
) -> DataFrame:
    """Return each movie's top ``k`` neighbours within every block."""
    spark = entries.sparkSession
    block_id = F.pmod(F.xxhash64("movie_id"), n_blocks).cast("int")
    heavy_cols = (name for name in entries.columns if name.startswith("apart_"))
    id_cols = (F.col(name).cast("long") for name in ("user_id", "movie_id"))
    partitioned = entries.repartitionById(n_blocks, block_id)
    block_rows = partitioned.select(
        block_id.alias("block"), *id_cols, "weight", *heavy_cols
    )
    params = {"k": k, "min_shared": min_shared, "decimals": COMPARISON_DECIMALS}
    stored = StoredBlocks(
        spark, to_block_rdd(block_rows, similarity_blocks.pack), "movie-blocks"
    )
    with closing(stored):
        blocks = [stored.read(i) for i in range(n_blocks)]
        union = spark.sparkContext.union
        block_pairs = (
            block.cartesian(union(blocks[i:])) for i, block in enumerate(blocks)
        )
        top_pairs = union(
            [
                rdd.map(partial(similarity_blocks.best_pairs, **params))
                for rdd in block_pairs
            ]
        )
        return materialize(to_dataframe(spark, top_pairs, _PAIRS_SCHEMA))


def _pairs_from_tiles(tile_inputs: DataFrame, k: int, min_shared: int) -> DataFrame:
    """Return fully aggregated candidate pairs, a superset of each movie's top ``k``."""

    def compute_tile_sums(tile):
        return similarity_tiles.compute_neighbor_sums(
            tile, k, min_shared, COMPARISON_DECIMALS
        )

    return (
        tile_inputs.groupBy("home", "piece")
        .applyInArrow(compute_tile_sums, _SUMS_SCHEMA)
        .groupBy("movie_id", "neighbor_id")
        .agg(
            F.expr("sum(n_listed) + max(n_apart) AS n_shared"),
            F.expr("sum(listed) + max(apart) AS similarity"),
        )
    )


def _assign_to_tiles(
    entries: DataFrame, n_products: float, tiling: TilingConfig
) -> DataFrame:
    n_tiles = max(math.ceil(n_products / tiling.tile_products), 1)
    # Tiles stay balanced as long as no movie takes up more than a quarter of one.
    n_pieces = F.ceil(4 * F.sum("n_movies") / tiling.tile_products).alias("n_pieces")
    large_movies = Lookup.stored(
        entries.groupBy("movie_id").agg(n_pieces).filter("n_pieces > 1"), "movie_id"
    )
    sliced = entries.withColumn(
        "n_slices", F.ceil(F.col("n_movies") / tiling.slice_movies)
    )
    value_cols = [
        name for name in entries.columns if name not in ("user_id", "n_movies")
    ]

    def to_struct_of_arrays(name: str) -> Column:
        return F.struct(
            *(F.col("cells")[field].alias(field) for field in value_cols)
        ).alias(name)

    # Salt the join: a user with n slices gets n * n join keys, so each yields only a few lists.
    entry_list = F.collect_list(F.struct(*value_cols)).alias("cells")
    slice_ids = F.expr("explode(sequence(0, n_slices - 1))")
    tile_key = F.expr(
        f"IF(n_pieces IS NULL, pmod(xxhash64(movie_id), {n_tiles}), movie_id) AS home"
    )
    own_lists = (
        join_lookups(sliced, large_movies)
        .groupBy("user_id", "n_slices", "n_pieces", tile_key)
        .agg(entry_list)
        .withColumn("copy", F.pmod(F.xxhash64("home"), "n_slices"))
        .select(
            "user_id",
            slice_ids.alias("slice"),
            "copy",
            "home",
            "n_pieces",
            to_struct_of_arrays("own"),
        )
    )
    other_lists = (
        sliced.groupBy(
            "user_id", "n_slices", F.pmod(F.hash("movie_id"), "n_slices").alias("slice")
        )
        .agg(entry_list)
        .select(
            "user_id", "slice", slice_ids.alias("copy"), to_struct_of_arrays("others")
        )
    )
    tile_salt = F.expr(
        "coalesce(pmod(xxhash64(user_id, slice), n_pieces), -1) AS piece"
    )
    joined = own_lists.join(other_lists.hint("merge"), ["user_id", "slice", "copy"])
    return joined.select("home", tile_salt, "user_id", "own", "others")


def _normalize_vectors(residuals: DataFrame, min_shared: int) -> DataFrame:
    """L2-normalize each movie's residuals as ``weight``; drop movies that can't have neighbours."""
    entries = materialize(residuals.select("user_id", "movie_id", "residual"))
    norms = (
        entries.groupBy("movie_id")
        .agg(
            F.count("*").alias("n_users"),
            F.expr("sqrt(sum(residual * residual)) AS length"),
        )
        .filter((F.col("n_users") >= min_shared) & (F.col("length") >= _MIN_NORM))
    )
    with_norms = join_lookups(
        entries, Lookup.stored(norms.drop("n_users"), "movie_id"), how="inner"
    )
    return materialize(
        with_norms.selectExpr("user_id", "movie_id", "residual / length AS weight")
    )


def _select_candidate_cells(
    entries: DataFrame, max_heavy_users: int
) -> tuple[DataFrame, float]:
    """Return the entries that generate candidate pairs, and the number of products they yield.

    Each entry has its user's ``n_movies`` and, in ``apart_<i>``, its movie's weight from each
    excluded heavy user, or NaN if that user didn't rate the movie.
    """
    users = Lookup.stored(
        entries.groupBy("user_id").agg(F.count("*").alias("n_movies")), "user_id"
    )
    costs = users.table.selectExpr("user_id", "pow(n_movies, 2) AS cost")
    total_cost = costs.agg(F.sum("cost")).first()[0] or 0.0
    heavy_users = costs.filter(F.col("cost") >= _HEAVY_USER_SHARE * total_cost).orderBy(
        F.desc("cost"), "user_id"
    )
    heavy_costs = dict(heavy_users.take(max_heavy_users))
    heavy_cols = [f"apart_{i}" for i in range(len(heavy_costs))]
    lookups = [
        Lookup(entries.filter(entries.user_id == user_id), "movie_id").select(
            F.col("weight").alias(name)
        )
        for name, user_id in zip(heavy_cols, heavy_costs)
    ]
    candidates = join_lookups(
        entries.filter(~F.col("user_id").isin(list(heavy_costs))), users, *lookups
    )
    filled = candidates.filter("n_movies > 1").fillna(math.nan, heavy_cols)
    return materialize(filled), total_cost - sum(heavy_costs.values())
