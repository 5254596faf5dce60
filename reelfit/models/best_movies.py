"""Exact top-k unrated movies per user, scored as ``level + b_movie + taste . taste``.

This is a maximum-inner-product search. Movies are grouped into *bands* by the norm of their
``taste`` factor vector, and each band is split into *blocks* by descending ``b_movie``. Bands and
blocks double in size, so there are at most a few hundred blocks, regardless of the catalog size.

1. Score every user against the first block of every band. The k-th best score becomes the user's
   pruning threshold, ``floor``.
2. No movie in a block can score above ``level + max(b_movie) + |taste| * max(|taste|)``. Score each
   user only against blocks whose upper bound reaches the threshold, which are the small ones.

Scores are computed as matrix products over tiles of bounded size, and only each user's top k movies
per tile are emitted as rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelfit.functions.literals import typed_literal, create_small_df
from reelfit.operators.lookup import Lookup, join_lookups
from reelfit.operators.ordering import add_row_numbers
from reelfit.storage.scratch import materialize

# The first blocks of all bands are merged into a single block with this id.
_FIRST_BLOCK = 0

# Bounds and scores are rounded differently; this margin keeps ties from being pruned.
_TOLERANCE = 1e-9

_MAX_SCORES_PER_MATMUL = 1 << 20
_BLOCK_SCHEMA = "block bigint, n_movies bigint, n_tiles bigint, top_effect double, top_length double"
_NORM_EXPR = "sqrt(aggregate(taste, 0D, (total, x) -> total + x * x)) AS length"


@dataclass(frozen=True)
class TopKRecommendations:
    """The ``ranked`` recommendations and a single-row summary of the search ``cost``.

    ``cost`` holds the total number of user-movie pairs (``n_pairs``) and user-tile pairs
    (``n_tiles``), and how many of each were scored.
    """

    ranked: DataFrame
    cost: DataFrame


def recommend_top_k(
    users: DataFrame,
    movies: DataFrame,
    rated_df: DataFrame,
    k: int = 10,
    block_size: int = 8192,
) -> TopKRecommendations:
    """Rank each user's top ``k`` movies as ``user_id``, ``movie_id``, ``prediction``, ``rank_no``.

    ``users`` needs a ``level`` column, ``movies`` needs ``b_movie``, and both need a ``taste``
    array. Pairs in ``rated_df`` are excluded, and ties go to the lower movie id. Each task holds
    about ``block_size`` users and at most ``block_size`` movies.
    """
    users = materialize(users.selectExpr("user_id", "level", "taste", _NORM_EXPR))
    movies = _assign_tiles(movies.selectExpr("*", _NORM_EXPR), 3 * k, block_size)
    block_stats_df = movies.groupBy("block").agg(
        F.count("*"), F.max("tile") + 1, F.max("b_movie"), F.max("length")
    )
    field_names = [field.split()[0] for field in _BLOCK_SCHEMA.split(",")]
    blocks = {
        row.block: dict(zip(field_names, row)) for row in block_stats_df.collect()
    }
    users_per_block = {}

    def get_rated_by_tile(block_ids: Collection[int]) -> DataFrame:
        """Group rated movies by user and tile in these blocks. Other ratings are not shuffled."""
        tiles_df = movies.filter(F.col("block").isin(*block_ids)).select(
            "movie_id", "block", "tile"
        )
        tile_lookup = Lookup(
            tiles_df, "movie_id", sum(blocks[block]["n_movies"] for block in block_ids)
        )
        joined_df = join_lookups(
            rated_df.select("user_id", "movie_id"), tile_lookup, how="inner"
        )
        rated_ids = F.collect_set("movie_id").alias("rated")
        return joined_df.groupBy("user_id", "block", "tile").agg(rated_ids)

    def score_blocks(
        users_df: DataFrame, block_filter: Callable[[Column], Column]
    ) -> DataFrame:
        block_array = typed_literal(
            list(blocks.values()), f"array<struct<{_BLOCK_SCHEMA}>>"
        )
        user_blocks_df = users_df.select(
            "*", F.inline(F.filter(block_array, block_filter))
        )
        user_counts = dict(user_blocks_df.groupBy("block").count().collect())
        users_per_block.update(user_counts)
        group_counts = [
            (block, math.ceil(n / block_size)) for block, n in user_counts.items()
        ]
        groups_df = create_small_df(
            users.sparkSession, group_counts, "block bigint, n_groups int"
        )
        rated_by_tile_df = get_rated_by_tile(user_counts)
        return _score_tiles(
            user_blocks_df,
            movies,
            rated_by_tile_df,
            Lookup(groups_df, "block", len(group_counts)),
            k,
        )

    def may_reach_threshold(block: Column) -> Column:
        upper_bound = (
            F.col("level") + block["top_effect"] + F.col("length") * block["top_length"]
        )
        return (block["block"] != _FIRST_BLOCK) & (upper_bound >= F.col("floor"))

    unbounded_df = users.withColumn("floor", F.lit(-math.inf))
    first_pass_df = materialize(
        _rank_top_k(
            score_blocks(unbounded_df, lambda block: block["block"] == _FIRST_BLOCK), k
        )
    )
    thresholds_df = first_pass_df.filter(F.col("rank_no") == k).select(
        "user_id", (F.col("prediction") - _TOLERANCE).alias("floor")
    )
    bounded_df = materialize(
        users.join(thresholds_df, "user_id", "left").fillna(-math.inf, "floor")
    )
    ranked_df = _rank_top_k(
        first_pass_df.drop("rank_no").union(
            score_blocks(bounded_df, may_reach_threshold)
        ),
        k,
    )

    n_users = users_per_block.get(_FIRST_BLOCK, 0)
    cost = []
    for size_field in ("n_movies", "n_tiles"):
        cost.append(
            float(n_users * sum(block[size_field] for block in blocks.values()))
        )
        cost.append(
            float(
                sum(
                    n * blocks[block][size_field]
                    for block, n in users_per_block.items()
                )
            )
        )
    schema = (
        "n_pairs double, n_pairs_scored double, n_tiles double, n_tiles_scored double"
    )
    return TopKRecommendations(
        ranked_df, create_small_df(users.sparkSession, [cost], schema)
    )


def _assign_tiles(
    movies: DataFrame, first_block_size: int, tile_size: int
) -> DataFrame:
    """Add each movie's ``block``, identified by its start offset, and its ``tile`` in that block."""

    def build_range_start_sql(position: str, size: int) -> str:
        """Return SQL for the start of the range holding ``position``; sizes double from ``size``."""
        return f"{size} * (shiftleft(1L, length(bin(({position}) DIV {size} + 1)) - 1) - 1)"

    by_norm_df = add_row_numbers(movies, [F.desc("length"), "movie_id"])
    banded_df = by_norm_df.withColumn(
        "band", F.expr(build_range_start_sql("row_no - 1", 2 * first_block_size))
    )
    return (
        add_row_numbers(banded_df, ["band", F.desc("b_movie"), "movie_id"])
        .withColumn(
            "start",
            F.expr(
                f"band + {build_range_start_sql('row_no - 1 - band', first_block_size)}"
            ),
        )
        .selectExpr(
            *movies.columns,
            f"IF(start = band, {_FIRST_BLOCK}, start) AS block",
            f"(row_no - 1 - start) DIV {tile_size} AS tile",
        )
    )


def _score_tiles(
    user_blocks_df: DataFrame,
    movies: DataFrame,
    rated_by_tile_df: DataFrame,
    group_lookup: Lookup,
    k: int,
) -> DataFrame:
    """Return each user's top ``k`` movies per tile, hashing a block's users into ``n_groups``."""
    cogroup_keys = ("block", "tile", "group")
    user_tiles_df = (
        join_lookups(user_blocks_df, group_lookup, how="inner")
        .selectExpr("*", "explode(sequence(0, n_tiles - 1)) AS tile")
        .withColumn("group", F.pmod(F.hash("user_id"), "n_groups"))
        .join(rated_by_tile_df.hint("merge"), ["user_id", "block", "tile"], "left")
        .select(*cogroup_keys, "user_id", "level", "taste", "floor", "rated")
    )
    replicated_movies_df = (
        join_lookups(movies, group_lookup, how="inner")
        .selectExpr("*", "explode(sequence(0, n_groups - 1)) AS group")
        .select(*cogroup_keys, "movie_id", "b_movie", "taste")
    )
    cogrouped = user_tiles_df.groupBy(*cogroup_keys).cogroup(
        replicated_movies_df.groupBy(*cogroup_keys)
    )
    schema = "user_id bigint, movie_id bigint, prediction double"
    return cogrouped.applyInArrow(_make_tile_scorer(k), schema)


def _rank_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("user_id").orderBy(
        F.desc("prediction"), "movie_id"
    )
    ranked_df = candidates_df.withColumn("rank_no", F.row_number().over(rank_window))
    return ranked_df.filter(F.col("rank_no") <= k)


def _make_tile_scorer(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the scorer as a closure, serialized by value so executors don't need this package."""

    def to_factor_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        return pc.list_flatten(rows["taste"]).to_numpy().reshape(len(rows), -1)

    def score_tile(users: pa.Table, movies: pa.Table) -> pa.Table:
        movies = movies.sort_by("movie_id")
        movie_ids = movies["movie_id"].to_numpy()
        movie_factors = to_factor_matrix(movies).T
        n_top = min(k, len(movies))
        results = [(movie_ids[:0], movie_ids[:0], np.zeros(0))]
        for batch in filter(
            len, users.to_batches(max(_MAX_SCORES_PER_MATMUL // len(movies), 1))
        ):
            # Unlike BLAS kernels, summing factor by factor gives identical movies identical scores.
            scores = batch["level"].to_numpy()[:, None] + movies["b_movie"].to_numpy()
            for user_factor, movie_factor in zip(
                to_factor_matrix(batch).T, movie_factors
            ):
                scores += user_factor[:, None] * movie_factor
            rated_indices = np.searchsorted(movie_ids, batch["rated"].flatten())
            scores[pc.list_parent_indices(batch["rated"]).to_numpy(), rated_indices] = (
                -np.inf
            )
            kth_score = np.partition(scores, -n_top, axis=1)[:, [-n_top]]
            is_above = scores > kth_score
            is_tied = (scores == kth_score) & (kth_score > -np.inf)
            is_tied &= is_tied.cumsum(axis=1) <= n_top - is_above.sum(
                axis=1, keepdims=True
            )
            meets_threshold = scores >= batch["floor"].to_numpy()[:, None]
            rows, columns = np.nonzero((is_above | is_tied) & meets_threshold)
            user_ids = batch["user_id"].to_numpy()[rows]
            results.append((user_ids, movie_ids[columns], scores[rows, columns]))
        column_names = ["user_id", "movie_id", "prediction"]
        return pa.table(
            [np.concatenate(chunks) for chunks in zip(*results)], column_names
        )

    return score_tile
