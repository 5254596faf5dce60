"""Top-k unrated movies per user, computed without a user-movie cross join.

The additive model ranks movies identically for all users, so a user's recommendations are the first
unrated positions in that global ranking. Rated positions are stored as bitmaps in 64-bit blocks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelfit.functions.literals import double
from reelfit.functions.metrics import COMPARISON_DECIMALS
from reelfit.models.effects import EffectModel
from reelfit.operators.lookup import Lookup, join_lookups
from reelfit.operators.ordering import add_row_numbers
from reelfit.storage.scratch import materialize

_BLOCK_SIZE = 64


def recommend(model: EffectModel, ratings: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` movies for each user in the model, excluding their ``ratings``.

    The result has ``user_id``, ``rank_no``, ``movie_id`` and ``prediction``. Ties are broken by
    ascending movie ID. The first block is enough for nearly all users. The full ranking is computed
    only if some users have fewer than ``k`` unrated positions in that block, and only their ratings
    are reprocessed.
    """
    movies = model.movies.lookup.table.select("movie_id", "b_movie")
    sort_cols = [F.round("b_movie", COMPARISON_DECIMALS).desc(), F.col("movie_id")]
    rated = ratings.select("user_id", "movie_id")

    position = F.row_number().over(Window.orderBy(*sort_cols)).cast("long") - 1
    top_movies = (
        movies.orderBy(*sort_cols).limit(_BLOCK_SIZE).withColumn("position", position)
    )
    bitmaps = _aggregate_bitmaps(
        rated.join(F.broadcast(top_movies), "movie_id").select(
            "user_id", *_bitmap_columns()
        )
    )
    users = materialize(
        model.users.table.select("user_id", "b_user")
        .join(bitmaps, "user_id", "left")
        .fillna(0, ["block", "bits"])
    )
    has_enough_unrated = F.bit_count("bits") + k <= _BLOCK_SIZE
    top_k_df = (
        users.filter(has_enough_unrated)
        .select(
            "user_id",
            "b_user",
            F.posexplode(_first_unrated_positions(k)).alias("index", "position"),
        )
        .withColumn("rank_no", F.col("index") + 1)
        .join(F.broadcast(top_movies), "position")
        .drop("index")
    )

    heavy_users = users.filter(~has_enough_unrated).select("user_id", "b_user")
    if n_heavy_users := heavy_users.count():
        ranked = (
            add_row_numbers(movies, sort_cols)
            .selectExpr("*", "row_no - 1 AS position")
            .drop("row_no")
        )
        fallback_df = _search_all_blocks(
            Lookup(heavy_users, "user_id", n_heavy_users),
            rated,
            ranked,
            model.movies.lookup.max_rows,
            k,
        )
        top_k_df = top_k_df.unionByName(fallback_df)
    prediction = double(model.movies.mu) + F.col("b_movie") + F.col("b_user")
    return top_k_df.select(
        "user_id", "rank_no", "movie_id", prediction.alias("prediction")
    )


def _search_all_blocks(
    users: Lookup, rated: DataFrame, ranked: DataFrame, n_movies: int | None, k: int
) -> DataFrame:
    """Find each user's first ``k`` unrated positions in the full ranking.

    These are either in a block where the user has ratings, or in the few empty blocks that follow
    such a block or start the ranking. The rank filters are partially applied before the shuffle.
    """
    n_lookahead = math.ceil(k / _BLOCK_SIZE)
    positions = Lookup(ranked, "movie_id", n_movies).select("position")
    # Deduplicate first: heavy users are often shared accounts that rate the same movies repeatedly.
    distinct_pairs = materialize(
        join_lookups(rated, users.select(), how="left_semi").distinct()
    )
    rated_positions = join_lookups(distinct_pairs, positions, how="inner")
    sentinel_blocks = users.table.selectExpr("user_id", "-1L AS block", "0L AS bits")
    candidate_blocks = (
        rated_positions.select("user_id", *_bitmap_columns())
        .union(sentinel_blocks)
        .selectExpr("*", f"explode(sequence(0, {n_lookahead})) AS ahead")
        .selectExpr(
            "user_id", "block + ahead AS block", "IF(ahead = 0, bits, 0L) AS bits"
        )
    )
    user_window = Window.partitionBy("user_id")
    top_k_df = (
        _aggregate_bitmaps(candidate_blocks)
        .filter((F.col("block") >= 0) & (F.bit_count("bits") < _BLOCK_SIZE))
        .withColumn("block_no", F.row_number().over(user_window.orderBy("block")))
        .filter(F.col("block_no") <= k)
        .select("user_id", F.explode(_first_unrated_positions(k)).alias("position"))
        .withColumn("rank_no", F.row_number().over(user_window.orderBy("position")))
        .filter(F.col("rank_no") <= k)
        .join(users.table, "user_id")
    )
    return join_lookups(
        materialize(top_k_df), Lookup(ranked, "position", n_movies), how="inner"
    )


def _bitmap_columns() -> list[Column]:
    return [
        F.expr(f"position DIV {_BLOCK_SIZE} AS block"),
        F.expr(f"shiftleft(1L, int(position % {_BLOCK_SIZE})) AS bits"),
    ]


def _aggregate_bitmaps(df: DataFrame) -> DataFrame:
    return df.groupBy("user_id", "block").agg(F.bit_or("bits").alias("bits"))


def _first_unrated_positions(k: int) -> Column:
    """Return the positions of the first ``k`` unset bits in a block."""
    offsets = f"sequence(0, least(bit_count(bits) + {k}, {_BLOCK_SIZE}) - 1)"
    unrated_offsets = f"slice(filter({offsets}, i -> getbit(bits, i) = 0), 1, {k})"
    return F.expr(f"transform({unrated_offsets}, i -> block * {_BLOCK_SIZE} + i)")
