"""Ranking quality evaluation, which RMSE alone does not capture.

The metric is normalized discounted cumulative gain (Järvelin and Kekäläinen, 2002): the ratings of
a user's top-ranked movies, discounted by rank and normalized by the gain of the ideal ranking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelfit.functions.metrics import COMPARISON_DECIMALS
from reelfit.models.effects import EffectModel
from reelfit.operators.lookup import Lookup, join_lookups


def build_ranking_scores(model: EffectModel) -> Lookup:
    """Build four movie ranking scores, from a popularity baseline to the model's own score."""
    n_ratings, b_genre, b_movie = map(F.col, ("movie_ratings", "b_genre", "b_movie"))
    unregularized = (
        b_genre + (b_movie - b_genre) * (n_ratings + model.shrinkage.movie) / n_ratings
    )
    return model.movies.lookup.select(
        n_ratings.alias("popularity"),
        b_genre.alias("genres"),
        unregularized.alias("movie_mean"),
        b_movie.alias("model"),
    )


def ndcg(ranking_scores: Lookup, test_df: DataFrame, k: int = 10) -> DataFrame:
    """Compute mean NDCG@k over users' test movies, with one row per score column (``ordering``).

    Ties are broken by ascending movie ID. A movie's relevance is the user's mean rating of it,
    floored at zero. ``n_users`` counts users with at least two ranked movies and a positive
    ideal DCG.
    """
    score_cols = ranking_scores.table.columns[1:]
    relevance = F.greatest(F.avg("rating"), F.lit(0.0)).alias("stars")
    rated = (
        join_lookups(test_df, ranking_scores, how="inner")
        .groupBy("user_id", "movie_id", *score_cols)
        .agg(relevance)
    )
    rank_window = Window.partitionBy("user_id", "order_no").orderBy(
        F.desc("score"), "movie_id"
    )
    # order_no 0 is the ideal ranking. Spark also applies the rank filter before the shuffle, so even
    # the most active user contributes at most k rows per task and ordering.
    top_k_df = (
        rated.select(
            "*", F.posexplode(F.array("stars", *score_cols)).alias("order_no", "score")
        )
        .withColumn("score", F.round("score", COMPARISON_DECIMALS))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= k)
    )

    def dcg(order_no: int) -> Column:
        discounted_gain = F.col("stars") / F.log2(F.col("place") + 1)
        return F.sum(F.when(F.col("order_no") == order_no, discounted_gain))

    ndcg_cols = [
        F.try_divide(dcg(i), dcg(0)).alias(name) for i, name in enumerate(score_cols, 1)
    ]
    is_eligible = ((F.max("place") > 1) & (dcg(0) > 0)).alias("has_choice")
    user_ndcg_df = (
        top_k_df.groupBy("user_id").agg(is_eligible, *ndcg_cols).filter("has_choice")
    )
    summaries = [
        F.struct(
            F.lit(name).alias("ordering"),
            F.count("*").alias("n_users"),
            F.avg(name).alias("ndcg"),
        )
        for name in score_cols
    ]
    return user_ndcg_df.agg(F.array(*summaries).alias("means")).select(
        F.inline("means")
    )
