"""Measure distribution drift between incoming ratings and a model's training data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelfit.functions.columns import decade
from reelfit.functions.literals import typed_literal
from reelfit.functions.metrics import COMPARISON_DECIMALS
from reelfit.operators.features import Catalog
from reelfit.operators.quality import RATING_SCALE


def measure_drift(
    history: DataFrame, incoming: DataFrame, catalog: Catalog
) -> DataFrame:
    """Rank the rating, the release decade and each genre by distribution drift.

    ``distance`` is the total variation distance: the fraction of valid incoming ratings whose
    ``feature`` value would have to change to match the history. It is null if either input is
    empty. Nulls form their own category, and all off-scale ratings are grouped into one.
    """
    genre_labels = catalog.genres.labels
    half_stars = F.when(
        F.col("rating").isin(*RATING_SCALE), (F.col("rating") * 2).cast("int")
    )
    old_df, new_df = (
        df.select(
            "movie_id", half_stars.alias("half_stars"), F.lit(is_new).alias("is_new")
        )
        for df, is_new in ((history, False), (incoming, True))
    )
    # Pre-aggregating leaves at most eleven rows per movie, which avoids skew in the join.
    movie_counts = (
        old_df.union(new_df)
        .groupBy("movie_id", "half_stars")
        .agg(
            F.count_if(~F.col("is_new")).alias("n_old"),
            F.count_if("is_new").alias("n_new"),
        )
        .join(catalog.table, "movie_id", "left")
    )
    genre_flags = (
        F.getbit("genre_bits", F.lit(bit)) for bit in range(len(genre_labels))
    )
    feature_values = F.array("half_stars", decade(F.col("release_year")), *genre_flags)
    value_counts = (
        movie_counts.select(
            "n_old", "n_new", F.posexplode(feature_values).alias("index", "value")
        )
        .groupBy("index", "value")
        .agg(F.sum("n_old").alias("n_old"), F.sum("n_new").alias("n_new"))
    )

    def normalize(count_col: str) -> Column:
        return F.try_divide(
            F.col(count_col), F.sum(count_col).over(Window.partitionBy("index"))
        )

    feature_names = typed_literal(
        ["rating", "release_decade", *genre_labels], "array<string>"
    )
    rank_window = Window.orderBy(
        F.round("distance", COMPARISON_DECIMALS).desc(), "feature"
    )
    return (
        value_counts.withColumn("change", normalize("n_new") - normalize("n_old"))
        .groupBy("index")
        .agg((F.sum(F.abs("change")) / 2).alias("distance"))
        .select(feature_names[F.col("index")].alias("feature"), "distance")
        .withColumn("rank_no", F.row_number().over(rank_window))
    )
