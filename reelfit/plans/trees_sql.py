"""DuckDB reference queries for the jobs in ``trees``, excluding outputs that need a tree model."""

from reelfit.plans.shared_sql import ALL_GENRE_HOLDOUT_MODEL_CTES, flags

TREE_FEATURE_TABLE = f"""
WITH {ALL_GENRE_HOLDOUT_MODEL_CTES}
SELECT row_id, is_test, rating, CAST(release_year AS DOUBLE) AS release_year,
    CAST(review_year AS DOUBLE) AS review_year, prediction AS baseline,
    CAST(movie_ratings AS DOUBLE) AS movie_ratings, b_movie,
    CAST(user_ratings AS DOUBLE) AS user_ratings, b_user, {flags("DOUBLE")}
FROM model"""

HOLDOUT_BASELINE = f"""
SELECT count(*) FILTER (NOT is_test) AS n_train, count(*) FILTER (is_test) AS n_test,
    sqrt(avg(pow(baseline - rating, 2)) FILTER (is_test)) AS baseline_rmse
FROM ({TREE_FEATURE_TABLE})"""

HOLDOUT_BASELINES = (
    f"SELECT row_id, rating, baseline FROM ({TREE_FEATURE_TABLE}) WHERE is_test"
)
