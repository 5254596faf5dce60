"""DuckDB reference queries for the jobs in ``preparation``."""

from reelfit.plans.shared_sql import (
    HOLDOUT_CTES,
    SPLIT_PAIRS_CTES,
    USABLE_RATINGS_CTES,
    sample_ctes,
    flags,
)

RATINGS_WITH_MOVIES = """
SELECT ratings.*, title, genres FROM ratings LEFT JOIN movies USING (movie_id)"""

RATINGS_WITH_MOVIE_STATS = f"""
WITH {USABLE_RATINGS_CTES}
SELECT row_id, user_id, movie_id, rating, avg(rating) OVER of_movie AS avg_rating,
    count(*) OVER of_movie AS movie_ratings
FROM used WINDOW of_movie AS (PARTITION BY movie_id)"""

PREPARE_FEATURES = f"""
WITH {USABLE_RATINGS_CTES}
SELECT row_id, user_id, movie_id, rating, release_year, review_year, {flags()} FROM joined"""

PREVIEW_ROWS = f"""
SELECT CAST(row_number() OVER (ORDER BY row_id) AS INTEGER) AS row_no, *
FROM ({RATINGS_WITH_MOVIES}) QUALIFY row_no <= 5"""

ROW_POSITIONS = """
SELECT row_id, user_id, movie_id, row_number() OVER (ORDER BY row_id) AS row_no FROM ratings"""

FIRST_RATING_PER_MOVIE = """
SELECT movie_id, row_id, user_id, rating, rated_at FROM ratings WHERE movie_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY row_id) = 1"""

STRATIFIED_SAMPLE = f"""
WITH {USABLE_RATINGS_CTES}, {sample_ctes("samples", "used", 2, 3)}
SELECT split_id AS sample_no, row_id, rating, stratum, stratum_rows FROM samples
WHERE is_candidate"""

HOLDOUT_SPLIT = f"""
WITH {HOLDOUT_CTES}
SELECT row_id, user_id, movie_id, rating, is_candidate, is_test AS is_holdout FROM holdout"""

REPEATED_SPLITS = f"""
WITH {SPLIT_PAIRS_CTES} SELECT split_id, row_id, user_id, movie_id, rating, is_test FROM pairs"""

SPLIT_AUDIT = f"""
WITH {SPLIT_PAIRS_CTES}
SELECT split_id, count(*) FILTER (NOT is_test) AS n_train, count(*) FILTER (is_test) AS n_test,
    count(*) FILTER (is_candidate AND NOT is_test) AS n_returned,
    count(*) FILTER (is_test AND times_tested > 1) AS n_shared,
    avg(rating) FILTER (NOT is_test) AS train_mean, avg(rating) FILTER (is_test) AS test_mean
FROM split_ids LEFT JOIN (
    SELECT *, count(*) FILTER (is_test) OVER (PARTITION BY row_id) AS times_tested FROM pairs
) USING (split_id)
GROUP BY split_id"""
