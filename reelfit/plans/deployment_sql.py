"""DuckDB reference queries for the ``deployment`` jobs, covering only effects-based results."""

from reelfit.plans.ingestion_sql import PARSED_RATING_LINES
from reelfit.plans.shared_sql import (
    ALL_GENRES,
    USABLE_RATINGS_CTES,
    fit_model_ctes,
    quote_labels,
    split,
)


def _model_ctes(name: str, source: str) -> str:
    return fit_model_ctes(name, source, 5.4, 5.3, quote_labels(ALL_GENRES))


def _scores_sql(name: str) -> str:
    return f"""SELECT '{name}' AS model, count(*) FILTER (NOT is_held_out) AS n_train,
        count(*) FILTER (is_held_out) AS n_test,
        sqrt(avg(pow(prediction - rating, 2)) FILTER (is_held_out)) AS rmse,
        avg(prediction - rating) FILTER (is_held_out) AS mean_error
    FROM {name} WHERE is_site"""


SECOND_SITE_RUN = f"""
WITH {USABLE_RATINGS_CTES}, loaded AS (
    SELECT line_id AS row_id, user_id, movie_id, rating, genres
    FROM {PARSED_RATING_LINES} LEFT JOIN movies USING (movie_id) WHERE is_valid
), {split("site", "loaded", 1, 1)}, both_sites AS (
    SELECT split_id, 'site ' || user_id AS user_id, movie_id, rating, genres, true AS is_site,
        is_test AS is_held_out, is_test
    FROM site
    UNION ALL
    SELECT 1, 'stored ' || user_id, movie_id, rating, genres, false, false, false FROM used
), site_alone AS (FROM both_sites WHERE is_site),
stored_alone AS (SELECT * REPLACE (is_site AS is_test) FROM both_sites),
{_model_ctes("own", "site_alone")}, {_model_ctes("pooled", "both_sites")}, {_model_ctes("home", "stored_alone")},
transferred AS (
    SELECT *, level + sum(rating - level) FILTER (NOT is_held_out) OVER (PARTITION BY user_id)
        / (count(*) FILTER (NOT is_held_out) OVER (PARTITION BY user_id) + 5.3) AS prediction
    FROM (SELECT * EXCLUDE (prediction), mu + coalesce(b_movie, g) AS level FROM home)
)
{" UNION ALL ".join(map(_scores_sql, ("own", "pooled", "transferred")))}"""
