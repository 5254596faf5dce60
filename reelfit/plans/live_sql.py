"""DuckDB reference queries for the ``live`` jobs, after all available data has been processed."""

from reelfit.plans.ingestion_sql import PARSED_RATING_LINES
from reelfit.plans.shared_sql import (
    BASIC_MODEL_CTES,
    EVENTS_CTES,
    USABLE_RATINGS_CTES,
    score_events_sql,
)

STREAM_LINES_INGEST = f"""
SELECT file_name, count(*) AS n_lines, count(*) FILTER (is_blank) AS n_blank,
    count(*) FILTER (is_valid) AS n_loaded,
    count(*) FILTER (NOT is_valid AND NOT is_blank) AS n_rejected,
    avg(rating) FILTER (is_valid) AS avg_rating, max(rated_at) FILTER (is_valid) AS last_rated_at
FROM {PARSED_RATING_LINES} GROUP BY file_name"""

STREAM_LATEST_RATINGS = f"""
WITH {EVENTS_CTES}
SELECT user_id, movie_id, event_id, rating, rated_at FROM used_events
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, event_id DESC
) = 1"""

_COMBINED_RATINGS = """(
    SELECT user_id, movie_id, rating, false AS is_new FROM used
    UNION ALL SELECT user_id, movie_id, rating, true FROM used_events
)"""

STREAM_MOVIE_PROFILE = f"""
WITH {USABLE_RATINGS_CTES}, {EVENTS_CTES}
SELECT movie_id, count(*) AS movie_ratings, count(*) FILTER (is_new) AS n_new,
    avg(rating) AS avg_rating
FROM {_COMBINED_RATINGS} GROUP BY movie_id"""

STREAM_DAILY_GENRE_COUNTS = f"""
WITH {EVENTS_CTES}
SELECT CAST(rated_at AS DATE) AS rated_day, genre, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM used_events JOIN movies USING (movie_id) JOIN genre_list ON contains(genres, genre)
WHERE rated_at IS NOT NULL GROUP BY ALL"""

STREAM_SCORING = f"""
WITH {BASIC_MODEL_CTES}, {EVENTS_CTES}
SELECT event_id, user_id, movie_id, rating, prediction, rating - prediction AS residual
FROM {score_events_sql("events")}"""

STREAM_DAILY_RMSE = f"""
WITH {BASIC_MODEL_CTES}, {EVENTS_CTES}
SELECT CAST(received_at AS DATE) AS received_day, count(prediction) AS n_scored,
    count(*) - count(prediction) AS n_unscored, sqrt(avg(pow(prediction - rating, 2))) AS rmse,
    avg(prediction - rating) AS mean_error
FROM {score_events_sql("used_events")} GROUP BY ALL"""

STREAM_USER_EFFECTS = f"""
WITH {BASIC_MODEL_CTES}, {EVENTS_CTES}
SELECT user_id, count(*) AS user_ratings, count(*) FILTER (is_new) AS n_new,
    sum(rating - mu - b_movie) / (count(*) + 5.3) AS b_user
FROM {_COMBINED_RATINGS} JOIN model_movies USING (movie_id), model_mean
GROUP BY user_id HAVING n_new > 0"""
