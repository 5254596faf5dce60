"""DuckDB reference queries for the ``prediction`` jobs."""

from reelfit.plans.shared_sql import (
    ALL_GENRE_MODEL_CTES,
    ALL_GENRES,
    BASIC_MODEL_CTES,
    EVENTS_CTES,
    fit_model_ctes,
    score_events_sql,
)

_GENRE_FLAG = "CASE contains(genres, genre) WHEN true THEN 'yes' WHEN false THEN 'no' ELSE 'unknown' END"
_GENRE_STEPS = " UNION ALL ".join(
    f"SELECT {genre_no} AS genre_no, genres, effect FROM model_{genre_no}"
    for genre_no in range(1, len(ALL_GENRES) + 1)
)
_GENRE_EFFECTS = f"""(
    SELECT genre, {_GENRE_FLAG} AS flag, genre_no, count(*) AS n_ratings, any_value(effect) AS effect
    FROM ({_GENRE_STEPS}) JOIN genre_list USING (genre_no) GROUP BY ALL
)"""

SEQUENTIAL_GENRE_EFFECTS = f"WITH {ALL_GENRE_MODEL_CTES} SELECT * FROM {_GENRE_EFFECTS}"

MOVIE_EFFECTS = f"""
WITH {BASIC_MODEL_CTES} SELECT movie_id, mu, movie_ratings, b_movie FROM model_movies, model_mean"""

MOVIE_EFFECTS_GENRE_PRIOR = f"WITH {ALL_GENRE_MODEL_CTES} SELECT * FROM model_movies"

USER_EFFECTS = f"WITH {BASIC_MODEL_CTES} SELECT * FROM model_users"

ADDITIVE_PREDICTIONS = f"""
WITH {ALL_GENRE_MODEL_CTES}, {EVENTS_CTES}
SELECT event_id, user_id, movie_id, mu, b_movie, b_user, prediction FROM {score_events_sql("events")}"""

COLD_START_PREDICTIONS = f"""
WITH {ALL_GENRE_MODEL_CTES}, {EVENTS_CTES}, by_genres AS (
    SELECT event_id, coalesce(sum(effect), 0) AS g
    FROM (
        SELECT event_id, genre, {_GENRE_FLAG} AS flag
        FROM events LEFT JOIN movies USING (movie_id), genre_list
    ) LEFT JOIN {_GENRE_EFFECTS} USING (genre, flag)
    GROUP BY event_id
)
SELECT event_id, b_user IS NOT NULL AS user_known, b_movie IS NOT NULL AS movie_known,
    mu + coalesce(b_movie, g) + coalesce(b_user, 0) AS prediction
FROM {score_events_sql("events")} JOIN by_genres USING (event_id)"""

TOP_RECOMMENDATIONS = f"""
WITH {BASIC_MODEL_CTES}, ranked AS (
    SELECT *, row_number() OVER (ORDER BY round(b_movie, 9) DESC, movie_id) AS place
    FROM model_movies
), candidates AS (
    SELECT * FROM model_users JOIN ranked ON place <= user_ratings + 10, model_mean
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY place) AS INTEGER) AS rank_no,
    movie_id, mu + b_movie + b_user AS prediction
FROM candidates ANTI JOIN used USING (user_id, movie_id) QUALIFY rank_no <= 10"""

EFFECTS_REFRESH = f"""
WITH {BASIC_MODEL_CTES}, {EVENTS_CTES}, together AS (
    SELECT user_id, movie_id, rating, split_id, is_test FROM history
    UNION ALL SELECT user_id, movie_id, rating, 1, false FROM used_events
), {fit_model_ctes("refreshed", "together", 4.3, 5.3)}
SELECT 'movie' AS kind, movie_id AS entity_id, b.movie_ratings AS n_ratings,
    b.movie_ratings - coalesce(a.movie_ratings, 0) AS n_added,
    a.b_movie AS old_effect, b.b_movie AS effect
FROM refreshed_movies AS b LEFT JOIN model_movies AS a USING (movie_id)
UNION ALL
SELECT 'user', user_id, b.user_ratings, b.user_ratings - coalesce(a.user_ratings, 0),
    a.b_user, b.b_user
FROM refreshed_users AS b LEFT JOIN model_users AS a USING (user_id)"""

SIMILAR_MOVIES = f"""
WITH {BASIC_MODEL_CTES}, residuals AS (
    SELECT user_id, movie_id, avg(rating) - any_value(prediction) AS residual
    FROM model GROUP BY user_id, movie_id
), cells AS (
    SELECT *, sqrt(sum(residual * residual) OVER (PARTITION BY movie_id)) AS norm
    FROM residuals QUALIFY norm >= 1e-9
), pairs AS (
    SELECT a.movie_id, b.movie_id AS neighbor_id, count(*) AS n_shared,
        sum(a.residual * b.residual / a.norm / b.norm) AS similarity
    FROM cells AS a JOIN cells AS b ON a.user_id = b.user_id AND a.movie_id != b.movie_id
    GROUP BY ALL HAVING n_shared >= 5 AND round(similarity, 9) > 0
)
SELECT movie_id, CAST(row_number() OVER (
        PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, neighbor_id
    ) AS INTEGER) AS rank_no, neighbor_id, n_shared, similarity
FROM pairs QUALIFY rank_no <= 10"""
