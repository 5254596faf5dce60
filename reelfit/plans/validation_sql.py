"""DuckDB reference queries for the jobs in ``validation``."""

from reelfit.plans.shared_sql import (
    ALL_GENRE_HOLDOUT_MODEL_CTES,
    ALL_GENRE_MODEL_CTES,
    ALL_GENRES,
    EVENTS_CTES,
    RELEASE_YEAR,
    USABLE_RATINGS_CTES,
    fit_model_ctes,
    quote_labels,
)

TEMPORAL_BACKTEST = f"""
WITH {USABLE_RATINGS_CTES}, dated AS (
    SELECT *, CAST(rated_at AS DATE) AS rated_day, count(*) OVER () AS n_dated,
        row_number() OVER (ORDER BY rated_at) - 1 AS n_earlier
    FROM used WHERE rated_at IS NOT NULL
), fold_numbers AS (SELECT CAST(range AS INTEGER) AS split_id FROM range(1, 4)), ends AS (
    SELECT split_id,
        max(rated_day) FILTER (n_earlier * 10 <= (n_dated - 1) * (6 + split_id)) AS train_end,
        max(rated_day) FILTER (n_earlier * 10 <= (n_dated - 1) * (7 + split_id)) AS test_end
    FROM dated, fold_numbers GROUP BY split_id
), folds AS (
    SELECT *, rated_day > train_end AS is_test FROM dated JOIN ends ON rated_day <= test_end
), {fit_model_ctes("model", "folds", 5.4, 5.3, quote_labels(ALL_GENRES))}
SELECT split_id AS fold_no, min(rated_day) FILTER (is_test) AS first_day,
    max(rated_day) FILTER (is_test) AS last_day, count(*) FILTER (NOT is_test) AS n_train,
    count(*) FILTER (is_test) AS n_test, count(*) FILTER (is_test AND prediction IS NULL) AS n_cold,
    sqrt(avg(pow(mu - rating, 2)) FILTER (is_test)) AS mean_only_rmse,
    sqrt(avg(pow(prediction - rating, 2)) FILTER (is_test)) AS warm_rmse,
    sqrt(avg(pow(mu + coalesce(b_movie, g) + coalesce(b_user, 0) - rating, 2)) FILTER (is_test))
        AS rmse
FROM fold_numbers LEFT JOIN model USING (split_id) GROUP BY split_id"""

MODEL_GAIN_INTERVALS = f"""
WITH {ALL_GENRE_HOLDOUT_MODEL_CTES}, {fit_model_ctes("plain", "holdout", 0, 0)},
{fit_model_ctes("basic", "holdout", 4.3, 5.3)},
{fit_model_ctes("two_genre", "holdout", 4.9, 5.3, quote_labels(["Drama", "Horror"]))}, errors AS (
    SELECT step, label, row_id, user_id, pow(prediction - rating, 2) AS square FROM (
        SELECT 0 AS step, 'additive_basic' AS label, * FROM plain
        UNION ALL SELECT 1, 'reg_additive_basic', * FROM basic
        UNION ALL SELECT 2, 'reg_additive_two_genre', * FROM two_genre
        UNION ALL SELECT 3, 'reg_additive_all_genre', * FROM model
    ) WHERE is_test
), paired AS (
    SELECT later.*, earlier.label AS compared_with, earlier.square AS earlier_square,
        earlier.square - later.square
            - avg(earlier.square - later.square) OVER (PARTITION BY later.step) AS deviation
    FROM errors AS later
        JOIN errors AS earlier ON earlier.row_id = later.row_id AND earlier.step = later.step - 1
), users AS (
    SELECT label, compared_with, user_id, count(*) AS n, sum(square) AS squares,
        sum(earlier_square) AS earlier_squares, sum(deviation) AS deviation
    FROM paired GROUP BY ALL
)
SELECT label AS model, compared_with, CAST(sum(n) AS BIGINT) AS n_test, count(*) AS n_users,
    sqrt(sum(squares) / n_test) AS rmse, sqrt(sum(earlier_squares) / n_test) - rmse AS gain,
    sqrt(sum(deviation * deviation) * n_users / nullif(n_users - 1, 0)) / n_test
        / nullif(2 * rmse + gain, 0) AS se,
    gain - 1.959963984540054 * se AS gain_low, gain + 1.959963984540054 * se AS gain_high
FROM users GROUP BY label, compared_with"""

RANKING_QUALITY = f"""
WITH {ALL_GENRE_HOLDOUT_MODEL_CTES}, rated AS (
    SELECT user_id, movie_id, greatest(avg(rating), 0) AS stars
    FROM holdout WHERE is_test GROUP BY ALL
), means AS (SELECT movie_id, avg(rating) AS movie_mean FROM development GROUP BY movie_id),
orderings AS (SELECT unnest(['ideal', 'popularity', 'genres', 'movie_mean', 'model']) AS ordering),
placed AS (
    SELECT user_id, ordering, stars, row_number() OVER (
        PARTITION BY user_id, ordering
        ORDER BY round(CASE ordering WHEN 'popularity' THEN movie_ratings WHEN 'genres' THEN b_genre
            WHEN 'movie_mean' THEN movie_mean WHEN 'model' THEN b_movie ELSE stars END, 9) DESC,
            movie_id
    ) AS place
    FROM rated JOIN model_movies USING (movie_id) JOIN means USING (movie_id), orderings
), gains AS (
    SELECT user_id, ordering, sum(stars / log2(place + 1)) AS gain
    FROM placed WHERE place <= 10 GROUP BY ALL HAVING count(*) > 1
), shares AS (
    SELECT gains.ordering, gains.gain / best.gain AS reached
    FROM gains JOIN gains AS best USING (user_id) WHERE best.ordering = 'ideal' AND best.gain > 0
)
SELECT ordering, count(reached) AS n_users, avg(reached) AS ndcg
FROM orderings LEFT JOIN shares USING (ordering) WHERE ordering != 'ideal' GROUP BY ordering"""

PREDICTION_CALIBRATION = f"""
WITH {ALL_GENRE_HOLDOUT_MODEL_CTES}
SELECT floor(2 * round(prediction, 9)) / 2 AS half_stars, count(*) AS n_test,
    avg(prediction) AS avg_prediction, avg(rating) AS avg_rating,
    sqrt(avg(pow(prediction - rating, 2))) AS rmse,
    sqrt(avg(pow(least(greatest(prediction, 0.5), 5) - rating, 2))) AS clipped_rmse
FROM model WHERE is_test GROUP BY ALL"""


def _variances_sql(entity_type: str, source: str, residual: str) -> str:
    return f"""(
        SELECT '{entity_type}' AS kind, count(*) AS n_entities,
            sum((n - 1) * spread) / nullif(sum(n - 1), 0) AS within_variance,
            avg(mean * mean) - within_variance * avg(1 / n) AS between_variance,
            CASE WHEN between_variance > 0 THEN within_variance / between_variance END AS shrinkage
        FROM (
            SELECT count(*) AS n, avg({residual}) AS mean, var_samp({residual}) AS spread
            FROM {source} GROUP BY {entity_type}_id
        )
    )"""


ESTIMATED_LAMBDAS = f"""
WITH {ALL_GENRE_MODEL_CTES}, of_movies AS {_variances_sql("movie", "model", "rating - mu - g")}, shrunk AS (
    SELECT user_id, rating - mu - g
        - coalesce(sum(rating - mu - g) OVER movie / (count(*) OVER movie + shrinkage), 0) AS rest
    FROM model, of_movies WINDOW movie AS (PARTITION BY movie_id)
)
SELECT * FROM of_movies UNION ALL {_variances_sql("user", "shrunk", "rest")}"""

FEED_DRIFT = f"""
WITH {USABLE_RATINGS_CTES}, {EVENTS_CTES}, sides AS (
    SELECT * FROM (
        SELECT movie_id, rating, 0 AS is_new FROM used
        UNION ALL SELECT movie_id, rating, 1 FROM used_events
    ) LEFT JOIN movies USING (movie_id)
), observations(feature, x, is_new) AS (
    SELECT 'rating', CASE WHEN rating * 2 IN (FROM range(1, 11)) THEN rating END, is_new FROM sides
    UNION ALL SELECT 'release_decade', floor(({RELEASE_YEAR}) / 10), is_new FROM sides
    UNION ALL SELECT genre, CAST(contains(genres, genre) AS INTEGER), is_new FROM sides, genre_list
), changes AS (
    SELECT feature, sum(is_new) / nullif(sum(sum(is_new)) OVER whole, 0)
        - sum(1 - is_new) / nullif(sum(sum(1 - is_new)) OVER whole, 0) AS change
    FROM observations GROUP BY feature, x WINDOW whole AS (PARTITION BY feature)
), distances AS (SELECT feature, sum(abs(change)) / 2 AS distance FROM changes GROUP BY feature)
SELECT *, CAST(row_number() OVER (ORDER BY round(distance, 9) DESC, feature) AS INTEGER) AS rank_no
FROM distances"""
