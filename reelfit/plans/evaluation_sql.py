"""DuckDB reference queries for the ``evaluation`` jobs."""

from collections.abc import Sequence

from reelfit.plans.profiling_sql import MOVIE_RANKING
from reelfit.plans.shared_sql import (
    ALL_GENRE_HOLDOUT_MODEL_CTES,
    ALL_GENRES,
    BASIC_MODEL_CTES,
    EVENTS_CTES,
    HOLDOUT_CTES,
    SPLIT_PAIRS_CTES,
    fit_model_ctes,
    profile,
    quote_labels,
    score_events_sql,
)

_PAIR_COLUMNS = "split_id, is_test, user_id, movie_id, rating"
_CANDIDATE_COLUMNS = "split_id, lambda_movie, lambda_user"


def _rmse_sql(condition: str = "is_test", prediction: str = "prediction") -> str:
    return f"sqrt(avg(pow({prediction} - rating, 2)) FILTER ({condition}))"


def _rmse_comparison_sql(lambda_movie: float, genres: Sequence[str]) -> str:
    return f"""
    WITH {SPLIT_PAIRS_CTES}, candidates AS (
        SELECT CAST(m AS DOUBLE) AS lambda_movie, CAST(u AS DOUBLE) AS lambda_user
        FROM (VALUES (0, 0), ({lambda_movie}, 5.3)) AS presets(m, u)
    ), tried AS (SELECT {_PAIR_COLUMNS}, genres, candidates.* FROM pairs, candidates),
    {fit_model_ctes("model", "tried", "lambda_movie", "lambda_user", quote_labels(genres), _CANDIDATE_COLUMNS)}
    SELECT split_id, lambda_movie > 0 AS regularized, lambda_movie, lambda_user,
        count(*) FILTER (NOT is_test) AS n_train, count(*) FILTER (is_test) AS n_test,
        any_value(mu) AS mu, {_rmse_sql()} AS rmse
    FROM (SELECT * FROM split_ids, candidates) LEFT JOIN model USING ({_CANDIDATE_COLUMNS})
    GROUP BY ALL"""


ADDITIVE_BASIC_RMSE = _rmse_comparison_sql(4.3, ())
ADDITIVE_TWO_GENRE_RMSE = _rmse_comparison_sql(4.9, ("Drama", "Horror"))
ADDITIVE_ALL_GENRE_RMSE = _rmse_comparison_sql(5.4, ALL_GENRES)

LAMBDA_GRID_SCORES = f"""
WITH {SPLIT_PAIRS_CTES}, whole AS (SELECT CAST(range AS INTEGER) AS strength FROM range(11)),
tried AS (SELECT {_PAIR_COLUMNS}, strength AS lambda_movie FROM pairs, whole),
{fit_model_ctes("model", "tried", "lambda_movie", 0, per="split_id, lambda_movie")}, tests AS (
    SELECT split_id, lambda_movie, strength AS lambda_user, is_test, rating,
        mu + b_movie + b_user * user_ratings / (user_ratings + strength) AS prediction
    FROM model, whole WHERE is_test
), scores AS (
    SELECT {_CANDIDATE_COLUMNS}, {_rmse_sql()} AS rmse
    FROM (SELECT * FROM split_ids, whole AS m(lambda_movie), whole AS u(lambda_user))
        LEFT JOIN tests USING ({_CANDIDATE_COLUMNS})
    GROUP BY ALL
)
SELECT lambda_movie, lambda_user, max(rmse) FILTER (split_id = 1) AS rmse_1,
    max(rmse) FILTER (split_id = 2) AS rmse_2, max(rmse) FILTER (split_id = 3) AS rmse_3,
    (rmse_1 + rmse_2 + rmse_3) / 3 AS mean_rmse,
    2 * (rmse_1 + rmse_2 + rmse_3) + max(rmse) - min(rmse) AS lambda_score
FROM scores GROUP BY lambda_movie, lambda_user"""


def _feed_score_sql(regularized: bool, model: str) -> str:
    return f"""SELECT {regularized} AS regularized, count(*) AS n_events,
        count(*) - count(prediction) AS n_unscored, {_rmse_sql("true")} AS rmse_scored,
        CASE WHEN n_unscored = 0 THEN rmse_scored END AS rmse
    FROM {score_events_sql("used_events", model)}"""


FEED_RMSE = f"""
WITH {BASIC_MODEL_CTES}, {EVENTS_CTES}, {fit_model_ctes("plain", "history", 0, 0)}
{_feed_score_sql(False, "plain")} UNION ALL {_feed_score_sql(True, "model")}"""

STRONGEST_GENRES_MODEL = f"""
WITH {HOLDOUT_CTES}, {profile("development")}, chosen AS (
    SELECT list(feature ORDER BY rank_no)[1] AS first_genre,
        list(feature ORDER BY rank_no)[2] AS second_genre
    FROM {MOVIE_RANKING} JOIN genre_list ON feature = genre
), labelled AS (SELECT * FROM holdout, chosen),
{fit_model_ctes("model", "labelled", 4.9, 5.3, ["first_genre", "second_genre"])}
SELECT * FROM chosen, (SELECT count(*) FILTER (is_test) AS n_test, {_rmse_sql()} AS rmse FROM model)"""

_STAGES = {
    "mean": "mu",
    "genres": "mu + g",
    "movie": "mu + b_movie",
    "user": "prediction",
}

EFFECT_ABLATION = f"WITH {ALL_GENRE_HOLDOUT_MODEL_CTES}" + " UNION ALL ".join(f"""
    SELECT '{stage}' AS stage, count(*) FILTER (is_test) AS n_test,
        {_rmse_sql("NOT is_test", prediction)} AS train_rmse,
        {_rmse_sql("is_test", prediction)} AS test_rmse
    FROM model""" for stage, prediction in _STAGES.items())

ERROR_BY_SUPPORT = f"""
WITH {HOLDOUT_CTES}, {fit_model_ctes("model", "holdout", 4.3, 5.3)}
SELECT CAST(pow(10, floor(log10(user_ratings))) AS BIGINT) AS user_support,
    CAST(pow(10, floor(log10(movie_ratings))) AS BIGINT) AS movie_support,
    count(*) AS n_test, {_rmse_sql()} AS rmse, avg(prediction - rating) AS mean_error
FROM model WHERE is_test GROUP BY ALL"""

ERROR_BY_GENRE = f"""
WITH {ALL_GENRE_HOLDOUT_MODEL_CTES}, {fit_model_ctes("basic", "holdout", 4.3, 5.3)}, tests AS (
    SELECT true AS is_basic, genres, rating, prediction FROM basic WHERE is_test
    UNION ALL SELECT false, genres, rating, prediction FROM model WHERE is_test
)
SELECT genre, count(*) FILTER (is_basic) AS n_test, {_rmse_sql("is_basic")} AS rmse_basic,
    {_rmse_sql("NOT is_basic")} AS rmse_all_genre
FROM genre_list LEFT JOIN tests ON contains(genres, genre) GROUP BY genre"""

RESIDUAL_BY_YEARS = f"""
WITH {BASIC_MODEL_CTES}
SELECT CAST(floor(release_year / 10) * 10 AS INTEGER) AS release_decade, review_year,
    count(*) AS n_ratings, avg(rating) AS avg_rating, avg(rating - prediction) AS avg_residual
FROM model WHERE release_year IS NOT NULL AND review_year IS NOT NULL GROUP BY ALL"""

SPLIT_PREDICTIONS = f"""
WITH {SPLIT_PAIRS_CTES}, {fit_model_ctes("model", "pairs", 5.4, 5.3, quote_labels(ALL_GENRES))}
SELECT split_id, row_id, user_id, movie_id, title, rating, prediction FROM model WHERE is_test"""
