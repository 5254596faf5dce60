"""DuckDB reference queries for the jobs in ``profiling``."""

from reelfit.plans.preparation_sql import PREVIEW_ROWS
from reelfit.plans.shared_sql import (
    HOLDOUT_CTES,
    USABLE_RATINGS_CTES,
    correlations_sql,
    flags,
    profile,
)

_GENRE_COUNTS = """(
    SELECT genre, CAST(coalesce(sum(movie_ratings), 0) AS BIGINT) AS n_ratings,
        count(movie_id) AS n_movies
    FROM genre_list LEFT JOIN profile ON contains(genres, genre) GROUP BY genre
)"""
_YEAR_COLUMNS = ("release_year", "review_year")

MOVIE_RANKING = correlations_sql(
    "profile", "avg_rating", ("movie_ratings", "release_year")
)

MOVIE_PROFILE = f"""
WITH {USABLE_RATINGS_CTES}, {profile("used")}
SELECT * EXCLUDE (genres), {flags()} FROM profile ORDER BY movie_id"""

USER_PROFILE = f"""
WITH {USABLE_RATINGS_CTES}
SELECT user_id, count(*) AS user_ratings, avg(rating) AS avg_rating FROM used GROUP BY user_id"""

GENRE_COUNTS = (
    f"WITH {USABLE_RATINGS_CTES}, {profile('used')} SELECT * FROM {_GENRE_COUNTS}"
)

RATING_CORRELATIONS = f"WITH {USABLE_RATINGS_CTES} SELECT * FROM {correlations_sql('used', 'rating', _YEAR_COLUMNS)}"

MOVIE_CORRELATIONS = (
    f"WITH {USABLE_RATINGS_CTES}, {profile('used')} SELECT * FROM {MOVIE_RANKING}"
)

EXPLORATION_BUNDLE = f"""
WITH {HOLDOUT_CTES}, {profile("development")}
SELECT 'size' AS section, 'ratings' AS label, CAST(count(*) AS DOUBLE) AS amount FROM development
UNION ALL SELECT 'size', 'users', count(DISTINCT user_id) FROM development
UNION ALL SELECT 'size', 'movies', count(DISTINCT movie_id) FROM development
UNION ALL SELECT 'genre_ratings', genre, n_ratings FROM {_GENRE_COUNTS}
UNION ALL SELECT 'genre_movies', genre, n_movies FROM {_GENRE_COUNTS}
UNION ALL SELECT 'rating_correlation', feature, abs_correlation
    FROM {correlations_sql("development", "rating", _YEAR_COLUMNS)}
UNION ALL SELECT 'movie_correlation', feature, abs_correlation FROM {MOVIE_RANKING}"""


def _describe_result_sql(result_name: str, query: str) -> str:
    return f"""
    SELECT '{result_name}' AS result_name, count(*) AS n_rows,
        (SELECT string_agg(column_name, ',' ORDER BY column_name) FROM (DESCRIBE {query}))
            AS column_names,
        CAST(coalesce(sum(len(cells) - list_count(cells)), 0) AS BIGINT) AS n_nulls
    FROM (SELECT [*COLUMNS(*)] AS cells FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM ({query})))"""


REPORT_BUNDLE_RELOAD = " UNION ALL ".join(
    [
        _describe_result_sql("preview", PREVIEW_ROWS),
        _describe_result_sql("genres", "SELECT * FROM genre_list"),
        _describe_result_sql("movie_profile", MOVIE_PROFILE),
        _describe_result_sql("user_profile", USER_PROFILE),
    ]
)
