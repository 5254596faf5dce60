"""Common table expressions for the ``*_sql`` modules.

Those modules define each job's exact expected output in DuckDB SQL. They are not meant to scale:
they use whole-table windows, one pass per genre and cross joins. The tests compare the jobs' output
against these reference queries.
"""

from __future__ import annotations

from collections.abc import Sequence

from reelfit.functions.genres import STANDARD_GENRES, flag_name

ALL_GENRES = STANDARD_GENRES.labels

IS_USABLE = "user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)"

RELEASE_YEAR = """CASE WHEN regexp_full_match(right(left(title, -1), 4), ' *[+-]?[0-9]+ *')
    THEN CAST(right(left(title, -1), 4) AS INTEGER) END"""

# ``joined``: all ratings left-joined to movies; ``used``: only the valid ratings.
USABLE_RATINGS_CTES = f"""joined AS (
    SELECT ratings.*, title, genres, {RELEASE_YEAR} AS release_year,
        CAST(year(rated_at) AS INTEGER) AS review_year
    FROM ratings LEFT JOIN movies USING (movie_id)
), used AS (SELECT * FROM joined WHERE {IS_USABLE})"""

EVENTS_CTES = f"""events AS (SELECT DISTINCT * FROM rating_feed),
used_events AS (SELECT * FROM events WHERE {IS_USABLE})"""


def flags(data_type: str = "BOOLEAN") -> str:
    """Build a select list with one flag column per standard genre."""
    return ", ".join(
        f"CAST(contains(genres, '{label}') AS {data_type}) AS {flag_name(label)}"
        for label in ALL_GENRES
    )


def sample_ctes(name: str, source: str, seed: int, n_splits: int) -> str:
    """Build CTEs that repeat ``source`` per ``split_id`` and add its stratum and ``is_candidate``."""
    return f"""{name}_strata AS (
        SELECT {source}.*,
            CAST(len(list_filter(quartiles, lambda q: rating > q)) AS INTEGER) AS stratum
        FROM {source}, (SELECT quantile_cont(rating, [0.25, 0.5, 0.75]) AS quartiles FROM {source})
    ), {name} AS (
        SELECT *, count(*) OVER (PARTITION BY split_id, stratum) AS stratum_rows,
            row_number() OVER (
                PARTITION BY split_id, stratum
                ORDER BY md5('{seed}:' || split_id || ':' || row_id), row_id
            ) <= (stratum_rows + 9) // 10 AS is_candidate
        FROM {name}_strata, (SELECT CAST(range AS INTEGER) AS split_id FROM range(1, {n_splits + 1}))
    )"""


def split(name: str, source: str, seed: int, n_splits: int) -> str:
    """Add ``is_test`` to ``sample_ctes``: candidates whose user and movie have non-candidate rows."""
    return f"""{sample_ctes(f"{name}_drawn", source, seed, n_splits)}, {name} AS (
        SELECT * EXCLUDE (stratum, stratum_rows), is_candidate
            AND bool_or(NOT is_candidate) OVER (PARTITION BY split_id, user_id)
            AND bool_or(NOT is_candidate) OVER (PARTITION BY split_id, movie_id) AS is_test
        FROM {name}_drawn
    )"""


HISTORY_CTES = f"{USABLE_RATINGS_CTES}, history AS (SELECT *, 1 AS split_id, false AS is_test FROM used)"

HOLDOUT_CTES = f"""{USABLE_RATINGS_CTES}, {split("holdout", "used", 1, 1)}, development AS (
    SELECT * EXCLUDE (split_id, is_candidate, is_test) FROM holdout WHERE NOT is_test
)"""

SPLIT_PAIRS_CTES = f"""{HOLDOUT_CTES}, {split("pairs", "development", 2, 3)},
split_ids AS (SELECT CAST(range AS INTEGER) AS split_id FROM range(1, 4))"""


def fit_model_ctes(
    name: str,
    source: str,
    lambda_movie: float | str,
    lambda_user: float | str,
    genres: Sequence[str] = (),
    per: str = "split_id",
) -> str:
    """Build CTEs that add effects and ``prediction`` to ``source``, fitted on its non-test rows.

    ``genres`` are SQL expressions; the CTE ``{name}_<n>`` holds the ``effect`` of the n-th genre.
    """

    def train_window_agg(aggregate: str, extra_keys: str = "") -> str:
        return f"{aggregate} FILTER (NOT is_test) OVER (PARTITION BY {per}{extra_keys})"

    ctes = [f"""{name}_0 AS (SELECT *, {train_window_agg("avg(rating)")} AS mu,
            CAST(0 AS DOUBLE) AS g, CAST(0 AS DOUBLE) AS effect FROM {source})"""]
    for i, genre in enumerate(genres, 1):
        mean_residual = train_window_agg(
            "avg(rating - mu - g)", f", contains(genres, {genre})"
        )
        effect = f"coalesce({mean_residual}, 0)"
        ctes.append(
            f"""{name}_{i} AS (
                SELECT * REPLACE ({effect} AS effect, g + {effect} AS g) FROM {name}_{i - 1})"""
        )
    return f"""{", ".join(ctes)}, {name}_with_movies AS (
        SELECT *, {train_window_agg("count(*)", ", movie_id")} AS movie_ratings,
            g + {train_window_agg("sum(rating - mu - g)", ", movie_id")}
                / (movie_ratings + {lambda_movie}) AS b_movie
        FROM {name}_{len(genres)}
    ), {name} AS (
        SELECT *, {train_window_agg("count(*)", ", user_id")} AS user_ratings,
            {train_window_agg("sum(rating - mu - b_movie)", ", user_id")}
                / (user_ratings + {lambda_user}) AS b_user,
            mu + b_movie + b_user AS prediction
        FROM {name}_with_movies
    ), {name}_mean AS (SELECT any_value(mu) AS mu FROM {name}_0),
    {name}_movies AS (
        SELECT movie_id, any_value(movie_ratings) AS movie_ratings, any_value(g) AS b_genre,
            any_value(b_movie) AS b_movie
        FROM {name}_with_movies GROUP BY movie_id
    ), {name}_users AS (
        SELECT user_id, any_value(user_ratings) AS user_ratings, any_value(b_user) AS b_user
        FROM {name} GROUP BY user_id
    )"""


def quote_labels(labels: Sequence[str]) -> list[str]:
    """Quote genre labels as SQL string literals."""
    return [f"'{label}'" for label in labels]


def score_events_sql(events: str, model: str = "model") -> str:
    """Build a subquery that adds a single-split model's effects and prediction to ``events``."""
    return f"""(
        SELECT {events}.*, mu, b_movie, b_user, mu + b_movie + b_user AS prediction
        FROM {events} LEFT JOIN {model}_movies USING (movie_id)
            LEFT JOIN {model}_users USING (user_id), {model}_mean
    )"""


def profile(source: str) -> str:
    """Build the ``profile`` CTE, with one row per movie rated in ``source``."""
    return f"""profile AS (
        SELECT movie_id, avg(rating) AS avg_rating, count(*) AS movie_ratings, release_year, genres
        FROM {source} GROUP BY ALL
    )"""


def correlations_sql(source: str, target: str, numeric_columns: Sequence[str]) -> str:
    """Build a subquery ranking ``numeric_columns`` and all genres by correlation with ``target``."""
    feature_queries = [
        f"SELECT '{column}', {column}, {target} FROM {source}"
        for column in numeric_columns
    ]
    genre_flag = "CAST(contains(genres, genre) AS INTEGER)"
    feature_queries.append(
        f"SELECT genre, {genre_flag}, {target} FROM {source}, genre_list"
    )
    return f"""(
        SELECT feature, count(*) AS n_pairs, abs(corr(x, y)) AS abs_correlation,
            CAST(row_number() OVER (ORDER BY round(abs(corr(x, y)), 9) DESC, feature) AS INTEGER)
                AS rank_no
        FROM ({" UNION ALL ".join(feature_queries)}) AS observations(feature, x, y)
        WHERE x IS NOT NULL GROUP BY feature
        HAVING min(x) < max(x) AND max(y) - min(y) > 1e-12 * abs(max(y))
    )"""


BASIC_MODEL_CTES = f"{HISTORY_CTES}, {fit_model_ctes('model', 'history', 4.3, 5.3)}"
ALL_GENRE_MODEL_CTES = f"{HISTORY_CTES}, {fit_model_ctes('model', 'history', 5.4, 5.3, quote_labels(ALL_GENRES))}"
ALL_GENRE_HOLDOUT_MODEL_CTES = f"{HOLDOUT_CTES}, {fit_model_ctes('model', 'holdout', 5.4, 5.3, quote_labels(ALL_GENRES))}"
