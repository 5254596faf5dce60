"""DuckDB reference queries for the ``ingestion`` jobs."""

from reelfit.plans.shared_sql import RELEASE_YEAR


def _parse_field_sql(index: int, pattern: str, data_type: str) -> str:
    trimmed_field = f"trim(fields[{index}], ' ')"
    return f"CASE WHEN regexp_full_match({trimmed_field}, '{pattern}') THEN CAST({trimmed_field} AS {data_type}) END"


def _split_lines_sql(table: str) -> str:
    return f"""(
        SELECT *, trim(line, ' ') = '' AS is_blank, string_split(line, '::') AS fields
        FROM (SELECT *, regexp_replace(raw_line, '\\r\\z', '') AS line FROM {table})
    )"""


_ID_PATTERN = "[0-9]{1,18}"

PARSED_RATING_LINES = f"""(
    SELECT line_id, file_name, is_blank,
        {_parse_field_sql(1, _ID_PATTERN, "BIGINT")} AS user_id,
        {_parse_field_sql(2, _ID_PATTERN, "BIGINT")} AS movie_id,
        {_parse_field_sql(3, "[0-9]+([.][0-9]+)?", "DOUBLE")} AS rating,
        make_timestamp({_parse_field_sql(4, "[0-9]{1,11}", "BIGINT")} * 1000000) AS rated_at,
        user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
            AND rated_at IS NOT NULL AS is_valid
    FROM (
        SELECT * REPLACE (CASE WHEN len(fields) = 4 THEN fields END AS fields)
        FROM {_split_lines_sql("rating_lines")}
    )
)"""

RATING_LINES_LOAD = f"""
SELECT * EXCLUDE (file_name, is_blank) FROM {PARSED_RATING_LINES} WHERE NOT is_blank"""

MOVIE_LINES_LOAD = f"""
SELECT line_id, {_parse_field_sql(1, _ID_PATTERN, "BIGINT")} AS movie_id, coalesce(fields[2], '') AS title,
    coalesce(array_to_string(fields[3:], '::'), '') AS genres, movie_id IS NOT NULL AS is_valid
FROM {_split_lines_sql("movie_lines")} WHERE NOT is_blank"""

INPUT_QUALITY_REPORT = f"""
WITH checks AS (
    SELECT count(*) AS n_checked, unnest(map_entries(MAP {{
        'null_user': count(*) - count(user_id),
        'null_movie': count(*) - count(movie_id),
        'null_rating': count(*) - count(rating),
        'null_time': count(*) - count(rated_at),
        'off_scale': count(*) FILTER (rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)),
        'unlisted_movie': count(movie_id) FILTER (movie_id NOT IN (SELECT movie_id FROM movies)),
        'repeated_pair': count(pair) - count(DISTINCT pair)
    }})) AS entry
    FROM (SELECT *, user_id || ':' || movie_id AS pair FROM ratings)
    UNION ALL
    SELECT count(*), unnest(map_entries(MAP {{
        'no_release_year': count(*) - count({RELEASE_YEAR}),
        'no_known_genre': count(*) FILTER (
            NOT EXISTS (FROM genre_list WHERE contains(genres, genre))),
        'unrated_movie': count(*) FILTER (
            NOT EXISTS (FROM ratings WHERE ratings.movie_id = movies.movie_id))
    }}))
    FROM movies
)
SELECT entry.key AS check_name, n_checked, entry.value AS n_failed FROM checks"""
