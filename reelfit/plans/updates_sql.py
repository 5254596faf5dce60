"""DuckDB reference queries for the first run of each job in ``updates``."""

from reelfit.plans.ingestion_sql import MOVIE_LINES_LOAD
from reelfit.plans.shared_sql import EVENTS_CTES, USABLE_RATINGS_CTES

_EVENT_COLUMNS = "event_id, user_id, movie_id, rating, rated_at"


def _unmatched_events_sql(*join_keys: str) -> str:
    join_condition = " AND ".join(
        f"events.{key} IS NOT DISTINCT FROM ratings.{key}" for key in join_keys
    )
    return f"WITH {EVENTS_CTES} SELECT {_EVENT_COLUMNS} FROM events ANTI JOIN ratings ON {join_condition}"


FEED_KNOWN_RATINGS = f"""
WITH {USABLE_RATINGS_CTES}, {EVENTS_CTES}
SELECT {_EVENT_COLUMNS} FROM events
WHERE user_id IN (SELECT user_id FROM used) AND movie_id IN (SELECT movie_id FROM used)"""

FEED_NEW_PAIRS = _unmatched_events_sql("user_id", "movie_id")

FEED_NEW_ROWS = _unmatched_events_sql("user_id", "movie_id", "rating", "rated_at")

RATINGS_TOUCHED_BY_FEED = f"""
WITH {EVENTS_CTES}
SELECT ratings.*, count(*) AS n_events,
    bool_or(event.rating IS NOT DISTINCT FROM ratings.rating
        AND event.rated_at IS NOT DISTINCT FROM ratings.rated_at) AS is_resent
FROM ratings JOIN used_events AS event USING (user_id, movie_id) GROUP BY ALL"""

RATINGS_UPSERT = f"""
WITH {USABLE_RATINGS_CTES}, {EVENTS_CTES}, rivals AS (
    SELECT user_id, movie_id, rating, rated_at, 0 AS origin, row_id AS id FROM used
    UNION ALL SELECT user_id, movie_id, rating, rated_at, 1, event_id FROM used_events
)
SELECT user_id, movie_id, rating, rated_at,
    CASE WHEN min(origin) OVER (PARTITION BY user_id, movie_id) = 1 THEN 'inserted'
        WHEN origin = 1 THEN 'updated' ELSE 'kept' END AS outcome
FROM rivals
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, origin DESC, id DESC
) = 1"""

CATALOG_UPSERT = f"""
WITH winners AS (
    SELECT movie_id, title, genres FROM ({MOVIE_LINES_LOAD}) WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_id DESC) = 1
)
SELECT *, 'kept' AS outcome FROM movies ANTI JOIN winners USING (movie_id)
UNION ALL
SELECT winners.*, CASE WHEN movies.movie_id IS NULL THEN 'inserted'
    WHEN winners.title = movies.title AND winners.genres = movies.genres THEN 'kept'
    ELSE 'updated' END
FROM winners LEFT JOIN movies ON winners.movie_id = movies.movie_id"""
