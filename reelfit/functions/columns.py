"""Row-level column expressions for ratings and the movie catalogue."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_rating() -> Column:
    """Check for non-null user and movie ids and a finite rating. The result is never null."""
    rating = F.col("rating")
    return (
        F.col("user_id").isNotNull()
        & F.col("movie_id").isNotNull()
        & rating.isNotNull()
        & (rating > -math.inf)
        # Spark orders NaN above infinity, so this rejects NaN as well.
        & (rating < math.inf)
    )


def release_year(title_col: str = "title") -> Column:
    """Parse the year from the four characters before the title's last, or null if not an integer.

    Parsing is positional: ``Up (2009)`` and ``Up [2009]`` give 2009; a trailing space gives null.
    """
    year_str = F.substring(title_col, -5, 4)
    return F.when(year_str.rlike(r"\A *[+-]?[0-9]+ *\z"), year_str.try_cast("int"))


def review_year(timestamp_col: str = "rated_at") -> Column:
    """Extract the year from a UTC ``TIMESTAMP_NTZ``, regardless of the session time zone."""
    return F.year(timestamp_col)


def decade(year: Column) -> Column:
    """Round the year down to a multiple of ten."""
    return year - F.pmod(year, F.lit(10))


def order_of_magnitude(count_col: str) -> Column:
    """Round a positive integer down to a power of ten."""
    n_digits = F.length(F.col(count_col).cast("string"))
    return F.pow(10, n_digits - 1).cast("long")


def utc_timestamp(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC ``TIMESTAMP_NTZ``, regardless of the session time zone."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return epoch + epoch_seconds * F.expr("INTERVAL 1 SECOND")
