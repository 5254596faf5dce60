"""Genre vocabulary and bitmask encoding of a movie's genres.

Genre flags are packed into one ``genre_bits`` bitmask, so joins and shuffles move eight bytes
instead of a column per genre. If the genres are unknown, the bitmask and all flags are null.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfit.functions.literals import typed_literal

MAX_GENRES = 63


def flag_name(label: str) -> str:
    """Return a genre's flag column name, e.g. ``is_film_noir`` for ``Film-Noir``."""
    return "is_" + re.sub(r"\W+", "_", label.lower())


@dataclass(frozen=True)
class GenreVocabulary:
    """An ordered genre vocabulary. Bit ``i`` of ``genre_bits`` corresponds to ``labels[i]``."""

    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.labels) > MAX_GENRES:
            raise ValueError(f"a vocabulary holds at most {MAX_GENRES} genres")
        if len({flag_name(label) for label in self.labels}) < len(self.labels):
            raise ValueError(
                f"genre labels must give distinct column names: {self.labels}"
            )

    @classmethod
    def from_table(cls, genres_df: DataFrame) -> GenreVocabulary:
        """Build the vocabulary from a DataFrame with ``genre`` and ``genre_no`` columns."""
        rows = genres_df.orderBy("genre_no", "genre").take(MAX_GENRES + 1)
        return cls(tuple(row.genre for row in rows))

    def bit(self, label: str) -> int:
        """Return the genre's bit value in ``genre_bits``."""
        return 1 << self.labels.index(label)

    def pack(self, genres_col: str = "genres") -> Column:
        """Encode a string column as ``genre_bits``, matching labels as case-sensitive substrings."""
        text = F.col(genres_col)
        bit_values = (
            text.contains(label).cast("long") * self.bit(label) for label in self.labels
        )
        return sum(bit_values, F.when(text.isNotNull(), F.lit(0).cast("long")))

    def flags(
        self, labels: Sequence[str] | None = None, data_type: str = "boolean"
    ) -> list[Column]:
        """Unpack ``genre_bits`` into one ``is_<genre>`` column per label."""
        return [
            F.expr(f"CAST(genre_bits & {self.bit(label)} != 0 AS {data_type})").alias(
                flag_name(label)
            )
            for label in (self.labels if labels is None else labels)
        ]

    def unpivot(self, df: DataFrame, labels: Sequence[str] | None = None) -> DataFrame:
        """Explode each row into one per label, adding ``genre``, ``genre_no`` and ``in_genre``."""
        entries = [
            {"genre": label, "genre_no": self.labels.index(label) + 1}
            for label in (self.labels if labels is None else labels)
        ]
        return df.select(
            "*",
            F.inline(
                typed_literal(entries, "array<struct<genre:string,genre_no:int>>")
            ),
        ).withColumn("in_genre", F.expr("getbit(genre_bits, genre_no - 1) = 1"))


# The default vocabulary, in the order in which genre effects are fitted.
STANDARD_GENRES = GenreVocabulary(
    (
        "Action",
        "Adventure",
        "Animation",
        "Children",
        "Comedy",
        "Crime",
        "Documentary",
        "Drama",
        "Fantasy",
        "Film-Noir",
        "Horror",
        "Musical",
        "Mystery",
        "Romance",
        "Sci-Fi",
        "Thriller",
        "War",
        "Western",
    )
)
