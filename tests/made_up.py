"""Small edge-case tables for tests. All content, including the corrupted text, is synthetic."""

from __future__ import annotations

import math
import random
import zipfile
from datetime import datetime, timedelta

from reelfit.functions.genres import STANDARD_GENRES
from tests.support import build_zip

GUEST, BLOCKBUSTER = 7, 1

_EDGE_CASE_MOVIES = [
    ("Harbour Lights (1994)", "Drama"),
    (None, "Horror|Sci-Fi"),
    ("1984", None),
    ("Trailing Space (2009) ", ""),
    ("Bracketed [2009]", "Children's|Post-War"),
    ("Before Time (-199)", "drama|Docudrama"),
    ("Spaced ( 42 )", "Drama|Drama, Horror"),
    ("Fraction (19.5)", "Widescreen"),
    ("Tabbed (\t199)", "Fantasy|Thriller"),
    ("Line (199\n)", "Thriller"),
    ("Ümläüt 🎬 (2001)", "Film-Noir"),
    ("", "Fantasy"),
    ("7)", "Comedy"),
]

EDGE_CASE_RATING_LINES = [
    "1::2::3.5::946684799",
    "1::2::3.5::946684799",
    " 007 :: 2 :: 4.00 :: 946684800 \r",
    "999999999999999999::2::6::99999999999",
    "",
    "  \r",
    "\t",
    "user::movie::rating::time",
    "1::2::3::4\r\r",
    "1::2::3",
    "1::2::3::4::5::6",
    "1:::2::3::4",
    "::::::",
    "1,2,3,4",
    "1::2::NaN::4",
    "1::2::3,5::4",
    "1::2::4.::4",
    "1::2::.5::4",
    "-1::+2::1e3::4",
    "1234567890123456789::2::3::1700000000000",
    "١::2::3::4",
    "1::2::3::4\u0085",
]

EDGE_CASE_MOVIE_LINES = [
    "1::Harbour Lights (1994)::Drama",
    "2::::Horror|Sci-Fi",
    '900::"Q" Side: A (1995)::Drama',
    " 0900 ::a::b::c\r",
    "901::Only a Title",
    "902",
    "903:::Colon::",
    "3::1984",
    "4::Trailing Space (2009) ::",
    "5::bracketed [2009]::Children's|Post-War",
    "904::" + "Long 🎬 " * 2000 + "(2024)::War",
    "",
    "   ",
    "movie::title::genres",
    "::No Id (2000)::War",
    "9x::Bad Id (2000)::War",
]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate skewed input tables: one user and one movie each have about a third of the ratings."""
    rng = random.Random(1)
    # No movie is a Western, so that genre's flag is constant.
    genre_pool = [*STANDARD_GENRES.labels[:-1], *["Drama", "Horror"] * 3]
    movie_fields = _EDGE_CASE_MOVIES + [
        (f"Film {i} ({rng.randint(1950, 2020)})", "|".join(rng.sample(genre_pool, 2)))
        for i in range(140)
    ]
    movies = [(movie_id, *fields) for movie_id, fields in enumerate(movie_fields, 1)]

    def generate_rating(year: int, n_users: int, n_movies: int) -> tuple:
        user_id = (
            GUEST if rng.random() < 1 / 3 else 2**33 + int(n_users * rng.random() ** 3)
        )
        movie_id = BLOCKBUSTER if rng.random() < 1 / 3 else rng.randint(1, n_movies)
        rating = 3 + math.sin(user_id) / 2 + math.cos(movie_id) / 2 + rng.gauss(0, 0.7)
        rated_at = datetime(year, 1, 1) + timedelta(hours=rng.randint(-100, 100))
        return user_id, movie_id, min(max(round(2 * rating) / 2, 0.5), 5.0), rated_at

    noon = datetime(2020, 6, 1, 12)
    edge_case_ratings = [
        *[(None, 1, 3.0, noon), (GUEST, None, 3.0, noon), (None, None, None, None)] * 2,
        *[
            (GUEST, 2, rating, noon)
            for rating in (None, math.nan, math.inf, -math.inf, 0.0, 3.25)
        ],
        *[
            (11, 3, 6.0, None),
            (11, 3, 2.0, None),
            (12, 2**40, 1.0, datetime(1970, 1, 1)),
        ]
        * 2,
        (13, 4, 4.0, datetime(2019, 12, 31, 23, 59, 59)),
        *[(100 + i, 5, 1.0 + i % 5, noon) for i in range(30)],
        *[(GUEST, 500 + i, 1.0 + i % 4, noon) for i in range(30)],
    ]
    history = edge_case_ratings + [
        generate_rating(rng.randint(2005, 2023), 90, 145) for _ in range(1800)
    ]
    ratings = [(3 * i + 2, *row) for i, row in enumerate(history)]

    events = (
        edge_case_ratings[:20]
        + history[-10:]
        + [generate_rating(2024, 110, 160) for _ in range(300)]
    )
    feed = [
        (2**35 + i, *row, datetime(2024, 1, 1) + timedelta(minutes=20 * i))
        for i, row in enumerate(events)
    ]
    feed.append((1, 999, 999, 3.0, None, datetime(2024, 3, 1, 23, 59, 59)))
    feed += feed[::9]
    for table in (ratings, feed, movies):
        rng.shuffle(table)

    return {
        "ratings": ratings,
        "movies": movies,
        "rating_feed": feed,
        "rating_lines": [
            *(
                (2 * i, f"file-{i % 3}.dat", line)
                for i, line in enumerate(EDGE_CASE_RATING_LINES)
            ),
            (999, "only-blank.dat", ""),
        ],
        "movie_lines": [
            (2 * i, "movies.dat", line) for i, line in enumerate(EDGE_CASE_MOVIE_LINES)
        ],
        "export_archives": [
            (10 * i, f"club-{i:02d}.zip", content)
            for i, content in enumerate(
                _make_edge_case_archives(history[-900:], movies), 1
            )
        ],
    }


def _make_edge_case_archives(
    ratings: list[tuple], movies: list[tuple]
) -> list[bytes | None]:
    def make_members(
        rating_lines: list[str], movie_lines: list[str], newline: str
    ) -> dict[str, str]:
        return {
            "export/ratings.dat": newline.join(rating_lines),
            "export/movies.dat": newline.join([*movie_lines, ""]),
        }

    rating_records = [
        f"{user_id}::{movie_id}::{rating}::{int((rated_at - datetime(1970, 1, 1)).total_seconds())}"
        for user_id, movie_id, rating, rated_at in ratings
    ]
    movie_records = [
        f"{movie_id}::{title}::{genres}"
        for movie_id, title, genres in movies
        if 13 < movie_id < 140
    ]
    edge_case_zip = build_zip(
        make_members(EDGE_CASE_RATING_LINES, EDGE_CASE_MOVIE_LINES, "\n")
    )
    uncompressed_zip = build_zip(
        make_members(rating_records[:9], movie_records[:3], "\n"), zipfile.ZIP_STORED
    )
    return [
        build_zip(
            {
                **make_members(rating_records[:500], movie_records, "\n"),
                "export/old/ratings.dat": rating_records[0],
            }
        ),
        build_zip(
            {
                "export/": "",
                **make_members(
                    rating_records[500:], ["20::Relisted (1999)::War"], "\r\n"
                ),
            }
        ),
        edge_case_zip,
        edge_case_zip,
        uncompressed_zip,
        uncompressed_zip.replace(
            rating_records[8].encode(), rating_records[8].encode()[::-1]
        ),
        edge_case_zip[: len(edge_case_zip) // 2],
        b"not a zip file",
        b"",
        None,
        build_zip({}),
        build_zip({"export/ratings.dat": "\n"}),
        build_zip(
            {
                "export/ratings.dat": "",
                "export/movies.dat": b"21::Bad Byte \xff (2000)::War",
            }
        ),
    ]
