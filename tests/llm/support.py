"""Small synthetic corpora, assertion helpers and reference implementations for the LLM tests."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import cache
from random import Random

import duckdb
import numpy as np
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.functions.literals import create_small_df
from tests.support import assert_rows_equal, rows_of

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row_key",
    "row",
    "kept",
    "salt",
    "hash",
    "content",
    "position",
    "group",
    "ids",
    "a.b",
)

_SYLLABLES = "ka lo mi ne su ta vi ro pe du an el is or um".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r ",
    "x",
    " leading and trailing ",
    "two  spaces,   three\tand\n\nlines \n here\r\n",
    "It's they're we'll ISN'T 12345 3.14 a-b_c!!!",
    "café café ́mark ΟΔΟΣ İstanbul Straße",
    "no break  thin  wide　 next\u0085 unit\x1f sep ▁ a▁b",
    "日本語のテキスト 한국어 텍스트 हिन्दी पाठ 🎬 👩‍👩‍👧 end",
    "a <|endoftext|> b<|endoftext|>c  <|startoftext|> <|ENDOFTEXT|> <s> </s> <unk>",
    "nul\x00inside \x00 � \U0010ffff",
    "w" * 3000,
]


def generate_text(rng: Random, n_words: int) -> str:
    """Generate sentences of synthetic words, with random line breaks between sentences."""
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = (
        " ".join(words[i : i + 12]).capitalize() for i in range(0, n_words, 12)
    )
    return "".join(
        f"{sentence}.{rng.choice('   ' + chr(10))}" for sentence in sentences
    ).strip()


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows with edge-case texts, a very long text, and null, duplicate, negative or huge ids."""
    rng = Random(1)
    duplicate_text = generate_text(rng, 40)
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (2**62, generate_text(rng, 60_000)),
        *[(-5, duplicate_text)] * 2,
        (-5, generate_text(rng, 30)),
        (None, generate_text(rng, 20)),
        (None, None),
        *((100 + i, generate_text(rng, rng.randint(10, 400))) for i in range(30)),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``(id, text[, lang[, source]])`` rows, plus conflicting columns."""
    padded_rows = [(*row, None, None)[:4] + (len(row[1] or ""),) for row in rows]
    extra_columns = [F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    tags = F.create_map(F.lit("k"), F.lit(1)).alias("tags")
    return (
        create_small_df(spark, padded_rows, DOCUMENTS_SCHEMA)
        .repartition(3)
        .select("*", *extra_columns, tags)
    )


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that both contain the same rows with the same counts, ignoring order."""
    assert Counter(map(tuple, actual)) == Counter(map(tuple, expected))


def assert_matches_sql(actual_df: DataFrame, folder: str, sql: str) -> None:
    """Assert that the schema and rows match a DuckDB query over the corpus tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in ("documents", "conversations"):
            connection.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        expected = connection.sql(sql).to_arrow_table()
    actual = actual_df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows_equal(actual, rows_of(expected))


def get_tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def library_tokenizer(name: str) -> tokenizers.Tokenizer:
    """Load a reference tokenizer with the ``tokenizers`` library."""
    return tokenizers.Tokenizer.from_file(get_tokenizer_path(name))


@cache
def library_ids(name: str, text: str | None) -> tuple[int, ...]:
    """Return the reference tokenizer's token ids for the full text."""
    return tuple(
        library_tokenizer(name).encode(text or "", add_special_tokens=False).ids
    )


def unpack_token_ids(packed_ids: bytes) -> tuple[int, ...]:
    """Unpack little-endian uint32 token ids from a binary value."""
    return tuple(np.frombuffer(packed_ids, "<u4").tolist())
