"""A size-bounded Bloom filter, built and applied with native Spark expressions.

At about two bytes per key, it can be broadcast even when the key set itself is far too large.
Rows that it rejects don't need to be shuffled for an exact match. All bits of a key lie in one
64-bit word (Putze, Sanders and Singler, 2007), and the words are stored in a small table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from reelfit.operators.lookup import Lookup, get_broadcast_threshold
from reelfit.storage.scratch import materialize

_WORDS_PER_PAGE = 64
_BITS_PER_PAGE = 64 * _WORDS_PER_PAGE

# Broadcast size of one page: its words plus the array, row and hash table overhead.
_BYTES_PER_PAGE = 8 * _WORDS_PER_PAGE + 64

# The false positive rate is 1 in 250 at the target. Below the minimum, most absent keys pass.
_WANTED_BITS_PER_KEY = 16
_FEWEST_BITS_PER_KEY = 1.5


@dataclass(frozen=True, eq=False)
class BloomFilter:
    """An approximate key set with no false negatives. Nulls are valid keys and struct fields.

    If the broadcast threshold is too low for a useful filter, ``pages`` is None and all rows pass.
    """

    key_type: DataType
    n_pages: int = 0
    n_probes: int = 0
    pages: DataFrame | None = None

    @classmethod
    def of(cls, lookup: Lookup) -> BloomFilter:
        """Build the most accurate filter of the lookup's keys within the broadcast threshold.

        At the threshold, more keys increase the false positive rate rather than the size.
        """
        keys_df = lookup.table
        key_type = lookup.table.schema.toNullable()[lookup.key].dataType
        n_keys = max(keys_df.count() if lookup.max_rows is None else lookup.max_rows, 1)
        n_pages = min(
            math.ceil(n_keys * _WANTED_BITS_PER_KEY / _BITS_PER_PAGE),
            get_broadcast_threshold(keys_df.sparkSession) // _BYTES_PER_PAGE,
        )
        bits_per_key = min(n_pages * _BITS_PER_PAGE / n_keys, _WANTED_BITS_PER_KEY)
        if bits_per_key < _FEWEST_BITS_PER_KEY:
            return cls(key_type)
        n_probes = math.ceil(0.4 * bits_per_key)
        word_exprs = (
            f"bit_or(IF(bloom_word = {i}, bloom_bits, 0))"
            for i in range(_WORDS_PER_PAGE)
        )
        hashed_df = cls(key_type, n_pages, n_probes)._placed(
            keys_df.select(lookup.key), lookup.key
        )
        page_expr = F.expr(f"array({', '.join(word_exprs)}) AS bloom_words")
        return cls(
            key_type,
            n_pages,
            n_probes,
            materialize(hashed_df.groupBy("bloom_page").agg(page_expr)),
        )

    @property
    def size_in_bytes(self) -> int:
        """An upper bound on the broadcast size."""
        return self.n_pages * _BYTES_PER_PAGE

    def mark(self, df: DataFrame, key_col: str) -> DataFrame:
        """Add a ``may_match`` column that is false only if the row's key is definitely absent."""
        if self.pages is None:
            return df.withColumn("may_match", F.lit(True))
        joined_df = self._placed(df, key_col).join(
            F.broadcast(self.pages), "bloom_page", "left"
        )
        may_match = F.expr(
            "(bloom_words[bloom_word] & bloom_bits) <=> bloom_bits AS may_match"
        )
        return joined_df.select(*df.columns, may_match)

    def screen(self, df: DataFrame, key_col: str) -> DataFrame:
        """Keep the rows whose key is in the set, plus some false positives, without a shuffle."""
        return self.mark(df, key_col).filter("may_match").drop("may_match")

    def _placed(self, df: DataFrame, key_col: str) -> DataFrame:
        bit_exprs = (
            f"shiftleft(1L, int(bloom_draws >> {6 * i} & 63))"
            for i in range(self.n_probes)
        )
        return (
            df.withColumn("bloom_hash", F.xxhash64(F.col(key_col).cast(self.key_type)))
            .selectExpr("*", "xxhash64(bloom_hash) AS bloom_draws")
            .selectExpr(
                "*",
                f"pmod(bloom_hash >> 6, {self.n_pages}) AS bloom_page",
                "int(bloom_hash & 63) AS bloom_word",
                f"{' | '.join(bit_exprs)} AS bloom_bits",
            )
        )
