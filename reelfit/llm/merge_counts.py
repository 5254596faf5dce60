"""Byte-level BPE token counting using only built-in Spark expressions.

Spark pre-tokenizes the texts into words and applies the BPE merges once per distinct word. The
merge table is embedded in the query as a literal, so no Python runs on the executors.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfit.functions.literals import typed_literal
from reelfit.llm.corpus import stored
from reelfit.operators.lookup import Lookup, join_lookups, get_shuffle_partitions

# The standard pre-tokenization regex that byte-level tokenizers use to split text into words.
_PRETOKENIZE_PATTERN = (
    r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Bytes that map to their own code point in the vocabulary. The rest map in order from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Merging is quadratic in word length. Words over this limit are counted as one token per byte,
# which is an upper bound.
MAX_MERGED_WORD_LENGTH = 1024

# (left ID, right ID) and (merge rank, merged ID) pairs are packed as high * _PACKING_BASE + low.
_PACKING_BASE = 1 << 24
_BORDER = _PACKING_BASE - 1
_NO_MERGE = _PACKING_BASE * _PACKING_BASE
_MERGES_PER_SLOT = 8


@dataclass(frozen=True)
class MergeTable:
    """The token ID of each byte, and a map from mergeable ID pairs to merge rank and merged ID."""

    byte_ids: list[int]
    merges: dict[int, int]

    @classmethod
    def load(cls, path: str) -> MergeTable:
        """Load a ``tokenizers`` file. Raises ``ValueError`` unless it is plain byte-level BPE."""
        config = json.loads(Path(path).read_bytes())
        model = config["model"]
        pre_tokenizer = config.get("pre_tokenizer") or {}
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        modifies_text = config.get("normalizer") or pre_tokenizer.get(
            "add_prefix_space"
        )
        if not is_byte_level or modifies_text or model.get("end_of_word_suffix"):
            raise ValueError(f"{path} is no plain byte-level BPE tokenizer")
        vocab = model["vocab"]
        unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        byte_chars = [
            chr(256 + unprintable.index(byte) if byte in unprintable else byte)
            for byte in range(256)
        ]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = {
            vocab[left] * _PACKING_BASE
            + vocab[right]: rank * _PACKING_BASE
            + vocab[left + right]
            for rank, (left, right) in enumerate(pairs)
        }
        return cls([vocab[char] for char in byte_chars], merges)

    def count(self, df: DataFrame, key: str, text: Column) -> DataFrame:
        """Return the total ``tokens`` per ``key``, omitting keys with only null or empty texts.

        The count is exact unless a word exceeds ``MAX_MERGED_WORD_LENGTH`` bytes, in which case it
        is an upper bound. Special token strings are treated as ordinary text.
        """
        word_col = F.explode(
            F.regexp_extract_all(text, F.lit(_PRETOKENIZE_PATTERN), 0)
        ).alias("word")
        words_df = df.select(key, word_col)
        n_partitions = get_shuffle_partitions(df.sparkSession)
        # Merging is CPU-heavy relative to the data size, so these partitions must not be coalesced.
        distinct_words_df = (
            words_df.select("word").distinct().repartition(n_partitions, "word")
        )
        counts_df = stored(self._merged(distinct_words_df))
        return (
            join_lookups(words_df, Lookup(counts_df, "word"))
            .groupBy(key)
            .agg(F.sum("n").alias("tokens"))
        )

    def _merged(self, words_df: DataFrame) -> DataFrame:
        """Apply the BPE merges and return each ``word`` with its token count ``n``.

        The per-word state holds ``ids``, the token IDs with a sentinel at each end, and ``open``,
        the candidate merge for each adjacent pair. Each step applies the lowest-ranked merge.
        """
        n_slots = len(self.merges) // _MERGES_PER_SLOT | 1
        slots = [{"pairs": [], "merges": []} for _ in range(n_slots)]
        for pair, merge in self.merges.items():
            slots[pair % n_slots]["pairs"].append(pair)
            slots[pair % n_slots]["merges"].append(merge)

        def build_lookup_sql(left: str, right: str) -> str:
            pair_key = f"({left} * {_PACKING_BASE}L + {right})"
            slot = f"slots[int({pair_key} % {n_slots})]"
            matched_merge = (
                f"get({slot}.merges, int(array_position({slot}.pairs, {pair_key})) - 1)"
            )
            return f"coalesce({matched_merge}, {_NO_MERGE}L)"

        byte_positions = "sequence(1, octet_length(word))"
        byte_id = "byte_ids[int(conv(hex(substr(binary(word), i, 1)), 16, 10))]"
        initial_ids = f"array({_BORDER}L) || transform({byte_positions}, i -> {byte_id}) || array({_BORDER}L)"
        initial_merges = f"transform(sequence(1, size(ids) - 1), i -> {build_lookup_sql('ids[i - 1]', 'ids[i]')})"
        initial_state = f"transform(array({initial_ids}), ids -> named_struct('ids', ids, 'open', {initial_merges}))[0]"
        merged_id = f"(s.open[at - 1] % {_PACKING_BASE})"
        next_state = f"""named_struct(
            'ids', slice(s.ids, 1, at - 1) || array({merged_id}) || slice(s.ids, at + 2, size(s.ids)),
            'open', slice(s.open, 1, at - 2)
                || array({build_lookup_sql("s.ids[at - 2]", merged_id)}, {build_lookup_sql(merged_id, "s.ids[at + 1]")})
                || slice(s.open, at + 2, size(s.open)))"""
        min_rank_position = "int(array_position(s.open, array_min(s.open)))"
        is_done = f"array_min(s.open) = {_NO_MERGE}L"
        merge_step = f"IF({is_done}, s, transform(array({min_rank_position}), at -> {next_state})[0])"
        n_tokens = f"size(aggregate({byte_positions}, {initial_state}, (s, unused) -> {merge_step}).ids) - 2"
        slot_type = "struct<pairs array<bigint>, merges array<bigint>>"
        literal_cols = {
            "tables": typed_literal([slots], f"array<array<{slot_type}>>"),
            "byte_ids": typed_literal(self.byte_ids, "array<bigint>"),
        }
        return words_df.withColumns(literal_cols).selectExpr(
            "word",
            f"""IF(octet_length(word) > {MAX_MERGED_WORD_LENGTH}, octet_length(word),
                transform(tables, slots -> {n_tokens})[0]) AS n""",
        )
