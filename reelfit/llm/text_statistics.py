"""Per-document text statistics, computed with built-in expressions and no shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelfit.llm.corpus import WHITESPACE_CHARS, WORD_PATTERN
from reelfit.llm.expressions import count_matched_chars, let, filter_duplicate_items

SYMBOL_PATTERN = "[#*$%&|<>]+"
REPEAT_WINDOW_SIZE = 5

# Each n-gram is packed into a long, with its position in the low bits and its hash in the rest.
_POSITION_BITS = 31
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def text_statistics(text: Column) -> Column:
    """Return a struct of long counts for ``text``, which must not be null.

    * ``n_words`` and ``word_chars``: the number of words and of code points in them
    * ``n_symbols``, ``n_capitals`` and ``n_non_letters``: counts among those code points
    * ``n_lines`` and ``n_dup_lines``: lines containing a word, and those duplicating an earlier line
    * ``n_repeat_words``: words covered by a 5-gram that occurs more than once in the text
    """

    def build_stats(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": count_matched_chars(text, SYMBOL_PATTERN),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_capitals": count_matched_chars(text, r"\p{Lu}+"),
            "n_non_letters": count_matched_chars(
                text, rf"[^\p{{L}}\p{{M}}{WHITESPACE_CHARS}]+"
            ),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    words_expr = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines_expr = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        words_expr,
        lambda words: let(lines_expr, lambda lines: build_stats(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams.

    Hashing rules out most n-grams cheaply; the remaining candidates are compared exactly.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + i] for i in range(REPEAT_WINDOW_SIZE)]

    def hash_ngram(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), _POSITION_BITS).bitwiseOR(
            start
        )

    def resolve_ngram(candidate: Column) -> Column:
        start = candidate.bitwiseAND(_POSITION_MASK).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        # The next start is null for the last n-gram, and ``least`` ignores nulls.
        covered_lengths = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW_SIZE)
            ),
        )
        return F.aggregate(covered_lengths, F.lit(0), lambda acc, length: acc + length)

    hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW_SIZE), hash_ngram
    )
    candidates = filter_duplicate_items(
        hashes, lambda item: F.shiftright(item, _POSITION_BITS)
    )
    duplicates = filter_duplicate_items(
        F.transform(candidates, resolve_ngram), lambda item: item["words"]
    )
    n_repeat_words = let(F.sort_array(duplicates["start"]), count_covered_words)
    return F.when(F.size(words) > REPEAT_WINDOW_SIZE, n_repeat_words).otherwise(0)
