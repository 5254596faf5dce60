"""Find spelling variants: rare words at edit distance 1 from a much more frequent word.

Letters are hashed to a reduced alphabet, which makes it cheap to enumerate each word's full
one-edit neighbourhood (Boytsov, 2011). The neighbourhoods are joined with the reduced vocabulary,
and the candidate pairs are then verified on the original strings.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfit.llm.components import resolve_roots
from reelfit.llm.corpus import doc_id, stored, text_or_empty
from reelfit.llm.edit_neighbors import HashedWords, with_keys
from reelfit.operators.bloom import BloomFilter
from reelfit.operators.lookup import Lookup, join_lookups, get_shuffle_partitions
from reelfit.storage.scratch import frees_scratch

# A run of ASCII letters or Latin-1 characters from U+00C0 to U+00FF.
WORD_PATTERN = "[A-Za-zÀ-ÿ]+"


@dataclass(frozen=True)
class AlphabetReduction:
    """Tuning options: the reduced alphabet size and the maximum number of words per join key.

    Keys over the limit are split using the original letters. Neither setting affects the results.
    """

    n_symbols: int = 8
    max_bucket_words: int = 32


def extract_word_occurrences(docs: DataFrame) -> DataFrame:
    """Return a ``doc_id`` and ``word`` row per run of letters, lowercasing only ASCII letters.

    Null texts produce no rows, long texts are not truncated, and duplicate rows are all counted.
    """
    lowercased = F.translate(text_or_empty(), ascii_uppercase, ascii_lowercase)
    words = F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)
    return docs.select(doc_id(), F.explode(words).alias("word"))


@frees_scratch
def group_spellings(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    min_ratio: int = 5,
    reduction: AlphabetReduction = AlphabetReduction(),
) -> DataFrame:
    """Return ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` per vocabulary word.

    The vocabulary is the ``word`` values with at least ``min_length`` code points and
    ``n >= min_count`` occurrences; nulls and other columns are ignored. ``n_near`` counts the
    vocabulary words at Levenshtein distance 1. The most frequent of those, with ties broken by code
    point order, is the word's preferred ``form`` if it is at least ``min_ratio`` times as frequent.
    ``root`` is the result of following ``form`` links transitively. Empty input gives no rows.
    """
    if min_ratio <= 1:
        raise ValueError(
            "min_ratio must exceed 1, or two words could be each other's form"
        )
    counts_df = (
        occurrences.filter(F.length("word") >= min_length).groupBy("word").count()
    )
    vocab_df = stored(counts_df.toDF("word", "n").filter(F.col("n") >= min_count))
    # The collected set is bounded: at most two neighbours per position and letter of the alphabet.
    neighbors_df = (
        find_edit_neighbors(vocab_df, reduction)
        .groupBy("word")
        .agg(F.expr("collect_set(struct(-other_n AS rarity, other)) AS near"))
    )
    best_neighbor_df = neighbors_df.selectExpr(
        "word", "size(near) AS n_near", "array_min(near) AS best"
    )
    meets_min_ratio = f"-best.rarity >= {min_ratio} * n"
    forms_df = stored(
        vocab_df.join(best_neighbor_df, "word", "left").selectExpr(
            "word",
            f"IF({meets_min_ratio}, best.other, NULL) AS form",
            "n",
            "bigint(coalesce(n_near, 0)) AS n_near",
            f"IF({meets_min_ratio}, -best.rarity, NULL) AS form_n",
        )
    )
    roots = resolve_roots(
        forms_df.filter("form IS NOT NULL").selectExpr("word AS node", "form AS root")
    )
    return roots.label(forms_df, "word").select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def find_edit_neighbors(
    vocab_df: DataFrame, reduction: AlphabetReduction = AlphabetReduction()
) -> DataFrame:
    """Return ``word``, ``other`` and ``other_n`` for all pairs of words at edit distance 1.

    The input has one row per distinct ``word`` with its count ``n``. Each pair is returned in both
    directions and may be duplicated.
    """
    partitioned_df = vocab_df.select("word", "n").repartition(
        get_shuffle_partitions(vocab_df.sparkSession), "word"
    )

    def explode_keys(key_func: Callable) -> DataFrame:
        add_keys = partial(with_keys, keys_of=key_func, n_symbols=reduction.n_symbols)
        keys_df = partitioned_df.mapInArrow(
            add_keys, "word string, n bigint, keys array<bigint>"
        )
        return keys_df.selectExpr("word", "n", "explode(keys) AS key")

    index_df = stored(explode_keys(HashedWords.own_keys))
    hot_keys_df = (
        index_df.groupBy("key")
        .count()
        .filter(F.col("count") > reduction.max_bucket_words)
    )
    hot_key_lookup = Lookup.stored(
        hot_keys_df.selectExpr("key", "true AS is_crowded"), "key"
    )
    # Almost all generated neighbours are out of vocabulary, so filter them out before the shuffle.
    bloom_filter = BloomFilter.of(
        Lookup(index_df.select("key").distinct(), "key", index_df.count())
    )
    probe_df = stored(
        bloom_filter.screen(explode_keys(HashedWords.neighbor_keys), "key").drop("n")
    )

    def add_deletion_keys(df: DataFrame) -> DataFrame:
        """Split hot keys by adding a secondary join key of single-character deletions.

        Words at edit distance 1 are equal after deleting a character from one or both of them.
        """
        deletion_hash = "xxhash64(overlay(word, '', i, 1))"
        deletion_hashes = (
            f"transform(sequence(1, length(word) + 1), i -> {deletion_hash})"
        )
        deletion_key = f"explode(IF(is_crowded, array_distinct({deletion_hashes}), array(0L))) AS remnant"
        return join_lookups(df, hot_key_lookup).selectExpr(*df.columns, deletion_key)

    other_df = add_deletion_keys(index_df).withColumnsRenamed(
        {"word": "other", "n": "other_n"}
    )
    candidates_df = add_deletion_keys(probe_df).join(
        other_df.hint("merge"), ["key", "remnant"]
    )
    verified_df = candidates_df.filter(F.levenshtein("word", "other", 1) == 1)
    return verified_df.select("word", "other", "other_n")
