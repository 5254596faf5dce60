"""Extract collocations (phrases whose parts rarely occur apart) from a corpus's de Bruijn graph."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelfit.llm.corpus import stored
from reelfit.llm.phrase_graph import PhraseGraph, ShuffleSettings, build_graph
from reelfit.operators.lookup import Lookup, join_lookups, get_shuffle_partitions
from reelfit.storage.scratch import frees_scratch

# Score of a phrase whose parts only ever occur together.
MAX_SCORE = 1_000_000

# Fan-in of the top-k merge: the number of partial rankings per language combined in one task.
_RANKINGS_PER_TASK = 256


@frees_scratch
def find_collocations(
    docs: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    nested_percent: int = 80,
    top: int = 2000,
    spread: ShuffleSettings = ShuffleSettings(),
) -> DataFrame:
    """Return the ``top`` phrases per ``lang``, with their ``rank``, counts and ``score``.

    A candidate ``phrase`` has 2 to ``max_words`` words and occurs ``a >= min_count`` times among
    the language's ``n`` words. Each split into two parts, which occur ``l`` and ``r`` times, is
    scored by its Dice coefficient in integer millionths. The lowest-scoring split is used, with
    ties going to the first. A candidate is dropped if a longer one contains it and has at least
    ``nested_percent`` percent of its count. Phrases are ranked by score, then ``a``, then byte order.

    Only ``text`` and ``lang`` are read, so null and duplicate ids have no effect. A null text is
    treated as empty and a null language as ``und``. Long texts are not truncated, and duplicate rows
    are all counted. Empty input, or a language without candidates, produces no rows.
    """
    graph = build_graph(docs, max_words, min_count, spread)
    scored_df = _score_weakest_split(
        stored(_drop_nested_phrases(graph, nested_percent)), graph.nodes
    )
    top_phrases_df = join_lookups(
        _rank_top_phrases(scored_df, top), Lookup.stored(graph.totals, "lang")
    )
    return top_phrases_df.select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def _drop_nested_phrases(graph: PhraseGraph, nested_percent: int) -> DataFrame:
    """Return ``lang``, ``phrase`` and ``a`` for candidates not subsumed by a longer candidate.

    A compacted path represents all of its edges. It emits each edge as a candidate, and emits each
    occurrence of a shorter phrase as nested only once, however many edges share it.
    """
    max_length = graph.edge_words
    nodes_df = graph.nodes.filter("n_words > 1").selectExpr(
        "lang", "count", "split(phrase, ' ') words"
    )
    lengths_sql = f"explode(sequence(2, least(size(words), {max_length}))) AS length"
    ngrams_df = (
        graph.paths.unionByName(nodes_df)
        .selectExpr("*", f"least(size(words), {max_length}) AS own_length", lengths_sql)
        .selectExpr("*", "explode(sequence(1, size(words) - length + 1)) AS start")
        .withColumn("phrase", F.expr("array_join(slice(words, start, length), ' ')"))
    )
    return (
        ngrams_df.groupBy("lang", "phrase")
        .agg(
            F.expr("max(IF(length = own_length, count, 0)) AS a"),
            F.expr("max(IF(length < own_length, count, 0)) AS in_longer"),
        )
        .filter(
            100 * _as_wide_decimal("in_longer") < nested_percent * _as_wide_decimal("a")
        )
        .drop("in_longer")
    )


def _score_weakest_split(candidates_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Add ``score``, ``l`` and ``r``. Both parts of a frequent phrase are always frequent nodes."""
    # Phrases never contain a line feed, so these composite join keys are unambiguous.
    splits_df = (
        candidates_df.selectExpr("*", "size(split(phrase, ' ')) AS length")
        .selectExpr("*", "explode(sequence(1, length - 1)) AS cut")
        .selectExpr(
            "*",
            r"concat(substring_index(phrase, ' ', cut), '\n', lang) AS l_key",
            r"concat(substring_index(phrase, ' ', cut - length), '\n', lang) AS r_key",
        )
    )
    counts_df = nodes_df.selectExpr(r"concat(phrase, '\n', lang)", "count")
    count_lookups = (
        Lookup(counts_df.toDF(f"{side}_key", side), f"{side}_key") for side in "lr"
    )
    score = F.call_function(
        "div",
        2 * MAX_SCORE * _as_wide_decimal("a"),
        _as_wide_decimal("l") + _as_wide_decimal("r"),
    )
    weakest_split = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias(
        "weakest"
    )
    scored_df = (
        join_lookups(splits_df, *count_lookups)
        .groupBy(*candidates_df.columns)
        .agg(weakest_split)
    )
    return scored_df.select(*candidates_df.columns, "weakest.*")


def _rank_top_phrases(scored_df: DataFrame, top: int) -> DataFrame:
    """Rank the ``top`` phrases in hash buckets first, so no task sorts an entire language."""
    n_buckets = get_shuffle_partitions(scored_df.sparkSession)
    while True:
        bucket = F.pmod(F.xxhash64("phrase"), F.lit(n_buckets))
        rank_window = Window.partitionBy("lang", bucket).orderBy(
            F.desc("score"), F.desc("a"), "phrase"
        )
        scored_df = scored_df.withColumn(
            "rank", F.row_number().over(rank_window)
        ).filter(F.col("rank") <= top)
        if n_buckets == 1:
            return scored_df
        n_buckets = math.ceil(n_buckets / _RANKINGS_PER_TASK)


def _as_wide_decimal(col_name: str) -> Column:
    """Cast a count column to decimal so that products beyond 64 bits stay exact."""
    return F.col(col_name).cast("decimal(20, 0)")
