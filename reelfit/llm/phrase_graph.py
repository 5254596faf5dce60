"""Build the weighted de Bruijn graph of a corpus, per language.

Edges are the highest-order n-grams counted, e.g. 4-grams, weighted by frequency. Such an edge
connects the node of its first three words to the node of its last three. Only edges are extracted
from the text. A node's count is its outgoing edge weight plus the number of text segments that end
at it, and the nodes in turn form the edges of the next lower-order graph.

Nearly all edges occur only once, so tasks pre-aggregate their counts and shuffle them in compressed
blocks, partitioned by a hash of the whole phrase. This keeps buckets balanced however skewed the
words, phrases or languages are. If there are too many buckets for blocks of a useful size, the
shuffle runs in several hops, each resolving one digit of the bucket id.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelfit.llm.batches import slice_batches, get_values_and_offsets
from reelfit.llm.corpus import stored, text_or_empty
from reelfit.llm.gram_tallies import NgramCounts, merge_ngram_counts, count_text_ngrams
from reelfit.operators.lookup import Lookup, join_lookups
from reelfit.storage.scratch import frees_scratch

# A row is either a block of partial counts for a bucket, or a frequent phrase with its final count.
_ROW_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "radix": pa.int64(),
        "bucket": pa.int64(),
        "grams": pa.binary(),
        "weights": pa.binary(),
        "phrase": pa.string(),
        "count": pa.int64(),
    }
)


@dataclass(frozen=True)
class ShuffleSettings:
    """Bytes of input text per bucket, and output buckets per task. Neither affects the results."""

    bucket_bytes: int = 6 << 20
    fan_out: int = 4096


@dataclass(frozen=True)
class PhraseGraph:
    """The subgraph of frequent phrases. The first column of every table is ``lang``.

    ``paths`` holds the edges with all unary paths compacted: ``words`` that always occur together,
    ``count`` times. ``nodes`` holds the ``phrase``, ``n_words`` and ``count`` of all shorter
    phrases down to unigrams. ``totals`` holds the total word count ``n``, including rare words.
    """

    edge_words: int
    paths: DataFrame
    nodes: DataFrame
    totals: DataFrame


def build_graph(
    docs: DataFrame,
    edge_words: int = 4,
    min_count: int = 30,
    spread: ShuffleSettings = ShuffleSettings(),
) -> PhraseGraph:
    """Count the phrases in ``text`` by ``lang``, keeping those with at least ``min_count`` occurrences.

    ASCII letters are lowercased. Phrases may overlap but never cross punctuation or line breaks.
    A null language is treated as ``und``. Duplicate rows are all counted.
    """
    if edge_words < 2 or min_count < 1:
        raise ValueError(
            f"edge_words={edge_words} or min_count={min_count} is too small"
        )
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang")
    counts = _count_frequent_phrases(
        docs.select(lang, text_or_empty()), edge_words, min_count, spread
    )
    edges = counts.where(F.col("n_words") == edge_words)
    nodes = counts.where(F.col("n_words").between(1, edge_words - 1))
    totals = counts.where("n_words = 0").groupBy("lang").agg(F.sum("count").alias("n"))
    return PhraseGraph(
        edge_words, _compact_unary_paths(edges, nodes, edge_words), nodes, totals
    )


@frees_scratch
def _count_frequent_phrases(
    texts: DataFrame, edge_words: int, min_count: int, spread: ShuffleSettings
) -> DataFrame:
    """Count frequent phrases of all lengths. Rows with ``n_words = 0`` hold partial language totals."""
    n_buckets = F.ceil(F.sum(F.octet_length("text") + 1) / spread.bucket_bytes)
    bucket_counts = Lookup.stored(
        texts.groupBy("lang").agg(n_buckets.alias("n_buckets")), "lang"
    )
    max_buckets = bucket_counts.table.agg(F.max("n_buckets")).first()[0] or 1
    n_hops = max(math.ceil(math.log(max_buckets, spread.fan_out)), 1)
    radix = F.ceil(F.pow("n_buckets", 1 / n_hops)).alias("radix")
    schema = from_arrow_schema(_ROW_SCHEMA)
    results = []
    mapper = partial(
        _extract_edges, order=edge_words, n_hops=n_hops, size=spread.bucket_bytes
    )
    rows = join_lookups(texts, bucket_counts.select(radix)).mapInArrow(mapper, schema)
    for order in range(edge_words, 0, -1):
        rows = rows.where("bucket IS NOT NULL")
        for hop in range(1, n_hops + 1):
            reducer = _make_bucket_reducer(order, min_count, next_hop=hop % n_hops + 1)
            rows = rows.groupBy("lang", "bucket").applyInArrow(reducer, schema)
        rows = stored(rows)
        n_words = f"IF(phrase = '', 0, {order}) AS n_words"
        frequent_phrases = rows.where("phrase IS NOT NULL")
        results.append(frequent_phrases.selectExpr("lang", "phrase", n_words, "count"))
    return reduce(DataFrame.union, results)


def _extract_edges(
    batches: Iterable[pa.RecordBatch], order: int, n_hops: int, size: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", size):
        lang_groups = pa.table(batch).group_by(["lang", "radix"], use_threads=False)
        texts_by_lang = lang_groups.aggregate([("text", "list")])
        for lang, radix, texts in zip(
            texts_by_lang["lang"], texts_by_lang["radix"], texts_by_lang["text_list"]
        ):
            for ngrams in count_text_ngrams(texts.values, order):
                source_bucket = (
                    xxhash.xxh3_64_intdigest(get_values_and_offsets(ngrams.grams)[0])
                    % radix.as_py() ** n_hops
                )
                yield from _partition_ngram_counts(
                    ngrams, lang.as_py(), radix.as_py(), source_bucket, 1
                ).to_batches()


def _make_bucket_reducer(
    order: int, min_count: int, next_hop: int
) -> Callable[[pa.Table], pa.Table]:
    """Return a function that merges the partial counts of one bucket.

    On intermediate hops it repartitions the merged counts. On the last hop it emits the frequent
    phrases, plus partial counts for the next lower order or, for unigrams, the bucket's word total.
    """

    def reduce_bucket(rows: pa.Table) -> pa.Table:
        lang, radix, bucket = (
            rows[name][0].as_py() for name in ("lang", "radix", "bucket")
        )
        ngrams = merge_ngram_counts(
            order, zip(rows["grams"].to_pylist(), rows["weights"].to_pylist())
        )
        if next_hop > 1:
            return _partition_ngram_counts(ngrams, lang, radix, bucket, next_hop)
        if order > 1:
            lower_order_rows = _partition_ngram_counts(
                ngrams.flow(), lang, radix, bucket, next_hop
            )
        else:
            lower_order_rows = _build_phrase_table(lang, [""], [ngrams.counts.sum()])
        return pa.concat_tables(
            [_build_phrase_table(lang, *ngrams.frequent(min_count)), lower_order_rows]
        )

    return reduce_bucket


def _partition_ngram_counts(
    ngrams: NgramCounts, lang: str, radix: int, source_bucket: int, hop: int
) -> pa.Table:
    """Partition the counts into buckets for one shuffle hop.

    Each hop resolves one more digit of an n-gram's bucket id. The higher digits are inherited from
    ``source_bucket``.
    """
    base = source_bucket - source_bucket % radix**hop
    rows = [
        {
            "lang": lang,
            "radix": radix,
            "bucket": base + low_digits,
            "grams": grams,
            "weights": weights,
        }
        for low_digits, grams, weights in ngrams.dealt(radix**hop)
    ]
    return pa.Table.from_pylist(rows, _ROW_SCHEMA)


def _build_phrase_table(
    lang: str, phrases: Iterable[str], counts: list[int]
) -> pa.Table:
    columns = {"lang": pa.repeat(lang, len(counts)), "phrase": phrases, "count": counts}
    return pa.table(
        {
            f.name: columns.get(f.name, pa.nulls(len(counts), f.type))
            for f in _ROW_SCHEMA
        },
        _ROW_SCHEMA,
    )


@frees_scratch
def _compact_unary_paths(
    edges: DataFrame, nodes: DataFrame, edge_words: int
) -> DataFrame:
    """Merge edges at unary nodes, where one in-edge and one out-edge each carry the node's full count.

    All edges of such a path have the same weight, so they are either all frequent or all rare. The
    path cannot be a cycle, since every text segment ends. Pointer jumping finds each edge's path
    ``head`` and its ``distance`` from it; no join key is looked up twice within an iteration.
    """
    edge_endpoints = edges.selectExpr(
        "lang",
        "phrase",
        "count",
        f"substring_index(phrase, ' ', {edge_words - 1}) AS source",
        f"substring_index(phrase, ' ', {1 - edge_words}) AS target",
    )
    targets = nodes.where(F.col("n_words") == edge_words - 1).withColumnRenamed(
        "phrase", "target"
    )
    predecessors = edge_endpoints.join(
        targets, ["lang", "target", "count"], "left_semi"
    ).selectExpr("lang", "target AS source", "count", "phrase AS head")
    initial_pointers = edge_endpoints.join(
        predecessors, ["lang", "source", "count"], "left"
    ).selectExpr(
        "lang",
        "phrase",
        "count",
        "coalesce(head, phrase) AS head",
        "IF(head IS NULL, 0L, 1L) AS distance",
        "head IS NULL AS is_settled",
    )
    pointers = stored(initial_pointers)
    resolved = pointers.where("is_settled")
    while not (unresolved := pointers.where("NOT is_settled")).isEmpty():
        next_pointers = resolved.union(unresolved).selectExpr(
            "lang", "phrase AS head", "struct(head, distance, is_settled) AS next"
        )
        updated_pointers = unresolved.join(next_pointers, ["lang", "head"]).selectExpr(
            "lang",
            "phrase",
            "count",
            "next.head",
            "distance + next.distance",
            "next.is_settled",
        )
        pointers = stored(updated_pointers.toDF(*unresolved.columns))
        resolved = resolved.union(pointers.where("is_settled"))
    fragment_sql = "IF(distance = 0, phrase, substring_index(phrase, ' ', -1)) AS text"
    sorted_fragments_sql = (
        f"sort_array(collect_list(struct(distance, {fragment_sql}))).text"
    )
    paths = resolved.groupBy("lang", "head", "count")
    return paths.agg(
        F.expr(f"split(array_join({sorted_fragments_sql}, ' '), ' ') AS words")
    ).drop("head")
