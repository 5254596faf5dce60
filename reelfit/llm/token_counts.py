"""Cached token counting, so that each distinct text is tokenized only once.

::

    <cache>/tokenizer=<version>/part-*.parquet      digest, n_tokens

Counts are keyed by the text digest and the tokenizer version, so a changed text or tokenizer never
gets a stale count. The cache is append-only and every file holds valid counts, so a run can safely
be interrupted at any time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.functions.literals import create_literal_df
from reelfit.llm.batches import slice_batches
from reelfit.llm.corpus import doc_id, stored, text_or_empty
from reelfit.llm.tokenization import Tokenizer
from reelfit.operators.lookup import Lookup, join_lookups, shuffle_join_lookups
from reelfit.storage import files

_ENTRY = "digest string, n_tokens bigint"


def count_tokens(docs_df: DataFrame, tokenizer: Tokenizer, cache_dir: str) -> DataFrame:
    """Return ``doc_id``, UTF-8 ``n_bytes`` and ``n_tokens`` per row, adding no special tokens.

    Distinct texts missing from the cache are encoded and appended to it; concurrent writers are not
    supported. The only normalization is replacing null with an empty string, which has no tokens:
    any other change, even to whitespace, could affect the count.
    """
    spark = docs_df.sparkSession
    folder = f"{cache_dir}/tokenizer={tokenizer.version}"
    texts_df = docs_df.select(doc_id(), text_or_empty()).withColumn(
        "digest", F.sha2("text", 256)
    )
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    digests_df = stored(texts_df.select("doc_id", n_bytes, "digest"))

    cache_df = _entries(spark, folder).hint("merge")
    joined_df = digests_df.select("digest").distinct().join(cache_df, "digest", "left")
    cache_misses = Lookup.stored(
        joined_df.filter("n_tokens IS NULL").select("digest"), "digest"
    )
    if cache_misses.max_rows:
        uncached_df = _deduplicate_cache_misses(
            texts_df.drop("doc_id"), cache_misses, digests_df.count()
        )
        _counted(uncached_df, tokenizer).write.mode("append").parquet(folder)

    counts_lookup = Lookup(_entries(spark, folder).dropDuplicates(["digest"]), "digest")
    return shuffle_join_lookups(digests_df, counts_lookup).select(
        "doc_id", "n_bytes", "n_tokens"
    )


def _entries(spark: SparkSession, folder: str) -> DataFrame:
    if not files.exists(spark, folder):
        return create_literal_df(spark, [], _ENTRY)
    return spark.read.schema(_ENTRY).parquet(folder)


def _deduplicate_cache_misses(
    texts_df: DataFrame, cache_misses: Lookup, n_texts: int
) -> DataFrame:
    """Return the distinct uncached texts, deduplicating map-side before the shuffle.

    When there are few misses, a broadcast semi join keeps cached texts out of the shuffle entirely.
    """
    if 2 * cache_misses.max_rows < n_texts and cache_misses.fits_broadcast:
        return join_lookups(texts_df, cache_misses, how="left_semi").dropDuplicates(
            ["digest"]
        )
    distinct_df = texts_df.groupBy("digest").agg(F.first("text").alias("text"))
    return distinct_df.join(cache_misses.table.hint("merge"), "digest")


def _counted(texts_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    def count_batch_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            _, offsets = tokenizer.encoder().encode(batch["text"])
            n_tokens = np.diff(offsets).astype(np.int64)
            yield pa.record_batch({"digest": batch["digest"], "n_tokens": n_tokens})

    return texts_df.mapInArrow(count_batch_tokens, _ENTRY)
