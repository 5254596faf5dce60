"""Exact prefix filtering for set similarity joins, using the rarest shingles (Xiao et al., 2008).

Shingles are ordered globally, rarest first. The overlap of two sets cannot exceed the number of
shingles either has left from their first common shingle onward. So each set only needs to be
indexed by a short prefix, and each prefix shingle can only match sets up to a certain size. Common
shingles sort last, so they generate no candidates unless they alone can meet the threshold.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelfit.llm.batches import slice_batches
from reelfit.llm.corpus import stored
from reelfit.llm.minhash import MinHash
from reelfit.operators.lookup import Lookup, join_lookups
from reelfit.storage.scratch import frees_scratch


@frees_scratch
def meeting_points(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return candidate ``(bucket, root, node)`` rows from each ``node``'s ``root`` and ``text``.

    Any two nodes with different roots that meet the similarity threshold share a bucket.
    """
    mapper = partial(_explode_shingles, minhash=minhash)
    shingles = stored(
        nodes.mapInArrow(mapper, "node long, root long, size long, bucket long")
    )
    # A shingle found in only one component cannot contribute to an overlap between components.
    counts = shingles.groupBy("bucket").agg(
        F.count("*").alias("n_nodes"),
        (F.min("root") != F.max("root")).alias("is_shared"),
    )
    shared_shingles = Lookup(
        stored(counts.filter("is_shared").drop("is_shared")), "bucket"
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("n_nodes"), "bucket")
    min_percent = minhash.min_percent
    prefixes = stored(
        join_lookups(shingles, shared_shingles, how="inner")
        .withColumn("n_left", F.row_number().over(frequency_window).cast("long"))
        .filter(f"100 * n_left >= {min_percent} * size")
        .selectExpr(
            *shingles.columns,
            f"n_left * {100 + min_percent} DIV {min_percent} - size AS reach",
        )
    )
    # Length filter: `reach` is the largest set size a row can match. Both sets of a pair must be
    # within each other's reach, so rows can be pruned by the bucket's min size and max reach.
    bucket_bounds = prefixes.groupBy("bucket").agg(
        F.min("size").alias("smallest"), F.max("reach").alias("longest_reach")
    )
    with_bounds = join_lookups(prefixes, Lookup(stored(bucket_bounds), "bucket"))
    candidates = with_bounds.filter("reach >= smallest AND size <= longest_reach")
    return candidates.select("bucket", "root", "node")


def _explode_shingles(
    batches: Iterable[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", 1 << 20):
        shingle_sets = [
            minhash.shingle_hashes(text) for text in batch["text"].to_pylist()
        ]
        sizes = np.array([len(hashes) for hashes in shingle_sets])
        node_columns = {
            "node": batch["node"].to_numpy(),
            "root": batch["root"].to_numpy(),
            "size": sizes,
        }
        columns = {
            name: np.repeat(values, sizes) for name, values in node_columns.items()
        }
        yield pa.record_batch(
            columns | {"bucket": np.concatenate(shingle_sets).view(np.int64)}
        )
