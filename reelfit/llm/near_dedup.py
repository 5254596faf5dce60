"""Near-duplicate clustering with b-bit MinHash, without enumerating all pairs in large clusters.

Documents with identical shingle sets collapse into one node. LSH banding assigns nodes to buckets,
within which ``near_links`` compares them. Only edges between different connected components matter,
so there are three passes, each over the buckets that still span multiple components:

1. Compare each node with the pivot of one of its buckets. This connects a cluster of
   near-duplicates at the cost of one comparison per member.
2. Fully resolve small buckets. In oversized buckets, compare each node outside the main component
   with its best candidate.
3. Pool the oversized buckets by main component and fully resolve them, so no edge is missed.

A shared passage or two similar templates can fill buckets with documents that never match. After
the first pass, ``prefix_filter`` therefore regroups the nodes of oversized buckets, separating
those that provably cannot match.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfit.llm.batches import slice_batches
from reelfit.llm.components import Components
from reelfit.llm.corpus import apply_dedup_decisions, row_key, stored, text_or_empty
from reelfit.llm.minhash import MinHash
from reelfit.llm.near_links import (
    confirm_pairs,
    find_candidate_pairs,
    find_spanning_edges,
)
from reelfit.llm.prefix_filter import meeting_points
from reelfit.operators.lookup import Lookup, join_lookups
from reelfit.storage.scratch import frees_scratch

# Buckets with more nodes than this are oversized, and their full set of pairs is not materialized.
CROWDED_NODES = 32

_NODE = ("node", "n_shingles", "signature")


@frees_scratch
def find_near_copies(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``row_key`` for each row.

    ``component_id`` is the smallest ID in the connected component, and ``kept`` marks the row with
    that ID. Null IDs sort last, and ties between different texts with the same ID are broken
    deterministically. A text that is null or has no words has no shingles and matches nothing.
    Identical rows get the same result.
    """
    rows_df = docs.select(row_key(), text_or_empty().cast("binary").alias("text"))
    sketches_df = stored(_compute_sketches(rows_df, minhash))
    nodes_df = stored(_nodes(sketches_df))
    members_df = stored(_get_bucket_members(nodes_df))
    texts_df = stored(_get_candidate_texts(rows_df, members_df))

    def merge_matches(
        components: Components, sides_df: DataFrame, n_rows: str, n_columns: str
    ) -> Components:
        pairs_df = stored(
            find_candidate_pairs(sides_df, F.expr(n_rows), F.expr(n_columns), minhash)
        )
        if pairs_df.isEmpty():
            return components
        return components.merge(stored(confirm_pairs(pairs_df, texts_df, minhash)))

    pivot_sides_df = members_df.selectExpr(
        "bucket",
        *_NODE,
        "n_nodes",
        "node AS root",
        "node != pivot AS is_row",
        "true AS tries_one",
    )
    components = merge_matches(Components(), pivot_sides_df, "n_nodes", "1")

    unresolved_df = _find_unresolved_members(components.label(members_df))
    if not unresolved_df.filter("is_crowded").isEmpty():
        unresolved_df = _regroup_oversized_buckets(unresolved_df, texts_df, minhash)
    sides_df = _assign_comparison_sides(unresolved_df).withColumnRenamed(
        "is_crowded", "tries_one"
    )
    components = merge_matches(components, sides_df, "n_outside", "n_nodes")

    if not unresolved_df.filter("is_crowded").isEmpty():
        oversized_df = _assign_comparison_sides(
            _find_unresolved_members(
                components.label(unresolved_df.filter("is_crowded"))
            )
        )
        pooled_df = oversized_df.selectExpr(
            "main_root AS bucket", *_NODE, "root", "is_row"
        ).distinct()
        components = components.merge(
            stored(find_spanning_edges(stored(pooled_df), texts_df, minhash))
        )
    return _build_dedup_decisions(sketches_df, nodes_df, components)


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one row per cluster, plus every row with no words. All columns are preserved."""
    return apply_dedup_decisions(
        docs, find_near_copies(docs, minhash).filter("n_shingles > 0")
    )


def _compute_sketches(rows: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", 1 << 20):
            hash_sets = [
                minhash.shingle_hashes(text) for text in batch["text"].to_pylist()
            ]
            digests = np.frombuffer(
                b"".join(map(xxhash.xxh3_128_digest, hash_sets)), np.int64
            )
            set_keys = pc.make_struct(
                digests[::2], digests[1::2], field_names=["high", "low"]
            )
            minima = minhash.minima(hash_sets)
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"],
                    "set_key": set_keys,
                    "n_shingles": np.array(
                        [len(hashes) for hashes in hash_sets], np.int64
                    ),
                    "signature": _to_list_array(minhash.signatures(minima)),
                    "buckets": _to_list_array(minhash.buckets(minima)),
                }
            )

    return rows.mapInArrow(
        sketch_batches,
        f"row_key {dict(rows.dtypes)['row_key']}, set_key struct<high: bigint, low: bigint>,"
        " n_shingles bigint, signature array<bigint>, buckets array<bigint>",
    )


def _nodes(sketches_df: DataFrame) -> DataFrame:
    """Build one node per distinct shingle set, with an ID, its min ``row_key`` and ``n_rows``."""
    sketch_aggs = (
        F.first(name).alias(name) for name in ("n_shingles", "signature", "buckets")
    )
    return (
        sketches_df.filter("n_shingles > 0")
        .groupBy("set_key")
        .agg(
            F.min("row_key").alias("row_key"),
            F.count("*").alias("n_rows"),
            *sketch_aggs,
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _get_bucket_members(nodes_df: DataFrame) -> DataFrame:
    """Return one row per node and non-singleton ``bucket``, with its ``n_nodes`` and ``pivot``."""
    members_df = nodes_df.select(
        *_NODE, "row_key", F.explode("buckets").alias("bucket")
    )
    bucket_stats_df = members_df.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("n_nodes")
    )
    return join_lookups(
        members_df,
        Lookup(stored(bucket_stats_df.filter("n_nodes > 1")), "bucket"),
        how="inner",
    )


def _get_candidate_texts(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Return one ``text`` per ``node`` that shares a bucket. Later stages need no other texts."""
    node_lookup = Lookup(
        stored(members.select("row_key", "node").distinct()), "row_key"
    )
    return (
        join_lookups(rows, node_lookup, how="inner")
        .dropDuplicates(["node"])
        .select("node", "text")
    )


def _find_unresolved_members(
    members: DataFrame, kept: Sequence[str] = _NODE
) -> DataFrame:
    """Return the members of buckets that contain more than one ``root``.

    Adds per-bucket statistics: ``main_root`` (the most frequent root), ``n_nodes``, ``n_outside``
    (the number of nodes with a different root) and ``is_crowded`` (whether it is oversized).
    """
    labelled_df = members.select("bucket", "root", *kept)
    bucket_stats_df = stored(
        labelled_df.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.min_by("root", F.struct(-F.col("count"), "root")).alias("main_root"),
            F.sum("count").alias("n_nodes"),
            (F.sum("count") - F.max("count")).alias("n_outside"),
            (F.sum("count") > CROWDED_NODES).alias("is_crowded"),
        )
        .filter("n_outside > 0")
    )
    return stored(
        join_lookups(labelled_df, Lookup(bucket_stats_df, "bucket"), how="inner")
    )


def _assign_comparison_sides(unresolved_df: DataFrame) -> DataFrame:
    """Assign nodes to the row and column sides, skipping comparisons within the main component."""
    sides_sql = "IF(root = main_root, array(false), array(false, true))"
    return unresolved_df.withColumn("is_row", F.explode(F.expr(sides_sql)))


def _regroup_oversized_buckets(
    unresolved_df: DataFrame, texts_df: DataFrame, minhash: MinHash
) -> DataFrame:
    """Replace oversized buckets with one bucket of prefix-filter candidates per main component."""
    oversized_df = stored(
        unresolved_df.filter("is_crowded")
        .select("root", *_NODE)
        .dropDuplicates(["node"])
    )
    root_lookup = Lookup(oversized_df.select("node", "root"), "node")
    prefix_buckets_df = meeting_points(
        join_lookups(texts_df, root_lookup, how="inner"), minhash
    )
    pooled_df = _find_unresolved_members(prefix_buckets_df, ["node"]).selectExpr(
        "xxhash64(main_root) AS bucket", "node"
    )
    small_buckets_df = unresolved_df.filter("NOT is_crowded").select(
        "bucket", *oversized_df.columns
    )
    return _find_unresolved_members(
        small_buckets_df.unionByName(
            stored(pooled_df.distinct().join(oversized_df, "node"))
        )
    )


def _build_dedup_decisions(
    sketches_df: DataFrame, nodes_df: DataFrame, components: Components
) -> DataFrame:
    """Label each row with its component, marking the smallest ``row_key`` in each as ``kept``."""
    labelled_df = components.label(
        nodes_df.select("set_key", "row_key", "n_rows", "node")
    )
    clusters_df = labelled_df.groupBy("root").agg(
        F.min("row_key").alias("keeper"), F.sum("n_rows").alias("n_rows")
    )
    canonical_lookup = Lookup(
        stored(clusters_df.filter("n_rows > 1").drop("n_rows")), "root"
    )
    canonical_by_set_df = stored(
        join_lookups(labelled_df, canonical_lookup, how="inner").select(
            "set_key", "keeper"
        )
    )
    rows_df = join_lookups(
        sketches_df.select("row_key", "set_key", "n_shingles"),
        Lookup(canonical_by_set_df, "set_key"),
    )
    canonical_key = F.coalesce("keeper", "row_key")
    return rows_df.select(
        "row_key.doc_id",
        "n_shingles",
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == F.col("row_key")).alias("kept"),
        "row_key",
    )


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
