"""Test near-duplicate detection against a brute-force pairwise comparison."""

import re
from collections import defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelfit.functions.literals import create_small_df
from reelfit.llm import jobs, near_dedup, near_links
from reelfit.llm.components import Components
from reelfit.llm.jobs_sql import NEAR_DUPLICATE_COMPONENTS_SQL
from reelfit.llm.minhash import MinHash
from reelfit.llm.near_dedup import drop_near_duplicates, find_near_copies
from reelfit.llm.prefix_filter import meeting_points
from tests.llm.support import (
    assert_matches_sql,
    assert_same_rows,
    documents,
    make_edge_case_rows,
)
from tests.support import configured, get_test_data_dir


def compute_expected_groups(rows: list[tuple], n_words: int = 5) -> list[tuple]:
    shingle_sets = []
    for _, text in rows:
        words = re.findall(
            r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        )
        n_shingles = max(len(words) - n_words + 1, bool(words))
        shingle_sets.append({tuple(words[i : i + n_words]) for i in range(n_shingles)})
    groups = list(range(len(rows)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        n_common = len(left & right)
        if n_common and 100 * n_common >= 80 * (len(left) + len(right) - n_common):
            groups = [groups[i] if group == groups[j] else group for group in groups]
    group_doc_ids = [
        (group, row[0]) for group, row in zip(groups, rows) if row[0] is not None
    ]
    min_doc_ids = dict(sorted(group_doc_ids, reverse=True))
    return [
        (row[0], len(shingles), min_doc_ids.get(group))
        for row, shingles, group in zip(rows, shingle_sets, groups)
    ]


def make_numbered_words(prefix: str, start: int, end: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, end))


@pytest.fixture
def confirmed_pairs(monkeypatch) -> list[int]:
    """Record the number of candidate pairs passed to each `confirm_pairs` call."""
    counts = []
    original_confirm_pairs = near_dedup.confirm_pairs

    def confirm_pairs_spy(pairs_df, *args):
        counts.append(pairs_df.count())
        return original_confirm_pairs(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "confirm_pairs", confirm_pairs_spy)
    return counts


def test_near_dedup_job_matches_sql(spark):
    data_dir = get_test_data_dir("sf0.01")
    assert_matches_sql(
        jobs.near_dedup(spark, data_dir), data_dir, NEAR_DUPLICATE_COMPONENTS_SQL
    )


def test_handles_transitive_matches_borderline_pairs_and_edge_cases(spark, monkeypatch):
    monkeypatch.setattr(near_links, "TILE_NODES", 16)
    rng = Random(7)
    chain = [make_numbered_words("c", 8 * i, 8 * i + 100) for i in range(20)]
    at_threshold = [make_numbered_words("t", 0, 104), make_numbered_words("t", 0, 84)]
    below_threshold = [
        make_numbered_words("u", 0, 104),
        make_numbered_words("u", 0, 83),
    ]
    short_texts = ["One two", "ONE\ntwo ", "one two three", "É", "é"]
    # Variants of one text: some pairs are just above the similarity threshold, most just below.
    variants = [
        " ".join("x" if i in edits else f"v{i}" for i in range(130))
        for edits in (rng.sample(range(5, 125, 5), 3) for _ in range(70))
    ]
    texts = chain + at_threshold + below_threshold + short_texts + variants
    rows = make_edge_case_rows() + list(
        zip(rng.sample(range(1000, 2000), len(texts)), texts)
    )
    rows += [(None, chain[0].upper())]
    result_df = find_near_copies(documents(spark, rows))
    assert_same_rows(
        [row[:3] for row in result_df.collect()], compute_expected_groups(rows)
    )


def test_large_clusters_and_shared_passages_need_few_comparisons(
    spark, confirmed_pairs
):
    near_duplicates = [
        f"{make_numbered_words('n', 0, 100)} own{i}" for i in range(1000)
    ]
    overlapping_texts = [
        f"{make_numbered_words('p', 0, 60)} {make_numbered_words(f'd{i}_', 0, 15)}"
        for i in range(1000)
    ]
    rows = list(
        enumerate(
            near_duplicates
            + [make_numbered_words("e", 0, 50)] * 1000
            + overlapping_texts
        )
    )
    docs_df = documents(spark, [*rows, rows[0], (None, None), (None, None)])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [0, 1000, *range(2000, 3000), None, None]
    assert_same_rows(
        deduplicated_df.select("doc_id").collect(), [(doc_id,) for doc_id in expected]
    )
    assert sum(confirmed_pairs) < len(rows)


def make_near_duplicate_clusters(
    n_members: int, n_extra_words: tuple[int, int]
) -> list[str]:
    """Generate near duplicates of two templates that are about 76% similar.

    Each text has one word replaced with a unique word.
    """
    rng, texts = Random(n_members), []
    for cluster, n_extra in zip("ab", n_extra_words):
        for member in range(n_members):
            words = f"{make_numbered_words('core', 0, 260)} {make_numbered_words(cluster, 0, n_extra)}".split()
            words[rng.randrange(len(words))] = f"own_{cluster}{member}"
            texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("n_members, n_extra_words", [(300, (36, 36)), (1500, (0, 70))])
def test_comparisons_scale_linearly_for_clusters_just_below_threshold(
    spark, confirmed_pairs, monkeypatch, n_members, n_extra_words
):
    comparison_counts = []
    original_deal_to_tiles = near_links.deal_to_tiles

    def deal_to_tiles_spy(sides_df, *args):
        pair_counts_df = sides_df.groupBy("bucket").agg(
            F.expr("count_if(is_row) * count_if(NOT is_row) AS n")
        )
        comparison_counts.append(pair_counts_df.agg(F.sum("n")).first()[0] or 0)
        return original_deal_to_tiles(sides_df, *args)

    monkeypatch.setattr(near_links, "deal_to_tiles", deal_to_tiles_spy)
    result_df = find_near_copies(
        documents(
            spark, enumerate(make_near_duplicate_clusters(n_members, n_extra_words))
        )
    )
    component_sizes = dict(result_df.groupBy("component_id").count().collect())
    assert component_sizes == {0: n_members, n_members: n_members}
    assert sum(confirmed_pairs) + sum(comparison_counts[2:]) < 2 * 2 * n_members
    assert sum(comparison_counts) < 40 * 2 * n_members


def test_job_with_four_word_shingles_finds_single_edge_between_clusters(
    spark, tmp_path
):
    shared_text = make_numbered_words("core", 0, 260)
    bridge_texts = [
        f"{shared_text} {make_numbered_words(cluster, 0, 32)}" for cluster in "ab"
    ]
    rows = list(
        enumerate(
            make_near_duplicate_clusters(60, (36, 36))
            + bridge_texts
            + [make_numbered_words("core", 0, 200)]
        )
    )
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = compute_expected_groups(rows, n_words=4)
    assert {row[2] for row in expected} == {0, 122}
    assert_same_rows(
        [row[:3] for row in jobs.near_dedup(spark, str(tmp_path)).collect()], expected
    )


def test_every_similar_pair_shares_a_prefix_filter_bucket(spark):
    rng, minhash = Random(9), MinHash(shingle_words=1)
    texts = [
        " ".join(rng.sample("abcdefghijklmnop", rng.randint(1, 14))) for _ in range(400)
    ]
    rows = [(node, node // 2, text.encode()) for node, text in enumerate(texts)]
    nodes_df = create_small_df(spark, rows, "node long, root long, text binary")
    buckets = defaultdict(set)
    for bucket, _, node in meeting_points(nodes_df, minhash).collect():
        buckets[node].add(bucket)
    similar_pairs = [
        (a, b)
        for (a, root_a, text_a), (b, root_b, text_b) in combinations(rows, 2)
        if root_a != root_b
        and minhash.are_linked(*map(minhash.shingles, (text_a, text_b)))
    ]
    assert len(similar_pairs) > 100 and all(
        buckets[a] & buckets[b] for a, b in similar_pairs
    )


def test_spanning_edges_connect_components_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(near_links, "TILE_NODES", 8)
    minhash = MinHash()
    texts = [
        make_numbered_words("ab"[i % 2], 4 * i, 4 * i + 100).encode() for i in range(40)
    ]
    signatures = minhash.signatures(
        minhash.minima(list(map(minhash.shingle_hashes, texts)))
    )
    sides_df = create_small_df(
        spark,
        [
            (0, i, i, 96, signatures[i], is_row)
            for i in range(40)
            for is_row in (True, False)
        ],
        "bucket long, node long, root long, n_shingles long, signature array<long>, is_row boolean",
    )
    texts_df = create_small_df(spark, enumerate(texts), "node long, text binary")
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        edges = near_links.find_spanning_edges(sides_df, texts_df, minhash).collect()
    assert {tuple(sorted(edge)) for edge in edges} == {(i, i + 2) for i in range(38)}


def test_connected_components_of_long_paths_and_star_graph(spark, without_broadcast):
    node_order = Random(8).sample(range(16), 16)
    path_edges = [
        *zip(node_order[:7], node_order[1:8]),
        *zip(node_order[8:], node_order[9:]),
    ]
    star_edges = [(900, leaf) for leaf in range(100, 900)]
    components = Components()
    for edges in (path_edges + star_edges, [(node_order[7], node_order[8]), (5, 5)]):
        components = components.merge(
            create_small_df(spark, edges, "a bigint, b bigint")
        )
    roots = components.label(spark.range(901).toDF("node")).collect()
    assert_same_rows(roots, [(i, 0 if i < 16 else min(i, 100)) for i in range(901)])


@pytest.mark.parametrize("bits", [1, 2, 8])
@pytest.mark.parametrize(
    "n_own, similarity", [(0, 1.0), (1, 0.8), (4, 0.5), (96, 0.04)]
)
def test_similarity_estimates_are_corrected_for_hash_collisions(
    bits, n_own, similarity
):
    minhash = MinHash(bits=bits)
    rng = np.random.default_rng(bits)
    hashes = rng.integers(0, 2**63, (500, 8 + 2 * n_own)).astype(np.uint64)
    minima = minhash.minima(list(hashes[:, : 8 + n_own])), minhash.minima(
        list(hashes[:, n_own:])
    )
    signatures = [minhash.signatures(side) for side in minima]
    assert signatures[0][0].nbytes == minhash.n_minima * bits // 8
    estimates = minhash.estimate(*signatures)
    assert estimates.mean() == pytest.approx(similarity, abs=0.01)
    if similarity >= 0.8:
        assert minhash.could_link(estimates, 8 + n_own, 8 + n_own).all()
        assert (
            (minhash.buckets(minima[0]) == minhash.buckets(minima[1])).any(axis=1).all()
        )
