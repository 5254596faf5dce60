"""Tests for sort-based exact deduplication."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reelfit.llm import exact_dedup, jobs
from reelfit.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from reelfit.llm.jobs_sql import EXACT_DUPLICATES_SQL
from tests.llm.support import (
    assert_matches_sql,
    assert_same_rows,
    documents,
    make_edge_case_rows,
)
from tests.support import configured, get_test_data_dir


def compute_expected_groups(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[ \t-\r]", "", text or "")].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    return [
        (
            row[2],
            min(group)[2],
            len(group),
            i == 0,
            hashlib.sha256(content.encode()).hexdigest(),
        )
        for content, group in groups.items()
        for i, row in enumerate(sorted(group))
    ]


@pytest.fixture
def sorted_runs(monkeypatch) -> list:
    """Capture the sorted, range-partitioned DataFrames that the operator passes to ``stored``."""
    captured_dfs = []
    original_stored = exact_dedup.stored
    monkeypatch.setattr(
        exact_dedup, "stored", lambda df: captured_dfs.append(df) or original_stored(df)
    )
    return captured_dfs


def test_sample_documents_match_reference_sql(spark):
    folder = get_test_data_dir("sf0.01")
    assert_matches_sql(jobs.exact_dedup(spark, folder), folder, EXACT_DUPLICATES_SQL)


def test_handles_edge_case_rows_and_ties(spark):
    ties = [
        (901, "a b"),
        (900, "a\tb"),
        (902, "ab"),
        (None, "a\nb"),
        (903, "A b"),
        (904, "a\xa0b"),
    ]
    rows = make_edge_case_rows() + ties + [(910, "c d"), (911, " c  d")]
    assert_same_rows(
        find_exact_duplicates(documents(spark, rows)).drop("row_key").collect(),
        compute_expected_groups(rows),
    )


def test_skewed_group_is_sorted_across_partitions_in_one_shuffle(
    spark, sorted_runs, capsys
):
    prefix = "the same long beginning of every text "
    rows = [
        (i, prefix + (" " * (i % 7) if i % 3 == 0 else str(i // 2)))
        for i in range(3000)
    ]
    with configured(spark, {"spark.sql.shuffle.partitions": "12"}):
        actual_df = find_exact_duplicates(documents(spark, rows))
    assert_same_rows(actual_df.drop("row_key").collect(), compute_expected_groups(rows))
    partition_sizes = [
        row["count"] for row in sorted_runs[0].groupBy("range_no").count().collect()
    ]
    assert len(partition_sizes) == 12 and max(partition_sizes) < 1.5 * len(rows) / 12
    sorted_runs[0].explain()
    plan = capsys.readouterr().out
    assert (
        len(re.findall("Exchange (?!RoundRobin)", plan)) == 1 and "Python" not in plan
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(F, "sha2", lambda *_: F.lit("collision"))
    rows = [(i, f"the same long beginning of text {i % 5}") for i in range(200)]
    actual_df = find_exact_duplicates(documents(spark, rows)).select(
        "doc_id", "keep_id", "group_size"
    )
    assert_same_rows(actual_df.collect(), [(i, i % 5, 40) for i in range(200)])


def test_drop_duplicates_keeps_one_unmodified_row_per_group(spark, without_broadcast):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (2, "B"),
        (None, "c"),
        (None, "c"),
        (3, None),
        (4, ""),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_exact_duplicates(docs_df, F.lower)
    assert deduplicated_df.dtypes == docs_df.dtypes
    actual = deduplicated_df.select("doc_id", "text", "row_key").collect()
    assert_same_rows(
        actual,
        [(*row, "row_key") for row in [(1, "a"), (1, "b"), (None, "c"), (3, None)]],
    )
