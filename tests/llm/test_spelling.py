"""Test spelling variant grouping against a brute-force search of edits over the full alphabet."""

import re
from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelfit.functions.literals import create_small_df
from reelfit.llm import jobs
from reelfit.llm.edit_neighbors import HashedWords
from reelfit.llm.jobs_sql import SPELLING_VARIANTS_SQL
from reelfit.llm.spelling import (
    AlphabetReduction,
    group_spellings,
    find_edit_neighbors,
    extract_word_occurrences,
)
from tests.llm.support import (
    assert_matches_sql,
    assert_same_rows,
    documents,
    make_edge_case_rows,
)
from tests.support import get_test_data_dir


def extract_words(text: str | None) -> list[str]:
    return re.findall("[a-zÀ-ÿ]+", (text or "").encode().lower().decode())


def generate_single_edits(word: str, alphabet: set[str]) -> set[str]:
    edits = product(range(len(word) + 1), ["", *alphabet], (0, 1))
    return {
        word[:i] + letter + word[i + n_deleted :] for i, letter, n_deleted in edits
    } - {word}


def compute_expected_forms(
    occurrences, min_length: int = 6, min_count: int = 5
) -> list[tuple]:
    counts = Counter(word for word in occurrences if len(word) >= min_length)
    counts = {word: n for word, n in counts.items() if n >= min_count}
    alphabet = set().union(*counts)
    neighbors = {
        word: counts.keys() & generate_single_edits(word, alphabet) for word in counts
    }
    top_neighbors = {
        w: min(neighbors[w], key=lambda neighbor: (-counts[neighbor], neighbor))
        for w in counts
        if neighbors[w]
    }
    forms = {
        word: form
        for word, form in top_neighbors.items()
        if counts[form] >= 5 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return [
        (
            word,
            forms.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(forms.get(word)),
        )
        for word, n in counts.items()
    ]


@given(st.text("abiqé🎬", max_size=9), st.sampled_from([1, 3, 8]))
@settings(deadline=None, max_examples=60)
def test_neighbor_keys_cover_every_single_edit(word, n_symbols):
    def hash_word(text: str) -> HashedWords:
        return HashedWords(np.array([list(map(ord, text))], np.uint64), n_symbols)

    keys = set(hash_word(word).neighbor_keys().ravel())
    for neighbor in generate_single_edits(word, set("aiz")):
        assert keys & set(hash_word(neighbor).own_keys().ravel())


@pytest.mark.parametrize(
    "reduction",
    [AlphabetReduction(), AlphabetReduction(n_symbols=2, max_bucket_words=3)],
)
def test_groups_dense_vocabulary_with_ties_and_chains(spark, reduction):
    rng = Random(0)
    words = sorted(
        {"".join(rng.choices("aibÉ", k=rng.randint(0, 6))) for _ in range(900)}
    )
    counts = [(word, rng.choice([1, 1, 4, 5, 5, 25, 125])) for word in words]
    counts_df = create_small_df(spark, [*counts, (None, 9)], "word string, n int")
    occurrences_df = counts_df.selectExpr("*", "explode(sequence(1, n)) AS form")
    expected = compute_expected_forms(Counter(dict(counts)).elements(), 0, 1)
    assert any(form not in (None, root) for _, form, root, *_ in expected)
    assert_same_rows(
        group_spellings(occurrences_df, 0, 1, reduction=reduction).collect(), expected
    )


def test_handles_edge_case_rows_and_very_long_words(spark, without_broadcast):
    rows = [
        (7, "w" * 3000 + " " + "W" * 2999),
        (8, "Élan×vitAL, élan×vital÷ ŒÉlan×vita"),
    ] * 5
    rows += [*make_edge_case_rows(), (None, ("w" * 3000 + "\n") * 24)]
    expected = compute_expected_forms(
        word for _, text in rows for word in extract_words(text)
    )
    assert ("w" * 2999, "w" * 3000, "w" * 3000, 5, 1, 30) in expected
    assert_same_rows(
        group_spellings(extract_word_occurrences(documents(spark, rows))).collect(),
        expected,
    )


def test_alphabet_reduction_collisions_do_not_produce_all_pairs(spark, monkeypatch):
    # These letters all reduce to the same symbol, and every word has the same first half.
    words = [("x" * 6 + "".join(suffix), 1) for suffix in product("aiqy", repeat=6)]
    monkeypatch.setattr("pyspark.sql.functions.levenshtein", lambda *_: F.lit(1))
    candidates_df = find_edit_neighbors(
        create_small_df(spark, words, "word string, n bigint")
    )
    assert 18 * len(words) < candidates_df.count() < len(words) ** 2 / 20


def test_handles_empty_table_and_rejects_min_ratio_that_allows_cycles(spark):
    occurrences_df = extract_word_occurrences(documents(spark, []))
    result_df = group_spellings(occurrences_df)
    assert (
        result_df.isEmpty()
        and result_df.columns == "word form root n n_near form_n".split()
    )
    with pytest.raises(ValueError, match="min_ratio"):
        group_spellings(occurrences_df, min_ratio=1)


def test_spelling_variants_job_matches_sql(spark):
    data_dir = get_test_data_dir("sf0.01")
    assert_matches_sql(
        jobs.spelling_variants(spark, data_dir), data_dir, SPELLING_VARIANTS_SQL
    )
