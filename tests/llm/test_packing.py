"""Test sequence packing across context-length tiers."""

import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelfit.llm import jobs
from reelfit.llm.corpus import read_corpus
from reelfit.llm.jobs import WORD_BPE, load_tokenizer
from reelfit.llm.packing import ContextTiers, assemble_sequences, pack_documents
from reelfit.llm.packing_plan import plan_windows
from tests.llm.support import (
    assert_same_rows,
    documents,
    library_ids,
    make_edge_case_rows,
    unpack_token_ids,
)
from tests.support import get_test_data_dir


def check_contiguous_length(spans: list[tuple[int, int]]) -> int:
    end = 0
    for start, length in sorted(spans):
        assert start == end and length > 0
        end += length
    return end


def summarize_patterns(patterns) -> list[tuple]:
    return [
        (
            p.tier,
            p.n_windows,
            [slot.length for slot in p.slots for _ in range(slot.per_window)],
        )
        for p in patterns
    ]


def test_packing_job_fills_sequences_and_training_steps(spark):
    data_dir = get_test_data_dir("sf0.01")
    texts = read_corpus(spark, data_dir).select("doc_id", "text").collect()
    tokens = {doc_id: (*library_ids(WORD_BPE, text), 2) for doc_id, text in texts}
    spans_by_document = defaultdict(list)
    spans_by_sequence = defaultdict(list)
    for segment in jobs.packed_sequences(spark, data_dir).collect():
        ids = tokens[segment.doc_id][segment.start : segment.start + segment.length]
        assert segment.ids_crc32 == zlib.crc32(
            b"".join(i.to_bytes(4, "little") for i in ids)
        )
        assert segment.doc_tokens == len(tokens[segment.doc_id])
        spans_by_document[segment.doc_id].append((segment.start, segment.length))
        spans_by_sequence[segment.sequence_id, segment.tier, segment.step_id].append(
            (segment.offset, segment.length)
        )

    assert all(
        check_contiguous_length(spans_by_document[i]) == len(ids)
        for i, ids in tokens.items()
    )
    assert sum(len(spans) == 1 for spans in spans_by_document.values()) > 0.8 * len(
        tokens
    )
    assert sorted(key[0] for key in spans_by_sequence) == list(
        range(len(spans_by_sequence))
    )
    padding = [
        tier - check_contiguous_length(spans)
        for (_, tier, _), spans in spans_by_sequence.items()
    ]
    assert min(padding) == 0 and sum(gap > 0 for gap in padding) <= 1

    sequences_per_step = Counter(key[1:] for key in spans_by_sequence)
    assert {tier for tier, _ in sequences_per_step} == set(ContextTiers.sizes)
    assert sorted(step for _, step in sequences_per_step) == list(
        range(len(sequences_per_step))
    )
    assert sum(
        n * tier != ContextTiers.step_tokens
        for (tier, _), n in sequences_per_step.items()
    ) <= len(ContextTiers.sizes)
    attention_costs = [
        (key[1], sum(n * n for _, n in spans))
        for key, spans in sorted(spans_by_sequence.items())
    ]
    assert attention_costs == sorted(attention_costs, reverse=True)


def test_packing_edge_cases_is_lossless_and_independent_of_partitioning(spark):
    docs_df = documents(spark, make_edge_case_rows())
    tokenizer = load_tokenizer(spark, WORD_BPE)
    packed_df, coalesced_packed_df = (
        pack_documents(df, tokenizer, 7, ContextTiers((16, 64, 256), 512))
        for df in (docs_df, docs_df.coalesce(1))
    )
    segments = packed_df.collect()
    assert_same_rows(
        [
            (s.doc_id, s.start + i, token)
            for s in segments
            for i, token in enumerate(unpack_token_ids(s.ids))
        ],
        [
            (doc_id, i, token)
            for doc_id, text in make_edge_case_rows()
            for i, token in enumerate((*library_ids(WORD_BPE, text), 7))
        ],
    )
    sequences = defaultdict(bytes)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        sequences[segment.sequence_id] += segment.ids
    assert {
        row.sequence_id: row.ids
        for row in assemble_sequences(coalesced_packed_df).collect()
    } == sequences


def test_gaps_in_long_windows_are_filled_from_shorter_tiers():
    patterns = plan_windows({50: 10, 9: 10, 5: 10, 13: 3, 3: 3}, (16, 64))
    assert summarize_patterns(patterns) == [(64, 10, [50, 9, 5]), (16, 3, [13, 3])]


def test_plan_size_is_bounded_for_large_corpus():
    for histogram in ({300: 10**12}, {n: 10**10 // n + n for n in range(1, 4097)}):
        patterns = plan_windows(histogram, ContextTiers.sizes)
        assert len(patterns) < 100 + 4 * len(histogram)
        n_packed_tokens = sum(
            n_windows * sum(lengths)
            for _, n_windows, lengths in summarize_patterns(patterns)
        )
        assert n_packed_tokens == sum(length * n for length, n in histogram.items())


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 128), st.integers(1, 40)))
def test_plan_assigns_every_token_exactly_once(histogram):
    patterns = plan_windows(histogram, (32, 128))
    spans = defaultdict(list)
    for pattern in patterns:
        for slot in pattern.slots:
            for i in range(pattern.n_windows * slot.per_window):
                spans[slot.first_chunk + i].append((slot.skip, slot.length))
    lengths = sorted(Counter(histogram).elements())
    assert [check_contiguous_length(spans[i]) for i in range(len(spans))] == lengths
    assert all(
        sum(lengths) == tier for tier, _, lengths in summarize_patterns(patterns[:-1])
    )


def test_rejects_tier_size_that_does_not_divide_step_tokens():
    with pytest.raises(ValueError, match="divide"):
        ContextTiers((100,), 256)
