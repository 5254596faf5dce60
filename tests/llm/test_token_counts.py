"""Test token counting and the token count cache."""

import sentencepiece

from reelfit.llm import jobs, token_counts
from reelfit.llm.corpus import read_corpus
from reelfit.llm.jobs import BYTE_BPE, PIECE_BPE, load_tokenizer
from reelfit.llm.token_counts import count_tokens
from tests.llm.support import (
    assert_same_rows,
    documents,
    library_ids,
    make_edge_case_rows,
    get_tokenizer_path,
)
from tests.support import get_test_data_dir


def compute_reference_token_counts(rows) -> list[tuple]:
    processor = sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path(PIECE_BPE)
    )
    return [
        (doc_id, len((text or "").encode()), len(processor.encode(text or "")))
        for doc_id, text in rows
    ]


def test_token_counts_job_matches_sentencepiece(spark):
    data_dir = get_test_data_dir("sf0.01")
    expected = compute_reference_token_counts(
        read_corpus(spark, data_dir).select("doc_id", "text").collect()
    )
    assert any(row[2] > 4096 for row in expected)
    assert_same_rows(
        jobs.token_counts(spark, data_dir).collect(),
        [(*r, r[2] > 4096) for r in expected],
    )


def test_encodes_only_distinct_cache_misses(
    spark, tmp_path, monkeypatch, without_broadcast
):
    tokenizer = load_tokenizer(spark, PIECE_BPE)
    cache_dir = str(tmp_path)
    rows = make_edge_case_rows()
    for batch in (rows[:20], rows):
        counts_df = count_tokens(documents(spark, batch), tokenizer, cache_dir)
        assert_same_rows(counts_df.collect(), compute_reference_token_counts(batch))
        assert spark.read.parquet(cache_dir).count() == len(
            {text or "" for _, text in batch}
        )
    monkeypatch.setattr(token_counts, "_counted", None)
    counts_df = count_tokens(documents(spark, rows), tokenizer, cache_dir)
    assert_same_rows(counts_df.collect(), compute_reference_token_counts(rows))


def test_cached_counts_are_not_reused_across_tokenizers(spark, tmp_path):
    rows = [(1, "12345678 counts")]
    sentencepiece_row, byte_bpe_row = (
        count_tokens(
            documents(spark, rows), load_tokenizer(spark, name), str(tmp_path)
        ).first()
        for name in (PIECE_BPE, BYTE_BPE)
    )
    assert (
        sentencepiece_row.n_tokens
        != byte_bpe_row.n_tokens
        == len(library_ids(BYTE_BPE, rows[0][1]))
    )
