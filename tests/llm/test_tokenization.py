"""Tests that cached word-level encoding matches the tokenizer libraries' full-text encoding."""

from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from reelfit.llm import tokenization
from reelfit.llm.jobs import BYTE_BPE, PIECE_BPE, WORD_BPE
from reelfit.llm.tokenization import CachingEncoder, JsonModel, SentencePieceModel
from tests.llm.support import EDGE_CASE_TEXTS, library_ids, get_tokenizer_path

TOKENIZER_NAMES = [WORD_BPE, BYTE_BPE, PIECE_BPE]
FRAGMENTS = [*"  \n\t\v\x1c\x85\xa0  ▁　́a1.éΣ日🎬", "'s", "the", "<|endoftext|>"]


@cache
def encoder_and_library(name: str) -> tuple:
    model_bytes = Path(get_tokenizer_path(name)).read_bytes()
    if name == PIECE_BPE:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
        return CachingEncoder(SentencePieceModel(model_bytes)), processor.encode
    return CachingEncoder(JsonModel(model_bytes)), lambda text: list(
        library_ids(name, text)
    )


def encode_to_lists(encoder: CachingEncoder, texts: list[str]) -> list[list[int]]:
    token_ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    return [token_ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), max_size=8)
)
def test_matches_library_on_mixed_whitespace_and_scripts(name, texts):
    encoder, reference_encode = encoder_and_library(name)
    assert encoder.word_openers == (" " if name == PIECE_BPE else " \n.,")
    assert encode_to_lists(encoder, texts) == [reference_encode(text) for text in texts]


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
def test_cache_eviction_does_not_change_output(name, monkeypatch):
    monkeypatch.setattr(tokenization, "_REMEMBERED_BYTES", 500)
    (encoder, reference_encode), texts = encoder_and_library(name), EDGE_CASE_TEXTS[1:]
    for _ in range(2):
        assert encode_to_lists(encoder, texts) == [
            reference_encode(text) for text in texts
        ]


def test_encodes_multiword_tokens_and_ignores_padding_and_truncation():
    vocabulary = {"a": 0, " ": 1, "b": 2, "a ": 3, "a b": 70_000}
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.BPE(vocabulary, [("a", " "), ("a ", "b")])
    )
    tokenizer.enable_padding(length=9)
    tokenizer.enable_truncation(2)
    encoder = CachingEncoder(JsonModel(tokenizer.to_str().encode()))
    assert encode_to_lists(encoder, ["bbba b", ""]) == [[2, 2, 2, 70_000], []]
