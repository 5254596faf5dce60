"""Test priority-queue BPE merging and decoding against the sentencepiece library."""

import struct
from functools import cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelfit.functions.literals import create_small_df
from reelfit.llm import jobs
from reelfit.llm.corpus import read_corpus
from reelfit.llm.piece_model import (
    CONTROL,
    NORMAL,
    UNKNOWN,
    UNUSED,
    USER_DEFINED,
    PieceModel,
)
from reelfit.llm.sentence_pieces import (
    LibraryMismatchError,
    PieceCodec,
    decode_pieces,
    encode_pieces,
    load_sentencepiece_tokenizer,
)
from reelfit.llm.tokenization import CachingEncoder
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    assert_same_rows,
    documents,
    make_edge_case_rows,
    get_tokenizer_path,
    unpack_token_ids,
)
from tests.support import get_test_data_dir


def build_synthetic_model(
    *extra_pieces: tuple, model_type: int = 2, rules: bytes = b""
) -> bytes:
    """Build a serialized SentencePiece test model with tied scores and no byte pieces."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    scores = {
        "aa": -1,
        "ab": -1,
        "ba": -1,
        "▁a": -2,
        "aab": 0,
        "▁▁": -3,
        "a": -9,
        "b": -9,
        "▁": -9,
    }
    pieces = [
        ("<unk>", 0, UNKNOWN),
        ("<s>", 0, CONTROL),
        ("</s>", 0, CONTROL),
        *extra_pieces,
    ]
    pieces += [(*piece, NORMAL) for piece in scores.items()]
    entries = (
        encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for text, score, piece_type in pieces
    )
    return (
        b"".join(entries)
        + encode_field(2, bytes([0x18, model_type]))
        + encode_field(3, rules)
    )


@cache
def encoder(name: str) -> CachingEncoder:
    serialized_models = {
        "supplied": Path(get_tokenizer_path(jobs.PIECE_BPE)).read_bytes(),
        "squeezing": build_synthetic_model(
            ("bb", 0, USER_DEFINED), ("bb<", 0, USER_DEFINED)
        ),
        "verbatim": build_synthetic_model(
            ("b▁a", 0, NORMAL), rules=bytes([0x18, 0, 0x20, 0])
        ),
    }
    return CachingEncoder(PieceCodec(serialized_models[name]))


MODEL_STRATEGY = st.sampled_from(["supplied", "squeezing", "verbatim"])
TEXT_STRATEGY = st.text("aaabb  ▁\t\n<s>thé日🎬\x00", max_size=40) | st.text(
    max_size=20
)


@pytest.fixture(scope="module")
def tokenizer(spark):
    return load_sentencepiece_tokenizer(spark, get_tokenizer_path(jobs.PIECE_BPE))


@given(MODEL_STRATEGY, st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
@settings(deadline=None, max_examples=500)
def test_encode_matches_sentencepiece(name, texts):
    codec = encoder(name).model
    ids, offsets = encoder(name).encode(codec.normalized(pa.array(texts)))
    assert [
        part.tolist() for part in np.split(ids, offsets[1:-1])
    ] == codec.library.encode(texts)


@given(MODEL_STRATEGY, st.data())
@settings(deadline=None, max_examples=500)
def test_decode_matches_sentencepiece(name, data):
    codec = encoder(name).model
    edge_case_pieces = [
        "<unk>",
        "<s>",
        "▁",
        "▁▁",
        "▁a",
        *(f"<0x{byte:02X}>" for byte in " é▁🎬".encode()),
    ]
    id_strategy = st.sampled_from(
        codec.library.piece_to_id(edge_case_pieces)
    ) | st.integers(0, codec.n_ids - 1)
    id_lists = data.draw(
        st.lists(st.lists(id_strategy, max_size=8), min_size=1, max_size=3)
    )
    texts = codec.decode(
        np.array(sum(id_lists, []), "<u4"), np.cumsum([0, *map(len, id_lists)])
    )
    assert texts.to_pylist() == [codec.library.decode(ids) for ids in id_lists]


def test_control_token_inside_multibyte_character_yields_replacement_characters():
    codec = encoder("supplied").model
    ids = codec.library.piece_to_id(["<0xC3>", "</s>", "<0xA9>"])
    [text] = codec.decode(np.array(ids), np.array([0, 3])).to_pylist()
    assert text == codec.library.decode(ids) == "��"


def test_merges_highest_score_first_and_breaks_ties_leftmost():
    model = PieceModel(build_synthetic_model())
    assert list(model.merge("▁aaab")) == ["▁", "aa", "ab"]
    assert list(model.merge("aaba")) == ["aab", "a"]


def test_raises_on_mismatch_with_sentencepiece(monkeypatch):
    monkeypatch.setattr(PieceModel, "merge", lambda model, word: iter(word))
    with pytest.raises(LibraryMismatchError, match="aab"):
        PieceCodec(build_synthetic_model()).encode(["b", "aab"])


def test_rejects_unsupported_models():
    with pytest.raises(ValueError, match="without merges, unused pieces"):
        PieceModel(build_synthetic_model(("bb", 0, UNUSED), model_type=1))


@pytest.mark.parametrize("with_ends", [True, False])
def test_round_trip_of_edge_case_rows(spark, tokenizer, with_ends):
    processor = encoder("supplied").model.library
    rows = [*make_edge_case_rows(), (9, "ab" * 100_000)]
    encoded_df = encode_pieces(
        documents(spark, rows), tokenizer, with_ends, check_every=1
    )
    decoded_df = decode_pieces(
        encoded_df.selectExpr("*", "ids AS copy"), tokenizer, check_every=1
    )
    encode_options = {"add_bos": with_ends, "add_eos": with_ends}
    expected = [
        (doc_id, processor.encode(text or "", **encode_options))
        for doc_id, text in rows
    ]
    assert_same_rows(
        [
            (doc_id, unpack_token_ids(ids), text)
            for doc_id, ids, text in decoded_df.collect()
        ],
        [(doc_id, tuple(ids), processor.decode(ids)) for doc_id, ids in expected],
    )


def test_decode_preserves_other_columns_and_rejects_out_of_range_ids(spark, tokenizer):
    null_ids_df = (
        documents(spark, [(1, "old")])
        .drop("ids")
        .selectExpr("*", "binary(NULL) AS ids")
    )
    [row] = decode_pieces(null_ids_df, tokenizer).collect()
    assert row.text == "" and all(
        row[name] == name for name in CONFLICTING_COLUMN_NAMES if name != "ids"
    )
    with pytest.raises(Exception, match="out of bounds"):
        decode_pieces(
            create_small_df(spark, [[b"\0\0\1\0"]], "ids binary"), tokenizer
        ).collect()


def test_round_trip_of_empty_table(spark, tokenizer):
    decoded_df = decode_pieces(
        encode_pieces(documents(spark, []), tokenizer), tokenizer
    )
    assert decoded_df.isEmpty() and decoded_df.dtypes == [
        ("doc_id", "bigint"),
        ("text", "string"),
    ]


def test_round_trip_job_hashes_match_sentencepiece(spark):
    data_dir = get_test_data_dir("sf0.01")
    processor = encoder("supplied").model.library
    expected = []
    for row in read_corpus(spark, data_dir).collect():
        ids = processor.encode(row.text or "", add_bos=True, add_eos=True)
        payloads = np.array(ids, "<u4").tobytes(), processor.decode(ids).encode()
        expected.append(
            (
                row.doc_id,
                len(ids),
                *(sha256(payload).hexdigest() for payload in payloads),
            )
        )
    result_df = jobs.sentence_piece_round_trip(spark, data_dir)
    assert result_df.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert_same_rows(result_df.collect(), expected)
