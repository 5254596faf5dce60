"""Shuffle-free encoding and decoding with a SentencePiece BPE vocabulary.

Each task splits its Arrow batches of texts into words, runs the BPE merges from ``piece_model`` on
the distinct uncached words, and gathers their token ids. Decoding concatenates the pieces' bytes.
Token ids and decoded text never come from the ``sentencepiece`` library, but are validated against
it, and a mismatch fails the task.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress
from dataclasses import replace
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfit.llm.batches import (
    TOKEN_ID_DTYPE,
    slice_batches,
    pack,
    get_values_and_offsets,
)
from reelfit.llm.corpus import doc_id, text_or_empty
from reelfit.llm.piece_model import (
    BYTE,
    CONTROL,
    SPACE_SYMBOL,
    UNKNOWN,
    PieceModel,
    disable_normalization,
)
from reelfit.llm.tokenization import Tokenizer

# Matches the lone surrogates that ``surrogateescape`` produces for invalid UTF-8 bytes.
_ESCAPED_BYTE_PATTERN = re.compile(r"[\udc80-\udcff]")


class LibraryMismatchError(RuntimeError):
    """Raised when token ids or decoded text differ from the ``sentencepiece`` library's output."""


def load_sentencepiece_tokenizer(spark: SparkSession, path: str) -> Tokenizer:
    """Load a SentencePiece ``.model`` file. Raises ``ValueError`` if the model is unsupported."""
    tokenizer = replace(Tokenizer.load(spark, path), kind=PieceCodec)
    PieceModel(tokenizer.shared.value["content"])
    return tokenizer


def encode_pieces(
    docs: DataFrame, tokenizer: Tokenizer, with_ends: bool = True, check_every: int = 32
) -> DataFrame:
    """Return each document's ``doc_id`` and packed ``ids``, adding BOS and EOS if ``with_ends``.

    Every newly encoded word, and one full text in every ``check_every``, is validated against the
    library. Null or empty texts produce no content tokens, long texts are not truncated, and strings
    like ``<s>`` are treated as ordinary text. Returns one row per input row regardless of its id;
    other columns are ignored.
    """
    encode = partial(
        _encode_batches,
        tokenizer=tokenizer,
        with_ends=with_ends,
        check_every=check_every,
    )
    return docs.select(doc_id(), text_or_empty()).mapInArrow(
        encode, "doc_id bigint, ids binary"
    )


def decode_pieces(
    df: DataFrame, tokenizer: Tokenizer, check_every: int = 32
) -> DataFrame:
    """Decode packed ``ids`` into ``text``, dropping ``ids`` and any existing ``text`` column.

    Control tokens produce no output, and null ``ids`` decode to an empty string. Byte pieces that
    are invalid UTF-8 decode to U+FFFD, and an out-of-vocabulary id fails the task. One row in every
    ``check_every`` is validated against the library.
    """
    input_df = df.drop("text").withColumn("ids", F.coalesce("ids", F.lit(b"")))
    # Use temporary column names, because not every name can pass through Arrow.
    safe_names = (
        name if name == "ids" else f"_{i}" for i, name in enumerate(input_df.columns)
    )
    renamed_df = input_df.toDF(*safe_names)
    decode = partial(_decode_batches, tokenizer=tokenizer, check_every=check_every)
    decoded_df = renamed_df.mapInArrow(
        decode, renamed_df.drop("ids").schema.toNullable().add("text", "string")
    )
    return decoded_df.toDF(*input_df.drop("ids").columns, "text")


class PieceCodec:
    """Executor-side SentencePiece codec that encodes words for ``tokenization.CachingEncoder``."""

    prefix = ""

    def __init__(self, content: bytes) -> None:
        self.model = model = PieceModel(content)
        self.library = sentencepiece.SentencePieceProcessor(model_proto=content)
        verbatim_proto = disable_normalization(content)
        self._verbatim_library = sentencepiece.SentencePieceProcessor(
            model_proto=verbatim_proto
        )
        self.n_ids = len(model.pieces)
        piece_types = np.array(model.kinds)
        self._surfaces = pa.array(
            map(self._surface, model.pieces, model.kinds), pa.binary()
        )
        self._is_byte = piece_types == BYTE
        self._is_control = piece_types == CONTROL
        # At the start of a text, decoding skips some pieces and strips the next one's dummy prefix.
        is_space = np.array([piece == SPACE_SYMBOL for piece in model.pieces])
        self._is_silent = self._is_control | is_space & model.squeezes_spaces
        has_leading_space = np.array(
            [piece.startswith(SPACE_SYMBOL) for piece in model.pieces]
        )
        self._loses_space = has_leading_space & (
            model.adds_space or model.squeezes_spaces
        )

    def word_openers(self) -> str:
        """Return the characters before which a text can safely be split."""
        return " " if self.model.keeps_words_apart else ""

    def normalized(self, texts: pa.Array) -> pa.Array:
        """Normalize texts for BPE merging, using plain spaces instead of ``SPACE_SYMBOL``."""
        if self.model.maps_characters or self.model.squeezes_spaces:
            normalized_texts = pa.array(
                self.library.normalize(texts.to_pylist()), pa.string()
            )
            return pc.replace_substring(normalized_texts, SPACE_SYMBOL, " ")
        prefixed = pc.binary_replace_slice(texts, 0, 0, " " * self.model.adds_space)
        return pc.if_else(pc.equal(texts, ""), texts, prefixed)

    def encode(self, words: Sequence[str]) -> list[list[int]]:
        """Encode each normalized word to token ids and validate them against the library."""
        escaped_words = [word.replace(" ", SPACE_SYMBOL) for word in words]
        ids = list(map(self.model.ids_of, escaped_words))
        _require_equal(
            words, ids, self._verbatim_library.encode(escaped_words, num_threads=1)
        )
        return ids

    def decode(self, ids: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
        """Decode the token ids between each pair of consecutive row offsets into a string."""
        data, byte_offsets = get_values_and_offsets(self._surfaces.take(ids))
        starts = row_offsets[:-1].copy()
        ends = row_offsets[1:]
        pending_rows = np.flatnonzero(starts < ends)
        while len(
            pending_rows := pending_rows[self._is_silent[ids[starts[pending_rows]]]]
        ):
            starts[pending_rows] += 1
            pending_rows = pending_rows[starts[pending_rows] < ends[pending_rows]]
        n_stripped = np.zeros_like(starts)
        n_stripped[starts < ends] = self._loses_space[ids[starts[starts < ends]]]
        spans = np.stack(
            [byte_offsets[starts] + n_stripped, byte_offsets[ends]], axis=1
        ).ravel()
        texts = pack(data, spans).take(np.arange(len(ends)) * 2)
        # A control token inside a multi-byte character invalidates it, even though it emits no bytes.
        control_offsets = byte_offsets[np.flatnonzero(self._is_control[ids])]
        if not (data[control_offsets[control_offsets < len(data)]] >> 6 == 0b10).any():
            with suppress(pa.ArrowInvalid):
                return texts.cast(pa.string())
        return pa.array(
            [
                self._mended(ids[start:end])[n:]
                for start, end, n in zip(starts, ends, n_stripped)
            ]
        )

    def _mended(self, ids: np.ndarray) -> str:
        runs = (
            self._surfaces.take(list(run))
            for _, run in groupby(ids, self._is_byte.item)
        )
        parts = (
            b"".join(run.to_pylist()).decode(errors="surrogateescape") for run in runs
        )
        return _ESCAPED_BYTE_PATTERN.sub("�", "".join(parts))

    def _surface(self, piece: str, piece_type: int) -> bytes:
        if piece_type == BYTE:
            return bytes([int(piece[1:-1], 16)])
        special_surfaces = {CONTROL: b"", UNKNOWN: self.model.unknown_surface}
        return special_surfaces.get(
            piece_type, piece.replace(SPACE_SYMBOL, " ").encode()
        )


def _encode_batches(
    batches: Iterable[pa.RecordBatch],
    tokenizer: Tokenizer,
    with_ends: bool,
    check_every: int,
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        encoder, sample_rows = tokenizer.encoder(), np.arange(
            0, len(batch), check_every
        )
        library = encoder.model.library
        ids, offsets = encoder.encode(encoder.model.normalized(batch["text"]))
        sample_texts = batch["text"].take(sample_rows).to_pylist()
        sample_ids = [
            ids[offsets[row] : offsets[row + 1]].tolist() for row in sample_rows
        ]
        _require_equal(
            sample_texts, sample_ids, library.encode(sample_texts, num_threads=1)
        )
        if with_ends:
            if min(bos_eos_ids := [library.bos_id(), library.eos_id()]) < 0:
                raise ValueError("the vocabulary has no begin and end ids")
            ids = np.insert(ids, np.repeat(offsets, 2)[1:-1], bos_eos_ids * len(batch))
            offsets = offsets + 2 * np.arange(len(offsets))
        yield batch.select(["doc_id"]).append_column(
            "ids", pack(ids.astype(TOKEN_ID_DTYPE), offsets)
        )


def _decode_batches(
    batches: Iterable[pa.RecordBatch], tokenizer: Tokenizer, check_every: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "ids"):
        codec, sample_rows = tokenizer.encoder().model, np.arange(
            0, len(batch), check_every
        )
        ids, offsets = get_values_and_offsets(batch["ids"], TOKEN_ID_DTYPE)
        texts = codec.decode(ids, offsets)
        sample_ids = [
            ids[offsets[row] : offsets[row + 1]].tolist() for row in sample_rows
        ]
        expected = list(map(codec.library.decode, sample_ids))
        _require_equal(sample_ids, texts.take(sample_rows).to_pylist(), expected)
        yield batch.drop_columns("ids").append_column("text", texts)


def _require_equal(inputs: Sequence, actual: list, expected: list) -> None:
    if actual != expected:
        mismatched_input = next(
            item for item, a, b in zip(inputs, actual, expected) if a != b
        )
        raise LibraryMismatchError(
            f"the library gives another result for {mismatched_input[:200]!r}"
        )
