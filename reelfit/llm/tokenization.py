"""Run trained tokenizers on executors: ``tokenizers`` JSON files and SentencePiece models."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from reelfit.llm.batches import TOKEN_ID_DTYPE, pack, get_values_and_offsets

_WORDS_PER_CALL = 4096
_REMEMBERED_BYTES = 48 << 20

# Common word delimiters. Each tokenizer is probed to find which ones are safe to split before.
_SPACES, _MARKS = " \n", ".,"

_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")


class JsonModel:
    """A ``tokenizers`` JSON model that adds no special tokens and never truncates or pads."""

    library = f"tokenizers {tokenizers.__version__}"
    prefix = ""

    def __init__(self, content: bytes) -> None:
        # Each Spark task has a single core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.n_ids = max(self.tokenizer.get_vocab().values()) + 1
        self._added = list(self.tokenizer.get_added_tokens_decoder().values())
        self._spelling = self._latin_spelling()

    def encode(self, texts: Sequence[str]) -> list[list[int]]:
        """Return the token ids of each text.

        Plain Latin words go directly to the library's merge step, which takes a third of the time.
        """
        latin_mask = [
            bool(self._spelling and _LATIN_WORD.fullmatch(text)) for text in texts
        ]
        other_texts = [
            text for text, is_latin in zip(texts, latin_mask) if not is_latin
        ]
        encodings = iter(
            self.tokenizer.encode_batch_fast(other_texts, add_special_tokens=False)
        )
        tokenize = self.tokenizer.model.tokenize
        return [
            (
                [t.id for t in tokenize(text.translate(self._spelling))]
                if is_latin
                else next(encodings).ids
            )
            for text, is_latin in zip(texts, latin_mask)
        ]

    def word_openers(self) -> str:
        """Return the delimiters that start a new token when they follow a word."""
        return "".join(filter(self._opens_word, _SPACES + _MARKS))

    def _opens_word(self, delimiter: str) -> bool:
        if any(token.rstrip or delimiter in token.content for token in self._added):
            return False
        words = [
            "It's",
            *(
                delimiter + suffix
                for suffix in ("a", " test", "\n é a", "12 b", ".c", "")
            ),
        ]
        return self._prepared("".join(words)) == list(
            chain(*map(self._prepared, words))
        )

    def _latin_spelling(self) -> list[str]:
        """Build a ``str.translate`` table that reproduces the preprocessing of plain Latin words.

        The table is empty if preprocessing is not per character or could miss an added token.
        """
        letters = "".join(filter(_LATIN_WORD.fullmatch, map(chr, range(256))))
        char_map = ["".join(self._prepared(chr(code))) for code in range(256)]
        char_map[ord(" ")] = "".join(self._prepared(" a")).removesuffix(
            char_map[ord("a")]
        )
        probes = [
            space + word for space in ("", " ") for word in (letters, letters[::-1])
        ]
        matches_library = all(
            self._prepared(word) == [word.translate(char_map)] for word in probes
        )
        has_latin_added_token = any(
            _LATIN_WORD.fullmatch(f"{token.content}a") for token in self._added
        )
        return char_map if matches_library and not has_latin_added_token else []

    def _prepared(self, text: str) -> list[str]:
        """Normalize and pre-tokenize a text into the segments within which merges apply."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [part for part, _ in pre_tokenizer.pre_tokenize_str(text)]
        )


class SentencePieceModel:
    """A SentencePiece model. Inputs must include the leading space that the library would add."""

    library = f"sentencepiece {sentencepiece.__version__}"
    prefix = " "

    def __init__(self, content: bytes) -> None:
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.n_ids = self._processor.vocab_size()

    def encode(self, texts: Sequence[str]) -> list[list[int]]:
        """Return the token ids of each text."""
        encoded = self._processor.encode([text[1:] for text in texts], num_threads=1)
        space_ids = [self._processor.piece_to_id("▁")]
        return [space_ids if text == " " else ids for text, ids in zip(texts, encoded)]

    def word_openers(self) -> str:
        """Return a space as the only delimiter, if spaces are preserved and no piece spans one."""
        pieces = self._processor.id_to_piece(list(range(self.n_ids)))
        probe = "a  b\t c "
        preserves_spaces = self._processor.normalize(probe) == f" {probe}".replace(
            " ", "▁"
        )
        spans_words = any("▁" in piece.lstrip("▁") for piece in pieces)
        return " " if preserves_spaces and "▁" in pieces and not spans_words else ""


class CachingEncoder:
    """An encoder that matches the tokenizer library's output but caches the ids of each word.

    The cache has a fixed memory budget and retains the earliest words seen. If tokens can span
    words, whole texts are cached instead. Ids use the narrowest ``dtype`` that fits the vocabulary
    while leaving its maximum value unused.
    """

    def __init__(self, model: JsonModel | SentencePieceModel) -> None:
        self.model = model
        self.dtype = np.dtype("<u2") if model.n_ids < 1 << 16 else TOKEN_ID_DTYPE
        self.word_openers = model.word_openers()
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self.model.prefix:
            prefixed = pc.binary_replace_slice(texts, 0, 0, self.model.prefix)
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        content, text_offsets = get_values_and_offsets(texts)
        word_starts = _find_word_starts(content, self.word_openers)
        word_offsets = np.sort(
            np.concatenate([word_starts, text_offsets]), kind="stable"
        )
        words = pack(content, word_offsets).dictionary_encode()
        ids, id_offsets = get_values_and_offsets(
            self._recall(words.dictionary).take(words.indices), self.dtype
        )
        return ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]

    def encode_ending_in(
        self, texts: pa.Array, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like ``encode``, but append ``end_id`` to each text."""
        ids, offsets = self.encode(texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def encode_each(self, words: pa.Array) -> pa.Array:
        """Encode each word without the cache and return its ids packed as a binary value."""
        texts = words.cast(pa.string())
        chunks = [pa.array([], pa.binary())]
        for start, end in pairwise(
            [*range(0, len(texts), _WORDS_PER_CALL), len(texts)]
        ):
            chunks.append(self._packed(self.model.encode(texts[start:end].to_pylist())))
        return pa.concat_arrays(chunks)

    def _packed(self, encoded: list[list[int]]) -> pa.Array:
        offsets = np.cumsum([0, *map(len, encoded)])
        return pack(np.fromiter(chain.from_iterable(encoded), self.dtype), offsets)

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the ids of distinct words, encoding and caching only the cache misses."""
        while self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            n_retained = len(self._words) * 3 // 4
            self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]
        matches = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        miss_indices = np.flatnonzero(cache_indices < 0)
        cache_indices[miss_indices] = len(self._words) + np.arange(len(miss_indices))
        new_words = words.take(miss_indices)
        self._words, self._ids = (
            pa.concat_arrays([self._words, new_words]),
            pa.concat_arrays([self._ids, self.encode_each(new_words)]),
        )
        return self._ids.take(cache_indices)


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer file broadcast to the executors.

    ``version`` is a digest of the file contents and the version of the library that reads it.
    """

    kind: type[JsonModel] | type[SentencePieceModel]
    version: str
    shared: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Tokenizer:
        """Load and broadcast a ``.json`` or ``.model`` file, which need only exist on the driver."""
        model_cls = SentencePieceModel if path.endswith(".model") else JsonModel
        content = Path(path).read_bytes()
        version = hashlib.sha256(model_cls.library.encode() + content).hexdigest()
        return cls(
            model_cls, version, spark.sparkContext.broadcast({"content": content})
        )

    def encoder(self) -> CachingEncoder:
        """Return this process's encoder, cached on the broadcast so a worker's tasks share it."""
        state = self.shared.value
        if "encoder" not in state:
            state["encoder"] = CachingEncoder(self.kind(state["content"]))
        return state["encoder"]


def _find_word_starts(content: np.ndarray, delimiters: str) -> np.ndarray:
    """Return the UTF-8 byte offsets of the delimiters that start a word.

    Punctuation must follow an ASCII letter, and whitespace must not follow possible whitespace.
    """
    is_delimiter = np.zeros(max(len(content) - 3, 0), bool)
    for delimiter in delimiters.encode():
        is_delimiter |= content[3:] == delimiter
    positions = np.flatnonzero(is_delimiter)
    prev3, prev2, prev1, current = (
        content[shift:].take(positions) for shift in range(4)
    )
    # All non-ASCII whitespace, and SentencePiece's space marker, starts with 0xC2 or 0xE1 to 0xE3.
    may_follow_space = (
        (prev1 <= ord(" ")) | (prev2 == 0xC2) | (prev3 >= 0xE1) & (prev3 <= 0xE3)
    )
    follows_letter = ((prev1 | 0x20) >= ord("a")) & ((prev1 | 0x20) <= ord("z"))
    return (
        positions[np.where(current <= ord(" "), ~may_follow_space, follows_letter)] + 3
    )
