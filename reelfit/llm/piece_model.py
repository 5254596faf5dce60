"""Parse a SentencePiece BPE model and apply its merges to words using a priority queue."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

# The meta symbol that represents a space in a piece.
SPACE_SYMBOL = "▁"

# Enum values from the SentencePiece protobuf schema: the piece types and the BPE model type.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_BPE_MODEL_TYPE = 2

# Field numbers from the same schema: ModelProto, SentencePiece, TrainerSpec and NormalizerSpec.
_PIECE, _TRAINER, _NORMALIZER, _DENORMALIZER = 1, 2, 3, 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _BYTE_FALLBACK, _UNKNOWN_SURFACE = 3, 24, 35, 44
_CHARACTER_MAP, _ADDS_SPACE, _SQUEEZES_SPACES, _ESCAPES_SPACES = 2, 3, 4, 5


class PieceModel:
    """A parsed model file: its ``pieces``, their types (``kinds``) and its whitespace settings.

    Raises ``ValueError`` if the model is not BPE, or if it has unused pieces, whitespace as a
    suffix, unescaped whitespace or denormalization rules.
    """

    def __init__(self, content: bytes) -> None:
        model_fields = list(_fields(content))
        trainer, normalizer, denormalizer = (
            dict(
                _fields(
                    b"".join(
                        value for number, value in model_fields if number == spec_number
                    )
                )
            )
            for spec_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        entries = [
            dict(_fields(value)) for number, value in model_fields if number == _PIECE
        ]
        self.pieces = [entry[_TEXT].decode() for entry in entries]
        self.kinds = [entry.get(_KIND, NORMAL) for entry in entries]
        unsupported = {
            "a model type without merges": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
            "unused pieces": UNUSED in self.kinds,
            "trailing spaces": trainer.get(_SPACE_AS_SUFFIX),
            "unescaped spaces": not normalizer.get(_ESCAPES_SPACES, True),
            "rules for decoding": denormalizer.get(_CHARACTER_MAP),
        }
        if found := [
            feature for feature, is_present in unsupported.items() if is_present
        ]:
            raise ValueError(f"cannot use a vocabulary with {', '.join(found)}")

        self.adds_space = bool(normalizer.get(_ADDS_SPACE, True))
        self.squeezes_spaces = bool(normalizer.get(_SQUEEZES_SPACES, True))
        self.maps_characters = bool(normalizer.get(_CHARACTER_MAP))
        self.unknown_surface = trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
        self._unknown_id = self.kinds.index(UNKNOWN)
        self._ids = {}
        self._costs = {}
        self._byte_ids = {}
        for piece_id, (piece, kind, entry) in enumerate(
            zip(self.pieces, self.kinds, entries)
        ):
            if kind in (NORMAL, USER_DEFINED):
                [score] = struct.unpack("<f", entry.get(_SCORE, bytes(4)))
                self._ids[piece], self._costs[piece] = piece_id, -score
            elif kind == BYTE and trainer.get(_BYTE_FALLBACK):
                self._byte_ids[int(piece[1:-1], 16)] = piece_id
        self._fixed = {
            piece
            for piece, piece_id in self._ids.items()
            if self.kinds[piece_id] == USER_DEFINED
        }
        longest_first = sorted(self._fixed, key=len, reverse=True)
        self._symbol = re.compile(
            "|".join([*map(re.escape, longest_first), "."]), re.DOTALL
        )

    @property
    def keeps_words_apart(self) -> bool:
        """Whether a space that follows a non-space character always starts a new piece."""
        spans_words = any(
            SPACE_SYMBOL in piece.lstrip(SPACE_SYMBOL) for piece in self._ids
        )
        return SPACE_SYMBOL in self._ids and not spans_words

    def ids_of(self, word: str) -> list[int]:
        """Return the token ids of a normalized word.

        Out-of-vocabulary symbols use byte fallback if available. Otherwise each run of them maps to
        a single unknown id.
        """
        ids = []
        for symbol in self.merge(word):
            if symbol in self._ids:
                ids.append(self._ids[symbol])
            elif self._byte_ids:
                ids += map(self._byte_ids.get, symbol.encode())
            elif ids[-1:] != [self._unknown_id]:
                ids.append(self._unknown_id)
        return ids

    def merge(self, word: str) -> Iterator[str]:
        """Apply BPE merges until no adjacent pair forms a piece, and return the resulting symbols.

        Runs in O(n log n). A heap holds the mergeable pairs, highest score first and then leftmost.
        Each merge clears the right symbol and pushes up to two new pairs. Stale entries stay on the
        heap and are detected by their length when popped. User-defined pieces are never merged.
        """
        costs, user_defined = self._costs, self._fixed
        symbols = self._symbol.findall(word) if user_defined else list(word)
        end = len(symbols)
        prev_indices = list(range(-1, end))
        next_indices = list(range(1, end + 1))
        heap = [
            (costs[pair], left, len(pair))
            for left, pair in enumerate(map(str.__add__, symbols, symbols[1:]))
            if pair in costs
        ]
        heapify(heap)
        while heap:
            _, left, length = heappop(heap)
            right = next_indices[left]
            if right == end or not symbols[left]:
                continue
            merged = symbols[left] + symbols[right]
            if (
                len(merged) != length
                or user_defined
                and user_defined & {symbols[left], symbols[right]}
            ):
                continue
            symbols[left], symbols[right] = merged, ""
            prev_idx = prev_indices[left]
            next_idx = next_indices[right]
            next_indices[left], prev_indices[next_idx] = next_idx, left
            if prev_idx >= 0 and (pair := symbols[prev_idx] + merged) in costs:
                heappush(heap, (costs[pair], prev_idx, len(pair)))
            if next_idx < end and (pair := merged + symbols[next_idx]) in costs:
                heappush(heap, (costs[pair], left, len(pair)))
        return filter(None, symbols)


def disable_normalization(content: bytes) -> bytes:
    """Return the serialized model with text normalization disabled.

    Appending overrides is enough, since protobuf uses the last value of a duplicated field.
    """
    overrides = [
        _CHARACTER_MAP << 3 | 2,
        0,
        _ADDS_SPACE << 3,
        False,
        _SQUEEZES_SPACES << 3,
        False,
    ]
    return content + bytes([_NORMALIZER << 3 | 2, len(overrides), *overrides])


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        start = pos
        while message[pos] & 0x80:
            pos += 1
        pos += 1
        return sum((byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:pos]))

    while pos < len(message):
        number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield number, message[pos : pos + size]
            pos += size
