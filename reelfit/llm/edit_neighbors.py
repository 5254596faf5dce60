"""Generate 64-bit join keys for words and their single-edit neighbors over a reduced alphabet.

A key is a polynomial hash of the reduced word. Each neighbor's hash is derived from the word's
prefix sums in constant time, so the cost is linear in word length even for very long words.

A single edit leaves one half of the resulting word unchanged. A hash of that half's original
characters is added to the key to separate the many words that reduce to the same symbols. Each word
is therefore indexed under two keys. Hash collisions only produce extra candidates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelfit.llm.batches import slice_batches

# Odd multipliers: the polynomial hash base, and the key weights of a word's first and second half.
_BASE = 0x9E3779B97F4A7C15
_HALF_WEIGHTS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_BYTES_PER_SLICE = 1 << 16


class HashedWords:
    """Equal-length words, given as rows of code points and hashed to a reduced alphabet."""

    def __init__(self, code_points: np.ndarray, n_symbols: int) -> None:
        self._length = code_points.shape[1]
        self._n_symbols = n_symbols
        self._symbols = code_points % np.uint64(n_symbols) + np.uint64(1)
        self._powers, self._inverses = (
            np.insert(np.full(self._length + 1, base, np.uint64).cumprod(), 0, 1)
            for base in (_BASE, pow(_BASE, -1, 1 << 64))
        )
        self._reduced, self._original = (
            np.insert(
                (values * self._powers[: self._length]).cumsum(axis=1), 0, 0, axis=1
            )
            for values in (self._symbols, code_points + np.uint64(1))
        )

    def own_keys(self) -> np.ndarray:
        """Return the two index keys of each word."""
        return self._reduced[:, -1:] + np.hstack(self._halves(self._length))

    def neighbor_keys(self) -> np.ndarray:
        """Return a key for every substitution (including no-ops), deletion and insertion."""
        n = self._length
        alphabet = np.arange(1, self._n_symbols + 1, dtype=np.uint64)
        prefix_hashes = self._reduced
        word_hashes = self._reduced[:, -1:]
        substitution_bases = (
            word_hashes - self._symbols * self._powers[:n] + self._intact_half(n, n)
        )
        deletion_hashes = (
            prefix_hashes[:, :-1]
            + (word_hashes - prefix_hashes[:, 1:]) * self._inverses[1]
        )
        insertion_bases = (
            prefix_hashes
            + (word_hashes - prefix_hashes) * self._powers[1]
            + self._intact_half(n + 1, n + 1)
        )
        keys_per_symbol = (
            base_hashes + self._powers[: base_hashes.shape[1]] * symbol
            for base_hashes in (substitution_bases, insertion_bases)
            for symbol in alphabet
        )
        return np.hstack(
            [deletion_hashes + self._intact_half(n - 1, n), *keys_per_symbol]
        )

    def _halves(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash each word's prefix and suffix as the two halves of a word of the given length."""
        prefix_length = min(max(length, 0) // 2, self._length)
        suffix_start = min(
            max(self._length - (length - prefix_length), 0), self._length
        )
        suffix_hashes = (
            self._original[:, -1:] - self._original[:, [suffix_start]]
        ) * self._inverses[suffix_start]
        halves = zip((self._original[:, [prefix_length]], suffix_hashes), _HALF_WEIGHTS)
        return tuple(half * np.uint64(weight) for half, weight in halves)

    def _intact_half(self, length: int, n_positions: int) -> np.ndarray:
        """Return the hash of the unchanged half of the edited word for each edit position."""
        return np.where(np.arange(n_positions) >= length // 2, *self._halves(length))


def with_keys(
    batches: Iterable[pa.RecordBatch],
    keys_of: Callable[[HashedWords], np.ndarray],
    n_symbols: int,
) -> Iterator[pa.RecordBatch]:
    """Append a ``keys`` column with the distinct join keys of each row's ``word``."""
    for batch in slice_batches(batches, "word", _BYTES_PER_SLICE):
        lengths = pc.utf8_length(batch["word"]).to_numpy()
        for length in np.unique(lengths):
            rows = batch.filter(lengths == length)
            code_points = np.frombuffer(
                "".join(rows["word"].to_pylist()).encode("utf-32-le"), "<u4"
            )
            words = HashedWords(
                code_points.astype(np.uint64).reshape(len(rows), length), n_symbols
            )
            keys = np.sort(keys_of(words).view(np.int64), axis=1)
            is_distinct = np.insert(keys[:, 1:] != keys[:, :-1], 0, True, axis=1)
            offsets = np.insert(is_distinct.sum(axis=1).cumsum(), 0, 0)
            yield rows.append_column(
                "keys", pa.ListArray.from_arrays(offsets, keys[is_distinct])
            )
