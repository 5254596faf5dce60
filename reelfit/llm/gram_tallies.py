"""Array-backed counts of fixed-order word n-grams, used inside ``phrase_graph`` tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from reelfit.llm.batches import pack, get_values_and_offsets

# Characters that end a segment (phrases never cross segments), and characters that separate words.
SEGMENT_DELIMITERS = ".,;:!?\n\v\f\r"
WORD_SEPARATORS = " \t"

_SPACE_BYTE = ord(" ")
_MAX_NGRAMS_PER_BATCH = 1 << 20

# Odd multiplier for mixing the bits of a 32-bit value.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class NgramCounts(NamedTuple):
    """N-grams of ``order`` words, with their total ``counts`` and segment-final counts (``ends``).

    Every word is followed by a space. A segment with fewer than ``order`` words is left-padded with
    empty words, so it is carried along until the order has been reduced to its length.
    """

    order: int
    grams: pa.Array
    counts: np.ndarray
    ends: np.ndarray

    def summed(self) -> NgramCounts:
        """Aggregate the counts by distinct n-gram."""
        encoded = self.grams.dictionary_encode()
        totals = np.zeros((2, len(encoded.dictionary)), np.int64)
        for total, weights in zip(totals, (self.counts, self.ends)):
            np.add.at(total, encoded.indices.to_numpy(), weights)
        return NgramCounts(self.order, encoded.dictionary, *totals)

    def flow(self) -> NgramCounts:
        """Derive the (n-1)-gram counts, treating each n-gram as an edge between two (n-1)-grams.

        Every occurrence of a node either continues along an outgoing edge or ends its segment. Its
        count is therefore its outgoing edge weight plus the segment ends on its incoming edges.
        """
        data, offsets = get_values_and_offsets(self.grams)
        word_ends = _word_end_offsets(data, self.order)
        outgoing = np.flatnonzero(self._is_whole())
        incoming = np.flatnonzero(self.ends)
        sources = _extract_substrings(data, offsets[outgoing], word_ends[outgoing, -2])
        targets = _extract_substrings(
            data, word_ends[incoming, 0], word_ends[incoming, -1]
        )
        return NgramCounts(
            self.order - 1,
            pa.concat_arrays([sources, targets]),
            np.concatenate([self.counts[outgoing], self.ends[incoming]]),
            np.concatenate([np.zeros_like(outgoing), self.ends[incoming]]),
        ).summed()

    def frequent(self, min_count: int) -> tuple[pa.Array, np.ndarray]:
        """Return the phrases that occur at least ``min_count`` times, and their counts."""
        indices = np.flatnonzero((self.counts >= min_count) & self._is_whole())
        return (
            pc.binary_slice(self.grams.take(indices), 0, -1).cast(pa.string()),
            self.counts[indices],
        )

    def dealt(self, n_buckets: int) -> Iterator[tuple[int, bytes, bytes]]:
        """Hash-partition and yield each non-empty bucket's id, compressed n-grams and weights."""
        buckets = (_hash_ngrams(self.grams) % np.uint32(n_buckets)).astype(
            np.min_scalar_type(n_buckets)
        )
        sort_indices = np.argsort(buckets, kind="stable")
        data, offsets = get_values_and_offsets(self.grams.take(sort_indices))
        weights = np.stack([self.counts[sort_indices], self.ends[sort_indices]])
        compress = zstandard.ZstdCompressor(level=1).compress
        bucket_starts = np.flatnonzero(
            np.diff(buckets[sort_indices].astype(np.int64), prepend=-1)
        )
        for start, end in pairwise([*bucket_starts, len(sort_indices)]):
            bucket_weights = weights[:, start:end]
            ngram_bytes = data[offsets[start] : offsets[end]]
            weight_bytes = bucket_weights.astype(
                np.min_scalar_type(bucket_weights.max())
            ).tobytes()
            yield int(buckets[sort_indices[start]]), compress(ngram_bytes), compress(
                weight_bytes
            )

    def _is_whole(self) -> np.ndarray:
        data, offsets = get_values_and_offsets(self.grams)
        return data[offsets[:-1]] != _SPACE_BYTE


def merge_ngram_counts(
    order: int, payloads: Iterable[tuple[bytes, bytes]]
) -> NgramCounts:
    """Decompress and sum the payloads that ``NgramCounts.dealt`` produced for one bucket."""
    decompress = zstandard.ZstdDecompressor().decompress
    ngrams = []
    weights = []
    for payload in payloads:
        ngram_bytes, weight_bytes = (
            np.frombuffer(decompress(part), np.uint8) for part in payload
        )
        ngrams.append(
            pack(
                ngram_bytes,
                np.insert(_word_end_offsets(ngram_bytes, order)[:, -1], 0, 0),
            )
        )
        weights.append(
            weight_bytes.view(f"u{len(weight_bytes) // len(ngrams[-1]) // 2}").reshape(
                2, -1
            )
        )
    all_weights = np.concatenate(weights, axis=1, dtype=np.int64)
    return NgramCounts(order, pa.concat_arrays(ngrams), *all_weights).summed()


def count_text_ngrams(texts: pa.Array, order: int) -> Iterator[NgramCounts]:
    """Count the ``order``-word n-grams within segments, ASCII-lowercased, in bounded batches."""
    words, segment_ids = _split_and_pad_words(texts, order)
    is_segment_end = np.diff(segment_ids, append=-1) != 0
    for start in range(0, len(words) - order + 1, _MAX_NGRAMS_PER_BATCH):
        end = min(start + _MAX_NGRAMS_PER_BATCH, len(words) - order + 1)
        last_word_slice = slice(start + order - 1, end + order - 1)
        is_within_segment = segment_ids[start:end] == segment_ids[last_word_slice]
        word_columns = (words[start + i : end + i] for i in range(order))
        ngrams = pc.binary_join_element_wise(*word_columns, b"", b" ").filter(
            is_within_segment
        )
        end_counts = is_segment_end[last_word_slice][is_within_segment].astype(np.int64)
        yield NgramCounts(order, ngrams, np.ones_like(end_counts), end_counts).summed()


def _split_and_pad_words(texts: pa.Array, order: int) -> tuple[pa.Array, np.ndarray]:
    """Return all words and their segment ids, left-padding short segments to ``order`` words."""
    translation_table = bytes.maketrans(
        (SEGMENT_DELIMITERS + WORD_SEPARATORS).encode(),
        b"\n" * len(SEGMENT_DELIMITERS) + b" " * len(WORD_SEPARATORS),
    ).lower()
    data, offsets = get_values_and_offsets(texts)
    normalized_texts = pack(
        np.frombuffer(data.tobytes().translate(translation_table), np.uint8), offsets
    )
    segments = pc.split_pattern(pc.split_pattern(normalized_texts, "\n").flatten(), " ")
    word_bytes, word_offsets = get_values_and_offsets(segments.flatten())
    is_word = np.diff(word_offsets) > 0
    segment_ids = pc.list_parent_indices(segments).to_numpy()[is_word]
    segment_starts = np.flatnonzero(np.diff(segment_ids, prepend=-1))
    # Repeating a word's start offset inserts empty words before it.
    repeats = np.ones_like(segment_ids)
    repeats[segment_starts] += np.maximum(
        order - np.diff(segment_starts, append=len(segment_ids)), 0
    )
    word_starts = np.repeat(word_offsets[:-1][is_word], repeats)
    return pack(word_bytes, np.append(word_starts, len(word_bytes))), np.repeat(
        segment_ids, repeats
    )


def _word_end_offsets(data: np.ndarray, order: int) -> np.ndarray:
    return (np.flatnonzero(data == _SPACE_BYTE) + 1).reshape(-1, order)


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Extract the given byte ranges, which must be sorted and non-overlapping."""
    offsets = np.append(np.stack([starts, ends], axis=1), len(data))
    return pack(data, offsets).take(np.arange(len(starts)) * 2)


def _hash_ngrams(ngrams: pa.Array) -> np.ndarray:
    """Hash each n-gram by summing its mixed four-byte windows. Deterministic across processes."""
    data, offsets = get_values_and_offsets(ngrams)
    padded = np.append(data, np.zeros(3, np.uint8))
    windows = np.ndarray(len(data), "<u4", padded, strides=[1]) * _HASH_MULTIPLIER
    windows.byteswap(inplace=True)
    for distance_from_end in (1, 2, 3):
        windows[np.maximum(offsets[1:] - distance_from_end, 0)] = 0
    return (
        np.add.reduceat(windows, offsets[:-1], dtype=np.uint32) * _HASH_MULTIPLIER
    ).byteswap()
