"""b-bit MinHash (Li and König, 2010): compact signatures for estimating Jaccard similarity."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import xxhash

# A pair is verified exactly unless its estimate is this many standard errors below the threshold.
_SAFETY_MARGIN = 5

# Number of shingles permuted per block, sized to keep the working set in the CPU cache.
_SHINGLES_PER_BLOCK = 512


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Text is split on ASCII whitespace, with A-Z lowercased. A document is represented by its set of
    shingles of ``shingle_words`` words, or by a single shingle if it has fewer words. Two documents
    are near-duplicates if their Jaccard similarity is at least ``min_percent`` percent.

    A signature keeps the low ``bits`` of each of ``n_minima`` MinHash values. LSH bucket keys come
    from ``n_bands`` bands of ``band_rows`` full-width values. With the defaults, the probability
    that a pair shares no bucket is three in a million at the threshold, and negligible at 90%.
    """

    shingle_words: int = 5
    min_percent: int = 80
    n_minima: int = 256
    bits: int = 2
    n_bands: int = 32
    band_rows: int = 5

    def __post_init__(self) -> None:
        if self.n_minima % 64 or self.n_bands * self.band_rows > self.n_minima:
            raise ValueError("n_minima must be a multiple of 64 that holds all bands")
        if not (
            0 < self.min_percent <= 100
            and 0 < self.bits <= 32
            and self.shingle_words > 0
        ):
            raise ValueError("min_percent, bits or shingle_words is out of range")

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the set of word shingles in a text."""
        words = text.lower().split()
        ngrams = zip(*(words[i:] for i in range(min(self.shingle_words, len(words)))))
        return set(map(b" ".join, ngrams))

    def are_linked(self, left: set, right: set) -> bool:
        """Check whether two shingle sets meet the Jaccard threshold. Empty sets never match."""
        n_intersection = len(left & right)
        n_union = len(left) + len(right) - n_intersection
        return n_intersection > 0 and 100 * n_intersection >= self.min_percent * n_union

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of a text's shingles."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        hashes = word_hashes
        for i in range(1, min(self.shingle_words, len(word_hashes))):
            hashes = _splitmix64(hashes[:-1]) + word_hashes[i:]
        hashes = np.sort(hashes)
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def minima(self, hash_sets: list[np.ndarray]) -> np.ndarray:
        """Compute the MinHash values, with one row per hash set and one column per permutation.

        Each permutation multiplies by an odd number, which leaves the low bits poorly mixed, so the
        minima are rehashed at the end.
        """
        multipliers = (
            _splitmix64(np.arange(1, self.n_minima + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        minima = np.full(
            (len(hash_sets), self.n_minima), np.iinfo(np.uint32).max, np.uint32
        )
        for row, hashes in zip(minima, hash_sets):
            values = _splitmix64(hashes).astype(np.uint32) | 1
            for start in range(0, len(values), _SHINGLES_PER_BLOCK):
                permuted = (
                    values[start : start + _SHINGLES_PER_BLOCK, None] * multipliers
                )
                np.minimum(row, permuted.min(axis=0), out=row)
        return _splitmix64(minima.astype(np.uint64))

    def buckets(self, minima: np.ndarray) -> np.ndarray:
        """Compute each set's LSH bucket keys, one per band. Different bands get different keys."""
        bands = minima[:, : self.n_bands * self.band_rows].reshape(
            -1, self.n_bands, self.band_rows
        )
        keys = np.arange(self.n_bands, dtype=np.uint64)
        for row in range(self.band_rows):
            keys = _splitmix64(keys + bands[:, :, row])
        return keys.view(np.int64)

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """Pack each set's b-bit signature into 64-bit words by bit plane, lowest bit first."""
        bit_planes = [(minima >> bit & 1).astype(np.uint8) for bit in range(self.bits)]
        return np.packbits(np.hstack(bit_planes), axis=1).view(np.int64)

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate similarity from signatures along the last axis, correcting for collisions."""
        diff_bits = (left ^ right).view(np.uint64)
        bit_planes = diff_bits.reshape(
            *diff_bits.shape[:-1], self.bits, self.n_minima // 64
        )
        n_mismatches = np.bitwise_count(np.bitwise_or.reduce(bit_planes, axis=-2)).sum(
            axis=-1
        )
        return 1 - n_mismatches / self.n_minima / (1 - 0.5**self.bits)

    def could_link(
        self, estimate: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        """Return a mask of pairs whose estimate and set sizes qualify for exact verification."""
        threshold = self.min_percent / 100
        no_collision_prob = 1 - 0.5**self.bits
        mismatch_prob = (1 - threshold) * no_collision_prob
        standard_error = (
            math.sqrt(mismatch_prob * (1 - mismatch_prob) / self.n_minima)
            / no_collision_prob
        )
        passes_size_filter = 100 * np.minimum(
            size, other_size
        ) >= self.min_percent * np.maximum(size, other_size)
        return passes_size_filter & (
            estimate >= threshold - _SAFETY_MARGIN * standard_error
        )


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
