"""Plan how pieces are packed into windows, using only the histogram of their lengths.

The histogram has at most one entry per possible length, so the plan stays small regardless of
corpus size (cf. Krell et al., 2021). The plan lists patterns and repeat counts; Spark applies it.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import chain

# Where possible, avoid pieces that would leave a gap smaller than this for a split document.
_MIN_SPLIT_LENGTH = 32

# The remainder of a split piece is useful for filling gaps, but may trigger another split. After
# this many chained splits it is deferred to the next pass, or the plan would grow with the corpus.
_MAX_CHAINED_SPLITS = 3


@dataclass(frozen=True)
class Slot:
    """A position in a pattern that holds ``per_window`` consecutive pieces in each window.

    The pieces come from consecutive chunks of ``chunk_length`` tokens, starting at chunk number
    ``first_chunk``. Each piece covers ``length`` tokens of its chunk, starting at offset ``skip``.
    """

    chunk_length: int
    first_chunk: int
    per_window: int
    skip: int
    length: int


@dataclass(frozen=True)
class PackingPattern:
    """The ordered slot layout shared by ``n_windows`` windows of one ``tier``."""

    tier: int
    n_windows: int
    slots: tuple[Slot, ...]

    @property
    def attention_cost(self) -> int:
        """The attention cost of one window: the sum of its squared piece lengths."""
        return sum(slot.per_window * slot.length**2 for slot in self.slots)


@dataclass(eq=False)
class _ChunkRun:
    """``count`` consecutive equal-length chunks whose first ``skip`` tokens are already packed."""

    chunk_length: int
    first_chunk: int
    count: int
    skip: int = 0
    chain_of_cuts: int = 0

    @property
    def length(self) -> int:
        return self.chunk_length - self.skip


def plan_windows(
    histogram: Mapping[int, int], tiers: Sequence[int]
) -> list[PackingPattern]:
    """Return patterns covering every token exactly once. Chunks are numbered from 0, shortest first.

    The longest remaining piece opens a window in the smallest tier that fits it. The gap is filled
    with the longest pieces that fit, from the same tier and then from shorter ones, preferring
    those that fill it exactly. Otherwise a piece is split. Every window but the last is full.
    """
    runs, n_chunks, patterns = [], 0, []
    for length, count in sorted(histogram.items()):
        runs.append(_ChunkRun(length, n_chunks, count))
        n_chunks += count
    while runs:
        pool, runs = _PiecePool(runs), []
        while pool.lengths:
            tier = min(size for size in tiers if size >= pool.lengths[-1])
            allocations = pool.fill(tier)
            if runs and sum(n * length for _, n, length in allocations) < tier:
                runs += pool.runs()
                break
            pattern, remainders = pool.take(tier, allocations)
            patterns.append(pattern)
            for remainder in remainders:
                if remainder.chain_of_cuts < _MAX_CHAINED_SPLITS:
                    pool.add(remainder)
                else:
                    runs.append(remainder)
    return patterns


class _PiecePool:
    """The pieces still to be packed in the current pass, indexed by length."""

    def __init__(self, runs: Iterable[_ChunkRun]) -> None:
        self._by_length: dict[int, list[_ChunkRun]] = {}
        self.lengths: list[int] = []
        for run in runs:
            self.add(run)

    def add(self, run: _ChunkRun) -> None:
        if run.length not in self._by_length:
            insort(self.lengths, run.length)
        self._by_length.setdefault(run.length, []).append(run)

    def runs(self) -> list[_ChunkRun]:
        return list(chain.from_iterable(self._by_length.values()))

    def fill(self, window_size: int) -> list[tuple[_ChunkRun, int, int]]:
        """Return the ``(run, piece count, tokens per piece)`` allocations for one window."""
        allocations = []
        used = Counter()
        gap = window_size
        run = self._by_length[self.lengths[-1]][0]
        while run is not None:
            length = min(run.length, gap)
            # Leave the last position open, since another length may fill the gap exactly.
            n = max(min(run.count - used[run], gap // length - 1), 1)
            allocations.append((run, n, length))
            used[run] += n
            gap -= n * length
            run = self._best_for(gap, used) if gap else None
        return allocations

    def take(
        self, tier: int, allocations: list[tuple[_ChunkRun, int, int]]
    ) -> tuple[PackingPattern, list[_ChunkRun]]:
        """Repeat a window as often as its runs allow; return the pattern and any split remainders."""
        used = Counter()
        for run, n, _ in allocations:
            used[run] += n
        n_windows = min(run.count // n for run, n in used.items())
        slots = []
        remainders = []
        n_splits = 1 + max(run.chain_of_cuts for run in used)
        for run, n, length in allocations:
            slots.append(Slot(run.chunk_length, run.first_chunk, n, run.skip, length))
            if length < run.length:
                skip = run.skip + length
                remainders.append(
                    replace(run, count=n_windows, skip=skip, chain_of_cuts=n_splits)
                )
            run.first_chunk += n * n_windows
            run.count -= n * n_windows
            if run.count == 0:
                self._remove(run)
        return PackingPattern(tier, n_windows, tuple(slots)), remainders

    def _best_for(self, gap: int, used: Counter[_ChunkRun]) -> _ChunkRun | None:
        n_fitting = bisect_right(self.lengths, gap)
        fitting_lengths = self.lengths[:n_fitting][::-1]
        ranked_lengths = chain(
            (
                length
                for length in fitting_lengths
                if length == gap or gap - length in self._by_length
            ),
            (length for length in fitting_lengths if gap - length >= _MIN_SPLIT_LENGTH),
            self.lengths[n_fitting:],
            fitting_lengths,
        )
        runs = (run for length in ranked_lengths for run in self._by_length[length])
        return next((run for run in runs if run.count > used[run]), None)

    def _remove(self, run: _ChunkRun) -> None:
        self._by_length[run.length].remove(run)
        if not self._by_length[run.length]:
            del self._by_length[run.length]
            self.lengths.remove(run.length)
