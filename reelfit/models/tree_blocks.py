"""Executor-side tree training: pack examples into blocks, route them and build histograms.

A *block* is one RDD element with up to ``BLOCK_ROWS`` examples of one fit: one byte per feature,
plus the residuals. Most features are movie-level. Examples with identical movie-level features form
a *run*, so those features are stored once and added to the histograms once. Blocks are clustered by
movie features, so many splits send a whole block to one side and the other branch is skipped.

This module imports nothing from the package, so it can be shipped with the tasks to executors
where the package isn't installed.
"""

from __future__ import annotations

import gc
import math
import struct
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_ROWS = 1 << 16
N_CODES = 256

# Exclusive upper bound of the ``place`` hash. Within a fit, equal hashes go to the same partition.
N_PLACES = 1 << 24

# Fit ID, code matrix (one column per example), ratings, and row hashes (empty unless subsampling).
EncodedExamples = tuple[int, np.ndarray, np.ndarray, np.ndarray]

# Run-length encoded features: movie-level codes (one column per run), run lengths, example codes.
Runs = tuple[np.ndarray, np.ndarray, np.ndarray]

# Doubles, or five-byte fixed point: integer parts, and fractional parts in units of _RESOLUTION.
Residuals = np.ndarray | tuple[np.ndarray, np.ndarray]

# Fit ID, run-length encoded features, residuals, and row hashes (empty unless subsampling).
Block = tuple[int, Runs, Residuals, np.ndarray]

# Code matrix rows that vary between ratings of the same movie: review year, baseline, user count
# and user effect. Any other choice would give the same histograms, but with shorter runs.
_OWN_ROWS = [1, 2, 5, 6]

# Code matrix rows that the k-d tree cycles through: release year, movie effect and movie count.
_CUT_ROWS = (0, 4, 3)

# Number of examples per fit that a task sorts at once. Sorting needs three times their memory.
_MOST_SORTED_ROWS = 8_000_000

# Upper bound on the combined size of the arrays held while processing one block.
_WORKING_BYTES = 1 << 24

# gc.freeze() threshold: more objects than a task creates, fewer than the imported libraries hold.
_MOST_UNFROZEN_OBJECTS = 20_000

# Minimum number of examples that justifies allocating joint histograms over pairs of codes.
_FEWEST_PAIRED_ROWS = 1 << 14

# The lowest bit of each flag byte is a validity bit, set when the flags are not null.
_FLAGS_PER_BYTE = 7

# Ratings and leaf values, and hence all residuals, are multiples of this. Their sums are therefore
# exact, so neither row order nor partitioning can affect a tie between two splits.
_RESOLUTION = 2.0**-32

# Adding this to a small double puts its value, in units of _RESOLUTION, in the low mantissa bits.
_STEP_SHIFTER = 1.5 * 2**52 * _RESOLUTION

# The multipliers of the SplitMix64 finalizer.
_MIXERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class FeatureEncoding(NamedTuple):
    """Byte encoding of features: numeric ones are binned by ``edges``, flags packed seven per byte.

    ``flag_bits`` are the flags' bit positions in ``genre_bits``. Bin 0 of every feature is reserved
    for nulls, so a single split can isolate them.
    """

    edges: Sequence[Sequence[float]]
    flag_bits: Sequence[int]

    def encode(self, genre_bits: pa.Array, *numeric_features: pa.Array) -> np.ndarray:
        """Encode the features as a byte matrix with one column per example."""
        codes = [
            (np.searchsorted(edges, _fill_nulls(values), "right") + 1)
            * _is_not_null(values)
            for edges, values in zip(self.edges, numeric_features, strict=True)
        ]
        bits = _fill_nulls(genre_bits)
        for start in range(0, len(self.flag_bits), _FLAGS_PER_BYTE):
            positions = enumerate(self.flag_bits[start : start + _FLAGS_PER_BYTE], 1)
            codes.append(
                sum((bits >> src & 1) << dst for dst, src in positions)
                + _is_not_null(genre_bits)
            )
        return np.array(codes, np.uint8)

    def without_edges(self) -> FeatureEncoding:
        """Return a copy without bin edges, which can still read codes and is cheaper to serialize."""
        return self._replace(edges=[()] * len(self.edges))

    def flag_places(self) -> list[tuple[int, int]]:
        """Return each flag's code matrix row and the bitmask that extracts its bin (0, 1 or more)."""
        return [
            _locate_flag(len(self.edges), flag) for flag in range(len(self.flag_bits))
        ]

    def bins(self, codes: Sequence[np.ndarray]) -> FeatureBins:
        """Return the examples' bin indices, keyed by feature."""
        return FeatureBins(self, codes)


class FeatureBins(dict):
    """Bin indices keyed by feature, unpacked lazily on first access."""

    def __init__(self, encoding: FeatureEncoding, codes: Sequence[np.ndarray]) -> None:
        super().__init__()
        self._codes = codes
        self._n_numbers = len(encoding.edges)
        self.n_examples = len(codes[0])

    def __missing__(self, feature: int) -> np.ndarray:
        return self.setdefault(feature, self._unpacked(feature))

    def goes_right(self, feature: int, threshold: int) -> np.ndarray | bool:
        """Return a mask of the examples that go right, or a single bool if all are known to agree."""
        return self[feature] > threshold

    def _unpacked(self, feature: int) -> np.ndarray:
        if feature < self._n_numbers:
            return self._codes[feature]
        row, mask = _locate_flag(self._n_numbers, feature - self._n_numbers)
        return self._codes[row] & mask


class _RunBins(FeatureBins):
    """Bins of a block. Movie-level features are expanded only when a split separates the runs."""

    def __init__(self, encoding: FeatureEncoding, runs: Runs) -> None:
        run_codes, self._sizes, example_codes = runs
        codes = list(run_codes)
        for row, values in zip(_OWN_ROWS, example_codes):
            codes.insert(row, values)
        super().__init__(encoding, codes)
        self.update(zip(_OWN_ROWS, example_codes))
        self.n_examples = example_codes.shape[1]

    def __missing__(self, feature: int) -> np.ndarray:
        return self.setdefault(feature, self._unpacked(feature).repeat(self._sizes))

    def goes_right(self, feature: int, threshold: int) -> np.ndarray | bool:
        is_right = self._unpacked(feature) > threshold
        if not len(is_right):
            return False
        # argmin and argmax short-circuit at the first differing value, usually near the start.
        if not (is_right.argmin() if is_right[0] else is_right.argmax()):
            return bool(is_right[0])
        return is_right if feature in _OWN_ROWS else self[feature] > threshold


class Tree(NamedTuple):
    """A tree as node arrays, root first. A leaf has ``left`` 0 and adds ``value`` to a prediction.

    An internal node sends bins of its ``feature`` up to and including ``threshold`` to node ``left``
    and the rest to node ``left + 1``. The split reduces the squared error by ``gain``.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    gain: np.ndarray

    def route(self, bins: FeatureBins, labels: np.ndarray) -> np.ndarray:
        """Return the label of each example's leaf, given a small unsigned integer label per node.

        Evaluating every split on whole byte columns is faster than per-example traversal.
        """
        splits = list(zip(*(field.tolist() for field in self[:3])))
        leaf_labels = _labels_below(0, splits, bins, labels)
        return (
            leaf_labels if leaf_labels.ndim else np.full(bins.n_examples, leaf_labels)
        )

    def predict(self, bins: FeatureBins) -> np.ndarray:
        """Return this tree's contribution to each example's prediction."""
        # With 1-based IDs, siblings differ only in the lowest bit, which is the cheapest to set.
        node_ids = np.arange(
            1, len(self.left) + 1, dtype=np.min_scalar_type(len(self.left))
        )
        return _take_unchecked(np.append(0.0, self.value), self.route(bins, node_ids))


class Ensemble(NamedTuple):
    """An additive tree ensemble and its feature encoding."""

    coding: FeatureEncoding
    trees: tuple[Tree, ...] = ()

    def predict(self, genre_bits: pa.Array, *numeric_features: pa.Array) -> pa.Array:
        """Return the prediction for each example."""
        bins = self.coding.bins(self.coding.encode(genre_bits, *numeric_features))
        return pa.array(
            sum((tree.predict(bins) for tree in self.trees), np.zeros(len(bins[0])))
        )


class HistogramRequest(NamedTuple):
    """One fit's request for the histograms of some ``nodes`` of the ``tree`` being grown.

    The ``pending`` trees have not been applied to the blocks' residuals yet. A ``row_share``
    fraction of the examples is sampled, with ``draw_key`` as the seed.
    """

    pending: Ensemble
    tree: Tree
    nodes: list[int]
    row_share: float
    draw_key: int


class _HistogramAccumulator:
    """Accumulates the histograms for one request over a task's blocks.

    Each example's weight is ``residual + 1j``, so one complex addition updates both sum and count.
    """

    def __init__(self, request: HistogramRequest, n_code_rows: int) -> None:
        self._request = request
        self._n_nodes = len(request.nodes)
        self._cells = np.zeros((n_code_rows, self._n_nodes * N_CODES), complex)
        self._shared_rows = _shared_rows(n_code_rows)
        self._pairs = None
        slot_dtype = np.min_scalar_type(self._n_nodes)
        self._slots = np.full(len(request.tree.left), self._n_nodes, slot_dtype)
        self._slots[request.nodes] = np.arange(self._n_nodes)

    def add_block(
        self, runs: Runs, residuals: Residuals, row_hashes: np.ndarray
    ) -> None:
        """Accumulate the block's sampled examples that fall in a requested node."""
        (run_codes, run_lengths, example_codes), request = runs, self._request
        slots = request.tree.route(_RunBins(request.pending.coding, runs), self._slots)
        is_requested = slots < self._n_nodes
        if not is_requested.any():
            return
        if request.row_share < 1 or not is_requested.all():
            rows = np.flatnonzero(is_requested)
            if request.row_share < 1:
                draws = _hash_to_uniform(
                    _take_unchecked(row_hashes, rows), request.draw_key
                )
                rows = rows.compress(draws < request.row_share)
            slots = _take_unchecked(slots, rows)
            example_codes = _take_unchecked(example_codes, rows)
            residuals = _decode_residuals(residuals, rows)
            run_lengths = rows.searchsorted(run_lengths.cumsum())
            run_lengths[1:] -= run_lengths[:-1]
        # Update residuals after filtering: below the root, most examples are in no requested node.
        weights = np.empty(len(slots), complex)
        weights.real, weights.imag = (
            _apply_pending_trees(
                (run_codes, run_lengths, example_codes), residuals, request.pending
            ),
            1,
        )
        if self._n_nodes == 1 and len(slots) >= _FEWEST_PAIRED_ROWS:
            self._add_pairs(example_codes, weights)
        else:
            self._add_codes(_OWN_ROWS, example_codes, slots, weights)
        run_ids, slots, weights = self._by_run_and_node(run_lengths, slots, weights)
        self._add_codes(
            self._shared_rows, _take_unchecked(run_codes, run_ids), slots, weights
        )

    def by_node(self) -> np.ndarray:
        """Return the histograms, indexed by (node, count or residual sum, code matrix row, code)."""
        if self._pairs is not None:
            joint_hists, self._pairs = self._pairs.reshape(-1, N_CODES, N_CODES), None
            self._cells[_OWN_ROWS] += np.concatenate(
                [joint_hists.sum(2), joint_hists.sum(1)]
            )
        node_hists = self._cells.reshape(len(self._cells), -1, N_CODES).swapaxes(0, 1)
        return np.stack([node_hists.imag, node_hists.real], 1)

    def _by_run_and_node(
        self, run_lengths: np.ndarray, slots: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sum the weights by run and node. A node's examples need not be contiguous in the run."""
        run_ids = np.flatnonzero(run_lengths)
        run_lengths = _take_unchecked(run_lengths, run_ids)
        if self._n_nodes == 1:
            return (
                run_ids,
                slots[: len(run_ids)],
                np.add.reduceat(weights, run_lengths.cumsum() - run_lengths),
            )
        totals = np.zeros(len(run_ids) * self._n_nodes, complex)
        offsets = np.arange(
            0, len(totals), self._n_nodes, np.min_scalar_type(len(totals))
        )
        _scatter_add(totals, offsets.repeat(run_lengths) + slots, weights)
        nonempty = np.flatnonzero(totals.imag > 0)
        run_pos = nonempty // self._n_nodes
        return (
            _take_unchecked(run_ids, run_pos),
            nonempty - run_pos * self._n_nodes,
            _take_unchecked(totals, nonempty),
        )

    def _add_codes(
        self,
        rows: Sequence[int],
        codes: np.ndarray,
        slots: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        if self._n_nodes > 1:
            codes = codes.astype(np.min_scalar_type(self._cells.shape[1]))
            codes += slots.astype(codes.dtype) * N_CODES
        for row, indices in zip(rows, codes):
            _scatter_add(self._cells[row], indices, weights)

    def _add_pairs(self, own: np.ndarray, weights: np.ndarray) -> None:
        """Accumulate joint histograms over code pairs. For a single node they fit in CPU cache."""
        high_bytes, low_bytes = own.reshape(2, -1, len(weights))
        if self._pairs is None:
            self._pairs = np.zeros((len(high_bytes), N_CODES * N_CODES), complex)
        pair_codes = high_bytes.astype(np.uint16)
        pair_codes *= N_CODES
        pair_codes += low_bytes
        for joint_hist, indices in zip(self._pairs, pair_codes):
            _scatter_add(joint_hist, indices, weights)


def quantize(values: np.ndarray) -> np.ndarray:
    """Round to the nearest multiple of ``_RESOLUTION`` so that sums are exact."""
    return np.rint(values / _RESOLUTION) * _RESOLUTION


def encode(
    batches: Iterable[pa.RecordBatch],
    codings: Sequence[FeatureEncoding],
    draws_rows: Sequence[bool],
) -> Iterator[EncodedExamples]:
    """Encode batches with columns ``fit``, ``rating``, ``row_hash`` and the encoding's inputs."""
    for batch in batches:
        fit_ids = batch["fit"].unique().to_pylist()
        for fit_id in fit_ids:
            fit_batch = (
                batch
                if len(fit_ids) == 1
                else batch.filter(batch["fit"].to_numpy() == fit_id)
            )
            _, ratings, hashes, *features = fit_batch.columns
            hashes = hashes.to_numpy()[
                : len(fit_batch) if draws_rows[fit_id] else 0
            ].astype(np.uint64)
            yield fit_id, codings[fit_id].encode(*features), quantize(
                ratings.to_numpy()
            ), hashes


def deal(
    batches: Iterable[pa.RecordBatch],
    codings: Sequence[FeatureEncoding],
    draws_rows: Sequence[bool],
    spans: Mapping[int, tuple[float, float]],
) -> Iterator[tuple[int, EncodedExamples]]:
    """Encode single-fit batches that have a ``place`` column, and key the examples by partition.

    Each fit's examples are range-partitioned by ``place`` over its span of partitions. Fits missing
    from ``spans`` have finished and are skipped.
    """
    for batch in batches:
        if len(batch) and batch["fit"][0].as_py() in spans:
            [(fit_id, *arrays)] = encode(
                [batch.drop_columns("place")], codings, draws_rows
            )
            start, end = spans[fit_id]
            partition_ids = start + batch["place"].to_numpy() * (
                (end - start) / N_PLACES
            )
            partition_ids = partition_ids.astype(np.min_scalar_type(math.ceil(end)))
            order = np.argsort(partition_ids, kind="stable")
            for rows in np.split(
                order, _run_starts(_take_unchecked(partition_ids, order))[1:]
            ):
                subsets = (
                    _take_unchecked(arr, rows) if arr.size else arr for arr in arrays
                )
                yield int(partition_ids[rows[0]]), (fit_id, *subsets)


def pack(
    batches: Iterable[pa.RecordBatch],
    codings: Sequence[FeatureEncoding],
    draws_rows: Sequence[bool],
) -> Iterator[Block]:
    """Encode batches and pack them into blocks. Takes the same input as ``encode``, in any order."""
    return pack_encoded(encode(batches, codings, draws_rows))


def pack_encoded(examples: Iterable[EncodedExamples]) -> Iterator[Block]:
    """Pack encoded examples, given in any order, into sorted, run-length encoded blocks."""
    for fit_id, codes, ratings, hashes in _rebatch_examples(
        examples, _MOST_SORTED_ROWS
    ):
        shared_rows = _shared_rows(len(codes))
        for rows in _partition_by_kd_tree(codes, np.arange(len(ratings))):
            block_codes = _take_unchecked(codes, rows)
            order = np.lexsort(block_codes[shared_rows])
            rows = _take_unchecked(rows, order)
            block_codes = _take_unchecked(block_codes, order)
            starts = _run_starts(*block_codes[shared_rows])
            run_lengths = np.diff(starts, append=len(rows)).astype(np.int32)
            runs = (
                _take_unchecked(block_codes[shared_rows], starts),
                run_lengths,
                block_codes[_OWN_ROWS],
            )
            yield fit_id, runs, ratings[rows], hashes[rows] if len(hashes) else hashes


def advance(
    blocks: Iterable[Block], pending: Mapping[int, Ensemble]
) -> Iterator[Block]:
    """Subtract the pending trees' predictions from the residuals, dropping blocks of other fits."""
    _configure_worker()
    for fit_id, runs, residuals, hashes in blocks:
        if fit_id in pending:
            yield fit_id, runs, _apply_pending_trees(
                runs, residuals, pending[fit_id]
            ), hashes


def compacted(blocks: Iterable[Block]) -> Iterator[Block]:
    """Convert each block's residuals to five-byte fixed point where that is lossless.

    Every pass copies all blocks from Spark's cache to a worker, and residuals dominate their size.
    """
    int8_info = np.iinfo(np.int8)
    for fit_id, runs, residuals, hashes in blocks:
        if int8_info.min <= residuals.min() and residuals.max() <= int8_info.max:
            fixed_point = (residuals + _STEP_SHIFTER).view(np.int64)
            frac_parts = fixed_point.astype(np.uint32)
            fixed_point >>= 32
            residuals = fixed_point.astype(np.int8), frac_parts
        yield fit_id, runs, residuals, hashes


def histograms(
    blocks: Iterable[Block], requests: Mapping[int, HistogramRequest]
) -> Iterator[tuple[int, bytes]]:
    """Yield each fit's compressed histograms.

    The layout is (node, count or residual sum, code matrix row, code).
    """
    _configure_worker()
    accumulators = {}
    for fit_id, runs, residuals, hashes in blocks:
        if fit_id in requests:
            if fit_id not in accumulators:
                accumulators[fit_id] = _HistogramAccumulator(
                    requests[fit_id], len(runs[0]) + len(_OWN_ROWS)
                )
            accumulators[fit_id].add_block(runs, residuals, hashes)
    for fit_id, accumulator in accumulators.items():
        yield fit_id, compress_histograms(accumulator.by_node())


def compress_histograms(sums: np.ndarray) -> bytes:
    """Compress histograms with zstd as a bitmap of nonzero cells plus their values' byte planes."""
    is_nonzero = sums.ravel() != 0
    byte_planes = sums.compress(is_nonzero).reshape(-1, 1).view(np.uint8).T
    buffers = (arr.tobytes() for arr in (np.packbits(is_nonzero), *byte_planes))
    frames = b"".join(pa.compress(buf, "zstd", asbytes=True) for buf in buffers)
    return struct.pack("<qq", sums.size, byte_planes.size) + frames


def expanded(sums: bytes) -> np.ndarray:
    """Losslessly decompress the output of ``compress_histograms`` into a flat array."""
    n_cells, n_value_bytes = struct.unpack_from("<qq", sums)
    n_bitmap_bytes = math.ceil(n_cells / 8)
    cells = np.zeros(n_cells)
    payload = np.frombuffer(
        pa.decompress(sums[16:], n_bitmap_bytes + n_value_bytes, "zstd"), np.uint8
    )
    nonzero = np.flatnonzero(np.unpackbits(payload[:n_bitmap_bytes]).view(bool))
    cells[nonzero] = (
        np.stack(payload[n_bitmap_bytes:].reshape(8, -1), 1).view(np.float64).ravel()
    )
    return cells


def add_up(parts: Iterable[bytes]) -> bytes:
    """Sum compressed histograms and return the compressed result."""
    return compress_histograms(sum(map(expanded, parts)))


def compute_squared_errors(
    examples: Iterable[EncodedExamples], ensembles: Sequence[Ensemble]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each fit's sum of squared residuals after each tree."""
    _configure_worker()
    errors_by_fit = {}
    for fit_id, codes, residuals, _ in _rebatch_examples(examples, BLOCK_ROWS // 2):
        encoding, trees = ensembles[fit_id]
        bins = encoding.bins(codes)
        errors = errors_by_fit.setdefault(fit_id, np.zeros(len(trees)))
        for i, tree in enumerate(trees):
            residuals -= tree.predict(bins)
            errors[i] += np.square(residuals).sum()
    yield from errors_by_fit.items()


def _configure_worker() -> None:
    """Avoid two worker overheads that can each cost as much as a short task.

    Spark runs garbage collection after every task, which would traverse all imported libraries.
    And until it has seen a larger array freed, glibc returns each block's arrays to the OS, only to
    page-fault the memory back in for the next block.
    """
    # Check the unfrozen count, since counting frozen objects would traverse them all in every task.
    if len(gc.get_objects()) > _MOST_UNFROZEN_OBJECTS:
        gc.freeze()
    np.empty(_WORKING_BYTES, np.uint8)


def _partition_by_kd_tree(
    codes: np.ndarray, rows: np.ndarray, depth: int = 0
) -> Iterator[np.ndarray]:
    """Partition row indices into equal-sized blocks using a k-d tree over movie-level features."""
    n_blocks = math.ceil(len(rows) / BLOCK_ROWS)
    if n_blocks == 1:
        yield rows
    elif n_blocks:
        sort_keys = _take_unchecked(codes[_CUT_ROWS[depth % len(_CUT_ROWS)]], rows)
        rows = _take_unchecked(rows, np.argsort(sort_keys, kind="stable"))
        for child_rows in np.split(rows, [len(rows) * (n_blocks // 2) // n_blocks]):
            yield from _partition_by_kd_tree(codes, child_rows, depth + 1)


def _labels_below(
    node: int, splits: list[tuple[int, int, int]], bins: FeatureBins, labels: np.ndarray
) -> np.ndarray:
    feature, threshold, left = splits[node]
    if not left:
        return labels[node]
    goes_right = bins.goes_right(feature, threshold)
    if isinstance(goes_right, bool):
        return _labels_below(left + goes_right, splits, bins, labels)
    left_labels = _labels_below(left, splits, bins, labels)
    xor_mask = _labels_below(left + 1, splits, bins, labels)
    xor_mask ^= left_labels
    result = goes_right.view(np.uint8).astype(labels.dtype, copy=False)
    if xor_mask.ndim or xor_mask != 1:
        result = result * xor_mask
    result ^= left_labels
    return result


def _scatter_add(sums: np.ndarray, indices: np.ndarray, weights: np.ndarray) -> None:
    np.add.at(sums, indices.astype(np.intp, copy=False), weights)


def _decode_residuals(
    residuals: Residuals, rows: np.ndarray | None = None
) -> np.ndarray:
    """Return the residuals as doubles, optionally only for the given rows."""
    if not isinstance(residuals, tuple):
        return residuals if rows is None else _take_unchecked(residuals, rows)
    int_parts, frac_parts = (
        arr if rows is None else _take_unchecked(arr, rows) for arr in residuals
    )
    values = frac_parts * _RESOLUTION
    values += int_parts
    return values


def _apply_pending_trees(
    runs: Runs, residuals: Residuals, pending: Ensemble
) -> np.ndarray:
    """Return the residuals minus the pending trees' predictions."""
    residuals = _decode_residuals(residuals)
    if pending.trees:
        bins = _RunBins(pending.coding, runs)
        for tree in pending.trees:
            residuals = residuals - tree.predict(bins)
    return residuals


def _locate_flag(n_numeric: int, flag: int) -> tuple[int, int]:
    row, bit = divmod(flag, _FLAGS_PER_BYTE)
    return n_numeric + row, 1 | 2 << bit


def _shared_rows(n_code_rows: int) -> list[int]:
    return [row for row in range(n_code_rows) if row not in _OWN_ROWS]


def _run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal keys."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Take in-range indices along the last axis. Bounds checking would double the run time."""
    return values.take(indices, axis=-1, mode="wrap")


def _hash_to_uniform(row_hashes: np.ndarray, key: int) -> np.ndarray:
    """Map each row hash to a uniform value in [0, 1] determined only by the hash and the key."""
    mixed = row_hashes ^ np.uint64(key)
    for multiplier in _MIXERS:
        mixed = (mixed ^ mixed >> np.uint64(30)) * multiplier
    return mixed / 2.0**64


def _rebatch_examples(
    examples: Iterable[EncodedExamples], min_rows: float
) -> Iterator[EncodedExamples]:
    """Copy each fit's examples into batches of at least ``min_rows``, then flush the remainder."""
    buffers = defaultdict(list)
    n_buffered = defaultdict(int)

    def flush(fit_id: int) -> EncodedExamples:
        n_buffered[fit_id] = 0
        return fit_id, *(
            np.concatenate(chunks, -1) for chunks in zip(*buffers.pop(fit_id))
        )

    for fit_id, *arrays in examples:
        buffers[fit_id].append(arrays)
        n_buffered[fit_id] += len(arrays[1])
        if n_buffered[fit_id] >= min_rows:
            yield flush(fit_id)
    yield from map(flush, list(buffers))


def _fill_nulls(values: pa.Array) -> np.ndarray:
    return values.fill_null(0).to_numpy()


def _is_not_null(values: pa.Array) -> np.ndarray:
    return values.is_valid().to_numpy(zero_copy_only=False)
