"""Split finding for boosted trees, using histograms whose size is independent of the data."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from reelfit.models.tree_blocks import (
    N_CODES,
    Ensemble,
    HistogramRequest,
    Tree,
    quantize,
)

# Wider tree levels take several passes, which bounds the histograms in flight at any depth.
_NODES_PER_PASS = 32

TREE_TYPES = Tree(np.int16, np.int16, np.int32, np.float64, np.float32)


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for squared-error boosting. Subsampling is disabled by default.

    The first tree is unscaled, and later ones are scaled by ``learning_rate``. A split must reduce
    its node's squared error by at least ``min_gain`` per row and leave at least ``min_leaf_rows``
    ratings in each child. ``column_share`` is the fraction of features sampled per node and
    ``row_share`` the fraction of ratings sampled per tree, both seeded by ``seed``.
    """

    n_rounds: int = 100
    max_depth: int = 6
    learning_rate: float = 0.3
    min_gain: float = 0.0
    column_share: float = 1.0
    min_leaf_rows: int = 1
    row_share: float = 1.0
    max_bins: int = N_CODES
    seed: int = 0

    def __post_init__(self) -> None:
        is_valid = {
            "n_rounds": self.n_rounds >= 1,
            "max_depth": 1 <= self.max_depth <= 30,
            "learning_rate": 0 < self.learning_rate <= 1,
            "min_gain": 0 <= self.min_gain < math.inf,
            "column_share": 0 < self.column_share <= 1,
            "min_leaf_rows": self.min_leaf_rows >= 1,
            "row_share": 0 < self.row_share <= 1,
            "max_bins": 3 <= self.max_bins <= N_CODES,
        }
        if invalid := [
            f"{name}={getattr(self, name)}" for name in is_valid if not is_valid[name]
        ]:
            raise ValueError(f"tree settings out of range: {', '.join(invalid)}")


@dataclass
class _Node:
    depth: int
    value: float = 0.0
    feature: int = 0
    threshold: int = 0
    left: int = 0
    gain: float = 0.0


class _PendingNode(NamedTuple):
    """A node awaiting its histogram. Its larger sibling's is derived by histogram subtraction."""

    node: int
    sibling: int | None = None
    parent_sums: np.ndarray | None = None


class TreeGrower:
    """The state of one fit, which requests histograms and uses them to grow trees level by level.

    Sampling depends only on the seed, the round and the node, so resuming from the trees of an
    interrupted fit gives exactly the same result as an uninterrupted one.
    """

    def __init__(self, start: Ensemble, settings: TreeSettings) -> None:
        self.ensemble, self._settings = start, settings
        n_numeric = len(start.coding.edges)
        flags = start.coding.flag_places()
        n_thresholds = [len(edges) + 1 for edges in start.coding.edges] + [2] * len(
            flags
        )
        self._features = np.repeat(np.arange(len(n_thresholds)), n_thresholds)
        self._thresholds = np.concatenate([np.arange(n) for n in n_thresholds])
        # Indicator matrix of the flag byte codes that go left under each candidate flag split.
        goes_left = np.zeros((len({row for row, _ in flags}), N_CODES, len(flags), 2))
        for flag, (row, mask) in enumerate(flags):
            goes_left[row - n_numeric, :, flag] = (np.arange(N_CODES) & mask)[
                :, None
            ] <= [0, 1]
        self._goes_left = goes_left.reshape(len(goes_left) * N_CODES, 2 * len(flags))
        self._nodes = [_Node(0)]
        self._waiting = [_PendingNode(0)]

    @property
    def is_done(self) -> bool:
        """Whether all boosting rounds are complete."""
        return len(self.ensemble.trees) >= self._settings.n_rounds

    def trees_after(self, n_trees: int) -> Ensemble:
        """Return the completed trees after the first ``n_trees``, for applying to blocks."""
        return Ensemble(
            self.ensemble.coding.without_edges(), self.ensemble.trees[n_trees:]
        )

    def request(self, n_applied: int) -> HistogramRequest:
        """Build the next histogram request, for residuals that already reflect ``n_applied`` trees."""
        node_ids = [pending.node for pending in self._waiting[-_NODES_PER_PASS:]]
        sampling_args = self._settings.row_share, int(self._random().integers(1 << 63))
        return HistogramRequest(
            self.trees_after(n_applied), self._tree(), node_ids, *sampling_args
        )

    def absorb(self, histograms: Mapping[int, np.ndarray]) -> None:
        """Split the requested nodes and their siblings, given the requested nodes' histograms."""
        requested, self._waiting = (
            self._waiting[-_NODES_PER_PASS:],
            self._waiting[:-_NODES_PER_PASS],
        )
        node_hists = {}
        for node_id, sibling_id, parent_hist in requested:
            node_hists[node_id] = histograms[node_id].reshape(2, -1, N_CODES)
            if sibling_id is not None:
                node_hists[sibling_id] = parent_hist - node_hists[node_id]
        self._split(list(node_hists), np.stack(list(node_hists.values())))
        if not self._waiting:
            self.ensemble = self.ensemble._replace(
                trees=(*self.ensemble.trees, self._tree())
            )
            self._nodes, self._waiting = [_Node(0)], [_PendingNode(0)]

    def _split(self, node_ids: list[int], histograms: np.ndarray) -> None:
        edges = self.ensemble.coding.edges
        numeric_sums = [
            histograms[:, :, i, : len(bin_edges) + 1].cumsum(-1)
            for i, bin_edges in enumerate(edges)
        ]
        flag_sums = (
            histograms[:, :, len(edges) :].reshape(len(histograms), 2, -1)
            @ self._goes_left
        )
        left_sums = np.concatenate([*numeric_sums, flag_sums], -1)
        totals = histograms[:, :, 0].sum(-1)
        gains = self._gains_per_row(node_ids, left_sums, totals)
        for i, (node_id, best) in enumerate(zip(node_ids, gains.argmax(1).tolist())):
            node, (n_rows, total), gain = (
                self._nodes[node_id],
                totals[i].tolist(),
                gains[i, best],
            )
            node.value = total / max(n_rows, 1)
            if gain > 0 and gain >= self._settings.min_gain:
                node.feature, node.threshold = (
                    self._features[best],
                    self._thresholds[best],
                )
                node.gain, node.left = gain * n_rows, len(self._nodes)
                n_left, sum_left = left_sums[i, :, best].tolist()
                means = sum_left / n_left, (total - sum_left) / (n_rows - n_left)
                self._nodes += [_Node(node.depth + 1, mean) for mean in means]
                if node.depth + 1 < self._settings.max_depth:
                    smaller_side = 2 * n_left > n_rows
                    self._waiting.append(
                        _PendingNode(
                            node.left + smaller_side,
                            node.left + 1 - smaller_side,
                            histograms[i],
                        )
                    )

    def _gains_per_row(
        self, node_ids: list[int], left_sums: np.ndarray, totals: np.ndarray
    ) -> np.ndarray:
        """Return the MSE reduction for each node and candidate split, or 0 if it isn't allowed."""
        n_rows = totals[:, :1]
        min_rows = self._settings.min_leaf_rows
        n_left = left_sums[:, 0]
        n_right = n_rows - left_sums[:, 0]
        centered_sum = left_sums[:, 1] - totals[:, 1:] / np.maximum(n_rows, 1) * n_left
        is_allowed = (n_left >= min_rows) & (n_right >= min_rows)
        if self._settings.column_share < 1:
            n_features = self._features[-1] + 1
            n_sampled = math.ceil(self._settings.column_share * n_features)
            for node_id, node_mask in zip(node_ids, is_allowed):
                is_sampled = (
                    self._random(node_id + 1).permutation(n_features) < n_sampled
                )
                node_mask &= is_sampled[self._features]
        return np.divide(
            centered_sum * centered_sum,
            n_left * n_right,
            np.zeros_like(centered_sum),
            where=is_allowed,
        )

    def _tree(self) -> Tree:
        columns = (
            [getattr(node, name) for node in self._nodes] for name in Tree._fields
        )
        tree = Tree(*map(np.array, columns, TREE_TYPES))
        learning_rate = self._settings.learning_rate if self.ensemble.trees else 1.0
        return tree._replace(value=quantize(learning_rate * tree.value))

    def _random(self, stream_id: int = 0) -> np.random.Generator:
        seed = self._settings.seed % (1 << 64)
        return np.random.default_rng([seed, len(self.ensemble.trees), stream_id])
