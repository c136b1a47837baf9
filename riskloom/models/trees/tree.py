"""Array-based decision trees and the blocks of binned rows used to train them."""

import io
import zlib
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark import RDD

LEAF = 255

# Nodes near the root see so many cells that comparing whole features is faster than per-cell lookups.
_MAX_ACTIVE_NODES = 128


class CellBlock(NamedTuple):
    """A block of cells, each representing ``rows`` rows. ``bins`` has shape (features, cells)."""

    bins: np.ndarray
    label: np.ndarray
    rows: np.ndarray


class BinnedDataset(NamedTuple):
    """A training set as an RDD of (ID, :class:`CellBlock`) pairs, with per-feature ``thresholds``.

    The ``class_weights`` are multiples of ``unit``, and sums of such multiples are exact. Results
    therefore do not depend on task completion order, and an empty side of a split has a weight of
    exactly 0.
    """

    blocks: RDD
    cell_count: int
    thresholds: list[list[float]]
    class_weights: np.ndarray
    unit: float

    @property
    def cut_counts(self) -> np.ndarray:
        return np.array(
            [len(feature_thresholds) for feature_thresholds in self.thresholds]
        )


class Tree(NamedTuple):
    """A decision tree stored as parallel arrays indexed by node.

    A cell is routed to child ``left``, or to ``left + 1`` if its bin is greater than ``cut``.
    For a leaf, ``cut`` is ``LEAF`` and ``left`` points to the leaf itself.
    """

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray

    @classmethod
    def of_leaves(cls, first_node: int, count: int) -> "Tree":
        node_ids = np.arange(first_node, first_node + count, dtype=np.int32)
        return cls(np.zeros(count, np.int32), np.full(count, LEAF, np.uint8), node_ids)

    @property
    def size(self) -> int:
        return len(self.left)

    def places(self, nodes: np.ndarray) -> np.ndarray:
        """Return each tree node's position in ``nodes``, or -1 if it is absent."""
        positions = np.full(self.size, -1)
        positions[nodes] = np.arange(len(nodes))
        return positions

    def step(
        self, node_ids: np.ndarray, bins: np.ndarray, cells: np.ndarray
    ) -> np.ndarray:
        """Route the given ``cells`` one level down and return their new node IDs."""
        cell_bins = bins.take(self.feature.take(node_ids) * bins.shape[1] + cells)
        return np.add(
            self.left.take(node_ids), cell_bins > self.cut.take(node_ids), dtype=np.intp
        )

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf ID for each cell in a block."""
        leaf_ids = np.zeros(bins.shape[1], np.uint8)
        for node_id, (feature, cut, left) in enumerate(
            zip(*(a[:_MAX_ACTIVE_NODES].tolist() for a in self))
        ):
            if node_id < left < _MAX_ACTIVE_NODES:
                route_to_children(leaf_ids, node_id, left, bins[feature] > cut)
        leaf_ids = leaf_ids.astype(np.intp)
        cells = np.arange(len(leaf_ids))
        node_ids = leaf_ids
        while len(active := np.flatnonzero(self.cut.take(node_ids) != LEAF)):
            cells = cells.take(active)
            leaf_ids[cells] = node_ids = self.step(node_ids.take(active), bins, cells)
        return leaf_ids

    def split(
        self,
        nodes: np.ndarray,
        totals: np.ndarray,
        histogram: np.ndarray,
        candidates: np.ndarray,
        cut_counts: np.ndarray,
    ) -> tuple["Tree", np.ndarray]:
        """Split ``nodes`` to minimize squared error (equivalent to Gini impurity for two classes).

        In ``totals`` (per node) and ``histogram``, the first row sums weights and the second sums
        weighted targets. ``histogram`` has one column per node, candidate feature and bin,
        excluding the lowest bin. Returns the tree with the children appended, and their totals.
        """
        sizes = cut_counts[candidates].ravel()
        ends = np.cumsum(sizes)
        pair_idx = np.repeat(np.arange(len(sizes)), sizes)
        node_idx = pair_idx // candidates.shape[1]
        cumulative = np.cumsum(histogram, axis=1)
        right = cumulative.take(ends[pair_idx] - 1, axis=1) - cumulative + histogram
        left = totals.take(node_idx, axis=1) - right
        with np.errstate(invalid="ignore", divide="ignore"):
            gain = np.fmax(
                (left[1] / left[0] - right[1] / right[0]) ** 2 * (left[0] * right[0]), 0
            )
        max_gain = np.zeros(len(nodes))
        np.maximum.at(max_gain, node_idx, gain)
        best = np.flatnonzero((gain == max_gain[node_idx]) & (gain > 0))
        best = best[np.diff(node_idx[best], prepend=-1) > 0]

        children = Tree.of_leaves(self.size, 2 * len(best))
        new_tree = Tree(*map(np.concatenate, zip(self, children)))
        parents = nodes[node_idx[best]]
        new_tree.feature[parents] = candidates.take(pair_idx[best])
        new_tree.cut[parents] = best - (ends - sizes)[pair_idx[best]]
        new_tree.left[parents] = children.left[::2]
        return new_tree, np.dstack([left[:, best], right[:, best]]).reshape(
            len(totals), -1
        )


def route_to_children(
    node_ids: np.ndarray, parent: int, left: int, goes_right: np.ndarray
) -> None:
    """Route the cells at node ``parent`` to its children, updating ``node_ids`` in place."""
    offsets = goes_right.view(np.uint8) + node_ids.dtype.type(left - parent)
    node_ids += offsets * (node_ids == parent).view(np.uint8)


def to_bin_matrix(cells: Sequence[bytes], num_features: int) -> np.ndarray:
    """Decode cells of ``num_features`` bytes each into a bin matrix of shape (features, cells)."""
    return np.frombuffer(b"".join(cells), np.uint8).reshape(-1, num_features).T.copy()


def round_to_multiple(values: np.ndarray, unit: float) -> np.ndarray:
    """Round each value to the nearest multiple of ``unit``."""
    return np.rint(values / unit) * unit


def serialize_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize arrays into one compressed value for shuffling or storing in a table."""
    buffer = io.BytesIO()
    for array in arrays:
        np.save(buffer, array)
    return zlib.compress(buffer.getbuffer(), 1)


def unpack(payload: bytes) -> list[np.ndarray]:
    """Deserialize the arrays written by :func:`serialize_arrays`."""
    data = zlib.decompress(payload)
    buffer, arrays = io.BytesIO(data), []
    while buffer.tell() < len(data):
        arrays.append(np.load(buffer))
    return arrays
