"""Train a random forest on the executors without collecting the full model to the driver.

1. Large nodes are split level by level, for all trees at once, using histograms aggregated over
   the blocks. The driver holds only these upper levels of the trees.
2. The cells of the remaining nodes are shuffled into parts of bounded size, and each part is grown
   to full depth within a task. A part is stored as a tree that scores 0 for cells of other parts.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from operator import add
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from riskloom.models.trees.tree import (
    LEAF,
    BinnedDataset,
    CellBlock,
    Tree,
    round_to_multiple,
    serialize_arrays,
    unpack,
)
from riskloom.storage.scratch import cached, materialize

PART_BYTES = 4 << 20

_PARTS_PER_TASK = 8
# Leaf values quantized to this unit fit in a float32 and sum exactly in any order.
_VALUE_UNIT = 2.0**-24
# Evenly spaced quantiles of the Poisson(1) distribution, for fast sampling.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(k) for k in range(12)]),
    np.arange(0.5, 2**16) / 2**16,
)


class _TreeState(NamedTuple):
    """A tree with per-node depths and sums (total weight, positive weight and cell count)."""

    tree: Tree
    depth: np.ndarray
    sums: np.ndarray


def fit_forest(
    spark: SparkSession, dataset: BinnedDataset, trees: int, max_depth: int, seed: int
) -> DataFrame:
    """Fit a forest and return serialized trees (``part``) whose leaf values sum to its votes."""
    part_cells = max(
        1, min(PART_BYTES // len(dataset.thresholds), dataset.cell_count // 2)
    )
    builder = _TreeBuilder(
        dataset.cut_counts, dataset.class_weights, max_depth, part_cells, seed
    )
    parallelism = spark.sparkContext.defaultParallelism
    with cached(dataset.blocks) as blocks:
        roots = (
            blocks.flatMap(partial(builder.root_sums, trees))
            .reduceByKey(add, parallelism)
            .collect()
        )
        states = {
            n: _TreeState(Tree.of_leaves(0, 1), np.zeros(1, int), sums)
            for n, sums in roots
        }
        large_nodes = {n: builder.large_nodes(state, 0) for n, state in states.items()}
        while pending := {
            n: (states[n], nodes) for n, nodes in large_nodes.items() if len(nodes)
        }:
            histograms = blocks.flatMap(
                partial(builder.histograms, pending)
            ).reduceByKey(add, parallelism)
            updated = histograms.map(partial(builder.deepen, pending)).collectAsMap()
            large_nodes = {
                n: builder.large_nodes(state, states[n].tree.size)
                for n, state in updated.items()
            }
            states |= updated

        part_count = sum(
            int(builder.part_numbers(state).max()) + 1 for state in states.values()
        )
        chunks = blocks.flatMap(partial(builder.pieces, states))
        parts = chunks.groupByKey(max(parallelism, part_count // _PARTS_PER_TASK))
        fitted_parts = parts.map(partial(builder.finish, states))
        # Cache first, or checkpointing computes the rows twice.
        with cached(fitted_parts):
            return materialize(spark.createDataFrame(fitted_parts, "part binary"))


@dataclass(frozen=True)
class _TreeBuilder:
    """Task-side training logic. Sampling is seeded, so every pass and retry sees the same sample."""

    cut_counts: np.ndarray
    class_weights: np.ndarray
    max_depth: int
    part_cells: int
    seed: int

    def root_sums(self, trees: int, block: tuple[int, CellBlock]) -> Iterator:
        for n in range(trees):
            sums = self._sums(block[1].label, self._drawn_rows(n, *block))
            yield n, sums.sum(axis=1, keepdims=True)

    def large_nodes(self, state: _TreeState, first_node: int) -> np.ndarray:
        nodes = self._splittable(state, np.arange(first_node, state.tree.size))
        return nodes[state.sums[2, nodes] > self.part_cells]

    def histograms(self, pending: dict, block: tuple[int, CellBlock]) -> Iterator:
        bins, label, _ = block[1]
        for n, (state, nodes) in pending.items():
            counts = self._drawn_rows(n, *block)
            positions = state.tree.places(nodes).take(state.tree.leaves(bins))
            cells = np.flatnonzero((positions >= 0) & (counts > 0))
            sums = self._sums(label.take(cells), counts.take(cells))
            positions = positions.take(cells)
            yield n, self._histogram(
                bins, cells, sums, positions, self._candidates(n, 0, nodes)
            )

    def deepen(
        self, pending: dict, keyed_histogram: tuple[int, np.ndarray]
    ) -> tuple[int, _TreeState]:
        n, histogram = keyed_histogram
        state, nodes = pending[n]
        return n, self._split(state, nodes, histogram, self._candidates(n, 0, nodes))

    def part_numbers(self, state: _TreeState) -> np.ndarray:
        """Assign each node to a part. Part 0 holds the finalized nodes, so it needs no cells."""
        nodes = self._splittable(state, np.flatnonzero(state.tree.cut == LEAF))
        nodes = nodes[state.sums[2, nodes] <= self.part_cells]
        part_ids = np.zeros(state.tree.size, int)
        part_ids[nodes] = np.ceil(np.cumsum(state.sums[2, nodes]) / self.part_cells)
        return part_ids.astype(np.min_scalar_type(part_ids.max()))

    def pieces(self, states: dict, block: tuple[int, CellBlock]) -> Iterator:
        bins, label, _ = block[1]
        # Most features are binary indicators, so bit-pack them to reduce shuffle size.
        is_binary = self.cut_counts <= 1
        packed = np.vstack(
            [bins[~is_binary], np.packbits(bins[is_binary], axis=0, bitorder="little")]
        )
        for n, state in states.items():
            counts = self._drawn_rows(n, *block)
            counts = counts.astype(np.min_scalar_type(counts.max()))
            part_ids = self.part_numbers(state).take(state.tree.leaves(bins)) * (
                counts > 0
            )
            yield (n, 0), None
            order = np.argsort(part_ids, kind="stable")
            for part_id, cells in enumerate(
                np.split(order, np.cumsum(np.bincount(part_ids)))
            ):
                if part_id and len(cells):
                    yield (n, part_id), serialize_arrays(
                        packed.take(cells, axis=1), label[cells], counts[cells]
                    )

    def finish(
        self, states: dict, group: tuple[tuple[int, int], Iterable[bytes]]
    ) -> tuple[bytes]:
        (n, part_id), chunks = group
        state = states[n]
        in_part = self.part_numbers(state) == part_id
        if part_id:
            state = self._grow(
                state, n, part_id, np.flatnonzero(in_part), self._joined(chunks)
            )
        weight, pos_weight = state.sums[:2]
        values = np.divide(
            pos_weight, weight, out=np.zeros_like(weight), where=weight > 0
        )
        values[np.flatnonzero(~in_part)] = values[state.tree.cut != LEAF] = 0
        return (
            serialize_arrays(
                *state.tree, round_to_multiple(values, _VALUE_UNIT).astype(np.float32)
            ),
        )

    def _joined(self, chunks: Iterable[bytes]) -> CellBlock:
        packed, label, counts = map(np.hstack, zip(*map(unpack, chunks)))
        is_binary = self.cut_counts <= 1
        nonbinary_bins, bits = np.split(packed, [np.count_nonzero(~is_binary)])
        bins = np.empty((len(is_binary), len(label)), np.uint8)
        bins[~is_binary] = nonbinary_bins
        for k, feature in enumerate(np.flatnonzero(is_binary)):
            bins[feature] = bits[k // 8] & (1 << k % 8) > 0
        return CellBlock(bins, label, counts)

    def _grow(
        self,
        initial: _TreeState,
        n: int,
        part_id: int,
        nodes: np.ndarray,
        block: CellBlock,
    ) -> _TreeState:
        state = initial._replace(sums=initial.sums[:2])
        sums = self._sums(block.label, block.rows)[:2]
        cells = np.arange(len(block.label))
        node_ids = initial.tree.leaves(block.bins)
        while len(nodes):
            positions = state.tree.places(nodes).take(node_ids)
            active = np.flatnonzero(positions >= 0)
            cells = cells.take(active)
            node_ids = node_ids.take(active)
            positions = positions.take(active)
            sums = sums.take(active, axis=1)
            candidates = self._candidates(n, part_id, nodes)
            first_child = state.tree.size
            histogram = self._histogram(block.bins, cells, sums, positions, candidates)
            state = self._split(state, nodes, histogram, candidates)
            node_ids = state.tree.step(node_ids, block.bins, cells)
            nodes = self._splittable(state, np.arange(first_child, state.tree.size))
        return state

    def _splittable(self, state: _TreeState, nodes: np.ndarray) -> np.ndarray:
        weight, pos_weight = state.sums[:2, nodes]
        return nodes[
            (pos_weight > 0)
            & (pos_weight < weight)
            & (state.depth[nodes] < self.max_depth)
        ]

    def _split(
        self,
        state: _TreeState,
        nodes: np.ndarray,
        histogram: np.ndarray,
        candidates: np.ndarray,
    ) -> _TreeState:
        totals = state.sums[:, nodes]
        tree, sums = state.tree.split(
            nodes, totals, histogram, candidates, self.cut_counts
        )
        depth = np.repeat(state.depth[nodes[tree.cut[nodes] != LEAF]] + 1, 2)
        return _TreeState(
            tree, np.append(state.depth, depth), np.hstack([state.sums, sums])
        )

    def _histogram(
        self,
        bins: np.ndarray,
        cells: np.ndarray,
        sums: np.ndarray,
        positions: np.ndarray,
        candidates: np.ndarray,
    ) -> np.ndarray:
        sizes = self.cut_counts[candidates]
        slot_offsets = np.cumsum(sizes).reshape(sizes.shape) - sizes - 1
        slots, indices = [], []
        for feature_offsets, starts in zip(
            candidates.T * bins.shape[1], slot_offsets.T.copy()
        ):
            cell_bins = bins.take(feature_offsets.take(positions) + cells)
            indices.append(nonzero := np.flatnonzero(cell_bins > 0))
            slots.append(starts.take(positions.take(nonzero)) + cell_bins.take(nonzero))
        slots, indices = np.concatenate(slots), np.concatenate(indices)
        return np.stack(
            [np.bincount(slots, stat.take(indices), sizes.sum()) for stat in sums]
        )

    def _sums(self, label: np.ndarray, rows: np.ndarray) -> np.ndarray:
        weight = self.class_weights.take(label) * rows
        return np.stack([weight, weight * label, rows > 0])

    def _drawn_rows(self, n: int, block_id: int, cells: CellBlock) -> np.ndarray:
        """Return the bootstrap count for each cell, sampling each row Poisson(1) times."""
        rng = self._random(0, n, block_id)
        multi_row_cells = np.flatnonzero(cells.rows > 1)
        counts = _POISSON_LOOKUP.take(
            rng.integers(len(_POISSON_LOOKUP), size=len(cells.rows), dtype=np.uint16)
        )
        counts[multi_row_cells] = rng.poisson(cells.rows[multi_row_cells])
        return counts

    def _candidates(self, n: int, part_id: int, nodes: np.ndarray) -> np.ndarray:
        """Sample ceil(sqrt(num_features)) candidate features per node using Floyd's algorithm."""
        num_features = len(self.cut_counts)
        rng = self._random(1, n, part_id, nodes[0])
        selected = np.empty((math.ceil(math.sqrt(num_features)), len(nodes)), np.intp)
        for k, max_index in enumerate(
            range(num_features - len(selected), num_features)
        ):
            sampled = rng.integers(max_index + 1, size=len(nodes))
            selected[k] = np.where(
                (selected[:k] == sampled).any(axis=0), max_index, sampled
            )
        return selected.T

    def _random(self, *seed_keys: int) -> np.random.Generator:
        return np.random.default_rng([self.seed % 2**64, *seed_keys])
