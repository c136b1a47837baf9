"""Train multiple gradient-boosted models in lockstep so they share passes over the data.

Each tree level takes one Spark job: tasks aggregate histograms over their blocks of cells, and the
driver selects splits from the totals. The fits for all folds and candidates share the same job.
Only the sibling with the smaller weight is aggregated; the other sibling's histogram is derived by
subtraction from the parent's.

The model matches MLlib's ``GBTClassifier``: the first tree is fitted to the labels -1 and 1, and
later trees are fitted to the gradient of the log loss and scaled by the learning rate.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.sql import SparkSession

from riskloom.models.trees.tree import (
    LEAF,
    BinnedDataset,
    CellBlock,
    Tree,
    route_to_children,
    round_to_multiple,
)
from riskloom.session import release_memory
from riskloom.storage.scratch import ensure_checkpoint_dir

# Work per task (cells x fits): large enough to amortize task startup, small enough to fit in memory.
_LEAST_WORK, _MOST_WORK = 400_000, 4_000_000
_ROUNDS_PER_CHECKPOINT = 25
_MAX_DIRECT_RESULTS = 32


class BoostingRequest(NamedTuple):
    """Hyperparameters for one boosted model. ``data`` is the index of its training set."""

    data: int
    trees: int
    max_depth: int
    learning_rate: float


class _Block(NamedTuple):
    """A block of cells with bins encoded as histogram slots, plus the current margins per fit.

    Mutually exclusive features (never above their lowest bin in the same cell, as with one-hot
    indicators) share a row of ``slots``. A cell in the lowest bin of every feature in a row maps
    to the last slot, which is reserved as a sentinel.
    """

    slots: np.ndarray
    row_of_feature: np.ndarray
    first_slots: np.ndarray
    label: np.ndarray
    rows: np.ndarray
    class_weights: np.ndarray
    unit: float
    margins: dict[int, np.ndarray]

    def leaves(self, tree: Tree) -> np.ndarray:
        node_ids = np.zeros(len(self.label), np.min_scalar_type(tree.size))
        for node_id, (feature, cut, left) in enumerate(
            zip(*(array.tolist() for array in tree))
        ):
            if cut != LEAF:
                start, end = self.first_slots[feature : feature + 2].tolist()
                slots = self.slots[self.row_of_feature[feature]]
                route_to_children(
                    node_ids, node_id, left, (slots >= start + cut) & (slots < end)
                )
        return node_ids


class _FitState:
    """Training state for one model: its completed trees and the tree in progress."""

    def __init__(self, request: BoostingRequest, cut_counts: np.ndarray):
        self.request = request
        self.cut_counts = cut_counts
        self.trees = []
        self._plant()

    def question(self) -> tuple[Tree, np.ndarray]:
        """Return the current tree and the nodes that need histograms."""
        return self.tree, self.nodes[self.summed]

    def advance(self, node_histograms: np.ndarray) -> tuple[Tree, np.ndarray] | None:
        """Grow the tree by one level. Return it with its node values once it is complete."""
        histogram = node_histograms[:, :, :-1]
        if self.depth == 0:
            self.sums = node_histograms[:, :, -1]
        else:
            histogram = np.repeat(self.parents - histogram, 2, axis=1)
            histogram[:, self.summed] = node_histograms[:, :, :-1]
        if self.depth < self.request.max_depth:
            self._split(histogram)
        if self.depth < self.request.max_depth and len(self.nodes):
            return None
        learning_rate = self.request.learning_rate if self.trees else 1.0
        tree = self.tree
        values = learning_rate * self.sums[1] / self.sums[0]
        self.trees.append([*tree, values])
        self._plant()
        return tree, values

    def _plant(self) -> None:
        self.tree, self.depth = Tree.of_leaves(0, 1), 0
        self.nodes = self.summed = np.zeros(1, int)

    def _split(self, histogram: np.ndarray) -> None:
        nodes, first_child = self.nodes, self.tree.size
        candidates = np.tile(np.arange(len(self.cut_counts)), (len(nodes), 1))
        self.tree, sums = self.tree.split(
            nodes,
            self.sums[:, nodes],
            histogram.reshape(2, -1),
            candidates,
            self.cut_counts,
        )
        self.parents = histogram[:, self.tree.cut[nodes] != LEAF]
        self.sums, self.nodes = np.hstack([self.sums, sums]), np.arange(
            first_child, self.tree.size
        )
        self.summed = np.arange(0, len(self.nodes), 2) + (sums[0, 1::2] < sums[0, ::2])
        self.depth += 1


def fit_boosted_trees(
    spark: SparkSession,
    datasets: Sequence[BinnedDataset],
    requests: Sequence[BoostingRequest],
) -> list[list[list[list[float]]]]:
    """Fit one model per request and return its trees, each as ``Tree`` arrays plus node values."""
    ensure_checkpoint_dir(spark)
    fits = [
        _FitState(request, datasets[request.data].cut_counts) for request in requests
    ]
    blocks = _distribute_blocks(spark, datasets, requests).cache()
    previous_blocks = None
    rounds = 0
    try:
        while active := {
            i: fit for i, fit in enumerate(fits) if len(fit.trees) < fit.request.trees
        }:
            new_trees = {}
            while active:
                pending = {
                    i: (fit.request.data, *fit.question()) for i, fit in active.items()
                }
                for i, histogram in _total(
                    blocks.mapPartitions(partial(_compute_histograms, pending))
                ).items():
                    if tree := fits[i].advance(histogram):
                        new_trees[i] = (active.pop(i).request.data, *tree)
            if previous_blocks is not None:
                previous_blocks.unpersist()
            previous_blocks, blocks = (
                blocks,
                blocks.map(partial(_update_margins, new_trees)).cache(),
            )
            if (rounds := rounds + 1) % _ROUNDS_PER_CHECKPOINT == 0:
                blocks.checkpoint()
                release_memory(spark)
    finally:
        for cached_rdd in filter(None, (previous_blocks, blocks)):
            cached_rdd.unpersist()
    return [[[array.tolist() for array in tree] for tree in fit.trees] for fit in fits]


def _distribute_blocks(
    spark: SparkSession,
    datasets: Sequence[BinnedDataset],
    requests: Sequence[BoostingRequest],
) -> RDD:
    """Union the blocks of all training sets, tagged by dataset index, and repartition evenly."""
    sc = spark.sparkContext
    total_work = sum(datasets[request.data].cell_count for request in requests)
    num_tasks = max(
        2, min(total_work / _LEAST_WORK, sc.defaultParallelism), total_work / _MOST_WORK
    )
    offsets = accumulate(
        (dataset.blocks.getNumPartitions() for dataset in datasets), initial=0
    )
    keyed_rdds = [
        dataset.blocks.map(
            partial(
                _to_histogram_slots, dataset_id, offset, dataset._replace(blocks=None)
            )
        )
        for dataset_id, (dataset, offset) in enumerate(zip(datasets, offsets))
    ]
    return sc.union(keyed_rdds).partitionBy(math.ceil(num_tasks)).values()


def _to_histogram_slots(
    number: int, first: int, dataset: BinnedDataset, block: tuple[int, CellBlock]
) -> tuple:
    block_id, cells = block
    first_slots = np.append(0, np.cumsum(dataset.cut_counts))
    sentinel = first_slots[-1]
    slot_rows = []
    row_of_feature = []
    for start, bins in zip(first_slots, cells.bins):
        nonzero = np.flatnonzero(bins)
        if not slot_rows or (slot_rows[-1][nonzero] != sentinel).any():
            slot_rows.append(np.full(len(bins), sentinel, np.min_scalar_type(sentinel)))
        slot_rows[-1][nonzero] = bins[nonzero].astype(int) + start - 1
        row_of_feature.append(len(slot_rows) - 1)
    layout = np.stack(slot_rows), np.array(row_of_feature), first_slots
    encoded_block = _Block(
        *layout, cells.label, cells.rows, dataset.class_weights, dataset.unit, {}
    )
    return first + block_id, (number, encoded_block)


def _compute_histograms(
    asked: dict, blocks: Iterable[tuple[int, _Block]]
) -> Iterator[dict]:
    histograms = {}
    for dataset_id, block in blocks:
        for i, (fit_dataset_id, *tree_and_nodes) in asked.items():
            if fit_dataset_id == dataset_id:
                histograms[i] = histograms.get(i, 0) + _histogram(
                    block, block.margins.get(i), *tree_and_nodes
                )
    yield histograms


def _histogram(
    block: _Block, margin: np.ndarray | None, tree: Tree, nodes: np.ndarray
) -> np.ndarray:
    """Sum weights and weighted targets by node and slot, with node totals in the last slot."""
    positions = tree.places(nodes).take(block.leaves(tree))
    cells = np.flatnonzero(positions >= 0)
    positions = positions.take(cells)
    label = block.label.take(cells)
    weight = block.class_weights.take(label) * block.rows.take(cells)
    target = 2.0 * label - 1
    if margin is not None:
        with np.errstate(over="ignore"):
            target = 4 * target / (1 + np.exp(2 * target * margin.take(cells)))
    # Store the two sums as real and imaginary parts to accumulate both in one pass.
    sums = weight + 1j * round_to_multiple(weight * target, block.unit)
    num_slots = block.first_slots[-1] + 1
    acc = np.zeros(len(nodes) * num_slots, complex)
    offsets = positions * num_slots
    for slot_row in block.slots:
        np.add.at(
            acc, offsets + (slot_row.take(cells) if tree.size > 1 else slot_row), sums
        )
    histogram = np.stack([acc.real, acc.imag]).reshape(2, len(nodes), num_slots)
    histogram[:, :, -1] = histogram.sum(axis=2) / len(block.slots)
    return histogram


def _update_margins(
    new_trees: dict, keyed_block: tuple[int, _Block]
) -> tuple[int, _Block]:
    dataset_id, block = keyed_block
    margins = {
        i: block.margins.get(i, 0) + values.take(block.leaves(tree))
        for i, (fit_dataset_id, tree, values) in new_trees.items()
        if fit_dataset_id == dataset_id
    }
    return dataset_id, block._replace(margins=margins)


def _total(histograms: RDD) -> dict[int, np.ndarray]:
    if histograms.getNumPartitions() > _MAX_DIRECT_RESULTS:
        return histograms.treeReduce(_merged)
    return histograms.reduce(_merged)


def _merged(left: dict, right: dict) -> dict:
    return {key: left.get(key, 0) + right.get(key, 0) for key in left | right}
