"""Fitted tree ensembles, as pipeline stages that add the ``probability`` of class 1."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, exp

from riskloom.features.stages import FittedStage
from riskloom.models.trees.binning import bin_features
from riskloom.models.trees.tree import Tree, to_bin_matrix, serialize_arrays, unpack
from riskloom.workers import prepare_workers

_SCORED_BYTES = 4 << 20
_FOREST_SLICES = 4

Batches = Iterator[pa.RecordBatch]


@dataclass
class ForestModel(FittedStage):
    """A random forest that stores ``parts`` as a DataFrame, since deep trees grow with the data.

    Batch scoring cross joins the parts with blocks of deduplicated binned rows, then joins the
    votes back to the input. Streaming does not support this join, so the serialized parts are
    broadcast instead.
    """

    thresholds: list[list[float]]
    tree_count: int
    parts: DataFrame

    def _transform(self, dataset: DataFrame) -> DataFrame:
        prepare_workers(dataset.sparkSession)
        if dataset.isStreaming:
            scored_df = dataset.withColumn("_votes", self._broadcast_votes())
        else:
            binned_df = dataset.withColumn("_bins", bin_features(self.thresholds))
            scored_df = binned_df.join(
                self._votes(binned_df.select("_bins").distinct()), "_bins", "left"
            )
        probability = col("_votes") / self.tree_count
        return scored_df.select(*dataset.columns, probability.alias("probability"))

    def _votes(self, cells_df: DataFrame) -> DataFrame:
        num_features = len(self.thresholds)

        def serialize_blocks(batches: Batches) -> Batches:
            rows = (row for batch in batches for row in batch["_bins"].to_pylist())
            for block in batched(rows, max(1, _SCORED_BYTES // num_features)):
                yield pa.record_batch(
                    {"block": [serialize_arrays(to_bin_matrix(block, num_features))]}
                )

        def score_blocks(batches: Batches) -> Batches:
            bins_by_block, votes = {}, {}
            for batch in batches:
                for part, block in zip(
                    batch["part"].to_pylist(), batch["block"].to_pylist()
                ):
                    if block not in bins_by_block:
                        [bins_by_block[block]] = unpack(block)
                        votes[block] = np.zeros(bins_by_block[block].shape[1])
                    votes[block] += _leaf_values(unpack(part), bins_by_block[block])
            for block, bins in bins_by_block.items():
                yield pa.record_batch(
                    {"_bins": [*map(bytes, bins.T)], "_votes": votes[block]}
                )

        blocks_df = cells_df.mapInArrow(serialize_blocks, "block binary").hint(
            "shuffle_replicate_nl"
        )
        pairs_df = self.parts.coalesce(_FOREST_SLICES).crossJoin(blocks_df)
        votes_df = pairs_df.mapInArrow(score_blocks, "_bins binary, _votes double")
        return votes_df.groupBy("_bins").agg(F.sum("_votes").alias("_votes"))

    def _broadcast_votes(self) -> Column:
        serialized_parts = [row.part for row in self.parts.toLocalIterator()]
        broadcast_parts = self.parts.sparkSession.sparkContext.broadcast(
            serialized_parts
        )
        return _sum_leaf_values(
            self.thresholds, lambda: map(unpack, broadcast_parts.value)
        )


@dataclass
class BoostedModel(FittedStage):
    """Boosted trees (``Tree`` arrays plus node values) whose outputs sum to half the log-odds."""

    thresholds: list[list[float]]
    trees: list[list[list[float]]]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        prepare_workers(dataset.sparkSession)
        trees = [[*map(np.array, tree)] for tree in self.trees]
        margin = _sum_leaf_values(self.thresholds, lambda: trees)
        return dataset.withColumn("probability", 1 / (1 + exp(-2 * margin)))


def _sum_leaf_values(thresholds: list[list[float]], trees: Callable) -> Column:
    def score_batch(rows: pa.Array) -> pa.Array:
        bins = to_bin_matrix(rows.to_pylist(), len(thresholds))
        return pa.array(
            sum((_leaf_values(tree, bins) for tree in trees()), np.zeros(len(rows)))
        )

    return arrow_udf(score_batch, "double")(bin_features(thresholds))


def _leaf_values(arrays: list[np.ndarray], bins: np.ndarray) -> np.ndarray:
    *tree, values = arrays
    return values.take(Tree(*tree).leaves(bins))
