"""Discretize features into weighted quantile bins and count rows with identical bins."""

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from riskloom.models.trees.tree import (
    BinnedDataset,
    CellBlock,
    to_bin_matrix,
    round_to_multiple,
)
from riskloom.operators.splits import ClassCounts
from riskloom.schema import LABEL
from riskloom.storage.scratch import stage
from riskloom.workers import prepare_workers

BINS = 32
BLOCK_BYTES = 2 << 20

_SUMMARY_POINTS = 1024


def bin_examples(
    train_df: DataFrame, counts: ClassCounts, class_weights: Sequence[float]
) -> BinnedDataset:
    """Bin ``features`` and aggregate rows with the same bins and label into cells.

    Cells are partitioned into blocks deterministically, based only on the data.
    """
    prepare_workers(train_df.sparkSession)
    num_features = train_df.select("features").first()[0].size
    # Residuals are bounded by 4, and a cumulative sum includes each row once per feature.
    unit = 2.0 ** (
        math.ceil(math.log2(4 * num_features * np.dot(counts, class_weights))) - 52
    )
    weights = round_to_multiple(np.array(class_weights), unit)
    thresholds = _compute_thresholds(
        train_df, num_features, weights, np.dot(counts, weights)
    )
    cells = stage(
        train_df.groupBy(bin_features(thresholds).alias("bins"), LABEL).count()
    )
    cell_count = cells.count()

    def build_block(
        partition_id: int, rows: Iterable
    ) -> Iterator[tuple[int, CellBlock]]:
        if rows := list(rows):
            bins, labels, sizes = zip(*rows)
            sizes = np.array(sizes, np.min_scalar_type(max(sizes)))
            yield partition_id, CellBlock(
                to_bin_matrix(bins, num_features), np.array(labels, np.int8), sizes
            )

    partitioned_df = cells.repartition(
        max(2, math.ceil(cell_count * num_features / BLOCK_BYTES)), "bins"
    )
    blocks = partitioned_df.sortWithinPartitions(
        "bins", LABEL
    ).rdd.mapPartitionsWithIndex(build_block)
    return BinnedDataset(blocks, cell_count, thresholds, weights, unit)


def bin_features(thresholds: list[list[float]]) -> Column:
    """Encode ``features`` as a binary column of bin indices, one byte per feature."""

    def to_bins(vectors: pa.Array) -> pa.Array:
        values = vectors.flatten().to_numpy().reshape(-1, len(thresholds))
        bins = (
            values > np.array([cuts[0] if cuts else np.inf for cuts in thresholds])
        ).view(np.uint8)
        for feature, cuts in enumerate(thresholds):
            if len(cuts) > 1:
                bins[:, feature] = np.searchsorted(cuts, values[:, feature])
        buffers = [None, pa.py_buffer(bins)]
        return pa.Array.from_buffers(pa.binary(bins.shape[1]), len(bins), buffers).cast(
            pa.binary()
        )

    return arrow_udf(to_bins, "binary")(vector_to_array("features"))


def _compute_thresholds(
    train_df: DataFrame,
    num_features: int,
    class_weights: np.ndarray,
    total_weight: float,
) -> list[list[float]]:
    """Compute each feature's bin thresholds by merging per-partition summaries of nonzero values."""

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        entries = []
        for batch in batches:
            values = batch["values"].flatten().to_numpy().reshape(-1, num_features)
            row, feature = np.nonzero(values)
            entries.append(
                (feature, values[row, feature], batch[LABEL].to_numpy()[row])
            )
        if not entries:
            return
        features, values, labels = map(np.concatenate, zip(*entries))
        order = np.argsort(features)
        for feature, indices in enumerate(
            np.split(order, np.cumsum(np.bincount(features)))
        ):
            if len(indices):
                distinct, weights = _sum_weights_by_value(
                    values[indices], class_weights[labels[indices]]
                )
                bin_starts = _equal_weight_boundaries(weights, _SUMMARY_POINTS)
                columns = np.full(len(bin_starts), feature), distinct[bin_starts]
                yield pa.record_batch(
                    [*columns, np.add.reduceat(weights, bin_starts)], summary_cols
                )

    def merge_summaries(summaries: pa.Table) -> pa.Table:
        feature, values, weights = (summaries[name].to_numpy() for name in summary_cols)
        if (zero_weight := total_weight - weights.sum()) > 0:
            values = np.append(values, 0)
            weights = np.append(weights, zero_weight)
        distinct, weights = _sum_weights_by_value(values, weights)
        bin_starts = _equal_weight_boundaries(weights, BINS)[1:]
        midpoints = (distinct[bin_starts - 1] + distinct[bin_starts]) / 2
        return pa.table(
            {"feature": np.full(len(midpoints), feature[0]), "threshold": midpoints}
        )

    summary_cols = ["feature", "value", "weight"]
    thresholds = [[] for _ in range(num_features)]
    thresholds_df = (
        train_df.select(
            vector_to_array("features").alias("values"), col(LABEL).cast("int")
        )
        .mapInArrow(summarize_partition, "feature long, value double, weight double")
        .groupBy("feature")
        .applyInArrow(merge_summaries, "feature long, threshold double")
    )
    for feature, threshold in sorted(thresholds_df.collect()):
        thresholds[feature].append(threshold)
    return thresholds


def _sum_weights_by_value(
    values: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distinct, inverse = np.unique(values, return_inverse=True)
    return distinct, np.bincount(inverse, weights)


def _equal_weight_boundaries(weights: np.ndarray, max_bins: int) -> np.ndarray:
    """Return start indices for up to ``max_bins`` bins of about equal weight over sorted values."""
    if len(weights) <= max_bins:
        return np.arange(len(weights))
    bin_ids = np.floor((np.cumsum(weights) - weights / 2) / weights.sum() * max_bins)
    return np.flatnonzero(np.diff(bin_ids, prepend=-1))
