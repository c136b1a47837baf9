"""Customer segmentation using k-means on standardized recency, frequency and monetary value."""

import logging
import math
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, desc, lit, row_number

from riskloom.features.numeric import Standardizer
from riskloom.models.fitting import repartition_for_training
from riskloom.schema import CUSTOMER_MEASURES, LABEL
from riskloom.session import run_concurrently
from riskloom.storage.scratch import cached

logger = logging.getLogger(__name__)

# The block solver fails when there are fewer distinct points than clusters.
_KMEANS_PARAMS = {
    "solver": "row",
    "tol": 1e-6,
    "featuresCol": "point",
    "predictionCol": "segment",
}


def assign_segments(
    customers: DataFrame,
    num_segments: int = 3,
    seed: int = 42,
    starts: int = 4,
    max_passes: int = 300,
) -> DataFrame:
    """Add each customer's ``segment`` and ``disengagement``.

    Disengagement is standardized recency minus standardized frequency and monetary value. Runs
    k-means ``starts`` times and keeps the lowest-cost fit, because a single run may waste clusters
    on outliers. Logs a warning if that fit does not converge within ``max_passes``.
    ``customers`` is read several times, so it should be stored or materialized.
    """
    scaler = Standardizer(CUSTOMER_MEASURES).fit(customers)
    recency, frequency, monetary = map(col, scaler.outputs)
    row_count = customers.count()
    points = scaler.transform(customers).select(
        *customers.columns,
        (recency - frequency - monetary).alias("disengagement"),
        array_to_vector(array(recency, frequency, monetary)).alias("point"),
    )
    if row_count == 0:
        return points.withColumn("segment", lit(0)).drop("point")
    points = repartition_for_training(points, row_count)
    estimators = [
        KMeans(k=num_segments, seed=seed + i, maxIter=max_passes, **_KMEANS_PARAMS)
        for i in range(starts)
    ]
    model = _fit_best_kmeans(points, estimators)
    if model.summary.numIter >= max_passes:
        logger.warning("k-means did not converge in %d passes", max_passes)
    return model.transform(points).drop("point")


def profile_segments(segmented_df: DataFrame) -> DataFrame:
    """Return each segment's size and mean RFM metrics, flagging the least engaged segment."""
    disengagement_window = Window.orderBy(desc("disengagement"), "segment")
    means = [avg(name).alias(f"{name}_mean") for name in CUSTOMER_MEASURES]
    # The unpartitioned windows only process one row per segment.
    return (
        segmented_df.groupBy("segment")
        .agg(
            count("*").alias("size"),
            avg("disengagement").alias("disengagement"),
            *means,
        )
        .select(
            "segment",
            F.sum("size").over(Window.partitionBy()).alias("total_customers"),
            col("size").alias("customer_count"),
            *(f"{name}_mean" for name in CUSTOMER_MEASURES),
            (row_number().over(disengagement_window) == 1).alias("is_least_engaged"),
        )
    )


def label_least_engaged(segmented_df: DataFrame) -> DataFrame:
    """Set the label to 1 for customers in the least engaged segment and 0 for all others."""
    least_engaged = (
        profile_segments(segmented_df)
        .filter("is_least_engaged")
        .select("segment")
        .scalar()
    )
    return segmented_df.withColumn(LABEL, (col("segment") == least_engaged).cast("int"))


def _fit_best_kmeans(points: DataFrame, estimators: list[KMeans]) -> KMeansModel:
    with cached(points.select("point")) as cached_points:
        tasks = [partial(estimator.fit, cached_points) for estimator in estimators]
        models = run_concurrently(points.sparkSession, tasks)
    # Use a tolerance so floating-point noise does not break ties between runs at the same optimum.
    min_cost = min(model.summary.trainingCost for model in models)
    return next(
        m
        for m in models
        if math.isclose(m.summary.trainingCost, min_cost, abs_tol=1e-9)
    )
