"""Fit and apply pipelines that combine preprocessing with a classifier."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.features.numeric import Standardizer
from riskloom.features.preprocessor import Preprocessor
from riskloom.models.checks import require_trainable
from riskloom.models.classifiers import Classifier, boost_together, uses_joint_boosting
from riskloom.operators.splits import ClassCounts
from riskloom.schema import CATEGORY_COLUMNS, LABEL, NUMERIC_FEATURES
from riskloom.session import run_concurrently
from riskloom.storage.scratch import materialize

_ROWS_PER_PARTITION = 50_000


@dataclass(frozen=True)
class FeatureSet:
    """A model's numeric input columns and the ``preprocessing`` that builds its feature vector."""

    numeric: Sequence[str]
    preprocessing: Estimator


def standard_features(keep_best: int | None = None) -> FeatureSet:
    """Return scaled amount and value statistics, plus the one-hot modal category and channel."""
    return FeatureSet(
        NUMERIC_FEATURES, Preprocessor(NUMERIC_FEATURES, CATEGORY_COLUMNS, keep_best)
    )


def rfm_features() -> FeatureSet:
    """Return a feature set with only the scaled RFM metrics from ``default_rate_labels``."""
    rfm_cols = ("recency", "frequency", "monetary_sum", "monetary_mean")
    assembler = VectorAssembler(
        inputCols=[f"{c}_scaled" for c in rfm_cols], outputCol="features"
    )
    return FeatureSet(rfm_cols, Pipeline(stages=[Standardizer(rfm_cols), assembler]))


@dataclass(frozen=True)
class TrainingSet:
    """Reusable customer feature vectors, with preprocessing fitted only on those customers."""

    preprocessing: Model
    examples: DataFrame
    counts: ClassCounts

    @classmethod
    def prepare(cls, customers: DataFrame, feature_set: FeatureSet) -> "TrainingSet":
        """Fit the preprocessing and build the training vectors.

        Raises ``NotTrainableError`` if there is only one class or a feature cannot be imputed.
        """
        counts = require_trainable(customers, feature_set.numeric)
        preprocessing = feature_set.preprocessing.fit(customers)
        vectors = preprocessing.transform(customers).select(
            "customer_id", "features", LABEL
        )
        return cls(
            preprocessing, repartition_for_training(vectors, counts.total), counts
        )

    def fit(self, classifier: Classifier) -> PipelineModel:
        """Fit the classifier and return a pipeline that accepts raw customer features."""
        return PipelineModel(
            [self.preprocessing, classifier.fit(self.examples, self.counts)]
        )


def fit_all(
    spark: SparkSession, fits: Sequence[tuple[TrainingSet, Classifier]]
) -> list[PipelineModel]:
    """Run :meth:`TrainingSet.fit` on all pairs concurrently. Large boosted fits share Spark jobs."""
    joint_fits = {
        i: (clf, data.examples, data.counts)
        for i, (data, clf) in enumerate(fits)
        if uses_joint_boosting(clf, data.counts)
    }
    other_fits = {
        i: partial(data.fit, clf)
        for i, (data, clf) in enumerate(fits)
        if i not in joint_fits
    }
    tasks = [partial(boost_together, [*joint_fits.values()]), *other_fits.values()]
    joint_models, *other_models = run_concurrently(spark, tasks)
    models = dict(zip(other_fits, other_models))
    for i, model in zip(joint_fits, joint_models):
        models[i] = PipelineModel([fits[i][0].preprocessing, model])
    return [models[i] for i in range(len(fits))]


def repartition_for_training(customers: DataFrame, row_count: int) -> DataFrame:
    """Repartition and sort by ``customer_id`` for a deterministic layout, then materialize.

    MLlib seeds each partition separately, so reproducible fits need a fixed layout. Each pass has
    a per-row cost within a partition and a merge cost per partition. Scaling the partition count
    with the square root of the row count balances the two, until partitions reach their target size.
    """
    num_partitions = math.ceil(
        max(2, math.sqrt(row_count) / 50, row_count / _ROWS_PER_PARTITION)
    )
    partitioned_df = customers.repartition(num_partitions, "customer_id")
    return materialize(partitioned_df.sortWithinPartitions("customer_id"))


def with_probability(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add the probability of class 1 as ``output_col``, leaving the input columns unchanged."""
    # Preprocessing imputes missing values in place, so restore the input columns from copies.
    original_cols = {f"_original_{name}": col(name) for name in df.columns}
    scored_df = model.transform(df.withColumns(original_cols))
    probability = col("probability")
    if isinstance(scored_df.schema["probability"].dataType, VectorUDT):
        probability = vector_to_array(probability)[1]
    return scored_df.select(*original_cols, probability).toDF(*df.columns, output_col)
