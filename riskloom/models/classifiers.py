"""Candidate classifiers, with their hyperparameters and class imbalance handling."""

import logging
import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

from pyspark.ml import Model
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.models.trees.binning import bin_examples
from riskloom.models.trees.boosting import BoostingRequest, fit_boosted_trees
from riskloom.models.trees.forest import fit_forest
from riskloom.models.trees.models import BoostedModel, ForestModel
from riskloom.models.trees.tree import BinnedDataset
from riskloom.operators.splits import ClassCounts, value_by_class
from riskloom.schema import LABEL
from riskloom.session import release_memory, run_concurrently
from riskloom.storage.scratch import cached

logger = logging.getLogger(__name__)

_COLUMN_PARAMS = {"labelCol": LABEL, "weightCol": "weight"}

# Each Newton iteration aggregates a features-by-features matrix in every task.
MAX_NEWTON_FEATURES = 1000
_MAX_NEWTON_STEPS = 25
_MAX_NEWTON_FITS = 3

# MLlib builds every forest node on the driver, and scans the data once per level of every boosted
# tree in every fit. Training sets above this size use ``riskloom.models.trees`` instead.
MAX_MLLIB_TREE_ROWS = 5_000


class Classifier(ABC):
    """Base class for the configurations used to fit an MLlib classifier."""

    name: ClassVar[str]

    def fit(self, train_df: DataFrame, counts: ClassCounts) -> Model:
        """Fit on the ``features`` and label columns, with class weights derived from ``counts``."""
        weight = value_by_class(
            self.class_weight(counts, 0), self.class_weight(counts, 1)
        )
        return self._fit_weighted(train_df.withColumn("weight", weight), counts)

    def class_weight(self, counts: ClassCounts, label: int) -> float:
        """Return the sample weight for training rows with the given label."""
        return counts.balanced_weight(label)

    def _binned(self, train_df: DataFrame, counts: ClassCounts) -> BinnedDataset:
        return bin_examples(
            train_df, counts, [self.class_weight(counts, label) for label in (0, 1)]
        )

    @abstractmethod
    def _fit_weighted(self, train_df: DataFrame, counts: ClassCounts) -> Model:
        """Fit a model that outputs ``probability`` as a class 1 scalar or a two-class vector."""


@dataclass(frozen=True)
class Logistic(Classifier):
    """Logistic regression with L2 regularization.

    Minimizes the total weighted log loss plus ``penalty`` / 2 times the squared coefficients.

    A single extreme customer compresses the scaled totals of all the others. L-BFGS then needs
    hundreds of passes, and more as the data grows, while Newton's method needs about twenty. L-BFGS
    is therefore only used for very wide vectors or when Newton's method fails to converge. Logs a
    warning if L-BFGS also fails to converge within ``max_passes``.
    """

    name: ClassVar[str] = "logistic_regression"
    penalty: float = 1.0
    max_passes: int = 1000

    def _fit_weighted(self, train_df: DataFrame, counts: ClassCounts) -> Model:
        use_newton = train_df.select("features").first()[0].size <= MAX_NEWTON_FEATURES
        with cached(train_df):
            if use_newton and (model := self._fit_by_newton(train_df, counts)):
                return model
        # This solver regularizes the mean loss, and balanced weights sum to the row count.
        reg_param = self.penalty / counts.total
        params = {"standardization": False, "maxIter": self.max_passes, "tol": 1e-8}
        model = LogisticRegression(regParam=reg_param, **params, **_COLUMN_PARAMS).fit(
            train_df
        )
        if model.summary.totalIterations >= self.max_passes:
            logger.warning(
                "logistic regression did not converge in %d passes", self.max_passes
            )
        return model

    def _fit_by_newton(self, train_df: DataFrame, counts: ClassCounts) -> Model | None:
        # This solver multiplies its penalty by the curvature of the loss, which is only known
        # after fitting. Refit with the observed curvature until the estimate converges.
        solver = GeneralizedLinearRegression(
            family="binomial",
            predictionCol="probability",
            maxIter=_MAX_NEWTON_STEPS,
            **_COLUMN_PARAMS,
        )
        curvature = expr("sum(weight * probability * (1 - probability))")
        estimated_curvature = counts.total / 5
        for _ in range(_MAX_NEWTON_FITS):
            model = solver.setRegParam(self.penalty / estimated_curvature).fit(train_df)
            if model.summary.numIterations >= _MAX_NEWTON_STEPS:
                break
            observed_curvature = model.transform(train_df).agg(curvature).first()[0]
            if math.isclose(observed_curvature, estimated_curvature, rel_tol=1e-3):
                return model
            estimated_curvature = observed_curvature
        return None


@dataclass(frozen=True)
class RandomForest(Classifier):
    """Random forest of deep trees, using Gini impurity and sqrt feature sampling per split.

    Trees grow until their leaves are pure or they reach ``max_depth``, so model size grows with the
    training set. Trains on all rows by default; set ``max_rows`` to downsample to about that many.
    """

    name: ClassVar[str] = "random_forest"
    trees: int = 100
    max_depth: int = 30
    max_rows: int | None = None
    seed: int = 42

    def _fit_weighted(self, train_df: DataFrame, counts: ClassCounts) -> Model:
        if self.max_rows is not None and counts.total > self.max_rows:
            train_df = train_df.sample(self.max_rows / counts.total, self.seed)
            counts = ClassCounts.of(train_df)
        if counts.total > MAX_MLLIB_TREE_ROWS and all(counts):
            binned = self._binned(train_df, counts)
            parts = fit_forest(
                train_df.sparkSession, binned, self.trees, self.max_depth, self.seed
            )
            release_memory(
                train_df.sparkSession
            )  # The binned data was shuffled once per tree.
            return ForestModel(binned.thresholds, self.trees, parts)
        return RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=self.max_depth,
            featureSubsetStrategy="sqrt",
            # Avoids traversing every tree from the root for every row at each level.
            cacheNodeIds=True,
            seed=self.seed,
            **_COLUMN_PARAMS,
        ).fit(train_df)


@dataclass(frozen=True)
class BoostedTrees(Classifier):
    """Gradient-boosted trees, with the positive class weighted to balance the negative class."""

    name: ClassVar[str] = "boosted_trees"
    trees: int = 100
    max_depth: int = 6
    learning_rate: float = 0.3
    seed: int = 42

    def class_weight(self, counts: ClassCounts, label: int) -> float:
        return counts.boosting_weight(label)

    def _fit_weighted(self, train_df: DataFrame, counts: ClassCounts) -> Model:
        if uses_joint_boosting(self, counts):
            return boost_together([(self, train_df, counts)])[0]
        return GBTClassifier(
            maxIter=self.trees,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            seed=self.seed,
            **_COLUMN_PARAMS,
        ).fit(train_df)


def uses_joint_boosting(classifier: Classifier, counts: ClassCounts) -> bool:
    """Return whether the classifier should be fitted with :func:`boost_together`."""
    return isinstance(classifier, BoostedTrees) and counts.total > MAX_MLLIB_TREE_ROWS


def boost_together(
    fits: Sequence[tuple[BoostedTrees, DataFrame, ClassCounts]],
) -> list[Model]:
    """Fit one boosted model per entry, using the same number of Spark jobs as a single fit."""
    if not fits:
        return []
    spark = fits[0][1].sparkSession
    binning_tasks = {
        id(df): partial(clf._binned, df, counts) for clf, df, counts in fits
    }
    datasets = run_concurrently(spark, binning_tasks.values())
    requests = [
        BoostingRequest(
            [*binning_tasks].index(id(df)), clf.trees, clf.max_depth, clf.learning_rate
        )
        for clf, df, _ in fits
    ]
    results = zip(requests, fit_boosted_trees(spark, datasets, requests))
    return [
        BoostedModel(datasets[request.data].thresholds, trees)
        for request, trees in results
    ]


CANDIDATES = (Logistic(), RandomForest(), BoostedTrees())
