"""Cross-validation and hyperparameter search.

MLlib's ``CrossValidator`` refits the preprocessing for every candidate and processes folds
sequentially. Here each fold is preprocessed once, and all fits run concurrently on the cluster.
"""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import batched, product

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, lit, row_number, zeroifnull

from riskloom.models.classifiers import BoostedTrees, Classifier
from riskloom.models.fitting import FeatureSet, TrainingSet, fit_all, with_probability
from riskloom.operators.metrics import evaluate
from riskloom.operators.reshape import create_literal_df
from riskloom.schema import LABEL
from riskloom.session import release_memory, run_concurrently
from riskloom.storage.scratch import materialize


def scored_outcomes(
    model: PipelineModel, customers: DataFrame, **run: int | str
) -> DataFrame:
    """Materialize each customer's ``score`` and ``outcome``, with literals identifying the run."""
    scored_df = with_probability(model, customers, "score")
    run_columns = [lit(value).alias(name) for name, value in run.items()]
    return materialize(
        scored_df.select(*run_columns, "score", col(LABEL).alias("outcome"))
    )


def cross_validate(
    customers: DataFrame,
    features: FeatureSet,
    candidates: Sequence[Classifier],
    num_folds: int,
) -> DataFrame:
    """Compute each candidate's ROC AUC on each fold after fitting it on the other folds.

    ``customers`` comes from ``split_customers``; the test set has no fold and is never used.
    Candidates are numbered from 1. ``train_rows`` and ``cv_mean_auc`` aggregate over all folds.
    """
    _, models = fit_candidates_per_group(
        build_training_folds(customers, num_folds), features, candidates
    )
    return score_folds(customers, models)


def build_training_folds(customers: DataFrame, num_folds: int) -> list[DataFrame]:
    """Return one training DataFrame per fold, with that fold held out."""
    return [customers.filter(col("fold") != fold) for fold in range(num_folds)]


def fit_candidates_per_group(
    groups: Sequence[DataFrame], features: FeatureSet, candidates: Sequence[Classifier]
) -> tuple[list[TrainingSet], list[Sequence[PipelineModel]]]:
    """Fit every candidate on each customer group. Return the training sets and models by group."""
    spark = groups[0].sparkSession
    training_sets = run_concurrently(
        spark, [partial(TrainingSet.prepare, df, features) for df in groups]
    )
    release_memory(spark)
    models = fit_all(spark, list(product(training_sets, candidates)))
    release_memory(spark)
    return training_sets, list(batched(models, len(candidates)))


def score_folds(
    customers: DataFrame, models: Sequence[Sequence[PipelineModel]]
) -> DataFrame:
    """Compute :func:`cross_validate` results for models fitted on :func:`build_training_folds`."""
    spark = customers.sparkSession
    fold_col = col("fold")
    scoring_jobs = [
        partial(
            scored_outcomes,
            model,
            customers.filter(fold_col == fold),
            candidate_no=candidate_no,
            fold=fold,
        )
        for fold, fold_models in enumerate(models)
        for candidate_no, model in enumerate(fold_models, 1)
    ]
    predictions = run_concurrently(spark, scoring_jobs)
    candidate_window = Window.partitionBy("candidate_no")
    fold_rows = col("positives") + col("negatives")
    return evaluate(
        reduce(DataFrame.union, predictions), ["candidate_no", "fold"]
    ).select(
        "candidate_no",
        "fold",
        F.sum(fold_rows).over(candidate_window).alias("train_rows"),
        fold_rows.alias("fold_rows"),
        col("roc_auc").alias("fold_auc"),
        avg("roc_auc").over(candidate_window).alias("cv_mean_auc"),
    )


def build_boosting_grid(
    depths: Sequence[int] = (5, 6),
    learning_rates: Sequence[float] = (0.1, 0.3),
    trees: int = BoostedTrees.trees,
) -> list[BoostedTrees]:
    """Build a grid over depths and learning rates, using the training tree count by default."""
    return [
        BoostedTrees(trees, depth, rate)
        for depth, rate in product(depths, learning_rates)
    ]


def tune_boosted_trees(
    customers: DataFrame,
    features: FeatureSet,
    num_folds: int,
    candidates: Sequence[BoostedTrees],
) -> DataFrame:
    """Return each candidate's hyperparameters and cross-validated ROC AUC, using the same folds."""
    params_df = create_literal_df(
        customers.sparkSession,
        [
            (n, candidate.max_depth, candidate.learning_rate)
            for n, candidate in enumerate(candidates, 1)
        ],
        "candidate_no int, max_depth int, learning_rate double",
    )
    scores_df = summarize_fold_scores(
        cross_validate(customers, features, candidates, num_folds)
    )
    return params_df.join(scores_df, "candidate_no").withColumn(
        "is_best", is_best("cv_mean_auc")
    )


def summarize_fold_scores(fold_scores: DataFrame) -> DataFrame:
    """Reduce the output of :func:`cross_validate` to one row per candidate."""
    return fold_scores.select("candidate_no", "train_rows", "cv_mean_auc").distinct()


def is_best(metric: str) -> Column:
    """Flag the candidate with the highest ``metric``, provided it is greater than 0.

    Expects one row per candidate. Ties are broken by the lowest ``candidate_no``.
    """
    rank = row_number().over(Window.orderBy(desc(metric), "candidate_no"))
    return (rank == 1) & (zeroifnull(metric) > 0)
