"""Training jobs. Models and preprocessing are never fitted on the test set."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, desc, lit

from riskloom.functions.numbers import double
from riskloom.functions.risk import predicts_positive
from riskloom.models.checks import require_trainable
from riskloom.models.classifiers import CANDIDATES, Classifier, Logistic
from riskloom.models.fitting import (
    FeatureSet,
    TrainingSet,
    standard_features,
    with_probability,
)
from riskloom.models.registry import ModelRegistry, TrainedModel
from riskloom.models.scorecard import scorecard_features, scorecard_table
from riskloom.models.validation import (
    summarize_fold_scores,
    fit_candidates_per_group,
    is_best,
    score_folds,
    scored_outcomes,
    tune_boosted_trees,
    build_training_folds,
)
from riskloom.operators.labels import RiskRule
from riskloom.operators.metrics import METRICS, evaluate
from riskloom.operators.splits import SplitPlan, split_customers
from riskloom.plans.label import build_segmented_customers
from riskloom.plans.prepare import build_labelled_customers
from riskloom.schema import ACCOUNT_MEASURES, LABEL
from riskloom.session import release_memory, run_concurrently
from riskloom.storage.editions import publish_table
from riskloom.storage.scratch import materialize

logger = logging.getLogger(__name__)

PREDICTION_COLUMNS = ("customer_id", LABEL, "split", "probability", "predicted")
_ACCOUNT_FEATURES = {f"account_{name}": name for name in ACCOUNT_MEASURES}


@dataclass(frozen=True)
class Experiment:
    """Configuration for a named model comparison: candidate classifiers, features and split.

    Cross-validation measures a candidate's stability, but the best model is selected on the test
    set. Disabling ``cross_validation`` saves one fit per candidate and fold.
    """

    name: str = "customer_risk"
    candidates: Sequence[Classifier] = CANDIDATES
    features: FeatureSet = field(default_factory=standard_features)
    split: SplitPlan = SplitPlan()
    cross_validation: bool = True


@dataclass(frozen=True)
class TrainingRun:
    """A saved model and its predictions for all training and test customers."""

    model: TrainedModel
    predictions: DataFrame


@dataclass(frozen=True)
class ComparisonResult:
    """One row of metrics per candidate, and the best model if any has a test AUC above 0.

    ``predictions`` has one row per ``run_id`` and customer, and is evaluated lazily.
    """

    results: DataFrame
    predictions: DataFrame
    best_model_name: str | None
    best_run_id: str | None


@dataclass(frozen=True)
class TuningResult:
    """One ``search`` row per candidate, plus the run and metrics of the refitted best model."""

    search: DataFrame
    winner: TrainingRun
    result: DataFrame


def split_for_training(
    customers: DataFrame, features: FeatureSet, plan: SplitPlan = SplitPlan()
) -> DataFrame:
    """Validate labelled customers for training and assign each a split and fold."""
    require_trainable(customers, features.numeric)
    return split_customers(customers, plan)


def train_model(
    customers: DataFrame,
    classifier: Classifier,
    features: FeatureSet,
    registry: ModelRegistry,
    plan: SplitPlan = SplitPlan(),
) -> TrainingRun:
    """Fit one classifier on the training split of labelled customers and save it."""
    customers = split_for_training(customers, features, plan)
    model = TrainingSet.prepare(customers.filter("split = 'train'"), features).fit(
        classifier
    )
    saved_model = registry.save(model)
    return TrainingRun(
        saved_model, _predict(saved_model, customers).select(*PREDICTION_COLUMNS)
    )


def train_scorecard(
    customers: DataFrame, registry: ModelRegistry, plan: SplitPlan = SplitPlan()
) -> tuple[TrainingRun, DataFrame]:
    """Train an auditable logistic model and publish its scorecard to ``scorecards/<run id>``."""
    run = train_model(customers, Logistic(), scorecard_features(), registry, plan)
    output_path = f"{registry.path}/scorecards/{run.model.version}"
    return run, publish_table(scorecard_table(run.model.stages), output_path)


def release_model(
    customers: DataFrame,
    classifier: Classifier,
    features: FeatureSet,
    registry: ModelRegistry,
) -> TrainedModel:
    """Fit a model on all labelled customers and register it as the new production version."""
    model = registry.save(TrainingSet.prepare(customers, features).fit(classifier))
    registry.register(model.version)
    return model


def train_and_compare(
    transactions: DataFrame,
    registry: ModelRegistry,
    rule: RiskRule,
    experiment: Experiment = Experiment(),
    accounts: DataFrame | None = None,
) -> ComparisonResult:
    """Label customers using ``rule`` and run :func:`compare_candidates` on them.

    If the experiment's features include ``account_<measure>`` columns, they are left-joined from
    ``accounts`` on ``customer_id = account_id``.
    """
    customers = build_labelled_customers(transactions, rule)
    if accounts is not None and _ACCOUNT_FEATURES.keys() & experiment.features.numeric:
        customers = _with_account_measures(customers, accounts)
    return compare_candidates(customers, registry, experiment)


def train_on_segments(
    transactions: DataFrame,
    registry: ModelRegistry,
    as_of: datetime,
    experiment: Experiment = Experiment("segment_risk"),
) -> ComparisonResult:
    """Like :func:`train_and_compare`, with the least engaged segment as the high-risk class."""
    return compare_candidates(
        materialize(build_segmented_customers(transactions, as_of)),
        registry,
        experiment,
    )


def compare_candidates(
    customers: DataFrame, registry: ModelRegistry, experiment: Experiment
) -> ComparisonResult:
    """Cross-validate, fit, test and save each candidate, record metrics and select the best."""
    customers = split_for_training(customers, experiment.features, experiment.split)
    num_folds = experiment.split.folds if experiment.cross_validation else 0
    models, metrics_df = _evaluate_candidates(
        customers, experiment, registry, num_folds
    )
    metric_names = ["cv_mean_auc", *METRICS] if num_folds else [*METRICS]
    release_memory(registry.spark)
    results = materialize(
        metrics_df.withColumn("is_best", is_best("roc_auc")).select(
            "run_id", "model_name", "train_rows", "test_rows", *metric_names, "is_best"
        )
    )
    registry.record_metrics(
        results.withColumn("experiment", lit(experiment.name)), metric_names
    )
    best = results.filter("is_best").select("model_name", "run_id").first() or (
        None,
        None,
    )
    logger.info("best model of %s: %s (run %s)", experiment.name, *best)
    predictions = (
        _predict(m, customers).withColumn("run_id", lit(m.version)) for m in models
    )
    return ComparisonResult(results, reduce(DataFrame.union, predictions), *best)


def tune_and_train(
    transactions: DataFrame,
    registry: ModelRegistry,
    rule: RiskRule,
    experiment: Experiment,
) -> TuningResult:
    """Cross-validate boosted-tree candidates, then refit, test, save and record the best one.

    Ties are broken by candidate order. Hyperparameters are recorded with the metrics: under the
    run id for the best model, and under ``<run id>-<candidate number>`` for each candidate.
    """
    features = experiment.features
    plan = experiment.split
    customers = split_for_training(
        build_labelled_customers(transactions, rule), features, plan
    )
    trials = materialize(
        tune_boosted_trees(customers, features, plan.folds, experiment.candidates)
    )
    best = trials.orderBy(desc("cv_mean_auc"), "candidate_no").first()
    best_candidate = experiment.candidates[best.candidate_no - 1]
    refit_experiment = replace(experiment, candidates=[best_candidate])
    [model], metrics_df = _evaluate_candidates(customers, refit_experiment, registry)

    trial_cols = ["max_depth", "learning_rate", "cv_mean_auc"]
    tags = {"experiment": lit(experiment.name), "model_name": lit(best_candidate.name)}
    trial_id = concat_ws("-", lit(model.version), "candidate_no")
    result = materialize(
        metrics_df.withColumns(tags | {c: double(best[c]) for c in trial_cols})
    )
    registry.record_metrics(trials.withColumns(tags | {"run_id": trial_id}), trial_cols)
    registry.record_metrics(result, [*trial_cols, *METRICS])
    logger.info(
        "best settings of %s: %s (run %s)",
        experiment.name,
        best_candidate,
        model.version,
    )
    predictions = _predict(model, customers).select(*PREDICTION_COLUMNS)
    return TuningResult(trials, TrainingRun(model, predictions), result)


def _predict(model: TrainedModel, customers: DataFrame) -> DataFrame:
    scored = with_probability(model.stages, customers, "probability")
    return scored.withColumn(
        "predicted", predicts_positive(col("probability")).cast("int")
    )


def _with_account_measures(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    measures = [col(measure).alias(name) for name, measure in _ACCOUNT_FEATURES.items()]
    account_features = accounts.select(
        col("account_id").alias("customer_id"), *measures
    )
    return materialize(customers.join(account_features, "customer_id", "left"))


def _evaluate_candidates(
    customers: DataFrame,
    experiment: Experiment,
    registry: ModelRegistry,
    num_folds: int = 0,
) -> tuple[Sequence[TrainedModel], DataFrame]:
    # Fit the cross-validation and final models together so they can share passes over the data.
    groups = [
        customers.filter("split = 'train'"),
        *build_training_folds(customers, num_folds),
    ]
    training_sets, (final_models, *fold_models) = fit_candidates_per_group(
        groups, experiment.features, experiment.candidates
    )

    def save_and_score(
        candidate_no: int, candidate: Classifier
    ) -> tuple[TrainedModel, DataFrame]:
        model = registry.save(final_models[candidate_no - 1])
        return model, scored_outcomes(
            model.stages,
            customers.filter("split = 'test'"),
            candidate_no=candidate_no,
            run_id=model.version,
            model_name=candidate.name,
        )

    tasks = [
        partial(save_and_score, *args) for args in enumerate(experiment.candidates, 1)
    ]
    models, scores = zip(*run_concurrently(registry.spark, tasks))
    metrics_df = evaluate(
        reduce(DataFrame.union, scores), ["candidate_no", "run_id", "model_name"]
    )
    if fold_models:
        cv_summary = summarize_fold_scores(score_folds(customers, fold_models))
        metrics_df = metrics_df.join(cv_summary.drop("train_rows"), "candidate_no")
    return models, metrics_df.withColumns(
        {
            "train_rows": lit(training_sets[0].counts.total).cast("bigint"),
            "test_rows": col("positives") + col("negatives"),
        }
    )
