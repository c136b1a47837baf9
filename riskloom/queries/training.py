"""Queries for train/test splitting and for training, validating and comparing classifiers."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit

from riskloom.functions.numbers import double
from riskloom.models import checks
from riskloom.models.classifiers import BoostedTrees, Classifier, Logistic, RandomForest
from riskloom.models.fitting import FeatureSet, rfm_features, standard_features
from riskloom.models.registry import ModelRegistry
from riskloom.models.scoring import add_risk_decision
from riskloom.models.validation import (
    build_boosting_grid,
    cross_validate,
    tune_boosted_trees,
)
from riskloom.operators import splits
from riskloom.operators.cleaning import drop_incomplete, require_columns
from riskloom.operators.customers import money_aggregates
from riskloom.operators.labels import risk_labels
from riskloom.plans import train
from riskloom.plans.backtest import backtest
from riskloom.plans.prepare import (
    build_default_labelled_customers,
    build_labelled_customers,
)
from riskloom.queries import sql_fragments as sql
from riskloom.queries.inputs import (
    REPORTING_DATE,
    RISK_RULE,
    read_payments,
    build_training_labels,
)
from riskloom.schema import LABEL, NUMERIC_FEATURES, TRAINING_INPUTS
from riskloom.storage.scratch import materialize, scratch_path

SPLIT_PLAN = splits.SplitPlan()
BACKTEST_DATES = [datetime(2024, month, 1, tzinfo=UTC) for month in (4, 7, 10)]


def training_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every numeric feature can be imputed and both label classes are present."""
    complete_df = drop_incomplete(
        require_columns(read_payments(spark, data_dir), TRAINING_INPUTS)
    )
    customers_df = risk_labels(complete_df, RISK_RULE, *money_aggregates())
    return checks.compute_training_checks(customers_df, NUMERIC_FEATURES)


TRAINING_CHECKS_SQL = f"""
WITH {sql.CUSTOMERS_CTES}
SELECT count(*) AS customer_count, count(DISTINCT is_high_risk)::INT AS class_count,
       {sql.expand_template("count(*) FILTER (@ IS NULL)", NUMERIC_FEATURES, " + ")} AS null_cells,
       {sql.expand_template("(count(@) = 0)::INT", NUMERIC_FEATURES, " + ")} AS empty_features,
       class_count = 2 AND empty_features = 0 AS passed
FROM customers
"""


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to a stratified 80/20 train/test split with exact class proportions."""
    return _split_labels(spark, data_dir).drop("fold")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training customer a cross-validation fold; test customers have none."""
    return _split_labels(spark, data_dir).drop("split")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weights that balance the two classes in the training split."""
    return splits.class_weights(build_training_labels(spark, data_dir), SPLIT_PLAN)


CLASS_WEIGHTS_SQL = f"""
WITH {sql.CUSTOMERS_CTES},
sizes AS (
    SELECT count(*) AS n, count(*) FILTER (is_high_risk = 1) AS n1, (n + 4) // 5 AS held_out,
           n1 - round(held_out * n1 / nullif(n, 0))::BIGINT AS positives,
           n - held_out - positives AS negatives
    FROM customers)
SELECT is_high_risk, if(is_high_risk = 1, positives, negatives) AS train_count,
       (positives + negatives) / (2 * train_count) AS balanced_weight,
       negatives / train_count AS boosting_weight
FROM sizes, unnest([0, 1]) classes(is_high_risk) WHERE train_count > 0
"""


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the interpretable baseline (class-balanced logistic regression); return predictions."""
    return _train_and_predict(
        _load_labelled_customers(spark, data_dir), Logistic(), standard_features()
    )


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a class-balanced random forest and return predictions."""
    return _train_and_predict(
        _load_labelled_customers(spark, data_dir), RandomForest(), standard_features()
    )


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train gradient-boosted trees with a reweighted positive class and return predictions."""
    return _train_and_predict(
        _load_labelled_customers(spark, data_dir), BoostedTrees(), standard_features()
    )


def train_default_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict observed default instead of the proxy label, training on RFM features only."""
    customers_df = build_default_labelled_customers(
        read_payments(spark, data_dir), REPORTING_DATE
    )
    return _train_and_predict(customers_df, Logistic(), rfm_features())


def train_woe_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an auditable weight-of-evidence (WoE) logistic regression and return predictions."""
    run, _ = train.train_scorecard(
        _load_labelled_customers(spark, data_dir), _new_registry(spark), SPLIT_PLAN
    )
    return run.predictions


def scorecard_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the WoE scorecard and return the log-odds contribution of each bin and category."""
    _, scorecard_df = train.train_scorecard(
        _load_labelled_customers(spark, data_dir), _new_registry(spark), SPLIT_PLAN
    )
    return scorecard_df


def cross_validated_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline model's ROC AUC on each fold to assess its stability."""
    features = standard_features()
    customers = train.split_for_training(
        _load_labelled_customers(spark, data_dir), features, SPLIT_PLAN
    )
    return cross_validate(customers, features, [Logistic()], SPLIT_PLAN.folds).drop(
        "candidate_no"
    )


def tune_hyperparameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-validated ROC AUC for boosted trees at two depths and two learning rates."""
    features = standard_features()
    customers = train.split_for_training(
        _load_labelled_customers(spark, data_dir), features, SPLIT_PLAN
    )
    return tune_boosted_trees(
        customers, features, SPLIT_PLAN.folds, build_boosting_grid()
    )


def train_tuned_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the best grid search model and return predictions, hyperparameters and all ROC AUCs."""
    experiment = train.Experiment("tuned_boosting", build_boosting_grid())
    tuning = train.tune_and_train(
        read_payments(spark, data_dir), _new_registry(spark), RISK_RULE, experiment
    )
    best_result = tuning.result.first()
    trials = sorted(tuning.search.collect())
    return tuning.winner.predictions.withColumns(
        {
            "max_depth": lit(int(best_result.max_depth)),
            "learning_rate": double(best_result.learning_rate),
            **{
                f"cv_auc_{trial.candidate_no}": double(trial.cv_mean_auc)
                for trial in trials
            },
            "roc_auc": double(best_result.roc_auc),
        }
    )


def train_and_compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation and test metrics for the three classifiers, flagging the best one."""
    comparison = train.train_and_compare(
        read_payments(spark, data_dir), _new_registry(spark), RISK_RULE
    )
    return comparison.results.drop("run_id")


def train_on_cluster_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each classifier's predictions and test ROC AUC for the least-engaged-segment label."""
    comparison = train.train_on_segments(
        read_payments(spark, data_dir), _new_registry(spark), RISK_RULE.as_of
    )
    # Broadcast the results, which have only one row per classifier.
    return comparison.predictions.join(broadcast(comparison.results), "run_id").select(
        *("customer_id", "model_name", "segment", LABEL, "split"),
        *("probability", "predicted", "roc_auc", "is_best"),
    )


def backtest_proxy_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the proxy label and baseline against later defaults at three quarter start dates."""
    output_path = scratch_path(spark, "backtest")
    return backtest(
        read_payments(spark, data_dir), BACKTEST_DATES, output_path, RISK_RULE
    )


def score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release a model, reload it by stage and check its customer scores match the original's."""
    customers_df = _load_labelled_customers(spark, data_dir)
    registry = _new_registry(spark)
    in_memory_model = train.release_model(
        customers_df, Logistic(), standard_features(), registry
    )
    original_scores_df = in_memory_model.score(customers_df).withColumnRenamed(
        "risk_probability", "before_saving"
    )
    return add_risk_decision(original_scores_df, registry.load()).select(
        *("customer_id", LABEL, "risk_probability", "risk_category"),
        expr("abs(risk_probability - before_saving) <= 1e-9").alias("same_as_unsaved"),
        "model_version",
    )


def _load_labelled_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_labelled_customers(read_payments(spark, data_dir), RISK_RULE)


def _new_registry(spark: SparkSession) -> ModelRegistry:
    return ModelRegistry(spark, scratch_path(spark, "registry"))


def _split_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    labels_df = materialize(
        build_training_labels(spark, data_dir).select("customer_id", LABEL)
    )
    return splits.split_customers(labels_df, SPLIT_PLAN)


def _train_and_predict(
    customers_df: DataFrame, classifier: Classifier, features: FeatureSet
) -> DataFrame:
    registry = _new_registry(customers_df.sparkSession)
    return train.train_model(
        customers_df, classifier, features, registry, SPLIT_PLAN
    ).predictions
