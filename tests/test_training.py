"""Test model training against an exact reference solver and on held-out customers."""

import math
from dataclasses import dataclass, field, replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, lit

from riskloom.errors import ModelNotFoundError, NotTrainableError
from riskloom.features.preprocessor import Preprocessor
from riskloom.functions.times import parse_time
from riskloom.models import classifiers
from riskloom.models.checks import require_trainable
from riskloom.models.classifiers import BoostedTrees, Logistic, RandomForest
from riskloom.models.fitting import (
    FeatureSet,
    TrainingSet,
    standard_features,
    with_probability,
)
from riskloom.models.registry import ModelRegistry, load_linear_model
from riskloom.models.segments import assign_segments
from riskloom.models.validation import build_boosting_grid, is_best, tune_boosted_trees
from riskloom.operators.splits import ClassCounts, SplitPlan, split_customers
from riskloom.plans import train
from riskloom.plans.backtest import backtest
from riskloom.plans.prepare import (
    build_default_labelled_customers,
    build_labelled_customers,
)
from riskloom.queries import labels, scoring, training
from riskloom.queries.inputs import REPORTING_DATE, RISK_RULE, read_payments
from riskloom.schema import CATEGORY_COLUMNS, NUMERIC_FEATURES
from riskloom.storage.editions import resolve_path
from tests.odd_tables import write_learnable_payments
from tests.support import (
    assert_rows_equal,
    collect_column,
    data_dir,
    pairwise_auc,
    collect_rows,
    table,
    utc,
)

AUC_FLOORS = {"logistic_regression": 0.6, "random_forest": 0.82, "boosted_trees": 0.82}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("learnable")
    write_learnable_payments(path)
    return str(path)


@pytest.fixture(scope="module")
def customers(spark, folder):
    return build_labelled_customers(read_payments(spark, folder), RISK_RULE)


@pytest.fixture
def registry(spark, tmp_path) -> ModelRegistry:
    return ModelRegistry(spark, str(tmp_path))


@pytest.fixture
def queries_registry(registry, monkeypatch) -> ModelRegistry:
    """Patch the built-in training queries to write to the test registry."""
    monkeypatch.setattr(training, "_new_registry", lambda spark: registry)
    return registry


@pytest.fixture
def ensembles_asked_for(monkeypatch) -> list:
    """Record the requested hyperparameters of each tree ensemble, but fit only two trees."""
    requested_configs = []
    for ensemble_cls in (RandomForest, BoostedTrees):

        def fit_two_trees(config, *args, original_fit=ensemble_cls._fit_weighted):
            requested_configs.append(config)
            return original_fit(
                replace(config, trees=2, max_depth=min(config.max_depth, 6)), *args
            )

        monkeypatch.setattr(ensemble_cls, "_fit_weighted", fit_two_trees)
    return requested_configs


@dataclass
class SpyPreprocessor(Preprocessor):
    """Preprocessor that records the customer IDs passed to each fit."""

    seen: list[frozenset] = field(default_factory=list)

    def _fit(self, dataset):
        self.seen.append(frozenset(collect_column(dataset, "customer_id")))
        return super()._fit(dataset)


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index("customer_id").sort_index()


def compute_reference_probabilities(
    pdf, train_mask, numeric=NUMERIC_FEATURES, categorical=CATEGORY_COLUMNS
):
    """Predict using pandas preprocessing and Newton's method on class-balanced, L2-penalised log loss."""
    numeric_pdf = pdf[list(numeric)]
    numeric_pdf = numeric_pdf.fillna(numeric_pdf[train_mask].median())
    scaled = (numeric_pdf - numeric_pdf[train_mask].mean()) / numeric_pdf[
        train_mask
    ].std(ddof=0)
    indicators = [
        pdf[c] == value for c in categorical for value in set(pdf[c][train_mask])
    ]
    design_matrix = np.column_stack([np.ones(len(pdf)), scaled, *indicators])

    x = design_matrix[train_mask]
    y = pdf.is_high_risk[train_mask].to_numpy()
    weight = (len(y) / (2 * np.bincount(y)))[y]
    penalty = np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        hessian = (x.T * weight * p * (1 - p)) @ x + penalty
        beta -= np.linalg.solve(hessian, x.T @ (weight * (p - y)) + penalty @ beta)
    return 1 / (1 + np.exp(-design_matrix @ beta))


def held_out_auc(predictions: pd.DataFrame) -> float:
    assert predictions.probability.between(0, 1).all()
    assert (predictions.predicted == (predictions.probability > 0.5)).all()
    test_pdf = predictions[predictions.split == "test"]
    assert len(test_pdf) == math.ceil(len(predictions) / 5)
    return pairwise_auc(test_pdf.is_high_risk, test_pdf.probability)


def test_logistic_regression_matches_reference_fitted_on_train_split(
    spark, folder, customers
):
    predictions = to_pandas(training.train_logistic(spark, folder))
    expected = compute_reference_probabilities(
        to_pandas(customers), predictions.split == "train"
    )
    np.testing.assert_allclose(predictions.probability, expected, atol=0.001)
    assert held_out_auc(predictions) > 0.6


@pytest.mark.parametrize("newton_features", [1000, 0], ids=["newton", "l-bfgs"])
def test_both_solvers_handle_constant_features(customers, monkeypatch, newton_features):
    monkeypatch.setattr(classifiers, "MAX_NEWTON_FEATURES", newton_features)
    constant_df = customers.withColumns(
        {"channel_id": lit("web"), "value_std": lit(0.1)}
    )
    model = TrainingSet.prepare(constant_df, standard_features()).fit(Logistic())
    pdf = to_pandas(with_probability(model, constant_df, "p"))
    expected = compute_reference_probabilities(
        pdf, np.full(len(pdf), True), NUMERIC_FEATURES[:-1]
    )
    np.testing.assert_allclose(pdf.p, expected, atol=0.001)


def test_logistic_regression_matches_reference_on_separable_classes(customers):
    separable_df = customers.withColumn("is_high_risk", expr("int(amount_sum > 150)"))
    model = TrainingSet.prepare(separable_df, standard_features()).fit(Logistic())
    pdf = to_pandas(with_probability(model, separable_df, "p"))
    expected = compute_reference_probabilities(pdf, np.full(len(pdf), True))
    np.testing.assert_allclose(pdf.p, expected, atol=0.001)


def test_default_model_matches_reference(spark, folder):
    predictions = to_pandas(training.train_default_model(spark, folder))
    pdf = to_pandas(
        build_default_labelled_customers(read_payments(spark, folder), REPORTING_DATE)
    )
    rfm_columns = ["recency", "frequency", "monetary_sum", "monetary_mean"]
    expected = compute_reference_probabilities(
        pdf, predictions.split == "train", rfm_columns, []
    )
    np.testing.assert_allclose(predictions.probability, expected, atol=0.001)
    assert held_out_auc(predictions) > 0.6


def test_reloaded_model_preserves_scores_for_edge_case_customers(spark, odd_dir):
    scored = to_pandas(training.score_saved_model(spark, odd_dir))
    pdf = to_pandas(build_labelled_customers(read_payments(spark, odd_dir), RISK_RULE))
    expected = compute_reference_probabilities(pdf, np.full(len(pdf), True))
    np.testing.assert_allclose(scored.risk_probability, expected, atol=0.001)
    assert scored.same_as_unsaved.all() and scored.model_version.nunique() == 1


def test_exported_linear_model_matches_trained_logistic_model(
    spark, customers, registry
):
    trained = train.release_model(
        customers, Logistic(), standard_features(keep_best=12), registry
    )
    assert_rows_equal(
        load_linear_model(spark, registry.path).score(customers),
        trained.score(customers),
    )


def test_cross_validation_uses_out_of_fold_predictions(spark, folder):
    pdf = to_pandas(
        split_customers(
            build_labelled_customers(read_payments(spark, folder), RISK_RULE)
        )
    )
    train_mask, aucs = pdf.fold.notna(), []
    for fold in range(5):
        fold_mask = pdf.fold == fold
        probabilities = compute_reference_probabilities(pdf, train_mask & ~fold_mask)
        aucs.append(pairwise_auc(pdf.is_high_risk[fold_mask], probabilities[fold_mask]))
    expected = [
        (fold, train_mask.sum(), (pdf.fold == fold).sum(), auc, np.mean(aucs))
        for fold, auc in enumerate(aucs)
    ]
    actual = sorted(collect_rows(training.cross_validated_auc(spark, folder)))
    np.testing.assert_allclose(actual, expected, atol=0.002)


def test_scorecard_table_reproduces_every_prediction(spark, folder, customers):
    predictions = to_pandas(training.train_woe_scorecard(spark, folder))
    pdf = to_pandas(customers)
    scorecard = training.scorecard_points(spark, folder).collect()
    train_mask = predictions.split == "train"
    pdf = pdf.fillna(pdf[train_mask][list(NUMERIC_FEATURES)].median())
    log_odds = np.full(len(pdf), scorecard[0].intercept)
    for entry in scorecard:
        values = pdf[entry.feature]
        if entry.category is None:
            bin_mask = values.between(entry.lower_bound, entry.upper_bound, "left")
        else:
            bin_mask = values == entry.category
        good, bad = np.bincount(pdf.is_high_risk[bin_mask & train_mask], minlength=2)
        assert entry.woe == pytest.approx(math.log((good + 0.5) / (bad + 0.5)))
        log_odds += bin_mask * entry.log_odds
    np.testing.assert_allclose(predictions.probability, 1 / (1 + np.exp(-log_odds)))
    assert held_out_auc(predictions) > 0.76


def test_comparison_records_saves_and_ranks_every_run(
    spark, folder, customers, registry
):
    spy = SpyPreprocessor(NUMERIC_FEATURES, CATEGORY_COLUMNS)
    candidates = [Logistic(), RandomForest(10, max_depth=8), BoostedTrees(4)]
    plan = SplitPlan(folds=2)
    experiment = train.Experiment(
        "small", candidates, FeatureSet(NUMERIC_FEATURES, spy), plan
    )
    comparison = train.train_and_compare(
        read_payments(spark, folder), registry, RISK_RULE, experiment
    )

    results = {row.model_name: row for row in comparison.results.collect()}
    for name, min_auc in AUC_FLOORS.items():
        assert min(results[name].cv_mean_auc, results[name].roc_auc) > min_auc
    best = max(results.values(), key=lambda row: row.roc_auc)
    assert [name for name in results if results[name].is_best] == [
        comparison.best_model_name
    ]
    assert comparison.best_run_id == best.run_id
    assert registry.metrics.read().where("experiment = 'small'").count() == 18

    pdf = to_pandas(split_customers(customers, plan))
    train_masks = [pdf.fold == 0, pdf.fold == 1, pdf.split == "train"]
    assert set(spy.seen) == {frozenset(pdf.index[mask]) for mask in train_masks}

    registry.register(best.run_id)
    test_pdf = to_pandas(registry.load().score(customers))[pdf.split == "test"]
    assert pairwise_auc(
        test_pdf.is_high_risk, test_pdf.risk_probability
    ) == pytest.approx(best.roc_auc)
    assert (best.train_rows, best.test_rows) == (
        len(pdf) - len(test_pdf),
        len(test_pdf),
    )


def test_grid_search_evaluates_all_candidates_and_flags_best(customers):
    features = standard_features()
    plan = SplitPlan(folds=2)
    split = train.split_for_training(customers, features, plan)
    result = sorted(
        collect_rows(
            tune_boosted_trees(split, features, 2, build_boosting_grid((1, 4), trees=2))
        )
    )
    assert [row[:3] for row in result] == [
        (1, 1, 0.1),
        (2, 1, 0.3),
        (3, 4, 0.1),
        (4, 4, 0.3),
    ]
    best = max(result, key=lambda row: row[4])
    assert [row for row in result if row[5]] == [best] and best[4] > 0.82

    folds = [split.where(f"fold = {n}") for n in (0, 1)]
    training_sets = [TrainingSet.prepare(fold, features) for fold in reversed(folds)]
    for _, depth, rate, _, mean_auc, _ in result:
        models = [
            training_set.fit(BoostedTrees(2, depth, rate))
            for training_set in training_sets
        ]
        scored = [
            to_pandas(with_probability(model, fold, "p"))
            for model, fold in zip(models, folds)
        ]
        aucs = [pairwise_auc(pdf.is_high_risk, pdf.p) for pdf in scored]
        assert mean_auc == pytest.approx(np.mean(aucs))


def test_releases_are_reproducible_versioned_and_loaded_by_stage(
    spark, customers, registry
):
    with pytest.raises(ModelNotFoundError, match="production"):
        registry.load()
    with pytest.raises(ModelNotFoundError, match="no run"):
        registry.register("unknown")
    forest = RandomForest(3, max_depth=3)
    features = standard_features()
    first = train.release_model(customers, forest, features, registry)
    second = train.release_model(customers.repartition(5), forest, features, registry)
    assert_rows_equal(second.score(customers), first.score(customers))

    reopened_registry = ModelRegistry(spark, registry.path)
    assert reopened_registry.register(first.version, "staging") == 3
    assert reopened_registry.load().version == second.version
    assert reopened_registry.load("staging").version == first.version


def load_saved_classifier(registry: ModelRegistry):
    [run_dir] = Path(registry.path, "models").iterdir()
    return registry.load_run(run_dir.name).stages.stages[-1]


def test_random_forest_has_100_fully_grown_trees(spark, folder, queries_registry):
    assert held_out_auc(to_pandas(training.train_random_forest(spark, folder))) > 0.82
    forest = load_saved_classifier(queries_registry)
    assert (len(forest.trees), forest.getMaxDepth(), forest.getSeed()) == (100, 30, 42)
    assert (forest.getMinInstancesPerNode(), forest.getMinWeightFractionPerNode()) == (
        1,
        0,
    )


def test_boosted_model_has_100_trees(spark, folder, queries_registry):
    assert held_out_auc(to_pandas(training.train_boosted_trees(spark, folder))) > 0.82
    boosted = load_saved_classifier(queries_registry)
    assert (len(boosted.trees), boosted.getMaxDepth(), boosted.getStepSize()) == (
        100,
        6,
        0.3,
    )


def test_forest_fitted_on_bounded_sample_scores_all_customers(customers):
    training_set = TrainingSet.prepare(customers, standard_features())
    full_model, sampled_model = (
        training_set.fit(RandomForest(1, max_rows=limit)) for limit in (10**6, 50)
    )
    assert (
        sampled_model.stages[-1].totalNumNodes < full_model.stages[-1].totalNumNodes / 3
    )
    assert (
        with_probability(sampled_model, customers, "p").dropna(subset="p").count()
        == customers.count()
    )


def test_tuning_searches_full_grid_then_refits_and_records_best_model(
    spark, folder, queries_registry, ensembles_asked_for
):
    pdf = to_pandas(training.train_tuned_model(spark, folder))
    grid = [BoostedTrees(100, depth, rate) for depth in (5, 6) for rate in (0.1, 0.3)]
    aucs = [pdf[f"cv_auc_{n}"].iloc[0] for n in (1, 2, 3, 4)]
    best = grid[np.argmax(aucs)]
    assert sorted(ensembles_asked_for, key=repr) == sorted([*grid * 5, best], key=repr)
    assert {*zip(pdf.max_depth, pdf.learning_rate)} == {
        (best.max_depth, best.learning_rate)
    }
    assert pdf.roc_auc.iloc[0] == pytest.approx(held_out_auc(pdf)) and min(aucs) > 0.82
    assert load_saved_classifier(queries_registry).getStepSize() == best.learning_rate
    metric_counts = queries_registry.metrics.read().groupBy("run_id").count()
    assert sorted(collect_column(metric_counts, "count")) == [3, 3, 3, 3, 8]


def test_classifiers_learn_the_cluster_label(
    spark, queries_registry, ensembles_asked_for
):
    input_dir = data_dir("sf0.01")
    pdf = to_pandas(training.train_on_cluster_label(spark, input_dir))
    segments = to_pandas(labels.cluster_proxy_target(spark, input_dir))[
        ["segment", "is_high_risk"]
    ]
    for _, predictions in pdf.groupby("model_name"):
        assert predictions[segments.columns].equals(segments)
        assert predictions.roc_auc.iloc[0] == pytest.approx(held_out_auc(predictions))
    assert pdf[pdf.is_best].model_name.nunique() == 1
    assert pdf[pdf.is_best].roc_auc.min() == pdf.roc_auc.max() > 0.68
    assert set(ensembles_asked_for) == {
        RandomForest(100, 30),
        BoostedTrees(100, 6, 0.3),
    }
    assert queries_registry.metrics.read().count() == 18


def test_retrain_and_serve_runs_cross_validation(
    spark, tmp_path, monkeypatch, ensembles_asked_for
):
    monkeypatch.setattr(scoring, "scratch_path", lambda *_: str(tmp_path))
    assert not scoring.retrain_and_serve(spark, data_dir("sf0.01")).isEmpty()
    assert len(ensembles_asked_for) == 12
    assert ModelRegistry(spark, f"{tmp_path}/registry").metrics.read().count() == 18


def test_non_convergence_is_logged(customers, monkeypatch, caplog):
    monkeypatch.setattr(classifiers, "MAX_NEWTON_FEATURES", 0)
    TrainingSet.prepare(customers, standard_features()).fit(Logistic(max_passes=2))
    assign_segments(customers, starts=1, max_passes=1)
    assert "logistic regression did not converge" in caplog.text
    assert "k-means did not converge" in caplog.text


def test_backtest_trains_before_cutoff_and_evaluates_after(spark, tmp_path):
    payments = read_payments(spark, data_dir("sf0.01"))
    cutoffs = [utc("2020-01-01"), utc("2024-07-01")]
    result = backtest(payments, cutoffs, str(tmp_path), RISK_RULE)

    before_cutoff = col("start_time") < cutoffs[1]
    train_pdf = to_pandas(
        build_labelled_customers(
            payments.where(before_cutoff), replace(RISK_RULE, as_of=cutoffs[1])
        )
    )
    train_pdf["probability"] = compute_reference_probabilities(
        train_pdf, np.full(len(train_pdf), True)
    )
    outcomes = to_pandas(
        payments.where(~before_cutoff).where(
            "amount is not null and default_flag in (0, 1)"
        )
    )
    eval_pdf = train_pdf.join(
        outcomes.default_flag.groupby("customer_id").mean() > 0.5, how="inner"
    )
    aucs = [
        pairwise_auc(eval_pdf.default_flag, eval_pdf[c])
        for c in ("is_high_risk", "probability")
    ]
    counts = (
        len(train_pdf),
        train_pdf.is_high_risk.sum(),
        len(eval_pdf),
        eval_pdf.default_flag.sum(),
    )
    no_history_row, actual = sorted(collect_rows(result))
    assert no_history_row == (cutoffs[0], 0, 0, 0, 0, None, None)
    assert actual[1:] == pytest.approx((*counts, *aucs), abs=0.001)
    assert spark.read.parquet(resolve_path(spark, str(tmp_path))).count() == len(
        train_pdf
    )


def test_reloaded_transaction_model_matches_reference(spark):
    input_dir = data_dir("sf0.01")
    labelled_df = read_payments(spark, input_dir).where("default_flag in (0, 1)")
    requests_df = scoring.parse_requests(spark, input_dir).where(
        "reject_reason is null"
    )
    requests_df = requests_df.withColumn(
        "start_time", parse_time(col("start_time_text"))
    )
    pdf = (
        labelled_df.unionByName(requests_df, allowMissingColumns=True)
        .toArrow()
        .to_pandas()
    )
    time_features = {
        f"transaction_{part}": part for part in ("hour", "day", "month", "weekday")
    }
    time = pdf.start_time.dt.tz_convert("UTC").dt
    pdf = pdf.assign(
        **{name: getattr(time, part) for name, part in time_features.items()}
    )
    pdf = pdf.fillna(dict.fromkeys(CATEGORY_COLUMNS, "missing"))
    pdf["is_high_risk"] = (pdf.default_flag == 1).astype(int)
    numeric = ["amount", "txn_value", *time_features]
    pdf["risk_probability"] = compute_reference_probabilities(
        pdf, pdf.request_id.isna(), numeric
    )

    output_columns = ["request_id", *time_features, "risk_probability"]
    expected = pdf[output_columns].dropna(subset="request_id").sort_values("request_id")
    responses = scoring.serve_transaction_model(spark, input_dir).orderBy("request_id")[
        output_columns
    ]
    np.testing.assert_allclose(responses.toArrow().to_pandas(), expected, atol=0.001)


@pytest.mark.parametrize(
    "classifier", [Logistic(), RandomForest(), BoostedTrees()], ids=repr
)
def test_classes_have_equal_total_weight(classifier):
    counts = ClassCounts(30, 10)
    negative_weight, positive_weight = (
        counts[n] * classifier.class_weight(counts, n) for n in (0, 1)
    )
    assert negative_weight == pytest.approx(positive_weight)


@pytest.mark.slow
def test_full_comparison_on_sample_tables(spark):
    results = training.train_and_compare_models(spark, data_dir("sf0.01")).collect()
    assert len(results) == 3
    for row in results:
        assert min(row.cv_mean_auc, row.roc_auc) > AUC_FLOORS[row.model_name]
        assert row.f1 == pytest.approx(2 / (1 / row.precision + 1 / row.recall))
        assert row.is_best == (row is max(results, key=lambda result: result.roc_auc))


@pytest.mark.slow
def test_full_grid_search_on_sample_tables(spark):
    results = sorted(
        collect_rows(training.tune_hyperparameters(spark, data_dir("sf0.01")))
    )
    assert [row[:3] for row in results] == [
        (1, 5, 0.1),
        (2, 5, 0.3),
        (3, 6, 0.1),
        (4, 6, 0.3),
    ]
    assert [auc > 0.82 for *_, auc, best in results if best] == [True]


@pytest.mark.slow
def test_retrain_and_serve_scores_every_valid_request(spark):
    responses = scoring.retrain_and_serve(spark, data_dir("sf0.01"))
    valid_df = responses.where(
        "(risk_category = 'high') = (risk_probability between 0.5 and 1)"
    )
    expected = scoring.score_batch(spark, data_dir("sf0.01"))
    assert_rows_equal(
        *(df.select("request_id", "customer_id") for df in (valid_df, expected))
    )


@pytest.mark.parametrize(
    "areas, winners",
    [([0.7, 0.9, 0.9], [1]), ([None, 0.2], [1]), ([0.0, None], [])],
    ids=str,
)
def test_is_best_selects_first_candidate_with_highest_positive_auc(
    spark, areas, winners
):
    candidates = table(spark, enumerate(areas), "candidate_no int, area double")
    best_df = candidates.withColumn("best", is_best("area")).where("best")
    assert collect_column(best_df, "candidate_no") == winners


def test_not_trainable_error_reports_failed_check(customers, registry):
    single_class_df = customers.where("is_high_risk = 1")
    with pytest.raises(NotTrainableError, match="fewer than two classes"):
        train.train_model(single_class_df, Logistic(), standard_features(), registry)
    null_feature_df = customers.withColumn("value_std", lit(None).cast("double"))
    with pytest.raises(
        NotTrainableError, match="no customer has a value for value_std"
    ):
        require_trainable(null_feature_df, NUMERIC_FEATURES)
