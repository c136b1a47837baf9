"""Test the tree ensembles used for large training sets against MLlib on the same data."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector

from riskloom.models import classifiers
from riskloom.models.classifiers import BoostedTrees, Logistic, RandomForest
from riskloom.models.fitting import standard_features, with_probability
from riskloom.models.registry import ModelRegistry
from riskloom.models.trees import binning, boosting, forest, models
from riskloom.models.trees.tree import LEAF, unpack
from riskloom.models.validation import build_boosting_grid, tune_boosted_trees
from riskloom.operators.splits import ClassCounts, SplitPlan
from riskloom.plans import serve, train
from riskloom.plans.prepare import build_labelled_customers
from riskloom.queries import scoring
from riskloom.queries.inputs import RISK_RULE, read_payments
from riskloom.schema import LABEL
from riskloom.sources.tables import read_table
from riskloom.storage.scratch import materialize
from tests.odd_tables import write_learnable_payments
from tests.support import (
    assert_rows_equal,
    collect_column,
    data_dir,
    pairwise_auc,
    collect_rows,
    table,
)


@pytest.fixture(autouse=True)
def all_sets_are_large(monkeypatch) -> None:
    monkeypatch.setattr(classifiers, "MAX_MLLIB_TREE_ROWS", 0)


@pytest.fixture(scope="module")
def examples(spark):
    """Three low-cardinality numeric features, a constant and a one-hot category, with many duplicates."""
    rng, num_rows = np.random.default_rng(1), 4000
    numeric = rng.integers(-5, 6, (num_rows, 3))
    category = rng.integers(4, size=num_rows)
    log_odds = numeric[:, 0] * numeric[:, 1] / 6 + numeric[:, 2] / 2 + category - 3
    labels = (rng.logistic(size=num_rows) < log_odds).astype(int)
    vectors = np.column_stack([numeric, np.full(num_rows, 7), np.eye(4)[category]])
    rows = zip(range(num_rows), vectors.tolist(), labels.tolist())
    df = table(spark, rows, f"id int, features array<double>, {LABEL} int")
    return materialize(
        df.withColumn("features", array_to_vector("features")).repartition(3)
    )


def predict_probabilities(model, df) -> np.ndarray:
    return np.array(
        [
            p
            for _, p in sorted(
                collect_rows(with_probability(model, df, "p")["id", "p"])
            )
        ]
    )


def auc(model, df) -> float:
    scored = with_probability(model, df, "p")[LABEL, "p"].toArrow().to_pandas()
    return pairwise_auc(scored[LABEL], scored.p)


def test_binning_is_equal_frequency_and_preserves_row_count(spark):
    df = spark.range(0, 64_000, numPartitions=4).selectExpr(
        "array(exp(id * 7919 % 64000 / 5000), 0) as features", f"int(id % 2) as {LABEL}"
    )
    df = df.withColumn("features", array_to_vector("features"))
    binned = binning.bin_examples(df, ClassCounts(32_000, 32_000), [1.0, 1.0])
    row_counts = np.concatenate([cells.rows for _, cells in binned.blocks.collect()])
    assert binned.cut_counts.tolist() == [31, 0] and row_counts.sum() == 64_000
    np.testing.assert_allclose(row_counts, 1000, rtol=0.05)


def test_large_forest_is_stored_as_table_and_matches_mllib_auc(examples, monkeypatch):
    monkeypatch.setattr(forest, "PART_BYTES", 2000)
    monkeypatch.setattr(models, "_SCORED_BYTES", 3000)
    train_df = examples.where("id < 3000")
    test_df = examples.where("id >= 3000")
    model = RandomForest(30).fit(train_df, ClassCounts.of(train_df))
    mllib_model = RandomForestClassifier(
        numTrees=30, maxDepth=30, labelCol=LABEL, seed=1
    ).fit(train_df)
    assert RandomForest().max_rows is None and model.parts.count() > 5 * 30
    assert auc(model, test_df) == pytest.approx(auc(mllib_model, test_df), abs=0.02)
    num_splits = sum(
        np.sum(unpack(part)[1] != LEAF) for part in collect_column(model.parts, "part")
    )
    assert 2 * num_splits >= mllib_model.totalNumNodes


def test_each_row_gets_one_vote_from_every_tree(examples, monkeypatch):
    monkeypatch.setattr(forest, "PART_BYTES", 40)
    df = examples.selectExpr(
        "id", "array(id % 30, id % 7) as v", f"int(id % 30 % 4 = 1) {LABEL}"
    )
    df = df.withColumn("features", array_to_vector("v"))
    model = RandomForest(5).fit(df, ClassCounts.of(df))
    assert predict_probabilities(model, df).tolist() == [
        n % 30 % 4 == 1 for n in range(4000)
    ]


def test_large_forest_is_reproducible_and_preserves_scores_after_reload(
    examples, tmp_path
):
    counts = ClassCounts.of(examples)
    path = str(tmp_path / "model")
    PipelineModel([RandomForest(4).fit(examples.repartition(5), counts)]).save(path)
    expected = predict_probabilities(RandomForest(4).fit(examples, counts), examples)
    np.testing.assert_array_equal(
        predict_probabilities(PipelineModel.load(path), examples), expected
    )


def test_large_forest_scores_streaming_dataframe(spark, examples, tmp_path):
    model = RandomForest(3).fit(examples, ClassCounts.of(examples))
    path = str(tmp_path / "rows")
    examples.write.parquet(path)
    scored = with_probability(
        model, spark.readStream.schema(examples.schema).parquet(path), "p"
    )
    writer = scored["id", "p"].writeStream.format("memory").queryName("forest_scores")
    writer.trigger(availableNow=True).start().awaitTermination()
    assert_rows_equal(
        spark.table("forest_scores"), with_probability(model, examples, "p")["id", "p"]
    )


@pytest.fixture(scope="module")
def transactions(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("learnable")
    write_learnable_payments(input_dir)
    return read_payments(spark, str(input_dir))


@pytest.fixture
def boosting_passes(monkeypatch) -> list[int]:
    """Record how many fits share each pass over the data."""
    fits_per_pass = []
    original_total = boosting._total

    def spy_total(histograms):
        fits_per_pass.append(len(totals := original_total(histograms)))
        return totals

    monkeypatch.setattr(boosting, "_total", spy_total)
    return fits_per_pass


def test_batched_boosting_matches_mllib(examples, monkeypatch):
    monkeypatch.setattr(boosting, "_ROUNDS_PER_CHECKPOINT", 2)
    subset_df = examples.where("id % 2 = 0")
    configs = [
        BoostedTrees(6, 3, 0.3),
        BoostedTrees(3, 2, 0.1),
        BoostedTrees(4, 3, 0.2),
    ]
    fits = [
        (config, df, ClassCounts.of(df))
        for config, df in zip(configs, [examples, subset_df, subset_df])
    ]
    for (config, df, counts), model in zip(fits, classifiers.boost_together(fits)):
        weighted_df = df.selectExpr(
            "*", f"if({LABEL} = 1, {counts.boosting_weight(1)}D, 1) as w"
        )
        params = {
            "maxIter": config.trees,
            "maxDepth": config.max_depth,
            "stepSize": config.learning_rate,
        }
        mllib_model = GBTClassifier(**params, labelCol=LABEL, weightCol="w").fit(
            weighted_df
        )
        assert len(model.trees) == config.trees
        np.testing.assert_allclose(
            *(predict_probabilities(m, df) for m in (model, mllib_model)), atol=1e-8
        )


def test_grid_search_fits_share_data_passes(transactions, boosting_passes):
    features = standard_features()
    plan = SplitPlan(folds=2)
    split = train.split_for_training(
        build_labelled_customers(transactions, RISK_RULE), features, plan
    )
    results = tune_boosted_trees(
        split, features, 2, build_boosting_grid((2, 3), trees=2)
    )
    assert max(collect_column(results, "cv_mean_auc")) > 0.82
    assert boosting_passes == [8, 8, 4] * 2


def test_grid_search_on_large_dataset_refits_and_saves_best_model(
    spark, transactions, tmp_path, boosting_passes
):
    registry = ModelRegistry(spark, str(tmp_path))
    grid = build_boosting_grid((3,), trees=2)
    experiment = train.Experiment("tuned", grid, split=SplitPlan(folds=2))
    best_run = train.tune_and_train(
        transactions, registry, RISK_RULE, experiment
    ).winner
    assert boosting_passes == [4] * 6 + [1] * 6
    scored = registry.load_run(best_run.model.version).score(
        build_labelled_customers(transactions, RISK_RULE)
    )
    expected = collect_rows(best_run.predictions["customer_id", "probability"])
    assert_rows_equal(scored["customer_id", "risk_probability"], expected)


def test_comparison_shares_boosting_passes_between_folds_and_final_model(
    spark, transactions, tmp_path, boosting_passes
):
    registry = ModelRegistry(spark, str(tmp_path))
    candidates = [Logistic(), BoostedTrees(2, 3)]
    experiment = train.Experiment("large", candidates, split=SplitPlan(folds=2))
    results = train.train_and_compare(
        transactions, registry, RISK_RULE, experiment
    ).results
    assert boosting_passes == [3] * 6
    boosted = results.where("model_name = 'boosted_trees'").first()
    assert min(boosted.cv_mean_auc, boosted.roc_auc) > 0.82


def test_large_ensembles_predict_cluster_label_for_all_customers(
    spark, transactions, tmp_path
):
    registry = ModelRegistry(spark, str(tmp_path))
    candidates = [RandomForest(4), BoostedTrees(2)]
    experiment = train.Experiment("segments", candidates, cross_validation=False)
    trained = train.train_on_segments(
        transactions, registry, RISK_RULE.as_of, experiment
    )
    valid_counts = (
        trained.predictions.where("probability between 0 and 1")
        .groupBy("run_id")
        .count()
    )
    assert (
        collect_column(valid_counts, "count")
        == [build_labelled_customers(transactions, RISK_RULE).count()] * 2
    )


def test_retrain_and_serve_loads_forest_from_stored_table(spark, tmp_path):
    input_dir = data_dir("sf0.01")
    inputs = [
        read_table(spark, input_dir, name)
        for name in ("export_lines", "score_requests")
    ]
    experiment = train.Experiment("forest", [RandomForest(4)], cross_validation=False)
    responses = serve.retrain_and_serve(
        *inputs, str(tmp_path), RISK_RULE, experiment
    ).accepted()
    production_model = (
        ModelRegistry(spark, f"{tmp_path}/registry").load().stages.stages[-1]
    )
    assert production_model.parts.inputFiles()
    valid_df = responses.where("risk_probability between 0 and 1").select("request_id")
    assert_rows_equal(
        valid_df, scoring.score_batch(spark, input_dir).select("request_id")
    )
