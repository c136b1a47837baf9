"""Tests for fitted feature transformers: output values, feature vectors and persistence."""

import logging
import math

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array

from riskloom.errors import MissingColumnsError
from riskloom.features.categorical import CategoryEncoder
from riskloom.features.numeric import Standardizer
from riskloom.features.preprocessor import Preprocessor
from riskloom.features.selection import anova_scores
from riskloom.features.woe import WoeEncoder, information_value, fit_monotonic_bins
from riskloom.plans.prepare import build_training_table
from riskloom.queries.inputs import RISK_RULE
from tests.support import (
    assert_rows_equal,
    collect_column,
    make_payment,
    create_payments_df,
    collect_rows,
    table,
)

SCHEMA = "id int, amount double, kind string, is_high_risk int"


@pytest.fixture
def fitted_on(spark):
    rows = [
        (1, 100, "A", 0),
        (2, 200, "B", 1),
        (3, None, "A", 0),
        (4, 400, None, 1),
        (5, 500, "B", 0),
    ]
    return table(spark, rows, SCHEMA)


@pytest.fixture
def new_rows(spark):
    return table(
        spark, [(1, 400, "B", 0), (2, None, "unseen", 0), (3, 300, None, 0)], SCHEMA
    )


def vectors(df) -> np.ndarray:
    return np.array(
        collect_column(
            df.orderBy("id").select(vector_to_array("features").alias("v")), "v"
        )
    )


def names(model) -> list[str]:
    indices, feature_names = zip(*sorted(collect_rows(model.feature_names())))
    assert indices == tuple(range(model.vector_size))
    return list(feature_names)


def test_vector_contains_scaled_numeric_then_one_hot_features(fitted_on, new_rows):
    model = Preprocessor(["amount"], ["kind"]).fit(fitted_on)
    assert names(model) == ["amount", "kind=A", "kind=B", "kind=missing"]
    expected = [[0.5**0.5, 0, 1, 0], [0, 0, 0, 0], [0, 0, 0, 1]]
    np.testing.assert_allclose(vectors(model.transform(new_rows)), expected, atol=1e-12)


def test_all_null_numeric_column_keeps_its_vector_index(fitted_on, new_rows):
    model = Preprocessor(["amount"], ["kind"]).fit(fitted_on.filter("amount is null"))
    transformed_df = model.transform(new_rows)
    assert collect_column(transformed_df, "amount_scaled") == [None] * 3
    np.testing.assert_equal(vectors(transformed_df), [[math.nan, 0]] * 3)


def test_feature_selection_keeps_top_k_in_vector_order(fitted_on, new_rows):
    model = Preprocessor(["amount"], ["kind"], keep_best=2).fit(fitted_on)
    assert names(model) == ["kind=A", "kind=missing"]
    assert vectors(model.transform(new_rows)).tolist() == [[0, 0], [0, 0], [0, 1]]


def test_f_score_is_null_for_single_class_or_zero_within_class_variance(
    spark, fitted_on
):
    zero_variance_df = table(
        spark, [(n, 0.1 * (1 + n % 2), "A", n % 2) for n in range(30)], SCHEMA
    )
    for df in (zero_variance_df, fitted_on.filter("is_high_risk = 0")):
        assert set(
            collect_column(anova_scores(df, ["amount"], ["kind"]), "f_score")
        ) == {None}


def test_stages_save_and_load_inside_a_pipeline(fitted_on, new_rows, tmp_path):
    stages = [WoeEncoder(["kind"], "is_high_risk"), Preprocessor(["amount"], ["kind"])]
    model = Pipeline(stages=stages).fit(fitted_on)
    model.save(str(tmp_path / "model"))
    expected = model.transform(new_rows)
    actual = PipelineModel.load(str(tmp_path / "model")).transform(new_rows)
    assert_rows_equal(actual.drop("features"), expected.drop("features"))
    np.testing.assert_equal(vectors(actual), vectors(expected))


def test_constant_column_scales_to_zero_despite_rounding(spark):
    constant_df = spark.range(1000, numPartitions=7).selectExpr(
        "0.1D * (id + 1) / (id + 1) as x"
    )
    scaled_df = Standardizer(["x"]).fit(constant_df).transform(constant_df)
    assert collect_column(scaled_df, "x_scaled") == pytest.approx([0] * 1000, abs=1e-12)


def test_large_vocabulary_is_indexed_in_code_point_order(spark, as_if_large):
    words = ["", "🚜", "ｚ", *(f"w{n}" for n in range(60))]
    df = table(spark, [(word,) for word in words * 2], "word string")
    indexed_df = CategoryEncoder(["word"]).fit(df).transform(df).distinct()
    assert_rows_equal(indexed_df, [(word, n) for n, word in enumerate(sorted(words))])


def test_indicator_names_match_one_hot_order(fitted_on, new_rows):
    encoder = CategoryEncoder(["kind", "is_high_risk"]).fit(fitted_on)
    expected = ["kind=A", "kind=B", "kind=missing", "is_high_risk=0", "is_high_risk=1"]
    assert_rows_equal(encoder.indicator_names(), enumerate(expected))
    indicators = encoder.transform(new_rows).select("id", encoder.indicators("kind"))
    assert_rows_equal(indicators, [(1, [0, 1, 0]), (2, [0, 0, 0]), (3, [0, 0, 1])])


def test_woe_encodes_any_type_and_maps_unseen_values_to_zero(fitted_on, new_rows):
    encoded_df = (
        WoeEncoder(["kind", "amount"], "is_high_risk")
        .fit(fitted_on)
        .transform(new_rows)
    )
    expected = [(1, 0.0, -math.inf), (2, 0.0, 0.0), (3, 0.0, 0.0)]
    assert_rows_equal(encoded_df.select("id", "kind_woe", "amount_woe"), expected)


def test_woe_requires_target_column(fitted_on):
    with pytest.raises(ValueError, match="target"):
        WoeEncoder(["kind"]).fit(fitted_on)


def test_bins_are_coarsened_until_event_rate_is_monotonic(spark):
    rows = [
        (n, 9.0 if n == 0 else None, flag) for n, flag in enumerate([0, 1, 0, 0, 1, 1])
    ]
    df = table(spark, rows, "x int, single double, flag int")
    bins = fit_monotonic_bins(df, ["x", "single"], "flag", max_bins=6).drop("woe")
    expected = [("x", 0, 2, 0.0, 2.0, 3, 1 / 3), ("x", 1, 2, 3.0, 5.0, 3, 2 / 3)]
    assert_rows_equal(bins, [*expected, ("single", 0, 6, 9.0, 9.0, 1, 0.0)])


def test_training_table_logs_dropped_rows_shape_and_class_balance(spark, caplog):
    caplog.set_level(logging.INFO, "riskloom")
    payments = create_payments_df(
        spark,
        [*[make_payment("loyal")] * 5, make_payment("new"), make_payment("new", None)],
    )
    build_training_table(payments, RISK_RULE)
    for message in (
        "dropped 1 rows",
        "2 customers, of whom 50.0% are high-risk",
        "8 features",
    ):
        assert message in caplog.text
    with pytest.raises(MissingColumnsError, match="channel_id"):
        build_training_table(payments.drop("channel_id"), RISK_RULE)


def test_high_cardinality_noise_has_zero_out_of_fold_information_value(spark):
    df = spark.range(20_000).selectExpr(
        "id",
        "id % 2000 as account",
        "int(rand(1) < 0.3) as y",
        "if(rand(2) < 0.1, y, 2) as hint",
    )
    ranked_df = information_value(df, ["account", "hint"], "y", fold_key="id")
    hint, account = ranked_df.orderBy("feature_rank").collect()
    assert account.feature == "account" and account.information_value > 0.3
    assert account.out_of_fold_value == 0 and hint.out_of_fold_value > 0.3
