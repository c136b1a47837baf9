"""Tests for evaluation metrics against hand-computed values and a pairwise AUC reference."""

import numpy as np
import pytest

from riskloom.operators import metrics
from riskloom.queries import evaluation
from tests.support import assert_rows_equal, pairwise_auc, collect_rows, table

SCHEMA = "run string, outcome int, score double"


def test_metrics_match_hand_computed_values(spark):
    rows = [(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.5), (0, 0.7), (1, 0.9)]
    metrics_df = metrics.evaluate(
        table(spark, [("r", *row) for row in rows], SCHEMA), ["run"]
    )
    assert_rows_equal(
        metrics_df.select(*metrics.METRICS), [(0.5, 0.5, 1 / 3, 0.4, 6.5 / 9)]
    )


def test_auc_matches_pairwise_reference_across_score_distributions(spark):
    rng = np.random.default_rng(3)
    outcome = (rng.random(9000) < 0.3).astype(int)
    signal = rng.normal(outcome)
    runs = {
        "plain": (outcome, signal),
        "crowded": (
            outcome,
            np.where(rng.random(9000) < 0.01, 1.0, 0.5 + signal * 1e-12),
        ),
        "tied": (outcome, signal.round()),
        "constant": (outcome, np.full(9000, 0.5)),
        "rare": ((np.arange(9000) < 3).astype(int), signal),
    }
    rows = [(name, *row) for name, columns in runs.items() for row in zip(*columns)]
    scores_df = table(spark, rows, SCHEMA)
    expected = {name: pairwise_auc(*columns) for name, columns in runs.items()}
    exact_df = metrics.evaluate(scores_df, ["run"]).select("run", "roc_auc")
    approx_df = metrics.approx_roc_auc(scores_df, ["run"]).select("run", "auc_estimate")
    assert dict(collect_rows(exact_df)) == pytest.approx(expected, abs=1e-12)
    assert dict(collect_rows(approx_df)) == pytest.approx(expected, abs=0.0015)


def test_approx_auc_is_close_with_exact_class_counts_on_edge_cases(spark, odd_dir):
    exact_rows = sorted(collect_rows(evaluation.roc_auc(spark, odd_dir)))
    approx_rows = sorted(collect_rows(evaluation.approx_roc_auc(spark, odd_dir)))
    assert approx_rows == [pytest.approx(row, abs=0.0015) for row in exact_rows]
