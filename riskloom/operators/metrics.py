"""Binary classification metrics for multiple runs at once.

The input has one row per prediction: the ``group_cols`` that identify a run, the ``score``
(the probability of class 1) and the observed ``outcome``. Rows without a finite score, or with an
outcome other than 0 or 1, are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    percentile_approx,
    posexplode,
    struct,
    try_divide,
    when,
)

from riskloom.functions.numbers import finite_or_null, ratio_or_zero, sum_or_zero
from riskloom.functions.risk import predicts_positive, risk_category
from riskloom.operators.ranking import with_running_totals

METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc")


def classification_metrics(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix, accuracy, and positive-class precision, recall and F1."""
    return _with_rates(
        _to_outcome_counts(scores, group_cols)
        .groupBy(*group_cols)
        .agg(*_confusion_counts())
    )


def evaluate(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute :func:`classification_metrics`, class sizes and exact ROC AUC in a single scan.

    The AUC is the share of correctly ranked (positive, negative) pairs, with ties counting as
    half. Pairs are counted from running totals over the distinct scores rather than enumerated.
    """
    ranked_df = with_running_totals(
        _aggregate_by_score(_to_outcome_counts(scores, group_cols), group_cols),
        group_cols,
        ["score"],
        ["negatives"],
    )
    totals = ranked_df.groupBy(*group_cols).agg(
        *_class_count_aggregates(), *_confusion_counts(), _auc().alias("roc_auc")
    )
    return _with_rates(totals)


def approx_roc_auc(
    scores: DataFrame, group_cols: Sequence[str], num_points: int = 1000
) -> DataFrame:
    """Compute class sizes and estimate the ROC AUC to within ``1.5 / num_points``.

    Each class is summarized by ``num_points`` evenly spaced quantiles from a sketch, so no scores
    are shuffled. The error in its CDF is at most 0.5 / num_points from the spacing plus
    0.25 / num_points from the sketch, regardless of the score distribution or ties.
    """
    fractions = expr(
        f"array({', '.join(f'{(n + 0.5) / num_points}D' for n in range(num_points))})"
    )
    sketches = (
        _to_outcome_counts(scores, group_cols)
        .groupBy(*group_cols, "positives", "negatives")
        .agg(
            count("*").alias("size"),
            percentile_approx("score", fractions, 4 * num_points).alias("quantiles"),
        )
        .select("*", posexplode("quantiles").alias("point", "score"))
    )
    size_at_first_point = when(col("point") == 0, col("size")).otherwise(0)
    class_sizes = [
        F.sum(size_at_first_point * col(c)).alias(f"all_{c}")
        for c in ("positives", "negatives")
    ]
    # Each window partition holds at most two rows per quantile point.
    cumulative_negatives = F.sum("negatives").over(
        Window.partitionBy(*group_cols).orderBy("score")
    )
    return (
        _aggregate_by_score(sketches, group_cols, *class_sizes)
        .withColumn("negatives_before", cumulative_negatives - col("negatives"))
        .groupBy(*group_cols)
        .agg(
            F.sum("all_positives").alias("positives"),
            F.sum("all_negatives").alias("negatives"),
            _auc().alias("auc_estimate"),
        )
    )


def select_best_runs(runs: DataFrame, evaluations: DataFrame) -> DataFrame:
    """Select the run with the highest ROC AUC above 0 per experiment, or the earliest if tied."""
    auc = col("roc_auc")
    sort_key = struct(-auc, "started_at", "run_id", "model_name", auc)
    return (
        runs.join(evaluations.select("run_id", auc), "run_id", "left")
        .groupBy("experiment")
        .agg(
            count(auc).alias("candidate_count"),
            F.min(when(auc > 0, sort_key)).alias("top"),
        )
        .select(
            "experiment",
            "candidate_count",
            "top.run_id",
            "top.model_name",
            "top.roc_auc",
        )
    )


def category_outcomes(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compare predicted and observed risk for each risk category used in serving.

    Rows with an unknown outcome still contribute to ``row_count`` and ``mean_score``.
    """
    known_outcome = when(col("outcome").isin(0, 1), col("outcome"))
    return (
        _filter_finite_scores(scores)
        .groupBy(*group_cols, risk_category(col("score")).alias("risk_category"))
        .agg(
            count("*").alias("row_count"),
            avg("score").alias("mean_score"),
            count(known_outcome).alias("known_count"),
            avg(known_outcome).alias("observed_rate"),
        )
    )


def _filter_finite_scores(scores: DataFrame) -> DataFrame:
    return scores.filter(finite_or_null(col("score")).isNotNull())


def _to_outcome_counts(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Keep valid predictions and one-hot encode the outcome as ``positives`` and ``negatives``."""
    outcome = col("outcome")
    return (
        _filter_finite_scores(scores)
        .filter(outcome.isin(0, 1))
        .select(
            *group_cols,
            "score",
            outcome.alias("positives"),
            (1 - outcome).alias("negatives"),
        )
    )


def _class_count_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("positives", "negatives")]


def _aggregate_by_score(
    outcomes: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    return outcomes.groupBy(*group_cols, "score").agg(
        *_class_count_aggregates(), *extra_aggs
    )


def _confusion_counts() -> list[Column]:
    predicted_positive = predicts_positive(col("score"))
    positives = col("positives")
    negatives = col("negatives")
    return [
        sum_or_zero(when(predicted_positive, positives)).alias("true_pos"),
        sum_or_zero(when(predicted_positive, negatives)).alias("false_pos"),
        sum_or_zero(when(~predicted_positive, positives)).alias("false_neg"),
        sum_or_zero(when(~predicted_positive, negatives)).alias("true_neg"),
    ]


def _with_rates(counts: DataFrame) -> DataFrame:
    tp, fp, fn, tn = map(col, ("true_pos", "false_pos", "false_neg", "true_neg"))
    return counts.withColumns(
        {
            "accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn),
            "precision": ratio_or_zero(tp, tp + fp),
            "recall": ratio_or_zero(tp, tp + fn),
            "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        }
    )


def _auc() -> Column:
    # Decimals keep pair counts exact beyond the range of a bigint, so equal runs tie exactly.
    positives = col("positives").cast("decimal(18, 0)")
    twice_negatives_below = (2 * col("negatives_before") + col("negatives")).cast(
        "decimal(18, 0)"
    )
    pair_count = F.sum("positives").cast("double") * F.sum("negatives")
    return try_divide(
        F.sum(positives * twice_negatives_below).cast("double"), 2 * pair_count
    )
