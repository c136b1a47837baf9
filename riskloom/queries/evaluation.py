"""Queries that evaluate previous model runs on their backtest predictions."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.models.registry import ModelRegistry
from riskloom.operators import metrics
from riskloom.queries import sql_fragments as sql
from riskloom.sources.tables import read_table
from riskloom.storage.scratch import scratch_path

_RUN_KEYS = ["run_id"]

_EVALUATION_CTES = """usable AS (
    SELECT * FROM backtest_scores WHERE outcome IN (0, 1) AND isfinite(score)),
rates AS (
    SELECT run_id,
           count(*) FILTER (score > 0.5 AND outcome = 1) AS true_pos,
           count(*) FILTER (score > 0.5 AND outcome = 0) AS false_pos,
           count(*) FILTER (score <= 0.5 AND outcome = 1) AS false_neg,
           count(*) FILTER (score <= 0.5 AND outcome = 0) AS true_neg,
           (true_pos + true_neg) / count(*) AS accuracy,
           true_pos / greatest(true_pos + false_pos, 1) AS "precision",
           true_pos / greatest(true_pos + false_neg, 1) AS recall,
           2 * true_pos / greatest(2 * true_pos + false_pos + false_neg, 1) AS f1
    FROM usable GROUP BY run_id),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY run_id ORDER BY score)
              + (count(*) OVER (PARTITION BY run_id, score) - 1) / 2 AS mid_rank
    FROM usable),
areas AS (
    SELECT run_id, count(*) FILTER (outcome = 1) AS positives,
           count(*) FILTER (outcome = 0) AS negatives,
           (sum(mid_rank * outcome) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS roc_auc
    FROM ranked GROUP BY run_id)"""


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts, accuracy, precision, recall and F1 for each run."""
    return metrics.classification_metrics(
        read_table(spark, data_dir, "backtest_scores"), _RUN_KEYS
    )


CONFUSION_METRICS_SQL = f"WITH {_EVALUATION_CTES} SELECT * FROM rates"


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve for each run."""
    return _evaluate_runs(spark, data_dir).select(
        "run_id", "positives", "negatives", "roc_auc"
    )


ROC_AUC_SQL = f"WITH {_EVALUATION_CTES} SELECT * FROM areas"


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each run's ROC AUC to within 0.0015 without ranking the scores."""
    return metrics.approx_roc_auc(
        read_table(spark, data_dir, "backtest_scores"), _RUN_KEYS
    )


def run_metrics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record metrics for every known run and return the stored metrics table."""
    runs = read_table(spark, data_dir, "model_runs").join(
        _evaluate_runs(spark, data_dir), "run_id"
    )
    registry = ModelRegistry(spark, scratch_path(spark, "registry"))
    registry.record_metrics(runs, metrics.METRICS)
    return registry.metrics.read()


RUN_METRICS_SQL = f"WITH {_EVALUATION_CTES} " + sql.expand_template(
    """SELECT run_id, '@' AS metric, experiment, model_name, "@" AS metric_value
       FROM model_runs JOIN rates USING (run_id) JOIN areas USING (run_id)""",
    metrics.METRICS,
)


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the run with the highest ROC AUC in each experiment."""
    runs = read_table(spark, data_dir, "model_runs")
    return metrics.select_best_runs(runs, _evaluate_runs(spark, data_dir))


BEST_RUNS_SQL = f"""
WITH {_EVALUATION_CTES},
runs AS (SELECT * FROM model_runs LEFT JOIN areas USING (run_id))
SELECT experiment, candidate_count, run_id, model_name, roc_auc
FROM (SELECT experiment, count(roc_auc) AS candidate_count FROM runs GROUP BY experiment)
LEFT JOIN (
    SELECT DISTINCT ON (experiment) * FROM runs WHERE roc_auc > 0
    ORDER BY experiment, roc_auc DESC, started_at, run_id
) USING (experiment)
"""


def risk_category_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed risk in each run's high- and low-risk categories."""
    return metrics.category_outcomes(
        read_table(spark, data_dir, "backtest_scores"), _RUN_KEYS
    )


CATEGORY_OUTCOMES_SQL = """
SELECT run_id, if(score >= 0.5, 'high', 'low') AS risk_category, count(*) AS row_count,
       avg(score) AS mean_score, count(*) FILTER (outcome IN (0, 1)) AS known_count,
       avg(outcome) FILTER (outcome IN (0, 1)) AS observed_rate
FROM backtest_scores WHERE isfinite(score) GROUP BY ALL
"""


def _evaluate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.evaluate(read_table(spark, data_dir, "backtest_scores"), _RUN_KEYS)
