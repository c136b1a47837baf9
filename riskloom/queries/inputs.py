"""Shared query inputs and settings."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.cleaning import drop_incomplete, normalize
from riskloom.operators.labels import RiskRule, risk_labels
from riskloom.sources.tables import read_table

REPORTING_DATE = datetime(2025, 1, 1, tzinfo=UTC)
RISK_RULE = RiskRule(REPORTING_DATE)


def read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed transaction log, replacing non-finite numbers with nulls."""
    return normalize(read_table(spark, data_dir, "payments"))


def build_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer RFM measures and training labels, excluding incomplete transactions."""
    return risk_labels(drop_incomplete(read_payments(spark, data_dir)), RISK_RULE)
