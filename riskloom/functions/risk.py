"""Column expressions that convert counts to log-odds and probabilities to decisions."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import exp, log, when

DECISION_THRESHOLD = 0.5


def risk_category(probability: Column) -> Column:
    """Return the category used in serving: 'high' at or above the threshold, otherwise 'low'."""
    return when(probability >= DECISION_THRESHOLD, "high").otherwise("low")


def predicts_positive(probability: Column) -> Column:
    """Return the prediction used in evaluation. Unlike in serving, the threshold is exclusive."""
    return probability > DECISION_THRESHOLD


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def weight_of_evidence(
    event_count: Column, row_count: Column, smoothing: float = 0.0
) -> Column:
    """Return the log-odds against the event: positive for low-risk groups, negative for high-risk.

    A single-class group gets an infinite weight unless ``smoothing`` is added to both counts.
    """
    bad = event_count + smoothing
    good = row_count - event_count + smoothing
    return (
        when(bad == 0, math.inf).when(good == 0, -math.inf).otherwise(log(good / bad))
    )
