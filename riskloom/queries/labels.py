"""Queries that label customers as high-risk and analyse the labels."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from riskloom.models.segments import assign_segments, profile_segments
from riskloom.operators import labels
from riskloom.operators.cleaning import drop_incomplete
from riskloom.plans.label import label_by_segment, label_feed
from riskloom.queries import sql_fragments as sql
from riskloom.queries.inputs import (
    REPORTING_DATE,
    RISK_RULE,
    read_payments,
    build_training_labels,
)
from riskloom.schema import CUSTOMER_MEASURES, LABEL
from riskloom.sources.tables import read_table
from riskloom.storage.scratch import materialize, scratch_path

HISTORY_DATES = [
    *(datetime(2024, month, 1, tzinfo=UTC) for month in range(2, 13)),
    REPORTING_DATE,
]


def rfm_risk_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return RFM metrics and the rule-based label for each customer in the transaction log."""
    labelled_df = labels.risk_labels(read_payments(spark, data_dir), RISK_RULE)
    return labelled_df.select("customer_id", *CUSTOMER_MEASURES, LABEL)


RULE_LABELS_SQL = f"WITH {sql.TRANSACTIONS_CTE} SELECT * EXCLUDE (last_time) FROM ({sql.rule_labels('tx')})"


def generate_proxy_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return RFM metrics and the rule-based label for each customer in the raw text feed."""
    labelled_df = label_feed(read_table(spark, data_dir, "raw_payments"), RISK_RULE)
    return labelled_df.select("customer_id", *CUSTOMER_MEASURES, LABEL)


FEED_LABELS_SQL = f"""
WITH {sql.FEED_CTE}
SELECT * EXCLUDE (last_time) FROM ({sql.rule_labels("feed")}) WHERE customer_id <> ''
"""


def default_rate_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return RFM metrics and default rate per customer, labelling rates above 0.5 high-risk."""
    return labels.default_rate_labels(read_payments(spark, data_dir), REPORTING_DATE)


DEFAULT_LABELS_SQL = f"""
WITH {sql.TRANSACTIONS_CTE}
SELECT customer_id, {sql.days_between("max(start_time)", sql.AS_OF)} AS recency,
       count(transaction_id) AS frequency, coalesce(sum(amount), 0) AS monetary_sum,
       avg(amount) AS monetary_mean, avg(default_flag) AS default_rate,
       if(default_rate > 0.5, 1, 0) AS is_high_risk
FROM tx WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution of the training labels."""
    return labels.class_distribution(build_training_labels(spark, data_dir))


CLASS_SHARES_SQL = f"""
WITH {sql.CUSTOMERS_CTES}
SELECT is_high_risk, count(*) AS customer_count, count(*) / sum(count(*)) OVER () AS share,
       row_number() OVER (ORDER BY count(*) DESC, is_high_risk)::INT AS size_rank
FROM customers GROUP BY is_high_risk
"""


def label_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the high-risk share over a grid of RFM thresholds to help tune class balance."""
    return labels.threshold_sweep(
        build_training_labels(spark, data_dir),
        recency_limits=(30, 90, 180),
        frequency_limits=(2, 5, 10),
        monetary_limits=(500, 1000, 5000),
    )


THRESHOLD_SWEEP_SQL = f"""
WITH {sql.CUSTOMERS_CTES}
SELECT *, high_risk_count / (SELECT nullif(count(*), 0) FROM customers) AS high_risk_share
FROM (
    SELECT *, (SELECT count(*) FROM customers WHERE recency > recency_limit
               OR frequency < frequency_limit OR monetary > monetary_limit) AS high_risk_count
    FROM unnest([30, 90, 180]) r(recency_limit), unnest([2, 5, 10]) f(frequency_limit),
         unnest([500, 1000, 5000]) m(monetary_limit))
"""


def label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return RFM metrics and labels as of the first day of each of the last twelve months."""
    return labels.build_label_history(
        drop_incomplete(read_payments(spark, data_dir)), RISK_RULE, HISTORY_DATES
    )


MONTHLY_LABELS_SQL = f"""
WITH {sql.CUSTOMERS_CTES}
SELECT as_of, customer_id, {sql.days_between("max(start_time)", "as_of")} AS recency,
       count(*) AS frequency, sum(amount) AS monetary, {sql.IS_HIGH_RISK} AS is_high_risk
FROM generate_series(TIMESTAMP '2024-02-01', {sql.AS_OF}, INTERVAL 1 MONTH) dates(as_of)
JOIN complete ON start_time < as_of
GROUP BY as_of, customer_id
"""


def proxy_label_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observed defaulters for each combination of the risk rule's conditions."""
    return labels.validate_proxy(
        drop_incomplete(read_payments(spark, data_dir)), RISK_RULE
    )


PROXY_VALIDATION_SQL = f"""
WITH {sql.CUSTOMERS_CTES}
SELECT recency > 90 AS by_recency, frequency < 5 AS by_frequency, monetary > 1000 AS by_monetary,
       is_high_risk, count(*) AS customer_count, count(default_rate) AS known_count,
       count(*) FILTER (default_rate > 0.5) AS defaulter_count,
       avg((default_rate > 0.5)::INT) AS defaulter_share
FROM customers GROUP BY ALL
"""


def rfm_kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean RFM metrics for three k-means segments, flagging the least engaged one."""
    return profile_segments(
        assign_segments(materialize(build_training_labels(spark, data_dir)))
    )


def cluster_proxy_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers and label those in the least engaged segment as high-risk."""
    output_path = scratch_path(spark, "segmented")
    labelled_df = label_by_segment(
        read_payments(spark, data_dir), output_path, REPORTING_DATE
    )
    return labelled_df.select("customer_id", *CUSTOMER_MEASURES, "segment", LABEL)
