"""Queries that run a streaming job over all available input and return its output table.

Streaming jobs with a batch equivalent are validated against the batch query's reference SQL.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.customers import build_customer_features
from riskloom.queries import sql_fragments as sql
from riskloom.queries.inputs import RISK_RULE, read_payments
from riskloom.schema import CATEGORY_COLUMNS, CUSTOMER_MEASURES, LABEL, MONEY_COLUMNS
from riskloom.sources.tables import table_path
from riskloom.storage.scratch import scratch_path, stage
from riskloom.streaming import jobs


def stream_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw feed as a stream and return the valid, typed rows."""
    stream = jobs.clean_feed(spark, *_get_stream_paths(spark, data_dir, "raw_payments"))
    id_columns = ("record_id", "transaction_id", "account_id", "customer_id")
    return (
        stream.finish()
        .accepted()
        .select(*id_columns, *CATEGORY_COLUMNS, *MONEY_COLUMNS, "start_time")
    )


CLEAN_FEED_SQL = f"""
WITH {sql.FEED_CTE}
SELECT record_id, transaction_id, account_id, customer_id, product_category, channel_id,
       amount, txn_value, start_time
FROM screened WHERE reject_reason IS NULL
"""


def stream_risk_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the transaction log and return the resulting label table."""
    stream = jobs.maintain_labels(
        spark, *_get_stream_paths(spark, data_dir, "payments"), RISK_RULE
    )
    return (
        stream.finish()
        .read()
        .select("customer_id", "last_time", *CUSTOMER_MEASURES, LABEL)
    )


CURRENT_LABELS_SQL = f"WITH {sql.TRANSACTIONS_CTE} {sql.rule_labels('tx')}"


def stream_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the transaction log and return the resulting customer feature table."""
    stream = jobs.maintain_features(
        spark, *_get_stream_paths(spark, data_dir, "payments")
    )
    return stream.finish().read()


def score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request stream and return the responses appended to the sink."""
    source_path, output_path = _get_stream_paths(spark, data_dir, "score_requests")
    stream = jobs.serve_requests(spark, source_path, output_path, model_store=data_dir)
    return stream.finish().accepted().drop("has_history")


def stream_score_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request stream, using a static feature table for customers with history."""
    customer_features = stage(build_customer_features(read_payments(spark, data_dir)))
    source_path, output_path = _get_stream_paths(spark, data_dir, "score_requests")
    return (
        jobs.serve_requests(
            spark, source_path, output_path, data_dir, customer_features
        )
        .finish()
        .accepted()
    )


def stream_request_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the request monitoring stream and return its hourly scoring metrics."""
    source_path, output_path = _get_stream_paths(spark, data_dir, "score_requests")
    return (
        jobs.monitor_requests(spark, source_path, output_path, model_store=data_dir)
        .finish()
        .read()
    )


HOURLY_REQUESTS_SQL = f"""
WITH {sql.RESPONSES_CTES}
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS request_count,
       count(reject_reason) AS rejected_count,
       count(*) FILTER (risk_category = 'high') AS high_count,
       avg(risk_probability) AS mean_probability
FROM checked LEFT JOIN production USING (request_id) GROUP BY hour_start
"""


def _get_stream_paths(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[str, str]:
    return table_path(data_dir, table), scratch_path(spark, "stream")
