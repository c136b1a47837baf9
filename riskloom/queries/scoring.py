"""Queries that score logged requests and customers with the stored models."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import ModelNotFoundError
from riskloom.models import scoring
from riskloom.models.linear import PRODUCTION, STAGING
from riskloom.models.registry import ModelRegistry, load_linear_model, load_model
from riskloom.operators.customers import build_customer_features
from riskloom.operators.reshape import create_literal_df
from riskloom.plans import serve
from riskloom.plans.payment_model import serve_payment_model, train_payment_model
from riskloom.queries import sql_fragments as sql
from riskloom.queries.inputs import RISK_RULE, read_payments
from riskloom.schema import MODEL_FEATURES
from riskloom.sources import requests
from riskloom.sources.tables import read_table
from riskloom.storage.scratch import materialize, scratch_path

_COMPARISON_SCHEMA = """
    production_category string, staging_category string, request_count bigint,
    production_mean double, staging_mean double
"""


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's seven parsed fields, or its rejection reason."""
    return requests.parse_requests(_read_score_requests(spark, data_dir)).drop(
        "received_at", "body_json"
    )


PARSED_REQUESTS_SQL = f"""
WITH {sql.REQUESTS_CTES}
SELECT request_id, requests.* EXCLUDE (request_id, received_at), reject_reason, bad_field
FROM checked LEFT JOIN requests USING (request_id)
"""


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the serving job on the logged requests, and return the responses it wrote."""
    responses = serve.serve_batch(
        _read_score_requests(spark, data_dir), data_dir, scratch_path(spark, "answers")
    )
    return responses.accepted().drop("has_history")


RESPONSES_SQL = f"WITH {sql.RESPONSES_CTES} SELECT * FROM production"


def score_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests using customer history when available, falling back to request features."""
    model = load_model(spark, data_dir)
    features_df = materialize(build_customer_features(read_payments(spark, data_dir)))
    responses_df = scoring.score_request_batch(
        _read_score_requests(spark, data_dir), model, features_df
    )
    return responses_df.filter("reject_reason is null").select(
        *scoring.RESPONSE_COLUMNS
    )


_HISTORY_FALLBACK_TEMPLATE = "if(has_history, known.@, own.@) AS @"

HISTORY_RESPONSES_SQL = f"""
WITH {sql.REQUESTS_CTES}, {sql.CUSTOMERS_CTES},
chosen AS (
    SELECT request_id, customer_id, known.customer_id IS NOT NULL AS has_history,
           {sql.expand_template(_HISTORY_FALLBACK_TEMPLATE, MODEL_FEATURES, ", ")}
    FROM request_features own LEFT JOIN customers known USING (customer_id)),
{sql.scoring_ctes("production", "chosen", "request_id, customer_id, has_history")}
SELECT * EXCLUDE (has_history), has_history FROM production
"""


def score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer with the production model, using their transaction history."""
    model = load_model(spark, data_dir)
    scored_df = scoring.add_risk_decision(
        build_customer_features(read_payments(spark, data_dir)), model
    )
    return scored_df.select(*scoring.DECISION_COLUMNS)


CUSTOMER_SCORES_SQL = f"""
WITH {sql.CUSTOMERS_CTES}, {sql.scoring_ctes("production", "customers", "customer_id")}
SELECT * FROM production
"""


def score_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's contribution to the log-odds of each scored request."""
    model = load_linear_model(spark, data_dir)
    return scoring.explain_requests(_read_score_requests(spark, data_dir), model)


CONTRIBUTIONS_SQL = f"""
WITH {sql.RESPONSES_CTES}
SELECT request_id, feature, coalesce(sum(effect), 0) AS contribution
FROM (SELECT request_id, unnest({list(MODEL_FEATURES)}) AS feature FROM requests)
LEFT JOIN production_effects USING (request_id, feature)
GROUP BY request_id, feature
"""


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare production and staging decisions, returning no rows if either model is missing."""
    try:
        models = [load_model(spark, data_dir, stage) for stage in (PRODUCTION, STAGING)]
    except ModelNotFoundError:
        return create_literal_df(spark, [], _COMPARISON_SCHEMA)
    return scoring.compare_models(_read_score_requests(spark, data_dir), *models)


DECISION_CHANGES_SQL = f"""
WITH {sql.RESPONSES_CTES}, {sql.scoring_ctes("staging", "request_features", "request_id")}
SELECT production.risk_category AS production_category, staging.risk_category AS staging_category,
       count(*) AS request_count, avg(production.risk_probability) AS production_mean,
       avg(staging.risk_probability) AS staging_mean
FROM production JOIN staging USING (request_id) GROUP BY ALL
"""


def unseen_request_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unseen request categories and channels, which the production model silently ignores."""
    model = load_linear_model(spark, data_dir)
    return scoring.find_unseen_categories(_read_score_requests(spark, data_dir), model)


UNSEEN_CATEGORIES_SQL = f"WITH {sql.RESPONSES_CTES} " + sql.expand_template(
    """SELECT '@' AS feature, @ AS category, count(*) AS request_count,
              count(DISTINCT account_id) AS account_count, min(received_at) AS first_received
       FROM requests WHERE @ NOT IN (SELECT category FROM production_terms WHERE feature = '@')
       GROUP BY @""",
    ["product_category", "channel_id"],
)


def retrain_and_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the CSV exports and score the logged requests with the best model."""
    lines_df = read_table(spark, data_dir, "export_lines")
    output_path = scratch_path(spark, "retrained")
    return serve.retrain_and_serve(
        lines_df, _read_score_requests(spark, data_dir), output_path, RISK_RULE
    ).accepted()


def serve_transaction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a transaction-level default risk model, then score the requests."""
    registry = ModelRegistry(spark, scratch_path(spark, "registry"))
    run_id = train_payment_model(read_payments(spark, data_dir), registry)
    output_path = scratch_path(spark, "answers")
    return serve_payment_model(
        _read_score_requests(spark, data_dir), registry, run_id, output_path
    ).accepted()


def _read_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests")
