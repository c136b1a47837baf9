"""Score requests and customers with a loaded model, and analyze the results."""

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    when,
)

from riskloom.functions.risk import risk_category
from riskloom.functions.times import utc_hour_start
from riskloom.models.linear import LinearModel
from riskloom.operators.customers import single_payment_features
from riskloom.operators.joins import lookup_join
from riskloom.schema import CATEGORY_COLUMNS, MODEL_FEATURES
from riskloom.sources.requests import (
    guess_account_id,
    parse_requests,
    get_valid_requests,
)
from riskloom.storage.scratch import materialize

DECISION_COLUMNS = ("customer_id", "risk_probability", "risk_category", "model_version")
RESPONSE_COLUMNS = ("request_id", *DECISION_COLUMNS, "has_history")
REJECTION_COLUMNS = (
    "request_id",
    "received_at",
    "reject_reason",
    "bad_field",
    "body_json",
)
SCORED_REQUESTS_SCHEMA = """
    request_id bigint, received_at timestamp, customer_id string, risk_probability double,
    risk_category string, model_version string, has_history boolean, reject_reason string,
    bad_field string, body_json string
"""


class RiskModel(Protocol):
    """Scoring interface implemented by both stored linear models and trained models."""

    version: str

    def score(self, features: DataFrame) -> DataFrame:
        """Add ``risk_probability`` to a DataFrame of model features."""


def add_risk_decision(features: DataFrame, model: RiskModel) -> DataFrame:
    """Add the risk probability, risk category and model version to a DataFrame of features."""
    category = risk_category(col("risk_probability"))
    scored_df = model.score(features)
    return scored_df.withColumns(
        {"risk_category": category, "model_version": lit(model.version)}
    )


def score_request_batch(
    requests: DataFrame, model: RiskModel, histories: DataFrame | None = None
) -> DataFrame:
    """Return one row per request, with either a response or a ``reject_reason`` and the body.

    Each request is scored as a customer with a single payment, unless its account matches a
    customer in ``histories``, the stored or materialized output of ``build_customer_features``.
    Supports batch and streaming input, but hot account keys are only detected and spread across
    partitions in batch mode.
    """
    is_valid = isnull("reject_reason")
    parsed_df = parse_requests(requests).withColumn(
        "body_json", when(~is_valid, col("body_json"))
    )
    features = _build_request_features(parsed_df)
    if histories is not None:
        features = _override_with_history(features, histories, requests)
    return add_risk_decision(features, model).select(
        "request_id",
        "received_at",
        *(
            when(is_valid, col(name)).alias(name)
            for name in (*DECISION_COLUMNS, "has_history")
        ),
        "reject_reason",
        "bad_field",
        "body_json",
    )


def filter_requested_histories(histories: DataFrame, requests: DataFrame) -> DataFrame:
    """Filter histories to the accounts in valid requests, to avoid shuffling the rest."""
    accounts = (
        get_valid_requests(requests)
        .select(col("account_id").alias("customer_id"))
        .distinct()
    )
    lookup = materialize(accounts.withColumn("is_asked", lit(True)))
    return materialize(
        lookup_join(histories, lookup, "customer_id")
        .filter("is_asked")
        .drop("is_asked")
    )


def summarize_by_hour(scored_df: DataFrame) -> DataFrame:
    """Aggregate request, rejection and high-risk counts and mean probability by UTC arrival hour."""
    return scored_df.groupBy(
        utc_hour_start(col("received_at")).alias("hour_start")
    ).agg(
        count("*").alias("request_count"),
        count("reject_reason").alias("rejected_count"),
        count_if(col("risk_category") == "high").alias("high_count"),
        avg("risk_probability").alias("mean_probability"),
    )


def explain_requests(requests: DataFrame, model: LinearModel) -> DataFrame:
    """Return each feature's log-odds contribution for every valid request."""
    contributions = [model.contribution(name).alias(name) for name in MODEL_FEATURES]
    return (
        model.with_slopes(_build_request_features(get_valid_requests(requests)))
        .select("request_id", *contributions)
        .unpivot("request_id", list(MODEL_FEATURES), "feature", "contribution")
    )


def compare_models(
    requests: DataFrame, production: RiskModel, staging: RiskModel
) -> DataFrame:
    """Replay valid requests through both models and count each pair of risk categories."""
    scored_df = _build_request_features(get_valid_requests(requests))
    for stage, model in (("production", production), ("staging", staging)):
        scored_df = model.score(scored_df).withColumnRenamed("risk_probability", stage)
    return scored_df.groupBy(
        risk_category(col("production")).alias("production_category"),
        risk_category(col("staging")).alias("staging_category"),
    ).agg(
        count("*").alias("request_count"),
        avg("production").alias("production_mean"),
        avg("staging").alias("staging_mean"),
    )


def find_unseen_categories(requests: DataFrame, model: LinearModel) -> DataFrame:
    """Find categories in valid requests that have no model term and are ignored in scoring."""
    unseen_cols = {c: when(isnull(f"{c}_slope"), col(c)) for c in CATEGORY_COLUMNS}
    return (
        model.with_slopes(get_valid_requests(requests))
        .withColumns(unseen_cols)
        .unpivot(
            ["account_id", "received_at"], list(CATEGORY_COLUMNS), "feature", "category"
        )
        .filter("category is not null")
        .groupBy("feature", "category")
        .agg(
            count("*").alias("request_count"),
            count_distinct("account_id").alias("account_count"),
            F.min("received_at").alias("first_received"),
        )
    )


def _build_request_features(parsed_df: DataFrame) -> DataFrame:
    features = {**single_payment_features(), "has_history": lit(False)}
    return parsed_df.withColumnRenamed("account_id", "customer_id").withColumns(
        features
    )


def _override_with_history(
    features: DataFrame, histories: DataFrame, requests: DataFrame
) -> DataFrame:
    override_cols = (*MODEL_FEATURES, "has_history")
    stored_features = histories.withColumn("has_history", lit(True)).select(
        "customer_id", *(col(name).alias(f"stored_{name}") for name in override_cols)
    )
    request_keys = requests.select(guess_account_id().alias("customer_id"))
    return lookup_join(
        features, stored_features, "customer_id", traffic=request_keys
    ).withColumns(
        {
            name: expr(f"if(stored_has_history, stored_{name}, {name})")
            for name in override_cols
        }
    )
