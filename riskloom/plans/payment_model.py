"""Train and serve a payment-level default model that requires no customer history."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from riskloom.features.preprocessor import Preprocessor
from riskloom.features.temporal import TemporalFeatures
from riskloom.models.checks import require_trainable
from riskloom.models.classifiers import Logistic
from riskloom.models.registry import ModelRegistry
from riskloom.models.scoring import (
    DECISION_COLUMNS,
    REJECTION_COLUMNS,
    add_risk_decision,
)
from riskloom.operators.cleaning import require_columns
from riskloom.schema import CATEGORY_COLUMNS, LABEL, MONEY_COLUMNS
from riskloom.sources.requests import parse_requests
from riskloom.storage.editions import VersionedFolder
from riskloom.storage.screened_table import ValidatedTable, create_quarantine_writer

TIME_FEATURES = (
    "transaction_hour",
    "transaction_day",
    "transaction_month",
    "transaction_weekday",
)


def train_payment_model(transactions: DataFrame, registry: ModelRegistry) -> str:
    """Fit on all payments with a known repayment outcome, and return the id of the saved run.

    Time features, preprocessing and the logistic regression are saved as one pipeline model.
    """
    input_columns = [*MONEY_COLUMNS, *CATEGORY_COLUMNS, "start_time"]
    labelled_df = require_columns(
        transactions, [*input_columns, "default_flag"]
    ).filter("default_flag in (0, 1)")
    temporal_stage = TemporalFeatures()
    numeric_columns = [*MONEY_COLUMNS, *TIME_FEATURES]
    train_df = temporal_stage.transform(
        labelled_df.select(*input_columns, col("default_flag").alias(LABEL))
    )
    counts = require_trainable(train_df, numeric_columns)
    preprocessing = Preprocessor(numeric_columns, CATEGORY_COLUMNS).fit(train_df)
    classifier = Logistic().fit(
        preprocessing.transform(train_df).select("features", LABEL), counts
    )
    return registry.save(
        PipelineModel([temporal_stage, preprocessing, classifier])
    ).version


def serve_payment_model(
    requests: DataFrame, registry: ModelRegistry, run_id: str, output: str
) -> ValidatedTable:
    """Write a saved run's responses to valid requests, and quarantine the rest with a reason.

    The model parses the request timestamp itself; an unparseable one is treated as missing.
    """
    column_mapping = {"account_id": "customer_id", "start_time_text": "start_time"}
    model = registry.load_run(run_id)
    # Responses include the time features from the model's first stage, before imputation.
    temporal_stage = model.stages.stages[0]
    scored_df = add_risk_decision(
        temporal_stage.transform(
            parse_requests(requests).withColumnsRenamed(column_mapping)
        ),
        model,
    )
    is_valid, (customer_column, *prediction_columns) = (
        isnull("reject_reason"),
        DECISION_COLUMNS,
    )
    response_columns = [customer_column, *TIME_FEATURES, *prediction_columns]
    responses = scored_df.withColumn(
        "body_json", when(~is_valid, col("body_json"))
    ).select(
        *REJECTION_COLUMNS,
        *(when(is_valid, col(name)).alias(name) for name in response_columns)
    )
    with VersionedFolder(registry.spark, output).new_edition() as path:
        create_quarantine_writer(responses).save(path)
    accepted_columns = ["request_id", *response_columns]
    return ValidatedTable(
        registry.spark, path, responses.schema, accepted_columns, REJECTION_COLUMNS
    )
