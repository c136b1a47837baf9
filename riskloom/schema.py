"""Column names and declared schemas shared by all jobs."""

# Maps each transaction column to its field name in CSV files and JSON requests.
EXTERNAL_NAMES = {
    "transaction_id": "TransactionId",
    "batch_id": "BatchId",
    "account_id": "AccountId",
    "subscription_id": "SubscriptionId",
    "customer_id": "CustomerId",
    "country_code": "CountryCode",
    "product_category": "ProductCategory",
    "channel_id": "ChannelId",
    "amount": "Amount",
    "txn_value": "Value",
    "start_time": "TransactionStartTime",
    "fraud_result": "FraudResult",
    "default_flag": "Default",
}

TRANSACTION_COLUMNS = tuple(EXTERNAL_NAMES)
IDENTIFIER_COLUMNS = (
    "transaction_id",
    "batch_id",
    "account_id",
    "subscription_id",
    "customer_id",
)
MONEY_COLUMNS = ("amount", "txn_value")
FLAG_COLUMNS = ("fraud_result", "default_flag")
CATEGORY_COLUMNS = ("product_category", "channel_id")
DIMENSION_COLUMNS = (*CATEGORY_COLUMNS, "country_code")

LABEL_INPUTS = ("customer_id", "start_time", "amount")
TRAINING_INPUTS = (*LABEL_INPUTS, "txn_value", *CATEGORY_COLUMNS)

CUSTOMER_MEASURES = ("recency", "frequency", "monetary")
ACCOUNT_MEASURES = ("recency", "frequency", "monetary_total", "monetary_avg")
NUMERIC_FEATURES = (
    "amount_mean",
    "amount_sum",
    "amount_std",
    "value_mean",
    "value_sum",
    "value_std",
)
MODEL_FEATURES = (*NUMERIC_FEATURES, *CATEGORY_COLUMNS)

LABEL = "is_high_risk"
MISSING_CATEGORY = "missing"

TRANSACTIONS_SCHEMA = """
    transaction_id string, batch_id string, account_id string, subscription_id string,
    customer_id string, country_code string, product_category string, channel_id string,
    amount double, txn_value double, start_time timestamp, fraud_result int, default_flag int
"""
PAYMENTS_SCHEMA = f"{TRANSACTIONS_SCHEMA}, loaded_at timestamp"
RAW_PAYMENTS_SCHEMA = "record_id bigint, " + ", ".join(
    f"{c} string" for c in TRANSACTION_COLUMNS
)
ACCOUNTS_SCHEMA = """
    account_id string, recency bigint, frequency bigint, monetary_total double, monetary_avg double
"""
EXPORT_LINES_SCHEMA = "file_name string, line_no bigint, line_text string"
REQUESTS_SCHEMA = "request_id bigint, received_at timestamp, body_json string"
BACKTEST_SCHEMA = "run_id string, customer_id string, outcome int, score double"
MODEL_RUNS_SCHEMA = (
    "run_id string, experiment string, model_name string, started_at timestamp"
)
MODEL_VERSIONS_SCHEMA = (
    "version_no bigint, run_id string, model_stage string, intercept double"
)
MODEL_TERMS_SCHEMA = """
    run_id string, feature string, category string,
    fill_value double, center double, spread double, weight double
"""
