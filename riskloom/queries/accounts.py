"""Queries for account-level recency, frequency and monetary (RFM) measures."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import distributions, outliers, profiling
from riskloom.operators.accounts import compute_account_rfm, join_account_rfm
from riskloom.plans.explore import ACCOUNT_BINS
from riskloom.plans.refresh import AccountStore
from riskloom.queries import sql_fragments as sql
from riskloom.queries.inputs import read_payments
from riskloom.schema import ACCOUNT_MEASURES
from riskloom.storage.scratch import scratch_path


def rfm_account_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's RFM measures as of the latest transaction in the log."""
    return compute_account_rfm(read_payments(spark, data_dir))


ACCOUNT_MEASURES_SQL = f"WITH {sql.ACCOUNTS_CTES} SELECT * FROM accounts"


def enrich_with_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to its account's RFM measures."""
    transactions = read_payments(spark, data_dir).select(
        "transaction_id", "account_id", "customer_id", "start_time", "amount"
    )
    return join_account_rfm(transactions, compute_account_rfm(transactions))


ENRICHED_TRANSACTIONS_SQL = f"""
WITH {sql.ACCOUNTS_CTES}
SELECT transaction_id, account_id, customer_id, start_time, amount,
       recency, frequency, monetary_total, monetary_avg
FROM tx LEFT JOIN accounts USING (account_id)
"""


def incremental_account_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each monthly load into the account store and return the resulting table."""
    store = AccountStore(spark, scratch_path(spark, "accounts"))
    store.catch_up(read_payments(spark, data_dir))
    return store.accounts()


MERGED_ACCOUNTS_SQL = f"""
WITH {sql.ACCOUNTS_CTES}
SELECT * FROM accounts JOIN (
    SELECT account_id, count(DISTINCT date_trunc('month', loaded_at)) AS load_count
    FROM tx GROUP BY account_id
) USING (account_id)
"""


def rfm_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram for each of the four RFM measures."""
    accounts = rfm_account_snapshot(spark, data_dir)
    bins = distributions.histogram(accounts, ACCOUNT_MEASURES, ACCOUNT_BINS)
    return bins.withColumnsRenamed(
        {"column_name": "measure", "row_count": "account_count"}
    )


MEASURE_HISTOGRAMS_SQL = f"WITH {sql.ACCOUNTS_CTES} " + sql.expand_template(
    f"""SELECT '@' AS measure, * RENAME (row_count AS account_count)
        FROM ({sql.histogram("accounts", "@", 30)})""",
    ACCOUNT_MEASURES,
)


def rfm_outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts outside the interquartile range (IQR) fences of each measure."""
    accounts = rfm_account_snapshot(spark, data_dir)
    quartiles = outliers.exact_quartiles(accounts, ACCOUNT_MEASURES)
    return outliers.outlier_summary(accounts, quartiles).selectExpr(
        "column_name as measure",
        "lower_fence",
        "upper_fence",
        "outlier_count",
        "outlier_share",
    )


MEASURE_OUTLIERS_SQL = f"WITH {sql.ACCOUNTS_CTES} " + sql.expand_template(
    f"""SELECT '@' AS measure, min(lower_fence) AS lower_fence, min(upper_fence) AS upper_fence,
               count(*) FILTER (@ NOT BETWEEN lower_fence AND upper_fence) AS outlier_count,
               outlier_count / nullif(count(*), 0) AS outlier_share
        FROM accounts, ({sql.iqr_fences("accounts", "@")})""",
    ACCOUNT_MEASURES,
)


def approx_rfm_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of accounts outside IQR fences based on approximate quartiles."""
    accounts = rfm_account_snapshot(spark, data_dir)
    quartiles = outliers.approx_quartiles(accounts, ACCOUNT_MEASURES)
    return outliers.outlier_summary(accounts, quartiles).selectExpr(
        "column_name as measure", "value_count", "q1", "q3", "outlier_count"
    )


def rfm_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations to help identify redundant RFM measures."""
    matrix = profiling.correlation_matrix(rfm_account_snapshot(spark, data_dir))
    return matrix.withColumnsRenamed({"column_a": "measure_a", "column_b": "measure_b"})


MEASURE_CORRELATIONS_SQL = f"WITH {sql.ACCOUNTS_CTES} {sql.correlations('accounts', ACCOUNT_MEASURES, 'measure')}"
