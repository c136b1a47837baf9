"""Build the labelled customer feature table and transaction-level feature vectors."""

import logging
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count_if, isnotnull, when, zeroifnull

from riskloom.features.preprocessor import Preprocessor, PreprocessorModel
from riskloom.functions.numbers import sum_or_zero
from riskloom.operators.cleaning import (
    drop_incomplete,
    log_dropped_rows,
    require_columns,
)
from riskloom.operators.customers import summarise_customers
from riskloom.operators.labels import RiskRule, default_rate_labels
from riskloom.schema import (
    CATEGORY_COLUMNS,
    LABEL,
    MONEY_COLUMNS,
    NUMERIC_FEATURES,
    TRAINING_INPUTS,
)
from riskloom.session import run_concurrently
from riskloom.storage.editions import VersionedFolder
from riskloom.storage.scratch import materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PreparedTable:
    """Rows with a ``features`` vector, and the fitted preprocessor that holds the feature names."""

    rows: DataFrame
    preprocessing: PreprocessorModel

    def publish(self, output: str) -> "PreparedTable":
        """Write rows, feature names and preprocessor as one version; return the stored table."""
        spark = self.rows.sparkSession
        # Clear MLlib's per-feature column metadata, which would be repeated in every file.
        df = self.rows.withMetadata("features", {})
        with VersionedFolder(spark, output).new_edition() as path:
            write_tasks = [
                partial(df.write.parquet, f"{path}/rows"),
                partial(
                    self.preprocessing.feature_names().write.parquet,
                    f"{path}/feature_names",
                ),
                partial(self.preprocessing.save, f"{path}/preprocessing"),
            ]
            run_concurrently(spark, write_tasks)
        return replace(self, rows=spark.read.schema(df.schema).parquet(f"{path}/rows"))


def build_labelled_customers(transactions: DataFrame, rule: RiskRule) -> DataFrame:
    """Return one materialized row per customer with features, RFM measures and the proxy label.

    Features and label come from the same aggregation, which avoids a join. Incomplete
    transactions are grouped under a null key, so they can be counted without a second scan.
    """
    require_columns(transactions, TRAINING_INPUTS)
    is_complete = isnotnull("start_time") & isnotnull("amount")
    aggregated_df = materialize(
        transactions.withColumn("customer_id", when(is_complete, col("customer_id")))
        .transform(summarise_customers)
        .withColumn("monetary", col("amount_sum"))
        .transform(rule.apply)
    )
    is_customer = isnotnull("customer_id")
    dropped_count, customer_count, high_risk_rate = aggregated_df.agg(
        sum_or_zero(when(~is_customer, col("frequency"))),
        count_if(is_customer),
        zeroifnull(avg(when(is_customer, col(LABEL)))),
    ).first()
    log_dropped_rows(dropped_count)
    logger.info(
        "labelled %d customers, of whom %.1f%% are high-risk",
        customer_count,
        100 * high_risk_rate,
    )
    return aggregated_df.filter(is_customer)


def build_default_labelled_customers(
    transactions: DataFrame, as_of: datetime
) -> DataFrame:
    """Return one materialized row per customer with RFM measures and the observed-default label."""
    return materialize(default_rate_labels(drop_incomplete(transactions), as_of))


def build_training_table(
    transactions: DataFrame, rule: RiskRule, keep_best: int | None = None
) -> PreparedTable:
    """Build a labelled table for any estimator, with preprocessing fitted on all customers.

    The training jobs don't use it: they fit the preprocessing after holding out the test set.
    """
    customers = build_labelled_customers(transactions, rule)
    preprocessing = Preprocessor(NUMERIC_FEATURES, CATEGORY_COLUMNS, keep_best).fit(
        customers
    )
    logger.info("each customer has %d features", preprocessing.vector_size)
    return PreparedTable(preprocessing.transform(customers), preprocessing)


def preprocess_transactions(transactions: DataFrame) -> PreparedTable:
    """Build a feature vector per transaction from its monetary, category and channel columns."""
    preprocessing = Preprocessor(MONEY_COLUMNS, CATEGORY_COLUMNS).fit(transactions)
    input_columns = [name for name in transactions.columns if name != "transaction_id"]
    return PreparedTable(
        preprocessing.transform(transactions).drop(*input_columns), preprocessing
    )
