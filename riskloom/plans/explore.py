"""Exploration job that profiles raw CSV exports and writes the input tables for training."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.operators import distributions, outliers, profiling
from riskloom.operators.accounts import compute_account_rfm
from riskloom.operators.cleaning import require_columns
from riskloom.operators.quantiles import (
    QUARTILES,
    numeric_value_counts,
    quantiles_from_counts,
)
from riskloom.schema import ACCOUNT_MEASURES, TRANSACTION_COLUMNS
from riskloom.session import run_concurrently
from riskloom.sources import csv_files
from riskloom.sources.csv_exports import ExportScan, scan_exports
from riskloom.storage.editions import VersionedFolder
from riskloom.storage.files import Location
from riskloom.storage.scratch import materialize, stage

logger = logging.getLogger(__name__)

AMOUNT_BINS = 50
ACCOUNT_BINS = 30

Reports = dict[str, DataFrame]


@dataclass(frozen=True)
class Exploration:
    """The output files of one :func:`explore` run."""

    spark: SparkSession
    path: str

    @classmethod
    def current(cls, spark: SparkSession, output: str) -> "Exploration":
        """Return the latest complete run in an output folder."""
        return cls(spark, VersionedFolder(spark, output).current())

    @staticmethod
    def is_at(spark: SparkSession, path: str) -> bool:
        """Return whether ``path`` contains the output of a run."""
        return Location(spark, f"{path}/reports").exists()

    @property
    def transactions_csv(self) -> str:
        return f"{self.path}/transactions"

    @property
    def accounts_csv(self) -> str:
        return f"{self.path}/accounts"

    def report_path(self, name: str) -> str:
        return f"{self.path}/reports/{name}"

    def transactions(self) -> DataFrame:
        return csv_files.read_transactions(
            self.spark, self.transactions_csv, strict=True
        )

    def accounts(self) -> DataFrame:
        return csv_files.read_accounts(self.spark, self.accounts_csv)

    def report(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.report_path(name))


def explore_exports(lines: DataFrame, output: str) -> Exploration:
    """Run :func:`explore` on the records of CSV exports, and also report malformed lines.

    Lines are parsed once and staged, so each report reads only the columns it needs.
    """
    scan = ExportScan(stage(scan_exports(lines).rows))
    transactions = scan.records.select(*TRANSACTION_COLUMNS)
    return explore(transactions, output, malformed_lines=scan.malformed)


def explore(transactions: DataFrame, output: str, **reports: DataFrame) -> Exploration:
    """Write the transactions and the account table as CSV, and the profile reports as Parquet.

    All outputs, including any additional ``reports``, are published atomically and supersede
    those of the previous run.
    """
    spark = transactions.sparkSession
    accounts = compute_account_rfm(require_columns(transactions, ["fraud_result"]))

    report_tasks = [
        partial(builder, transactions)
        for builder in (
            _build_column_reports,
            _build_value_reports,
            _build_amount_reports,
        )
    ]
    for report_group in run_concurrently(
        spark, [*report_tasks, partial(_build_account_reports, accounts)]
    ):
        reports |= report_group

    with VersionedFolder(spark, output).new_edition() as path:
        result = Exploration(spark, path)
        write_tasks = [
            partial(
                csv_files.write_transactions, transactions, result.transactions_csv
            ),
            partial(csv_files.write_accounts, accounts, result.accounts_csv),
            *(
                partial(df.write.parquet, result.report_path(name))
                for name, df in reports.items()
            ),
        ]
        run_concurrently(spark, write_tasks)
    logger.info("wrote transactions, accounts and %d reports to %s", len(reports), path)
    return result


def _build_column_reports(transactions: DataFrame) -> Reports:
    profile = materialize(profiling.schema_profile(transactions))
    return {
        "schema_profile": profile,
        "missing_counts": profiling.missing_counts(profile),
        "numeric_columns": profiling.describe_numeric(transactions),
        "correlations": profiling.correlation_matrix(transactions),
    }


def _build_value_reports(transactions: DataFrame) -> Reports:
    # Counting the values of the id columns is the job's largest shuffle, so two reports share it.
    categorical_stats = materialize(profiling.describe_categorical(transactions))
    non_string_counts = profiling.distinct_counts(
        transactions.drop(*profiling.text_columns(transactions))
    )
    return {
        "text_columns": categorical_stats,
        "distinct_counts": non_string_counts.union(
            categorical_stats.select(*non_string_counts.columns)
        ),
    }


def _build_amount_reports(transactions: DataFrame) -> Reports:
    counts = materialize(numeric_value_counts(transactions, ["amount"]))
    quartiles = outliers.Quartiles(
        *quantiles_from_counts(counts, ["amount"], QUARTILES)["amount"]
    )
    box_plot, outlier_summary, fraud_rates = outliers.build_amount_reports(
        transactions, quartiles
    )
    amounts = counts.withColumnRenamed("value", "amount")
    weight = col("row_count")
    return {
        "amount_histogram": distributions.histogram(
            amounts, ["amount"], AMOUNT_BINS, weight
        ),
        "amount_density": distributions.density_from_counts(counts, AMOUNT_BINS),
        "amount_box": box_plot,
        "amount_outliers": outlier_summary,
        "fraud_rates": fraud_rates,
    }


def _build_account_reports(accounts: DataFrame) -> Reports:
    quartiles = outliers.exact_quartiles(accounts, ACCOUNT_MEASURES)
    return {
        "rfm_histograms": distributions.histogram(
            accounts, ACCOUNT_MEASURES, ACCOUNT_BINS
        ),
        "rfm_outliers": outliers.outlier_summary(accounts, quartiles),
    }
