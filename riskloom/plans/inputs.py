"""Load a job's input from a path, which may be the output folder of another job."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import DataNotFoundError
from riskloom.operators.cleaning import normalize, validate_feed
from riskloom.plans.explore import Exploration
from riskloom.plans.ingest import ExportStore
from riskloom.sources.csv_exports import read_lines, read_records
from riskloom.sources.csv_files import read_accounts, read_transactions
from riskloom.storage.editions import resolve_path
from riskloom.storage.files import Location


def load_lines(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Load CSV export lines from the source files or from a Parquet table of lines."""
    resolved_path = resolve_path(spark, path)
    if _is_parquet(spark, resolved_path):
        return spark.read.parquet(resolved_path)
    return (
        read_records(spark, resolved_path)
        if multi_line
        else read_lines(spark, resolved_path)
    )


def load_transactions(
    spark: SparkSession, path: str, multi_line: bool = True
) -> DataFrame:
    """Load transactions from Parquet, CSV, or the output of ``explore`` or ``ingest``.

    A Parquet table of strings is left unparsed for jobs that report on it; :func:`typed` parses it.
    """
    resolved_path = resolve_path(spark, path)
    if ExportStore.is_at(spark, path):
        return ExportStore(spark, path).transactions()
    if Exploration.is_at(spark, resolved_path):
        return Exploration(spark, resolved_path).transactions()
    if _is_parquet(spark, resolved_path):
        return normalize(spark.read.parquet(resolved_path))
    return read_transactions(spark, resolved_path, strict=True, multi_line=multi_line)


def load_accounts(spark: SparkSession, path: str) -> DataFrame:
    """Load account measures from CSV files or the output of ``explore``."""
    resolved_path = resolve_path(spark, path)
    if Exploration.is_at(spark, resolved_path):
        return Exploration(spark, resolved_path).accounts()
    return read_accounts(spark, resolved_path)


def is_text_feed(transactions: DataFrame) -> bool:
    """Return whether the transactions still need to be parsed."""
    return ("start_time", "string") in transactions.dtypes


def typed(transactions: DataFrame) -> DataFrame:
    """Return the same rows with typed columns. Empty customer ids in a text feed become null."""
    if not is_text_feed(transactions):
        return transactions
    return (
        validate_feed(transactions)
        .select(*transactions.columns)
        .replace("", None, "customer_id")
    )


def _is_parquet(spark: SparkSession, path: str) -> bool:
    file_name = Location(spark, path).first_data_file()
    if file_name is None:
        raise DataNotFoundError(f"there are no data files at {path}")
    return file_name.endswith(".parquet")
