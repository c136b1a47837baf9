"""Read and write the CSV files exchanged by jobs: processed transactions and account metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from riskloom.functions.numbers import parse_number
from riskloom.operators.cleaning import normalize, parse_columns, require_columns
from riskloom.schema import ACCOUNTS_SCHEMA, EXTERNAL_NAMES, FLAG_COLUMNS
from riskloom.storage.editions import VersionedFolder, resolve_path

# Maps account columns to their CSV headers.
ACCOUNT_HEADERS = {
    "account_id": "AccountId",
    "recency": "Recency",
    "frequency": "Frequency",
    "monetary_total": "Monetary_Total",
    "monetary_avg": "Monetary_Avg",
}

# Spark's defaults trim whitespace, escape with backslashes and truncate timestamps to milliseconds.
_LOSSLESS_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Fields may contain line breaks, so files are not splittable and must stay small.
_ROWS_PER_FILE = 1_000_000
_CASE_SENSITIVE_CONF = "spark.sql.caseSensitive"


def write_transactions(transactions: DataFrame, path: str) -> None:
    """Write the transaction columns to a new directory as CSV with a header.

    Nulls, empty strings and non-finite numbers become empty fields. All other values round-trip.
    """
    _write(normalize(transactions), EXTERNAL_NAMES, path)


def publish_transactions(transactions: DataFrame, output_dir: str) -> str:
    """Write transactions as the next CSV edition of ``output_dir`` and return its path."""
    with VersionedFolder(transactions.sparkSession, output_dir).new_edition() as path:
        write_transactions(transactions, path)
    return path


def read_transactions(
    spark: SparkSession, path: str, strict: bool = False, multi_line: bool = True
) -> DataFrame:
    """Read typed transactions from CSV files with the same header. Unparseable values become null.

    Args:
        strict: fail on an unparseable timestamp instead.
        multi_line: allow line breaks in quoted fields. Each file is then read by a single task,
            which suits the small files written here. Disable it for large external files.
    """
    raw_df = _read(spark, path, EXTERNAL_NAMES, multi_line)
    # Parse flags as plain numbers so that unexpected values also round-trip.
    flags = {
        c: parse_number(col(c)).try_cast("int")
        for c in FLAG_COLUMNS
        if c in raw_df.columns
    }
    return parse_columns(raw_df.withColumns(flags), strict)


def write_accounts(accounts: DataFrame, path: str) -> None:
    """Write account IDs and metrics to a new directory as CSV."""
    _write(accounts, ACCOUNT_HEADERS, path)


def read_accounts(spark: SparkSession, path: str) -> DataFrame:
    """Read account metrics from CSV files and cast them to the accounts schema."""
    accounts = _read(spark, path, ACCOUNT_HEADERS, multi_line=True)
    require_columns(accounts, ACCOUNT_HEADERS, path)
    schema = StructType.fromDDL(ACCOUNTS_SCHEMA)
    return accounts.select(
        *(col(field.name).try_cast(field.dataType) for field in schema)
    )


def write_with_headers(df: DataFrame, headers: Sequence[str], path: str) -> None:
    """Write all columns to a new directory as CSV, allowing headers that differ only in case."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_CASE_SENSITIVE_CONF)
    conf.set(_CASE_SENSITIVE_CONF, "true")
    try:
        _write_csv(df.toDF(*headers), path)
    finally:
        conf.set(_CASE_SENSITIVE_CONF, previous_value)


def _write(df: DataFrame, headers: dict[str, str], path: str) -> None:
    _write_csv(
        df.select(*(col(c).alias(headers[c]) for c in df.columns if c in headers)), path
    )


def _write_csv(df: DataFrame, path: str) -> None:
    df.write.options(**_LOSSLESS_WRITE_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(
        path, emptyValue=""
    )


def _read(
    spark: SparkSession, path: str, headers: dict[str, str], multi_line: bool
) -> DataFrame:
    reader = spark.read.options(
        **_LOSSLESS_WRITE_OPTIONS, multiLine=multi_line, enforceSchema=False
    )
    raw_df = reader.csv(resolve_path(spark, path))
    header_to_column = {header: name for name, header in headers.items()}
    return raw_df.toDF(
        *(header_to_column.get(header, header) for header in raw_df.columns)
    )
