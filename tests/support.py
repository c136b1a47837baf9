"""Test helpers for comparing DataFrames and building small input tables."""

import math
import os
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.schema import PAYMENTS_SCHEMA


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(f"set TEST_DATA_DIR to the folder that holds {scale}")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def arrow_table(rows: Iterable[Sequence | dict], schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def table(
    spark: SparkSession, rows: Iterable[Sequence | dict], schema: str
) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema))


def write_parquet(path: Path, rows: Iterable[Sequence | dict], schema: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(rows, schema), path)


def make_payment(
    customer_id="c1", start_time="2024-12-01", amount=10.0, **extra_fields
) -> dict:
    timestamp = utc(start_time) if start_time else None
    return {
        "customer_id": customer_id,
        "start_time": timestamp,
        "amount": amount,
        **extra_fields,
    }


def create_payments_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return table(spark, rows, PAYMENTS_SCHEMA)


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, converting timestamps to UTC datetimes."""
    pa_table = result.toArrow() if isinstance(result, DataFrame) else result
    utc_type = pa.timestamp("us", "UTC")
    columns = [
        c.cast(utc_type) if pa.types.is_timestamp(c.type) else c
        for c in pa_table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def collect_column(df: DataFrame, name: str) -> list:
    return [value for (value,) in collect_rows(df.select(name))]


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, comparing doubles within a tolerance."""
    expected_rows = (
        collect_rows(expected)
        if isinstance(expected, DataFrame)
        else map(tuple, expected)
    )
    actual_rows = sorted(collect_rows(actual), key=_row_sort_key)
    expected_rows = sorted(expected_rows, key=_row_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query with the folder's Parquet tables registered as views."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_matches_sql(result: DataFrame, sql: str, folder: str) -> None:
    """Assert that ``result`` has the same column names, types and rows as the DuckDB query."""
    actual = result.toArrow()
    expected = run_sql(sql, folder)
    assert _get_column_types(actual) == _get_column_types(expected), (
        _get_column_types(actual),
        _get_column_types(expected),
    )
    assert_rows_equal(actual, collect_rows(expected))


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC by comparing every positive with every negative."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    differences = scores[labels == 1][:, None] - scores[labels == 0]
    return float((np.sign(differences).mean() + 1) / 2)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _get_column_types(pa_table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).split("[")[0].split("<")[0])
        for field in pa_table.schema
    ]


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (int, float, datetime))
    ]
    timestamps = [value for value in row if isinstance(value, datetime)]
    numbers = [round(value, 6) for value in row if isinstance(value, (int, float))]
    return [value is None for value in row], exact_values, timestamps, numbers


def _values_match(a, b) -> bool:
    if isinstance(a, float) and b is not None:
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-10)
    return a == b
