"""Tests for on-disk CSV files with multiline fields and unknown columns. All data is synthetic."""

import csv
import io
import random
from pathlib import Path

import pytest

from riskloom.plans.all_columns import ingest_all_columns, profile_all_columns
from riskloom.schema import EXPORT_LINES_SCHEMA, TRANSACTION_COLUMNS
from riskloom.sources.csv_exports import read_records
from tests.support import assert_rows_equal, collect_column, collect_rows, table, utc


@pytest.fixture
def files(spark, tmp_path):
    def write_and_read(**contents: str):
        (tmp_path / "in").mkdir(exist_ok=True)
        for name, content in contents.items():
            (tmp_path / "in" / f"{name}.csv").write_bytes(content.encode())
        return read_records(spark, str(tmp_path / "in"))

    return write_and_read


def get_latest_version_path(output_dir: Path) -> Path:
    return output_dir / (output_dir / "_LATEST").read_text()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["lf", "crlf"])
def test_multiline_fields_are_preserved_across_input_splits(
    files, tmp_path, configure, line_end
):
    configure("spark.sql.files.maxPartitionBytes", "500")
    configure("spark.sql.files.openCostInBytes", "1")
    rng, buffer = random.Random(1), io.StringIO()
    rows = [
        tuple("".join(rng.choices(',"\\\r\n é', k=5)) for _ in "ab") for _ in range(300)
    ]
    writer = csv.writer(buffer, lineterminator=line_end, quoting=csv.QUOTE_ALL)
    writer.writerows([("CustomerId", "Memo"), *rows])
    ingested_df = ingest_all_columns(
        files(only=buffer.getvalue()), str(tmp_path / "out")
    )
    assert_rows_equal(ingested_df.select("customer_id", "Memo"), rows)


def test_headers_are_parsed_per_file_and_unclosed_quote_rejects_only_its_line(
    spark, files, tmp_path
):
    lines = files(
        one="﻿Amount,a.b,amount,\n1.5,x,y,z\n",
        two='TransactionStartTime,Amount\n"open,2\n2024-01-01,3\n"open again,4\n,n/a',
    )
    ingested_df = ingest_all_columns(lines, str(tmp_path / "out"))
    assert ingested_df.columns == [
        "file_name",
        "line_no",
        *TRANSACTION_COLUMNS,
        "_",
        "a.b",
        "amount_",
    ]
    assert_rows_equal(
        ingested_df.select("amount", "start_time", "`a.b`", "amount_", "_"),
        [
            (1.5, None, "x", "y", "z"),
            (3.0, utc("2024-01-01"), None, None, None),
            (None,) * 5,
        ],
    )
    malformed_df = spark.read.parquet(
        str(get_latest_version_path(tmp_path / "out") / "_malformed" / "lines")
    )
    assert_rows_equal(
        malformed_df["line_no", "reject_reason"], [(2, "bad_quotes"), (4, "bad_quotes")]
    )


def test_profiling_preserves_unknown_columns_and_rerun_replaces_output(files, tmp_path):
    output_dir = tmp_path / "out"
    profile_all_columns(files(one="Old\n1\n"), str(output_dir))
    profile = profile_all_columns(
        files(one='Amount,amount\n 2 ," a,""b"\n'), str(output_dir)
    )
    assert sorted(collect_column(profile, "column_name")) == ["Amount", "amount"]
    csv_paths = (get_latest_version_path(output_dir) / "transactions").glob("*.csv")
    [row] = [
        row
        for path in csv_paths
        for row in csv.DictReader(io.StringIO(path.read_text()))
    ]
    assert (row["Amount"], row["amount"], "Old" in row) == ("2.0", ' a,"b', False)


def test_empty_input_returns_no_rows(spark, tmp_path):
    for job in (ingest_all_columns, profile_all_columns):
        assert (
            collect_rows(job(table(spark, [], EXPORT_LINES_SCHEMA), str(tmp_path)))
            == []
        )
