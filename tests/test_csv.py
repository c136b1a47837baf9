"""Tests for CSV exports and processed files. The malformed lines are synthetic."""

import math
from datetime import UTC

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.errors import MissingColumnsError
from riskloom.plans.ingest import ExportStore
from riskloom.schema import EXPORT_LINES_SCHEMA
from riskloom.sources import csv_exports, csv_files
from riskloom.storage.editions import resolve_path
from riskloom.storage.scratch import scratch_path
from tests.support import assert_rows_equal, collect_column, table, utc

SMALL_SCHEMA = "transaction_id string, product_category string, amount double, start_time timestamp"


def create_export_lines_df(spark, **files: list[str]):
    rows = [
        (name, n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]
    return table(spark, rows, EXPORT_LINES_SCHEMA)


def round_trip(spark, rows):
    folder = scratch_path(spark, "csv")
    csv_files.publish_transactions(table(spark, rows, SMALL_SCHEMA).coalesce(2), folder)
    return csv_files.read_transactions(spark, folder, strict=True)


def test_round_trip_preserves_special_characters(spark):
    texts = [
        " a ",
        " ",
        '"',
        '""',
        'a,"b"',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        "#x",
        "﻿x",
    ]
    rows = [
        (text, text, 0.1 + 0.2, utc("2024-03-10T02:30:00.000001")) for text in texts
    ]
    assert_rows_equal(round_trip(spark, rows), rows)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.text(min_size=1),
            st.text(',"\\\r\n #a', min_size=1),
            st.floats(allow_nan=False, allow_infinity=False),
            st.datetimes(timezones=st.just(UTC)),
        ),
        min_size=25,
        max_size=40,
    )
)
def test_round_trip_preserves_arbitrary_rows(spark, rows):
    assert_rows_equal(round_trip(spark, rows), rows)


def test_round_trip_converts_empty_and_non_finite_values_to_null(spark):
    rows = [("", None, math.nan, None), (None, "", -math.inf, None)]
    assert_rows_equal(round_trip(spark, rows), [(None,) * 4] * 2)
    assert_rows_equal(round_trip(spark, []), [])


def test_rerun_replaces_previous_output(spark, tmp_path):
    folder = str(tmp_path / "not" / "there" / "yet")
    for amount in (1.0, 2.0):
        csv_files.publish_transactions(
            table(spark, [(amount,)], "amount double"), folder
        )
    assert collect_column(csv_files.read_transactions(spark, folder), "amount") == [2.0]
    assert collect_column(spark.read.text(resolve_path(spark, folder)), "value") == [
        "Amount",
        "2.0",
    ]


def test_line_numbers_are_consecutive_across_input_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "500")
    configure("spark.sql.files.openCostInBytes", "1")
    (tmp_path / "branch").mkdir()
    line_counts = {"branch/long.csv": 700, "short.csv": 3, "other.csv": 2}
    for name, count in line_counts.items():
        (tmp_path / name).write_text("".join(f"{n}\r\n" for n in range(1, count + 1)))
    lines = csv_exports.read_lines(spark, str(tmp_path))
    expected = [
        (n, str(n)) for count in line_counts.values() for n in range(1, count + 1)
    ]
    assert_rows_equal(lines.select("line_no", "line_text"), expected)


def test_header_validation_error_lists_missing_columns(spark):
    lines = create_export_lines_df(
        spark, thin=["Amount,CustomerId,TransactionStartTime,ProductCategory,value"]
    )
    with pytest.raises(
        MissingColumnsError, match="thin lacks required columns: ChannelId, Value"
    ):
        csv_exports.check_headers(lines, fail=True)


def test_ingest_is_idempotent_and_loads_rejected_file_once_corrected(spark, tmp_path):
    header = "TransactionStartTime,Amount"
    store = ExportStore(spark, str(tmp_path))
    valid_lines = [header, "2024-01-01T03:00:00+03:00,1", ",2"]
    invalid_lines = [header, "2024-01-01,3", "soon,4"]
    report_columns = ("file_name", "refusal", "first_bad_line", "loaded_rows")

    store.ingest(
        create_export_lines_df(
            spark, good=valid_lines, bad=invalid_lines, blind=["Amount"]
        )
    )
    no_time_column_row = ("blind", "no_time_column", None, 0)
    expected = [
        ("good", None, None, 2),
        ("bad", "unreadable_times", 3, 0),
        no_time_column_row,
    ]
    assert_rows_equal(store.report().select(*report_columns), expected)

    store.ingest(
        create_export_lines_df(spark, good=valid_lines, bad=[header, "2024-01-02,3"])
    )
    expected = [("good", None, None, 2), ("bad", None, None, 1), no_time_column_row]
    assert_rows_equal(store.report().select(*report_columns), expected)
    assert_rows_equal(
        store.transactions().select("amount", "start_time"),
        [(1.0, utc("2024-01-01")), (2.0, None), (3.0, utc("2024-01-02"))],
    )


def test_interrupted_ingest_commits_no_rows(spark, tmp_path, crash_before_publishing):
    lines = create_export_lines_df(spark, only=["TransactionStartTime", "2024-01-01"])
    store = ExportStore(spark, str(tmp_path))
    with crash_before_publishing():
        store.ingest(lines)
    assert store.transactions().count() == 0
    store.ingest(lines)
    assert store.transactions().count() == 1
