"""Tests for column expressions. The malformed strings are synthetic."""

import math
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, lit, transform

from riskloom.functions.csv_text import split_fields, unquote
from riskloom.functions.numbers import parse_flag, parse_number
from riskloom.functions.risk import predicts_positive, risk_category, weight_of_evidence
from riskloom.functions.times import (
    elapsed_days,
    timestamp_lit,
    parse_time,
    parse_time_strictly,
)
from tests.support import collect_rows, table, utc


@pytest.fixture
def check(spark):
    """Return a helper asserting that a function maps each key of ``expected`` to its value."""

    def assert_mapping(column_fn, expected: dict, input_type: str = "string") -> None:
        input_df = table(spark, [(value,) for value in expected], f"x {input_type}")
        assert dict(collect_rows(input_df.select("x", column_fn(col("x"))))) == expected

    return assert_mapping


def test_parse_number_accepts_valid_input(check):
    check(
        parse_number,
        {"7": 7, " -1.5 ": -1.5, "+.5": 0.5, "3.": 3, "1E+2": 100, "1e-999": 0},
    )


def test_parse_number_returns_null_for_invalid_input(check):
    texts = [
        "",
        " ",
        ".",
        "15d",
        "2f",
        "0x1F",
        "1,250",
        "inf",
        "NaN",
        "1e999",
        "1\n",
        "\t1",
        "١",
    ]
    check(parse_number, dict.fromkeys([*texts, None]))


def test_parse_flag_accepts_only_exact_zero_or_one(check):
    check(parse_flag, {"0": 0, "1": 1, " 1": None, "1.0": None, "2": None, "": None})


def test_parse_time_accepts_valid_input(check):
    check(
        parse_time,
        {
            "2024-02-29": utc("2024-02-29"),
            "2024-03-10 02:15:00": utc("2024-03-10T02:15"),
            " 2024-01-01T23:59:59.5Z ": utc("2024-01-01T23:59:59.5"),
            "2024-01-01T01:00:00.000001+03:00": utc("2023-12-31T22:00:00.000001"),
            "2024-01-01T00:00:00-18:00": utc("2024-01-01T18:00"),
            "0001-01-01": utc("0001-01-01"),
            "1582-10-10": utc("1582-10-10"),
        },
    )


def test_parse_time_returns_null_for_invalid_input(check):
    dates = [
        "",
        "2023-02-29",
        "0000-01-01",
        "2024-1-1",
        "2024",
        "2024-01-01Z",
        "2024-01-01\n",
    ]
    times = [
        "24:00:00",
        "23:59:60",
        "10:00",
        "10:00:00.1234567",
        "10:00:00+18:01",
        "10:00:00 UTC",
    ]
    check(
        parse_time,
        dict.fromkeys([*dates, *(f"2024-01-01T{time}" for time in times), "now"]),
    )


def test_parse_time_strictly_allows_missing_values_and_raises_on_invalid_input(check):
    check(parse_time_strictly, {"": None, None: None, "2024-01-01": utc("2024-01-01")})
    with pytest.raises(Exception, match="unreadable transaction time: soon"):
        check(parse_time_strictly, {"soon": None})


def test_elapsed_days_floors_to_whole_24_hour_periods(check):
    end = datetime(2024, 4, 1, 3, tzinfo=timezone(timedelta(hours=3)))
    expected = {
        utc("2024-03-31T23:00"): 0,
        utc("2024-03-31"): 1,
        utc("2024-03-01T00:00:00.000001"): 30,
        utc("2024-04-01T02:00"): -1,
        utc("0024-04-01T00:00:00.000001"): 730484,
    }
    check(lambda start: elapsed_days(start, timestamp_lit(end)), expected, "timestamp")


def test_splits_and_unquotes_csv_fields(check):
    long_text = 'ab""' * 50_000
    check(
        lambda line: transform(split_fields(line), unquote),
        {
            "": [""],
            " a ,,b\\,": [" a ", "", "b\\", ""],
            '"a,""b""","",c,': ['a,"b"', "", "c", ""],
            f'"{long_text}",x': ['ab"' * 50_000, "x"],
            '"open,b': None,
            'a"b,c': None,
            '"a" ,b': None,
        },
    )


def test_threshold_is_inclusive_for_risk_category_and_exclusive_for_prediction(check):
    check(risk_category, {0.49: "low", 0.5: "high"}, "double")
    check(predicts_positive, {0.5: False, 0.51: True}, "double")


def test_weight_of_evidence_is_infinite_for_single_class_unless_smoothed(check):
    unsmoothed = {0: math.inf, 1: pytest.approx(math.log(3)), 2: 0, 4: -math.inf}
    check(lambda events: weight_of_evidence(events, lit(4)), unsmoothed, "int")
    smoothed = {0: pytest.approx(math.log(9))}
    check(lambda events: weight_of_evidence(events, lit(4), 0.5), smoothed, "int")
