"""Fuzz tests comparing the text parsers with Python reference parsers on mutated synthetic input."""

import csv
import json
import math
import random
from datetime import UTC, datetime, timedelta

from pyspark.sql.functions import col, transform

from riskloom.functions.csv_text import split_fields, unquote
from riskloom.functions.numbers import parse_number
from riskloom.functions.times import parse_time
from riskloom.sources.requests import REQUEST_FIELDS, parse_requests
from tests.odd_tables import make_request_body
from tests.support import collect_rows, table


def create_mutated_texts_df(spark, seed_texts: list[str], tokens: list[str]):
    """Return the seed texts plus variants with up to three insertions, replacements or deletions."""
    rng, texts = random.Random(5), set(seed_texts)
    for _ in range(20_000):
        text = rng.choice(seed_texts)
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice(["", *tokens])
                + text[index + rng.randint(0, 1) :]
            )
        texts.add(text)
    return table(spark, [(text,) for text in sorted(texts)], "text string")


def assert_matches_reference(parsed_df, reference_parser) -> None:
    rows = collect_rows(parsed_df)
    assert [
        (text, actual) for text, actual in rows if actual != reference_parser(text)
    ] == []
    assert 0.02 < sum(actual is None for _, actual in rows) / len(rows) < 0.98


def plain_number(text: str) -> float | None:
    try:
        number = float(text)
    except ValueError:
        return None
    return (
        number
        if set(text) <= set("0123456789+-.eE ") and math.isfinite(number)
        else None
    )


def plain_time(text: str) -> datetime | None:
    text = text.strip(" ")
    pattern = "".join(
        "9" if character in "0123456789" else character for character in text
    )
    time_patterns = [
        f"{separator}99:99:99{'.' + '9' * digits if digits else ''}{offset}"
        for separator in "T "
        for digits in range(7)
        for offset in ("", "Z", "+99:99", "-99:99")
    ]
    if pattern[:10] != "9999-99-99" or pattern[10:] not in ("", *time_patterns):
        return None
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    if pattern.endswith(("+99:99", "-99:99")):
        is_valid_offset = int(text[-2:]) < 60 and abs(
            timestamp.utcoffset()
        ) <= timedelta(hours=18)
        return timestamp if is_valid_offset else None
    return timestamp.replace(tzinfo=UTC)


def plain_fields(line: str) -> list[str] | None:
    """Parse a CSV line, returning None unless its fields round-trip with their original quoting."""
    fields = next(csv.reader([line])) or [""]
    remaining = line + ","
    for field in fields:
        needs_quotes = remaining.startswith('"') or '"' in field
        serialized = (
            '"{}",'.format(field.replace('"', '""')) if needs_quotes else f"{field},"
        )
        if not remaining.startswith(serialized):
            return None
        remaining = remaining.removeprefix(serialized)
    return fields


def reference_parse_request(body: str) -> tuple:
    def make_rejection(reason: str, field: str | None = None) -> tuple:
        return (*[None] * 7, reason, field)

    def parse_field(field: str, value):
        if field in ("Amount", "Value"):
            return plain_number(str(value))
        return value if isinstance(value, str) else None

    try:
        decoded = json.loads(body, parse_constant=int)
    except ValueError:
        decoded = None
    if not isinstance(decoded, dict):
        return make_rejection("not_object")
    raw_values = {field: decoded.get(field) for field in REQUEST_FIELDS.values()}
    parsed_values = {
        field: parse_field(field, value) for field, value in raw_values.items()
    }
    for reason, values in (
        ("missing_field", raw_values),
        ("wrong_type", parsed_values),
    ):
        for field, value in values.items():
            if value is None:
                return make_rejection(reason, field)
    return (*parsed_values.values(), None, None)


def test_parse_number_matches_reference(spark):
    texts_df = create_mutated_texts_df(
        spark, ["12.5", "-.5e-3", " +7. ", "1E308"], [*"09+-.eE dfx_\t\n"]
    )
    assert_matches_reference(
        texts_df.withColumn("number", parse_number(col("text"))), plain_number
    )


def test_parse_time_matches_reference(spark):
    seed_texts = ["2024-02-29", "2024-11-03 01:30:59", "2023-12-31T23:59:59.1234-17:30"]
    texts_df = create_mutated_texts_df(spark, seed_texts, [*"0123689-+:.TZ \n"])
    assert_matches_reference(
        texts_df.withColumn("time", parse_time(col("text"))), plain_time
    )


def test_csv_parsing_matches_reference(spark):
    texts_df = create_mutated_texts_df(
        spark, ["a,b,,c", '"a,b","c""d",""'], [*'",a \\🚜']
    )
    fields = transform(split_fields(col("text")), unquote)
    assert_matches_reference(texts_df.withColumn("fields", fields), plain_fields)


def test_parse_requests_matches_reference(spark):
    seed_texts = [
        make_request_body(),
        make_request_body(
            Amount="5", ProductCategory="é\n", Extra={"a": [1, None, True]}
        ),
        make_request_body(
            Value={"a": [1]}, ChannelId=[2.5, {"b": "c"}], CountryCode=901
        ),
    ]
    tokens = [*'{}[]",:\\ 0-.e\n\t\0/', "null", "NaN", '"Amount":2,', '"ChannelId":1,']
    bodies_df = create_mutated_texts_df(spark, seed_texts, tokens).toDF("body_json")
    rows = collect_rows(parse_requests(bodies_df))
    assert [row for row in rows if row[1:] != reference_parse_request(row[0])] == []
    assert {row[-2] for row in rows} == {
        None,
        "not_object",
        "missing_field",
        "wrong_type",
    }
