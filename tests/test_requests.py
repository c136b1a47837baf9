"""Tests for request validation. All request bodies, including malformed ones, are synthetic."""

from riskloom.sources.requests import parse_requests
from tests.odd_tables import make_request_body
from tests.support import collect_rows, table

VALID_BODY = make_request_body()


def parse(spark, bodies) -> dict:
    parsed_df = parse_requests(
        table(spark, [(body,) for body in bodies], "body_json string")
    )
    return {body: tuple(fields) for body, *fields in collect_rows(parsed_df)}


def with_extra_field(field: str) -> str:
    return f"{VALID_BODY[:-1]}, {field}}}"


def expected_rejection(reason: str, field: str | None = None) -> tuple:
    return (*[None] * 7, reason, field)


def test_ignores_formatting_and_extra_fields(spark):
    bodies = [
        VALID_BODY,
        f" \n{VALID_BODY}\t",
        make_request_body(Amount=" 1e1 ", Value="+12."),
        make_request_body(
            amount="ignored", Device={"Amount": "n/a", "tags": ["]", '"}']}
        ),
        make_request_body(Trace="x" * 200_000, closing=[1], damaged="no"),
        with_extra_field('"Device": {"os": 1, "os": 2}'),
        VALID_BODY.replace("AccountId", "\\u0041ccountId"),
    ]
    expected = ("c1", 10.0, 12.0, "a", "web", "901", "2025-01-02", None, None)
    assert parse(spark, bodies) == dict.fromkeys(bodies, expected)


def test_string_values_are_decoded_but_otherwise_unchanged(spark):
    texts = ["", "s", " 7 ", '"\\' * 100_000, "null", 'a"\\\n🚜', '{"a":1}']
    parsed = parse(spark, [make_request_body(AccountId=text) for text in texts])
    assert sorted(fields[0] for fields in parsed.values()) == sorted(texts)


def test_rejects_body_that_is_not_a_single_valid_json_object(spark):
    bodies = [None, "", " ", "null", "7", '"text"', f"[{VALID_BODY}]", VALID_BODY[:-1]]
    bodies += [
        VALID_BODY + suffix
        for suffix in (
            " junk",
            "]}",
            VALID_BODY,
            f",{VALID_BODY}",
            ',{"closing":true}]}',
        )
    ]
    bodies += [
        VALID_BODY.replace('"', "'"),
        VALID_BODY.replace("10.0", "NaN"),
        VALID_BODY.replace("10.0", "010"),
    ]
    bodies += [
        with_extra_field(field)
        for field in ("", '"a": "\n"', '"a": "\\x"', '"a": 1 /* note */')
    ]
    assert parse(spark, bodies) == dict.fromkeys(
        bodies, expected_rejection("not_object")
    )


def test_reports_first_error_and_checks_missing_fields_before_types(spark):
    expected = {
        "{}": expected_rejection("missing_field", "AccountId"),
        make_request_body(AccountId=5, ChannelId=None): expected_rejection(
            "missing_field", "ChannelId"
        ),
        VALID_BODY.replace("Value", "value"): expected_rejection(
            "missing_field", "Value"
        ),
        make_request_body(CountryCode=901, Value=True): expected_rejection(
            "wrong_type", "Value"
        ),
        make_request_body(CountryCode=901): expected_rejection(
            "wrong_type", "CountryCode"
        ),
        make_request_body(ChannelId=["web"]): expected_rejection(
            "wrong_type", "ChannelId"
        ),
        with_extra_field('"ChannelId": {"a": 1, "a": 2}'): expected_rejection(
            "wrong_type", "ChannelId"
        ),
        make_request_body(Amount=[1]): expected_rejection("wrong_type", "Amount"),
        make_request_body(Amount="NaN"): expected_rejection("wrong_type", "Amount"),
        VALID_BODY.replace("10.0", "1e999"): expected_rejection("wrong_type", "Amount"),
    }
    assert parse(spark, expected) == expected


def test_duplicate_key_uses_last_value(spark):
    overridden_body = with_extra_field('"Amount": 3')
    nulled_body = with_extra_field('"Amount": null')
    parsed = parse(spark, [overridden_body, nulled_body])
    assert parsed[overridden_body][1] == 3.0
    assert parsed[nulled_body] == expected_rejection("missing_field", "Amount")
