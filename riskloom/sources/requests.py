"""Parse and validate the JSON bodies of scoring requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    isnull,
    lit,
    regexp_extract,
    when,
)

from riskloom.functions.json_text import (
    decode_object,
    is_object,
    get_json_field,
    string_content,
)
from riskloom.functions.numbers import parse_number
from riskloom.operators.reshape import select_with_optimizer_barrier
from riskloom.schema import MONEY_COLUMNS

# Maps column names to required JSON fields, in validation order.
REQUEST_FIELDS = {
    "account_id": "AccountId",
    "amount": "Amount",
    "txn_value": "Value",
    "product_category": "ProductCategory",
    "channel_id": "ChannelId",
    "country_code": "CountryCode",
    "start_time_text": "TransactionStartTime",
}


def parse_requests(requests_df: DataFrame) -> DataFrame:
    """Add the decoded fields of ``body_json``, or a ``reject_reason`` and its ``bad_field``.

    The reason is the first of 'not_object', 'missing_field' and 'wrong_type' that applies. Monetary
    fields may be JSON numbers or numeric strings; all other fields must be strings. The decoded
    fields of a rejected request are null. Supports batch and streaming DataFrames.
    """
    input_columns = requests_df.columns
    body = col("decoded")
    decoded = decode_object(col("body_json"), REQUEST_FIELDS.values())
    raw_fields = {
        name: get_json_field(body, field) for name, field in REQUEST_FIELDS.items()
    }
    typed_fields = {
        name: _cast_field(name, value) for name, value in raw_fields.items()
    }
    first_error = coalesce(
        when(~is_object(body), _validation_error("not_object")),
        *(
            when(value.isNull(), _validation_error("missing_field", name))
            for name, value in raw_fields.items()
        ),
        *(
            when(isnull(name), _validation_error("wrong_type", name))
            for name in typed_fields
        ),
    )
    for projection in ({"decoded": decoded}, typed_fields, {"fault": first_error}):
        requests_df = select_with_optimizer_barrier(requests_df, ["*"], projection)
    return requests_df.select(
        *input_columns,
        *(when(isnull("fault"), col(name)).alias(name) for name in typed_fields),
        get("fault", 0).alias("reject_reason"),
        get("fault", 1).alias("bad_field"),
    )


def get_valid_requests(requests_df: DataFrame) -> DataFrame:
    """Return the requests that pass :func:`parse_requests`, with their decoded fields."""
    parsed_df = parse_requests(requests_df)
    return parsed_df.filter("reject_reason is null").drop(
        "body_json", "reject_reason", "bad_field"
    )


def guess_account_id() -> Column:
    """Extract the account ID from ``body_json`` with a cheap regex suited to traffic estimates."""
    return regexp_extract("body_json", r'"AccountId"\s*:\s*"([^"]*)"', 1)


def _cast_field(column: str, value: Column) -> Column:
    text = string_content(value)
    return parse_number(coalesce(text, value)) if column in MONEY_COLUMNS else text


def _validation_error(reason: str, column: str | None = None) -> Column:
    return array(lit(reason), lit(REQUEST_FIELDS.get(column)))
