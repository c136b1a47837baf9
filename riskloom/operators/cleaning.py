"""Type conversion and row validation for transactions."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from riskloom.errors import MissingColumnsError
from riskloom.functions.numbers import finite_or_null, parse_flag, parse_number
from riskloom.functions.times import parse_time, parse_time_strictly
from riskloom.operators.reshape import select_with_optimizer_barrier
from riskloom.schema import (
    FLAG_COLUMNS,
    IDENTIFIER_COLUMNS,
    LABEL_INPUTS,
    MONEY_COLUMNS,
)

logger = logging.getLogger(__name__)


def require_columns(
    df: DataFrame, columns: Iterable[str], source: str = "the input"
) -> DataFrame:
    """Return ``df``, or raise ``MissingColumnsError`` listing all missing columns."""
    if missing_columns := set(columns).difference(df.columns):
        raise MissingColumnsError(missing_columns, source)
    return df


def normalize(transactions: DataFrame) -> DataFrame:
    """Normalize typed transactions to the schema that the operators expect.

    NaN and infinite values become null, identifiers are cast to strings, and dates and
    timezone-naive timestamps are interpreted as UTC.
    """
    conversions = {}
    for name, data_type in transactions.dtypes:
        if name in IDENTIFIER_COLUMNS and data_type != "string":
            conversions[name] = col(name).cast("string")
        elif data_type in ("double", "float") or (
            name in MONEY_COLUMNS and data_type != "string"
        ):
            conversions[name] = finite_or_null(col(name).cast("double"))
        elif data_type in ("timestamp_ntz", "date"):
            conversions[name] = parse_time(col(name).cast("string"))
    return transactions.withColumns(conversions)


def parse_columns(transactions: DataFrame, strict: bool = False) -> DataFrame:
    """Parse the monetary, timestamp and flag columns that are still strings.

    Unparseable values become null; with ``strict``, an unparseable timestamp fails the job instead.
    """
    parsers = {
        **dict.fromkeys(MONEY_COLUMNS, parse_number),
        **dict.fromkeys(FLAG_COLUMNS, parse_flag),
        "start_time": parse_time_strictly if strict else parse_time,
    }
    string_columns = [
        name for name, data_type in transactions.dtypes if data_type == "string"
    ]
    return transactions.withColumns(
        {name: parsers[name](col(name)) for name in string_columns if name in parsers}
    )


def drop_incomplete(transactions: DataFrame) -> DataFrame:
    """Drop typed transactions with a null customer, timestamp or amount."""
    is_complete = " and ".join(f"{name} is not null" for name in LABEL_INPUTS)
    return require_columns(transactions, LABEL_INPUTS).filter(is_complete)


def validate_feed(feed: DataFrame, strict: bool = False) -> DataFrame:
    """Parse a raw text feed and tag each invalid row with a ``reject_reason``.

    The reason is the first of 'no_customer', 'bad_time' and 'bad_amount' that applies. Rejected
    rows keep their original strings in ``raw_start_time`` and ``raw_amount``. Supports both batch
    and streaming DataFrames.
    """
    require_columns(feed, LABEL_INPUTS)
    raw_df = feed.withColumnsRenamed(
        {"start_time": "raw_start_time", "amount": "raw_amount"}
    )
    raw_time = col("raw_start_time")
    raw_amount = col("raw_amount")
    parsed_time = parse_time_strictly(raw_time) if strict else parse_time(raw_time)
    parsed_df = select_with_optimizer_barrier(
        raw_df,
        raw_df.columns,
        {"start_time": parsed_time, "amount": parse_number(raw_amount)},
    )
    reject_reason = (
        when(coalesce("customer_id", lit("")) == "", "no_customer")
        .when(isnull("start_time"), "bad_time")
        .when(isnull("amount"), "bad_amount")
    )
    return parse_columns(parsed_df).select(
        *feed.columns,
        reject_reason.alias("reject_reason"),
        when(reject_reason.isNotNull(), raw_time).alias("raw_start_time"),
        when(reject_reason.isNotNull(), raw_amount).alias("raw_amount"),
    )


def log_dropped_rows(row_count: int) -> None:
    """Log the number of incomplete transactions that a job dropped."""
    level = logging.WARNING if row_count else logging.INFO
    logger.log(
        level, "dropped %d rows without a customer, a time or an amount", row_count
    )


def get_invalid_time_examples(feed: DataFrame, max_examples: int = 5) -> DataFrame:
    """Return the record ID and raw value of the first rows with a null or unparseable timestamp."""
    invalid_df = feed.filter(parse_time(col("start_time")).isNull()).orderBy(
        "record_id"
    )
    return invalid_df.limit(max_examples).select(
        "record_id", col("start_time").alias("raw_start_time")
    )


def build_invalid_time_report(feed: DataFrame, max_examples: int = 5) -> DataFrame:
    """Number the rows of :func:`get_invalid_time_examples` and add failed and total row counts."""
    failed_rows = count_if(parse_time(col("start_time")).isNull()).alias("failed_rows")
    totals_df = feed.agg(struct(failed_rows, count("*").alias("total_rows")))
    example_no = row_number().over(Window.orderBy("record_id")).alias("example_no")
    examples_df = get_invalid_time_examples(feed, max_examples).select(example_no, "*")
    return examples_df.withColumn("totals", totals_df.scalar()).select(
        *examples_df.columns, "totals.*"
    )
