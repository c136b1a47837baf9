"""Customer-level features and transaction calendar features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    dayofmonth,
    isnotnull,
    lit,
    month,
    posexplode,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    weekday,
    when,
    year,
)

from riskloom.functions.numbers import double, sum_squared_deviations, sum_or_zero
from riskloom.functions.times import elapsed_days, utc_date, utc_hour
from riskloom.operators.cleaning import drop_incomplete, require_columns
from riskloom.schema import CATEGORY_COLUMNS, MISSING_CATEGORY, TRAINING_INPUTS

_FEATURE_PREFIXES = {"amount": "amount", "txn_value": "value"}


def money_aggregates() -> list[Column]:
    """Return the aggregate expressions for a customer's numeric model features."""
    aggregates = []
    for column, prefix in _FEATURE_PREFIXES.items():
        aggregates += [
            avg(column).alias(f"{prefix}_mean"),
            sum_or_zero(column).alias(f"{prefix}_sum"),
            stddev_samp(column).alias(f"{prefix}_std"),
        ]
    return aggregates


def summarise_customers(transactions: DataFrame) -> DataFrame:
    """Compute model features, active span, latest timestamp and payment count per ``customer_id``.

    Aggregation runs in two stages: first by customer and category for each categorical column,
    then by customer. The state per key has a fixed size, regardless of how many payments or
    categories a customer has. Spark's ``mode`` would keep a map per customer instead, which also
    prevents code generation.
    """
    is_first_column = col("column_no") == 0
    masked_columns = {
        name: when(is_first_column, col(name))
        for name in (*_FEATURE_PREFIXES, "start_time")
    }
    moments = {"n": F.count, "sum": F.sum, "variance": var_pop}
    category_stats_df = (
        transactions.select(
            "*",
            posexplode(array(*CATEGORY_COLUMNS)).alias("column_no", "category_value"),
        )
        .withColumns(masked_columns)
        .groupBy("customer_id", "column_no", "category_value")
        .agg(
            F.count("*").alias("uses"),
            F.min("start_time").alias("first_time"),
            F.max("start_time").alias("last_time"),
            *(
                f(c).alias(f"{c}_{name}")
                for c in _FEATURE_PREFIXES
                for name, f in moments.items()
            ),
        )
    )
    return category_stats_df.groupBy("customer_id").agg(
        *(
            expr
            for names in _FEATURE_PREFIXES.items()
            for expr in _merge_moments(*names)
        ),
        *(
            extract_mode_category(mode_aggregate(n)).alias(name)
            for n, name in enumerate(CATEGORY_COLUMNS)
        ),
        elapsed_days(F.min("first_time"), F.max("last_time")).alias("active_days"),
        F.max("last_time").alias("last_time"),
        F.sum(when(is_first_column, col("uses"))).alias("frequency"),
    )


def build_customer_features(transactions: DataFrame) -> DataFrame:
    """Build per-customer features from complete transactions."""
    complete_df = drop_incomplete(require_columns(transactions, TRAINING_INPUTS))
    return summarise_customers(complete_df).drop("last_time", "frequency")


def mode_aggregate(column_no: int) -> Column:
    """Aggregate category counts to a column's mode, as the minimum (-count, category) struct."""
    is_candidate = (col("column_no") == column_no) & isnotnull("category_value")
    return F.min(
        when(is_candidate, struct((-col("uses")).alias("minus_uses"), "category_value"))
    )


def extract_mode_category(mode_struct: Column) -> Column:
    """Return the category from a :func:`mode_aggregate` result, or 'missing' if there is none."""
    return coalesce(mode_struct["category_value"], lit(MISSING_CATEGORY))


def single_payment_features() -> dict[str, Column]:
    """Return model features that treat the current row as the customer's entire history."""
    features = {}
    for column, prefix in _FEATURE_PREFIXES.items():
        features[f"{prefix}_mean"] = features[f"{prefix}_sum"] = col(column)
        features[f"{prefix}_std"] = double(None)
    return features | {column: col(column) for column in CATEGORY_COLUMNS}


def extract_calendar_parts(timestamp: Column) -> dict[str, Column]:
    """Extract the UTC hour, day of the month, month, weekday (Monday is 0) and year."""
    date = utc_date(timestamp)
    return {
        "transaction_hour": utc_hour(timestamp),
        "transaction_day": dayofmonth(date),
        "transaction_month": month(date),
        "transaction_weekday": weekday(date),
        "transaction_year": year(date),
    }


def _merge_moments(column: str, prefix: str) -> list[Column]:
    count, total, variance = (
        col(f"{column}_{name}") for name in ("n", "sum", "variance")
    )
    sum_of_squares = F.sum(count * variance) + sum_squared_deviations(
        try_divide(total, count), count
    )
    return [
        try_divide(F.sum(total), F.sum(count)).alias(f"{prefix}_mean"),
        sum_or_zero(total).alias(f"{prefix}_sum"),
        sqrt(try_divide(sum_of_squares, F.sum(count) - 1)).alias(f"{prefix}_std"),
    ]
