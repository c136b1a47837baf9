"""Column profiling. Only nulls count as missing, so run ``normalize`` on transactions first."""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement, permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    covar_pop,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    lit,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from riskloom.functions.numbers import sum_or_zero, has_variation
from riskloom.operators.quantiles import QUARTILES, numeric_value_counts, quantile
from riskloom.operators.ranking import with_running_totals
from riskloom.operators.reshape import (
    aggregate_to_rows,
    create_literal_df,
    select_with_optimizer_barrier,
    value_counts,
    with_placeholder_rows,
)
from riskloom.schema import IDENTIFIER_COLUMNS
from riskloom.storage.scratch import materialize


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, excluding identifiers."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return [name for name in numeric_cols if name not in IDENTIFIER_COLUMNS]


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [name for name, data_type in df.dtypes if data_type == "string"]


def schema_profile(df: DataFrame) -> DataFrame:
    """Return each column's position, data type and non-null count, with the total row count."""
    total_rows = count("*")
    return aggregate_to_rows(
        df,
        (
            {
                "column_name": name,
                "column_position": position,
                "data_type": data_type,
                "total_rows": total_rows,
                "non_missing": count(name),
            }
            for position, (name, data_type) in enumerate(df.dtypes)
        ),
    )


def missing_counts(profile: DataFrame) -> DataFrame:
    """Return null counts from a :func:`schema_profile`, omitting columns without nulls."""
    null_count = (col("total_rows") - col("non_missing")).alias("missing_rows")
    return profile.select("column_name", null_count).filter("missing_rows > 0")


def distinct_counts(df: DataFrame) -> DataFrame:
    """Compute the exact distinct count of each column.

    Columns of the same type are unpivoted, so the shuffle carries one value per row. Multiple
    ``count_distinct`` calls would pad each value to the width of the table.
    """
    columns_by_type = defaultdict(list)
    for name, data_type in df.dtypes:
        columns_by_type[data_type].append(name)
    count_dfs = [
        value_counts(df, names).drop("value") for names in columns_by_type.values()
    ]
    return (
        with_placeholder_rows(reduce(DataFrame.unionByName, count_dfs), df.columns)
        .groupBy("column_name")
        .agg(count("row_count").alias("distinct_values"))
    )


def approx_distinct_counts(df: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate distinct counts with HyperLogLog; 14 bits give a standard error of 0.8%."""
    # Hash first so the sketch accepts any type and counts empty strings, which it otherwise skips.
    hashes = {name: when(isnotnull(name), xxhash64(name)) for name in df.columns}
    return aggregate_to_rows(
        select_with_optimizer_barrier(df, [], hashes),
        (
            {
                "column_name": name,
                "value_count": count(name),
                "distinct_estimate": hll_sketch_estimate(
                    hll_sketch_agg(name, sketch_bits)
                ),
            }
            for name in df.columns
        ),
    )


def describe_numeric(df: DataFrame) -> DataFrame:
    """Compute the count, mean, sample stddev, min, max and exact quartiles per numeric column.

    All statistics are derived from the value counts, so the table is scanned once.
    """
    columns = numeric_columns(df)
    return describe_numeric_from_counts(numeric_value_counts(df, columns), columns)


def describe_numeric_from_counts(
    counts: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute :func:`describe_numeric` from ``row_count`` per ``column_name`` and ``value``."""
    value = col("value")
    row_count = col("row_count")
    counts = counts.withColumn("mass", value * row_count)
    ranked_df = with_running_totals(
        counts, ["column_name"], ["value"], ["row_count", "mass"]
    )
    mean = col("mass_total") / col("row_count_total")
    variance = try_divide(F.sum(row_count * (value - mean) ** 2), F.sum(row_count) - 1)
    return (
        with_placeholder_rows(ranked_df, columns)
        .groupBy("column_name")
        .agg(
            sum_or_zero(row_count).alias("value_count"),
            F.max(mean).alias("mean_value"),
            sqrt(variance).alias("std_dev"),
            F.min(value).alias("min_value"),
            *(
                quantile(fraction).alias(f"q{n}")
                for n, fraction in enumerate(QUARTILES, 1)
            ),
            F.max(value).alias("max_value"),
        )
    )


def describe_categorical(df: DataFrame) -> DataFrame:
    """Compute the count, distinct count and mode (smallest value if tied) per string column."""
    columns = text_columns(df)
    return describe_categorical_from_counts(value_counts(df, columns), columns)


def describe_categorical_from_counts(
    counts: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute :func:`describe_categorical` from ``row_count`` per ``column_name`` and ``value``."""
    sort_key = struct(-col("row_count"), "value")
    return (
        with_placeholder_rows(counts, columns)
        .groupBy("column_name")
        .agg(
            sum_or_zero("row_count").alias("value_count"),
            count("value").alias("distinct_values"),
            F.min(when(isnotnull("value"), sort_key))["value"].alias("top_value"),
            F.max("row_count").alias("top_count"),
        )
    )


def category_distribution(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each category's row count and its share of the column's non-null rows."""
    counts = materialize(value_counts(df, columns))
    totals = counts.groupBy("column_name").agg(F.sum("row_count").alias("total"))
    # Safe to broadcast: the totals have one row per column.
    return counts.join(broadcast(totals), "column_name").select(
        "column_name",
        col("value").alias("category"),
        "row_count",
        (col("row_count") / col("total")).alias("share"),
    )


def correlation_matrix(df: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of every ordered pair of numeric columns in a single pass.

    Each pair uses the rows where both columns are non-null, and yields null if either is constant
    on those rows. Pairs are stacked as rows because a wide aggregation exceeds codegen limits.
    """
    pairs = list(combinations_with_replacement(numeric_columns(df), 2))
    stack_args = ", ".join(
        f"{n}, double(`{a}`), double(`{b}`)" for n, (a, b) in enumerate(pairs)
    )
    stacked_df = df.selectExpr(f"stack({len(pairs)}, {stack_args}) as (pair_no, x, y)")
    # Spark's built-in corr raises an error for a constant column.
    pearson = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    clamped = pearson / greatest(F.abs(pearson), lit(1))
    correlation = when(has_variation("x") & has_variation("y"), clamped)
    pair_stats = (
        stacked_df.filter("x is not null and y is not null")
        .groupBy("pair_no")
        .agg(count("*").alias("n"), correlation.alias("correlation"))
    )
    ordered_pairs = create_literal_df(
        df.sparkSession,
        sorted(
            {
                (n, *names)
                for n, pair in enumerate(pairs)
                for names in permutations(pair)
            }
        ),
        "pair_no int, column_a string, column_b string",
    )
    # Safe to broadcast: the statistics have one row per column pair.
    return ordered_pairs.join(broadcast(pair_stats), "pair_no", "left").select(
        "column_a", "column_b", zeroifnull("n").alias("pair_count"), "correlation"
    )
