"""DataFrame reshaping helpers shared across operators."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small literal DataFrame that, unlike ``createDataFrame``, needs no Python worker."""
    structs = [struct(*map(lit, row)) for row in rows]
    typed_array = array(*structs).cast(f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(typed_array))


def aggregate_to_rows(df: DataFrame, rows: Iterable[Mapping[str, Any]]) -> DataFrame:
    """Compute one row per mapping of column names to aggregates or literals, in a single pass."""
    return df.agg(array(*map(_struct, rows)).alias("rows")).select(inline("rows"))


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns of the same type into (``column_name``, ``value``) rows, dropping nulls."""
    return df.unpivot(list(keep), list(columns), "column_name", "value").filter(
        "value is not null"
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` per (``column_name``, ``value``) for columns of the same type."""
    unpivoted_df = unpivot_columns(df, columns)
    return unpivoted_df.groupBy("column_name", "value").agg(
        count("*").alias("row_count")
    )


def with_placeholder_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add an otherwise null row per ``column_name`` so every column appears after grouping."""
    placeholders = create_literal_df(
        df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return df.unionByName(placeholders, allowMissingColumns=True)


def select_with_optimizer_barrier(
    df: DataFrame, keep: Sequence[str], exprs: Mapping[str, Column]
) -> DataFrame:
    """Select ``keep`` and the expensive expressions in ``exprs``, evaluating each once per row.

    Predicate pushdown inlines a projected expression into every filter that uses it, which would
    parse the same text several times. Wrapping it in a single-row generator prevents this.
    """
    return df.select(*keep, inline(array(_struct(exprs))))


def _struct(fields: Mapping[str, Any]) -> Column:
    return struct(*(lit(value).alias(name) for name, value in fields.items()))
