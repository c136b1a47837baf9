"""Skew-aware joins between a large fact table and a lookup table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType

BROADCAST_LIMIT_BYTES = 64 * 1024**2
_MAX_HOT_KEYS = 5_000


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    lookup_bytes: int | None = None,
    traffic: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``lookup_df``, which must be unique on ``key``, preserving the fact row count.

    A lookup table within ``BROADCAST_LIMIT_BYTES`` is broadcast. A larger one uses a shuffle join,
    with hot keys and null keys salted to spread their fact rows across all partitions.

    Args:
        lookup_df: read more than once, so it should be stored or materialized.
        lookup_bytes: size of ``lookup_df``, if already computed with :func:`estimate_size_bytes`.
        traffic: a table with the same ``key`` distribution as ``fact_df``, scanned in its place
            to detect hot keys. Needed for a stream, and useful if ``fact_df`` is expensive.
    """
    spark = fact_df.sparkSession
    if lookup_bytes is None:
        lookup_bytes = lookup_df.agg(estimate_size_bytes(lookup_df)).first()[0]
    if lookup_bytes <= BROADCAST_LIMIT_BYTES and _is_broadcast_enabled(spark):
        return fact_df.join(broadcast(lookup_df), key, "left")

    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    traffic = fact_df if traffic is None else traffic
    hot_keys = (
        []
        if traffic.isStreaming
        else _find_hot_keys(traffic, key, 0.5 / num_partitions)
    )
    return _salted_join(fact_df, lookup_df, key, hot_keys, num_partitions)


def estimate_size_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression estimating the size of ``df`` as an in-memory hash table."""
    row_bytes = lit(16 * (len(df.columns) + 1))
    for field in df.schema:
        if not isinstance(field.dataType, NumericType):
            row_bytes += zeroifnull(octet_length(col(field.name).cast("string")))
    return coalesce(F.sum(row_bytes), lit(0))


def _is_broadcast_enabled(spark: SparkSession) -> bool:
    return not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")


def _find_hot_keys(df: DataFrame, key: str, min_share: float) -> list:
    """Find keys above ``min_share`` of the rows, using a fixed-size sketch to avoid a shuffle."""
    sketch = expr(f"approx_top_k(`{key}`, {_MAX_HOT_KEYS}, {4 * _MAX_HOT_KEYS})")
    total_rows, top_keys = df.agg(F.count("*"), sketch).first()
    return [
        item
        for item, count in top_keys
        if item is not None and count > total_rows * min_share
    ]


def _salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, key: str, hot_keys: list, num_salts: int
) -> DataFrame:
    is_hot = col(key).isin(hot_keys)
    # Salt by input partition ID: unlike a row hash it separates duplicate rows, and unlike a
    # random number it is stable across task retries.
    salt = when(is_hot | isnull(key), spark_partition_id() % num_salts).otherwise(0)
    exploded_salt = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    return (
        fact_df.withColumn("_salt", salt)
        .join(
            lookup_df.withColumn("_salt", exploded_salt).hint("merge"),
            [key, "_salt"],
            "left",
        )
        .drop("_salt")
    )
