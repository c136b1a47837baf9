"""Helpers to normalise, deduplicate and filter rows by id before comparing them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, struct

from riskloom.operators.joins import lookup_join


def deduplicate_by_key(df: DataFrame, key_col: str, order_col: str) -> DataFrame:
    """Keep the row with the maximum ``order_col`` for each key, dropping rows with a null key.

    Checks for duplicate keys first to avoid shuffling full rows when the keys are already unique.
    """
    keyed_rows = df.filter(col(key_col).isNotNull())
    key_counts = keyed_rows.groupBy(col(key_col).alias("id")).count()
    if key_counts.filter("count > 1").count() == 0:
        return keyed_rows
    row = struct("*")
    max_row = max_by(row, struct(col(order_col), row.cast("string")))
    return (
        keyed_rows.groupBy(col(key_col).alias("id"))
        .agg(max_row.alias("row"))
        .select("row.*")
    )


def get_unique_documents(docs: DataFrame) -> DataFrame:
    """Apply :func:`select_id_and_text`, then :func:`deduplicate_by_key` on ``doc_id``."""
    return deduplicate_by_key(select_id_and_text(docs), "doc_id", "text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(col("doc_id").cast("long"), text_or_empty("text").alias("text"))


def text_or_empty(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def filter_by_doc_ids(
    docs: DataFrame, doc_ids: DataFrame, listed: bool = True
) -> DataFrame:
    """Keep the documents in ``doc_ids``, or exclude them if ``listed`` is False.

    ``doc_ids`` must be a materialised table of distinct ``doc_id`` values.
    """
    packed = docs.select("doc_id", struct("*").alias("row"))
    flagged = lookup_join(
        packed, doc_ids.select("doc_id", lit(True).alias("listed")), "doc_id"
    )
    return flagged.filter(col("listed").isNotNull() == listed).select("row.*")
