"""Load a text feed of transactions for training."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskloom.operators.accounts import join_account_rfm
from riskloom.operators.cleaning import log_dropped_rows, require_columns, validate_feed
from riskloom.schema import TRAINING_INPUTS
from riskloom.storage.editions import VersionedFolder
from riskloom.storage.scratch import materialize
from riskloom.storage.screened_table import ValidatedTable, create_quarantine_writer

logger = logging.getLogger(__name__)

PREVIEW_ROWS = 5


@dataclass(frozen=True)
class LoadedFeed:
    """A feed's valid transactions, a preview of them, and the rejected rows with raw values."""

    transactions: DataFrame
    preview: DataFrame
    rejected: DataFrame
    dropped_rows: int


def get_preview_rows(transactions: DataFrame) -> DataFrame:
    """Return the first few rows by ``record_id`` for manual inspection."""
    return transactions.orderBy("record_id").limit(PREVIEW_ROWS)


def load_feed(
    feed: DataFrame,
    output: str,
    accounts: DataFrame | None = None,
    strict: bool = False,
) -> LoadedFeed:
    """Parse the feed once into ``output``, quarantining rows without a customer, time or amount.

    Args:
        accounts: the stored account table. Its measures are joined to each transaction by
            matching the account id to the customer id.
        strict: fail on an unparseable timestamp instead of dropping its row.
    """
    spark = feed.sparkSession
    validated_df = validate_feed(
        require_columns(feed, ["record_id", *TRAINING_INPUTS]), strict
    )
    with VersionedFolder(spark, output).new_edition() as path:
        create_quarantine_writer(validated_df).save(path)
    table = ValidatedTable(
        spark, path, validated_df.schema, feed.columns, validated_df.columns
    )

    transactions = table.accepted()
    rejected_df = table.rejected()
    preview = get_preview_rows(transactions)
    logger.info("first transactions: %s", preview.collect())
    dropped_count = rejected_df.count()
    log_dropped_rows(dropped_count)
    if accounts is not None:
        transactions = join_account_rfm(
            transactions, materialize(accounts), key="customer_id"
        )
    return LoadedFeed(transactions, preview, rejected_df, dropped_count)
