"""Jobs that label customers, either by rule from a raw feed or by clustering."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull, when

from riskloom.models.segments import assign_segments, label_least_engaged
from riskloom.operators.cleaning import (
    get_invalid_time_examples,
    require_columns,
    validate_feed,
)
from riskloom.operators.labels import RiskRule, activity_aggregates
from riskloom.plans.prepare import build_labelled_customers
from riskloom.schema import LABEL_INPUTS
from riskloom.storage.editions import publish_table
from riskloom.storage.scratch import materialize

logger = logging.getLogger(__name__)


def label_feed(feed: DataFrame, rule: RiskRule) -> DataFrame:
    """Label the customers of a text feed by rule, and warn about unparseable timestamps.

    Rows with such timestamps are excluded, but form a single group so that one aggregation gives
    both their count and the labels. Rows with an unparseable amount still count as recent activity.
    """
    require_columns(feed, ["record_id", *LABEL_INPUTS])
    is_invalid_time = isnull("start_time")
    group_keys = when(~is_invalid_time, col("customer_id")).alias(
        "customer_id"
    ), is_invalid_time.alias("failed")
    grouped = validate_feed(feed).groupBy(*group_keys)
    activity_df = materialize(
        grouped.agg(*activity_aggregates(), count("*").alias("row_count"))
    )
    for invalid_group in activity_df.filter("failed").collect():
        examples = [
            row.raw_start_time for row in get_invalid_time_examples(feed).collect()
        ]
        logger.warning(
            "%d times could not be read, such as %r", invalid_group.row_count, examples
        )
    return rule.apply(
        activity_df.filter("customer_id != ''").drop("failed", "row_count")
    )


def build_segmented_customers(
    transactions: DataFrame, as_of: datetime, num_segments: int = 3
) -> DataFrame:
    """Build the customer feature table, with the least engaged segment labelled high-risk.

    Segments are assigned directly on the feature table, so no customer can be dropped.
    """
    customers = build_labelled_customers(transactions, RiskRule(as_of))
    return label_least_engaged(assign_segments(customers, num_segments))


def label_by_segment(
    transactions: DataFrame, output: str, as_of: datetime, num_segments: int = 3
) -> DataFrame:
    """Write the result of :func:`build_segmented_customers` and return the stored table."""
    return publish_table(
        build_segmented_customers(transactions, as_of, num_segments), output
    )
