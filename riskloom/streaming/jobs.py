"""Streaming job entry points.

Each job reads Parquet files as they arrive at ``source`` and writes its table and checkpoint under
``output``. With a trigger ``interval`` such as '1 minute' it runs until stopped; without one it
processes the available data and stops. Restarting with the same ``output`` resumes from the
checkpoint.

No job sets a watermark, because late data must never be dropped. The state is one small row per
customer, customer-category pair, or hour.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskloom.models.registry import load_model
from riskloom.models.scoring import (
    SCORED_REQUESTS_SCHEMA,
    REJECTION_COLUMNS,
    RESPONSE_COLUMNS,
    score_request_batch,
    summarize_by_hour,
    filter_requested_histories,
)
from riskloom.operators.cleaning import normalize, validate_feed
from riskloom.operators.labels import RiskRule, aggregate_customer_activity
from riskloom.schema import PAYMENTS_SCHEMA, RAW_PAYMENTS_SCHEMA, REQUESTS_SCHEMA
from riskloom.sources.tables import stream_table
from riskloom.storage.editions import VersionedFolder
from riskloom.storage.keyed_table import KeyedTable
from riskloom.storage.screened_table import ValidatedTable
from riskloom.streaming import features
from riskloom.streaming.sinks import (
    RunningStream,
    append_batches,
    append_with_quarantine,
    read_upserted,
    upsert_changes,
)


@dataclass(frozen=True)
class LabelTable:
    """Reader for :func:`maintain_labels` output. Recency and label are computed at read time."""

    activity: KeyedTable
    rule: RiskRule

    def read(self) -> DataFrame:
        return self.rule.apply(self.activity.read())


@dataclass(frozen=True)
class ResponseLog:
    """Reader for the responses that :func:`serve_requests` has appended to ``output``."""

    spark: SparkSession
    output: str

    def accepted(self) -> DataFrame:
        return self._read().filter("reject_reason is null").select(*RESPONSE_COLUMNS)

    def rejected(self) -> DataFrame:
        return (
            self._read().filter("reject_reason is not null").select(*REJECTION_COLUMNS)
        )

    def _read(self) -> DataFrame:
        folder = VersionedFolder(self.spark, f"{self.output}/table")
        return folder.read(folder.editions(), SCORED_REQUESTS_SCHEMA)


def clean_feed(
    spark: SparkSession, source: str, output: str, interval: str | None = None
) -> RunningStream[ValidatedTable]:
    """Parse a raw feed, append valid rows and quarantine the rest with a reason and raw text."""
    raw_df = stream_table(spark, source, RAW_PAYMENTS_SCHEMA)
    validated_df = validate_feed(raw_df)
    return append_with_quarantine(
        validated_df, output, raw_df.columns, validated_df.columns, interval
    )


def maintain_labels(
    spark: SparkSession,
    source: str,
    output: str,
    rule: RiskRule,
    interval: str | None = None,
) -> RunningStream[LabelTable]:
    """Incrementally update each customer's activity metrics and risk label.

    Only the latest timestamp, count and total are stored, so inactive customers' recency advances
    without a rewrite, and restarting with a new date or thresholds relabels all customers at once.
    """
    payments_df = normalize(stream_table(spark, source, PAYMENTS_SCHEMA))
    stream = upsert_changes(
        aggregate_customer_activity(payments_df), output, "customer_id", interval
    )
    return RunningStream(stream.query, LabelTable(stream.table, rule))


def read_labels(spark: SparkSession, output: str, rule: RiskRule) -> DataFrame:
    """Read the :func:`maintain_labels` table in a separate job and apply the given risk rule."""
    return rule.apply(read_upserted(spark, output, "customer_id"))


def maintain_features(
    spark: SparkSession, source: str, output: str, interval: str | None = None
) -> RunningStream[features.FeatureTable]:
    """Incrementally update the customer feature table used for history lookups during scoring."""
    agg_df = features.compute_running_aggregates(
        normalize(stream_table(spark, source, PAYMENTS_SCHEMA))
    )
    stream = upsert_changes(
        agg_df,
        output,
        "customer_id",
        interval,
        features.customer_updates,
        features.merge_updates,
    )
    return RunningStream(stream.query, features.FeatureTable(stream.table))


def read_features(spark: SparkSession, output: str) -> DataFrame:
    """Read the :func:`maintain_features` table in a separate job."""
    stored_df = read_upserted(spark, output, "customer_id", features.merge_updates)
    return features.drop_category_counts(stored_df)


def serve_requests(
    spark: SparkSession,
    source: str,
    output: str,
    model_store: str,
    histories_df: DataFrame | None = None,
    interval: str | None = None,
) -> RunningStream[ResponseLog]:
    """Score requests with the production model loaded at startup.

    Each micro-batch filters the histories to its own accounts and detects its own hot keys.
    """
    model = load_model(spark, model_store)

    def score_batch(batch_df: DataFrame) -> DataFrame:
        lookup_df = (
            None
            if histories_df is None
            else filter_requested_histories(histories_df, batch_df)
        )
        return score_request_batch(batch_df, model, lookup_df)

    query = append_batches(
        stream_table(spark, source, REQUESTS_SCHEMA), score_batch, output, interval
    )
    return RunningStream(query, ResponseLog(spark, output))


def monitor_requests(
    spark: SparkSession,
    source: str,
    output: str,
    model_store: str,
    interval: str | None = None,
) -> RunningStream[KeyedTable]:
    """Maintain an hourly summary of the scoring service. A late request updates its hour's row."""
    model = load_model(spark, model_store)
    scored_df = score_request_batch(stream_table(spark, source, REQUESTS_SCHEMA), model)
    return upsert_changes(summarize_by_hour(scored_df), output, "hour_start", interval)
