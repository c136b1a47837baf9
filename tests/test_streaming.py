"""Streaming results must match batch results for any arrival order, across restarts and crashes."""

import json
from collections import Counter
from collections.abc import Iterator
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import input_file_name, lit

from riskloom.errors import ModelNotFoundError
from riskloom.models.registry import load_model
from riskloom.models.scoring import score_request_batch, summarize_by_hour
from riskloom.operators.customers import build_customer_features
from riskloom.operators.labels import risk_labels
from riskloom.plans.load import load_feed
from riskloom.plans.serve import serve_batch
from riskloom.queries.inputs import RISK_RULE, read_payments
from riskloom.schema import PAYMENTS_SCHEMA, REQUESTS_SCHEMA
from riskloom.sources.requests import REQUEST_FIELDS
from riskloom.sources.tables import read_table
from riskloom.storage.scratch import stage
from riskloom.streaming import jobs
from tests.support import (
    arrow_table,
    assert_rows_equal,
    collect_column,
    make_payment,
    utc,
    write_parquet,
)


@pytest.fixture
def source(tmp_path) -> str:
    (tmp_path / "source").mkdir()
    return str(tmp_path / "source")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def arrivals(odd_dir, source):
    """Write a table to the source as two interleaved files, so most rows in the second arrive late."""

    def write_source_files(table_name: str) -> Iterator[None]:
        rows = pq.read_table(f"{odd_dir}/{table_name}.parquet")
        for part in (0, 1):
            pq.write_table(
                rows.take(list(range(part, len(rows), 2))), f"{source}/{part}.parquet"
            )
            yield

    return write_source_files


def delete_first_commit(output_dir: str) -> None:
    """Simulate a crash after the first batch is written but before its checkpoint commit."""
    for file in (Path(output_dir) / "checkpoint" / "commits").iterdir():
        file.unlink()


def test_clean_feed_resumes_and_replays_without_duplicates(
    spark, odd_dir, arrivals, source, output
):
    files = arrivals("raw_payments")
    next(files)
    jobs.clean_feed(spark, source, output).finish()
    delete_first_commit(output)
    next(files)
    streamed = jobs.clean_feed(spark, source, output).finish()

    batch = load_feed(read_table(spark, odd_dir, "raw_payments"), f"{output}-batch")
    assert_rows_equal(streamed.accepted(), batch.transactions)
    assert_rows_equal(streamed.rejected(), batch.rejected)


def test_feature_updates_are_idempotent_on_batch_replay(
    spark, odd_dir, arrivals, source, output
):
    files = arrivals("payments")
    next(files)
    jobs.maintain_features(spark, source, output).finish()
    delete_first_commit(output)
    next(files)
    streamed = jobs.maintain_features(spark, source, output).finish()
    assert_rows_equal(
        streamed.read(), build_customer_features(read_payments(spark, odd_dir))
    )


def test_category_mode_uses_cumulative_counts_across_batches(spark, source, output):
    batches = [
        {"holds": "bbb", "overtaken": "aab", "tied": "bba", "late": [None]},
        {"holds": "aa", "overtaken": "bb", "tied": "a", "late": "c"},
    ]
    for n, batch in enumerate(batches):
        rows = [
            make_payment(customer, channel_id=c)
            for customer, channels in batch.items()
            for c in channels
        ]
        write_parquet(Path(source) / f"{n}.parquet", rows, PAYMENTS_SCHEMA)
        jobs.maintain_features(spark, source, output).finish()
    features_df = jobs.read_features(spark, output)
    expected_modes = {"holds": "b", "overtaken": "b", "tied": "a", "late": "c"}
    assert_rows_equal(features_df["customer_id", "channel_id"], expected_modes.items())
    assert_rows_equal(features_df, build_customer_features(spark.read.parquet(source)))


def test_labels_recover_after_crash(
    spark, odd_dir, arrivals, source, output, crash_before_publishing
):
    files = arrivals("payments")
    next(files)
    with crash_before_publishing():
        jobs.maintain_labels(spark, source, output, RISK_RULE).finish()
    next(files)
    streamed = jobs.maintain_labels(spark, source, output, RISK_RULE).finish()
    assert_rows_equal(
        streamed.read(), risk_labels(read_payments(spark, odd_dir), RISK_RULE)
    )


def test_running_stream_rewrites_only_changed_customers(spark, source, output):
    stream = jobs.maintain_labels(
        spark, source, output, RISK_RULE, interval="100 milliseconds"
    )
    batches = [
        [make_payment("a"), make_payment("b")],
        [make_payment("a")] * 4,
        [make_payment("a", "2024-01-01", 999.0)],
    ]
    labels = []
    try:
        for n, rows in enumerate(batches):
            write_parquet(Path(source) / ".arriving", rows, PAYMENTS_SCHEMA)
            (Path(source) / ".arriving").rename(Path(source) / f"{n}.parquet")
            while len(stream.table.activity.folder.editions()) <= n:
                stream.query.processAllAvailable()
            labels += collect_column(
                stream.table.read().filter("customer_id = 'a'"), "is_high_risk"
            )
    finally:
        stream.query.stop()
    assert labels == [1, 0, 1]
    latest_changes_df = spark.read.parquet(stream.table.activity.folder.current())
    assert collect_column(latest_changes_df, "customer_id") == ["a"]


def test_restart_with_later_as_of_date_updates_recency_for_all_customers(
    spark, source, output
):
    later_rule = replace(RISK_RULE, as_of=utc("2025-06-01"))
    for customer, rule in (("idle", RISK_RULE), ("new", later_rule)):
        write_parquet(
            Path(source) / f"{customer}.parquet",
            [make_payment(customer)] * 5,
            PAYMENTS_SCHEMA,
        )
        streamed = jobs.maintain_labels(spark, source, output, rule).finish()
    expected = risk_labels(spark.read.parquet(source), later_rule)
    assert collect_column(expected, "is_high_risk") == [1, 1]
    assert_rows_equal(streamed.read(), expected)
    assert_rows_equal(jobs.read_labels(spark, output, later_rule), expected)


def test_hot_key_appearing_after_stream_start_is_salted_across_tasks(
    spark, odd_dir, source, output, as_if_large, configure, monkeypatch
):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "16")
    configure("spark.sql.files.maxPartitionBytes", "2000")
    # The stub model adds no joins, so the output files reflect the history join's partitioning.
    constant_score = {"risk_probability": lit(0.5)}
    stub_model = SimpleNamespace(
        version="v", score=lambda df: df.withColumns(constant_score)
    )
    monkeypatch.setattr(jobs, "load_model", lambda *_: stub_model)
    histories = stage(build_customer_features(read_payments(spark, odd_dir)))
    # Generate skewed requests, with a third of them from one account.
    default_fields = dict.fromkeys(REQUEST_FIELDS.values(), "1")
    bodies = (
        default_fields | {"AccountId": f"c{n if n % 3 else 1}"} for n in range(3000)
    )
    rows = [(n, utc("2025-01-01"), json.dumps(body)) for n, body in enumerate(bodies)]

    stream = jobs.serve_requests(
        spark, source, output, odd_dir, histories, "100 milliseconds"
    )
    try:
        staging_path = Path(source) / ".arriving"
        pq.write_table(
            arrow_table(rows, REQUESTS_SCHEMA), staging_path, row_group_size=100
        )
        staging_path.rename(Path(source) / "requests.parquet")
        while stream.table.accepted().isEmpty():
            stream.query.processAllAvailable()
    finally:
        stream.query.stop()
    hot_key_df = stream.table.accepted().filter("customer_id = 'c1' and has_history")
    rows_per_task = Counter(
        collect_column(hot_key_df.withColumn("file", input_file_name()), "file")
    )
    # Salts are hashed into 16 partitions, so some collisions are expected.
    assert (
        rows_per_task.total() == 1001
        and len(rows_per_task) >= 8
        and max(rows_per_task.values()) < 1001 / 3
    )


def test_requests_are_served_exactly_once(
    spark, odd_dir, arrivals, source, output, as_if_large
):
    histories = stage(build_customer_features(read_payments(spark, odd_dir)))
    empty_result = jobs.serve_requests(
        spark, source, output, odd_dir, histories
    ).finish()
    assert empty_result.accepted().count() == 0
    files = arrivals("score_requests")
    next(files)
    jobs.serve_requests(spark, source, output, odd_dir, histories).finish()
    delete_first_commit(output)
    next(files)
    streamed = jobs.serve_requests(spark, source, output, odd_dir, histories).finish()

    requests = read_table(spark, odd_dir, "score_requests")
    batch = serve_batch(requests, odd_dir, f"{output}-batch", histories)
    assert_rows_equal(streamed.accepted(), batch.accepted())
    assert_rows_equal(streamed.rejected(), batch.rejected())
    assert_rows_equal(
        streamed.rejected().select(*requests.columns),
        requests.join(streamed.accepted(), "request_id", "anti"),
    )


def test_late_requests_update_hourly_aggregates(
    spark, odd_dir, arrivals, source, output
):
    for _ in arrivals("score_requests"):
        streamed = jobs.monitor_requests(spark, source, output, odd_dir).finish()
    requests = read_table(spark, odd_dir, "score_requests")
    model = load_model(spark, odd_dir)
    assert_rows_equal(
        streamed.read(), summarize_by_hour(score_request_batch(requests, model))
    )


def test_serving_does_not_start_without_a_production_model(
    spark, source, output, tmp_path
):
    with pytest.raises(ModelNotFoundError):
        jobs.serve_requests(spark, source, output, str(tmp_path / "no-models"))
    assert not Path(output).exists()
