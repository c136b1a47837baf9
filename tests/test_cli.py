"""End-to-end CLI tests, from on-disk CSV files to scoring responses."""

from pathlib import Path

import pytest

from riskloom.cli import main
from riskloom.models.registry import ModelRegistry
from riskloom.plans.explore import Exploration
from riskloom.plans.ingest import ExportStore
from riskloom.queries import exports, feeds, scoring
from riskloom.sources.csv_files import publish_transactions, read_transactions
from riskloom.sources.tables import read_table, table_path
from riskloom.storage.editions import resolve_path
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_column,
    data_dir,
    collect_rows,
)


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


def read_output(spark, folder: Path):
    return spark.read.parquet(resolve_path(spark, str(folder)))


def write_exports(spark, source_dir: str, target_dir: Path) -> None:
    for name, _, text in sorted(
        collect_rows(read_table(spark, source_dir, "export_lines"))
    ):
        (target_dir / name).parent.mkdir(parents=True, exist_ok=True)
        with (target_dir / name).open("a", encoding="utf-8") as file:
            print(text, file=file)


def test_retrain_runs_end_to_end_from_csv_files(spark, run, tmp_path):
    input_dir = data_dir("sf0.01")
    output_dir = tmp_path / "out"
    write_exports(spark, input_dir, tmp_path / "exports")
    requests_path = table_path(input_dir, "score_requests")
    options = ["--as-of", "2025-01-01", "--models", "logistic_regression", "--no-folds"]
    assert (
        run("retrain", tmp_path / "exports", requests_path, output_dir, *options) == 0
    )

    exploration = Exploration.current(spark, str(output_dir / "exploration"))
    assert_matches_sql(exploration.accounts(), exports.EXPORT_ACCOUNTS_SQL, input_dir)
    records = exports.csv_scan(spark, input_dir).drop("file_name", "line_no")
    assert_rows_equal(exploration.transactions(), records)
    histogram_total = sum(
        collect_column(exploration.report("amount_histogram"), "row_count")
    )
    assert histogram_total == records.filter("amount is not null").count()
    assert len(list(output_dir.glob("exploration/*/reports/*/_SUCCESS"))) == 14

    [run_id] = collect_column(
        ModelRegistry(spark, str(output_dir / "registry")).versions.read(), "run_id"
    )
    responses = read_output(spark, output_dir / "answers")
    scored_df = responses.filter(
        f"model_version = '{run_id}' and risk_probability between 0 and 1"
    )
    valid_df = scoring.parse_requests(spark, input_dir).filter("reject_reason is null")
    assert_rows_equal(scored_df.select("request_id"), valid_df.select("request_id"))


def test_prepare_accepts_load_output(spark, run, odd_dir, tmp_path):
    assert run("load", table_path(odd_dir, "raw_payments"), tmp_path / "loaded") == 0
    transactions_path = tmp_path / "loaded" / "transactions"
    assert run("prepare", transactions_path, tmp_path / "table") == 0
    training_df = spark.read.parquet(
        f"{resolve_path(spark, str(tmp_path / 'table'))}/rows"
    )
    customers = read_output(spark, transactions_path).select("customer_id").distinct()
    assert "features" in training_df.columns
    assert_rows_equal(training_df.select("customer_id"), customers)


def test_ingested_exports_can_be_labelled(spark, run, odd_dir, tmp_path):
    assert run("ingest", table_path(odd_dir, "export_lines"), tmp_path / "store") == 0
    assert run("label", tmp_path / "store", tmp_path / "labels") == 0
    labels = read_output(spark, tmp_path / "labels").select("customer_id", "frequency")
    assert_rows_equal(labels, [("c1", 1), ("c2", 0)])


def test_explore_and_ingest_preserve_multiline_fields(spark, run, tmp_path):
    payments = read_table(spark, data_dir("sf0.01"), "payments")
    csv_dir = str(tmp_path / "files")
    assert not payments.filter("contains(product_category, '\\n')").isEmpty()
    publish_transactions(payments, csv_dir)
    assert (
        run("explore", csv_dir, tmp_path / "explored")
        == run("ingest", csv_dir, tmp_path / "t")
        == 0
    )
    expected = read_transactions(spark, csv_dir)
    assert_rows_equal(
        Exploration.current(spark, f"{tmp_path}/explored").transactions(), expected
    )
    assert_rows_equal(
        ExportStore(spark, f"{tmp_path}/t").transactions()[expected.columns], expected
    )


def test_profile_output_provides_customer_history_and_account_metrics(
    spark, run, odd_dir, tmp_path
):
    payments_path = table_path(odd_dir, "payments")
    requests_path = table_path(odd_dir, "score_requests")
    assert run("profile", payments_path, tmp_path / "history") == 0
    assert run("stream-features", payments_path, tmp_path / "features") == 0
    request_ids_with_history = []
    for source in ("history", "features"):
        output_dir = tmp_path / f"from-{source}"
        assert (
            run(
                "score",
                requests_path,
                odd_dir,
                output_dir,
                f"--{source}",
                tmp_path / source,
            )
            == 0
        )
        # CSV cannot distinguish an empty customer ID from null.
        responses = read_output(spark, output_dir).filter(
            "has_history and customer_id != ''"
        )
        request_ids_with_history.append(sorted(collect_column(responses, "request_id")))
    assert request_ids_with_history[0] == request_ids_with_history[1] != []

    feed_path = table_path(odd_dir, "raw_payments")
    assert (
        run("load", feed_path, tmp_path / "loaded", "--accounts", tmp_path / "history")
        == 0
    )
    expected = feeds.load_transactions(spark, odd_dir)
    assert_rows_equal(
        read_output(spark, tmp_path / "loaded/transactions")[expected.columns], expected
    )


def test_raw_feed_is_parsed_for_commands_requiring_typed_input(
    spark, run, odd_dir, tmp_path
):
    assert run("segment", table_path(odd_dir, "raw_payments"), tmp_path) == 0
    customers = feeds.load_transactions(spark, odd_dir).select("customer_id").distinct()
    assert_rows_equal(read_output(spark, tmp_path).select("customer_id"), customers)


def test_builtin_query_prints_and_writes_results(spark, run, odd_dir, tmp_path, capsys):
    assert run("query", "require_columns", odd_dir, "--output", tmp_path) == 0
    assert "missing_to_label" in capsys.readouterr().out
    assert_rows_equal(
        read_output(spark, tmp_path), exports.require_columns(spark, odd_dir)
    )


def test_rfm_thresholds_are_configurable(spark, run, odd_dir, tmp_path):
    threshold_args = [
        "--recency-limit",
        "999",
        "--frequency-limit",
        "0",
        "--monetary-limit",
        "1e9",
    ]
    feed_path = table_path(odd_dir, "raw_payments")
    assert (
        run("label", feed_path, tmp_path, "--as-of", "2025-01-01", *threshold_args) == 0
    )
    assert set(collect_column(read_output(spark, tmp_path), "is_high_risk")) == {0}


def test_invalid_input_logs_error_and_returns_nonzero_exit_code(
    run, odd_dir, tmp_path, caplog
):
    assert run("train", table_path(odd_dir, "backtest_scores"), tmp_path) == 1
    assert "lacks required columns: amount, channel_id" in caplog.text
    assert run("label", tmp_path / "nowhere", tmp_path) == 1
    assert "no data files" in caplog.text
