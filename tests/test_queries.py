"""Tests comparing every query that has a SQL equivalent with its DuckDB result."""

import pytest

from riskloom.queries import (
    accounts,
    evaluation,
    exports,
    features,
    feeds,
    labels,
    profile,
    scoring,
    streams,
    training,
)
from tests.support import assert_matches_sql, data_dir, get_physical_plan

SQL = {
    exports.explore_transactions: exports.EXPORT_ACCOUNTS_SQL,
    exports.csv_scan: exports.EXPORT_RECORDS_SQL,
    exports.malformed_export_lines: exports.MALFORMED_LINES_SQL,
    exports.csv_infer_types: exports.INFERRED_TYPES_SQL,
    exports.require_columns: exports.ABSENT_COLUMNS_SQL,
    exports.csv_strict_load: exports.LOAD_VERDICTS_SQL,
    exports.profile_export_columns: exports.COLUMN_PROFILE_SQL,
    exports.csv_sink: exports.CSV_ROUND_TRIP_SQL,
    feeds.load_transactions: feeds.LOADED_FEED_SQL,
    feeds.preview_rows: feeds.FIRST_ROWS_SQL,
    feeds.rejected_transactions: feeds.REJECTED_ROWS_SQL,
    feeds.bad_timestamp_report: feeds.BAD_TIMES_SQL,
    profile.schema_profile: profile.SCHEMA_PROFILE_SQL,
    profile.missing_counts: profile.MISSING_COUNTS_SQL,
    profile.distinct_counts: profile.DISTINCT_COUNTS_SQL,
    profile.describe_numeric: profile.NUMERIC_STATISTICS_SQL,
    profile.describe_categorical: profile.TEXT_STATISTICS_SQL,
    profile.category_distribution: profile.CATEGORY_SHARES_SQL,
    profile.correlation_matrix: profile.CORRELATIONS_SQL,
    profile.amount_histogram: profile.AMOUNT_HISTOGRAM_SQL,
    profile.amount_density: profile.AMOUNT_DENSITY_SQL,
    profile.amount_box_stats: profile.AMOUNT_BOX_SQL,
    profile.iqr_outlier_summary: profile.OUTLIER_SUMMARY_SQL,
    profile.iqr_outlier_rows: profile.OUTLIER_ROWS_SQL,
    profile.fraud_rates: profile.FRAUD_RATES_SQL,
    profile.fraud_rates_by_group: profile.GROUP_FRAUD_RATES_SQL,
    accounts.rfm_account_snapshot: accounts.ACCOUNT_MEASURES_SQL,
    accounts.enrich_with_rfm: accounts.ENRICHED_TRANSACTIONS_SQL,
    accounts.incremental_account_rfm: accounts.MERGED_ACCOUNTS_SQL,
    accounts.rfm_histograms: accounts.MEASURE_HISTOGRAMS_SQL,
    accounts.rfm_outlier_counts: accounts.MEASURE_OUTLIERS_SQL,
    accounts.rfm_correlations: accounts.MEASURE_CORRELATIONS_SQL,
    labels.rfm_risk_label: labels.RULE_LABELS_SQL,
    labels.generate_proxy_target: labels.FEED_LABELS_SQL,
    labels.default_rate_label: labels.DEFAULT_LABELS_SQL,
    labels.class_distribution: labels.CLASS_SHARES_SQL,
    labels.label_threshold_sweep: labels.THRESHOLD_SWEEP_SQL,
    labels.label_history: labels.MONTHLY_LABELS_SQL,
    labels.proxy_label_validation: labels.PROXY_VALIDATION_SQL,
    features.customer_features: features.CUSTOMER_FEATURES_SQL,
    features.temporal_features: features.CALENDAR_FEATURES_SQL,
    features.impute_missing: features.FILLED_TRANSACTIONS_SQL,
    features.standard_scale: features.SCALED_MEASURES_SQL,
    features.one_hot_encode: features.INDICATORS_SQL,
    features.label_encode: features.CATEGORY_INDEXES_SQL,
    features.preprocess_transactions: features.TRANSACTION_VECTORS_SQL,
    features.preprocess_new_rows: features.FEED_VECTORS_SQL,
    features.training_table: features.TRAINING_TABLE_SQL,
    features.anova_feature_scores: features.F_SCORES_SQL,
    features.select_features: features.SELECTED_FEATURES_SQL,
    features.woe_table: features.WOE_TABLE_SQL,
    features.woe_information_value: features.INFORMATION_VALUE_SQL,
    features.woe_encode: features.WOE_ENCODED_SQL,
    features.monotonic_woe_bins: features.MONOTONIC_BINS_SQL,
    evaluation.classification_metrics: evaluation.CONFUSION_METRICS_SQL,
    evaluation.roc_auc: evaluation.ROC_AUC_SQL,
    evaluation.run_metrics_table: evaluation.RUN_METRICS_SQL,
    evaluation.best_model: evaluation.BEST_RUNS_SQL,
    evaluation.risk_category_outcomes: evaluation.CATEGORY_OUTCOMES_SQL,
    scoring.parse_requests: scoring.PARSED_REQUESTS_SQL,
    scoring.score_batch: scoring.RESPONSES_SQL,
    scoring.score_with_history: scoring.HISTORY_RESPONSES_SQL,
    scoring.score_customers: scoring.CUSTOMER_SCORES_SQL,
    scoring.score_explanations: scoring.CONTRIBUTIONS_SQL,
    scoring.compare_model_versions: scoring.DECISION_CHANGES_SQL,
    scoring.unseen_request_categories: scoring.UNSEEN_CATEGORIES_SQL,
    streams.stream_clean_transactions: streams.CLEAN_FEED_SQL,
    streams.stream_risk_labels: streams.CURRENT_LABELS_SQL,
    streams.stream_customer_features: features.CUSTOMER_FEATURES_SQL,
    streams.score_stream: scoring.RESPONSES_SQL,
    streams.stream_score_with_history: scoring.HISTORY_RESPONSES_SQL,
    streams.stream_request_summary: streams.HOURLY_REQUESTS_SQL,
    training.training_checks: training.TRAINING_CHECKS_SQL,
    training.class_weights: training.CLASS_WEIGHTS_SQL,
}

parametrize_queries = pytest.mark.parametrize(
    "query", SQL, ids=lambda query: query.__name__
)


@parametrize_queries
def test_matches_sql_on_sample_tables(spark, query):
    sample_dir = data_dir("sf0.001")
    assert_matches_sql(query(spark, sample_dir), SQL[query], sample_dir)


@parametrize_queries
def test_matches_sql_on_edge_cases_using_large_table_code_paths(
    spark, odd_dir, as_if_large, query
):
    result_df = query(spark, odd_dir)
    assert_matches_sql(result_df, SQL[query], odd_dir)
    plan = get_physical_plan(result_df)
    assert not any(
        slow_operator in plan
        for slow_operator in ("Cartesian", "NestedLoop", "EvalPython")
    )


def test_labelling_uses_one_pruned_scan_and_one_shuffle(spark):
    plan = get_physical_plan(labels.rfm_risk_label(spark, data_dir("sf0.001")))
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert "struct<customer_id:string,amount:double,start_time:timestamp>" in plan
    assert "IsNotNull(customer_id)" in plan and "partial_max" in plan
