"""Tests for scoring with stored linear models."""

import json
import math
import shutil

import pytest

from riskloom.errors import ModelNotFoundError
from riskloom.models.registry import load_linear_model
from riskloom.models.scoring import score_request_batch, explain_requests
from riskloom.queries import scoring
from riskloom.schema import MODEL_TERMS_SCHEMA, MODEL_VERSIONS_SCHEMA, REQUESTS_SCHEMA
from riskloom.sources.requests import REQUEST_FIELDS
from riskloom.streaming.jobs import serve_requests
from tests.support import assert_rows_equal, collect_rows, utc, write_parquet


@pytest.fixture
def without_production(odd_dir, tmp_path) -> str:
    tables_dir = shutil.copytree(odd_dir, tmp_path / "tables")
    versions = [(1, "r2", "staging", 0.0)]
    write_parquet(
        tables_dir / "model_versions.parquet", versions, MODEL_VERSIONS_SCHEMA
    )
    return str(tables_dir)


def test_feature_contributions_reproduce_predicted_probability(spark, odd_dir):
    intercept = 0.1
    totals_df = (
        scoring.score_explanations(spark, odd_dir)
        .groupBy("request_id")
        .sum("contribution")
    )
    expected = {
        request_id: 1 / (1 + math.exp(-intercept - z))
        for request_id, z in collect_rows(totals_df)
    }
    scores_df = scoring.score_batch(spark, odd_dir).select(
        "request_id", "risk_probability"
    )
    assert dict(collect_rows(scores_df)) == pytest.approx(expected)


@pytest.mark.parametrize(
    "query",
    [scoring.score_batch, scoring.score_customers, scoring.unseen_request_categories],
    ids=lambda query: query.__name__,
)
def test_scoring_fails_fast_without_production_model(spark, without_production, query):
    with pytest.raises(ModelNotFoundError, match="production"):
        query(spark, without_production)


def test_comparison_is_empty_without_both_models(spark, odd_dir, without_production):
    comparison_df = scoring.compare_model_versions(spark, without_production)
    assert comparison_df.count() == 0
    assert comparison_df.dtypes == scoring.compare_model_versions(spark, odd_dir).dtypes


def test_high_cardinality_model_supports_scoring_explanations_and_streaming(
    spark, tmp_path
):
    weights = [math.sin(n) for n in range(50_000)]
    terms = [
        ("r", "product_category", f"k{n}", 0.0, 0.1, 2.0, w)
        for n, w in enumerate(weights)
    ]
    terms.append(("r", "amount_sum", "", 0.0, 3.0, 4.0, 0.5))
    versions = [(1, "r", "production", 0.3)]
    # Synthetic requests.
    base_body = dict.fromkeys(REQUEST_FIELDS.values(), "1")
    category_ids = [7, 49_999, 50_000]
    bodies = {
        n: json.dumps(base_body | {"ProductCategory": f"k{n}"}) for n in category_ids
    }
    request_rows = [(n, utc("2025-01-01"), body) for n, body in bodies.items()]
    write_parquet(tmp_path / "model_terms.parquet", terms, MODEL_TERMS_SCHEMA)
    write_parquet(tmp_path / "model_versions.parquet", versions, MODEL_VERSIONS_SCHEMA)
    write_parquet(tmp_path / "in" / "requests.parquet", request_rows, REQUESTS_SCHEMA)

    contributions = {
        k: sum(w * ((n == k) - 0.1) / 2 for n, w in enumerate(weights))
        for k in category_ids
    }
    expected = [
        (k, 1 / (1 + math.exp(0.25 - 0.3 - contribution)))
        for k, contribution in contributions.items()
    ]
    model = load_linear_model(spark, str(tmp_path))
    requests_df = spark.read.parquet(f"{tmp_path}/in")
    stream = serve_requests(spark, f"{tmp_path}/in", f"{tmp_path}/out", str(tmp_path))
    for scores_df in (
        score_request_batch(requests_df, model),
        stream.finish().accepted(),
    ):
        assert_rows_equal(scores_df.select("request_id", "risk_probability"), expected)
    explanations_df = explain_requests(requests_df, model).filter(
        "feature = 'product_category'"
    )
    assert_rows_equal(explanations_df.drop("feature"), contributions.items())
