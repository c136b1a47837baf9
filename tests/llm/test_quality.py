import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm.network import fit_mlp, fit_temperature
from riskloom.llm.quality import fit_quality_model, filter_by_quality
from riskloom.llm.queries import quality_scores
from riskloom.llm.word_vectors import DIMENSIONS, fit_word_vectors, pool_word_vectors
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    load_sample_table,
    add_edge_case_rows,
    generate_words,
)
from tests.support import collect_column, data_dir, collect_rows, table

LABELS_SCHEMA = "doc_id long, quality int"


def test_word_vectors_capture_context_similarity_regardless_of_partitioning(spark):
    templates = {"cat": "the small {} sleeps here", "dog": "the small {} sleeps here"}
    templates["tax"] = "pay your {} by friday"
    texts = [template.format(word) for word, template in templates.items()] + [
        generate_text(1, 500)
    ]
    docs_df = create_documents_df(spark, enumerate(texts))
    vectors = fit_word_vectors(docs_df)
    cat, dog, tax = pool_word_vectors(pa.array(list(templates)), vectors)[
        :, :DIMENSIONS
    ]
    assert cat @ dog > 0.99 and cat @ tax < 0.6
    assert np.array_equal(vectors, fit_word_vectors(docs_df.coalesce(1)))

    long_text_features = pool_word_vectors(
        pa.array(["cat " * 50_000 + "tax " * 50_000]), vectors
    )
    assert long_text_features[0, :DIMENSIONS] == pytest.approx(
        (cat + tax) / 2, abs=1e-3
    )


def test_mlp_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(1).normal(size=(1500, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(int)
    model = fit_mlp(points[:1000], labels[:1000])
    assert np.mean((model.probability(points[1000:]) > 0.5) == labels[1000:]) > 0.9


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    log_odds = rng.normal(0, 2, 20_000)
    labels = rng.random(len(log_odds)) < 1 / (1 + np.exp(-log_odds))
    assert fit_temperature(3 * log_odds, labels) == pytest.approx(3, rel=0.1)


def test_drops_unlabeled_low_quality_documents_and_scores_edge_cases(spark):
    # Vary document length so it does not leak the label.
    texts = {
        n: (" " if n % 3 else " $$$ ").join(generate_words(n, 30 << n % 5))
        for n in range(150)
    }
    docs_df = create_documents_df(spark, add_edge_case_rows(texts)[0])
    labels = [(n, int(n % 3 > 0)) for n in range(90)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (777, 0),
    ]
    model = fit_quality_model(
        docs_df, table(spark, labels, LABELS_SCHEMA), max_training_rows=80
    )
    filtered_df = filter_by_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert texts.keys() & set(collect_column(filtered_df, "doc_id")) == {
        n for n in texts if n % 3
    }
    null_score, empty_score, long_score = model.scores(
        pa.array([None, "", generate_text(1, 100_000)])
    )
    assert 0 <= null_score == empty_score <= 1 and long_score > 0.7


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1), ([(1, 1)], 1), ([(1, 0), (5, 1)], 0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs_df = create_documents_df(spark, [(1, "some text"), (2, None)])
    model = fit_quality_model(docs_df, table(spark, labels, LABELS_SCHEMA))
    assert collect_rows(docs_df.select(model.scorer(spark)("text"))) == [
        (score,),
        (score,),
    ]


def test_empty_input_returns_no_rows(spark):
    docs_df = create_documents_df(spark, [])
    assert (
        filter_by_quality(
            docs_df, fit_quality_model(docs_df, table(spark, [(1, 1)], LABELS_SCHEMA))
        ).count()
        == 0
    )


def test_sample_report_is_accurate_on_held_out_labels(spark):
    labels = load_sample_table("labels", "doc_id", "quality", "sf0.01")
    rows = collect_rows(quality_scores(spark, data_dir("sf0.01")))
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for _, _, score, predicted in rows
    )
    eval_pairs = [
        (labels[doc_id], predicted)
        for doc_id, is_held_out, _, predicted in rows
        if is_held_out and doc_id in labels
    ]
    accuracy = np.mean([label == predicted for label, predicted in eval_pairs])
    assert accuracy > max(0.93, np.mean([label for label, _ in eval_pairs]))
