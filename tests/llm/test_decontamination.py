import math

import numpy as np
import pytest

from riskloom.llm.bm25 import SCORE_SCALE, InvertedIndex, add_bm25_weights
from riskloom.llm.decontamination import decontaminate, find_leaks, split_items
from riskloom.llm.queries import benchmark_leaks
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    load_sample_table,
    load_sample_texts,
    add_edge_case_rows,
    generate_words,
)
from tests.support import assert_rows_equal, collect_column, data_dir, table

ITEM_COLUMNS = "item_id long, question string, answer string"
# Synthetic benchmark items.
QUESTION = generate_text(1, 12)
ANSWER = generate_text(2, 8)
LONG_ITEM = generate_words(3, 400)
UNNAMED = generate_text(4, 20)
ITEMS = [
    (1, QUESTION, ANSWER),
    (7, QUESTION, ANSWER),
    (2, " ".join(LONG_ITEM), None),
    (None, None, UNNAMED),
    (4, "the greater", "text"),
    (5, None, None),
]


@pytest.mark.parametrize("seed", range(20))
def test_index_search_matches_brute_force_scoring(seed):
    rng = np.random.default_rng(seed)
    posting_mask = rng.random((30, 300)) < rng.random((30, 1)) ** 3
    posting_mask[:, 0] = True
    weights = posting_mask * (rng.pareto(2, posting_mask.shape) * 20 + 1).astype(int)
    query_mask = rng.random((40, 30)) < 0.3
    scores = query_mask @ weights
    threshold = max(int(np.quantile(scores, rng.choice([0.5, 0.95, 0.999]))), 1)

    index = InvertedIndex(*np.nonzero(posting_mask), weights[posting_mask])
    queries, terms = np.nonzero(np.hstack([query_mask, query_mask]))
    positions, term_ids = index.find_terms(terms)
    hits = index.search(np.tile(queries[positions], 2), np.tile(term_ids, 2), threshold)
    expected = [[*hit, scores[tuple(hit)]] for hit in np.argwhere(scores >= threshold)]
    assert sorted(hits.tolist()) == expected


def test_bm25_weights_are_normalized_by_entry_self_score(spark):
    postings = [(1, 10, 2), (1, 11, 1), (2, 10, 1)]
    length_norm = 1.2 * (0.25 + 0.75 * 3 / 2)
    common_score = math.log(1.2) * 2 / (2 + length_norm)
    rare_score = math.log(2) / (1 + length_norm)
    weights = [
        common_score / (common_score + rare_score),
        rare_score / (common_score + rare_score),
        1,
    ]
    weighted_df = add_bm25_weights(
        table(spark, postings, "entry long, term long, frequency long")
    )
    expected = [
        (*row, math.ceil(weight * SCORE_SCALE))
        for row, weight in zip(postings, weights)
    ]
    assert_rows_equal(weighted_df["entry", "term", "frequency", "weight"], expected)


@pytest.mark.parametrize("shard_terms", [1_000_000, 150])
def test_finds_leaks_at_any_document_offset(spark, shard_terms):
    item = f"{QUESTION} {ANSWER}"
    texts = {
        n: f"{generate_text(n + 10, n)} {item} {generate_text(n + 500, 130 - n)}"
        for n in range(131)
    }
    expected = [(n, 1) for n in texts] + [
        (200, 1),
        (201, 1),
        (202, 2),
        (203, 2),
        (203, None),
    ]
    texts |= {
        200: ",\n".join(item.upper().split()),
        201: " ".join(
            "other" if n == 6 else word for n, word in enumerate(item.split())
        ),
        202: " ".join(LONG_ITEM[100:150]),
        203: f"{generate_text(5, 300_000)} {' '.join(LONG_ITEM)} {UNNAMED}",
        204: f"{QUESTION} {generate_text(6, 50)}",
        205: " ".join(reversed(item.split())),
        206: " and ".join(" ".join(item.split()[n : n + 3]) for n in range(18)),
    }
    docs_df = create_documents_df(spark, add_edge_case_rows(texts)[0])
    items_df = table(spark, ITEMS, ITEM_COLUMNS)
    assert_rows_equal(
        find_leaks(docs_df, items_df, shard_terms=shard_terms)["doc_id", "item_id"],
        expected,
    )


def test_leak_threshold_is_thirteen_shared_words_at_any_item_offset(spark):
    # Synthetic excerpts: contiguous, split in two, and taken from an item with a repeated word.
    repetitive_item = [*generate_words(7, 40), *["echo"] * 13, *generate_words(8, 40)]
    texts = {3000: "echo " * 13}
    expected = [(3000, 3, 13)]
    for n in range(len(LONG_ITEM) - 12):
        texts[n] = " ".join(["filler"] * (n % 140) + LONG_ITEM[n : n + 13])
        texts[1000 + n] = " ".join(LONG_ITEM[n : n + 12])
        expected.append((n, 2, 13))
    for n in range(190):
        split_excerpt = (
            LONG_ITEM[n : n + 5]
            + ["filler"] * (2 * n + 1)
            + LONG_ITEM[n + 200 : n + 208]
        )
        texts[2000 + n] = " ".join(split_excerpt)
        expected.append((2000 + n, 2, 13))
    items_df = table(
        spark, [*ITEMS, (3, " ".join(repetitive_item), None)], ITEM_COLUMNS
    )
    leaks_df = find_leaks(create_documents_df(spark, texts.items()), items_df)
    assert_rows_equal(leaks_df["doc_id", "item_id", "shared_words"], expected)


def test_decontaminate_preserves_clean_documents_and_columns(spark):
    rows, resolved_texts = add_edge_case_rows({1: UNNAMED, 2: generate_text(9, 80)})
    docs_df = create_documents_df(spark, rows)
    clean_df = decontaminate(docs_df, table(spark, ITEMS, ITEM_COLUMNS))
    assert clean_df.columns == docs_df.columns
    assert sorted(collect_column(clean_df, "doc_id")) == sorted(
        resolved_texts.keys() - {1}
    )


def test_empty_inputs_return_no_leaks(spark):
    assert (
        find_leaks(
            create_documents_df(spark, []), table(spark, ITEMS, ITEM_COLUMNS)
        ).count()
        == 0
    )
    assert (
        find_leaks(
            create_documents_df(spark, [(1, UNNAMED)]), table(spark, [], ITEM_COLUMNS)
        ).count()
        == 0
    )


def test_splits_items_after_last_question_mark(spark):
    rows = [(1, "Who? Why? So."), (2, "None."), (3, None)]
    items_df = table(spark, rows, "item_id int, text string")
    assert_rows_equal(
        split_items(items_df), [(1, "Who? Why?", " So."), (2, "None.", ""), (3, "", "")]
    )


def test_sample_report_flags_documents_containing_benchmark_items(spark):
    items = list(
        map(
            str.lower,
            load_sample_table("benchmark", "item_id", "text", "sf0.01").values(),
        )
    )
    texts = {
        doc_id: text.lower() for doc_id, text in load_sample_texts("sf0.01").items()
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert_rows_equal(
        benchmark_leaks(spark, data_dir("sf0.01"))["doc_id", "contaminated"], expected
    )
