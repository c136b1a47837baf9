import random
from collections.abc import Iterable
from itertools import batched, combinations, pairwise, permutations, product

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import near_dedup
from riskloom.llm.components import find_connected_components
from riskloom.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from riskloom.llm.order_minhash import BANDS, are_similar, banded_edit_distance, sketch
from riskloom.llm.queries import near_duplicates
from riskloom.llm.words import split_words
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    load_sample_texts,
    add_edge_case_rows,
    generate_words,
)
from tests.support import (
    assert_rows_equal,
    collect_column,
    data_dir,
    collect_rows,
    table,
)


def edit_distance(a: np.ndarray, b: np.ndarray) -> int:
    row = offsets = np.arange(len(b) + 1)
    for word in a:
        row = np.append(row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (b != word)))
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def classes_of(ids: Iterable[int], edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    cluster_ids = {n: n for n in ids}
    for edge in edges:
        low, high = sorted(cluster_ids[n] for n in edge)
        if low != high:
            cluster_ids = {
                n: low if root == high else root for n, root in cluster_ids.items()
            }
    return cluster_ids


def hash_words(texts: dict[int, str]) -> dict[int, np.ndarray]:
    return dict(zip(texts, split_words(pa.array(list(texts.values())))))


def apply_random_edits(original: list, num_edits: int, seed: int) -> list:
    rng, result = random.Random(seed), list(original)
    for _ in range(num_edits):
        position = rng.randrange(len(result) + 1)
        result[position : position + rng.randint(0, 1)] = rng.sample(
            original, rng.randint(0, 1)
        )
    return result


@pytest.mark.parametrize("seed", range(40))
def test_banded_edit_distance_is_exact_within_band(seed):
    rng = random.Random(seed)
    a = rng.choices(range(rng.choice([2, 50])), k=rng.choice([1, 9, 300, 900]))
    shift = rng.choice([0, len(a) // 12])
    a, b = np.array(a), np.array(
        apply_random_edits(a[shift:] + a[:shift], rng.randint(0, len(a) // 2), seed)
    )
    distance = edit_distance(a, b)
    assert banded_edit_distance(a, b, int(distance)) == distance
    assert banded_edit_distance(a, b, abs(len(a) - len(b))) >= distance
    assert are_similar(a, b, 0.8) == (5 * distance <= max(len(a), len(b)))


def test_sketches_are_sensitive_to_order_and_repetition():
    first = generate_text(1, 300)
    second = generate_text(2, 300)
    variants = [f"{first} {second}", f"{first} one {second}", f"{second} {first}"]
    variants.append(f"{first} {second} " * 4)
    original, *others = map(sketch, hash_words(dict(enumerate(variants))).values())
    edited_score, swapped_score, repeated_score = (
        np.sum(original == other) / BANDS for other in others
    )
    assert edited_score > 0.85 and swapped_score < 0.5 and repeated_score < 0.15


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *pairwise(chain),
        *((200, n) for n in range(100, 130)),
        (300, 300),
        (100, 200),
    ]
    expected = [(n, 0) for n in range(1, 60)] + [
        (n, 100) for n in (*range(101, 130), 200)
    ]
    assert_rows_equal(
        find_connected_components(table(spark, edges, "a long, b long")), expected
    )


def test_no_candidates_are_missed_in_skewed_buckets(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_WORDS", 6_000)
    base_words = generate_words(1, 80)
    passage = generate_text(2, 60)
    texts = {
        3 * n: " ".join(apply_random_edits(base_words, n % 25, n)) for n in range(100)
    }
    for n in range(150):
        texts[3 * n + 1] = (
            f"{generate_text(n + 9, n % 30)} {passage} {generate_text(-n, n % 17)}"
        )
    word_hashes = hash_words(texts)
    pairs = combinations(texts, 2)
    similar_pairs = [
        (a, b) for a, b in pairs if are_similar(word_hashes[a], word_hashes[b], 0.8)
    ]
    expected = classes_of(texts, similar_pairs)
    assert (
        50 < len(set(expected.values())) < len(texts) - 50
    ), "both outcomes should be common"

    docs_df = create_documents_df(spark, texts.items())
    assert_rows_equal(cluster_near_duplicates(docs_df), expected.items())
    monkeypatch.setattr(near_dedup, "_FIRST_TRIES", 0)
    assert_rows_equal(cluster_near_duplicates(docs_df), expected.items())


@pytest.fixture
def tile_rows(monkeypatch) -> list[tuple[int, int]]:
    """Record the number of input bucket entries and output rows for each ``_tiles`` call."""
    row_counts, original_tiles = [], near_dedup._tiles

    def tiles_spy(entries_df):
        row_counts.append((entries_df.count(), original_tiles(entries_df).count()))
        return original_tiles(entries_df)

    monkeypatch.setattr(near_dedup, "_tiles", tiles_spy)
    return row_counts


def test_prunes_candidates_that_only_share_a_passage(spark, monkeypatch, tile_rows):
    # Synthetic texts with a common suffix, plus an edited copy of every hundredth text.
    originals = {
        n: generate_words(n + 9, 50) + generate_words(2, 60) for n in range(400)
    }
    copies = {
        n + 1000: apply_random_edits(originals[n], 8, n) for n in range(0, 400, 100)
    }
    docs_df = create_documents_df(
        spark, [(n, " ".join(words)) for n, words in (originals | copies).items()]
    )
    monkeypatch.setattr(near_dedup, "_FIRST_TRIES", 0)
    for block_words in (near_dedup.BLOCK_WORDS, 2_000):
        monkeypatch.setattr(near_dedup, "BLOCK_WORDS", block_words)
        assert_rows_equal(
            cluster_near_duplicates(docs_df),
            [(n, n % 1000) for n in originals | copies],
        )
    (entry_count, unsplit_row_count), (_, split_row_count) = tile_rows
    assert unsplit_row_count == entry_count and split_row_count < entry_count / 5


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.9])
def test_edit_distance_bounds_never_prune_similar_pairs(similarity):
    outcomes = set()
    for seed in range(1500):
        rng = random.Random(seed)
        original = rng.choices(
            range(rng.choice([4, 500])), k=rng.choice([1, 5, 10, 40])
        )
        edited = apply_random_edits(original, rng.randint(0, len(original)), seed)
        for a, b in (
            permutations([np.array(original), np.array(edited)]) if edited else []
        ):
            min_edits, _, max_edits = near_dedup._bounds(
                a, near_dedup._hash_all_ngrams(b).tolist(), similarity
            )
            assert min_edits <= edit_distance(a, b)
            outcomes.add((min_edits > max_edits, are_similar(a, b, similarity)))
    assert (True, True) not in outcomes and {(True, False), (False, True)} <= outcomes


def test_finds_near_duplicates_within_threshold_for_any_edit_positions(spark):
    # Synthetic texts, each followed by a deliberately edited copy.
    texts = {}
    cases = product(
        [5, 10, 20, 100, 400], [5, 10, 15, 20, 25], ["even", "scattered", "mixed"] * 3
    )
    for seed, (length, edit_percent, edit_pattern) in enumerate(cases):
        original, num_edits = generate_words(seed, length), length * edit_percent // 100
        positions = random.Random(seed).sample(range(length), num_edits)
        if edit_pattern == "even":
            positions = [
                (2 * n + 1) * length // (2 * num_edits) for n in range(num_edits)
            ]
        edited = [
            f"other{n}" if n in positions else word for n, word in enumerate(original)
        ]
        if edit_pattern == "mixed":
            edited = apply_random_edits(original, num_edits, seed)
        texts |= {2 * seed: " ".join(original), 2 * seed + 1: " ".join(edited)}
    word_hashes = hash_words(texts)
    similar_pairs = [
        (a, b)
        for a, b in batched(texts, 2)
        if 5 * edit_distance(word_hashes[a], word_hashes[b])
        <= max(len(word_hashes[a]), len(word_hashes[b]))
    ]
    clusters_df = cluster_near_duplicates(create_documents_df(spark, texts.items()))
    assert_rows_equal(clusters_df, classes_of(texts, similar_pairs).items())


def test_keeps_one_document_per_cluster_with_edge_cases_and_long_texts(spark):
    long_doc = generate_words(1, 60_000)
    texts = {
        1: " ".join(long_doc),
        2: " ".join(apply_random_edits(long_doc, 300, 1)),
        3: " ".join(long_doc[:40_000]),
    }
    texts |= {
        4: "Two words",
        5: "two, WORDS!",
        6: "words two",
        7: "?!",
        8: "?!",
        9: "...",
    }
    docs_df = create_documents_df(spark, add_edge_case_rows(texts)[0])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(collect_column(deduped_df, "doc_id")) == [
        1,
        3,
        4,
        6,
        7,
        9,
        9001,
        9003,
        9004,
    ]


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(create_documents_df(spark, [])).count() == 0


def test_sample_clusters_have_no_false_merges_and_include_high_jaccard_pairs(spark):
    word_hashes = hash_words(load_sample_texts())
    shingles = {
        n: set(zip(*(w[k:].tolist() for k in range(5)))) for n, w in word_hashes.items()
    }
    similar_pairs = [
        (a, b)
        for a, b in combinations(word_hashes, 2)
        if are_similar(word_hashes[a], word_hashes[b], 0.8)
    ]
    exact_clusters = classes_of(word_hashes, similar_pairs)
    actual = dict(
        collect_rows(near_duplicates(spark, data_dir("sf0.001"))["doc_id", "class_id"])
    )
    assert actual.keys() == word_hashes.keys() and all(
        exact_clusters[n] == exact_clusters[actual[n]] for n in actual
    )
    for a, b in similar_pairs:
        if len(shingles[a] & shingles[b]) > 0.7 * len(shingles[a] | shingles[b]):
            assert actual[a] == actual[b]
