import hashlib
import random
import tracemalloc
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import span_dedup
from riskloom.llm.induced_sort import sort_suffixes
from riskloom.llm.queries import repeated_spans
from riskloom.llm.span_dedup import remove_duplicate_spans
from riskloom.llm.spill import SpillAllocator
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    load_sample_texts,
    add_edge_case_rows,
)
from tests.support import assert_rows_equal, data_dir


def build_suffix_array(
    text: bytes, cap: int, allocator: SpillAllocator
) -> list[tuple[int, int]]:
    blocks = sort_suffixes(np.frombuffer(text, np.uint8), 256, cap, allocator)
    return [
        pair
        for positions, lcp_lengths in blocks
        for pair in zip(positions, lcp_lengths)
    ]


def build_naive_suffix_array(text: bytes, cap: int) -> list[tuple[int, int]]:
    positions = sorted(range(len(text)), key=lambda start: text[start:], reverse=True)
    prefixes = [text[start : start + cap] for start in positions]
    return list(
        zip(
            positions,
            (len(commonprefix(pair)) for pair in zip(prefixes, [b"", *prefixes])),
        )
    )


def brute_force_span_dedup(texts: dict[int, str], min_length: int) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sorted(texts.items()):
        text_bytes = text.encode()
        duplicate_mask = np.zeros(len(text_bytes), bool)
        for start in range(len(text_bytes) - min_length + 1):
            window = text_bytes[start : start + min_length]
            if window in seen:
                duplicate_mask[start : start + min_length] = True
            seen.add(window)
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        spans = [{"start": start, "end": end} for start, end in boundaries.tolist()]
        retained_bytes = np.frombuffer(text_bytes, np.uint8)[~duplicate_mask].tobytes()
        result.append((doc_id, len(text_bytes), spans, retained_bytes))
    return result


@settings(deadline=None, max_examples=150)
@given(
    parts=st.lists(
        st.sampled_from([b"a", b"b", b"ab", b"aab", b"abcab" * 4, b"\0", b"\xff" * 5])
    ),
    cap=st.sampled_from([1, 4, 100]),
    memory_bytes=st.sampled_from([0, 1 << 20]),
)
def test_induced_sort_matches_naive_sort(parts, cap, memory_bytes):
    text = b"".join(parts)
    assert build_suffix_array(
        text, cap, SpillAllocator(memory_bytes, None)
    ) == build_naive_suffix_array(text, cap)


def test_sort_with_disk_spill_matches_naive_sort_and_cleans_up_files(tmp_path):
    text = " ".join(generate_text(n % 7, 40 + n) for n in range(30)).encode()
    allocator = SpillAllocator(100_000, str(tmp_path))
    assert build_suffix_array(text, 100, allocator) == build_naive_suffix_array(
        text, 100
    )
    assert allocator.spilled_bytes > 0 and not list(tmp_path.iterdir())


def test_peak_memory_stays_well_below_suffix_array_size(tmp_path):
    text = np.random.default_rng(1).integers(0, 4, 1_500_000, dtype=np.uint8)
    tracemalloc.start()
    try:
        blocks = sort_suffixes(text, 256, 100, SpillAllocator(2 << 20, str(tmp_path)))
        assert sum(len(positions) for positions, _ in blocks) == len(text)
        assert tracemalloc.get_traced_memory()[1] < 4 << 20
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize(
    ("length", "hot_fragments"), [(100, 5_000), (100, 3), (7, 5_000)]
)
def test_matches_brute_force(spark, monkeypatch, length, hot_fragments):
    monkeypatch.setattr(span_dedup, "HOT_FRAGMENTS", hot_fragments)
    monkeypatch.setattr(span_dedup, "SAMPLE_SHARE", 1.0)
    rng = random.Random(1)
    source_text = generate_text(1, 200)
    ascii_text = bytes(range(20, 120)).decode()

    def sample_excerpt() -> str:
        start = rng.randrange(len(source_text))
        return source_text[start : start + rng.randint(30, 250)]

    texts = {
        n: sample_excerpt() + generate_text(n + 10, 5) + sample_excerpt()
        for n in range(60)
    }
    texts |= {100 + n: source_text for n in range(30)}
    texts |= {
        -3: ascii_text[:50],
        -2: ascii_text[50:],
        -1: ascii_text,
        200: ascii_text[1:] + "é",
        201: "é" + ascii_text,
    }
    texts |= {202: "a" * 100, 203: "a" * 5000, 204: "xyz" * 34, 205: "漢字" * 500}
    texts |= {206: generate_text(2, 6000) * 30, 207: " " * 1_000_000}
    rows, resolved_texts = add_edge_case_rows(texts)
    result_df = remove_duplicate_spans(
        create_documents_df(spark, rows), length, memory_bytes=100_000
    )
    assert_rows_equal(result_df, brute_force_span_dedup(resolved_texts, length))


@pytest.mark.parametrize("texts", [{}, {1: "short", 2: "short"}])
def test_removes_nothing_from_empty_input_or_short_texts(spark, texts):
    assert_rows_equal(
        remove_duplicate_spans(create_documents_df(spark, texts.items())),
        brute_force_span_dedup(texts, 100),
    )


def test_sample_report_matches_brute_force(spark):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_span_dedup(
            load_sample_texts(), 100
        )
    ]
    assert_rows_equal(repeated_spans(spark, data_dir("sf0.001")), expected)
