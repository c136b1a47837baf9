import hashlib
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from riskloom.llm import pieces
from riskloom.llm.queries import PIECE_MODEL, piece_tokens
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    load_sample_texts,
    add_edge_case_rows,
)
from tests.support import assert_rows_equal, data_dir

TEXTS = (
    st.text()
    | st.text(" ▁\n\tthea=-_.0é😀")
    | st.sampled_from(["<s>", "<unk>", "<0x41>"])
)
IDS = st.integers(0, 300) | st.integers(0, 31_999) | st.just(28_705)


@cache
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=pieces.resolve_model_path(PIECE_MODEL))


@cache
def vocabulary() -> pieces.Vocabulary:
    return pieces.Vocabulary(Path(pieces.resolve_model_path(PIECE_MODEL)).read_bytes())


def test_merges_lowest_cost_pair_first_and_leftmost_on_ties():
    assert pieces.merge("abc", {"ab": 2, "bc": 1}) == ["a", "bc"]
    assert pieces.merge("aaa", {"aa": 1}) == ["aa", "a"]
    assert pieces.merge("abcd", {"ab": 1, "cd": 2, "bc": 3, "abcd": 4}) == ["abcd"]


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS))
def test_encode_matches_sentencepiece(texts):
    token_ids = vocabulary().encode(pa.array(texts, pa.string()), check_every=50)
    assert token_ids.to_pylist() == [library().encode(text) for text in texts]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(IDS)))
def test_decode_matches_sentencepiece_for_arbitrary_ids(rows):
    texts = vocabulary().decode(pa.array(rows, pa.list_(pa.int32())), check_every=50)
    assert texts.to_pylist() == [
        library().decode(token_ids) or "" for token_ids in rows
    ]


def test_null_and_out_of_range_ids_decode_as_unknown():
    token_ids = pa.array([None, [None, -1, 32_000]], pa.list_(pa.int32()))
    assert vocabulary().decode(token_ids, 1).to_pylist() == [
        "",
        library().decode([0, 0, 0]),
    ]


def test_incorrect_merge_raises_even_when_full_text_check_is_skipped(monkeypatch):
    uncached_vocab = pieces.Vocabulary(library().serialized_model_proto())
    monkeypatch.setattr(pieces, "merge", lambda segment, costs: list(segment))
    with pytest.raises(pieces.TokenizerMismatchError):
        uncached_vocab.encode(pa.array(["", "the other"]), check_every=50)


def test_round_trips_edge_cases_and_long_texts(spark):
    rows, _ = add_edge_case_rows(
        {1: generate_text(1, 200_000), 2: " " * 50_001, 3: "\0 漢字 😀\r\n"}
    )
    model_path = pieces.resolve_model_path(PIECE_MODEL)
    encode = pieces.encoder(spark, model_path, 1)
    decode = pieces.make_decode_udf(spark, model_path, 1)
    result_df = create_documents_df(spark, rows).select(
        "doc_id", decode(encode("text"))
    )
    assert_rows_equal(result_df, [(doc_id, text or "") for doc_id, text in rows])
    assert_rows_equal(create_documents_df(spark, []).select(decode(encode("text"))), [])


def test_sample_report_matches_sentencepiece(spark):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = {
        doc_id: library().encode(text) for doc_id, text in load_sample_texts().items()
    }
    expected = [
        (
            doc_id,
            len(token_ids),
            sha256_hex(",".join(map(str, token_ids))),
            sha256_hex(library().decode(token_ids) or ""),
        )
        for doc_id, token_ids in encoded.items()
    ]
    assert_rows_equal(piece_tokens(spark, data_dir("sf0.001")), expected)
