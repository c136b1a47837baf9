import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.tasks import slices
from riskloom.llm.words import split_words
from tests.llm.corpus import generate_text


def assert_words(
    texts: list, expected: list[list[str]], verbatim: bool = False
) -> None:
    actual = [
        hashes.tolist()
        for hashes in split_words(pa.array(texts, pa.string()), verbatim)
    ]
    assert list(map(len, actual)) == list(map(len, expected))
    pairs = {
        pair for hashes, words in zip(actual, expected) for pair in zip(hashes, words)
    }
    assert (
        len(pairs)
        == len({word for _, word in pairs})
        == len({word_hash for word_hash, _ in pairs})
    )


@settings(deadline=None)
@given(st.lists(st.none() | st.text("abAÉé9漢 \n,—\0")))
def test_hashes_match_if_and_only_if_words_match(texts):
    assert_words(texts, [re.findall(r"\w+", (text or "").lower()) for text in texts])
    assert_words(
        texts,
        [re.findall(r"\w+|[^\w\s]+", text or "") for text in texts],
        verbatim=True,
    )


def test_long_texts_and_words_are_not_truncated():
    texts = [generate_text(1, 50_000), "x" * 200_000 + " y", "x" * 200_001]
    assert_words(texts, [text.split() for text in texts])


def test_slices_cover_all_rows_and_split_after_oversized_row():
    texts = pa.array(["abc", None, "de", "x" * 50, "f", "g"])
    assert list(slices(texts, 10)) == [slice(0, 4), slice(4, 6)]
