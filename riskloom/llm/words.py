"""Vectorized tokenization of batches of texts into sequences of word hashes."""

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

from riskloom.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    run_start_mask,
)
from riskloom.llm.tasks import utf8_values

_CHUNK_CHARS = 1 << 15
_WHITESPACE_PATTERN = re.compile(r"\s")
_SEPARATOR, _LETTER, _SYMBOL = range(3)
_BMP_SIZE = 0x10000


@dataclass(frozen=True)
class WordHashes:
    """Word hashes for a batch of texts. The hashes of text ``i`` start at ``offsets[i]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.hashes[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )


def split_words(texts: pa.Array, verbatim: bool = False) -> WordHashes:
    """Split each text into lower-cased words (runs of letters, marks and digits) and hash them.

    With ``verbatim``, case is preserved and runs of punctuation and symbols also count as words.
    Characters outside the Basic Multilingual Plane count as letters. A null text has no words.
    """
    decoded = [text.decode(errors="replace") for text in utf8_values(texts)]
    joined = "\n".join(decoded)
    hashes = [np.empty(0, np.uint64)]
    starts = [np.empty(0, np.int64)]
    start = 0
    while start < len(joined):
        whitespace = _WHITESPACE_PATTERN.search(joined, start + _CHUNK_CHARS)
        stop = whitespace.end() if whitespace else len(joined)
        chunk_hashes, positions = _hash_words(joined[start:stop], verbatim)
        hashes.append(chunk_hashes)
        starts.append(positions + start)
        start = stop
    text_starts = lengths_to_offsets([len(text) + 1 for text in decoded])
    return WordHashes(
        np.concatenate(hashes), np.searchsorted(np.concatenate(starts), text_starts)
    )


def _hash_words(text: str, verbatim: bool) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's polynomial hash, computed from prefix sums, and its start position."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
    kinds = _character_kinds(verbatim).take(code_points, mode="clip")
    if not verbatim:
        code_points += _case_shifts().take(code_points, mode="clip")
    boundaries = np.append(np.flatnonzero(run_start_mask(kinds)), len(code_points))
    word_runs = np.flatnonzero(kinds[boundaries[:-1]])
    starts = boundaries[word_runs]
    stops = boundaries[word_runs + 1]
    powers, inverses = (
        _default_hash_powers()
        if len(code_points) <= 2 * _CHUNK_CHARS
        else _compute_hash_powers(len(code_points))
    )
    prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
    np.cumsum(
        (code_points.view(np.uint64) + 1) * powers[: len(code_points)],
        out=prefix_sums[1:],
    )
    return mix64((prefix_sums[stops] - prefix_sums[starts]) * inverses[starts]), starts


def _compute_hash_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
    return np.cumprod(np.full(count, GOLDEN_RATIO_64)), np.cumprod(
        np.full(count, inverse)
    )


@cache
def _default_hash_powers() -> tuple[np.ndarray, np.ndarray]:
    return _compute_hash_powers(2 * _CHUNK_CHARS)


@cache
def _character_kinds(verbatim: bool) -> np.ndarray:
    def classify(character: str) -> int:
        if unicodedata.category(character)[0] in "LMN":
            return _LETTER
        return _SYMBOL if verbatim and not character.isspace() else _SEPARATOR

    return np.array(
        [*(classify(chr(code)) for code in range(_BMP_SIZE)), _LETTER], np.uint8
    )


@cache
def _case_shifts() -> np.ndarray:
    return np.array(
        [*(ord(chr(code).lower()[0]) - code for code in range(_BMP_SIZE)), 0]
    )
