"""Encoding and decoding with a SentencePiece BPE vocabulary.

Texts are split between characters that are never adjacent in any piece, since no merge can cross
such a boundary. Segments repeat often, so each distinct segment is encoded once and cached.
Every Arrow batch is validated against the sentencepiece library, covering all uncached segments
and full texts at a configurable interval. A mismatch, e.g. from a unigram model, fails the job.
"""

import heapq
import os
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from sentencepiece import SentencePieceProcessor

from riskloom.errors import RiskloomError
from riskloom.llm.arrays import lengths_to_offsets
from riskloom.llm.tasks import make_arrow_udf, utf8_values

SPACE_MARKER = "▁"
_MAX_CACHED_SEGMENTS = 300_000
_MAX_CACHED_SEGMENT_LENGTH = 40
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


class TokenizerMismatchError(RiskloomError, ValueError):
    """Raised when output differs from sentencepiece, indicating the model is not plain BPE."""


def resolve_model_path(name: str, model_dir: str | None = None) -> str:
    """Return the path of a model in ``model_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(model_dir or os.environ["TOKENIZER_DIR"], name)


def encoder(
    spark: SparkSession, model_path: str, check_every: int = 50
) -> Callable[[Column], Column]:
    """Return a UDF that encodes text to token ids without BOS or EOS. Null yields an empty array.

    Set ``check_every=1`` to validate every text against sentencepiece.
    """
    model = Path(model_path).read_bytes()
    return make_arrow_udf(
        spark,
        lambda texts: _load_vocabulary(model).encode(texts, check_every),
        "array<int>",
    )


def make_decode_udf(
    spark: SparkSession, model_path: str, check_every: int = 50
) -> Callable[[Column], Column]:
    """Return a UDF that decodes token ids to text.

    A null array is treated as empty. Null or out-of-range ids decode as the unknown token.
    """
    model = Path(model_path).read_bytes()
    return make_arrow_udf(
        spark, lambda ids: _load_vocabulary(model).decode(ids, check_every), "string"
    )


def make_round_trip_udf(
    spark: SparkSession, model_path: str, check_every: int = 50
) -> Callable[[Column], Column]:
    """Return a UDF that encodes and then decodes text in a single Python worker.

    The result is a struct of the token ``ids`` and the decoded ``text``.
    """
    model = Path(model_path).read_bytes()

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = _load_vocabulary(model).encode(texts, check_every)
        decoded = _load_vocabulary(model).decode(ids, check_every)
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "text"])

    return make_arrow_udf(spark, round_trip, "struct<ids: array<int>, text: string>")


def merge(segment: str, costs: dict[str, float]) -> list[str]:
    """Apply BPE merges until none remain, lowest cost first and leftmost on ties.

    The heap uses lazy deletion: entries whose symbols have changed are skipped when popped.
    """
    symbols = [*segment, ""]
    end = len(segment)
    predecessors = list(range(-1, end))
    heap = [
        (costs[pair], left, pair)
        for left in range(end - 1)
        if (pair := segment[left : left + 2]) in costs
    ]
    heapq.heapify(heap)
    while heap:
        _, left, piece = heapq.heappop(heap)
        right = left + len(symbols[left])
        if symbols[left] + symbols[right] != piece:
            continue
        symbols[left], symbols[right] = piece, ""
        prev_index = predecessors[left]
        next_index = left + len(piece)
        predecessors[next_index] = left
        if prev_index >= 0 and (pair := symbols[prev_index] + piece) in costs:
            heapq.heappush(heap, (costs[pair], prev_index, pair))
        if next_index < end and (pair := piece + symbols[next_index]) in costs:
            heapq.heappush(heap, (costs[pair], left, pair))
    return [symbol for symbol in symbols if symbol]


class Vocabulary:
    """A SentencePiece vocabulary with a per-worker cache of encoded segments."""

    def __init__(self, model: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=model)
        self._ids = {}
        self._byte_ids = {}
        self._merged = {}
        surfaces = []
        all_ids = range(processor.vocab_size())
        for token_id in all_ids:
            piece = processor.id_to_piece(token_id)
            if processor.is_byte(token_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                self._byte_ids[surfaces[-1][0]] = token_id
            elif processor.is_control(token_id) or processor.is_unknown(token_id):
                surfaces.append(processor.decode([token_id]).encode())
            else:
                surfaces.append(piece.replace(SPACE_MARKER, " ").encode())
                self._ids[piece] = token_id
        self._costs = {
            piece: -processor.get_score(token_id)
            for piece, token_id in self._ids.items()
        }
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._is_control = np.array(
            [processor.is_control(token_id) for token_id in all_ids]
        )
        self._loses_first_space = [
            processor.decode([token_id]).encode() == surfaces[token_id][1:]
            for token_id in all_ids
        ]

        # Assign dense 1-based indices to mergeable characters to keep the adjacency matrix small.
        pairs = np.array(
            [(ord(a), ord(b)) for piece in self._ids for a, b in pairwise(piece)]
        )
        code_points = np.unique(pairs)
        self._numbers = np.zeros(code_points[-1] + 2, np.int32)
        self._numbers[code_points] = np.arange(1, len(code_points) + 1)
        self._joins = np.zeros((len(code_points) + 1, len(code_points) + 1), bool)
        self._joins[tuple(self._numbers[pairs].T)] = True

    def encode(self, texts: pa.Array, check_every: int) -> pa.Array:
        # Evict the newest entries first, since frequent segments tend to be cached early.
        while len(self._merged) > _MAX_CACHED_SEGMENTS:
            self._merged.popitem()
        decoded = [_decode_utf8(text) for text in utf8_values(texts)]
        ids, new_segments = self._encode(decoded)
        validation_texts = [
            "\n".join(segments) for segments in batched(new_segments, 16)
        ]
        _require_equal(
            [
                *ids[::check_every].to_pylist(),
                *self._encode(validation_texts)[0].to_pylist(),
            ],
            [
                self._library.encode(text)
                for text in (*decoded[::check_every], *validation_texts)
            ],
        )
        return ids

    def decode(self, ids: pa.Array, check_every: int) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
            flat_ids,
            self._library.unk_id(),
        )
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        rows = [flat_ids[start:stop] for start, stop in pairwise(offsets)]
        texts = [self._decode(row) for row in rows]
        expected = [
            self._library.decode(row.tolist()) or "" for row in rows[::check_every]
        ]
        _require_equal(texts[::check_every], expected)
        return pa.array(texts, pa.string())

    def _encode(self, texts: list[str]) -> tuple[pa.Array, list[str]]:
        """Return the token ids of each text and the segments that missed the cache."""
        segments, text_starts = self._segments(
            [self._library.normalize(text) for text in texts]
        )
        dict_encoded = segments.dictionary_encode()
        new_segments, distinct_ids = [], []
        for segment in dict_encoded.dictionary.to_numpy(zero_copy_only=False):
            ids = self._merged.get(segment)
            if ids is None:
                ids = self._segment_ids(segment)
                new_segments.append(segment)
                if len(segment) <= _MAX_CACHED_SEGMENT_LENGTH:
                    self._merged[segment] = ids
            distinct_ids.append(ids)
        ids_per_segment = pa.array(distinct_ids, pa.list_(pa.int32())).take(
            dict_encoded.indices
        )
        offsets = ids_per_segment.offsets.take(text_starts)
        return pa.ListArray.from_arrays(offsets, ids_per_segment.values), new_segments

    def _segments(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Return the segments of all texts and the index of each text's first segment."""
        joined = "".join(texts)
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        char_indices = self._numbers.take(code_points, mode="clip")
        text_starts = lengths_to_offsets([len(text) for text in texts])
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self._joins.take(
            char_indices[:-1] * len(self._joins) + char_indices[1:]
        )
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)

        content = joined.encode() + b" "
        byte_offsets = np.flatnonzero(np.frombuffer(content, np.uint8) & 0xC0 != 0x80)[
            boundaries
        ]
        buffers = pa.py_buffer(byte_offsets), pa.py_buffer(content)
        segments = pa.LargeStringArray.from_buffers(len(boundaries) - 1, *buffers)
        return segments, np.searchsorted(boundaries, text_starts)

    def _segment_ids(self, segment: str) -> tuple[int, ...]:
        ids = []
        for symbol in merge(segment, self._costs):
            if symbol in self._ids:
                ids.append(self._ids[symbol])
            elif self._byte_ids:
                ids.extend(self._byte_ids[byte] for byte in symbol.encode())
            else:
                raise TokenizerMismatchError(
                    f"no piece, and no byte fallback, for {symbol!r}"
                )
        return tuple(ids)

    def _decode(self, ids: np.ndarray) -> str:
        is_control = self._is_control[ids]
        if is_control.all():
            return ""
        # Split at control tokens, since byte pieces do not combine across them.
        chunks = np.split(ids, np.flatnonzero(is_control))
        text = "".join(_decode_utf8(self._spell(chunk)) for chunk in chunks)
        return text[self._loses_first_space[ids[is_control.argmin()]] :]

    def _spell(self, ids: np.ndarray) -> bytes:
        _, offsets, content = self._surfaces.take(ids).buffers()
        return content[: np.frombuffer(offsets, np.int64)[len(ids)]].to_pybytes()


@lru_cache(maxsize=2)
def _load_vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def _decode_utf8(content: bytes) -> str:
    """Decode UTF-8, emitting one replacement character per invalid byte."""
    try:
        return content.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE_PATTERN.sub("�", content.decode(errors="surrogateescape"))


def _require_equal(actual_values: list, expected_values: list) -> None:
    for actual, expected in zip(actual_values, expected_values, strict=True):
        if actual != expected:
            raise TokenizerMismatchError(
                f"got {actual[:40]!r}, but sentencepiece {expected[:40]!r}"
            )
