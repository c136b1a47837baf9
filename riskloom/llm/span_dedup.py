"""Exact substring deduplication across a corpus, using sharded suffix arrays.

1. Split texts into fragments, keyed by anchors that co-locate equal substrings (see
   ``fragments``). Only hashes and positions are shuffled here. Identical fragments are
   deduplicated to their first occurrence, so a text with millions of copies is sorted once. A
   fragment whose anchor is then unique shares no substring with any other fragment.
2. Partition the bytes of all other fragments into shards by anchor. Suffix-sort each shard (see
   ``induced_sort``) so that equal substrings are adjacent.
3. Join the duplicate spans back to their documents and remove them.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    desc,
    inline,
    lag,
    sort_array,
    struct,
    when,
)

from riskloom.llm.arrays import mix64, run_start_mask
from riskloom.llm.fragments import split_into_fragments
from riskloom.llm.induced_sort import sort_suffixes
from riskloom.llm.rows import get_unique_documents
from riskloom.llm.spill import SpillAllocator
from riskloom.llm.tasks import Batches, map_batches, to_local_path, slices, utf8_values
from riskloom.storage.files import Location
from riskloom.storage.scratch import ensure_checkpoint_dir, stage

# Hot anchors are detected from a sample. They only affect load balancing, never the result.
HOT_FRAGMENTS = 5_000
SAMPLE_SHARE = 0.02
_MAX_HOT_ANCHORS = 1_000_000
CHUNK_BYTES = 1 << 18

_FRAGMENTS_SCHEMA = "anchor long, fingerprint long, doc_id long, start long, windows long, is_copy boolean"
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])


def remove_duplicate_spans(
    docs: DataFrame,
    length: int = 100,
    memory_bytes: int = 64 << 20,
    spill_dir: str | None = None,
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that also occurs earlier.

    Earlier means in a smaller ``doc_id``, or at a smaller offset in the same text. Substrings are
    matched against the original input, may overlap, and never cross documents. Returns ``doc_id``,
    ``n_bytes``, the maximal removed ``spans`` (start, exclusive end) and the ``kept`` bytes, which
    may end mid-character. Fragments are treated as duplicates if both their 64-bit anchors and
    their 64-bit fingerprints match.

    Null text is treated as empty. Rows with a null id are dropped, and rows that share an id are
    deduplicated, keeping the greatest text. Other columns are ignored.

    There is one shard per shuffle partition. Its sort holds up to ``memory_bytes`` in memory and
    spills the rest to memory-mapped files in ``spill_dir``, which defaults to the checkpoint
    directory. If that directory is not on a mounted file system and no ``spill_dir`` is given,
    shards must fit in memory.
    """
    if length < 2:
        raise ValueError("length must be at least 2")
    spark = docs.sparkSession
    spill_dir = spill_dir or to_local_path(
        Location(spark, ensure_checkpoint_dir(spark)).uri()
    )
    texts = get_unique_documents(docs)
    doc_fragments = stage(
        _deduplicate_fragments(
            _build_fragments(texts, length, _find_hot_anchors(texts, length))
        )
    )

    candidates = texts.join(doc_fragments.select("doc_id", "contested"), "doc_id")
    fragments = map_batches(
        candidates.filter(F.size("contested") > 0),
        lambda batches: _extract_fragment_bytes(batches, length),
        "anchor int, doc_id long, start long, content binary",
    )
    num_shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shard_duplicates = map_batches(
        fragments.repartition(num_shards, "anchor").sortWithinPartitions(
            "doc_id", "start"
        ),
        lambda batches: _find_shard_duplicates(
            batches, length, SpillAllocator(memory_bytes, spill_dir)
        ),
        "doc_id long, start long, windows long",
    )
    duplicates_by_doc = (
        shard_duplicates.union(doc_fragments.select("doc_id", inline("copies")))
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("start", "windows"))).alias("repeats"))
    )
    return map_batches(
        texts.join(duplicates_by_doc, "doc_id", "left"),
        lambda batches: (_strip_spans(batch, length) for batch in batches),
        "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary",
    )


def _find_hot_anchors(texts: DataFrame, length: int) -> np.ndarray:
    """Return a bounded, sorted array of the anchors shared by many distinct fragments."""
    sample = _build_fragments(
        texts.sample(SAMPLE_SHARE, seed=42), length, np.empty(0, np.int64)
    )
    counts = sample.groupBy("anchor").agg(count_distinct("fingerprint").alias("n"))
    hot_anchors = counts.filter(col("n") >= HOT_FRAGMENTS * SAMPLE_SHARE).orderBy(
        desc("n")
    )
    return np.sort(hot_anchors.limit(_MAX_HOT_ANCHORS).toArrow()["anchor"].to_numpy())


def _build_fragments(
    texts: DataFrame, length: int, hot_anchors: np.ndarray
) -> DataFrame:
    hot_anchors_bc = texts.sparkSession.sparkContext.broadcast(hot_anchors)

    def fragment_batches(batches: Batches) -> Batches:
        for batch in batches:
            chunks = _chunk_texts(batch, length)
            for rows in slices(chunks["content"], 2 * CHUNK_BYTES):
                yield _fragment_and_dedup_locally(
                    chunks[rows], length, hot_anchors_bc.value
                )

    # Sort so that a retried task marks the same duplicates as the failed attempt did.
    return map_batches(
        texts.sortWithinPartitions("doc_id"), fragment_batches, _FRAGMENTS_SCHEMA
    )


def _chunk_texts(docs: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Split texts into bounded chunks that overlap so each window lies in exactly one chunk."""
    chunks = [
        (doc_id, offset, text[offset : offset + CHUNK_BYTES + length - 1])
        for doc_id, text in zip(docs["doc_id"].to_pylist(), utf8_values(docs["text"]))
        for offset in range(0, len(text) + 1, CHUNK_BYTES)
    ]
    return pa.record_batch(dict(zip(("doc_id", "offset", "content"), zip(*chunks))))


def _fragment_and_dedup_locally(
    parts: pa.RecordBatch, length: int, hot_anchors: np.ndarray
) -> pa.RecordBatch:
    """Split chunks, given in corpus order, into fragments and flag duplicates within the batch.

    These duplicates need not be co-located with their originals, so they get a synthetic anchor
    to avoid skew. Consecutive duplicates are merged into one fragment.
    """
    chunk_idx, start, windows, anchor, fingerprint = split_into_fragments(
        utf8_values(parts["content"]), length, hot_anchors
    )
    doc_id = parts["doc_id"].to_numpy()[chunk_idx]
    start = parts["offset"].to_numpy()[chunk_idx] + start
    is_copy = np.ones(len(start), bool)
    is_copy[np.unique(fingerprint, return_index=True)[1]] = False
    synthetic_anchor = mix64(
        mix64(doc_id.view(np.uint64)) + start.view(np.uint64)
    ).view(np.int64)
    rows = np.flatnonzero(
        ~is_copy | run_start_mask(is_copy) | run_start_mask(chunk_idx)
    )
    return pa.record_batch(
        {
            "anchor": np.where(is_copy, synthetic_anchor, anchor)[rows],
            "fingerprint": fingerprint[rows],
            "doc_id": doc_id[rows],
            "start": start[rows],
            "windows": np.add.reduceat(windows, rows),
            "is_copy": is_copy[rows],
        }
    )


def _deduplicate_fragments(fragments: DataFrame) -> DataFrame:
    """Collect each document's duplicate fragments and candidates for suffix sorting.

    ``copies`` holds exact duplicates of earlier fragments. ``contested`` holds the remaining
    fragments that share an anchor with a different fragment.
    """
    anchor_window = Window.partitionBy("anchor").orderBy(
        "fingerprint", "doc_id", "start"
    )
    full_window = anchor_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    fingerprint = col("fingerprint")
    is_copy = col("is_copy")
    flags = {
        "is_copy": is_copy
        | lag(fingerprint).over(anchor_window).eqNullSafe(fingerprint),
        "has_rival": F.min(fingerprint).over(full_window)
        != F.max(fingerprint).over(full_window),
    }
    candidate = struct("start", "windows", F.hash("anchor").alias("anchor"))
    return (
        fragments.withColumns(flags)
        .filter("is_copy OR has_rival")
        .groupBy("doc_id")
        .agg(
            collect_list(when(is_copy, struct("start", "windows"))).alias("copies"),
            collect_list(when(~is_copy, candidate)).alias("contested"),
        )
    )


def _extract_fragment_bytes(batches: Batches, length: int) -> Batches:
    for batch in batches:
        texts, doc_idx = (
            utf8_values(batch["text"]),
            batch["contested"].value_parent_indices(),
        )
        start, windows, anchor = batch["contested"].flatten().flatten()
        locations = zip(
            *(values.to_numpy().tolist() for values in (doc_idx, start, windows))
        )
        content = pa.array(
            [texts[d][s : s + n + length - 1] for d, s, n in locations], pa.binary()
        )
        doc_id = batch["doc_id"].take(doc_idx)
        yield pa.record_batch(
            {"anchor": anchor, "doc_id": doc_id, "start": start, "content": content}
        )


def _find_shard_duplicates(
    batches: Batches, length: int, allocator: SpillAllocator
) -> Batches:
    """Yield the runs of duplicate windows in a shard. Fragments must be in corpus order."""
    contents, locations, size = [], [], 0
    for batch in batches:
        fragments = utf8_values(batch["content"])
        ends = size + np.cumsum([len(fragment) for fragment in fragments])
        contents.append(allocator.keep(np.frombuffer(b"".join(fragments), np.uint8)))
        locations.append(
            allocator.keep(np.stack([batch["doc_id"], batch["start"], ends]))
        )
        size = ends[-1]
    text = allocator.join(contents, np.uint8)
    contents.clear()

    is_duplicate = allocator.zeros(size, bool)
    fragment_ends = allocator.join((ends for _, _, ends in locations), np.int64)
    for positions in _find_duplicate_windows(text, fragment_ends, length, allocator):
        is_duplicate[positions] = True

    offset = 0
    for doc_id, start, ends in locations:
        edges = offset + np.flatnonzero(
            np.diff(is_duplicate[offset : ends[-1]], prepend=False)
        )
        fragment_idx = np.searchsorted(ends, edges[::2], "right")
        shift = start - np.append(offset, ends[:-1])
        yield pa.record_batch(
            {
                "doc_id": doc_id[fragment_idx],
                "start": edges[::2] + shift[fragment_idx],
                "windows": edges[1::2] - edges[::2],
            }
        )
        offset = ends[-1]


def _find_duplicate_windows(
    text: np.ndarray, fragment_ends: np.ndarray, length: int, allocator: SpillAllocator
) -> Iterator[np.ndarray]:
    """Group suffixes by ``length``-byte prefix; yield all window positions but each group's first."""
    sentinel = earliest = len(text)
    for positions, lcp in sort_suffixes(text, 256, length, allocator):
        positions = np.append(earliest, positions)
        matches_prev = np.append(False, lcp >= length)
        in_group = matches_prev | np.append(matches_prev[1:], True)
        positions = positions[in_group]
        is_group_start = ~matches_prev[in_group]
        ends = fragment_ends.take(
            np.searchsorted(fragment_ends, positions, "right"), mode="clip"
        )
        positions[positions + length > ends] = sentinel
        group_mins = np.minimum.reduceat(positions, np.flatnonzero(is_group_start))
        yield positions[
            (positions > group_mins[np.cumsum(is_group_start) - 1])
            & (positions < sentinel)
        ]
        earliest = group_mins[-1]


def _strip_spans(docs: pa.RecordBatch, length: int) -> pa.RecordBatch:
    texts = utf8_values(docs["text"])
    doc_idx = docs["repeats"].value_parent_indices().to_numpy()
    start, windows = (
        values.to_numpy() for values in docs["repeats"].flatten().flatten()
    )
    end = start + windows + length - 1
    is_span_start = run_start_mask(doc_idx)
    is_span_start[1:] |= start[1:] > end[:-1]
    doc_idx = doc_idx[is_span_start]
    start = start[is_span_start]
    end = end[np.roll(is_span_start, -1)]

    kept_bytes = []
    span_offsets = np.searchsorted(doc_idx, np.arange(len(texts) + 1))
    for text, first, stop in zip(texts, span_offsets, span_offsets[1:]):
        gaps = zip([0, *end[first:stop]], [*start[first:stop], None])
        kept_bytes.append(
            b"".join(text[gap_start:gap_end] for gap_start, gap_end in gaps)
        )
    spans = pa.StructArray.from_arrays([start, end], fields=list(_SPAN_TYPE))
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "n_bytes": pa.array(map(len, texts), pa.int64()),
            "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
            "kept": pa.array(kept_bytes, pa.binary()),
        }
    )
