"""Split texts into fragments so that identical byte strings can be routed to the same shard.

A *window* is a fixed-length substring starting at any byte offset. Its *anchor* is its minimizer,
the minimum hash of the k-grams it contains, so identical windows have the same anchor regardless
of position. A *fragment* is a maximal run of consecutive windows that share a minimizer position.
A fragment never contains duplicate windows.
"""

from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from riskloom.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    run_start_mask,
    spread,
)

_WINDOWS_PER_CHUNK = 1 << 14


class Fragments(NamedTuple):
    """Per-fragment arrays: text index, start offset, window count, anchor and content hash."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    fingerprint: np.ndarray


def split_into_fragments(
    texts: list[bytes], window_len: int, hot_anchors: np.ndarray
) -> Fragments:
    """Group all windows of ``window_len`` bytes into fragments, returned in text order.

    ``hot_anchors`` must be sorted. A window with a hot anchor becomes its own fragment, anchored by
    its fingerprint. This avoids skew by spreading the contexts of a common phrase over all shards.
    """
    content = b"".join(texts)
    offsets = lengths_to_offsets([len(text) for text in texts])
    changes, anchors = _find_anchor_changes(content, window_len)
    window_ends = np.maximum(offsets[1:] - window_len + 1, offsets[:-1])
    splits = np.sort(np.concatenate([changes, offsets, window_ends]))
    splits = splits[run_start_mask(splits)]
    text_idx = np.searchsorted(offsets, splits[:-1], "right") - 1
    is_valid = splits[:-1] < window_ends[text_idx]
    text_idx, start, windows = (
        text_idx[is_valid],
        splits[:-1][is_valid],
        np.diff(splits)[is_valid],
    )
    anchor = anchors[np.searchsorted(changes, start, "right") - 1]

    is_hot = np.searchsorted(hot_anchors, anchor, "right") > np.searchsorted(
        hot_anchors, anchor
    )
    n_parts = np.where(is_hot, windows, 1)
    start = spread(start, n_parts)
    windows = np.repeat(windows // n_parts, n_parts)
    text_idx, anchor, is_hot = (
        np.repeat(values, n_parts) for values in (text_idx, anchor, is_hot)
    )

    bounds = zip(start.tolist(), (start + windows + window_len - 1).tolist())
    digests = [xxh3_64_intdigest(content[begin:end]) for begin, end in bounds]
    fingerprint = np.array(digests, np.uint64).view(np.int64)
    anchor = np.where(is_hot, fingerprint, anchor)
    return Fragments(text_idx, start - offsets[text_idx], windows, anchor, fingerprint)


def _find_anchor_changes(
    content: bytes, window_len: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the minimizer position changes, and the anchor at each."""
    gram_len = 1 << max(window_len // 3, 1).bit_length() - 1
    pos_mask = np.uint64((1 << (_WINDOWS_PER_CHUNK + window_len).bit_length()) - 1)
    changes = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    prev_pos = -1
    for chunk_start in range(0, len(content) - window_len + 1, _WINDOWS_PER_CHUNK):
        chunk = content[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + window_len - 1]
        hashes = _rolling_hashes(np.frombuffer(chunk, np.uint8), gram_len)
        # Pack the position into the low bits so the minimum also gives the leftmost argmin.
        packed = hashes & ~pos_mask | np.arange(len(hashes), dtype=np.uint64)
        positions = (
            _rolling_minima(packed, window_len - gram_len + 1) & pos_mask
        ).view(np.int64)
        is_change = run_start_mask(positions)
        is_change[0] = chunk_start + positions[0] != prev_pos
        changes.append(chunk_start + np.flatnonzero(is_change))
        anchors.append(mix64(hashes[positions[is_change]]))
        prev_pos = chunk_start + positions[-1]
    return np.concatenate(changes), np.concatenate(anchors).view(np.int64)


def _rolling_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window. ``size`` must be a power of two."""
    hashes, span = values.astype(np.uint64), 1
    while span < size:
        factor = np.uint64(pow(int(GOLDEN_RATIO_64), span, 1 << 64))
        hashes = hashes[:-span] * factor + hashes[span:]
        span *= 2
    return mix64(hashes)


def _rolling_minima(values: np.ndarray, size: int) -> np.ndarray:
    span = 1
    while span < size:
        step = min(span, size - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values
