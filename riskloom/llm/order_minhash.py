"""Order MinHash sketches of word sequences, and banded edit distance to verify candidate pairs.

Based on Marcais et al., "Locality-sensitive hashing for the edit distance". Standard MinHash treats
a text as a set. Here each shingle is tagged with its occurrence index, and each LSH band combines
several minimum-hash shingles in text order. Texts that repeat or reorder the same content, and so
have a large edit distance, therefore rarely collide in a band.

The sketch is tuned for one edit per five words. That rate can change every 5-gram, but preserves
three in five bigrams regardless of edit positions. Unless the texts contain repeated bigrams, each
band then collides with probability at least 1/14, and the false negative rate is below 1/10,000.

Each band key also includes a length bucket to reduce false positives. The probabilities above
account for this: edits that change the length preserve a larger fraction of the bigrams.
"""

import numpy as np

from riskloom.llm.arrays import GOLDEN_RATIO_64, hash_ngrams, mix64, runs, spread

SHINGLE_WORDS = 2
BANDS = 128
SHINGLES_PER_BAND = 3
BAND_MASK = 255

_HASH_MULTIPLIERS = (
    mix64(np.arange(1, BANDS + 1, dtype=np.uint64)).astype(np.uint32)[:, None] | 1
)
_LENGTH_STEP = 0.625
_LENGTH_SHIFTS = np.arange(BANDS) / BANDS
_SHINGLE_PADDING = np.zeros(SHINGLE_WORDS - 1, np.uint64)
_CELLS_PER_CHUNK = 1 << 20
_INITIAL_BAND_WIDTH = 128


def sketch(words: np.ndarray) -> np.ndarray:
    """Return one LSH key per band, with the band index stored in the ``BAND_MASK`` bits.

    Both ends of the text are padded so short and long texts have the same collision probability.
    """
    shingles = hash_ngrams(
        np.concatenate([_SHINGLE_PADDING, words, _SHINGLE_PADDING]), SHINGLE_WORDS
    )
    occurrence_hashes = mix64(
        shingles + GOLDEN_RATIO_64 * _occurrence_numbers(shingles)
    ).astype(np.uint32)
    min_positions = np.empty((BANDS, min(SHINGLES_PER_BAND, len(shingles))), np.int64)
    chunk_size = max(_CELLS_PER_CHUNK // len(shingles), 1)
    for start in range(0, BANDS, chunk_size):
        hashes = _HASH_MULTIPLIERS[start : start + chunk_size] * occurrence_hashes
        for positions in min_positions[start : start + chunk_size].T:
            positions[:] = hashes.argmin(axis=1)
            hashes[np.arange(len(hashes)), positions] = 0xFFFFFFFF
    keys = (np.log1p(len(words)) / _LENGTH_STEP + _LENGTH_SHIFTS).astype(np.uint64)
    for selected_shingles in shingles[np.sort(min_positions, axis=1)].T:
        keys = mix64(keys + selected_shingles)
    return keys.view(np.int64) & ~BAND_MASK | np.arange(BANDS)


def allowed_edits(max_length, threshold: float):
    """Return the maximum edit distance for a similarity threshold and the longer word count."""
    return np.floor((1 - threshold) * max_length + 1e-9).astype(np.int64)


def are_similar(a: np.ndarray, b: np.ndarray, threshold: float) -> bool:
    """Return whether ``1 - edit_distance / max(len(a), len(b))`` is at least ``threshold``.

    Starts with a narrow band, which is cheap for near-identical texts, and widens it as needed.
    """
    max_edits = int(allowed_edits(max(len(a), len(b)), threshold))
    length_diff = abs(len(a) - len(b))
    if length_diff > max_edits:
        return False
    band_width = min(length_diff + _INITIAL_BAND_WIDTH, max_edits)
    while banded_edit_distance(a, b, band_width) > max_edits:
        if band_width == max_edits:
            return False
        band_width = min(8 * band_width, max_edits)
    return True


def banded_edit_distance(a: np.ndarray, b: np.ndarray, band_width: int) -> int:
    """Return an upper bound on the edit distance, exact for distances up to ``band_width``.

    Runs Myers' bit-parallel algorithm on blocks of ``b``, comparing each only with the rows of
    ``a`` within ``band_width`` of it. The bit vectors ``vp`` and ``vn`` mark positive and negative
    vertical deltas, ``hp`` positive horizontal deltas, and ``d0`` zero diagonal deltas.
    The input lengths must not differ by more than ``band_width``.
    """
    block_size = min(max(_CELLS_PER_CHUNK // (band_width + 1), 1), 128)
    top = bottom = vp = vn = top_distance = 0
    for start in range(0, max(len(b), 1), block_size):
        columns = b[start : start + block_size]
        new_top = max(start - band_width, 0)
        new_bottom = min(start + len(columns) + band_width, len(a))
        vp |= ((1 << new_bottom - bottom) - 1) << bottom - top
        dropped_mask = (1 << new_top - top) - 1
        top_distance += (
            (vp & dropped_mask).bit_count()
            - (vn & dropped_mask).bit_count()
            + len(columns)
        )
        vp, vn = vp >> new_top - top, vn >> new_top - top
        top, bottom = new_top, new_bottom
        row_mask = (1 << bottom - top) - 1
        for matches in np.packbits(
            columns[:, None] == a[top:bottom], axis=1, bitorder="little"
        ):
            xv = int.from_bytes(matches.tobytes(), "little") | vn
            d0 = (((xv & vp) + vp) ^ vp) | xv
            hp = (vn | (d0 | vp) ^ row_mask) << 1 | 1
            vn = hp & d0 & row_mask
            vp = ((vp & d0) << 1 | (hp | d0) ^ row_mask) & row_mask
    return top_distance + vp.bit_count() - vn.bit_count()


def _occurrence_numbers(shingles: np.ndarray) -> np.ndarray:
    occurrences = np.zeros(len(shingles), np.uint64)
    starts, lengths = runs(np.sort(shingles))
    if len(starts) < len(shingles):
        occurrences[np.argsort(shingles, kind="stable")] = spread(
            np.zeros_like(starts), lengths
        )
    return occurrences
