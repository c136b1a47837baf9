"""Word vectors trained by random indexing and pooled into one vector per document.

Every word has a sparse random index vector of +1 and -1 for each offset in the context window. A
word's vector is the sum of its neighbours' index vectors over all its occurrences, so words in
similar contexts get similar vectors. Training takes one pass: tasks compute partial sums and Spark
aggregates them. Words share a fixed number of hash buckets, so the table does not grow with the
corpus.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import mix64
from riskloom.llm.rows import text_or_empty
from riskloom.llm.tasks import Batches, map_batches, slices
from riskloom.llm.words import WordHashes, split_words

BUCKETS, DIMENSIONS = 1 << 15, 48
_PLACES, _LAGS = (-2, -1, 1, 2), (1, 2, 3, 4)
POOLED_SIZE = 2 * DIMENSIONS + len(_LAGS) + 2

_WORDS_PER_CHUNK = 1 << 14


def fit_word_vectors(docs: DataFrame) -> np.ndarray:
    """Fit one unit vector per hash bucket on the whole corpus. Unused buckets are all zeros."""
    dim_cols = [f"d{dimension}" for dimension in range(DIMENSIONS)]

    def sum_contexts(batches: Batches) -> Batches:
        sums = np.zeros((BUCKETS, DIMENSIONS), np.int64)
        for batch in batches:
            for rows in slices(batch["text"]):
                _add_contexts(sums, split_words(batch["text"][rows], verbatim=True))
        used_buckets = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [used_buckets, *sums[used_buckets].T], ["bucket", *dim_cols]
        )

    texts = docs.select(text_or_empty("text").alias("text"))
    partial_sums = map_batches(
        texts, sum_contexts, ", ".join(f"{name} long" for name in ["bucket", *dim_cols])
    )
    bucket_sums = partial_sums.groupBy("bucket").agg(
        *(F.sum(name).cast("float") for name in dim_cols)
    )
    buckets, *totals = bucket_sums.toArrow().columns
    vectors = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    if len(buckets):
        order = np.argsort(buckets.to_numpy())
        unit_vectors = _l2_normalize(
            np.column_stack([total.to_numpy() for total in totals])[order]
        )
        # Subtract the mean: frequent words appear in every context, so it carries no information.
        vectors[buckets.to_numpy()[order]] = _l2_normalize(
            unit_vectors - unit_vectors.mean(axis=0)
        )
    return vectors


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return ``POOLED_SIZE`` features per text, all zeros for a text with no words.

    The features are the mean and standard deviation of its word vectors, the mean cosine
    similarity between words at lags one to four, the norm of the mean, and the log word count.
    """
    pooled = np.zeros((len(texts), POOLED_SIZE), np.float32)
    for row, hashes in zip(pooled, split_words(texts, verbatim=True)):
        total = np.zeros(DIMENSIONS)
        squares = np.zeros(DIMENSIONS)
        cosines = np.zeros(len(_LAGS))
        for start in range(0, len(hashes), _WORDS_PER_CHUNK):
            stop = start + _WORDS_PER_CHUNK + max(_LAGS)
            with_overlap = vectors.take(_hashes_to_buckets(hashes[start:stop]), axis=0)
            chunk = with_overlap[:_WORDS_PER_CHUNK]
            total += np.einsum("ij->j", chunk)
            squares += np.einsum("ij,ij->j", chunk, chunk)
            shifted = (with_overlap[lag : lag + len(chunk)] for lag in _LAGS)
            cosines += [
                np.einsum("ij,ij->", lead, chunk[: len(lead)]) for lead in shifted
            ]
        count = max(len(hashes), 1)
        mean = total / count
        std = np.sqrt(np.maximum(squares / count - mean**2, 0))
        row[:-2] = np.concatenate([mean, std, cosines / count])
        row[-2:] = np.sqrt(mean @ mean), np.log(count)
    return pooled


def _add_contexts(sums: np.ndarray, words: WordHashes) -> None:
    row_starts = _hashes_to_buckets(words.hashes) * DIMENSIONS
    text_idx = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
    random_dims = (
        mix64(words.hashes).view(np.uint8).reshape(-1, len(_PLACES), 2) % DIMENSIONS
    )
    for i, offset in enumerate(_PLACES):
        left = slice(None, -abs(offset))
        right = slice(abs(offset), None)
        word, neighbour = (left, right) if offset > 0 else (right, left)
        same_text = (text_idx[word] == text_idx[neighbour]).astype(np.int64)
        np.add.at(
            sums.reshape(-1), row_starts[word] + random_dims[neighbour, i, 0], same_text
        )
        np.subtract.at(
            sums.reshape(-1), row_starts[word] + random_dims[neighbour, i, 1], same_text
        )


def _hashes_to_buckets(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (BUCKETS - 1)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
