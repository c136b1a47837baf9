"""A BM25 inverted index with block-max WAND retrieval of all entries that meet a score threshold.

Each entry's score is normalized by its self-score (its score with its own text as the query), so
one threshold suits short and long entries. Weights are integers, which makes all bounds exact.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_distinct, log1p

from riskloom.llm.arrays import run_start_mask, runs, spread
from riskloom.operators.joins import lookup_join
from riskloom.storage.scratch import stage

SCORE_SCALE = 1 << 20

_SATURATION, _LENGTH_WEIGHT = 1.2, 0.75
_POSTINGS_PER_BLOCK = 16


def add_bm25_weights(postings: DataFrame) -> DataFrame:
    """Add a BM25 ``weight`` to a materialized table of ``entry``, ``term`` and ``frequency``."""
    num_entries, total_terms = postings.agg(
        count_distinct("entry"), F.sum("frequency")
    ).first()
    doc_freqs = stage(postings.groupBy("term").agg(count("*").alias("holders")))
    entry_window = Window.partitionBy("entry")
    tf = col("frequency")
    idf = log1p((num_entries - col("holders") + 0.5) / (col("holders") + 0.5))
    relative_length = F.sum(tf).over(entry_window) * num_entries / (total_terms or 1)
    length_norm = _SATURATION * (1 - _LENGTH_WEIGHT + _LENGTH_WEIGHT * relative_length)
    return (
        lookup_join(postings, doc_freqs, "term")
        .withColumn("weight", idf * tf * (_SATURATION + 1) / (tf + length_norm))
        .withColumn(
            "weight",
            ceil(SCORE_SCALE * col("weight") / F.sum("weight").over(entry_window)),
        )
        .drop("holders")
    )


class InvertedIndex:
    """Postings sorted by term and entry, with the maximum weight of each posting list and block.

    Entry IDs start at 0. Each posting has a composite key of term ID and entry ID, so one
    vectorized binary search advances any number of cursors, each within its own posting list.
    """

    def __init__(self, terms: np.ndarray, entry_ids: np.ndarray, weights: np.ndarray):
        order = np.lexsort((entry_ids, terms))
        self._entries = entry_ids[order]
        self._weights = weights[order]
        self._end = int(entry_ids.max()) + 1
        self._list_starts, lengths = runs(terms[order])
        self._list_stops = self._list_starts + lengths
        self._terms = terms[order][self._list_starts]
        self._list_max = np.maximum.reduceat(self._weights, self._list_starts)
        term_ids = np.repeat(np.arange(len(lengths)), lengths)
        self._keys = self._key(term_ids, self._entries)

        block_starts = np.flatnonzero(
            spread(np.zeros_like(lengths), lengths) % _POSTINGS_PER_BLOCK == 0
        )
        self._block_max = np.maximum.reduceat(self._weights, block_starts)
        self._block_last = np.append(block_starts[1:], len(order)) - 1
        self._block_keys = self._keys[self._block_last]

        self._maybe_indexed = np.zeros(1 << (16 * len(self._terms)).bit_length(), bool)
        self._maybe_indexed[self._terms & (len(self._maybe_indexed) - 1)] = True

    def find_terms(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input positions and term IDs of the ``terms`` found in the index."""
        positions = np.flatnonzero(
            self._maybe_indexed[terms & (len(self._maybe_indexed) - 1)]
        )
        term_ids = np.searchsorted(self._terms, terms[positions])
        found = self._terms.take(term_ids, mode="clip") == terms[positions]
        return positions[found], term_ids[found]

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Return a (query, entry, score) row for every score of at least ``threshold``.

        Query ``query_ids[i]`` contains term ``term_ids[i]``. WAND steps are vectorized across all
        queries, so each step takes only a few array operations.
        """
        pairs = np.sort(query_ids * len(self._terms) + term_ids)
        query, term = np.divmod(pairs[run_start_mask(pairs)], len(self._terms))
        cursor = self._list_starts[term]
        hits = [np.empty((0, 3), np.int64)]
        while len(cursor):
            order = np.argsort(query * self._end + self._entries[cursor])
            query = query[order]
            term = term[order]
            cursor = cursor[order]
            pivot = self._pivots(query, term, cursor, threshold)
            active = pivot < self._end
            query = query[active]
            term = term[active]
            cursor = cursor[active]
            pivot = pivot[active]
            if active.any():
                hits.append(self._step(query, term, cursor, pivot, threshold))
            active = cursor < self._list_stops[term]
            query = query[active]
            term = term[active]
            cursor = cursor[active]
        return np.concatenate(hits)

    def _pivots(self, query, term, cursor, threshold: int) -> np.ndarray:
        """For each cursor, find the first entry whose score bound for its query meets the threshold."""
        starts, lengths = runs(query)
        upper_bounds = np.cumsum(self._list_max[term])
        required_bounds = (
            upper_bounds[starts] - self._list_max[term[starts]] + threshold
        )
        pivot_idx = np.searchsorted(upper_bounds, required_bounds)
        entry_ids = self._entries[cursor.take(pivot_idx, mode="clip")]
        return np.repeat(
            np.where(pivot_idx < starts + lengths, entry_ids, self._end), lengths
        )

    def _step(self, query, term, cursor, pivot, threshold: int) -> np.ndarray:
        """Score pivots that pass the block-max check, skip pruned blocks and advance the cursors."""
        starts, lengths = runs(query)
        query_idx = np.repeat(np.arange(len(starts)), lengths)
        next_candidate = self._entries[cursor]
        up_to_pivot = np.flatnonzero(next_candidate <= pivot)
        next_candidate[up_to_pivot] = self._end

        in_range = up_to_pivot[
            pivot[up_to_pivot] <= self._entries[self._list_stops[term[up_to_pivot]] - 1]
        ]
        block = np.searchsorted(
            self._block_keys, self._key(term[in_range], pivot[in_range])
        )
        next_candidate[in_range] = self._entries[self._block_last[block]] + 1
        should_score = (
            np.bincount(query_idx[in_range], self._block_max[block], len(starts))
            >= threshold
        )

        to_score = in_range[should_score[query_idx[in_range]]]
        posting = np.searchsorted(
            self._keys, self._key(term[to_score], pivot[to_score])
        )
        weights = self._weights[posting] * (self._entries[posting] == pivot[to_score])
        scores = np.bincount(query_idx[to_score], weights, len(starts)).astype(np.int64)

        target = np.where(
            should_score, pivot[starts] + 1, np.minimum.reduceat(next_candidate, starts)
        )
        seek_keys = self._key(term[up_to_pivot], target[query_idx[up_to_pivot]])
        cursor[up_to_pivot] = np.searchsorted(self._keys, seek_keys)
        return np.column_stack([query[starts], pivot[starts], scores])[
            scores >= threshold
        ]

    def _key(self, term_ids: np.ndarray, entry_ids: np.ndarray) -> np.ndarray:
        return term_ids * self._end + entry_ids
