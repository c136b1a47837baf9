"""Benchmark decontamination: detect and remove documents that leak benchmark items.

Items are indexed by word bigrams, and long items are split into chunks. Each document is split
into passages with 50% overlap, so any copy of a chunk is fully contained in one passage. Each
passage is run as a BM25 query, and the candidates are verified word by word. Case, punctuation and
whitespace are ignored. The index is broadcast, so the search never shuffles the documents.

Retrieval has no false negatives: every 5-gram of an item is fully contained in one of its chunks
and scores high enough to retrieve it.
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    left,
    length,
    lit,
    pmod,
    substring_index,
    when,
    xxhash64,
)

from riskloom.llm.arrays import hash_ngrams, lengths_to_offsets, runs
from riskloom.llm.bm25 import SCORE_SCALE, InvertedIndex, add_bm25_weights
from riskloom.llm.rows import (
    filter_by_doc_ids,
    get_unique_documents,
    select_id_and_text,
    text_or_empty,
    deduplicate_by_key,
)
from riskloom.llm.tasks import Batches, map_batches, slices
from riskloom.llm.words import WordHashes, split_words
from riskloom.storage.scratch import stage

MAX_CHUNK_WORDS = 64
TERMS_PER_SHARD = 1_000_000

_TERM_WORDS, _MATCH_WORDS = 2, 5
_MATCH_TERMS = _MATCH_WORDS - _TERM_WORDS + 1
_LEAKS_SCHEMA = """
    doc_id long, item_id long, score double, question_overlap double, answer_overlap double,
    shared_words long
"""


@dataclass(frozen=True)
class LeakRule:
    """Leak detection thresholds. An item's word is shared if it is part of a matching 5-gram.

    Attributes:
        min_score: fraction of a chunk's BM25 self-score that a passage needs to retrieve it.
            Lowered for chunks that contain a 5-gram with a lower score.
        min_overlap: flag a leak if at least this fraction of both question and answer is shared.
        min_shared_words: also flag a leak if at least this many words are shared, which catches
            excerpts of long items.
    """

    min_score: float = 0.25
    min_overlap: float = 0.5
    min_shared_words: int = 13

    def holds(
        self, question_overlap: float, answer_overlap: float, shared_words: int
    ) -> bool:
        meets_min_overlap = min(question_overlap, answer_overlap) >= self.min_overlap
        return meets_min_overlap or shared_words >= self.min_shared_words


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split each ``text`` into ``question`` and ``answer`` after its last question mark, if any."""
    text = text_or_empty("text")
    answer = when(text.contains("?"), substring_index(text, "?", -1)).otherwise("")
    question = left(text, length(text) - length(answer))
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    shard_terms: int = TERMS_PER_SHARD,
) -> DataFrame:
    """Return one row per document and leaked item (``item_id``, ``question``, ``answer``).

    If the question or answer has no words, the last third of the item is treated as the answer.
    Items under five words are too short to indicate a leak and are skipped. Identical items are
    deduplicated, keeping the smallest ID, which may be null. Null and empty texts never match.
    Documents with a null ID are dropped, and duplicate IDs keep the maximum ``text`` value.

    The index is split by size into broadcast shards of about ``shard_terms`` terms (roughly 100 MB
    by default). Each shard takes one pass over the documents; the shard count does not affect the
    result.
    """
    return _search_shards(get_unique_documents(docs), items, rule, shard_terms)


def decontaminate(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return the documents not flagged by :func:`find_leaks`, preserving all columns."""
    docs = deduplicate_by_key(docs, "doc_id", "text")
    leaks = _search_shards(select_id_and_text(docs), items, rule, TERMS_PER_SHARD)
    return filter_by_doc_ids(
        docs, stage(leaks.select("doc_id").distinct()), listed=False
    )


def _search_shards(
    docs: DataFrame, items: DataFrame, rule: LeakRule, shard_terms: int
) -> DataFrame:
    unique_items = stage(
        items.groupBy(
            *(text_or_empty(name).alias(name) for name in ("question", "answer"))
        )
        .agg(F.min("item_id").cast("long").alias("item_id"))
        .withColumn("item", xxhash64("question", "answer"))
        .withColumn("text", concat_ws(" ", "question", "answer"))
    )
    schema = "item long, part long, term long, frequency long"
    term_counts = map_batches(unique_items.select("item", "text"), _count_terms, schema)
    term_counts = stage(term_counts.withColumn("entry", xxhash64("item", "part")))
    postings = stage(add_bm25_weights(term_counts))
    num_shards = math.ceil(
        (term_counts.agg(F.sum("frequency")).first()[0] or 0) / shard_terms
    )

    results = [docs.sparkSession.createDataFrame([], _LEAKS_SCHEMA).limit(0)]
    for shard_id in range(num_shards):
        in_shard = pmod("item", lit(num_shards)) == shard_id
        shard_postings = (
            postings.filter(in_shard)
            .select("item", "part", "entry", "term", "weight")
            .toArrow()
        )
        if len(shard_postings):
            results.append(
                _IndexShard(
                    unique_items.filter(in_shard).toArrow(), shard_postings, rule
                ).search(docs)
            )
    return reduce(DataFrame.union, results)


class _IndexShard:
    """A shard of benchmark items and their inverted index."""

    def __init__(self, items: pa.Table, postings: pa.Table, rule: LeakRule):
        items = items.sort_by("item")
        self._rule = rule
        self._item_ids = items["item_id"].to_pylist()
        self._words = split_words(items["text"].combine_chunks())
        self._question_words = np.diff(
            split_words(items["question"].combine_chunks()).offsets
        )
        postings = postings.sort_by([("entry", "ascending"), ("term", "ascending")])
        item, chunk_idx, entry, term, weight = (
            column.to_numpy() for column in postings.columns
        )
        starts, lengths = runs(entry)
        self._item_of_entry = np.searchsorted(items["item"].to_numpy(), item[starts])

        # Boost each chunk's weights so that its retrieval threshold becomes SCORE_SCALE.
        self._boosts = np.empty(len(starts), np.int64)
        default_threshold = max(math.ceil(rule.min_score * SCORE_SCALE), 1)
        for entry_id, (start, stop) in enumerate(zip(starts, starts + lengths)):
            words = _get_chunk(
                self._item_words(self._item_of_entry[entry_id]), chunk_idx[start]
            )
            min_ngram_score = _min_match_score(
                words, term[start:stop], weight[start:stop]
            )
            self._boosts[entry_id] = math.ceil(
                SCORE_SCALE / min(default_threshold, min_ngram_score)
            )
        entry_ids = np.repeat(np.arange(len(starts)), lengths)
        self._index = InvertedIndex(term, entry_ids, weight * self._boosts[entry_ids])

    def search(self, docs: DataFrame) -> DataFrame:
        broadcast_shard = docs.sparkSession.sparkContext.broadcast(self)

        def search_batches(batches: Batches) -> Batches:
            for batch in batches:
                for row_slice in slices(batch["text"]):
                    if leaks := broadcast_shard.value._leaks(batch[row_slice]):
                        result = pa.RecordBatch.from_pylist(leaks)
                        yield result.set_column(
                            1, "item_id", result["item_id"].cast(pa.int64())
                        )

        return map_batches(docs, search_batches, _LEAKS_SCHEMA)

    def _leaks(self, docs: pa.RecordBatch) -> list[dict]:
        leaks = []
        for (doc_idx, item_idx), passages in self._retrieve(
            split_words(docs["text"])
        ).items():
            overlap = self._overlap(item_idx, [words for _, words in passages])
            if self._rule.holds(**overlap):
                score = min(max(score for score, _ in passages) / SCORE_SCALE, 1.0)
                ids = {
                    "doc_id": docs["doc_id"][doc_idx].as_py(),
                    "item_id": self._item_ids[item_idx],
                }
                leaks.append({**ids, "score": score, **overlap})
        return leaks

    def _retrieve(self, words: WordHashes) -> dict[tuple[int, int], list]:
        """Map each candidate (document, item) pair to its matching passages' scores and words."""
        positions, term_ids = self._index.find_terms(_terms(words.hashes))
        doc_idx = np.searchsorted(words.offsets, positions, "right") - 1
        within_doc = positions + _TERM_WORDS <= words.offsets[doc_idx + 1]
        positions = positions[within_doc]
        term_ids = term_ids[within_doc]
        doc_idx = doc_idx[within_doc]

        passage_offsets = lengths_to_offsets(
            np.diff(words.offsets) // MAX_CHUNK_WORDS + 1
        )
        primary_passage = (
            passage_offsets[doc_idx]
            + (positions - words.offsets[doc_idx]) // MAX_CHUNK_WORDS
        )
        passage_ids = np.concatenate(
            [primary_passage, np.maximum(primary_passage - 1, passage_offsets[doc_idx])]
        )
        # Skip passages with too few consecutive indexed terms to contain a matching 5-gram.
        _, run_lengths = runs(positions - np.arange(len(positions)))
        may_match = np.tile(np.repeat(run_lengths >= _MATCH_TERMS, run_lengths), 2)
        query_mask = np.isin(passage_ids, passage_ids[may_match])
        hits = self._index.search(
            passage_ids[query_mask], np.tile(term_ids, 2)[query_mask], SCORE_SCALE
        )
        passage, entry, boosted_score = hits.T
        score = boosted_score // self._boosts[entry]

        doc_idx = np.searchsorted(passage_offsets, passage, "right") - 1
        start = (
            words.offsets[doc_idx]
            + (passage - passage_offsets[doc_idx]) * MAX_CHUNK_WORDS
        )
        stop = np.minimum(
            start + 2 * MAX_CHUNK_WORDS + _MATCH_WORDS, words.offsets[doc_idx + 1]
        )
        candidates = defaultdict(list)
        for i, pair in enumerate(
            zip(doc_idx.tolist(), self._item_of_entry[entry].tolist())
        ):
            candidates[pair].append((int(score[i]), words.hashes[start[i] : stop[i]]))
        return candidates

    def _item_words(self, item_idx: int) -> np.ndarray:
        return self._words.hashes[
            self._words.offsets[item_idx] : self._words.offsets[item_idx + 1]
        ]

    def _overlap(self, item_idx: int, passages: list[np.ndarray]) -> dict:
        words = self._item_words(item_idx)
        doc_ngrams = np.sort(
            np.concatenate([hash_ngrams(p, _MATCH_WORDS) for p in passages])
        )
        item_ngrams = hash_ngrams(words, _MATCH_WORDS)
        match_counts = np.searchsorted(
            doc_ngrams, item_ngrams, "right"
        ) - np.searchsorted(doc_ngrams, item_ngrams)
        is_shared = np.convolve(match_counts, np.ones(_MATCH_WORDS, int)) > 0
        question_len = self._question_words[item_idx]
        question_len = (
            question_len if 0 < question_len < len(words) else len(words) * 2 // 3
        )
        return {
            "question_overlap": float(is_shared[:question_len].mean()),
            "answer_overlap": float(is_shared[question_len:].mean()),
            "shared_words": int(is_shared.sum()),
        }


def _terms(words: np.ndarray) -> np.ndarray:
    return hash_ngrams(words, _TERM_WORDS).view(np.int64)


def _count_chunks(words: np.ndarray) -> int:
    return math.ceil(
        (len(words) - _MATCH_WORDS + 1) / (MAX_CHUNK_WORDS - _MATCH_WORDS + 1)
    )


def _get_chunk(words: np.ndarray, index: int) -> np.ndarray:
    """Return an item's chunk. Chunks are evenly sized and overlap by ``_MATCH_WORDS - 1`` words."""
    num_ngrams = len(words) - _MATCH_WORDS + 1
    num_chunks = _count_chunks(words)
    return words[
        num_ngrams * index // num_chunks : num_ngrams * (index + 1) // num_chunks
        + _MATCH_WORDS
        - 1
    ]


def _min_match_score(chunk: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> int:
    """Return the lowest 5-gram score, given the chunk's sorted terms. Repeated terms count once."""
    windows = np.sort(
        sliding_window_view(np.searchsorted(terms, _terms(chunk)), _MATCH_TERMS)
    )
    return int(
        (weights[windows] * (np.diff(windows, prepend=-1) > 0)).sum(axis=1).min()
    )


def _count_terms(batches: Batches) -> Batches:
    for batch in batches:
        term_counts = []
        for item, words in zip(batch["item"].to_pylist(), split_words(batch["text"])):
            if len(words) < _MATCH_WORDS:
                continue
            for chunk_idx in range(_count_chunks(words)):
                terms, counts = np.unique(
                    _terms(_get_chunk(words, chunk_idx)), return_counts=True
                )
                term_counts.append(
                    np.stack(np.broadcast_arrays(item, chunk_idx, terms, counts))
                )
        if term_counts:
            yield pa.record_batch(
                list(np.hstack(term_counts)), ["item", "part", "term", "frequency"]
            )
