"""Cluster near-duplicate documents by word edit distance, using Order MinHash and banded alignment.

Two texts are a candidate pair if their sketches match in any LSH band, and get an edge if alignment
confirms that they are similar. Clusters (``class_id``) are the connected components of this graph.
No candidate is missed, although the pairs in a bucket are never materialized:

1. Texts with identical word sequences are deduplicated.
2. Each text is aligned with the first members of a few of its buckets. This connects a group of
   duplicates of any size in linear time.
3. Buckets that still span several components are split into tiles of bounded size. Each text
   outside the largest component is prefiltered against the rest, then aligned with viable matches.

The number of tiles is quadratic in bucket size. Hot buckets that need several tiles are therefore
first pruned of texts with too much unique content to match another component, such as texts that
share only a boilerplate passage.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    isnull,
    length,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_hexdigest

from riskloom.llm.arrays import hash_ngrams, mix64
from riskloom.llm.components import find_connected_components
from riskloom.llm.order_minhash import (
    BAND_MASK,
    BANDS,
    allowed_edits,
    are_similar,
    sketch,
)
from riskloom.llm.rows import (
    filter_by_doc_ids,
    get_unique_documents,
    select_id_and_text,
    deduplicate_by_key,
)
from riskloom.llm.tasks import Batches, make_arrow_udf, map_batches, slices, utf8_values
from riskloom.llm.words import split_words
from riskloom.operators.joins import lookup_join
from riskloom.session import release_memory
from riskloom.storage.scratch import stage

BLOCK_WORDS = 1_000_000

_FIRST_TRIES = 3
_NGRAM_SIZES = (1, 2, 3)
_WORDS_PER_ROW = 256
_EDGES_SCHEMA = "doc_id long, other long"


def cluster_near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Return each ``doc_id`` with its ``class_id``, the smallest id in its near-duplicate cluster.

    Similarity is 1 - word edit distance / word count of the longer text, ignoring case and
    punctuation. The sketch's false negative rate is below 1 in 10,000 for a pair at 0.8, and below
    1 in a billion at 0.85. The sketch is not sized for a ``similarity`` below 0.8.

    Texts without words match only identical texts, and null is treated as empty. Rows with a null
    id are dropped, and duplicate ids keep the greatest text. Other columns are ignored.
    """
    return _cluster_texts(get_unique_documents(docs), similarity)


def drop_near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Keep the first document of each :func:`cluster_near_duplicates` cluster, with all columns."""
    docs = deduplicate_by_key(docs, "doc_id", "text")
    dups = stage(
        _cluster_texts(select_id_and_text(docs), similarity).filter(
            "doc_id != class_id"
        )
    )
    return filter_by_doc_ids(docs, dups, listed=False)


def _cluster_texts(texts: DataFrame, similarity: float) -> DataFrame:
    sketches = stage(
        map_batches(
            texts, _compute_sketches, "doc_id long, digest string, keys array<long>"
        )
    )
    exact_dups = _find_exact_duplicates(sketches)
    members = stage(
        _find_shared_buckets(filter_by_doc_ids(sketches, exact_dups, listed=False))
    )
    release_memory(
        texts.sparkSession
    )  # The shuffled keys are nearly as large as the texts.
    pack_words_udf = make_arrow_udf(texts.sparkSession, _pack_words, "binary")
    words = stage(
        filter_by_doc_ids(texts, members)
        .select("doc_id", pack_words_udf("text").alias("words"))
        .withColumn("weight", (length("words") / 4).cast("long") + _WORDS_PER_ROW)
    )

    initial = find_connected_components(_find_initial_edges(members, words, similarity))
    merged = find_connected_components(
        _find_remaining_edges(members, words, initial, similarity)
    )
    clusters = sketches.select("doc_id", col("doc_id").alias("class_id"))
    for roots in (exact_dups, initial, merged):
        clusters = _relabel_with_roots(clusters, roots)
    return clusters.select("doc_id", "class_id")


def _compute_sketches(batches: Batches) -> Batches:
    for batch in batches:
        for rows in slices(batch["text"]):
            ids, texts = batch[rows].columns
            digests, keys = [], []
            for text, words in zip(utf8_values(texts), split_words(texts)):
                digests.append(xxh3_128_hexdigest(words.tobytes() or text))
                keys.append(sketch(words) if len(words) else [])
            keys = pa.array(keys, pa.list_(pa.int64()))
            yield pa.record_batch({"doc_id": ids, "digest": digests, "keys": keys})


def _pack_words(texts: pa.Array) -> pa.Array:
    packed = [words.astype(np.uint32).tobytes() for words in split_words(texts)]
    return pa.array(packed, pa.binary())


def _unpack_words(packed: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(words, np.uint32) for words in packed.to_pylist()]


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    digests = sketches.select("doc_id", "digest")
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("root"), count("*").alias("n")
    )
    roots = lookup_join(digests, stage(groups.filter("n > 1").drop("n")), "digest")
    return stage(roots.filter("doc_id != root").select("doc_id", "root"))


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return the shared LSH ``buckets`` of each text that has at least one candidate.

    Buckets are sorted by size, in an order that is consistent across texts.
    """
    entries = sketches.select("doc_id", explode("keys").alias("key"))
    sizes = entries.groupBy("key").agg(
        count("*").alias("size"), F.min("doc_id").alias("first")
    )
    shared_buckets = stage(sizes.filter("size > 1"))
    release_memory(
        sketches.sparkSession
    )  # Free this shuffle of all keys before the next one.
    return (
        entries.join(shared_buckets, "key")
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("size", "key", "first"))).alias("buckets"))
    )


def _find_initial_edges(
    members: DataFrame, words: DataFrame, similarity: float
) -> DataFrame:
    """Align each text with the few texts that are most often the first member of its buckets.

    A single collision is usually a false positive, so it is left to the cheaper tile prefilter.
    """
    rank_window = Window.partitionBy("doc_id").orderBy(desc("count"), "other")
    candidates = stage(
        members.select("doc_id", explode("buckets.first").alias("other"))
        .filter("doc_id != other")
        .groupBy("doc_id", "other")
        .count()
        .filter("count > 1")
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= _FIRST_TRIES)
        .select("doc_id", "other")
    )
    pairs = candidates
    for id_col, words_col in (("doc_id", "words"), ("other", "other_words")):
        ids = stage(candidates.select(col(id_col).alias("doc_id")).distinct())
        pairs = pairs.join(
            filter_by_doc_ids(words.select("doc_id", "words"), ids).toDF(
                id_col, words_col
            ),
            id_col,
        )

    def verify_pairs(batches: Batches) -> Batches:
        for batch in batches:
            text_pairs = zip(
                _unpack_words(batch["words"]), _unpack_words(batch["other_words"])
            )
            is_similar = [are_similar(a, b, similarity) for a, b in text_pairs]
            yield batch.select(["doc_id", "other"]).filter(is_similar)

    return stage(map_batches(pairs, verify_pairs, _EDGES_SCHEMA))


def _find_remaining_edges(
    members: DataFrame, words: DataFrame, roots: DataFrame, similarity: float
) -> DataFrame:
    """Find enough edges to merge all existing components that contain similar candidates."""
    clustered = _relabel_with_roots(
        members.withColumn("class_id", col("doc_id")), roots
    )
    entries = stage(
        clustered.join(words.select("doc_id", "weight"), "doc_id").select(
            "doc_id", "class_id", "weight", explode("buckets.key").alias("key")
        )
    )
    tiles = _tiles(_prune_hot_buckets(entries, words, similarity))
    keys = members.select("doc_id", col("buckets.key").alias("keys"))
    tiles = (
        tiles.join(keys.join(words.drop("weight"), "doc_id"), "doc_id")
        .withColumn(
            "earlier_keys", expr("slice(keys, 1, int(array_position(keys, key)) - 1)")
        )
        .drop("keys")
    )
    grouped = tiles.groupBy("key", "tile")
    return stage(
        grouped.applyInArrow(
            lambda tile: _find_tile_edges(tile, similarity), _EDGES_SCHEMA
        )
    )


def _find_unresolved_buckets(entries: DataFrame) -> DataFrame:
    """Return multi-cluster buckets with their largest cluster by weight and their block counts."""
    largest = F.max(struct("weight", "class_id"))
    return stage(
        entries.groupBy("key", "class_id")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("key")
        .agg(
            largest["class_id"].alias("main_class"),
            ceil(largest["weight"] / BLOCK_WORDS).alias("main_blocks"),
            ceil((F.sum("weight") - largest["weight"]) / BLOCK_WORDS).alias(
                "other_blocks"
            ),
        )
        .filter("other_blocks > 0")
    )


def _prune_hot_buckets(
    entries: DataFrame, words: DataFrame, similarity: float
) -> DataFrame:
    """Return the entries of unresolved buckets, pruning hot-bucket texts that cannot match."""
    unresolved = _find_unresolved_buckets(entries)
    is_hot = col("other_blocks") > 1
    candidates = entries.join(unresolved, "key")
    if unresolved.filter(is_hot).isEmpty():
        return candidates
    hot_docs = candidates.filter(is_hot).select("doc_id", "class_id").distinct()
    bounds = _edit_distance_lower_bounds(
        stage(hot_docs.join(words.drop("weight"), "doc_id")), similarity
    )
    with_bounds = candidates.join(bounds, "doc_id", "left")
    # In a similar pair, the longer text's edit budget covers both texts' lower bounds. The bounds
    # hold only among hot_docs, so a bucket containing any other text is not pruned.
    buckets = with_bounds.groupBy("key").agg(
        expr("max(allowed) filter (where needed <= allowed)").alias("reach"),
        bool_or(isnull("needed")).alias("stays_whole"),
    )
    can_match = "stays_whole or (needed <= possible and needed <= reach)"
    filtered = stage(
        with_bounds.join(buckets, "key").filter(can_match).select(entries.columns)
    )
    return filtered.join(_find_unresolved_buckets(filtered), "key")


def _edit_distance_lower_bounds(docs: DataFrame, similarity: float) -> DataFrame:
    """Compute ``needed``, a lower bound on each text's edit distance to other clusters in ``docs``.

    An n-gram found in no other cluster cannot be matched in an alignment, and each non-overlapping
    one costs an edit. ``allowed`` is the edit budget at the text's own length. If ``needed``
    exceeds ``possible``, the text cannot be similar to a longer text either.
    """

    def extract_ngrams(batches: Batches) -> Batches:
        for batch in batches:
            ngrams = [
                np.unique(_hash_all_ngrams(text))
                for text in _unpack_words(batch["words"])
            ]
            ngram_array = pa.array(ngrams, pa.list_(pa.int64()))
            yield batch.select(["doc_id", "class_id"]).append_column(
                "grams", ngram_array
            )

    def compute_bounds(batches: Batches) -> Batches:
        for batch in batches:
            rows = zip(_unpack_words(batch["words"]), batch["shared"].to_pylist())
            bounds = [_bounds(text, shared or [], similarity) for text, shared in rows]
            columns = dict(
                zip(col_names, np.array(bounds, np.int64).reshape(-1, len(col_names)).T)
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    col_names = ["needed", "allowed", "possible"]
    doc_ngrams = map_batches(
        docs, extract_ngrams, "doc_id long, class_id long, grams array<long>"
    )
    ngrams = doc_ngrams.select("doc_id", "class_id", explode("grams").alias("gram"))
    is_shared = (F.min("class_id") < F.max("class_id")).alias("is_shared")
    shared_ngrams = (
        ngrams.join(
            stage(ngrams.groupBy("gram").agg(is_shared).filter("is_shared")), "gram"
        )
        .groupBy("doc_id")
        .agg(collect_list("gram").alias("shared"))
    )
    schema = ", ".join(f"{name} long" for name in ["doc_id", *col_names])
    return stage(
        map_batches(docs.join(shared_ngrams, "doc_id", "left"), compute_bounds, schema)
    )


def _hash_all_ngrams(words: np.ndarray) -> np.ndarray:
    """Return a text's word n-gram hashes, concatenated in ``_NGRAM_SIZES`` order."""
    unigrams = mix64(words.astype(np.uint64))
    return np.concatenate([hash_ngrams(unigrams, size) for size in _NGRAM_SIZES]).view(
        np.int64
    )


def _bounds(
    words: np.ndarray, shared_ngrams: list[int], similarity: float
) -> tuple[int, int, int]:
    is_unshared = ~np.isin(_hash_all_ngrams(words), shared_ngrams)
    counts = [max(len(words) - size + 1, 0) for size in _NGRAM_SIZES]
    latest_start = np.full(len(words), -1)
    for size, mask in zip(_NGRAM_SIZES, np.split(is_unshared, np.cumsum(counts))):
        starts = np.flatnonzero(mask)
        np.maximum.at(latest_start, starts + size - 1, starts)
    min_edits = next_start = 0
    for end, start in enumerate(latest_start.tolist()):
        if start >= next_start:
            min_edits, next_start = min_edits + 1, end + 1
    # An insertion can also break a multi-word n-gram, and the longer text has a larger edit budget.
    max_length = len(words) + min_edits - np.count_nonzero(is_unshared[: len(words)])
    return (
        min_edits,
        allowed_edits(len(words), similarity),
        allowed_edits(max_length, similarity),
    )


def _tiles(entries: DataFrame) -> DataFrame:
    """Replicate each entry to every tile (pair of blocks in its bucket) that includes its block.

    The main cluster's blocks are numbered last and paired only with the other blocks. Those are
    also paired with each other, and each is self-joined in its tile with the first main block.
    """
    is_main = col("class_id") == col("main_class")
    doc_hash = xxhash64("doc_id")
    main_blocks = col("main_blocks")
    other_blocks = col("other_blocks")
    block = when(is_main, other_blocks + pmod(doc_hash, main_blocks))
    last_partner = other_blocks + when(is_main, 0).otherwise(main_blocks) - 1
    partners = array_remove(sequence(lit(0), last_partner), col("block"))
    needs_self_join = (col("partner") == other_blocks).alias("meets_own_block")
    return (
        entries.withColumn("block", block.otherwise(pmod(doc_hash, other_blocks)))
        .withColumn("partner", explode(partners))
        .withColumn("tile", sort_array(array("block", "partner")))
        .select("doc_id", "class_id", "key", "tile", "block", needs_self_join)
    )


def _find_tile_edges(tile: pa.Table, similarity: float) -> pa.Table:
    """Align candidate pairs across a tile's blocks, and within the first if it is self-joined here.

    A pair is compared only in the first bucket that its texts share. Each unmatched word costs an
    edit, so a word-count prefilter rejects most pairs without alignment.
    """
    tile = tile.sort_by([("block", "ascending"), ("doc_id", "ascending")])
    left_block = tile["tile"][0][0].as_py()
    needs_self_join = tile["meets_own_block"][0].as_py()
    n_left = int(np.count_nonzero(tile["block"].to_numpy() == left_block))
    cluster_ids = tile["class_id"].to_numpy()
    words = _unpack_words(tile["words"])
    keys = tile["earlier_keys"].to_numpy()
    by_band = np.full((BANDS, len(tile)), BAND_MASK)
    for row, row_keys in enumerate(keys):
        by_band[row_keys & BAND_MASK, row] = row_keys
    lengths = np.array([len(text) for text in words])
    n_bins = 2 << int(lengths.mean()).bit_length()
    counts = np.empty((len(tile), n_bins), np.min_scalar_type(lengths.max()))
    for row, text in enumerate(words):
        counts[row] = np.bincount(text % n_bins, minlength=n_bins)

    component, edges = cluster_ids.copy(), []
    for row in range(n_left):
        start = row + 1 if needs_self_join else n_left
        already_seen = (
            by_band[keys[row] & BAND_MASK, start:] == keys[row][:, None]
        ).any(axis=0)
        others = start + np.flatnonzero(
            ~already_seen & (component[start:] != component[row])
        )
        if not len(others):
            continue
        max_len = np.maximum(lengths[others], lengths[row])
        unmatched = max_len - np.minimum(counts[others], counts[row]).sum(
            axis=1, dtype=np.int64
        )
        for other in others[unmatched <= allowed_edits(max_len, similarity)]:
            is_disconnected = component[other] != component[row]
            if is_disconnected and are_similar(words[row], words[other], similarity):
                edges.append((cluster_ids[row], cluster_ids[other]))
                component[component == component[other]] = component[row]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["doc_id", "other"]
    )


def _relabel_with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    with_roots = lookup_join(
        df, roots.withColumnRenamed("doc_id", "class_id"), "class_id"
    )
    return with_roots.withColumn("class_id", coalesce("root", "class_id")).drop("root")
