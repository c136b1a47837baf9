"""Exact maximum inner product search over a bit-sliced index of quantised vectors.

The index is partitioned into segments and the queries into blocks. Each (segment, block) tile is
searched once, in a task of bounded size, and only each segment's top-k rows are shuffled for the
final ranking.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
)

from riskloom.llm.bit_slices import BitSlicedIndex
from riskloom.llm.rows import deduplicate_by_key
from riskloom.llm.tasks import Batches, map_batches
from riskloom.storage.scratch import stage
from riskloom.workers import prepare_workers

_INDEX_SCHEMA = (
    "segment long, vec_ids binary, slices binary, dimensions long, base long"
)
_INT64_INFO = np.iinfo(np.int64)


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``vector``: each ``embedding`` component times ``scale``, floored.

    Rows with a null id are dropped, as are embeddings that are null or contain a null or
    non-finite component. Valid rows are deduplicated by id, keeping the greatest vector.
    """
    values = col("embedding").cast("array<double>")
    valid = embeddings.filter(forall(values, lambda x: F.abs(x) < math.inf))
    vector = transform(values, lambda x: floor(x * scale)).alias("vector")
    return deduplicate_by_key(
        valid.select(col("vec_id").cast("long"), vector), "vec_id", "vector"
    )


def build_index(vectors: DataFrame, segment_rows: int = 4096) -> DataFrame:
    """Build and store an index with one row per segment of about ``segment_rows`` vectors."""
    prepare_workers(vectors.sparkSession)
    bucketed, _ = _assign_hash_buckets(vectors, "segment", segment_rows)
    return stage(
        bucketed.groupBy("segment").applyInArrow(_index_segment, _INDEX_SCHEMA)
    )


def search_top_k(
    index: DataFrame, queries: DataFrame, k: int, block_rows: int = 1024
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    Self-matches are excluded, and ties go to the smaller id. Shorter vectors are zero-padded.
    Scores are clamped to the range of a long.
    """
    bucketed, num_blocks = _assign_hash_buckets(queries, "block", block_rows)
    query_blocks = bucketed.groupBy("block").agg(
        collect_list(struct("vec_id", "vector")).alias("asked")
    )
    num_segments = (index.agg(F.max("segment")).first()[0] or 0) + 1
    # Set the partition count explicitly, or Spark would coalesce these small but costly partitions.
    num_partitions = min(
        num_segments * num_blocks,
        int(index.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )

    def replicate(df: DataFrame, col_name: str, count: int) -> DataFrame:
        bucket_ids = explode(sequence(lit(0).cast("long"), lit(count - 1)))
        return df.withColumn(col_name, bucket_ids).repartition(
            num_partitions, "segment", "block"
        )

    def search(batches: Batches) -> Batches:
        for batch in batches:
            for tile in batch.to_struct_array():
                yield from _search_tile(tile, k)

    tiles = replicate(index, "block", num_blocks).join(
        replicate(query_blocks, "segment", num_segments).hint("merge"),
        ["segment", "block"],
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        map_batches(tiles, search, "query_id long, vec_id long, score long")
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
    )


def _assign_hash_buckets(
    vectors: DataFrame, col_name: str, rows: int
) -> tuple[DataFrame, int]:
    num_buckets = max(math.ceil(vectors.count() / rows), 1)
    return (
        vectors.withColumn(col_name, pmod(xxhash64("vec_id"), lit(num_buckets))),
        num_buckets,
    )


def _index_segment(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("vec_id")
    vectors = rows["vector"].combine_chunks()
    dimensions = max(pc.max(pc.list_value_length(vectors)).as_py(), 1)
    index = BitSlicedIndex.of(_to_matrix(vectors, dimensions))
    return pa.table(
        {
            "segment": rows["segment"][:1],
            "vec_ids": [rows["vec_id"].to_numpy().tobytes()],
            "slices": [index.slices.tobytes()],
            "dimensions": [dimensions],
            "base": [index.base],
        }
    )


def _search_tile(tile: pa.StructScalar, k: int) -> Batches:
    vec_ids = np.frombuffer(tile["vec_ids"].as_py(), np.int64)
    dimensions = tile["dimensions"].as_py()
    num_words = math.ceil(len(vec_ids) / 64)
    slices = np.frombuffer(tile["slices"].as_py(), np.uint64).reshape(
        -1, dimensions, num_words
    )
    index = BitSlicedIndex(slices, tile["base"].as_py())
    query_block = tile["asked"].values
    query_ids = query_block.field("vec_id").to_numpy()
    queries = _to_matrix(query_block.field("vector"), dimensions)

    hits = []
    for start in range(0, len(query_block), index.queries_at_once):
        batch = slice(start, start + index.queries_at_once)
        query_idx, row_idx, score = index.top(
            queries[batch], query_ids[batch, None] != vec_ids, k
        )
        score = np.clip(score, _INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
        hits.append(np.stack([query_ids[batch][query_idx], vec_ids[row_idx], score]))
    yield pa.record_batch(list(np.hstack(hits)), ["query_id", "vec_id", "score"])


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Return a matrix with one row per vector, truncated or zero-padded to ``dimensions``."""
    vectors = pc.list_slice(vectors, 0, dimensions)
    matrix = np.zeros((len(vectors), dimensions), np.int64)
    has_value = (
        np.arange(dimensions) < pc.list_value_length(vectors).to_numpy()[:, None]
    )
    matrix[has_value] = vectors.flatten().to_numpy()
    return matrix
