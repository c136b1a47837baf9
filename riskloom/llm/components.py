"""Connected components of an edge list, computed by hooking and pointer jumping."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from riskloom.operators.joins import lookup_join
from riskloom.storage.scratch import materialize

_LINKS_PER_TASK, _BYTES_PER_PARENT = 1_000_000, 48


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``doc_id`` in a two-column edge list to ``root``, its component's smallest ID.

    Roots are omitted from the output. In each iteration, every node takes its smallest neighbour
    as its parent and then jumps to its grandparent, while its other edges move to the parents.
    This halves path lengths, so the number of iterations is logarithmic in a component's diameter.
    Each iteration's partition count scales with its edge count. ``input_edges`` is read twice, so
    it should be materialized.
    """
    next_edges = input_edges.toDF("a", "b")
    num_edges = input_edges.count()
    while True:
        num_partitions = max(math.ceil(num_edges / _LINKS_PER_TASK), 1)
        edges = materialize(
            _orient_edges(next_edges).distinct().coalesce(num_partitions)
        )
        parents = materialize(
            edges.groupBy("high").agg(F.min("low")).coalesce(num_partitions)
        )
        num_edges = edges.count()
        size_bytes = num_edges * _BYTES_PER_PARENT
        with_parents = lookup_join(
            edges, parents.toDF("high", "above_high"), "high", size_bytes
        )
        with_parents = lookup_join(
            with_parents,
            parents.toDF("low", "above_low"),
            "low",
            size_bytes,
            traffic=edges,
        )
        is_parent_edge = col("low") == col("above_high")
        if with_parents.filter(
            ~is_parent_edge | col("above_low").isNotNull()
        ).isEmpty():
            return edges.toDF("doc_id", "root")
        next_edges = with_parents.select(
            when(is_parent_edge, col("high")).otherwise(col("above_high")).alias("a"),
            coalesce("above_low", "low").alias("b"),
        )


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("a", "b").alias("high"), least("a", "b").alias("low")
    return edges.filter("a != b").select(*endpoints)
