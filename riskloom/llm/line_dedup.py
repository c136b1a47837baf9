"""Deduplicate lines across documents incrementally, using a persistent hash index.

Texts are split on line feeds. Lines are compared after trimming ASCII whitespace and lowercasing
A to Z. Every occurrence of a line is kept in the first document that contains it and removed from
all other documents. Short lines are always kept.
"""

import string
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    get,
    length,
    lit,
    lower,
    octet_length,
    percentile_approx,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from riskloom.llm.rows import text_or_empty, deduplicate_by_key
from riskloom.storage.editions import VersionedFolder
from riskloom.storage.files import Location
from riskloom.storage.scratch import scratch_path, stage

MIN_LINE_LENGTH = 10

_WHITE_SPACE = " \t\n\x0b\x0c\r"


@dataclass(frozen=True)
class SortedRun:
    """A stored table mapping each line hash to its first document, bucketed and sorted by hash."""

    path: str
    level: int
    buckets: int


class LineIndex:
    """An LSM-style index of all line hashes seen so far, stored as sorted runs in a shared folder.

    Each batch adds a run at level 0, and ``fanout`` runs at one level are compacted into one run at
    the next. Each hash is therefore rewritten once per level, and a batch joins against few runs.
    All runs use the same bucketing, so only the batch is shuffled. A run becomes visible only once
    it is complete, and adding a batch is idempotent, so a failed job is safe to retry. Runs
    replaced by compaction are no longer read and may be expired.
    """

    def __init__(self, spark: SparkSession, folder: str, fanout: int = 3):
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self._spark = spark
        self._folder = VersionedFolder(spark, folder)
        self._fanout = fanout

    def runs(self) -> list[SortedRun]:
        """Return the active runs, oldest first."""
        active = []
        for version in self._folder.editions():
            level, buckets, replaced = map(int, version.tag.split("-"))
            active[len(active) - replaced :] = [
                SortedRun(f"{version.path}/hashes", level, buckets)
            ]
        return active

    def add_batch(
        self, docs: DataFrame, min_length: int = MIN_LINE_LENGTH
    ) -> DataFrame:
        """Like :func:`drop_duplicate_lines`, but also deduplicate against all earlier batches."""
        docs = deduplicate_by_key(docs, "doc_id", "text")
        lines = stage(_hash_lines(docs, min_length))
        return _remove_duplicate_lines(docs, lines, self.add_lines(lines))

    def add_lines(self, lines: DataFrame) -> DataFrame:
        """Index a batch of ``hash`` and ``doc_id`` rows and return the first occurrences."""
        self._compact()
        runs = self.runs()
        new_hashes = _first_doc_per_hash(lines)
        for run in runs:
            indexed = self._read(run).toDF("known_hash", "owner")
            is_dup = (col("hash") == col("known_hash")) & (
                col("doc_id") != col("owner")
            )
            new_hashes = new_hashes.join(indexed.hint("merge"), is_dup, "left_anti")
        partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        new_run = self._write(
            new_hashes, level=0, buckets=runs[0].buckets if runs else partitions
        )
        return self._spark.read.schema(new_hashes.schema).parquet(new_run.path)

    def _compact(self) -> None:
        while True:
            latest = self.runs()[-self._fanout :]
            if len(latest) < self._fanout or latest[0].level != latest[-1].level:
                return
            # A union of unfiltered scans would concatenate the runs' buckets, not co-locate them.
            run_dfs = [self._read(run).filter("hash IS NOT NULL") for run in latest]
            merged = _first_doc_per_hash(reduce(DataFrame.union, run_dfs))
            self._write(
                merged, latest[0].level + 1, latest[0].buckets, replaced=len(latest)
            )

    def _write(
        self, hashes: DataFrame, level: int, buckets: int, replaced: int = 0
    ) -> SortedRun:
        with self._folder.new_edition(f"{level}-{buckets}-{replaced}") as path:
            run = SortedRun(f"{path}/hashes", level, buckets)
            writer = hashes.repartition(buckets, "hash").write.bucketBy(buckets, "hash")
            with self._table_name() as name:
                writer.sortBy("hash").saveAsTable(name, "parquet", path=run.path)
        return run

    def _read(self, run: SortedRun) -> DataFrame:
        location = run.path.replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as name:
            self._spark.sql(
                f"CREATE TABLE {name} (hash BINARY, doc_id BIGINT) USING parquet "
                f"CLUSTERED BY (hash) SORTED BY (hash) INTO {run.buckets} BUCKETS "
                f"LOCATION '{location}'"
            )
            return self._spark.table(name)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark stores bucketing metadata only in its catalog. The table is external, so dropping it
        leaves the files in place.
        """
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")


def drop_duplicate_lines(
    docs: DataFrame, batches: int = 4, min_length: int = MIN_LINE_LENGTH
) -> DataFrame:
    """Keep each line of ``min_length`` or more code points only in the smallest ``doc_id``.

    Documents are added to a new :class:`LineIndex` in about ``batches`` ascending id ranges. The
    number of batches does not affect the result. Returns ``document`` (a struct of all input
    columns with the deduplicated ``text``), ``n_lines`` and ``n_dropped``.

    A null or empty text counts as one empty line, and a document whose lines are all removed is
    kept with empty text. Rows with a null id are dropped, and duplicate ids keep the greatest text.
    """
    spark = docs.sparkSession
    docs = deduplicate_by_key(docs, "doc_id", "text")
    quantiles = [i / batches for i in range(1, batches + 1)]
    bounds = sorted(
        set(docs.agg(percentile_approx("doc_id", quantiles)).first()[0] or [0])
    )
    batch_id = sum(
        ((col("doc_id") > bound).cast("int") for bound in bounds[:-1]), lit(0)
    )
    lines = stage(_hash_lines(docs, min_length).withColumn("batch", batch_id), "batch")

    folder = scratch_path(spark, "lines")
    index = LineIndex(spark, folder)
    first_docs = [
        index.add_lines(lines.filter(col("batch") == n)) for n in range(len(bounds))
    ]
    Location(spark, folder).remove_at_exit()
    return _remove_duplicate_lines(docs, lines, reduce(DataFrame.union, first_docs))


def _split_lines() -> Column:
    return split(text_or_empty("text"), "\n")


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return ``doc_id``, ``line_no`` and a 128-bit ``hash`` for lines of ``min_length`` or more."""
    trimmed = transform(_split_lines(), lambda line: btrim(line, lit(_WHITE_SPACE)))
    # lower() is much faster than translate(), but they are equivalent only for ASCII input.
    key = when(length("line") == octet_length("line"), lower("line")).otherwise(
        translate("line", string.ascii_uppercase, string.ascii_lowercase)
    )
    return (
        docs.select(
            col("doc_id").cast("long"), posexplode(trimmed).alias("line_no", "line")
        )
        .filter(length("line") >= min_length)
        .select(
            "doc_id", "line_no", unhex(substring(sha2(key, 256), 1, 32)).alias("hash")
        )
    )


def _first_doc_per_hash(lines: DataFrame) -> DataFrame:
    return lines.groupBy("hash").agg(F.min("doc_id").alias("doc_id"))


def _remove_duplicate_lines(
    docs: DataFrame, hashes: DataFrame, first_docs: DataFrame
) -> DataFrame:
    # Including doc_id in the join key avoids skew from lines that appear in many documents.
    duplicates = hashes.join(first_docs, ["hash", "doc_id"], "left_anti")
    dropped_by_doc = duplicates.groupBy("doc_id").agg(
        collect_list("line_no").alias("dropped")
    )
    lines = col("lines")
    dropped = coalesce("dropped", array())
    kept_line_nos = array_except(sequence(lit(0), size(lines) - 1), dropped)
    text = array_join(
        transform(kept_line_nos, lambda line_no: get(lines, line_no)), "\n"
    )
    metadata = struct("*").withField("text", lit(""))
    return (
        docs.select(
            "doc_id", metadata.alias("document"), text_or_empty("text").alias("text")
        )
        .join(dropped_by_doc, "doc_id", "left")
        .withColumn("lines", _split_lines())
        .select(
            col("document").withField("text", text).alias("document"),
            size(lines).cast("long").alias("n_lines"),
            size(dropped).cast("long").alias("n_dropped"),
        )
    )
