"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, tokenization.

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
Null text is treated as empty. The first and last stages handle each row independently. The others
drop rows with a null ``doc_id`` and deduplicate on ``doc_id``, keeping the row with the maximum
text value. Empty input produces empty output.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from riskloom.llm import pieces
from riskloom.llm.decontamination import decontaminate, split_items
from riskloom.llm.line_dedup import drop_duplicate_lines
from riskloom.llm.near_dedup import drop_near_duplicates
from riskloom.llm.quality import fit_quality_model, filter_by_quality
from riskloom.llm.queries import PIECE_MODEL
from riskloom.llm.rows import select_id_and_text
from riskloom.session import release_memory
from riskloom.sources.tables import read_table
from riskloom.storage.scratch import stage

Step = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_cleanup(step: Step) -> Step:
    """Wrap a stage to first release the shuffle files, broadcasts and memory of earlier stages."""

    @wraps(step)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        release_memory(spark)
        return step(spark, docs, sf_dir)

    return wrapper


@_with_cleanup
def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the ``labels`` table."""
    return filter_by_quality(
        docs, fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


@_with_cleanup
def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in an earlier document and recompute ``n_chars`` if present."""
    deduped_df = drop_duplicate_lines(docs).select("document.*")
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


@_with_cleanup
def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs)


@_with_cleanup
def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with items from the ``benchmark`` table."""
    return decontaminate(docs, split_items(read_table(spark, sf_dir, "benchmark")))


@_with_cleanup
def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids and flag whether they decode to the original text."""
    round_trip_udf = pieces.make_round_trip_udf(
        spark, pieces.resolve_model_path(PIECE_MODEL)
    )
    encoded_df = select_id_and_text(docs).withColumn("coded", round_trip_udf("text"))
    return encoded_df.select(
        "doc_id",
        "coded.ids",
        size("coded.ids").cast("long").alias("n_tokens"),
        (col("coded.text") == col("text")).alias("round_trips"),
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, step in STAGES:
        docs = stage(step(spark, docs, sf_dir))
    return docs
