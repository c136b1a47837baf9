"""Text quality scoring with a small MLP over pooled word vectors."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from riskloom.llm.network import MlpClassifier, fit_mlp
from riskloom.llm.rows import text_or_empty
from riskloom.llm.tasks import make_arrow_udf
from riskloom.llm.word_vectors import POOLED_SIZE, fit_word_vectors, pool_word_vectors

MIN_SCORE = 0.7


@dataclass(frozen=True)
class QualityModel:
    """Broadcast word vectors (a fixed size of about 6 MB) and an MLP classifier.

    If ``network`` is None, every text scores ``base_rate``.
    """

    vectors: Broadcast
    network: MlpClassifier | None
    base_rate: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        if self.network is None:
            return np.full(len(texts), self.base_rate)
        return self.network.probability(pool_word_vectors(texts, self.vectors.value))

    def scorer(self, spark: SparkSession) -> Callable[[Column], Column]:
        """Return a UDF that predicts the probability that a full text is high quality.

        Null is treated as an empty string.
        """
        return make_arrow_udf(
            spark, lambda texts: pa.array(self.scores(texts)), "double"
        )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = 30_000
) -> QualityModel:
    """Fit word vectors on all documents and a classifier on (``doc_id``, ``quality``) labels.

    The classifier trains on at most ``max_training_rows`` labelled documents, sampled by id hash.
    Labels other than 0 and 1, or with no matching document, are ignored. Duplicate ids resolve to
    the minimum label and the maximum text. If only one class is present, its label becomes every
    text's score. With no usable labels there is no basis for rejection, so every text scores 1.
    """
    spark = docs.sparkSession
    vectors = spark.sparkContext.broadcast(fit_word_vectors(docs))

    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(pool_word_vectors(texts, vectors.value)), pa.list_(pa.float32())
        )

    sampled_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_training_rows)
    )
    examples = (
        docs.select("doc_id", text_or_empty("text").alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "quality")
        .agg(F.max("text").alias("text"))
        .select(
            "doc_id",
            "quality",
            make_arrow_udf(spark, extract_features, "array<float>")("text"),
        )
        .toArrow()
    )
    order = np.argsort(examples["doc_id"].to_numpy())
    targets = examples["quality"].to_numpy()[order]
    base_rate = float(targets.mean()) if len(targets) else 1.0
    if base_rate in (0, 1):
        return QualityModel(vectors, None, base_rate)
    feature_chunks = [
        chunk.flatten().to_numpy() for chunk in examples.columns[-1].chunks
    ]
    features = np.concatenate(feature_chunks).reshape(-1, POOLED_SIZE)[order]
    return QualityModel(vectors, fit_mlp(features, targets), base_rate)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows whose text scores at least ``min_score``, unchanged. Ids are not used."""
    return docs.filter(
        model.scorer(docs.sparkSession)(text_or_empty("text")) >= min_score
    )
