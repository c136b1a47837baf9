"""A Parquet table that stores accepted and rejected rows in separate partitions.

A single write produces both, so the input is parsed once and each row is in exactly one partition.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType


def create_quarantine_writer(df: DataFrame) -> DataFrameWriter | DataStreamWriter:
    """Create a batch or streaming Parquet writer that quarantines rows with a ``reject_reason``."""
    status = when(col("reject_reason").isNull(), "accepted").otherwise("rejected")
    df = df.withColumn("status", status)
    writer = df.writeStream if df.isStreaming else df.write
    return writer.format("parquet").partitionBy("status")


@dataclass(frozen=True)
class ValidatedTable:
    """Reader for :func:`create_quarantine_writer` output, with a column selection per partition."""

    spark: SparkSession
    path: str
    schema: StructType
    accepted_columns: Sequence[str]
    rejected_columns: Sequence[str]

    def accepted(self) -> DataFrame:
        return self._side("accepted").select(*self.accepted_columns)

    def rejected(self) -> DataFrame:
        return self._side("rejected").select(*self.rejected_columns)

    def _side(self, status: str) -> DataFrame:
        # Read from the table root, where a streaming sink keeps its log of committed files.
        schema = StructType(list(self.schema)).add("status", "string")
        return (
            self.spark.read.schema(schema)
            .parquet(self.path)
            .filter(col("status") == status)
        )
