"""Streaming sinks. All resume from their checkpoint without data loss or duplicates."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Generic, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskloom.storage.editions import VersionedFolder
from riskloom.storage.keyed_table import KeyedTable
from riskloom.storage.screened_table import ValidatedTable, create_quarantine_writer

Table = TypeVar("Table")
Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class RunningStream(Generic[Table]):
    """A started streaming query and its output table, which can be read at any time."""

    query: StreamingQuery
    table: Table

    def finish(self) -> Table:
        """Await termination and return the table. A query with an interval runs until stopped."""
        self.query.awaitTermination()
        return self.table


def append_with_quarantine(
    df: DataFrame,
    output: str,
    accepted_columns: Sequence[str],
    rejected_columns: Sequence[str],
    interval: str | None,
) -> RunningStream[ValidatedTable]:
    """Append accepted and rejected rows with a single file sink commit per micro-batch."""
    path = f"{output}/table"
    query = _configure_writer(create_quarantine_writer(df), output, interval).start(
        path
    )
    table = ValidatedTable(
        df.sparkSession, path, df.schema, accepted_columns, rejected_columns
    )
    return RunningStream(query, table)


def append_batches(
    df: DataFrame, transform: Transform, output: str, interval: str | None
) -> StreamingQuery:
    """Append each transformed micro-batch as an edition of ``<output>/table``.

    ``transform`` receives a batch DataFrame, so it can collect statistics before choosing a plan.
    Each edition is tagged with its batch ID, so a batch replayed after a crash is not written twice.
    """
    folder = VersionedFolder(df.sparkSession, f"{output}/table")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if [edition.tag for edition in folder.editions()[-1:]] != [str(batch_id)]:
            with folder.new_edition(str(batch_id)) as path:
                transform(batch_df).write.parquet(path)

    return _configure_writer(
        df.writeStream.foreachBatch(write_batch), output, interval
    ).start()


def upsert_changes(
    agg_df: DataFrame,
    output: str,
    key: str,
    interval: str | None,
    reduce_by_key: Transform = lambda df: df,
    merge: Transform | None = None,
) -> RunningStream[KeyedTable]:
    """Upsert the rows of a streaming aggregate that changed in each micro-batch.

    The rows contain totals rather than increments, so replaying a micro-batch after a crash is
    idempotent. If the aggregate has a finer grain than ``key``, ``reduce_by_key`` reduces a batch's
    changes to one row per key, and ``merge`` combines a key's rows across micro-batches.
    """
    folder = VersionedFolder(agg_df.sparkSession, f"{output}/table")
    table = KeyedTable(folder, reduce_by_key(agg_df).schema, [key], merge=merge)
    writer = agg_df.writeStream.outputMode("update")
    writer = writer.foreachBatch(
        lambda batch_df, _: table.upsert(reduce_by_key(batch_df))
    )
    return RunningStream(_configure_writer(writer, output, interval).start(), table)


def read_upserted(
    spark: SparkSession, output: str, key: str, merge: Transform | None = None
) -> DataFrame:
    """Read the current rows of an :func:`upsert_changes` table in a separate job."""
    folder = VersionedFolder(spark, f"{output}/table")
    schema = spark.read.parquet(folder.current()).schema
    return KeyedTable(folder, schema, [key], merge=merge).read()


def _configure_writer(
    writer: DataStreamWriter, output: str, interval: str | None
) -> DataStreamWriter:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", f"{output}/checkpoint").trigger(
        **trigger
    )
