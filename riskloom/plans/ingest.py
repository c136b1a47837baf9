"""Ingest CSV exports into a typed table, loading each file atomically and at most once."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    isnull,
    max_by,
    struct,
    when,
    zeroifnull,
)

from riskloom.functions.times import parse_time
from riskloom.operators.joins import lookup_join
from riskloom.schema import TRANSACTIONS_SCHEMA
from riskloom.sources.csv_exports import (
    field_text,
    read_headers,
    scan_exports,
    split_lines,
)
from riskloom.storage.editions import VersionedFolder, resolve_path
from riskloom.storage.files import Location
from riskloom.storage.scratch import materialize

logger = logging.getLogger(__name__)

_RECORDS_SCHEMA = f"file_name string, line_no bigint, {TRANSACTIONS_SCHEMA}"
_FILE_VALIDATION_SCHEMA = """
    file_name string, record_count bigint, bad_times bigint, first_bad_line bigint,
    refusal string, checked_at timestamp
"""


class ExportStore:
    """Store for the records of accepted files and the validation result of every file seen.

    Each run commits both in a single version, so a failed run exposes no partial output.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = VersionedFolder(spark, path)

    @staticmethod
    def is_at(spark: SparkSession, path: str) -> bool:
        """Return whether files have been ingested into ``path``."""
        return Location(spark, f"{resolve_path(spark, path)}/verdicts").exists()

    def ingest(self, lines: DataFrame) -> None:
        """Load the files that are not loaded yet. Rejected files are revalidated on each run.

        An entire file is rejected for 'no_time_column' or 'unreadable_times'.
        """
        lines = self._not_loaded(lines)
        headers = read_headers(lines)
        validation_df = materialize(_validate_files(split_lines(lines, headers)))
        accepted_headers = headers.join(
            validation_df.filter("refusal is null"), "file_name", "semi"
        )
        with self._folder.new_edition() as path:
            scan_exports(lines, materialize(accepted_headers)).records.write.parquet(
                f"{path}/records"
            )
            validation_df.write.parquet(f"{path}/verdicts")
        logger.info(
            "wrote accepted records, and a verdict on each new file, to %s", path
        )

    def transactions(self) -> DataFrame:
        """Return the typed records of all accepted files."""
        return self._read("records", _RECORDS_SCHEMA)

    def report(self) -> DataFrame:
        """Return each file's latest validation result and the number of rows actually loaded."""
        validation_df = self._read("verdicts", _FILE_VALIDATION_SCHEMA)
        latest_result = max_by(struct("*"), "checked_at").alias("latest")
        loaded_counts = self.transactions().groupBy("file_name").count()
        return (
            validation_df.groupBy("file_name")
            .agg(latest_result)
            .join(loaded_counts, "file_name", "left")
            .select(
                "latest.*",
                isnull("latest.refusal").alias("accepted"),
                zeroifnull("count").alias("loaded_rows"),
            )
        )

    def _not_loaded(self, lines: DataFrame) -> DataFrame:
        if not self._folder.editions():
            return lines
        loaded_files = self._read("verdicts", _FILE_VALIDATION_SCHEMA).filter(
            "refusal is null"
        )
        joined_df = lookup_join(
            lines, loaded_files.select("file_name", "checked_at"), "file_name"
        )
        return joined_df.filter("checked_at is null").select(*lines.columns)

    def _read(self, subfolder: str, schema: str) -> DataFrame:
        return self._folder.read(self._folder.editions(), schema, subfolder)


def _validate_files(split_lines_df: DataFrame) -> DataFrame:
    is_record = col("line_kind") == "record"
    raw_time = field_text("start_time")
    invalid_line_no = when(
        is_record & raw_time.isNotNull() & parse_time(raw_time).isNull(), col("line_no")
    )
    has_time_column = count_if(col("start_time_at") >= 0) > 0
    return (
        split_lines_df.withColumn("bad_line", invalid_line_no)
        .groupBy("file_name")
        .agg(
            count_if(is_record).alias("record_count"),
            count("bad_line").alias("bad_times"),
            F.min("bad_line").alias("first_bad_line"),
            when(~has_time_column, "no_time_column")
            .when(count("bad_line") > 0, "unreadable_times")
            .alias("refusal"),
            current_timestamp().alias("checked_at"),
        )
    )
