"""Read the Parquet tables in a data directory, each stored as ``<name>.parquet``."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from riskloom import schema
from riskloom.storage.files import Location

# Transaction tables are omitted: they are read with their stored schema, so that a missing column
# is detected rather than filled with nulls.
_FIXED_SCHEMAS = {
    "export_lines": schema.EXPORT_LINES_SCHEMA,
    "score_requests": schema.REQUESTS_SCHEMA,
    "backtest_scores": schema.BACKTEST_SCHEMA,
    "model_runs": schema.MODEL_RUNS_SCHEMA,
    "model_versions": schema.MODEL_VERSIONS_SCHEMA,
    "model_terms": schema.MODEL_TERMS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir``."""
    return spark.read.load(
        table_path(data_dir, name), "parquet", _FIXED_SCHEMAS.get(name)
    )


def stream_table(
    spark: SparkSession, path: str, table_schema: str, batch_bytes: int = 256 * 1024**3
) -> DataFrame:
    """Read a Parquet file, or a directory of incoming files, as a stream.

    A backlog is processed in micro-batches of about ``batch_bytes``, which limits how much data
    is reprocessed after a restart.
    """
    if Location(spark, path).is_file():
        # The file source only accepts directories and globs, so match the single file with a glob.
        parent_dir, file_name = posixpath.split(path)
        path = posixpath.join(parent_dir, f"{{{file_name}}}")
    reader = spark.readStream.schema(table_schema).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # By default the source skips files that are a week older than the newest one it has seen.
    return reader.option("maxFileAge", "36500d").parquet(path)
