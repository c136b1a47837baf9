"""Jobs that discover columns from CSV headers, so that every source column is preserved."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    get,
    lit,
    nullif,
    posexplode,
    transform,
    when,
)

from riskloom.functions.csv_text import unquote
from riskloom.functions.numbers import parse_number
from riskloom.operators.cleaning import parse_columns
from riskloom.operators.profiling import (
    describe_numeric_from_counts,
    describe_categorical_from_counts,
)
from riskloom.schema import EXTERNAL_NAMES, TRANSACTION_COLUMNS
from riskloom.sources.csv_exports import read_headers, split_lines
from riskloom.sources.csv_files import write_with_headers
from riskloom.storage.editions import VersionedFolder
from riskloom.storage.scratch import materialize, stage

_LINEAGE_COLUMNS = ("file_name", "line_no")


class ParsedExports:
    """CSV exports parsed once, with each record aligned to the union of all headers.

    Header names are collected to the driver because they become the output columns.
    """

    def __init__(self, lines: DataFrame):
        headers = read_headers(lines)
        names_df = headers.select(
            explode(array_distinct("column_names")).alias("column_name")
        )
        self.file_counts = names_df.groupBy("column_name").agg(
            count("*").alias("file_count")
        )
        self.names = sorted(row.column_name for row in self.file_counts.collect())
        self.extra_names = [
            name for name in self.names if name not in EXTERNAL_NAMES.values()
        ]

        is_record = col("line_kind") == "record"
        cells = transform(
            "places", lambda i: nullif(unquote(get("fields", i)), lit(""))
        )
        parsed_df = stage(
            split_lines(lines, headers, self.names)
            .filter("line_kind != 'header'")
            .select(
                *_LINEAGE_COLUMNS,
                when(is_record, cells).alias("cells"),
                when(~is_record, col("line_text")).alias("line_text"),
                when(~is_record, col("line_kind")).alias("reject_reason"),
            )
        )
        self.records = parsed_df.filter("reject_reason is null").select(
            *_LINEAGE_COLUMNS, "cells"
        )
        self.malformed = parsed_df.filter("reject_reason is not null").drop("cells")

    def typed(self) -> DataFrame:
        """Return lineage columns, typed transaction columns, and any extra columns as strings.

        Underscores are appended to extra column names that are empty or collide case-insensitively.
        """
        index_by_name = {name: index for index, name in enumerate(self.names)}
        headers = [*EXTERNAL_NAMES.values(), *self.extra_names]
        raw_df = self.records.select(
            *_LINEAGE_COLUMNS,
            *(get("cells", index_by_name.get(h, -1)) for h in headers),
        )
        names = _deduplicate_column_names(
            [*_LINEAGE_COLUMNS, *TRANSACTION_COLUMNS, *self.extra_names]
        )
        return parse_columns(raw_df.toDF(*names))


def ingest_all_columns(lines: DataFrame, output: str) -> DataFrame:
    """Write :meth:`ParsedExports.typed` as a new version of ``output`` and read it back.

    Malformed lines go to the version's ``_malformed/lines`` subfolder, with their reject reason.
    """
    spark = lines.sparkSession
    exports = ParsedExports(lines)
    typed_df = exports.typed()
    with VersionedFolder(spark, output).new_edition() as path:
        typed_df.write.parquet(path)
        exports.malformed.write.parquet(f"{path}/_malformed/lines")
    return spark.read.schema(typed_df.schema).parquet(path)


def profile_all_columns(lines: DataFrame, output: str) -> DataFrame:
    """Return categorical and numeric statistics for every column found in any header.

    Writes a new version of ``output`` with the ``profile``, the ``malformed`` lines, and the
    processed ``transactions`` as CSV, in which extra columns keep their names and raw values.
    """
    spark = lines.sparkSession
    exports = ParsedExports(lines)
    profile = _profile_columns(exports)
    headers = [*EXTERNAL_NAMES.values(), *exports.extra_names]
    with VersionedFolder(spark, output).new_edition() as path:
        profile.write.parquet(f"{path}/profile")
        exports.malformed.write.parquet(f"{path}/malformed")
        write_with_headers(
            exports.typed().drop(*_LINEAGE_COLUMNS), headers, f"{path}/transactions"
        )
    return spark.read.schema(profile.schema).parquet(f"{path}/profile")


def _profile_columns(exports: ParsedExports) -> DataFrame:
    column_name = get(lit(exports.names).cast("array<string>"), "place").alias(
        "column_name"
    )
    string_counts = materialize(
        exports.records.select(posexplode("cells").alias("place", "value"))
        .filter("value is not null")
        .groupBy(column_name, "value")
        .agg(count("*").alias("row_count"))
    )
    numeric_counts = (
        string_counts.withColumn("value", parse_number(col("value")))
        .filter("value is not null")
        .groupBy("column_name", "value")
        .agg(F.sum("row_count").alias("row_count"))
    )
    missing_count = (exports.records.count() - col("value_count")).alias(
        "missing_count"
    )
    categorical_stats = describe_categorical_from_counts(
        string_counts, exports.names
    ).select(
        "column_name",
        "value_count",
        missing_count,
        "distinct_values",
        "top_value",
        "top_count",
    )
    numeric_stats = describe_numeric_from_counts(numeric_counts, exports.names)
    return exports.file_counts.join(categorical_stats, "column_name").join(
        numeric_stats.withColumnRenamed("value_count", "number_count"), "column_name"
    )


def _deduplicate_column_names(names: Iterable[str]) -> Sequence[str]:
    unique_names = {}
    for name in names:
        while not name or name.casefold() in unique_names:
            name += "_"
        unique_names[name.casefold()] = name
    return list(unique_names.values())
