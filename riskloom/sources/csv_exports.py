"""Parse CSV exports whose files differ in columns, column order and quoting.

The input is a DataFrame of lines (``file_name``, ``line_no``, ``line_text``). Line 1 of a file is
its header, and a *record* is any other well-formed line with the same field count. Each line is
joined to compact header metadata, so a file of any size can be parsed in parallel.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    get,
    inline,
    left,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    octet_length,
    posexplode,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from riskloom.errors import MissingColumnsError
from riskloom.functions.csv_text import split_fields, unquote
from riskloom.functions.numbers import is_integer, parse_number
from riskloom.operators.cleaning import parse_columns
from riskloom.operators.joins import lookup_join
from riskloom.operators.ranking import with_position
from riskloom.operators.reshape import select_with_optimizer_barrier
from riskloom.schema import (
    EXTERNAL_NAMES,
    LABEL_INPUTS,
    TRAINING_INPUTS,
    TRANSACTION_COLUMNS,
)
from riskloom.storage.scratch import materialize, stage


@dataclass(frozen=True)
class ExportScan:
    """All non-header lines: typed records, and malformed lines with a ``reject_reason``."""

    rows: DataFrame

    @property
    def records(self) -> DataFrame:
        valid_df = self.rows.filter("reject_reason is null")
        return valid_df.select("file_name", "line_no", *TRANSACTION_COLUMNS)

    @property
    def malformed(self) -> DataFrame:
        rejected_df = self.rows.filter("reject_reason is not null")
        return rejected_df.select("file_name", "line_no", "line_text", "reject_reason")


def read_lines(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read the text files under ``path`` as numbered lines, split on LF, CR and CRLF by default.

    Lines are numbered within each file split, then offset by the line count of earlier splits.
    """
    lines_df = stage(
        spark.read.text(path, lineSep=line_sep, recursiveFileLookup=True).select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line_text"),
        )
    )
    cumulative_window = Window.partitionBy("file_name").orderBy("split_start")
    offsets_df = (
        lines_df.groupBy("file_name", "split_start")
        .agg(count("*").alias("line_count"), F.max("serial").alias("last_serial"))
        .withColumn(
            "shift", F.sum("line_count").over(cumulative_window) - col("last_serial")
        )
    )
    return lines_df.join(offsets_df, ["file_name", "split_start"]).select(
        "file_name", (col("serial") + col("shift")).alias("line_no"), "line_text"
    )


def read_records(spark: SparkSession, path: str, max_lines: int = 100_000) -> DataFrame:
    """Read lines like :func:`read_lines`, but allow line breaks inside quoted fields.

    A multiline record spans from one line with an odd number of quotes to the next, and takes its
    first line's number. Pairing those lines needs no sequential scan, so a file of any size is
    still read in parallel. To keep an unmatched quote from consuming later records, a span that is
    malformed or longer than ``max_lines`` is returned as individual lines.
    """
    lines_df = read_lines(spark, path, "\n")
    text = col("line_text")
    quote_count = octet_length(text) - octet_length(replace(text, lit('"')))
    unbalanced_df = lines_df.filter(quote_count % 2 == 1).drop("line_text")
    spans_df = (
        with_position(unbalanced_df, ["file_name"], ["line_no"])
        .groupBy("file_name", expr("position div 2"))
        .agg(F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"))
        .filter(col("last_line") - col("first_line") < max_lines)
        .withColumn("line_no", explode(sequence("first_line", "last_line")))
    )
    tagged_df = lines_df.join(spans_df, ["file_name", "line_no"], "left")
    merged_record = array(struct(col("first_line").alias("line_no"), text))
    is_record = split_fields(_strip_carriage_return(text)).isNotNull()
    multiline_df = (
        tagged_df.filter("first_line is not null")
        .groupBy("file_name", "first_line")
        .agg(sort_array(collect_list(struct("line_no", text))).alias("parts"))
        .withColumn("line_text", array_join("parts.line_text", "\n"))
        .select(
            "file_name", inline(when(is_record, merged_record).otherwise(col("parts")))
        )
    )
    records_df = (
        tagged_df.filter("first_line is null")
        .select(*lines_df.columns)
        .union(multiline_df)
    )
    return stage(records_df.withColumn("line_text", _strip_carriage_return(text)))


def read_headers(lines_df: DataFrame) -> DataFrame:
    """Return ``file_name`` and ``column_names`` for every file whose first line is well-formed."""
    column_names = transform(split_fields(col("line_text")), unquote).alias(
        "column_names"
    )
    return materialize(
        lines_df.filter("line_no = 1").select("file_name", column_names).dropna()
    )


def split_lines(
    lines_df: DataFrame, headers_df: DataFrame, names: Sequence[str] = ()
) -> DataFrame:
    """Split each line into ``fields`` and classify it in ``line_kind``.

    The kind is 'header', 'record', or a reject reason: 'bad_quotes', 'no_header' or
    'wrong_field_count'. Use :func:`field_text` to look up a record's fields by name. ``places``
    holds the zero-based field index of each of ``names``, or -1 if the file lacks that column.
    """

    def get_field_index(header: Column | str) -> Column:
        return (array_position("column_names", header) - 1).cast("int")

    layouts_df = headers_df.select(
        "file_name",
        size("column_names").alias("field_count"),
        transform(lit(list(names)).cast("array<string>"), get_field_index).alias(
            "places"
        ),
        *(
            get_field_index(header).alias(f"{name}_at")
            for name, header in EXTERNAL_NAMES.items()
        ),
    )
    joined_df = lookup_join(lines_df, layouts_df, "file_name")
    line_kind = (
        when(col("fields").isNull(), "bad_quotes")
        .when(col("line_no") == 1, "header")
        .when(col("field_count").isNull(), "no_header")
        .when(size("fields") != col("field_count"), "wrong_field_count")
        .otherwise("record")
    )
    split_df = select_with_optimizer_barrier(
        joined_df, joined_df.columns, {"fields": split_fields(col("line_text"))}
    )
    return split_df.withColumn("line_kind", line_kind)


def field_text(column: str) -> Column:
    """Return a transaction column's unquoted text, or null if it is empty or not in the file."""
    return nullif(unquote(get("fields", col(f"{column}_at"))), lit(""))


def scan_exports(
    lines_df: DataFrame, headers_df: DataFrame | None = None
) -> ExportScan:
    """Parse typed records from all files, or only from those in ``headers_df``.

    Extra columns are ignored. Missing columns and unparseable values become null.
    """
    split_df = split_lines(
        lines_df, read_headers(lines_df) if headers_df is None else headers_df
    )
    is_malformed = col("line_kind") != "record"
    raw_df = select_with_optimizer_barrier(
        split_df.filter("line_kind != 'header'").withColumns(
            {
                "line_text": when(is_malformed, col("line_text")),
                "reject_reason": when(is_malformed, col("line_kind")),
            }
        ),
        ["file_name", "line_no", "line_text", "reject_reason"],
        {name: field_text(name) for name in TRANSACTION_COLUMNS},
    )
    return ExportScan(parse_columns(raw_df))


def infer_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type ('bigint', 'double' or 'string') for each column of each file.

    Every record is scanned. Integer columns with missing values and all-empty columns are 'double'.
    """
    headers_df = read_headers(lines_df)
    text = col("text")
    column_stats_df = (
        split_lines(lines_df, headers_df)
        .filter("line_kind = 'record'")
        .select("file_name", posexplode("fields").alias("column_position", "field"))
        .withColumn("text", unquote(col("field")))
        .groupBy("file_name", "column_position")
        .agg(
            count_if(text != "").alias("non_empty"),
            F.max(_infer_type_rank(text)).alias("width"),
        )
    )
    type_rank = col("width")
    inferred_type = (
        when(type_rank == 0, "bigint")
        .when(type_rank == 2, "string")
        .otherwise("double")
    )
    header_columns = posexplode("column_names").alias("column_position", "column_name")
    return (
        headers_df.select("file_name", header_columns)
        .join(column_stats_df, ["file_name", "column_position"], "left")
        .withColumns(
            {"inferred_type": inferred_type, "non_empty": zeroifnull("non_empty")}
        )
        .select(
            "file_name", "column_position", "column_name", "inferred_type", "non_empty"
        )
    )


def check_headers(lines_df: DataFrame, fail: bool = False) -> DataFrame:
    """Report which columns required for labelling and training are missing from each file.

    With ``fail``, raise ``MissingColumnsError`` for the first file missing a training column.
    """
    report_df = (
        lines_df.select("file_name")
        .distinct()
        .join(read_headers(lines_df), "file_name", "left")
        .select(
            "file_name",
            _missing_headers(LABEL_INPUTS).alias("missing_to_label"),
            _missing_headers(TRAINING_INPUTS).alias("missing_to_load"),
        )
        .select(
            "file_name",
            (col("missing_to_label") == "").alias("can_label"),
            (col("missing_to_load") == "").alias("can_load"),
            "missing_to_label",
            "missing_to_load",
        )
    )
    if fail and (
        invalid_file := report_df.filter("not can_load").orderBy("file_name").first()
    ):
        raise MissingColumnsError(
            invalid_file.missing_to_load.split(","), invalid_file.file_name
        )
    return report_df


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _infer_type_rank(text: Column) -> Column:
    """Return the rank of the narrowest type that fits a field: 0 bigint, 1 double, 2 string."""
    fits_double = (text == "") | parse_number(text).isNotNull()
    return when(is_integer(text), 0).when(fits_double, 1).otherwise(2)


def _missing_headers(columns: Iterable[str]) -> Column:
    required = lit(sorted(EXTERNAL_NAMES[name] for name in columns))
    return array_join(coalesce(array_except(required, "column_names"), required), ",")
