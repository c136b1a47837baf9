"""Queries for reading, validating and writing CSV files."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans.all_columns import profile_all_columns
from riskloom.plans.explore import explore_exports
from riskloom.plans.ingest import ExportStore
from riskloom.queries import sql_fragments as sql
from riskloom.sources import csv_exports, csv_files
from riskloom.sources.tables import read_table
from riskloom.storage.scratch import scratch_path


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all exports into one typed table, handling differences in columns and quoting."""
    return csv_exports.scan_exports(read_table(spark, data_dir, "export_lines")).records


EXPORT_RECORDS_SQL = f"WITH {sql.EXPORTS_CTES} SELECT * FROM records"


def malformed_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines rejected by the scan, with the rejection reason and raw text."""
    return csv_exports.scan_exports(
        read_table(spark, data_dir, "export_lines")
    ).malformed


MALFORMED_LINES_SQL = f"""
WITH {sql.EXPORTS_CTES}
SELECT file_name, line_no, line_text,
       CASE WHEN fields IS NULL THEN 'bad_quotes' WHEN names IS NULL THEN 'no_header'
            WHEN len(fields) <> len(names) THEN 'wrong_field_count' END AS reject_reason
FROM export_lines
LEFT JOIN well_formed USING (file_name, line_no) LEFT JOIN headers USING (file_name)
WHERE reject_reason IS NOT NULL
"""


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export's column types to help detect text in numeric columns."""
    return csv_exports.infer_types(read_table(spark, data_dir, "export_lines"))


INFERRED_TYPES_SQL = f"""
WITH {sql.EXPORTS_CTES},
named AS (
    SELECT file_name, unnest(range(len(names))) AS place, unnest(names) AS column_name
    FROM headers),
cells AS (
    SELECT file_name, unnest(range(len(fields))) AS place, unnest(fields) AS cell
    FROM text_records)
SELECT file_name, place::INT AS column_position, column_name,
       CASE WHEN bool_and(regexp_full_match(cell, ' *[+-]?[0-9]{{1,18}} *')) THEN 'bigint'
            WHEN bool_or(cell <> '' AND {sql.number("cell")} IS NULL) THEN 'string'
            ELSE 'double' END AS inferred_type,
       count(nullif(cell, '')) AS non_empty
FROM named LEFT JOIN cells USING (file_name, place)
GROUP BY file_name, place, column_name
"""


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each export for the required labelling and training columns, listing any missing."""
    return csv_exports.check_headers(read_table(spark, data_dir, "export_lines"))


ABSENT_COLUMNS_SQL = f"""
WITH {sql.EXPORTS_CTES},
absent AS (
    SELECT file_name,
           [n FOR n IN ['Amount', 'ChannelId', 'CustomerId', 'ProductCategory',
                        'TransactionStartTime', 'Value']
            IF NOT list_contains(coalesce(names, []), n)] AS to_load,
           [n FOR n IN to_load IF n IN ('Amount', 'CustomerId', 'TransactionStartTime')] AS to_label
    FROM files LEFT JOIN headers USING (file_name))
SELECT file_name, len(to_label) = 0 AS can_label, len(to_load) = 0 AS can_load,
       array_to_string(to_label, ',') AS missing_to_label,
       array_to_string(to_load, ',') AS missing_to_load
FROM absent
"""


def profile_export_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute string and numeric statistics for all export columns, including unknown ones."""
    lines = read_table(spark, data_dir, "export_lines")
    return profile_all_columns(lines, scratch_path(spark, "columns"))


COLUMN_PROFILE_SQL = f"""
WITH {sql.EXPORTS_CTES},
named AS (
    SELECT column_name, count(DISTINCT file_name) AS file_count
    FROM (SELECT file_name, unnest(names) AS column_name FROM headers) GROUP BY column_name),
cells AS (
    SELECT column_name, nullif(fields[list_position(names, column_name)], '') AS cell,
           {sql.number("cell")} AS x
    FROM text_records JOIN headers USING (file_name), named),
commonest AS (
    SELECT column_name, cell AS top_value, count(*) AS top_count
    FROM cells WHERE cell IS NOT NULL GROUP BY column_name, cell
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY top_count DESC, cell) = 1)
SELECT column_name, file_count, count(cell) AS value_count,
       (SELECT count(*) FROM text_records) - count(cell) AS missing_count,
       count(DISTINCT cell) AS distinct_values, top_value, top_count, count(x) AS number_count,
       avg(x) AS mean_value, stddev_samp(x) AS std_dev, min(x) AS min_value,
       {sql.expand_template("quantile_cont(x, @ / 4) AS q@", (1, 2, 3), ", ")}, max(x) AS max_value
FROM named LEFT JOIN cells USING (column_name) LEFT JOIN commonest USING (column_name)
GROUP BY column_name, file_count, top_value, top_count
"""


def csv_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest exports with no unparseable timestamps and report the status of every file."""
    store = ExportStore(spark, scratch_path(spark, "exports"))
    store.ingest(read_table(spark, data_dir, "export_lines"))
    return store.report().drop("refusal", "checked_at")


LOAD_VERDICTS_SQL = f"""
WITH {sql.EXPORTS_CTES},
timed AS (
    SELECT file_name, line_no,
           if(start_time IS NOT NULL AND {sql.parse_timestamp("start_time")} IS NULL, line_no, NULL) AS bad
    FROM text_records)
SELECT file_name, count(line_no) AS record_count, count(bad) AS bad_times,
       min(bad) AS first_bad_line,
       bad_times = 0 AND list_contains(coalesce(names, []), 'TransactionStartTime') AS accepted,
       if(accepted, record_count, 0) AS loaded_rows
FROM files LEFT JOIN headers USING (file_name) LEFT JOIN timed USING (file_name)
GROUP BY file_name, names
"""


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the transaction log as CSV and read it back as a downstream job would."""
    output_path = scratch_path(spark, "transactions")
    csv_files.publish_transactions(read_table(spark, data_dir, "payments"), output_path)
    return csv_files.read_transactions(spark, output_path, strict=True)


CSV_ROUND_TRIP_SQL = f"""
WITH {sql.TRANSACTIONS_CTE}
SELECT nullif(COLUMNS('(.*_id|country_code|product_category)'), '') AS "\\1",
       amount, txn_value, start_time, fraud_result, default_flag
FROM tx
"""


def explore_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploration job on the exports, and return the account table it wrote."""
    lines = read_table(spark, data_dir, "export_lines")
    return explore_exports(lines, scratch_path(spark, "exploration")).accounts()


EXPORT_ACCOUNTS_SQL = (
    f"WITH {sql.EXPORTS_CTES}, {sql.accounts('records')} SELECT * FROM accounts"
)
