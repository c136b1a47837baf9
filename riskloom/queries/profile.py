"""Transaction profiling queries: column statistics, amount distribution, outliers and fraud."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, explode, lit

from riskloom.operators import distributions, outliers, profiling
from riskloom.operators.cleaning import normalize
from riskloom.operators.quantiles import QUARTILES, approx_quantiles
from riskloom.plans.explore import AMOUNT_BINS
from riskloom.queries import sql_fragments as sql
from riskloom.queries.inputs import read_payments
from riskloom.schema import (
    DIMENSION_COLUMNS,
    FLAG_COLUMNS,
    IDENTIFIER_COLUMNS,
    MONEY_COLUMNS,
    TRANSACTION_COLUMNS,
)
from riskloom.sources.tables import read_table

_ALL_COLUMNS = (*TRANSACTION_COLUMNS, "loaded_at")
_NUMERIC_COLUMNS = (*MONEY_COLUMNS, *FLAG_COLUMNS)

_COLUMN_COUNTS_TEMPLATE = """
    SELECT '@' AS column_name, typeof(min(@)) AS kind, count(*) AS total_rows,
           count(@) AS present, count(DISTINCT @) AS distinct_values
    FROM tx"""
_COLUMN_COUNTS_CTES = f"{sql.TRANSACTIONS_CTE}, counts AS ({sql.expand_template(_COLUMN_COUNTS_TEMPLATE, _ALL_COLUMNS)})"

_OUTLIER_CTES = f"""{sql.TRANSACTIONS_CTE}, fences AS ({sql.iqr_fences("tx", "amount")}),
fenced AS (SELECT *, amount NOT BETWEEN lower_fence AND upper_fence AS outlier FROM tx, fences)"""


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's position, data type and non-missing count."""
    return profiling.schema_profile(read_payments(spark, data_dir))


SCHEMA_PROFILE_SQL = f"""
WITH {_COLUMN_COUNTS_CTES}
SELECT column_name, list_position({list(_ALL_COLUMNS)}, column_name) - 1 AS column_position,
       CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            ELSE lower(kind) END AS data_type,
       total_rows, present AS non_missing
FROM counts
"""


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null or non-finite values per column, omitting columns that have none."""
    return profiling.missing_counts(schema_profile(spark, data_dir))


MISSING_COUNTS_SQL = f"""
WITH {_COLUMN_COUNTS_CTES}
SELECT column_name, total_rows - present AS missing_rows FROM counts WHERE missing_rows > 0
"""


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of each column."""
    return profiling.distinct_counts(read_payments(spark, data_dir))


DISTINCT_COUNTS_SQL = (
    f"WITH {_COLUMN_COUNTS_CTES} SELECT column_name, distinct_values FROM counts"
)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's distinct count without shuffling its values."""
    return profiling.approx_distinct_counts(read_payments(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptive statistics, including exact quartiles, for each numeric column."""
    return profiling.describe_numeric(read_payments(spark, data_dir))


NUMERIC_STATISTICS_SQL = f"WITH {sql.TRANSACTIONS_CTE} " + sql.expand_template(
    """SELECT '@' AS column_name, count(x) AS value_count, avg(x) AS mean_value,
              stddev(x) AS std_dev, min(x) AS min_value, quantile_cont(x, 0.25) AS q1,
              quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
       FROM (SELECT @::DOUBLE AS x FROM tx)""",
    _NUMERIC_COLUMNS,
)


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, distinct count and mode of each string column."""
    return profiling.describe_categorical(read_payments(spark, data_dir))


TEXT_STATISTICS_SQL = f"WITH {sql.TRANSACTIONS_CTE} " + sql.expand_template(
    """SELECT '@' AS column_name, coalesce(sum(n), 0)::BIGINT AS value_count,
              count(*) AS distinct_values, first(@ ORDER BY n DESC, @) AS top_value,
              max(n) AS top_count
       FROM (SELECT @, count(*) AS n FROM tx WHERE @ IS NOT NULL GROUP BY @)""",
    (*IDENTIFIER_COLUMNS, *DIMENSION_COLUMNS),
)


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of transactions by product category, channel and country."""
    return profiling.category_distribution(
        read_payments(spark, data_dir), DIMENSION_COLUMNS
    )


CATEGORY_SHARES_SQL = sql.expand_template(
    """SELECT '@' AS column_name, @ AS category, count(*) AS row_count,
              count(*) / sum(count(*)) OVER () AS share
       FROM payments WHERE @ IS NOT NULL GROUP BY @""",
    DIMENSION_COLUMNS,
)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of every pair of numeric columns."""
    return profiling.correlation_matrix(read_payments(spark, data_dir))


CORRELATIONS_SQL = (
    f"WITH {sql.TRANSACTIONS_CTE} {sql.correlations('tx', _NUMERIC_COLUMNS, 'column')}"
)


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the histogram of transaction amounts."""
    histogram_df = distributions.histogram(
        read_payments(spark, data_dir), ["amount"], AMOUNT_BINS
    )
    return histogram_df.drop("column_name")


AMOUNT_HISTOGRAM_SQL = (
    f"WITH {sql.TRANSACTIONS_CTE} {sql.histogram('tx', 'amount', 50)}"
)


def amount_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate to overlay on the amount histogram."""
    density_df = distributions.density_curve(
        read_payments(spark, data_dir), "amount", AMOUNT_BINS
    )
    return density_df.withColumnRenamed("grid_value", "grid_amount")


AMOUNT_DENSITY_SQL = f"""
WITH {sql.TRANSACTIONS_CTE},
grid AS (
    SELECT count(amount) AS n, min(amount) AS lo, max(amount) AS hi,
           stddev(amount) * pow(n, -0.2) AS h, unnest(range(200))::INT AS point_no
    FROM tx HAVING lo < hi),
curve AS (
    SELECT point_no, lo + point_no * (hi - lo) / 199 AS grid_amount, n * (hi - lo) / 50 AS scale,
           avg(exp(-pow((lo + point_no * (hi - lo) / 199 - amount) / h, 2) / 2)
               / (h * sqrt(2 * pi()))) AS estimate
    FROM grid, tx GROUP BY ALL)
SELECT point_no, grid_amount, if(estimate < 1e-100, 0, estimate) AS density,
       density * scale AS curve_height
FROM curve
"""


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of the monetary columns with a rank error of at most 0.05%."""
    quartiles_df = approx_quantiles(
        read_payments(spark, data_dir), MONEY_COLUMNS, QUARTILES
    )
    return quartiles_df.withColumn("quartile", explode(lit([1, 2, 3]))).select(
        "column_name",
        "quartile",
        "value_count",
        element_at("estimates", col("quartile")).alias("estimate"),
    )


def amount_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for transaction amounts."""
    transactions_df, quartiles = _read_with_amount_quartiles(spark, data_dir)
    return outliers.box_stats(transactions_df, "amount", quartiles)


AMOUNT_BOX_SQL = f"""
WITH {_OUTLIER_CTES}
SELECT min(q1) AS q1, min(q2) AS q2, min(q3) AS q3,
       least(min(amount) FILTER (amount >= lower_fence), min(q1)) AS lower_whisker,
       greatest(max(amount) FILTER (amount <= upper_fence), min(q3)) AS upper_whisker,
       count(*) FILTER (amount < lower_fence) AS below_count,
       count(*) FILTER (amount > upper_fence) AS above_count
FROM fenced
"""


def iqr_outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IQR fences for transaction amounts, with the outlier count and share."""
    transactions_df, quartiles = _read_with_amount_quartiles(spark, data_dir)
    summary_df = outliers.outlier_summary(transactions_df, {"amount": quartiles})
    return summary_df.drop("column_name", "value_count")


OUTLIER_SUMMARY_SQL = f"""
WITH {_OUTLIER_CTES}
SELECT min(COLUMNS('^(q1|q3|.*_fence)$')), count(*) FILTER (outlier) AS outlier_count,
       count(*) AS total_rows, outlier_count / nullif(total_rows, 0) AS outlier_share
FROM fenced
"""


def iqr_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose amount is outside the IQR fences."""
    _, quartiles = _read_with_amount_quartiles(spark, data_dir)
    # Filter on the stored column to allow predicate pushdown. Non-finite amounts also match
    # the filter, so they are dropped after normalization.
    candidates_df = read_table(spark, data_dir, "payments").filter(
        quartiles.is_outlier("amount")
    )
    return (
        normalize(candidates_df)
        .filter("amount is not null")
        .select(
            "transaction_id",
            "account_id",
            "customer_id",
            "start_time",
            "amount",
            "fraud_result",
        )
    )


OUTLIER_ROWS_SQL = f"""
WITH {_OUTLIER_CTES}
SELECT transaction_id, account_id, customer_id, start_time, amount, fraud_result
FROM fenced WHERE outlier
"""


def fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate overall and among amount outliers."""
    return outliers.fraud_rates(*_read_with_amount_quartiles(spark, data_dir))


FRAUD_RATES_SQL = f"""
WITH {_OUTLIER_CTES}
SELECT count(fraud_result) AS known_rows, avg(fraud_result) AS fraud_rate,
       count(fraud_result) FILTER (outlier) AS known_outlier_rows,
       avg(fraud_result) FILTER (outlier) AS outlier_fraud_rate
FROM fenced
"""


def fraud_rates_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fraud and amount outliers by product category, channel, country and hour."""
    return outliers.fraud_rates_by_group(*_read_with_amount_quartiles(spark, data_dir))


GROUP_FRAUD_RATES_SQL = f"WITH {_OUTLIER_CTES} " + sql.expand_template(
    """SELECT '@' AS dimension, "@" AS group_value, count(*) AS row_count,
              count(*) FILTER (outlier) AS outlier_count, avg(fraud_result) AS fraud_rate,
              avg(fraud_result) FILTER (outlier) AS outlier_fraud_rate
       FROM (SELECT *, strftime(start_time, '%H') AS "hour" FROM fenced)
       WHERE "@" IS NOT NULL GROUP BY ALL""",
    (*DIMENSION_COLUMNS, "hour"),
)


def _read_with_amount_quartiles(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, outliers.Quartiles]:
    transactions_df = read_payments(spark, data_dir)
    return (
        transactions_df,
        outliers.exact_quartiles(transactions_df, ["amount"])["amount"],
    )
