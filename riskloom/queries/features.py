"""Queries for feature engineering, imputation, scaling, encoding and ranking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskloom.features.categorical import CategoryEncoder
from riskloom.features.numeric import NullImputer, Standardizer
from riskloom.features.preprocessor import Preprocessor, PreprocessorModel
from riskloom.features.selection import anova_scores, select_top_features
from riskloom.features.stages import fit_and_save
from riskloom.features.temporal import TemporalFeatures
from riskloom.features.woe import WoeEncoder, information_value, fit_monotonic_bins
from riskloom.operators import customers
from riskloom.operators.cleaning import parse_columns
from riskloom.plans import prepare
from riskloom.queries import sql_fragments as sql
from riskloom.queries.inputs import RISK_RULE, read_payments, build_training_labels
from riskloom.schema import (
    CATEGORY_COLUMNS,
    CUSTOMER_MEASURES,
    DIMENSION_COLUMNS,
    LABEL,
    MODEL_FEATURES,
    MONEY_COLUMNS,
    NUMERIC_FEATURES,
)
from riskloom.sources.tables import read_table
from riskloom.storage.editions import publish_table
from riskloom.storage.scratch import materialize, scratch_path

WOE_FEATURES = (*DIMENSION_COLUMNS, "account_id")

_IMPUTE_TEMPLATE = "coalesce(@, median(@) OVER ()) AS @"
_SCALE_TEMPLATE = "(@ - avg(@) OVER ()) / coalesce(nullif(stddev_pop(@) OVER (), 0), 1)"
_WOE_EXPR = """CASE event_rate WHEN 0 THEN 'inf'::DOUBLE WHEN 1 THEN '-inf'::DOUBLE
          ELSE ln((1 - event_rate) / event_rate) END AS woe"""

_VOCABULARIES_CTE = """vocabularies AS (
    SELECT list_sort(list(DISTINCT coalesce(product_category, 'missing'))) AS categories,
           list_sort(list(DISTINCT coalesce(channel_id, 'missing'))) AS channels,
           list_sort(list(DISTINCT coalesce(country_code, 'missing'))) AS countries
    FROM payments)"""

_MOMENTS_TEMPLATE = (
    "avg(@) AS @_center, coalesce(nullif(stddev_pop(@), 0), 1) AS @_spread"
)
_FITTED_STATS_CTES = f"""{sql.TRANSACTIONS_CTE}, {_VOCABULARIES_CTE},
fitted AS (
    SELECT * FROM vocabularies,
        (SELECT median(amount) AS amount_fill, median(txn_value) AS txn_value_fill FROM tx),
        (SELECT {sql.expand_template(_MOMENTS_TEMPLATE, MONEY_COLUMNS, ", ")}
         FROM (SELECT {sql.expand_template(_IMPUTE_TEMPLATE, MONEY_COLUMNS, ", ")} FROM tx)))"""
_PREPROCESSING_EXPRS = """
    (coalesce(amount, amount_fill) - amount_center) / amount_spread AS amount_scaled,
    (coalesce(txn_value, txn_value_fill) - txn_value_center) / txn_value_spread AS value_scaled,
    1 + list_position(categories, coalesce(product_category, 'missing')) AS category_slot,
    1 + len(categories)::INT + list_position(channels, coalesce(channel_id, 'missing'))
        AS channel_slot"""

_IMPUTED_CUSTOMERS_CTES = f"""{sql.CUSTOMERS_CTES},
filled AS (SELECT * REPLACE ({sql.expand_template(_IMPUTE_TEMPLATE, NUMERIC_FEATURES, ", ")}) FROM customers)"""


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-customer monetary statistics, modal category and channel, and activity span."""
    return customers.build_customer_features(read_payments(spark, data_dir))


CUSTOMER_FEATURES_SQL = f"""
WITH {sql.CUSTOMERS_CTES}
SELECT customer_id, {", ".join(NUMERIC_FEATURES)}, product_category, channel_id, active_days
FROM customers
"""


def temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the UTC hour, day, month, weekday and year of each transaction."""
    timestamps = read_payments(spark, data_dir).select("transaction_id", "start_time")
    return TemporalFeatures().transform(timestamps)


CALENDAR_FEATURES_SQL = f"""
WITH {sql.TRANSACTIONS_CTE}
SELECT transaction_id, start_time, hour(start_time)::INT AS transaction_hour,
       day(start_time)::INT AS transaction_day, month(start_time)::INT AS transaction_month,
       isodow(start_time)::INT - 1 AS transaction_weekday, year(start_time)::INT AS transaction_year
FROM tx
"""


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null monetary values with the median and null categories with 'missing'."""
    transactions = read_payments(spark, data_dir)
    imputer = fit_and_save(NullImputer(MONEY_COLUMNS, CATEGORY_COLUMNS), transactions)
    imputed = imputer.transform(transactions)
    return imputed.select("transaction_id", *MONEY_COLUMNS, *CATEGORY_COLUMNS)


FILLED_TRANSACTIONS_SQL = f"""
WITH {sql.TRANSACTIONS_CTE}
SELECT transaction_id, {sql.expand_template(_IMPUTE_TEMPLATE, MONEY_COLUMNS, ", ")},
       {sql.expand_template("coalesce(@, 'missing') AS @", CATEGORY_COLUMNS, ", ")}
FROM tx
"""


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each customer's recency, frequency and monetary value."""
    measures = materialize(build_training_labels(spark, data_dir))
    scaler = fit_and_save(Standardizer(CUSTOMER_MEASURES), measures)
    return scaler.transform(measures).select("customer_id", *scaler.outputs)


SCALED_MEASURES_SQL = f"""
WITH {sql.CUSTOMERS_CTES}
SELECT customer_id, {sql.expand_template(f"{_SCALE_TEMPLATE} AS @_scaled", CUSTOMER_MEASURES, ", ")} FROM customers
"""


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the raw feed using transaction log vocabularies and save the feature names."""
    encoder = CategoryEncoder(CATEGORY_COLUMNS).fit(read_payments(spark, data_dir))
    publish_table(
        encoder.indicator_names().orderBy("slot"),
        scratch_path(spark, "indicator-names"),
    )
    return encoder.transform(read_table(spark, data_dir, "raw_payments")).select(
        "record_id",
        encoder.indicators("product_category").alias("category_indicators"),
        encoder.indicators("channel_id").alias("channel_indicators"),
    )


INDICATORS_SQL = f"""
WITH {_VOCABULARIES_CTE}
SELECT record_id,
       [(c = coalesce(product_category, 'missing'))::INT FOR c IN categories]
           AS category_indicators,
       [(c = coalesce(channel_id, 'missing'))::INT FOR c IN channels] AS channel_indicators
FROM raw_payments, vocabularies
"""


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the raw feed's categories as indices into the transaction log's vocabularies."""
    encoder = fit_and_save(
        CategoryEncoder(DIMENSION_COLUMNS), read_payments(spark, data_dir)
    )
    return encoder.transform(read_table(spark, data_dir, "raw_payments")).selectExpr(
        "record_id",
        "product_category_index as category_index",
        "channel_id_index as channel_index",
        "country_code_index as country_index",
    )


CATEGORY_INDEXES_SQL = f"""
WITH {_VOCABULARIES_CTE}
SELECT record_id,
       coalesce(list_position(categories, coalesce(product_category, 'missing')) - 1,
                len(categories))::INT AS category_index,
       coalesce(list_position(channels, coalesce(channel_id, 'missing')) - 1,
                len(channels))::INT AS channel_index,
       coalesce(list_position(countries, coalesce(country_code, 'missing')) - 1,
                len(countries))::INT AS country_index
FROM raw_payments, vocabularies
"""


def preprocess_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a feature vector for each transaction and return its components."""
    output_path = scratch_path(spark, "vectors")
    table = prepare.preprocess_transactions(read_payments(spark, data_dir)).publish(
        output_path
    )
    components = _select_vector_components(
        table.rows, table.preprocessing, "transaction_id"
    )
    return components.withColumn("vector_size", lit(table.preprocessing.vector_size))


TRANSACTION_VECTORS_SQL = f"""
WITH {_FITTED_STATS_CTES}
SELECT transaction_id, {_PREPROCESSING_EXPRS}, (2 + len(categories) + len(channels))::INT AS vector_size
FROM tx, fitted
"""


def preprocess_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a preprocessor on the transaction log, save and reload it, and transform the raw feed."""
    path = scratch_path(spark, "preprocessing")
    Preprocessor(MONEY_COLUMNS, CATEGORY_COLUMNS).fit(
        read_payments(spark, data_dir)
    ).save(path)
    preprocessor = PreprocessorModel.load(path)
    feed = parse_columns(read_table(spark, data_dir, "raw_payments"))
    return _select_vector_components(
        preprocessor.transform(feed), preprocessor, "record_id"
    )


FEED_VECTORS_SQL = f"WITH {_FITTED_STATS_CTES}, {sql.FEED_CTE} SELECT record_id, {_PREPROCESSING_EXPRS} FROM feed, fitted"


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a labelled feature vector for each customer and return its components."""
    output_path = scratch_path(spark, "training-table")
    table = prepare.build_training_table(
        read_payments(spark, data_dir), RISK_RULE
    ).publish(output_path)
    return table.rows.select(
        "customer_id",
        *(col(f"{name}_scaled").alias(name) for name in NUMERIC_FEATURES),
        *CATEGORY_COLUMNS,
        lit(table.preprocessing.indicator_count).alias("indicator_count"),
        LABEL,
    )


TRAINING_TABLE_SQL = f"""
WITH {_IMPUTED_CUSTOMERS_CTES}
SELECT customer_id, {sql.expand_template(f"{_SCALE_TEMPLATE} AS @", NUMERIC_FEATURES, ", ")},
       product_category, channel_id,
       (SELECT count(DISTINCT product_category) + count(DISTINCT channel_id) FROM filled)::INT
           AS indicator_count,
       is_high_risk
FROM filled
"""


def anova_feature_scores(
    spark: SparkSession, data_dir: str, k: int | None = None
) -> DataFrame:
    """Compute each customer feature's ANOVA F-score, keeping only the top ``k`` if given."""
    labelled = prepare.build_labelled_customers(
        read_payments(spark, data_dir), RISK_RULE
    )
    imputed = NullImputer(NUMERIC_FEATURES).fit(labelled).transform(labelled)
    return select_top_features(
        anova_scores(imputed, NUMERIC_FEATURES, CATEGORY_COLUMNS), k
    )


_NUMERIC_VALUES_TEMPLATE = """SELECT '@' AS feature, @ AS x, is_high_risk
    FROM (SELECT 1) LEFT JOIN filled ON true"""
_INDICATOR_VALUES_TEMPLATE = """SELECT '@=' || known, (@ = known)::INT, is_high_risk
    FROM filled, (SELECT DISTINCT @ AS known FROM filled)"""

F_SCORES_SQL = f"""
WITH {_IMPUTED_CUSTOMERS_CTES},
cells AS (
    {sql.expand_template(_NUMERIC_VALUES_TEMPLATE, NUMERIC_FEATURES)}
    UNION ALL {sql.expand_template(_INDICATOR_VALUES_TEMPLATE, CATEGORY_COLUMNS)}),
centred AS (
    SELECT *, avg(x) OVER (PARTITION BY feature) AS overall,
           avg(x) OVER (PARTITION BY feature, is_high_risk) AS in_class
    FROM cells)
SELECT feature,
       CASE WHEN count(DISTINCT is_high_risk) = 2 THEN
           sum(pow(in_class - overall, 2)) * (count(*) - 2) / nullif(sum(pow(x - in_class, 2)), 0)
       END AS f_score
FROM centred GROUP BY feature
"""


def select_features(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Return the training vector's slots after selecting the top ``k`` features by F-score."""
    table = prepare.build_training_table(
        read_payments(spark, data_dir), RISK_RULE, keep_best=k
    )
    return table.preprocessing.feature_names()


SELECTED_FEATURES_SQL = f"""
SELECT row_number() OVER (
           ORDER BY list_position({list(MODEL_FEATURES)}, split_part(feature, '=', 1)), feature
       )::INT - 1 AS slot,
       feature AS feature_name
FROM (SELECT * FROM ({F_SCORES_SQL}) ORDER BY f_score DESC NULLS LAST, feature LIMIT 8)
"""


def woe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weight of evidence against default by category, channel, country and account."""
    return (
        WoeEncoder(WOE_FEATURES, "default_flag")
        .fit(read_payments(spark, data_dir))
        .table()
    )


WOE_TABLE_SQL = sql.expand_template(
    f"""SELECT '@' AS feature, @ AS feature_value, count(*) AS row_count,
               avg(default_flag) AS event_rate, {_WOE_EXPR}
        FROM payments WHERE default_flag IN (0, 1) AND @ IS NOT NULL
        GROUP BY @ QUALIFY count(*) OVER () >= 2""",
    WOE_FEATURES,
)


def woe_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each transaction's categorical values as their weight of evidence."""
    transactions = read_payments(spark, data_dir)
    encoder = fit_and_save(WoeEncoder(WOE_FEATURES, "default_flag"), transactions)
    return encoder.transform(transactions).selectExpr(
        "transaction_id",
        "product_category_woe as category_woe",
        "channel_id_woe as channel_woe",
        "country_code_woe as country_woe",
        "account_id_woe as account_woe",
    )


_WOE_LOOKUP_TEMPLATE = (
    "if(EXISTS (FROM weights WHERE feature = '@'), coalesce(of_@.woe, 0), NULL)"
)
_WOE_JOIN_TEMPLATE = (
    "LEFT JOIN (FROM weights WHERE feature = '@') of_@ ON of_@.feature_value = @"
)

WOE_ENCODED_SQL = f"""
WITH weights AS ({WOE_TABLE_SQL})
SELECT * FROM (
    SELECT transaction_id, {sql.expand_template(_WOE_LOOKUP_TEMPLATE, WOE_FEATURES, ", ")}
    FROM payments {sql.expand_template(_WOE_JOIN_TEMPLATE, WOE_FEATURES, " ")}
) encoded(transaction_id, category_woe, channel_woe, country_woe, account_woe)
"""


def woe_information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categorical features by information value for default, to choose which to encode."""
    transactions = read_payments(spark, data_dir)
    return information_value(
        transactions, WOE_FEATURES, "default_flag", fold_key="transaction_id"
    )


_HASH_SPLIT_VALUES_TEMPLATE = """SELECT '@' AS feature, @ AS x, default_flag AS y,
           md5(coalesce(transaction_id, '')) < '8' AS half
    FROM payments WHERE default_flag IN (0, 1) AND @ IS NOT NULL"""

INFORMATION_VALUE_SQL = f"""
WITH used AS ({sql.expand_template(_HASH_SPLIT_VALUES_TEMPLATE, WOE_FEATURES)}),
shares AS (
    SELECT feature, n0 / sum(n0) OVER own AS good, n1 / sum(n1) OVER own AS bad
    FROM (SELECT feature, sum(1 - y) + 5e-1 AS n0, sum(y) + 5e-1 AS n1
          FROM used GROUP BY feature, x)
    WINDOW own AS (PARTITION BY feature)),
fitted AS (
    SELECT feature, x, NOT half AS half, ln((sum(1 - y) + 5e-1) / (sum(y) + 5e-1)) AS woe
    FROM used GROUP BY ALL),
bounds AS (
    SELECT feature, avg(t) FILTER (y = 0) - ln(avg(exp(t)) FILTER (y = 1))
                  - avg(t) FILTER (y = 1) - ln(avg(exp(-t)) FILTER (y = 0)) AS bound
    FROM (SELECT *, coalesce(woe, 0) AS t FROM used LEFT JOIN fitted USING (feature, x, half))
    GROUP BY feature, half),
judged AS (
    SELECT feature, if(count(bound) = 2, greatest(avg(bound), 0), 0) AS out_of_fold_value
    FROM bounds GROUP BY feature)
SELECT feature, count(*) AS distinct_values,
       sum((good - bad) * ln(good / bad)) AS information_value, out_of_fold_value,
       row_number() OVER (ORDER BY round(out_of_fold_value, 12) DESC, feature)::INT AS feature_rank
FROM shares JOIN judged USING (feature) GROUP BY feature, out_of_fold_value
"""


def monotonic_woe_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the finest quantile binning with a monotonic default rate for each monetary column."""
    return fit_monotonic_bins(
        read_payments(spark, data_dir), MONEY_COLUMNS, "default_flag"
    )


_LABELLED_VALUES_TEMPLATE = """SELECT '@' AS feature, @ AS x, default_flag FROM tx
    WHERE @ IS NOT NULL AND default_flag IN (0, 1)"""

MONOTONIC_BINS_SQL = f"""
WITH {sql.TRANSACTIONS_CTE},
used AS ({sql.expand_template(_LABELLED_VALUES_TEMPLATE, MONEY_COLUMNS)}),
sorted AS (SELECT feature, list(x ORDER BY x) AS xs FROM used GROUP BY feature),
binnings AS (
    SELECT feature, k, [xs[i * (len(xs) - 1) // k + 1] FOR i IN range(1, k)] AS cuts
    FROM sorted, range(1, 21) ks(k)),
bins AS (
    SELECT feature, k, min(x) AS min_value, max(x) AS max_value, count(*) AS row_count,
           avg(default_flag) AS event_rate
    FROM (SELECT *, len([c FOR c IN cuts IF c < x]) AS bin FROM used JOIN binnings USING (feature))
    GROUP BY feature, k, bin),
chosen AS (
    SELECT feature, max(k) AS k
    FROM (SELECT feature, k, list(event_rate ORDER BY min_value) AS rates FROM bins GROUP BY ALL)
    WHERE rates = list_sort(rates) OR rates = list_reverse_sort(rates) GROUP BY feature)
SELECT feature, row_number() OVER (PARTITION BY feature ORDER BY min_value)::INT - 1 AS bin_no,
       k::INT AS chosen_k, min_value, max_value, row_count, event_rate, {_WOE_EXPR}
FROM bins JOIN chosen USING (feature, k)
"""


def _select_vector_components(
    rows: DataFrame, preprocessor: PreprocessorModel, key: str
) -> DataFrame:
    return rows.select(
        key,
        "amount_scaled",
        col("txn_value_scaled").alias("value_scaled"),
        preprocessor.slot("product_category").alias("category_slot"),
        preprocessor.slot("channel_id").alias("channel_slot"),
    )
