"""DuckDB expressions and common table expressions (CTEs) used to build the ``*_SQL`` constants.

These reference implementations favour clarity over scalability and do not reuse operator code.
"""

from collections.abc import Iterable, Sequence

from riskloom.schema import EXTERNAL_NAMES, NUMERIC_FEATURES

AS_OF = "TIMESTAMP '2025-01-01'"
IS_HIGH_RISK = "(recency > 90 OR frequency < 5 OR monetary > 1000)::INT"


def expand_template(
    template: str, names: Iterable, separator: str = " UNION ALL "
) -> str:
    """Substitute each name for ``@`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("@", str(name)) for name in names)


def days_between(start: str, end: str) -> str:
    """Build an expression for the number of whole 24-hour periods between two timestamps."""
    return f"floor((epoch_us({end}) - epoch_us({start})) / 86400e6)::BIGINT"


def number(expr: str) -> str:
    """Build an expression that parses a decimal string as a finite double, or null if invalid."""
    pattern = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
    value = f"try_cast({expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, {pattern}) AND isfinite({value}) THEN {value} END"


def parse_timestamp(expr: str) -> str:
    """Build an expression that parses a string as a UTC timestamp, or null if invalid."""
    time_pattern = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    tz_pattern = r"(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))"
    pattern = rf"' *\d{{4}}-\d\d-\d\d([T ]{time_pattern}{tz_pattern}?)? *'"
    return f"""CASE WHEN regexp_full_match({expr}, {pattern}) AND trim({expr}) NOT LIKE '0000%'
        THEN try_cast(regexp_replace(trim({expr}), '{tz_pattern}$', '') AS TIMESTAMP) - coalesce(
            try_cast(ltrim(regexp_extract(trim({expr}), '[+-]..:..$'), '+') || ':00' AS INTERVAL),
            INTERVAL 0 HOUR)
        END"""


def iqr_fences(table: str, column: str) -> str:
    """Build a single-row query for a column's quartiles and IQR fences."""
    return f"""
    SELECT quantile_cont({column}::DOUBLE, 0.25) AS q1, quantile_cont({column}::DOUBLE, 0.5) AS q2,
           quantile_cont({column}::DOUBLE, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM {table}"""


def histogram(table: str, column: str, num_bins: int) -> str:
    """Build a query for the bin edges and row counts of a column's equal-width histogram."""
    return f"""
    SELECT bin_no::INT AS bin_no, lo + bin_no * (hi - lo) / {num_bins} AS lower_edge,
           lo + (bin_no + 1) * (hi - lo) / {num_bins} AS upper_edge,
           (SELECT count({column}) FROM {table}
            WHERE least(floor(({column} - lo) * {num_bins} / (hi - lo)), {num_bins - 1}) = bin_no
           ) AS row_count
    FROM (SELECT if(min({column}) = max({column}), 0.5, 0)::DOUBLE AS margin,
                 min({column}) - margin AS lo, max({column}) + margin AS hi,
                 unnest(range({num_bins})) AS bin_no
          FROM {table} HAVING count({column}) > 0)"""


def correlations(table: str, columns: Sequence[str], prefix: str) -> str:
    """Build a query for the non-null count and correlation of every ordered pair of columns."""
    return " UNION ALL ".join(
        f"""SELECT '{a}' AS {prefix}_a, '{b}' AS {prefix}_b, count({a} + {b}) AS pair_count,
                   nullif(corr({a}, {b}), 'NaN'::DOUBLE) AS correlation FROM {table}"""
        for a in columns
        for b in columns
    )


def accounts(table: str) -> str:
    """Build the ``accounts`` CTE, which aggregates transactions into RFM metrics per account."""
    return f"""accounts AS (
    SELECT account_id,
           {days_between("max(start_time)", f"(SELECT max(start_time) FROM {table})")} AS recency,
           count(transaction_id) AS frequency, coalesce(sum(amount), 0) AS monetary_total,
           avg(amount) AS monetary_avg
    FROM {table} WHERE account_id IS NOT NULL GROUP BY account_id)"""


def rule_labels(table: str) -> str:
    """Build a query for each customer's last transaction time, RFM metrics and rule-based label."""
    return f"""
    SELECT customer_id, max(start_time) AS last_time, {days_between("last_time", AS_OF)} AS recency,
           count(amount) AS frequency, coalesce(sum(amount), 0) AS monetary,
           {IS_HIGH_RISK} AS is_high_risk
    FROM {table} WHERE customer_id IS NOT NULL AND start_time IS NOT NULL GROUP BY customer_id"""


def scoring_ctes(stage: str, table: str, key_columns: str) -> str:
    """Build CTEs ``<stage>_terms``, ``<stage>_effects`` and ``<stage>`` to score a feature table."""
    numeric_cases = expand_template("WHEN '@' THEN @", NUMERIC_FEATURES, " ")
    return f"""{stage}_terms AS (
    SELECT * FROM model_terms JOIN (
        SELECT * FROM model_versions WHERE model_stage = '{stage}' ORDER BY version_no DESC LIMIT 1
    ) USING (run_id)),
{stage}_effects AS (
    SELECT {key_columns}, feature, run_id, intercept,
           weight * (coalesce(CASE feature {numeric_cases}
               WHEN 'product_category' THEN (product_category = category)::INT
               WHEN 'channel_id' THEN (channel_id = category)::INT END, fill_value) - center)
           / if(spread = 0, 1, spread) AS effect
    FROM {table}, {stage}_terms),
{stage} AS (
    SELECT {key_columns}, 1 / (1 + exp(-intercept - sum(effect))) AS risk_probability,
           if(risk_probability >= 0.5, 'high', 'low') AS risk_category, run_id AS model_version
    FROM {stage}_effects GROUP BY {key_columns}, run_id, intercept)"""


TRANSACTIONS_CTE = """tx AS (
    SELECT * REPLACE (if(isfinite(amount), amount, NULL) AS amount,
                      if(isfinite(txn_value), txn_value, NULL) AS txn_value,
                      make_timestamp(epoch_us(start_time)) AS start_time,
                      make_timestamp(epoch_us(loaded_at)) AS loaded_at)
    FROM payments)"""

ACCOUNTS_CTES = f"{TRANSACTIONS_CTE}, {accounts('tx')}"

_MODE_JOIN_TEMPLATE = """LEFT JOIN (
        SELECT customer_id, @ AS usual_@ FROM complete WHERE @ IS NOT NULL GROUP BY customer_id, @
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, @) = 1
    ) USING (customer_id)"""

CUSTOMERS_CTES = f"""{TRANSACTIONS_CTE},
complete AS (
    SELECT * FROM tx
    WHERE customer_id IS NOT NULL AND start_time IS NOT NULL AND amount IS NOT NULL),
customers AS (
    SELECT customer_id,
           avg(amount) AS amount_mean, sum(amount) AS amount_sum, stddev(amount) AS amount_std,
           avg(txn_value) AS value_mean, coalesce(sum(txn_value), 0) AS value_sum,
           stddev(txn_value) AS value_std,
           coalesce(min(usual_product_category), 'missing') AS product_category,
           coalesce(min(usual_channel_id), 'missing') AS channel_id,
           {days_between("min(start_time)", "max(start_time)")} AS active_days,
           {days_between("max(start_time)", AS_OF)} AS recency, count(*) AS frequency,
           sum(amount) AS monetary, {IS_HIGH_RISK} AS is_high_risk,
           avg(default_flag) AS default_rate
    FROM complete {expand_template(_MODE_JOIN_TEMPLATE, ["product_category", "channel_id"], " ")}
    GROUP BY customer_id)"""

FEED_CTE = f"""feed AS (
    SELECT * REPLACE ({number("amount")} AS amount, {number("txn_value")} AS txn_value,
                      {parse_timestamp("start_time")} AS start_time),
           start_time AS raw_start_time, amount AS raw_amount
    FROM raw_payments),
screened AS (
    SELECT *, CASE WHEN coalesce(customer_id, '') = '' THEN 'no_customer'
                   WHEN start_time IS NULL THEN 'bad_time'
                   WHEN amount IS NULL THEN 'bad_amount' END AS reject_reason
    FROM feed)"""

_CSV_FIELD = '("(?:[^"]|"")*"|[^,"]*)'
_NAMED_FIELDS = ", ".join(
    f"nullif(fields[list_position(names, '{header}')], '') AS {column}"
    for column, header in EXTERNAL_NAMES.items()
)

EXPORTS_CTES = f"""well_formed AS (
    SELECT file_name, line_no,
           [if(f LIKE '"%', replace(substr(f, 2, length(f) - 2), '""', '"'), f)
            FOR f IN regexp_extract_all(line_text || ',', '{_CSV_FIELD},', 1)] AS fields
    FROM export_lines WHERE regexp_full_match(line_text, '{_CSV_FIELD}(,{_CSV_FIELD})*')),
headers AS (SELECT file_name, fields AS names FROM well_formed WHERE line_no = 1),
files AS (SELECT DISTINCT file_name FROM export_lines),
text_records AS (
    SELECT file_name, line_no, fields, {_NAMED_FIELDS}
    FROM well_formed JOIN headers USING (file_name)
    WHERE line_no <> 1 AND len(fields) = len(names)),
records AS (
    SELECT * EXCLUDE (fields) REPLACE (
        {number("amount")} AS amount, {number("txn_value")} AS txn_value,
        {parse_timestamp("start_time")} AS start_time,
        CASE fraud_result WHEN '0' THEN 0 WHEN '1' THEN 1 END AS fraud_result,
        CASE default_flag WHEN '0' THEN 0 WHEN '1' THEN 1 END AS default_flag)
    FROM text_records)"""

_REQUIRED_FIELDS = (
    "AccountId",
    "Amount",
    "Value",
    "ProductCategory",
    "ChannelId",
    "CountryCode",
    "TransactionStartTime",
)
_MISSING_FIELD_CASES = expand_template(
    "WHEN coalesce(json_type(body, '@'), 'NULL') = 'NULL' THEN '@'",
    _REQUIRED_FIELDS,
    " ",
)
_INVALID_TYPE_CASES = expand_template(
    f"""WHEN if('@' IN ('Amount', 'Value'), {number("(body ->> '@')")} IS NULL,
                json_type(body, '@') <> 'VARCHAR') THEN '@'""",
    _REQUIRED_FIELDS,
    " ",
)

REQUESTS_CTES = f"""checked AS (
    SELECT request_id, make_timestamp(epoch_us(received_at)) AS received_at, body,
           CASE {_MISSING_FIELD_CASES} END AS absent, CASE {_INVALID_TYPE_CASES} END AS mistyped,
           CASE WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
                WHEN absent IS NOT NULL THEN 'missing_field'
                WHEN mistyped IS NOT NULL THEN 'wrong_type' END AS reject_reason,
           if(reject_reason <> 'not_object', coalesce(absent, mistyped), NULL) AS bad_field
    FROM (SELECT *, if(json_valid(body_json), body_json, NULL) AS body FROM score_requests)),
requests AS (
    SELECT request_id, received_at, body ->> 'AccountId' AS account_id,
           {number("(body ->> 'Amount')")} AS amount, {number("(body ->> 'Value')")} AS txn_value,
           body ->> 'ProductCategory' AS product_category, body ->> 'ChannelId' AS channel_id,
           body ->> 'CountryCode' AS country_code,
           body ->> 'TransactionStartTime' AS start_time_text
    FROM checked WHERE reject_reason IS NULL),
request_features AS (
    SELECT request_id, account_id AS customer_id,
           amount AS amount_mean, amount AS amount_sum, NULL::DOUBLE AS amount_std,
           txn_value AS value_mean, txn_value AS value_sum, NULL::DOUBLE AS value_std,
           product_category, channel_id
    FROM requests)"""

RESPONSES_CTES = f"{REQUESTS_CTES}, {scoring_ctes('production', 'request_features', 'request_id, customer_id')}"
