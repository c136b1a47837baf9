"""Out-of-time validation of the proxy label and its baseline model against observed defaults."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from riskloom.features.preprocessor import Preprocessor
from riskloom.functions.numbers import double, sum_or_zero
from riskloom.functions.times import timestamp_lit
from riskloom.models.classifiers import Logistic
from riskloom.models.fitting import FeatureSet, TrainingSet, with_probability
from riskloom.operators.cleaning import drop_incomplete, require_columns
from riskloom.operators.labels import DEFAULT_RATE_THRESHOLD, RiskRule
from riskloom.operators.metrics import evaluate
from riskloom.operators.reshape import create_literal_df
from riskloom.operators.splits import class_count_aggregates
from riskloom.plans.prepare import build_labelled_customers
from riskloom.schema import CATEGORY_COLUMNS, LABEL, NUMERIC_FEATURES, TRAINING_INPUTS
from riskloom.session import run_concurrently
from riskloom.storage.editions import publish_table


def backtest(
    transactions: DataFrame, dates: Sequence[datetime], output: str, rule: RiskRule
) -> DataFrame:
    """Return customer counts and the label and model ROC AUC against later defaults, per date.

    Each date overrides ``rule.as_of``; customers are labelled and the baseline is fitted using
    earlier transactions only. Each customer's label, ``probability`` and later ``outcome`` are
    written to ``output``. Both AUCs are null unless the known outcomes include both classes. The
    model AUC is also null if the label has a single class.
    """
    spark, dates = transactions.sparkSession, sorted(set(dates))
    complete_df = drop_incomplete(
        require_columns(transactions, [*TRAINING_INPUTS, "default_flag"])
    )
    tasks = [
        partial(_build_forecasts, complete_df, replace(rule, as_of=date))
        for date in dates
    ]
    forecasts = publish_table(
        reduce(DataFrame.union, run_concurrently(spark, tasks)), output
    )

    dates_df = create_literal_df(
        spark, [(timestamp_lit(date),) for date in dates], "as_of timestamp"
    )
    counts = (
        forecasts.unionByName(dates_df, allowMissingColumns=True)
        .groupBy("as_of")
        .agg(
            F.count("customer_id").alias("customer_count"),
            sum_or_zero(LABEL).alias("high_risk_count"),
            F.count("outcome").alias("known_count"),
            sum_or_zero("outcome").alias("defaulter_count"),
        )
    )
    score_columns = {"label_auc": LABEL, "model_auc": "probability"}
    scores = forecasts.unpivot(
        ["as_of", "outcome"], list(score_columns.values()), "forecast", "score"
    )
    auc_aggregates = [
        F.max(when(col("forecast") == column, col("roc_auc"))).alias(name)
        for name, column in score_columns.items()
    ]
    auc_by_date = (
        evaluate(scores, ["as_of", "forecast"]).groupBy("as_of").agg(*auc_aggregates)
    )
    return counts.join(auc_by_date, "as_of", "left")


def _build_forecasts(transactions: DataFrame, rule: RiskRule) -> DataFrame:
    before_cutoff = col("start_time") < timestamp_lit(rule.as_of)
    defaulted = (avg("default_flag") > DEFAULT_RATE_THRESHOLD).cast("int")
    outcomes = (
        transactions.filter(~before_cutoff & col("default_flag").isin(0, 1))
        .groupBy("customer_id")
        .agg(defaulted.alias("outcome"))
    )
    scored_df = _with_baseline_scores(
        build_labelled_customers(transactions.filter(before_cutoff), rule)
    )
    return scored_df.join(outcomes, "customer_id", "left").select(
        timestamp_lit(rule.as_of).alias("as_of"),
        "customer_id",
        LABEL,
        "probability",
        "outcome",
    )


def _with_baseline_scores(customers: DataFrame) -> DataFrame:
    """Fit the baseline model and add its ``probability``, or null if either class is absent.

    Early dates may have a single class, or no customer with a standard deviation yet. All-null
    numeric features are skipped.
    """
    counts = customers.agg(
        *class_count_aggregates(), *map(F.count, NUMERIC_FEATURES)
    ).first()
    negatives, positives, *non_null_counts = counts
    if not (negatives and positives):
        return customers.withColumn("probability", double(None))
    numeric_columns = [
        name for name, count in zip(NUMERIC_FEATURES, non_null_counts) if count
    ]
    features = FeatureSet(
        numeric_columns, Preprocessor(numeric_columns, CATEGORY_COLUMNS)
    )
    model = TrainingSet.prepare(customers, features).fit(Logistic())
    return with_probability(model, customers, "probability")
