"""Logistic regression models stored as a versions table and a terms table.

The few numeric terms are inlined as literals. Categorical terms are joined from a lookup table,
so a model can have any number of categories.
"""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    get,
    lit,
    sort_array,
    split,
    struct,
    when,
    zeroifnull,
)

from riskloom.errors import ModelNotFoundError
from riskloom.features.preprocessor import PreprocessorModel
from riskloom.functions.numbers import double, double_array_lit
from riskloom.functions.risk import logistic
from riskloom.operators.joins import lookup_join, estimate_size_bytes
from riskloom.schema import CATEGORY_COLUMNS

PRODUCTION = "production"
STAGING = "staging"


def get_latest_version(versions: DataFrame, stage: str) -> Row:
    """Return the row with the highest ``version_no`` in a stage, or raise ``ModelNotFoundError``."""
    stage_versions = versions.filter(col("model_stage") == stage)
    version = stage_versions.orderBy(desc("version_no")).first()
    if version is None:
        raise ModelNotFoundError(f"no model version is in stage '{stage}'")
    return version


@dataclass(frozen=True)
class LinearModel:
    """A logistic regression model and its preprocessing, versioned by training run ID.

    Each term adds ``weight * (x - center) / spread`` to the log-odds. For a numeric feature, x is
    its value, or ``fill_value`` if null. For a categorical feature, x is 1 if the value equals
    ``category`` and 0 otherwise.

    Attributes:
        slopes: ``weight / spread`` for each ``feature`` and ``category``.
        features: Per-feature summary of the ``numeric`` terms, the contribution when no category
            matches, and the estimated size of the slopes in bytes.
    """

    version: str
    intercept: float
    slopes: DataFrame
    features: dict[str, Row]

    @classmethod
    def of(cls, version: str, intercept: float, terms: DataFrame) -> "LinearModel":
        """Build a model from stored terms. A ``spread`` of zero is treated as 1."""
        terms = terms.withColumn("slope", expr("weight / if(spread = 0, 1, spread)"))
        slopes = terms.select("feature", "category", "slope")
        is_numeric = ~col("feature").isin(*CATEGORY_COLUMNS)
        numeric_terms = collect_list(
            when(is_numeric, struct("fill_value", "center", "slope"))
        )
        summary = terms.groupBy("feature").agg(
            sort_array(numeric_terms).alias("numeric"),
            F.sum(-col("center") * col("slope")).alias("unmatched"),
            estimate_size_bytes(slopes).alias("size"),
        )
        return cls(
            version, intercept, slopes, {row.feature: row for row in summary.collect()}
        )

    @classmethod
    def load(
        cls, versions: DataFrame, terms: DataFrame, stage: str = PRODUCTION
    ) -> "LinearModel":
        """Load the latest model in a stage."""
        version = get_latest_version(versions, stage)
        run_terms = terms.filter(col("run_id") == version.run_id)
        return cls.of(version.run_id, version.intercept, run_terms)

    @classmethod
    def from_trained(cls, version: str, model: PipelineModel) -> "LinearModel":
        """Build a model from a logistic regression pipeline trained on the standard features."""
        preprocessing, *_, regression = model.stages
        if not isinstance(preprocessing, PreprocessorModel) or not hasattr(
            regression, "intercept"
        ):
            raise ValueError(
                f"run {version} is not a logistic regression on the standard features"
            )
        name_parts = split("feature_name", "=", 2)

        def lookup_stat(stats: dict[str, float], default: float) -> Column:
            cases = (
                when(name_parts[0] == feature, double(v))
                for feature, v in stats.items()
            )
            return coalesce(*cases, lit(default))

        terms = preprocessing.feature_names().select(
            name_parts[0].alias("feature"),
            get(name_parts, 1).alias("category"),
            lookup_stat(preprocessing.filler.medians, 0.0).alias("fill_value"),
            lookup_stat(preprocessing.scaler.means, 0.0).alias("center"),
            lookup_stat(preprocessing.scaler.deviations, 1.0).alias("spread"),
            get(double_array_lit(regression.coefficients.toArray()), "slot").alias(
                "weight"
            ),
        )
        return cls.of(version, regression.intercept, terms)

    def with_slopes(self, df: DataFrame) -> DataFrame:
        """Add ``<feature>_slope`` for each categorical feature; null if the value has no term."""
        joined_df = df
        for name in CATEGORY_COLUMNS:
            lookup = self.slopes.filter(col("feature") == name).drop("feature")
            size = self.features[name].size if name in self.features else 0
            joined_df = lookup_join(
                joined_df, lookup.toDF(name, f"{name}_slope"), name, size, traffic=df
            )
        return joined_df

    def score(self, features: DataFrame) -> DataFrame:
        """Add ``risk_probability`` to a DataFrame of model features."""
        log_odds = sum(
            map(self.contribution, sorted(self.features)), lit(self.intercept)
        )
        probability = logistic(log_odds).alias("risk_probability")
        return self.with_slopes(features).select(*features.columns, probability)

    def contribution(self, name: str) -> Column:
        """Return a feature's log-odds contribution, or 0 if the model does not use it.

        Evaluate the expression on the output of :meth:`with_slopes`.
        """
        if name not in self.features:
            return lit(0.0)
        if name in CATEGORY_COLUMNS:
            return self.features[name].unmatched + zeroifnull(f"{name}_slope")
        contributions = (
            (coalesce(name, lit(fill_value)) - center) * slope
            for fill_value, center, slope in self.features[name].numeric
        )
        return sum(contributions, lit(0.0))
