"""Auditable scorecard: logistic regression on the weight of evidence (WoE) of bins and categories."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.ml import PipelineModel
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from riskloom.features.numeric import NullImputer, NullImputerModel
from riskloom.features.stages import FittedStage, Stage
from riskloom.features.woe import WoeEncoder, WoeEncoderModel
from riskloom.models.fitting import FeatureSet
from riskloom.operators.quantiles import exact_quantiles
from riskloom.operators.reshape import create_literal_df
from riskloom.schema import CATEGORY_COLUMNS, LABEL, NUMERIC_FEATURES


@dataclass
class ScorecardEncoderModel(FittedStage):
    """Adds a ``features`` vector with one WoE value per numeric and categorical feature."""

    filler: NullImputerModel
    cuts: dict[str, list[float]]
    weights: WoeEncoderModel

    def _transform(self, dataset: DataFrame) -> DataFrame:
        encoded_df = self.weights.transform(
            _with_bins(self.filler.transform(dataset), self.cuts)
        )
        input_cols = [f"{name}_woe" for name in self.weights.encoded]
        return VectorAssembler(inputCols=input_cols, outputCol="features").transform(
            encoded_df
        )


@dataclass
class ScorecardEncoder(Stage):
    """Fits quantile bins for numeric features and a smoothed WoE for each bin and category."""

    numeric: Sequence[str]
    categorical: Sequence[str]
    max_ranges: int = 20
    smoothing: float = 0.5

    def _fit(self, dataset: DataFrame) -> ScorecardEncoderModel:
        imputer = NullImputer(self.numeric, self.categorical).fit(dataset)
        imputed_df = imputer.transform(dataset)
        probabilities = [i / self.max_ranges for i in range(1, self.max_ranges)]
        quantiles = exact_quantiles(imputed_df, self.numeric, probabilities)
        cuts = {name: sorted(set(values)) for name, values in quantiles.items()}
        input_cols = [*map(_bin_column_name, self.numeric), *self.categorical]
        encoder = WoeEncoder(input_cols, LABEL, self.smoothing, min_values=1)
        return ScorecardEncoderModel(
            imputer, cuts, encoder.fit(_with_bins(imputed_df, cuts))
        )


def scorecard_features() -> FeatureSet:
    """Return the standard customer features with WoE encoding."""
    return FeatureSet(
        NUMERIC_FEATURES, ScorecardEncoder(NUMERIC_FEATURES, CATEGORY_COLUMNS)
    )


def scorecard_table(model: PipelineModel) -> DataFrame:
    """Return one row per bin and category of a fitted scorecard, with its WoE and coefficient.

    Lower bounds are inclusive. A customer's log-odds are the ``intercept`` plus the ``log_odds``
    of the matching row for each feature. Unseen categories contribute zero.
    """
    encoder, regression = model.stages
    woe_df = encoder.weights.table().withColumnRenamed("feature", "encoded")
    features = [*encoder.cuts, *encoder.filler.categorical]
    coefficients_df = create_literal_df(
        woe_df.sparkSession,
        zip(
            encoder.weights.encoded,
            features,
            regression.coefficients.toArray().tolist(),
        ),
        "encoded string, feature string, coefficient double",
    )
    bins_df = create_literal_df(
        woe_df.sparkSession,
        [
            (_bin_column_name(name), str(bin_index), *bounds)
            for name, cuts in encoder.cuts.items()
            for bin_index, bounds in enumerate(pairwise(_bin_edges(cuts)))
        ],
        "encoded string, feature_value string, lower_bound double, upper_bound double",
    )
    return (
        woe_df.join(bins_df, ["encoded", "feature_value"], "full")
        .fillna(0, ["row_count", "woe"])
        .join(coefficients_df, "encoded")
        .select(
            "feature",
            when(isnull("lower_bound"), col("feature_value")).alias("category"),
            *(
                "lower_bound",
                "upper_bound",
                "row_count",
                "event_rate",
                "woe",
                "coefficient",
            ),
            (col("woe") * col("coefficient")).alias("log_odds"),
            lit(regression.intercept).alias("intercept"),
        )
    )


def _bin_column_name(name: str) -> str:
    return f"{name}_range"


def _bin_edges(cuts: list[float]) -> list[float]:
    return [-math.inf, *cuts, math.inf]


def _with_bins(df: DataFrame, cuts: dict[str, list[float]]) -> DataFrame:
    output_cols = [*map(_bin_column_name, cuts)]
    edges = [*map(_bin_edges, cuts.values())]
    binned_df = Bucketizer(
        inputCols=[*cuts], outputCols=output_cols, splitsArray=edges
    ).transform(df)
    return binned_df.withColumns({name: col(name).cast("int") for name in output_cols})
