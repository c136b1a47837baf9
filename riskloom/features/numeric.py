"""Null imputation and standardisation of numeric features.

Results differ from MLlib's built-in stages: its imputer uses an approximate median, and its scaler
divides by the sample standard deviation.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, coalesce, col, lit, stddev_pop, when

from riskloom.features.stages import FittedStage, Stage
from riskloom.functions.numbers import double, has_variation
from riskloom.operators.quantiles import exact_quantiles
from riskloom.schema import MISSING_CATEGORY


@dataclass
class NullImputerModel(FittedStage):
    """Imputes nulls in place. Numeric columns that were all null during fitting are not imputed."""

    medians: dict[str, float | None]
    categorical: list[str]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fill_values = {c: double(median) for c, median in self.medians.items()}
        fill_values |= dict.fromkeys(self.categorical, lit(MISSING_CATEGORY))
        return dataset.withColumns(
            {c: coalesce(c, value) for c, value in fill_values.items()}
        )


@dataclass
class NullImputer(Stage):
    """Fits fill values: the exact median for numeric columns, 'missing' for categorical ones."""

    numeric: Sequence[str]
    categorical: Sequence[str] = ()

    def _fit(self, dataset: DataFrame) -> NullImputerModel:
        quantiles = exact_quantiles(dataset, self.numeric, [0.5])
        medians = {name: median for name, [median] in quantiles.items()}
        return NullImputerModel(medians, [*self.categorical])


@dataclass
class StandardizerModel(FittedStage):
    """Adds ``<column>_scaled`` for each fitted column."""

    means: dict[str, float | None]
    deviations: dict[str, float]

    @property
    def outputs(self) -> list[str]:
        return [f"{name}_scaled" for name in self.means]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scaled = [
            (col(c) - double(mean)) / self.deviations[c]
            for c, mean in self.means.items()
        ]
        return dataset.withColumns(dict(zip(self.outputs, scaled)))


@dataclass
class Standardizer(Stage):
    """Fits each column's mean and population standard deviation, using 1 if the latter is zero."""

    columns: Sequence[str]

    def _fit(self, dataset: DataFrame) -> StandardizerModel:
        moments = dataset.agg(
            *(
                array(avg(c), when(has_variation(c), stddev_pop(c))).alias(c)
                for c in self.columns
            )
        ).first()
        return StandardizerModel(
            means={name: moments[name][0] for name in self.columns},
            deviations={name: moments[name][1] or 1.0 for name in self.columns},
        )
