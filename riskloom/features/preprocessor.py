"""Imputation, standardisation, one-hot encoding and vector assembly as a single pipeline stage."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.feature import OneHotEncoder, VectorAssembler, VectorSlicer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, lit, when

from riskloom.features.categorical import CategoryEncoder, CategoryEncoderModel
from riskloom.features.numeric import (
    NullImputer,
    NullImputerModel,
    Standardizer,
    StandardizerModel,
)
from riskloom.features.selection import anova_scores, select_top_features
from riskloom.features.stages import FittedStage, Stage
from riskloom.operators.cleaning import require_columns
from riskloom.operators.reshape import create_literal_df
from riskloom.session import run_concurrently


@dataclass
class PreprocessorModel(FittedStage):
    """Adds the ``features`` vector: scaled numeric features followed by one-hot indicators.

    The intermediate ``<column>_scaled`` and ``<column>_index`` columns are retained. With feature
    selection, the vector contains only the ``kept_slots``.
    """

    filler: NullImputerModel
    scaler: StandardizerModel
    encoder: CategoryEncoderModel
    kept_slots: list[int] | None = None

    @property
    def indicator_count(self) -> int:
        return sum(map(self.encoder.size, self.encoder.columns))

    @property
    def vector_size(self) -> int:
        if self.kept_slots:
            return len(self.kept_slots)
        return len(self.scaler.means) + self.indicator_count

    def slot(self, column: str) -> Column:
        """Map ``<column>_index`` to its vector index before feature selection; null if unseen."""
        index = col(f"{column}_index")
        offset = len(self.scaler.means) + self.encoder.first_slots()[column]
        return when(index < self.encoder.size(column), offset + index)

    def feature_names(self) -> DataFrame:
        """Return the ``feature_name`` for each vector index (``slot``)."""
        means = self.scaler.means
        indicators = self.encoder.indicator_names()
        names_df = create_literal_df(
            indicators.sparkSession, enumerate(means), "slot int, feature_name string"
        ).union(indicators.withColumn("slot", len(means) + col("slot")))
        if not self.kept_slots:
            return names_df
        selected_index = (
            array_position(lit(self.kept_slots), col("slot")).cast("int") - 1
        )
        return names_df.withColumn("slot", selected_index).filter("slot >= 0")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        for stage in (self.filler, self.scaler, self.encoder):
            dataset = stage.transform(dataset)
        if not self.kept_slots:
            return self._assemble(dataset, "features")
        slicer = VectorSlicer(
            inputCol="_all_slots", outputCol="features", indices=self.kept_slots
        )
        return slicer.transform(self._assemble(dataset, "_all_slots")).drop(
            "_all_slots"
        )

    def _assemble(self, df: DataFrame, output_col: str) -> DataFrame:
        one_hot_cols = []
        for column in filter(self.encoder.size, self.encoder.columns):
            # Setting the cardinality in the metadata lets the encoder fit without scanning rows.
            # It drops the last index, which is reserved for unseen values.
            index_col = f"{column}_index"
            vector_col = f"_{column}_one_hot"
            nominal_attr = {
                "type": "nominal",
                "num_vals": self.encoder.size(column) + 1,
            }
            df = df.withMetadata(index_col, {"ml_attr": nominal_attr})
            df = (
                OneHotEncoder(inputCol=index_col, outputCol=vector_col)
                .fit(df)
                .transform(df)
            )
            one_hot_cols.append(vector_col)
        input_cols = [*self.scaler.outputs, *one_hot_cols]
        assembler = VectorAssembler(
            inputCols=input_cols, outputCol=output_col, handleInvalid="keep"
        )
        return assembler.transform(df).drop(*one_hot_cols)


@dataclass
class Preprocessor(Stage):
    """Fits a median imputer, a scaler on the imputed values, and a categorical encoder.

    Requires at least one numeric and one categorical column. If ``keep_best`` is set, it also reads
    the label column and selects that many top features by ANOVA F-score.
    """

    numeric: Sequence[str]
    categorical: Sequence[str]
    keep_best: int | None = None

    def _fit(self, dataset: DataFrame) -> PreprocessorModel:
        require_columns(dataset, [*self.numeric, *self.categorical])
        encoder = CategoryEncoder(self.categorical)
        fit_tasks = [partial(self._fit_numbers, dataset), partial(encoder.fit, dataset)]
        (imputer, scaler), encoder_model = run_concurrently(
            dataset.sparkSession, fit_tasks
        )
        model = PreprocessorModel(imputer, scaler, encoder_model)
        if self.keep_best:
            model.kept_slots = self._best_slots(
                imputer.transform(dataset), model.feature_names()
            )
        return model

    def _fit_numbers(
        self, dataset: DataFrame
    ) -> tuple[NullImputerModel, StandardizerModel]:
        imputer = NullImputer(self.numeric, self.categorical).fit(dataset)
        return imputer, Standardizer(self.numeric).fit(imputer.transform(dataset))

    def _best_slots(self, imputed_df: DataFrame, names_df: DataFrame) -> list[int]:
        top_features = select_top_features(
            anova_scores(imputed_df, self.numeric, self.categorical), self.keep_best
        )
        selected_df = names_df.join(
            top_features, col("feature_name") == col("feature"), "semi"
        )
        return sorted(row.slot for row in selected_df.collect())
