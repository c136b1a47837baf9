"""Label and one-hot encoding of categorical columns.

MLlib's ``StringIndexer`` holds the vocabulary in one process and sorts it by UTF-16 code unit.
This module stores it as a DataFrame and sorts it by code point.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    when,
)

from riskloom.features.codebook import Codebook
from riskloom.features.stages import FittedStage, Stage
from riskloom.operators.ranking import with_position
from riskloom.operators.reshape import unpivot_columns
from riskloom.schema import MISSING_CATEGORY


def indicator_name(feature_col: str, value_col: str) -> Column:
    """Build a one-hot indicator name, such as 'channel_id=web', from the two columns."""
    return concat_ws("=", feature_col, value_col)


@dataclass
class CategoryEncoderModel(FittedStage):
    """Adds ``<column>_index``: the vocabulary index, or the vocabulary size for unseen values."""

    columns: list[str]
    vocabulary: Codebook

    def size(self, column: str) -> int:
        """Return the number of categories seen during fitting."""
        return self.vocabulary.value_counts.get(column, 0)

    def indicators(self, column: str) -> Column:
        """Build a one-hot array from ``<column>_index``; all zeros for unseen values."""
        index = col(f"{column}_index")
        size = self.size(column)
        zero = lit(0)
        left_pad = array_repeat(zero, index)
        right_pad = array_repeat(zero, size - 1 - index)
        return when(index == size, left_pad).otherwise(
            concat(left_pad, lit([1]), right_pad)
        )

    def first_slots(self) -> dict[str, int]:
        """Return each column's start offset in the concatenated one-hot vector."""
        return dict(
            zip(self.columns, accumulate(map(self.size, self.columns), initial=0))
        )

    def indicator_names(self) -> DataFrame:
        """Return each indicator's ``feature_name`` and ``slot`` in the concatenated vector."""
        offsets = [
            when(col("feature") == c, start) for c, start in self.first_slots().items()
        ]
        return self.vocabulary.entries.select(
            (coalesce(*offsets) + col("index")).alias("slot"),
            indicator_name("feature", "feature_value").alias("feature_name"),
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        defaults = {column: self.size(column) for column in self.columns}
        return self.vocabulary.encode(
            _fill_missing_categories(dataset, self.columns), "index", defaults
        )


@dataclass
class CategoryEncoder(Stage):
    """Fits a sorted vocabulary for each column. Nulls are treated as the 'missing' category."""

    columns: Sequence[str]

    def _fit(self, dataset: DataFrame) -> CategoryEncoderModel:
        values = unpivot_columns(
            _fill_missing_categories(dataset, self.columns), self.columns
        ).distinct()
        entries = with_position(values, ["column_name"], ["value"]).selectExpr(
            "column_name as feature",
            "value as feature_value",
            "cast(position as int) as index",
        )
        return CategoryEncoderModel([*self.columns], Codebook.of(entries))


def _fill_missing_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    fill_value = lit(MISSING_CATEGORY)
    return df.withColumns(
        {c: coalesce(col(c).cast("string"), fill_value) for c in columns}
    )
