"""Calendar feature extraction as a pipeline stage, so it is saved and served with the model."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskloom.features.stages import FittedStage
from riskloom.functions.times import parse_time
from riskloom.operators.cleaning import require_columns
from riskloom.operators.customers import extract_calendar_parts


@dataclass
class TemporalFeatures(FittedStage):
    """Adds UTC calendar features from a timestamp or string column; null if parsing fails."""

    column: str = "start_time"

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ts = col(self.column)
        is_string = (self.column, "string") in require_columns(
            dataset, [self.column]
        ).dtypes
        return dataset.withColumns(
            extract_calendar_parts(parse_time(ts) if is_string else ts)
        )
