"""Base classes for defining ``pyspark.ml`` stages as dataclasses."""

import json
import logging
import time
from dataclasses import fields, is_dataclass
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession

from riskloom.storage.files import Location
from riskloom.storage.scratch import scratch_path

logger = logging.getLogger(__name__)


class Stage(Estimator):
    """An estimator configured through its dataclass fields."""

    def __post_init__(self):
        super().__init__()


class FittedStage(Model, MLReadable, MLWritable):
    """A model with all fitted state in dataclass fields. It can be saved alone or in a pipeline.

    DataFrame fields are written as Parquet, so they can be of any size. Nested dataclasses are
    saved recursively. All other fields must be JSON-serialisable.
    """

    def __post_init__(self):
        super().__init__()

    def write(self) -> MLWriter:
        return _DataclassModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _DataclassModelReader(cls)


def fit_and_save(estimator: Estimator, df: DataFrame, path: str | None = None) -> Model:
    """Fit an estimator and save the model to a new ``path`` (default: shared scratch storage)."""
    model = estimator.fit(df)
    path = path or scratch_path(df.sparkSession, type(model).__name__)
    model.save(path)
    logger.info("saved the fitted %s to %s", type(model).__name__, path)
    return model


class _DataclassModelWriter(MLWriter):
    def __init__(self, stage: FittedStage):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        stage_type = type(self.stage)
        # Every key except "state" is standard stage metadata that PipelineModel expects.
        metadata = {
            "class": f"{stage_type.__module__}.{stage_type.__name__}",
            "uid": self.stage.uid,
            "timestamp": int(time.time() * 1000),
            "sparkVersion": self.sparkSession.version,
            "paramMap": {},
            "state": _save_fields(self.stage, path),
        }
        _metadata_file(self.sparkSession, path).write_text(json.dumps(metadata))


class _DataclassModelReader(MLReader):
    def __init__(self, stage_type: type[FittedStage]):
        super().__init__()
        self.stage_type = stage_type

    def load(self, path: str) -> FittedStage:
        metadata = json.loads(_metadata_file(self.sparkSession, path).read_text())
        return _load_fields(self.sparkSession, self.stage_type, metadata["state"], path)


def _metadata_file(spark: SparkSession, path: str) -> Location:
    return Location(spark, f"{path}/metadata/part-00000.txt")


def _save_fields(instance: Any, path: str) -> dict[str, Any]:
    state = {}
    for field in fields(instance):
        value = getattr(instance, field.name)
        if field.type is DataFrame:
            value.write.parquet(f"{path}/{field.name}")
            value = value.schema.toDDL()
        elif is_dataclass(field.type):
            value = _save_fields(value, f"{path}/{field.name}")
        state[field.name] = value
    return state


def _load_fields(
    spark: SparkSession, data_type: type, state: dict[str, Any], path: str
) -> Any:
    values = {}
    for field in fields(data_type):
        value = state[field.name]
        if field.type is DataFrame:
            value = spark.read.schema(value).parquet(f"{path}/{field.name}")
        elif is_dataclass(field.type):
            value = _load_fields(spark, field.type, value, f"{path}/{field.name}")
        values[field.name] = value
    return data_type(**values)
