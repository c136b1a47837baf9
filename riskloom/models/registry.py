"""File-based registry of trained models and their metrics, versions and stages."""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.errors import ModelNotFoundError
from riskloom.models.fitting import with_probability
from riskloom.models.linear import PRODUCTION, LinearModel, get_latest_version
from riskloom.operators.reshape import create_literal_df
from riskloom.sources.tables import read_table, table_path
from riskloom.storage.editions import VersionedFolder
from riskloom.storage.files import Location
from riskloom.storage.keyed_table import KeyedTable

logger = logging.getLogger(__name__)

_METRICS_SCHEMA = "run_id string, metric string, experiment string, model_name string, metric_value double"
_VERSIONS_SCHEMA = "version_no bigint, run_id string, model_stage string"


@dataclass(frozen=True)
class TrainedModel:
    """A fitted classifier and its preprocessing, versioned by training run ID."""

    version: str
    stages: PipelineModel

    def score(self, features: DataFrame) -> DataFrame:
        """Add ``risk_probability`` to a DataFrame of model features."""
        return with_probability(self.stages, features, "risk_probability")


class ModelRegistry:
    """Stores models under ``models/<run id>``, alongside the ``metrics`` and ``versions`` tables."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.metrics = self._table("metrics", _METRICS_SCHEMA, ["run_id", "metric"])
        self.versions = self._table("versions", _VERSIONS_SCHEMA, ["version_no"])

    def save(self, model: PipelineModel) -> TrainedModel:
        """Save a model under a new run ID."""
        run_id = uuid.uuid4().hex
        model.save(self._model_path(run_id))
        return TrainedModel(run_id, model)

    def record_metrics(self, runs: DataFrame, metric_cols: Sequence[str]) -> None:
        """Upsert metrics from a DataFrame with ``run_id``, ``experiment`` and ``model_name``.

        Recording a run again overwrites its values for these metrics. Other runs are unaffected.
        """
        id_cols = ["run_id", "experiment", "model_name"]
        self.metrics.upsert(
            runs.unpivot(id_cols, list(metric_cols), "metric", "metric_value")
        )

    def register(self, run_id: str, stage: str = PRODUCTION) -> int:
        """Register a saved run as the next version in the given stage, and return its number."""
        self._require_saved(run_id)
        version_no = (self.versions.read().agg(F.max("version_no")).first()[0] or 0) + 1
        version_df = create_literal_df(
            self.spark, [(version_no, run_id, stage)], _VERSIONS_SCHEMA
        )
        self.versions.upsert(version_df)
        logger.info("run %s is in %s as version %d", run_id, stage, version_no)
        return version_no

    def load(self, stage: str = PRODUCTION) -> TrainedModel:
        """Load the latest model in a stage. Raises ``ModelNotFoundError`` if the stage is empty."""
        return self.load_run(get_latest_version(self.versions.read(), stage).run_id)

    def load_run(self, run_id: str) -> TrainedModel:
        """Load a model by run ID, whether or not it is registered in a stage."""
        self._require_saved(run_id)
        return TrainedModel(run_id, PipelineModel.load(self._model_path(run_id)))

    def _require_saved(self, run_id: str) -> None:
        if not Location(self.spark, self._model_path(run_id)).exists():
            raise ModelNotFoundError(f"no run {run_id} is saved in {self.path}")

    def _model_path(self, run_id: str) -> str:
        return f"{self.path}/models/{run_id}"

    def _table(self, name: str, schema: str, keys: Sequence[str]) -> KeyedTable:
        return KeyedTable(
            VersionedFolder(self.spark, f"{self.path}/{name}"), schema, keys
        )


def load_model(
    spark: SparkSession, path: str, stage: str = PRODUCTION
) -> LinearModel | TrainedModel:
    """Load the latest model in a stage from a directory of linear model tables or a registry."""
    if not Location(spark, table_path(path, "model_terms")).exists():
        return ModelRegistry(spark, path).load(stage)
    versions, terms = (
        read_table(spark, path, name) for name in ("model_versions", "model_terms")
    )
    return LinearModel.load(versions, terms, stage)


def load_linear_model(
    spark: SparkSession, path: str, stage: str = PRODUCTION
) -> LinearModel:
    """Like :func:`load_model`, for jobs that inspect coefficients. The model must be logistic."""
    model = load_model(spark, path, stage)
    if isinstance(model, TrainedModel):
        return LinearModel.from_trained(model.version, model.stages)
    return model
