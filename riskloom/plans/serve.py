"""The batch serving job, and the end-to-end pipeline from CSV exports to scored responses."""

import logging

from pyspark.sql import DataFrame

from riskloom.errors import NotTrainableError
from riskloom.models.linear import PRODUCTION
from riskloom.models.registry import ModelRegistry, load_model
from riskloom.models.scoring import (
    REJECTION_COLUMNS,
    RESPONSE_COLUMNS,
    score_request_batch,
)
from riskloom.operators.labels import RiskRule
from riskloom.plans.explore import explore_exports
from riskloom.plans.train import Experiment, train_and_compare
from riskloom.session import release_memory
from riskloom.storage.editions import VersionedFolder
from riskloom.storage.screened_table import ValidatedTable, create_quarantine_writer

logger = logging.getLogger(__name__)


def serve_batch(
    requests: DataFrame,
    model_store: str,
    output: str,
    histories: DataFrame | None = None,
) -> ValidatedTable:
    """Write a response for every valid request, and quarantine invalid ones with a reason.

    The production model is loaded once, before any request is read.
    """
    spark = requests.sparkSession
    model = load_model(spark, model_store)
    responses = score_request_batch(requests, model, histories)
    with VersionedFolder(spark, output).new_edition() as path:
        create_quarantine_writer(responses).save(path)
    logger.info("wrote the answers of model %s to %s", model.version, path)
    return ValidatedTable(
        spark, path, responses.schema, RESPONSE_COLUMNS, REJECTION_COLUMNS
    )


def retrain_and_serve(
    lines: DataFrame,
    requests: DataFrame,
    output: str,
    rule: RiskRule,
    experiment: Experiment = Experiment(),
) -> ValidatedTable:
    """Explore exports, train on the written files, promote the best model and score requests.

    Each step reads only what the previous step wrote under ``output``, as separate jobs would.
    """
    exploration = explore_exports(lines, f"{output}/exploration")
    release_memory(lines.sparkSession)
    registry = ModelRegistry(lines.sparkSession, f"{output}/registry")
    comparison = train_and_compare(
        exploration.transactions(), registry, rule, experiment, exploration.accounts()
    )
    if comparison.best_run_id is None:
        raise NotTrainableError("cannot serve: no candidate has a test ROC AUC above 0")
    registry.register(comparison.best_run_id, PRODUCTION)
    release_memory(lines.sparkSession)
    return serve_batch(requests, registry.path, f"{output}/answers")
