"""Set up executor Python workers to run this package's functions."""

import io
import threading
import uuid
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import riskloom
from riskloom.storage.files import Location
from riskloom.storage.scratch import scratch_path

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_initialized_contexts = weakref.WeakSet()
_init_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Distribute this package to Python workers and set the Arrow batch size limit if unset."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, _BATCH_BYTES)
    with _init_lock:
        _distribute_package(spark)


def _distribute_package(spark: SparkSession) -> None:
    package_dir = Path(riskloom.__file__).parent
    # If the package is not a directory, it was imported from an archive Spark already distributes.
    if spark.sparkContext in _initialized_contexts or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    staging_dir = scratch_path(spark, "code")
    zip_path = f"{staging_dir}/riskloom-{uuid.uuid4().hex}.zip"
    Location(spark, zip_path).write_bytes(zip_buffer.getvalue())
    Location(spark, staging_dir).remove_at_exit()
    spark.sparkContext.addPyFile(zip_path)
    _initialized_contexts.add(spark.sparkContext)
