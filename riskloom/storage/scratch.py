"""Store intermediate results in a shared directory so that they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from riskloom.storage.files import Location

_CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_setup_lock = threading.Lock()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which Spark then also checkpoints into.

    Where it is unset, a local session gets a temporary folder that lasts as long as the process.
    A cluster does not, because executors could not see that folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        configured = spark.conf.get(_CHECKPOINT_DIR_CONF, None)
        current = sc.getCheckpointDir()
        if current is None or (configured and urlparse(configured).path not in current):
            sc.setCheckpointDir(configured or _create_temp_dir(sc.master))
        return configured or sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame so that downstream steps can reuse it without recomputation."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the block, and unpersist it on exit."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def stage(df: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize a DataFrame as Parquet so that readers can prune columns and partitions.

    The copy can be as large as the input, so it is deleted when the application exits.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "stage")
    df.write.partitionBy(*partition_by).parquet(path)
    Location(spark, path).remove_at_exit()
    return spark.read.schema(df.schema).parquet(path)


def _create_temp_dir(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="riskloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
