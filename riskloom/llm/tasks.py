"""Helpers for running Arrow functions on executors over small slices of rows."""

import re
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from riskloom.workers import prepare_workers

SLICE_SIZE = 1 << 20

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Prepare the workers to run this package's code, then apply ``func`` with ``mapInArrow``."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def make_arrow_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to a text or array column one slice at a time."""
    prepare_workers(spark)

    def apply_in_slices(values: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(values[rows]) for rows in slices(values)])

    # Mark as nondeterministic so Catalyst does not duplicate an expensive call across filters
    # or projections.
    return arrow_udf(apply_in_slices, return_type).asNondeterministic()


def slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Split rows into slices whose total text or array length exceeds ``size`` by at most a row."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    lengths = lengths.fill_null(0).to_numpy()
    slice_ids = (np.cumsum(lengths) - lengths) // size
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(values)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def to_local_path(uri: str) -> str | None:
    """Convert a Hadoop path to a local path, or return None if it is in HDFS or an object store."""
    path = re.sub("^file:(//)?", "", uri)
    return path if path.startswith("/") else None


def utf8_values(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return [value or b"" for value in texts.cast(pa.large_binary()).to_pylist()]
