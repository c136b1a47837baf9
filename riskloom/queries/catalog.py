"""Catalog for looking up built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskloom.queries import (
    accounts,
    evaluation,
    exports,
    features,
    feeds,
    labels,
    profile,
    scoring,
    streams,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return the query modules' public functions by name, from ingestion through to serving."""
    preparation_modules = (exports, feeds, profile, accounts, labels, features)
    return {
        name: function
        for module in (*preparation_modules, training, evaluation, scoring, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
