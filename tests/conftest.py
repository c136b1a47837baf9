from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.sql import SparkSession

from riskloom.operators import ranking
from riskloom.session import build_session
from riskloom.storage.files import Location
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "riskloom tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a time zone with a half-hour offset and DST to expose any UTC assumptions.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure, monkeypatch) -> None:
    """Force the large-table code paths (salted joins, range-partitioned ranking) on small inputs."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(ranking, "ROWS_PER_RANGE", 15)


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture
def crash_before_publishing(monkeypatch):
    """Return a context manager that injects and expects a crash before a written version is published."""

    @contextmanager
    def simulate_crash(after_editions: int = 0) -> Iterator[None]:
        publish_counter = count()
        original_write_text = Location.write_text

        def write_or_crash(location: Location, text: str) -> None:
            is_marker = text == ""
            if is_marker and next(publish_counter) >= after_editions:
                raise OSError("made-up crash")
            original_write_text(location, text)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="made-up crash"
        ):
            patch.setattr(Location, "write_text", write_or_crash)
            yield

    return simulate_crash
