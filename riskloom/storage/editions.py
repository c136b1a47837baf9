"""Versioned output directories with atomic commits.

Spark's overwrite mode deletes a directory before writing, so a failed rerun leaves no output and a
mistyped path destroys data. Instead, every run writes a new version, an *edition*, to a numbered
subdirectory and then adds a commit marker. Readers only see committed editions. A directory
supports one writer at a time. For external readers, the ``_LATEST`` file names the last committed
edition.
"""

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.errors import DataNotFoundError
from riskloom.storage.files import Location

_VERSION_PREFIX = "edition-"
_COMMIT_MARKER = "_COMPLETE"
_LATEST_POINTER = "_LATEST"


@dataclass(frozen=True, order=True)
class Edition:
    """One version of an output. The tag is a writer-defined label for its contents."""

    number: int
    tag: str
    path: str

    @classmethod
    def at(cls, path: str) -> "Edition":
        number, _, tag = (
            posixpath.basename(path).removeprefix(_VERSION_PREFIX).partition("-")
        )
        return cls(int(number), tag, path)


@dataclass(frozen=True)
class VersionedFolder:
    """A directory of editions, created on first write."""

    spark: SparkSession
    path: str
    _own_editions: list[Edition] = field(
        default_factory=list, init=False, compare=False
    )

    def editions(self) -> list[Edition]:
        """List the committed editions, oldest first."""
        markers = Location(
            self.spark, f"{self.path}/{_VERSION_PREFIX}[0-9]*/{_COMMIT_MARKER}"
        ).matches()
        return sorted(Edition.at(posixpath.dirname(marker)) for marker in markers)

    def current(self) -> str:
        """Return the path of the latest committed edition."""
        editions = self.editions()
        if not editions:
            raise DataNotFoundError(f"nothing has been written to {self.path} yet")
        return editions[-1].path

    def read(
        self, editions: list[Edition], schema: StructType | str, subdir: str = ""
    ) -> DataFrame:
        """Read the given Parquet editions, or only the ``subdir`` subdirectory of each."""
        if not editions:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(
            *(f"{e.path}/{subdir}" for e in editions)
        )

    @contextmanager
    def new_edition(self, tag: str = "") -> Iterator[str]:
        """Yield the path of a new edition, and commit it if the block exits without an error."""
        existing_paths = Location(
            self.spark, f"{self.path}/{_VERSION_PREFIX}[0-9]*"
        ).matches()
        number = (
            max((Edition.at(path).number for path in existing_paths), default=0) + 1
        )
        path = f"{self.path}/{_VERSION_PREFIX}{number:06d}" + (f"-{tag}" if tag else "")
        yield path
        Location(self.spark, f"{path}/{_COMMIT_MARKER}").write_text("")
        pointer = Location(self.spark, f"{self.path}/{_LATEST_POINTER}")
        pointer.write_bytes(posixpath.basename(path).encode(), replace=True)
        self._own_editions.append(Edition(number, tag, path))

    def discard_own_editions(self, before: int) -> None:
        """Delete editions numbered below ``before``, but only those written by this instance."""
        while self._own_editions and self._own_editions[0].number < before:
            Location(self.spark, self._own_editions.pop(0).path).remove()


def resolve_path(spark: SparkSession, path: str) -> str:
    """Return the path of the latest committed edition, or ``path`` itself if it has none."""
    editions = VersionedFolder(spark, path).editions()
    return editions[-1].path if editions else path


def publish_table(df: DataFrame, output_dir: str) -> DataFrame:
    """Write a DataFrame as the next Parquet edition of ``output_dir`` and read it back."""
    spark = df.sparkSession
    with VersionedFolder(spark, output_dir).new_edition() as path:
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
