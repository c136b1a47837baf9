"""A merge-on-read table with one row per key, stored as plain Parquet."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, lit, row_number
from pyspark.sql.types import StructType

from riskloom.storage.editions import Edition, VersionedFolder

_SNAPSHOT = "whole"
_DELTA = "changes"


@dataclass(frozen=True)
class KeyedTable:
    """A table that writes upserts as deltas and reads the latest row for each key.

    Upserts are idempotent, so retries are safe. Every ``max_changes`` upserts the table is
    compacted into a snapshot, so a read never merges more editions than that.
    ``merge``, if given, combines all rows for a key into one instead of taking the latest.
    """

    folder: VersionedFolder
    schema: StructType | str
    keys: Sequence[str]
    max_changes: int = 20
    merge: Callable[[DataFrame], DataFrame] | None = None

    def upsert(self, updates_df: DataFrame) -> None:
        """Insert new keys and update existing ones. Keys must be unique in ``updates_df``."""
        with self.folder.new_edition(_DELTA) as path:
            updates_df.write.parquet(path)
        live_editions = self._live_editions()
        if len(live_editions) > self.max_changes:
            with self.folder.new_edition(_SNAPSHOT) as path:
                self.read().write.parquet(path)
            # Retain the editions just compacted, as a reader may still be using them.
            self.folder.discard_own_editions(before=live_editions[0].number)

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if nothing has been written yet."""
        editions = self._live_editions()
        if len(editions) <= 1:
            return self.folder.read(editions, self.schema)
        if self.merge:
            return self.merge(self.folder.read(editions, self.schema))
        edition_dfs = [
            self.folder.read([edition], self.schema).withColumn(
                "_edition", lit(edition.number)
            )
            for edition in editions
        ]
        dedup_window = Window.partitionBy(*self.keys).orderBy(desc("_edition"))
        return (
            reduce(DataFrame.unionByName, edition_dfs)
            .withColumn("_age", row_number().over(dedup_window))
            .filter("_age = 1")
            .drop("_edition", "_age")
        )

    def _live_editions(self) -> list[Edition]:
        editions = self.folder.editions()
        last_snapshot_number = max(
            (e.number for e in editions if e.tag == _SNAPSHOT), default=0
        )
        return [
            edition for edition in editions if edition.number >= last_snapshot_number
        ]
