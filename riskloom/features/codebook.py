"""Lookup table that maps feature values to their fitted encodings."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from riskloom.operators.joins import lookup_join, estimate_size_bytes
from riskloom.storage.scratch import materialize


@dataclass
class Codebook:
    """A lookup table keyed by ``feature`` and ``feature_value``, with per-feature size statistics.

    It stays distributed because the cardinality of features such as account id grows with the data.
    """

    entries: DataFrame
    value_counts: dict[str, int]
    byte_counts: dict[str, int]

    @classmethod
    def of(cls, entries: DataFrame) -> "Codebook":
        entries = materialize(entries)
        stats = (
            entries.groupBy("feature")
            .agg(F.count("*"), estimate_size_bytes(entries))
            .collect()
        )
        return cls(
            entries,
            value_counts={feature: count for feature, count, _ in stats},
            byte_counts={feature: size_bytes for feature, _, size_bytes in stats},
        )

    def encode(
        self, df: DataFrame, code_col: str, defaults: dict[str, float]
    ) -> DataFrame:
        """Add ``<feature>_<code_col>`` columns by looking up ``code_col`` in the entries.

        ``defaults`` maps each feature to encode to its fallback code for null and unseen values.
        """
        # Join the largest lookup first so that hot key detection does not recompute other joins.
        for feature in sorted(
            defaults, key=lambda name: -self.byte_counts.get(name, 0)
        ):
            lookup_df = self.entries.filter(col("feature") == feature).select(
                "feature_value", code_col
            )
            keyed_df = df.withColumn("_value", col(feature).cast("string"))
            size_bytes = self.byte_counts.get(feature, 0)
            df = (
                lookup_join(
                    keyed_df, lookup_df.toDF("_value", "_code"), "_value", size_bytes
                )
                .withColumn(
                    f"{feature}_{code_col}", coalesce("_code", lit(defaults[feature]))
                )
                .drop("_value", "_code")
            )
        return df
