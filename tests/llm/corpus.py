"""Synthetic text generators and edge-case rows that every corpus operator must handle."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import data_dir, table

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    anchor batch class_id count digest document dropped hash hex id key kind line lines listed
    n_lines root row score start words
""".split()

_SYLLABLES = "ka lo mi nu re sa ti vo wen zé ør bla".split()


def generate_words(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(generate_words(seed, num_words))


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame of ``doc_id``, ``text`` and columns with conflicting names."""
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMN_NAMES} | {
        "lang": lit(None).cast("string")
    }
    return (
        table(spark, rows, "doc_id long, text string")
        .repartition(3)
        .withColumns(extra_columns)
    )


def add_edge_case_rows(texts: dict[int, str]) -> tuple[list[tuple], dict[int, str]]:
    """Return the input plus null, empty and duplicate rows, and the expected resolved text per ID."""
    duplicate_text = generate_text(901, 40)
    edge_rows = [
        (9001, None),
        (9002, ""),
        (9003, duplicate_text),
        (9003, duplicate_text),
    ]
    edge_rows += [
        (9004, "a lesser text"),
        (9004, "the greater text"),
        (None, next(iter(texts.values()))),
    ]
    resolved_texts = {
        9001: "",
        9002: "",
        9003: duplicate_text,
        9004: "the greater text",
    }
    return [*texts.items(), *edge_rows], texts | resolved_texts


def load_sample_table(
    table_name: str, key_col: str, value_col: str, scale: str = "sf0.001"
) -> dict:
    arrow_table = pq.read_table(f"{data_dir(scale)}/{table_name}.parquet")
    return dict(
        zip(arrow_table[key_col].to_pylist(), arrow_table[value_col].to_pylist())
    )


def load_sample_texts(scale: str = "sf0.001") -> dict[int, str]:
    return load_sample_table("documents", "doc_id", "text", scale)
