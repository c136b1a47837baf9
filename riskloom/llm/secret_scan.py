"""Detect credentials in text using known regex patterns and randomness tests."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    concat,
    inline_outer,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from riskloom.llm.randomness import (
    STRATUM_COLUMNS,
    compute_fdr_cutoffs,
    run_randomness_tests,
)
from riskloom.llm.rows import get_unique_documents
from riskloom.storage.scratch import stage


@dataclass(frozen=True)
class SecretPattern:
    """A regex for one kind of secret.

    Matches are leftmost and non-overlapping. Those whose capture ``group`` is shorter than
    ``min_length`` are dropped after matching.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


KNOWN_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", "[0-9a-f]{16,}"),
)
CANDIDATE_PATTERN = SecretPattern("random", "[A-Za-z0-9+/_-]{16,}")
_ALL_PATTERNS = (*KNOWN_PATTERNS, CANDIDATE_PATTERN)


def scan_secrets(docs: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Return the secret ``spans`` (kind, start, end) per ``doc_id``, sorted by start, then pattern.

    Offsets are zero-based code point positions with an exclusive end. All known-pattern matches
    are reported. Other long tokens are reported as ``random`` if they pass the ``randomness`` tests
    at the given false discovery rate, evaluated over all candidate tokens in the corpus.

    Texts are read once, and only matches are shuffled. Null or empty text has no spans.
    Rows with a null id are dropped, and duplicate ids resolve to the maximum text.
    Other columns are ignored.
    """
    test_results = stage(
        run_randomness_tests(_find_matches(get_unique_documents(docs))).drop("token")
    )
    cutoffs = broadcast(compute_fdr_cutoffs(test_results, false_discovery_rate))

    is_known = col("kind") != CANDIDATE_PATTERN.kind
    doc_window = Window.partitionBy("doc_id").orderBy("start", "shape")
    max_known_end = F.max(when(is_known, col("end")).otherwise(0)).over(doc_window)
    is_uncovered_random = (col("evidence") >= col("cutoff")) & (
        col("end") > max_known_end
    )
    findings = collect_list(
        when(col("reported"), struct("start", "shape", "kind", "end"))
    )
    spans = transform(
        sort_array(findings),
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return (
        test_results.join(cutoffs, STRATUM_COLUMNS, "left")
        .withColumn("reported", is_known | is_uncovered_random)
        .groupBy("doc_id")
        .agg(spans.alias("spans"))
    )


def _find_matches(docs: DataFrame) -> DataFrame:
    """Return one row per match, with ``token`` set for randomness test candidates.

    Documents with no matches get a placeholder row. ``kind`` is null for placeholders and for
    matches below the minimum length.
    """
    match_columns = {
        p.kind: regexp_extract_all("text", lit(p.pattern), 0) for p in _ALL_PATTERNS
    }
    matches = concat(
        *(
            _matches_with_relative_offsets(index, pattern)
            for index, pattern in enumerate(_ALL_PATTERNS)
        )
    )
    end = F.sum("step").over(Window.partitionBy("doc_id", "shape").orderBy("number"))
    return (
        docs.withColumns(match_columns)
        .select("doc_id", inline_outer(matches))
        .withColumn("end", end)
        .withColumn("start", col("end") - length("match"))
        .withColumn("token", when(col("kind") == CANDIDATE_PATTERN.kind, col("match")))
        .select("doc_id", "shape", "kind", "start", "end", "token")
    )


def _matches_with_relative_offsets(
    pattern_index: int, secret_pattern: SecretPattern
) -> Column:
    """Return a pattern's matches, each with its end offset relative to the previous match's end.

    Spark does not expose match offsets, but splitting on the same regex gives the gaps between
    matches.
    """
    matches = col(secret_pattern.kind)
    gaps = F.slice(split("text", secret_pattern.pattern), 1, size(matches))

    def build_match_struct(pair: Column, match_index: Column) -> Column:
        value = regexp_extract(
            pair["match"], secret_pattern.pattern, secret_pattern.group
        )
        return struct(
            lit(pattern_index).alias("shape"),
            when(length(value) >= secret_pattern.min_length, secret_pattern.kind).alias(
                "kind"
            ),
            match_index.alias("number"),
            pair["match"].alias("match"),
            (length(pair["gap"]) + length(pair["match"])).alias("step"),
        )

    match_structs = transform(
        arrays_zip(matches.alias("match"), gaps.alias("gap")), build_match_struct
    )
    return when(size(matches) > 0, match_structs).otherwise(array())
