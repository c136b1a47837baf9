"""Distinguish random tokens from human-written text using only column expressions.

Each token is tested over its encoding's alphabet with a chi-squared uniformity test, a runs test
on the two halves of the alphabet, and a lag-1 serial correlation test. These tests have low power
on short tokens, so the null hypothesis is reversed to "this is human-written text", under which
the combined statistic grows with token length. The Benjamini-Hochberg procedure is applied to its
p-values, stratified by encoding and length class.
"""

import math
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    cbrt,
    col,
    create_map,
    desc,
    exp,
    floor,
    greatest,
    instr,
    least,
    lit,
    log2,
    replace,
    size,
    split,
    sqrt,
    transform,
    try_element_at,
    when,
    zip_with,
)

# The alphabets of common encodings, smallest first.
ALPHABETS = {
    "decimal": digits,
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "_-",
}
STRATUM_COLUMNS = ["encoding", "length_class"]

_PLAIN_WORDS_PATTERN = "^(?:[A-Z]?[a-z_/+-]*|[A-Z_/+-]*)$"
# Index of coincidence for prose: the probability that two letters are identical.
_PROSE_COINCIDENCE = 0.06
# Correlation between the runs and serial statistics for uniformly distributed symbols.
_RUNS_SERIAL_CORRELATION = -0.75
# Critical z-score above which a single test rejects randomness (significance level 0.001).
_REJECTION_Z_SCORE = 3.3
_MAX_EVIDENCE, _EVIDENCE_STEPS = 10, 50


def infer_encoding(token: Column) -> Column:
    """Return the matching encoding with the smallest alphabet; null for plain words or no match."""
    encoding = when(token.rlike(_PLAIN_WORDS_PATTERN), lit(None))
    for name, alphabet in ALPHABETS.items():
        encoding = encoding.when(token.rlike(f"^[{alphabet}]+$"), name)
    return encoding


def run_randomness_tests(tokens: DataFrame) -> DataFrame:
    """Test each ``token`` of two or more characters. Test results are null if no encoding matches.

    Adds ``encoding``, ``length_class``, ``chi_squared``, ``runs_z``, ``serial_z`` and ``evidence``.
    Evidence is the token's randomness z-score relative to human-written text of the same length,
    rounded down to a fixed step size. It is 0 if any single test rejects randomness.
    """
    token, symbols = col("token"), col("symbols")
    length = F.length(token).cast("double")
    alphabet_size = F.length("alphabet").cast("double")
    alphabets = create_map(
        *(lit(text) for entry in ALPHABETS.items() for text in entry)
    )

    def to_centred_index(character: Column) -> Column:
        return instr("alphabet", character) - (alphabet_size + 1) / 2

    def squared_count(character: Column) -> Column:
        return (length - F.length(replace(token, character))) ** 2

    def sum_adjacent_pairs(pair_fn) -> Column:
        n_pairs = size(symbols) - 1
        return _total(
            zip_with(
                F.slice(symbols, 1, n_pairs), F.slice(symbols, 2, n_pairs), pair_fn
            )
        )

    sign_changes = sum_adjacent_pairs(lambda a, b: (a * b < 0).cast("double"))
    covariance = sum_adjacent_pairs(lambda a, b: a * b)
    sum_squared_counts = _total(transform(split("alphabet", ""), squared_count))
    return (
        tokens.withColumn("encoding", infer_encoding(token))
        .withColumn("alphabet", try_element_at(alphabets, col("encoding")))
        .withColumn("symbols", transform(split(token, ""), to_centred_index))
        .withColumns(
            {
                "length_class": floor(2 * log2(length)),
                "chi_squared": sum_squared_counts * alphabet_size / length - length,
                "runs_z": (2 * sign_changes - (length - 1)) / sqrt(length - 1),
                "serial_z": covariance * 12 / (alphabet_size**2 - 1) / sqrt(length - 1),
            }
        )
        .withColumn(
            "evidence",
            when(alphabet_size.isNotNull(), _evidence(length, alphabet_size)),
        )
        .drop("alphabet", "symbols")
    )


def compute_fdr_cutoffs(
    test_results: DataFrame, false_discovery_rate: float
) -> DataFrame:
    """Return each stratum's ``cutoff``: the minimum evidence significant under Benjamini-Hochberg.

    Evidence is quantised, so the tokens aggregate to a fixed-size histogram. The result has at
    most one row per combination of the 9 encodings and 62 length classes.
    """
    stratum_window = Window.partitionBy(*STRATUM_COLUMNS)
    rank = F.sum("count").over(stratum_window.orderBy(desc("evidence")))
    max_p_value = false_discovery_rate * rank / F.sum("count").over(stratum_window)
    return (
        test_results.filter(col("encoding").isNotNull())
        .groupBy(*STRATUM_COLUMNS, "evidence")
        .count()
        .withColumn("accepted", _normal_tail(col("evidence")) <= max_p_value)
        .filter("accepted AND evidence > 0")
        .groupBy(*STRATUM_COLUMNS)
        .agg(F.min("evidence").alias("cutoff"))
    )


def _evidence(length: Column, alphabet_size: Column) -> Column:
    chi_squared = col("chi_squared")
    runs_z = col("runs_z")
    serial_z = col("serial_z")
    rho = _RUNS_SERIAL_CORRELATION
    combined = chi_squared + (
        runs_z**2 - 2 * rho * runs_z * serial_z + serial_z**2
    ) / (1 - rho**2)
    # Assume human-written text repeats symbols at the rate of prose, or at least as often as
    # if it used only half the alphabet.
    noncentrality = length * greatest(alphabet_size * _PROSE_COINCIDENCE - 1, lit(1.0))
    evidence = least(
        -_chi_squared_z(combined, alphabet_size + 1, noncentrality), lit(_MAX_EVIDENCE)
    )
    max_abs_z = greatest(
        *map(
            F.abs,
            (_chi_squared_z(chi_squared, alphabet_size - 1, lit(0)), runs_z, serial_z),
        )
    )
    quantised = floor(greatest(evidence, lit(0)) * _EVIDENCE_STEPS) / _EVIDENCE_STEPS
    return when(max_abs_z <= _REJECTION_Z_SCORE, quantised).otherwise(0.0)


def _chi_squared_z(value: Column, dof: Column, noncentrality: Column) -> Column:
    """Approximate the z-score of a noncentral chi-squared value (Patnaik, then Wilson-Hilferty)."""
    variance = 2 * (dof + 2 * noncentrality) / (9 * (dof + noncentrality) ** 2)
    return (cbrt(value / (dof + noncentrality)) - 1 + variance) / sqrt(variance)


def _normal_tail(z: Column) -> Column:
    """Approximate P(Z > z) for ``z`` >= 0, within 0.3% relative error (Borjesson and Sundberg)."""
    density = exp(-z * z / 2) / math.sqrt(2 * math.pi)
    return density / (0.661 * z + 0.339 * sqrt(z * z + 5.51))


def _total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
