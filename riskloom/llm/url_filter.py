"""URL filtering with allow/block rules, falling back to a character n-gram model.

Parsing, rules and scoring are column expressions, so classifying a table takes one pass over its
URLs with no shuffle. A null URL, or one without ``://``, has an empty host and path and is scored
by the model like any other. Rows are classified independently, so ids may be null or duplicated.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    get,
    greatest,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sqrt,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from riskloom.functions.numbers import double_array_lit
from riskloom.functions.risk import logistic
from riskloom.llm.rows import text_or_empty
from riskloom.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"
NGRAM_SIZES = (3, 4, 5)

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression on a URL's L2-normalized, hashed n-gram features."""

    weights: Sequence[float]
    intercept: float

    def block_probability(self, host: Column, path: Column) -> Column:
        def log_odds(weights: Column, indices: Column) -> Column:
            total = aggregate(
                indices, lit(0.0), lambda acc, idx: acc + get(weights, idx)
            )
            return self.intercept + total / sqrt(greatest(F.size(indices), lit(1)))

        # Pass both arrays as lambda arguments so they are evaluated once, not once per feature.
        arguments = double_array_lit(self.weights), _hash_ngram_features(
            host, path, len(self.weights)
        )
        return logistic(zip_with(*map(array, arguments), log_odds)[0])


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add or replace the ``host``, ``path``, ``rule`` and ``verdict`` columns for each ``url``.

    The longest matching rule applies, with ties going to the first listed. If no rule matches,
    ``rule`` and ``verdict`` are null. Only A to Z are lower-cased in the host, which keeps its
    port.
    """
    host, path = _extract_host_and_path(text_or_empty("url"))
    matched_rule = coalesce(
        *(
            when(rule.fits(col("host"), col("path")), lit([rule.name, rule.verdict]))
            for rule in sorted(rules, key=lambda rule: -len(rule.name))
        ),
        lit(None).cast("array<string>"),
    )
    parsed = pages.withColumns({"host": host, "path": path})
    return parsed.withColumns({"rule": matched_rule[0], "verdict": matched_rule[1]})


def fit_url_model(
    labelled: DataFrame,
    num_features: int = 1 << 15,
    reg_param: float = 1e-4,
    max_rows: int = 10_000,
) -> UrlModel:
    """Train on a table of ``url`` and ``verdict``, ignoring rows not labelled allow or block.

    Examples are deduplicated by host, path and verdict, then sampled by hash down to ``max_rows``.
    If either class is missing, the model predicts a constant, which blocks only if all examples
    are blocked.
    """
    host, path = _extract_host_and_path(text_or_empty("url"))
    label = (col("verdict") == BLOCK).cast("double")
    examples = materialize(
        labelled.filter(col("verdict").isin(ALLOW, BLOCK))
        .select(host.alias("host"), path.alias("path"), label.alias("label"))
        .distinct()
        .orderBy(xxhash64("host", "path", "label"))
        .limit(max_rows)
    ).withColumn(
        "slots",
        _hash_ngram_features(col("host"), col("path"), num_features).cast(
            "array<string>"
        ),
    )
    num_blocked, num_allowed, num_with_ngrams = examples.agg(
        *(
            count_if(expr(cond))
            for cond in ("label = 1", "label = 0", "size(slots) > 0")
        )
    ).first()
    if not (num_blocked and num_allowed and num_with_ngrams):
        return UrlModel([0.0], math.log((num_blocked + 1) / (num_allowed + 1)))

    vectorizer = CountVectorizer(
        inputCol="slots", outputCol="present", vocabSize=num_features
    ).fit(examples)
    normalizer = Normalizer(inputCol="present", outputCol="features")
    estimator = LogisticRegression(regParam=reg_param, standardization=False)
    model = estimator.fit(normalizer.transform(vectorizer.transform(examples)))
    weights = dict(
        zip(map(int, vectorizer.vocabulary), model.coefficients.toArray().tolist())
    )
    return UrlModel(
        [weights.get(idx, 0.0) for idx in range(num_features)], model.intercept
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Run :func:`apply_rules` and add ``block_probability``, which decides unmatched URLs."""
    scored = apply_rules(pages, rules).withColumn(
        "block_probability", model.block_probability(col("host"), col("path"))
    )
    predicted = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    return scored.withColumn("verdict", coalesce("verdict", predicted))


def _extract_host_and_path(url: Column) -> tuple[Column, Column]:
    host = regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)
    lowercase_host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return lowercase_host, regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)


def _hash_ngram_features(host: Column, path: Column, num_features: int) -> Column:
    """Return the distinct feature indices of all n-grams.

    Host and path are hashed separately, each padded with start and end markers.
    """

    def hash_ngrams(field: str, text: Column, size: int) -> Column:
        # A lookahead extracts overlapping n-grams in one scan; substring would rescan for each.
        padded = concat(lit("^"), text, lit("$"))
        ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{size}}}))."), 1)
        return transform(
            ngrams, lambda ngram: pmod(F.hash(lit(field), ngram), lit(num_features))
        )

    fields = {"host": host, "path": path}
    return array_distinct(
        concat(
            *(
                hash_ngrams(name, text, n)
                for name, text in fields.items()
                for n in NGRAM_SIZES
            )
        )
    )
