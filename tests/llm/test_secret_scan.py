"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import random
import re
from statistics import NormalDist

import numpy as np
import pytest

from riskloom.llm.queries import secret_spans
from riskloom.llm.randomness import ALPHABETS, compute_fdr_cutoffs, run_randomness_tests
from riskloom.llm.secret_scan import scan_secrets
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    load_sample_texts,
    add_edge_case_rows,
)
from tests.support import (
    assert_rows_equal,
    data_dir,
    get_physical_plan,
    collect_rows,
    table,
)

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def find_expected_spans(text: str) -> list[tuple]:
    matches = [
        ("assign", m)
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 12
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def scan(spark, rows) -> dict[int, list[tuple]]:
    results = collect_rows(scan_secrets(create_documents_df(spark, rows)))
    assert len(results) == len(dict(results))
    return {
        doc_id: [tuple(span.values()) for span in spans] for doc_id, spans in results
    }


def random_token(seed: int, encoding: str, length: int) -> str:
    return "".join(random.Random(seed).choices(ALPHABETS[encoding], k=length))


def test_known_patterns_match_reference_regexes(spark):
    texts = [
        '😀é PassWord\' = "0123456789abcdef0123" and API_KEY:short',
        "token: secret: abcdefghijklmnop",
        "AKIA" + "0" * 13 + " AKIA" + "0" * 14 + " AKIA" + "1" * 16,
        "a" * 15 + " " + "a" * 16 + "\n" + "a" * 16,
        "ſecret=abcdefghijklmnop apikey=abcdefghijklmnop",
        " ".join(f"{generate_text(n, 30)} passwd={n:020d}" for n in range(3000)),
        "f" * 300_000,
    ]
    rows, resolved_texts = add_edge_case_rows(dict(enumerate(texts)))
    actual = {
        doc_id: [s for s in spans if s[0] != "random"]
        for doc_id, spans in scan(spark, rows).items()
    }
    assert actual == {
        doc_id: find_expected_spans(text) for doc_id, text in resolved_texts.items()
    }


def test_flags_random_tokens_but_not_human_written_tokens(spark):
    encodings = ["base62", "base64", "base32", "upper_hex"]
    secrets = [random_token(n, encodings[n % 4], 44) for n in range(200)]
    non_secrets = [
        "internationalisations_and_localisations",
        "AbstractSingletonProxyFactoryBeanDefinitionReader2",
        "0123456789ABCDEF0123456789ABCDEF",
        "abcdefghijklmnopqrstuvwxyz0123456789",
        "XXXXXXXXXXXXXXXXXXXXXXXXXXXXXXX7",
        "src/main/resources/templates/settings/v2",
    ]
    spans_by_doc = scan(
        spark, enumerate(f"é {token}, say" for token in secrets + non_secrets)
    )
    assert sum(spans_by_doc[n] == [("random", 2, 46)] for n in range(200)) >= 190
    assert not any(spans_by_doc[200 + n] for n in range(len(non_secrets)))


def test_random_token_inside_pattern_match_is_not_reported_twice(spark):
    text = f"token: {random_token(1, 'base62', 60)}"
    assert scan(spark, [(1, text)]) == {1: [("assign", 0, 67)]}


def test_randomness_statistics_match_reference_formulas(spark):
    token = random_token(3, "base32", 50)
    stats = run_randomness_tests(table(spark, [(token,)], "token string")).first()
    symbols = np.array([ALPHABETS["base32"].index(character) for character in token])
    centered, expected_count = symbols - 15.5, 50 / 32
    assert stats.encoding == "base32"
    squared_deviations = (np.bincount(symbols, minlength=32) - expected_count) ** 2
    assert stats.chi_squared == pytest.approx(squared_deviations.sum() / expected_count)
    assert stats.runs_z == pytest.approx(
        (np.count_nonzero(np.diff(centered > 0)) - 24.5) / 3.5
    )
    assert stats.serial_z == pytest.approx(
        centered[1:] @ centered[:-1] / np.var(range(32)) / 7
    )


def test_fdr_cutoffs_match_benjamini_hochberg_per_stratum(spark):
    strata = {
        8: [3.5, 2.4, 2.4, 1.9, 1.0] + [0.0] * 10,
        9: [1.9] * 4,
        10: [2.4] + [0.0] * 50,
    }
    rows = [
        ("hex", length_class, z)
        for length_class, z_scores in strata.items()
        for z in z_scores
    ]
    expected = {
        length_class: z
        for length_class, z_scores in strata.items()
        for rank, z in enumerate(z_scores, 1)
        if NormalDist().cdf(-z) <= 0.05 * rank / len(z_scores)
    }
    stats_df = table(spark, rows, "encoding string, length_class long, evidence double")
    assert expected == {8: 2.4, 9: 1.9}
    assert_rows_equal(
        compute_fdr_cutoffs(stats_df, 0.05).drop("encoding"), expected.items()
    )


def test_empty_input_returns_no_rows(spark):
    assert scan(spark, []) == {}


def test_sample_report_matches_reference_regexes(spark):
    expected = []
    for doc_id, text in load_sample_texts("sf0.01").items():
        spans = find_expected_spans(text)
        counts = [
            [span[0] for span in spans].count(kind)
            for kind in ("assign", "access", "hex")
        ]
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    report_df = secret_spans(spark, data_dir("sf0.01"))
    assert_rows_equal(report_df.drop("spans"), expected)
    assert "Python" not in get_physical_plan(report_df)
