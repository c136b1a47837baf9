import pytest

from riskloom.llm.queries import URL_RULES, url_verdicts
from riskloom.llm.url_filter import UrlModel, apply_rules, fit_url_model, classify_urls
from tests.llm.corpus import load_sample_table, generate_words
from tests.support import (
    assert_rows_equal,
    collect_column,
    data_dir,
    get_physical_plan,
    collect_rows,
    table,
)

CASES = [
    (
        "http://A.Example.ORG/es/1?x#y",
        "a.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    ("https://example.org/en/17", "example.org", "/en/17", "example.org/en/1", "block"),
    ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("https://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("ftp://com/fr/a://b", "com", "/fr/a://b", "com/fr/", "allow"),
    ("http://É.com/de/\n1#", "É.com", "/de/\n1", "com/de/", "block"),
    ("http://example.org?next=/es/", "example.org", "", None, None),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, None),
    ("example.org/es/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
    (None, "", "", None, None),
]


def generate_urls(seed: int, num_urls: int) -> list[tuple[str, str]]:
    """Generate labeled URLs, marking those with a casino host or a jackpot path as blocked."""
    templates = [
        ("http://{}.example.net/news/{}", "allow"),
        ("http://{}-casino.example.net/news/{}", "block"),
        ("http://{}.example.net/help/{}", "allow"),
        ("http://{}.example.net/jackpot/{}", "block"),
    ]
    subdomains = enumerate(generate_words(seed, num_urls))
    return [
        (templates[n % 4][0].format(subdomain, n), templates[n % 4][1])
        for n, subdomain in subdomains
    ]


def test_longest_matching_rule_takes_precedence(spark):
    pages_df = table(
        spark, [(case[0], 1, 2) for case in CASES], "url string, host int, verdict int"
    )
    assert_rows_equal(
        apply_rules(pages_df, URL_RULES)["url", "host", "path", "rule", "verdict"],
        CASES,
    )


def test_falls_back_to_model_only_when_no_rule_matches(spark):
    pages_df = table(spark, [case[:1] for case in CASES], "url string")
    classified_df = classify_urls(pages_df, URL_RULES, UrlModel([0.0], intercept=3.0))
    assert_rows_equal(
        classified_df["url", "verdict"],
        [(case[0], case[4] or "block") for case in CASES],
    )


def test_model_classifies_held_out_and_long_urls(spark):
    training_rows = [
        *generate_urls(1, 400),
        (None, "allow"),
        ("http://unlabelled.example/", None),
    ]
    model = fit_url_model(table(spark, training_rows, "url string, verdict string"))
    held_out_rows = [
        *generate_urls(2, 200),
        ("http://a.example.net" + "/jackpot" * 20_000, "block"),
    ]
    classified_df = classify_urls(
        table(spark, held_out_rows, "url string, truth string"), [], model
    )
    assert collect_column(classified_df, "verdict") == collect_column(
        classified_df, "truth"
    )


@pytest.mark.parametrize(
    ("labelled", "verdict"),
    [
        ([], "allow"),
        ([("http://a/", "block")], "block"),
        ([("", "block"), ("x", "allow")], "allow"),
    ],
)
def test_insufficient_training_data_yields_constant_model(spark, labelled, verdict):
    training_df = table(spark, labelled, "url string, verdict string")
    model = fit_url_model(training_df)
    classified_df = classify_urls(
        table(spark, [("http://b/",)], "url string"), [], model
    )
    assert collect_column(classified_df, "verdict") == [verdict]
    assert classify_urls(training_df, URL_RULES, model).count() == len(labelled)


def test_classifies_all_sample_pages_without_python_udfs_or_shuffle(spark):
    verdicts_df = url_verdicts(spark, data_dir("sf0.001"))
    verdicts_by_page = dict(collect_rows(verdicts_df["page_id", "verdict"]))
    assert (
        verdicts_by_page.keys() == load_sample_table("pages", "page_id", "url").keys()
    )
    assert set(verdicts_by_page.values()) == {"allow", "block"}
    assert not any(
        node in get_physical_plan(verdicts_df)
        for node in ("Python", "Arrow", "Exchange")
    )
