"""Tests for rule- and template-based URL filtering. The URLs are synthetic."""

import random

from pyspark.sql import functions as F

from matchloom.llm import url_templates
from matchloom.llm.url_templates import EXAMPLE_RULES, UrlRule, filter_urls
from tests.llm.support import (
    assert_matches_sql,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df


def make_pages_df(spark, rows):
    rows_with_ids = [(page_id, *row) for page_id, row in enumerate(rows)]
    pages_df = make_df(spark, "page_id bigint, url string, spam boolean", rows_with_ids)
    return with_conflicting_columns(pages_df, "host", "path", "rule", "verdict")


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://Shop.Example.COM/en/a?x=/y": (
            "shop.example.com",
            "/en/a",
            "example.com/en/",
            "block",
        ),
        "https://m.www.example.com/en/#z": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?u=http://a.net/es/": ("example.com", "", None, "allow"),
        "://net/fr/"
        + "x/" * 20_000: ("net", "/fr/" + "x/" * 20_000, "net/fr/", "block"),
        "http://É.net:80/es/\n": ("É.net:80", "/es/\n", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result_df = filter_urls(
        make_pages_df(spark, [(url,) for url in expected] * 2), "spam", EXAMPLE_RULES
    )
    assert_rows(
        result_df.select("host", "path", "rule", "verdict"), [*expected.values()] * 2
    )


def test_rule_length_ties_prefer_longer_host_then_block(spark):
    rules = [
        UrlRule("b", "/xy", "block"),
        UrlRule("a.b", "/", "allow"),
        UrlRule("a.b", "/", "block"),
    ]
    result_df = filter_urls(
        make_pages_df(spark, [("http://a.b/xy",)]), F.lit(False), rules
    )
    assert_rows(result_df.select("rule", "verdict"), [("a.b/", "block")])


def test_templates_propagate_labels_to_unlabelled_pages(spark, any_size):
    rng = random.Random(1)
    rows = [(f"http://a/news/{n}.html", n == 0) for n in range(40)]
    rows += [
        (f"http://a/tag/{generate_text(rng, 3).replace(' ', '_')}", True)
        for _ in range(30)
    ]
    rows += [
        (f"http://b/tag/{generate_text(rng, 3).replace(' ', '_')}", False)
        for _ in range(30)
    ]
    # None of these three language prefixes has enough labels to be blocked on its own.
    rows += [
        (f"http://c/{lang}/ad/{n}", True)
        for lang in ("de", "en", "fr")
        for n in range(5)
    ]
    rows += [(f"http://c/it/ad/{n}", False) for n in range(4)] + [
        ("http://c/it/ad/9", None)
    ]
    rows += [(f"http://d/ad/{n}", True) for n in range(5)]
    expected = {
        "http://a/news/77.html": ("/news/#.html", "allow"),
        "http://a/tag/unseen": ("/tag/*", "block"),
        "http://b/tag/unseen": ("/tag/*", "allow"),
        "http://c/en/ad/77": ("/~fr/ad/#", "block"),
        "http://c/it/ad/77": ("/it/ad/#", "allow"),
        "http://d/ad/77": ("/ad/#", "allow"),
        "http://e/ad/77": ("/*/*", "allow"),
    }
    result_df = filter_urls(
        make_pages_df(spark, [(url,) for url in expected] + rows), "spam"
    )
    actual = sorted(result_df.select("page_id", "template", "verdict").collect())
    assert [row[1:] for row in actual[: len(expected)]] == list(expected.values())
    assert len(actual) == len(expected) + len(rows)


def test_empty_input_returns_no_rows(spark):
    assert filter_urls(make_pages_df(spark, []), "spam").count() == 0


def test_rules_on_sample_pages_match_reference_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    result_df = url_templates.run_filter_urls(spark, data_dir)
    assert_matches_sql(result_df, url_templates.LONGEST_URL_RULES_SQL, data_dir)
