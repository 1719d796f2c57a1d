"""Tests for URL rule matching against a reference and block propagation across aliases. All pages are synthetic."""

import random
import re

import pytest

from logfold.llm import queries
from logfold.llm.tables import PAGES
from logfold.llm.url_filter import classify_pages
from logfold.llm.url_rules import match_rules, create_rule_table
from logfold.session import session_settings
from tests.llm.corpus import (
    ascii_lower,
    find_connected_components,
    write_table,
    stored_rows,
    with_conflicting_columns,
)
from tests.support import create_arrow_table, create_dataframe, collect_sorted_rows

RULES = [
    ("block", "bad.example", "/"),
    ("allow", "good.example", "/"),
    ("allow", "bad.example", "/open/"),
]
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.com/en/",
        "://",
        "http://example.com",
        "http://example.com?x=/en/",
        "http://com/",
    ),
    *(
        "HTTP://WWW.Example.COM/en/a",
        "http://a.www.example.com/en/",
        "http://notexample.com/en/",
        "x://.net/fr/",
    ),
    *(
        "http://example.com/EN/",
        "http://example.com:8080/en/",
        "http://É.net/es/#a?b",
        "a://b://c.net/fr/",
    ),
    *(
        "http://a.net/fr",
        "http://a.net/fr/\nx",
        "http://example.com./en/",
        "http://" + "a." * 5000 + "net/es/",
    ),
]


def match_url_rule(url):
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (ascii_lower(match[1]), match[2]) if match else ("", "")
    matching_rules = [
        (domain + prefix, verdict)
        for verdict, domain, prefix in queries.URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def canonical(target):
    return f'<html><head><link rel="canonical" href="{target}"></head>'


def get_filter_decisions(spark, pages, **kwargs):
    pages_df = with_conflicting_columns(
        create_dataframe(
            spark, [(n, *page) for n, page in enumerate(pages)], PAGES.schema
        )
    )
    return [
        row[4]
        for row in collect_sorted_rows(
            classify_pages(pages_df, create_rule_table(spark, RULES), **kwargs)
        )
    ]


@pytest.mark.parametrize(
    "urls", [None, EDGE_CASE_URLS * 2, []], ids=["stored", "odd", "empty"]
)
def test_longest_matching_rule_takes_precedence(spark, stored_data, tmp_path, urls):
    rows = [(n % len(EDGE_CASE_URLS), url) for n, url in enumerate(urls or [])]
    data_dir = (
        stored_data
        if urls is None
        else write_table(tmp_path, create_arrow_table(rows, PAGES.schema), "pages")
    )
    expected = sorted(
        (page["page_id"], *match_url_rule(page["url"]))
        for page in stored_rows(data_dir, "pages")
    )
    assert [
        row[:5]
        for row in collect_sorted_rows(queries.compute_page_verdicts(spark, data_dir))
    ] == expected


def test_blocks_propagate_across_all_alias_types_without_overriding_allow_rules(spark):
    expected = {
        ("http://a.example/1", canonical("https://BAD.example/x#top")): "block",
        ("https://a.example:443/1?utm_source=feed", None): "block",
        ("http://www.a.example/1/index.html", ""): "block",
        (
            "http://a.example/dir/2",
            "<META content='0; URL=../1' HTTP-EQUIV=Refresh>",
        ): "block",
        ("http://b.example/", "<link href=//a.example/dir/2 rel=canonical>"): "block",
        ("http://good.example/", canonical("http://bad.example/x")): "allow",
        ("http://bad.example/y", canonical("http://c.example/?a=1&amp;b=2")): "block",
        ("http://c.example?a=1&b=2", None): "block",
        ("http://c.example/?a=2", None): "allow",
        ("http://d.example/", canonical("http://bad.example/open/z")): "allow",
        ("http://e.example/", f"<!-- {canonical('http://bad.example/')} -->"): "allow",
        (
            "http://f.example/",
            f"<script>'{canonical('http://bad.example/')}'</script>",
        ): "allow",
        (
            "http://g.example/",
            '<link rel="stylesheet" href="http://bad.example/">' + "<p>" * 100_000,
        ): "allow",
        ("http://h.example/", canonical("http://[broken")): "allow",
        (None, canonical("http://bad.example/")): "allow",
        ("http://short.example/q", None): "block",
        ("http://bad.example:80/unlinked", None): "block",
        ("http://bad.example", None): "block",
    }
    redirect_rows = [
        ("http://short.example/q", "/r"),
        ("http://short.example/r", "http://b.example"),
        (None, None),
    ]
    redirects_df = create_dataframe(spark, redirect_rows, "url STRING, location STRING")
    assert (
        dict(
            zip(
                expected,
                get_filter_decisions(spark, list(expected), redirects=redirects_df),
                strict=True,
            )
        )
        == expected
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_block_propagation_matches_reference_for_chains_cycles_and_hub(spark):
    rng = random.Random(12)
    urls = [
        f"http://{rng.choices(['bad', 'good', 'other'], [1, 3, 30])[0]}.example/{n}"
        for n in range(300)
    ]
    targets = [
        urls[0] if n % 3 == 0 else urls[max(n - rng.choice([0, 3, 3, 3, -3]), 0) % 300]
        for n in range(300)
    ]
    component_by_url = find_connected_components(
        urls, list(zip(urls, targets, strict=True))
    )
    blocked_components = {component_by_url[url] for url in urls if "bad" in url}
    expected = [
        (
            "block"
            if component_by_url[url] in blocked_components and "good" not in url
            else "allow"
        )
        for url in urls
    ]
    assert (
        get_filter_decisions(
            spark, list(zip(urls, map(canonical, targets), strict=True))
        )
        == expected
    )


def test_allow_rule_wins_ties_and_invalid_rules_are_ignored(spark):
    tied_rules = [("block", "A.example", None), ("allow", "a.example", "")]
    invalid_rules = [("maybe", "a.example", "/x"), ("block", None, "/")]
    pages_df = create_dataframe(spark, [(None, "http://a.example/x")], PAGES.schema)
    for rules, expected_rule in [(tied_rules + invalid_rules, "a.example"), ([], None)]:
        classified_df = classify_pages(pages_df, create_rule_table(spark, rules))
        assert collect_sorted_rows(classified_df) == [
            (None, "a.example", "/x", expected_rule, "allow", None)
        ]


def get_max_operator_row_count(plan):
    row_metric = plan.metrics().get("numOutputRows")
    children = plan.children()
    child_counts = (
        get_max_operator_row_count(children.apply(i)) for i in range(children.size())
    )
    return max(
        [row_metric.get().value() if row_metric.isDefined() else 0, *child_counts]
    )


def test_host_with_many_pages_and_rules_avoids_join_explosion(spark):
    rules = [
        ("block" if n % 3 else "allow", "big.example", f"/{n}") for n in range(600)
    ]
    pages_df = create_dataframe(
        spark,
        [("www.big.example", f"/{n}") for n in range(0, 3000, 3)],
        "host STRING, path STRING",
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = match_rules(pages_df, create_rule_table(spark, rules))
        matched_rows = matched_df.collect()
    assert len(matched_rows) == 1000
    for row in matched_rows:
        verdict, host, prefix = [
            rule for rule in rules if row.path.startswith(rule[2])
        ][-1]
        assert (row.rule, row.verdict) == (host + prefix, verdict)
    assert get_max_operator_row_count(
        matched_df._jdf.queryExecution().executedPlan()
    ) <= 4 * len(matched_rows)
