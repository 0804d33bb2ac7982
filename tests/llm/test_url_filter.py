"""Tests for URL rule matching, checked against a brute-force search. All URLs are synthetic."""

import random
import re

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from shelfscope.llm.url_filter import bare_url, drop_blocked, evaluate_urls
from shelfscope.scaling import groups
from tests.support import assert_rows_equal, evaluate_column_function, create_df

PAGE_SCHEMA = "page_id long, url string"
RULE_SCHEMA = "host string, path string, verdict string"


def _compute_expected_verdict(url: str | None, rules: list[tuple]) -> tuple:
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (len(domain + prefix), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return host, path, rule, verdict


def test_deeply_nested_rules_match_brute_force(spark):
    rng = random.Random(1)

    def random_host(labels):
        return ".".join(rng.choices(labels, k=rng.randint(1, 4)))

    def random_path():
        return "".join(rng.choices(["/", "/a", "/ab", "/é"], k=rng.randint(0, 4)))

    labels = ["a", "ab", "a-b", "b", "É"]
    rules = [
        (random_host(labels), random_path(), rng.choice(["allow", "block"]))
        for _ in range(400)
    ]
    suffixes = ["", "?u=http://b/a", "#/a"]
    urls = [
        f"http://{random_host([*labels, 'AB', 'c'])}{random_path()}{rng.choice(suffixes)}"
        for _ in range(3000)
    ]
    urls += [
        None,
        "",
        "a/a",
        "://",
        "x://a" + "/a" * 50_000,
        "x://" + "a." * 5000 + "a/a",
    ]

    verdicts_df = evaluate_urls(
        create_df(spark, PAGE_SCHEMA, enumerate(urls)),
        create_df(spark, RULE_SCHEMA, rules),
    )

    expected = [
        (page_id, *_compute_expected_verdict(url, rules))
        for page_id, url in enumerate(urls)
    ]
    assert len({row[3] for row in expected}) > 100
    assert_rows_equal(verdicts_df, expected)


def test_handles_ties_incomplete_rules_and_default_verdict(spark):
    rules = [
        ("Example.com", None, "allow"),
        ("example.com", "/x", "allow"),
        ("example.com", "/x", "block"),
        (None, "/", "allow"),
        ("com", "/a-very-long-path", None),
    ]
    pages = [
        (1, "https://WWW.example.com/xy"),
        (1, "https://WWW.example.com/xy"),
        (None, "https://example.com/a-very-long-path"),
        (3, "https://badexample.com/"),
    ]
    assert_rows_equal(
        evaluate_urls(
            create_df(spark, PAGE_SCHEMA, pages),
            create_df(spark, RULE_SCHEMA, rules),
            default="block",
        ),
        [
            *[(1, "www.example.com", "/xy", "example.com/x", "block")] * 2,
            (None, "example.com", "/a-very-long-path", "example.com", "allow"),
            (3, "badexample.com", "/", None, "block"),
        ],
    )


def test_empty_rules_allow_all_urls_and_unknown_verdict_raises(spark):
    pages_df = create_df(spark, PAGE_SCHEMA, [(1, "http://a/b")])
    assert_rows_equal(
        evaluate_urls(pages_df, create_df(spark, RULE_SCHEMA, [])),
        [(1, "a", "/b", None, "allow")],
    )
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="allow or block, not maybe"
    ):
        evaluate_urls(pages_df, create_df(spark, RULE_SCHEMA, [("a", "/", "maybe")]))


def test_url_normalization(spark):
    unchanged = [None, "", "a.example:80", "http://a.example/x@y:1?u=http://b:2"]
    cases = {url: url for url in unchanged} | {
        "http://good.example:x@me@a.example..:8080/p": "http://a.example/p",
        "http://a.example?to=b@c": "http://a.example/?to=b@c",
        "http://[::1]:80": "http://[::1]/",
        "://": ":///",
        "x://" + "a." * 200_000: "x://" + "a." * 199_999 + "a/",
        "x://a" + "." * 200_000: "x://a/",
    }
    assert evaluate_column_function(spark, bare_url, cases) == list(cases.values())


@pytest.mark.parametrize("default", ["allow", "block"])
@pytest.mark.parametrize("broadcast_bytes", [groups.MAX_BROADCAST_BYTES, -1])
def test_drops_all_url_variants_of_blocked_host(
    spark, monkeypatch, default, broadcast_bytes
):
    monkeypatch.setattr(groups, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rules_df = create_df(
        spark,
        RULE_SCHEMA,
        [("bad.example", "/", "block"), ("bad.example", "/ok", "allow")],
    )
    blocked = [
        "http://bad.example",
        "http://w.BAD.example.:81/",
        "http://a.example@bad.example/",
    ]
    allowed = ["http://bad.example:81/ok"] * 2
    unmatched = [None, "", "http://bad.example@a.example/"]
    rows = [(url, "mine", "mine") for url in blocked + allowed + unmatched]

    filtered_df = drop_blocked(
        create_df(spark, "url string, host string, page string", rows),
        rules_df,
        default,
    )

    expected = allowed + unmatched * (default == "allow")
    assert_rows_equal(filtered_df, [(url, "mine", "mine") for url in expected])
