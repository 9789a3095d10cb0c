"""Tests for the URL filter. All hosts and URLs are synthetic."""

import random
import re

from haulsight.llm.url_filter import classify_urls, create_rule_table
from tests.building import collect_sorted_tuples
from tests.llm.corpus import table, with_clashing_columns


def run_url_filter(spark, urls, rules, **options):
    pages = with_clashing_columns(table(spark, "pages", urls), "host", "rule", "digest")
    return collect_sorted_tuples(
        classify_urls(pages, create_rule_table(spark, rules), **options)
    )


def brute_force_verdict(page_id, url, rules):
    host, path = re.search(r"://([^/?#]*)([^?#]*)", url).groups()
    matching_rules = [
        (
            len(rule_host + rule_path),
            verdict == "block",
            len(rule_host),
            rule_host + rule_path,
            verdict,
        )
        for verdict, rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return page_id, host, path, *max(matching_rules, default=(None, "allow"))[-2:]


def test_verdicts_match_brute_force_despite_hash_prefix_collisions(large_spark):
    rng = random.Random(1)

    def generate_host(min_labels):
        return ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(min_labels, 4)))

    def generate_path():
        return rng.choice(
            ["", *["/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))] * 5]
        )

    rules = [
        (rng.choice(["allow", "block"]), generate_host(2), generate_path())
        for _ in range(200)
    ]
    urls = [(n, f"http://{generate_host(1)}{generate_path()}") for n in range(600)]
    assert run_url_filter(large_spark, urls, rules, prefix_bytes=1) == [
        brute_force_verdict(*url, rules) for url in urls
    ]


def test_url_and_rule_edge_cases(spark):
    rules = [
        ("block", "Bad.Test", "/"),
        ("allow", "ok.bad.test", "/a"),
        ("allow", "tie.test", None),
    ]
    rules += [
        ("block", "tie.test", ""),
        ("block", None, "/"),
        (None, "test", "/"),
        ("block", "notbad.tes", "t/"),
    ]
    long_url = "http://" + "x." * 50_000 + "bad.test" + "/y" * 50_000
    urls = [
        None,
        "bad.test/",
        "HTTP://WWW.BAD.test/P?q=/a#f",
        "x://bad.test?u=y://z/",
        "ftp://ok.bad.test/ab",
    ]
    urls += [
        "http://notbad.test/",
        "http://tie.test#/",
        "http://É.bad.test:80/",
        long_url,
    ]
    assert run_url_filter(
        spark, [*enumerate(urls), (0, None)], rules, default="unknown"
    ) == [
        (0, "", "", None, "unknown"),
        (0, "", "", None, "unknown"),
        (1, "", "", None, "unknown"),
        (2, "www.bad.test", "/P", "bad.test/", "block"),
        (3, "bad.test", "", None, "unknown"),
        (4, "ok.bad.test", "/ab", "ok.bad.test/a", "allow"),
        (5, "notbad.test", "/", None, "unknown"),
        (6, "tie.test", "", "tie.test", "block"),
        (7, "É.bad.test:80", "/", None, "unknown"),
        (8, "x." * 50_000 + "bad.test", "/y" * 50_000, "bad.test/", "block"),
    ]


def test_empty_tables_and_null_page_id(spark):
    rule = ("block", "test", "/")
    assert run_url_filter(spark, [], [rule]) == []
    assert run_url_filter(spark, [(1, "http://a.test/")], []) == [
        (1, "a.test", "/", None, "allow")
    ]
    assert run_url_filter(spark, [(None, "http://a.test/")], [rule]) == [
        (None, "a.test", "/", "test/", "block")
    ]
