"""Test URL filtering against brute-force rule matching. All URLs are synthetic."""

from random import Random

import pytest

from lendscope.llm import lookups
from lendscope.llm.jobs import URL_RULES
from lendscope.llm.url_filter import classify_urls
from lendscope.runtime import create_local_df
from tests.llm.support import extra_columns_preserved, with_conflicting_columns


def make_pages(spark, urls):
    return create_local_df(spark, enumerate(urls), "page_id long, url string")


def make_rules(spark, rules):
    return create_local_df(spark, rules, "host string, path string, action string")


def test_handles_edge_case_urls(spark):
    cases = {
        "HTTP://A.Example.NET/en/x?q=/de/": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://planet/": ("planet", "/", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "http://example.com#/de/": ("example.com", "", None, "allow"),
        "://Ä.org/fr/\n://x.net/": ("Ä.org", "/fr/\n://x.net/", "org/fr/", "allow"),
        "a://"
        + "x." * 5000
        + "net/"
        + "y" * 50_000: ("x." * 5000 + "net", "/" + "y" * 50_000, "net/", "block"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = with_conflicting_columns(make_pages(spark, cases))
    classified_df = classify_urls(
        pages.union(pages), with_conflicting_columns(make_rules(spark, URL_RULES * 2))
    )
    actual = [
        (row.url, (row.host, row.path, row.rule, row.verdict))
        for row in classified_df.collect()
    ]
    assert len(actual) == 2 * len(cases) and dict(actual) == cases
    assert extra_columns_preserved(classified_df, "host", "path", "rule")


@pytest.mark.parametrize("broadcast_bytes", [0, lookups.BROADCAST_BYTES])
def test_prefix_collisions_and_rule_precedence_with_and_without_broadcast(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", broadcast_bytes)
    rng = Random(7)

    def make_host_path(max_labels: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, max_labels))
        )
        return (
            host,
            ("/" + "".join(rng.choices("xy/", k=6)))[: rng.randint(0, 2 * max_labels)],
        )

    rules = [(*make_host_path(3), rng.choice(["allow", "block"])) for _ in range(300)]
    host_paths = [make_host_path(4) for _ in range(400)] + [("a.b", "/xy")] * 200

    def get_expected_verdict(host: str, path: str) -> tuple:
        matching_rules = [
            (h, p, action)
            for h, p, action in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        best_rule = max(
            matching_rules,
            key=lambda r: (len(r[0] + r[1]), r[2] == "block", len(r[0])),
            default=None,
        )
        return (
            (best_rule[0] + best_rule[1], best_rule[2])
            if best_rule
            else (None, "block")
        )

    pages = make_pages(spark, [f"http://{host}{path}" for host, path in host_paths])
    invalid_rules = [
        (None, "/", "allow"),
        ("", "", "allow"),
        ("a", "b/", "allow"),
        ("a.b", "/xy", None),
    ]
    classified_df = classify_urls(
        pages, make_rules(spark, rules + invalid_rules), default="block", prefix_bytes=1
    )
    assert [(row.rule, row.verdict) for row in sorted(classified_df.collect())] == [
        get_expected_verdict(*pair) for pair in host_paths
    ]


def test_handles_empty_inputs_and_rejects_unknown_actions(spark):
    page = make_pages(spark, ["http://a.net/"])
    assert classify_urls(page, make_rules(spark, [])).first().verdict == "allow"
    assert (
        classify_urls(page, make_rules(spark, [("NET", None, "block")])).first().verdict
        == "block"
    )
    assert (
        classify_urls(make_pages(spark, []), make_rules(spark, URL_RULES)).collect()
        == []
    )
    with pytest.raises(Exception, match="allow or block, not deny"):
        classify_urls(page, make_rules(spark, [("net", "/", "deny")]))
