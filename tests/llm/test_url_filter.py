"""Tests for URL filtering: rules take precedence, with smoothed host reputation as the fallback."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from formbook.llm import queries
from formbook.llm.url_filter import filter_urls, compute_host_reputation, label_pages
from tests.llm.corpus import collect_by_id, generate_prose, table

LABELLED_PAGES_SCHEMA = "url string, bad boolean"


def make_labelled_pages(spark, page_counts):
    """Build a DataFrame of labelled pages from a mapping of host to (bad, good) page counts."""
    rows = [
        (f"http://{host}/{n}", n < num_bad)
        for host, (num_bad, num_good) in page_counts.items()
        for n in range(num_bad + num_good)
    ]
    return table(spark, LABELLED_PAGES_SCHEMA, rows)


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = [
        (
            "https://M.EXAMPLE.com/en/A?x=/#y",
            "m.example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        (
            "x://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?next=/en/", "example.com", "", None, "allow"),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
        ("a/b://net/es/\nc://d#e", "net", "/es/\nc://d", "net/es/", "block"),
        ("http://É.net/fr", "É.net", "/fr", None, "allow"),
        ("example.net/fr/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (
            "x://a.net/fr/" + "y" * 10**6,
            "a.net",
            "/fr/" + "y" * 10**6,
            "net/fr/",
            "block",
        ),
    ]
    extra_cols = {
        "host": F.lit(1),
        "verdict": F.lit(2),
        "_reputation": F.lit(3),
        "bad": F.lit(4),
    }
    pages_df = table(spark, "n int, url string", enumerate(case[0] for case in cases))
    verdicts_df = filter_urls(
        pages_df.withColumns(extra_cols),
        make_labelled_pages(spark, {}),
        queries.URL_RULES,
    )
    result_df = verdicts_df.orderBy("n").select(
        "url", "host", "path", "rule", "verdict", "_reputation", "bad"
    )
    assert list(map(tuple, result_df.collect())) == [(*case, 3, 4) for case in cases]


@pytest.mark.parametrize(
    "hosts",
    [
        {"lucky.junk.co.uk": (0, 1, "block"), "unlucky.site0.co.uk": (1, 0, "allow")},
        {"rogue.site1.co.uk": (80, 0, "block"), "unlucky.site0.co.uk": (1, 0, "allow")},
    ],
)
def test_host_uses_domain_prior_until_it_has_enough_pages(spark, hosts):
    hosts = hosts | {
        "unseen.junk.co.uk": (0, 0, "block"),
        "unseen.test": (0, 0, "allow"),
    }
    hosts |= {f"h{n}.junk.co.uk": (38, 2, "block") for n in range(5)}
    hosts |= {
        f"h{n}.site{d}.co.uk": (2, 38, "allow") for n in range(3) for d in range(6)
    }
    pages_df = table(spark, "url string", [(f"http://{host}/",) for host in hosts])
    verdicts_df = filter_urls(
        pages_df,
        make_labelled_pages(spark, {host: case[:2] for host, case in hosts.items()}),
    )
    expected = {host: verdict for host, (*_, verdict) in hosts.items()}
    assert {row.host: row.verdict for row in verdicts_df.collect()} == expected


def test_reputation_lookup_ignores_userinfo_port_and_trailing_dot(spark):
    page_counts = {"junk.test": (80, 0)} | {f"site{n}.test": (2, 38) for n in range(8)}
    host_variants = [
        "junk.test:8080",
        "junk.test.",
        "junk.test.:80",
        "site0.test@junk.test",
    ]
    pages_df = table(
        spark, "url string", [(f"http://{host}/",) for host in host_variants]
    )
    results = filter_urls(pages_df, make_labelled_pages(spark, page_counts)).collect()
    assert {row.host: row.verdict for row in results} == dict.fromkeys(
        host_variants, "block"
    )


def test_ip_addresses_with_same_suffix_do_not_share_domain(spark):
    page_counts = {
        "10.0.2.7": (9, 0),
        "10.1.2.7:80": (0, 9),
        "[2001:db8::7]:80": (0, 9),
    }
    results = (
        compute_host_reputation(make_labelled_pages(spark, page_counts))
        .select("host", "domain", "suffix")
        .collect()
    )
    addresses = ["10.0.2.7", "10.1.2.7", "[2001:db8::7]"]
    assert sorted(map(tuple, results)) == [
        (address, address, "") for address in addresses
    ]


def test_single_host_posterior_matches_manual_calculation(spark):
    (result,) = compute_host_reputation(
        make_labelled_pages(spark, {"www.site.test": (6, 2)})
    ).collect()
    bad_rate = (6 + 1) / (8 + 2)
    for _ in ("suffix", "domain", "host"):
        bad_rate = (6 + 200 * bad_rate) / (8 + 200)
    lower_bound = bad_rate - 1.645 * (bad_rate * (1 - bad_rate) / 209) ** 0.5
    assert result[:5] == ("www.site.test", "site.test", "test", 8, 6)
    assert result[5:] == pytest.approx((bad_rate, lower_bound))


def test_labels_pages_from_visible_text(spark):
    script = "<script>if (a && b || !c) { $('<p>') }</script>" * 50
    html_docs = [
        f"{script}<p>{generate_prose(100_000, 1)}</p>",
        "<p>" + "buy $$$ now!! " * 9,
        script,
        "",
        None,
    ]
    labelled_df = label_pages(
        table(spark, "url string, html string", [(None, html) for html in html_docs])
    )
    assert [row.bad for row in labelled_df.collect()] == [False, True, True, True, None]


def test_empty_input_returns_no_rows(spark):
    assert (
        filter_urls(
            table(spark, "url string", []), make_labelled_pages(spark, {})
        ).collect()
        == []
    )


def test_query_classifies_every_page_without_python_udfs(spark, medium_tables):
    verdicts_df = queries.url_verdicts(spark, medium_tables)
    pages_df = queries.read_corpus_table(spark, medium_tables, "pages")
    assert (
        collect_by_id(verdicts_df, "page_id").keys()
        == collect_by_id(pages_df.select("page_id"), "page_id").keys()
    )
    plan = verdicts_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
