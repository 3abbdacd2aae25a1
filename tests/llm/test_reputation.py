"""Tests for URL parsing, site rules and host reputation. The hosts are fictional."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import collect_by_id, pages, with_conflicting_columns
from tests.support import assert_rows_equal, make_df
from tradewind.llm.filters.hosts import host_name, public_suffix, registered_domain
from tradewind.llm.filters.reputation import (
    SITE_RULES,
    beta_lower_bound,
    classify_urls,
    label_spam_pages,
    url_filter_query,
)


def outcomes(spark, host_counts):
    """Build labelled pages from a mapping of host to (bad page count, total page count)."""
    rows = [
        (f"http://{h}/{i}", i < n_bad)
        for h, (n_bad, n) in host_counts.items()
        for i in range(n)
    ]
    return make_df(spark, "url string, is_bad boolean", rows)


def test_parses_urls_and_matches_site_rules(spark):
    long_path = "/" + "x" * 100_000
    expected = {
        "https://WWW.Example.com/en/a?x=/b": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
        ),
        "http://m.example.com/en/#top": ("m.example.com", "/en/", "example.com/en/"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/"),
        "http://example.com?u=x://a.net/es/": ("example.com", "", None),
        "ftp://É.net/es/\n1": ("É.net", "/es/\n1", "net/es/"),
        "http://a.net:80/fr/": ("a.net:80", "/fr/", None),
        f"http://a.org{long_path}": ("a.org", long_path, None),
        "example.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    verdicts = {rule.name: rule.verdict for rule in SITE_RULES}
    pages_df = with_conflicting_columns(
        pages(spark, [(None, url, None) for url in expected] * 2)
    )
    classified_df = classify_urls(pages_df, outcomes(spark, {}), SITE_RULES)
    assert_rows_equal(
        classified_df.select("host", "path", "rule", "verdict"),
        [(*parts, verdicts.get(parts[2], "allow")) for parts in expected.values()] * 2,
    )


def test_extracts_host_name_registered_domain_and_public_suffix(spark):
    expected = [
        ("me@a.b.example.com.:8080", "a.b.example.com", "example.com", "com"),
        ("shop.example.co.uk", "shop.example.co.uk", "example.co.uk", "co.uk"),
        ("192.0.2.1", "192.0.2.1", "192.0.2.1", ""),
        ("localhost", "localhost", "localhost", "localhost"),
    ]
    hosts_df = make_df(spark, "host string", [row[:1] for row in expected])
    name = host_name(F.col("host"))
    assert_rows_equal(
        hosts_df.select("host", name, registered_domain(name), public_suffix(name)),
        expected,
    )


@pytest.mark.parametrize("large", [False, True])
def test_host_bad_rate_shrinks_towards_domain_prior(spark, large, request):
    if large:
        request.getfixturevalue("as_if_large")
    host_counts = {f"h{h}.fine{d}.org": (h % 3, 30) for d in range(8) for h in range(6)}
    host_counts |= {f"h{h}.spam.org": (25 + h % 3, 30) for h in range(6)}
    host_counts |= {"unlucky.fine0.org": (1, 1), "rotten.fine1.org": (20, 40)}
    hosts = [
        "new.spam.org",
        "new.fine0.org",
        "unlucky.fine0.org",
        "rotten.fine1.org",
        "a.new.org",
    ]
    pages_df = pages(
        spark,
        [(page_id, f"http://{host}/", None) for page_id, host in enumerate(hosts)],
    )
    rows_by_id = collect_by_id(classify_urls(pages_df, outcomes(spark, host_counts)))
    assert {
        page_id for page_id, row in rows_by_id.items() if row.verdict == "block"
    } == {0, 3}
    assert rows_by_id[1].bad_rate < rows_by_id[2].bad_rate < 0.3
    assert all(0 <= row.bad_bound <= row.bad_rate <= 1 for row in rows_by_id.values())


def test_large_bad_host_does_not_block_sibling_hosts(spark):
    host_counts = {f"h{h}.blogs.org": (0, 20) for h in range(20)} | {
        "big.blogs.org": (2900, 3000)
    }
    pages_df = pages(
        spark, [(1, "http://big.blogs.org/", None), (2, "http://new.blogs.org/", None)]
    )
    classified_df = classify_urls(pages_df, outcomes(spark, host_counts))
    assert_rows_equal(
        classified_df.select("page_id", "verdict"), [(1, "block"), (2, "allow")]
    )


def test_labels_spam_pages(spark):
    pages_df = pages(
        spark,
        [(1, "a", "<p>WIN!! NOW!!</p>"), (2, "b", "<p>Hello.</p>"), (3, "c", None)],
    )
    assert_rows_equal(
        label_spam_pages(pages_df), [("a", True), ("b", False), ("c", None)]
    )


def test_empty_table(spark):
    assert classify_urls(pages(spark, []), outcomes(spark, {})).count() == 0


def test_query_plan_has_no_python_operators(spark, sample):
    result = url_filter_query(spark, sample.data_dir)
    assert len(result.collect()) == 250
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(name in plan for name in ("Python", "Arrow", "Pandas", "RDD"))


def test_lower_bound_approximates_beta_quantile(spark):
    shapes = [(a, b) for a in (0.01, 0.5, 1, 3, 10, 1e6) for b in (0.3, 1, 4, 50, 1e6)]
    shapes_df = make_df(
        spark, "alpha double, beta double", [*shapes, (0.0, 5.0), (5.0, 0.0)]
    )
    rows = shapes_df.select(
        "*", beta_lower_bound(F.col("alpha"), F.col("beta"), 0.95)
    ).collect()
    bounds = {row[:2]: row[2] for row in rows}
    rng = np.random.default_rng(0)
    for shape in shapes:
        assert abs(bounds[shape] - np.quantile(rng.beta(*shape, 200_000), 0.05)) < 0.02
    assert bounds[0, 5] == 0 and 0.5 < bounds[5, 0] < 1
