"""Tests for URL filter rules and host reputation. All hosts, pages and labels are synthetic test data."""

import numpy as np
from pyspark.sql.functions import col, concat, lit

from tests.support import to_multiset, create_df, get_executed_plan, collect_rows
from tillhouse.llm import jobs
from tillhouse.llm.url_filter import (
    beta_quantile,
    label_pages_by_content,
    filter_urls,
    compute_host_reputation,
)


def run_url_filter(spark, urls, outcomes=()):
    pages_df = create_df(spark, urls, "page_id long, url string").withColumns(
        {"host": lit(1), "rule": lit(2)}
    )
    return filter_urls(
        pages_df, create_df(spark, outcomes, "url string, bad boolean"), jobs.URL_RULES
    )


def make_labelled_urls(host, bad_count, good_count):
    return [
        (f"http://{host}/{page}", page < bad_count)
        for page in range(bad_count + good_count)
    ]


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "http://a.example.net/de/1": ("a.example.net", "/de/1", "net/", "block"),
        "HTTPS://WWW.Example.NET/en/X?y=/z#w": (
            "www.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "x://org/fr/\n": ("org", "/fr/\n", "org/fr/", "allow"),
        "http://a.net?/b": ("a.net", "", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "http://É.planet/?to=http://a.net/": ("É.planet", "/", None, "allow"),
        "://": ("", "", None, "allow"),
        "a.net/b": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://"
        + "a." * 20_000
        + "net/": ("a." * 20_000 + "net", "/", "net/", "block"),
    }
    urls = [*enumerate(cases), (0, ""), (None, ""), (None, "")]
    verdicts_df = run_url_filter(spark, urls).select(
        "page_id", "host", "path", "rule", "verdict"
    )
    assert to_multiset(verdicts_df) == to_multiset(
        (page_id, *cases[url]) for page_id, url in urls
    )


def test_reputation_combines_host_and_parent_domain_labels(spark):
    outcomes = [
        row
        for n in range(20)
        for row in make_labelled_urls(f"www.good{n}.co.uk", n % 3, 30)
    ]
    outcomes += [
        row for n in range(4) for row in make_labelled_urls(f"n{n}.spam.co.uk", 20, 1)
    ]
    outcomes += (
        make_labelled_urls("unlucky.co.uk", 1, 0)
        + make_labelled_urls("bad.org", 60, 2)
        + make_labelled_urls("fine.org", 0, 60)
    )
    outcomes += [("http://unlucky.co.uk/", None), (None, True)]
    expected = {
        "n0.spam.co.uk/": "block",
        "unseen.spam.co.uk/": "block",
        "me@bad.org.:8080/": "block",
        "bad.org/fr/": "allow",
        "unlucky.co.uk/": "allow",
        "www.good2.co.uk/": "allow",
        "unseen.co.uk/": "allow",
        "192.0.2.1/": "allow",
    }
    verdicts_df = run_url_filter(
        spark, [(0, f"http://{url}") for url in expected], outcomes
    )
    assert (
        dict(collect_rows(verdicts_df.select(concat("host", "path"), "verdict")))
        == expected
    )


def test_shrinkage_estimates_have_lower_error_than_observed_rates(spark):
    rng = np.random.default_rng(0)
    domain_rates = rng.beta(1, 2, 30)
    true_rates = {
        f"h{n}.d{d}.com": rng.beta(20 * p, 20 * (1 - p))
        for d, p in enumerate(domain_rates)
        for n in range(8)
    }
    bad_counts = {host: int(rng.binomial(6, rate)) for host, rate in true_rates.items()}
    outcomes = [
        row
        for host in true_rates
        for row in make_labelled_urls(host, bad_counts[host], 6 - bad_counts[host])
    ]
    reputation_df = compute_host_reputation(
        create_df(spark, [], "host string"),
        create_df(spark, outcomes, "url string, bad boolean"),
    )
    squared_error = sum(
        (rate - true_rates[host]) ** 2
        for host, rate in collect_rows(reputation_df.select("host", "bad_share"))
    )
    assert squared_error < 0.4 * sum(
        (bad_counts[host] / 6 - rate) ** 2 for host, rate in true_rates.items()
    )


def test_beta_quantile_approximates_sampled_quantile(spark):
    shapes = [
        (1.0, 1.0),
        (2.0, 30.0),
        (30.0, 2.0),
        (8.0, 8.0),
        (500.0, 300.0),
        (0.2, 5.0),
    ]
    bounds_df = create_df(spark, shapes, "a double, b double").select(
        "*", beta_quantile(col("a"), col("b"), 0.05)
    )
    for alpha, beta, bound in collect_rows(bounds_df):
        error = bound - np.quantile(
            np.random.default_rng(0).beta(alpha, beta, 200_000), 0.05
        )
        assert abs(error) < 0.005 if min(alpha, beta) >= 2 else -0.02 < error <= 0


def test_pages_are_labelled_by_visible_text(spark):
    # Synthetic HTML pages.
    expected = {
        "<p>A plain page.</p><script>var a='<p>casino';</script><!-- | | | -->": False,
        "<h1>Best <b>Casino</b> in town</h1>": True,
        "<p>one | two | three</p>": True,
        "<p>it spills over" + "<" * 50_000: False,
        "<br>": None,
        None: None,
    }
    labels_df = label_pages_by_content(
        create_df(spark, [(html, html) for html in expected], "url string, html string")
    )
    assert dict(collect_rows(labels_df)) == expected


def test_job_avoids_python_udfs_and_handles_empty_input(spark, medium_shop):
    verdicts_df = jobs.url_verdicts(spark, medium_shop)
    assert "Python" not in get_executed_plan(
        verdicts_df
    ) and "Arrow" not in get_executed_plan(verdicts_df)
    assert (
        verdicts_df.count()
        == spark.read.parquet(f"{medium_shop}/pages.parquet").count()
    )
    assert collect_rows(run_url_filter(spark, [])) == []
