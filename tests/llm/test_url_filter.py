"""Test URL rules and link-based reputation propagation. All hosts are fictitious."""

import random

import numpy as np
import pytest

from claimroles.llm.corpus import URL_RULES
from claimroles.llm.link_graph import compute_host_reputation
from claimroles.llm.queries import url_verdicts
from claimroles.llm.url_filter import (
    extract_host_links,
    extract_host,
    classify_urls,
    find_seed_hosts,
)
from tests.helpers import bag, settings
from tests.llm.helpers import SHUFFLED_AND_SALTED, with_clashing_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
DOMAINS_SCHEMA = "domain string, trusted boolean"


def compute_verdicts(pages):
    domains = pages.sparkSession.createDataFrame(
        [("casino.test", False)], DOMAINS_SCHEMA
    )
    seeds = find_seed_hosts(pages.select(extract_host("url").alias("host")), domains)
    return classify_urls(
        pages, URL_RULES, compute_host_reputation(extract_host_links(pages), seeds)
    )


def solve_pagerank(weights, restart_weights):
    """Solve the personalized PageRank linear system for a dense matrix of link counts."""
    transitions = weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)
    personalization = len(weights) * np.array(restart_weights) / sum(restart_weights)
    return np.linalg.solve(
        np.eye(len(weights)) - 0.85 * transitions.T, 0.15 * personalization
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    long_path = "/" + "x" * 100_000
    expected = {
        "X://WWW.Example.COM/en/A?b": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.example.com/en/": (
            "a.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?x=/en/": ("example.com", "", None, "allow"),
        "http://net/fr/1#http://x": ("net", "/fr/1", "net/fr/", "block"),
        "http://x.net:80/es/": ("x.net:80", "/es/", None, "allow"),
        "://É.org/a\nb": ("É.org", "/a\nb", None, "allow"),
        f"http://x.org{long_path}": ("x.org", long_path, None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(page_id, url, None) for page_id, url in enumerate(expected)] + [
        (None, "", "")
    ] * 2
    pages = with_clashing_columns(
        spark.createDataFrame(rows, PAGES_SCHEMA), "host", "rule", "source"
    )

    actual = bag(compute_verdicts(pages).drop("trust", "distrust", "decided_by"))

    expected_rows = {
        (page_id, *row): 1 for page_id, row in enumerate(expected.values())
    }
    assert actual == expected_rows | {(None, "", "", None, "allow"): 2}


def test_extracts_links_from_anchor_tags_only(spark):
    html = """<A class="x" HREF='HTTPS://One.test/a'> <a href=//two.test> <a href="/own">
        <a href="http://one.test#b"> <img src="http://image.test"> <a data-href="http://no.test">"""
    pages = spark.createDataFrame(
        [(1, "http://from.test/", "<a b> text " * 300_000 + html)], PAGES_SCHEMA
    )

    assert bag(extract_host_links(pages)) == {
        ("from.test", "one.test"): 1,
        ("from.test", "two.test"): 1,
    }


def test_seed_domain_weight_is_split_across_its_hosts(spark):
    hostnames = [
        "news.test",
        "a.news.test",
        "b.a.news.test",
        "ads.news.test",
        "fakenews.test",
    ]
    hostnames += [None, "", "x." * 50_000 + "news.test", "news.test", "both.test"]
    domains = [
        ("News.test", True),
        ("ads.news.test", False),
        (None, True),
        ("test", None),
    ]
    domains += [("both.test", True), ("both.test", False)]
    hosts = with_clashing_columns(
        spark.createDataFrame(zip(hostnames), "host string"), "domain"
    )

    seeds = find_seed_hosts(hosts, spark.createDataFrame(domains, DOMAINS_SCHEMA))

    trusted = {(name, True, 0.25): 1 for name in (*hostnames[:3], hostnames[7])}
    assert bag(seeds) == trusted | {
        ("ads.news.test", False, 1): 1,
        ("both.test", False, 1): 1,
    }


def test_blocks_link_farm_despite_inbound_links_from_throwaway_hosts(spark, tmp_path):
    farm_hosts = [f"farm{n}.test" for n in range(10)]
    links = {
        "news.test": ["blog.test", "adult-education.test"],
        "blog.test": ["www.casino.test", "news.test"],
        **{host: ["www.casino.test", *farm_hosts] for host in farm_hosts},
        "feeder.test": farm_hosts,
        **{f"throwaway{n}.com": farm_hosts[:1] for n in range(5)},
        "www.casino.test": ["victim.test"],
        "victim.test": [],
        "adult-education.test": [],
    }
    rows = [
        (
            page_id,
            f"http://{host}/",
            "".join(f'<a href="http://{target}/">' for target in targets),
        )
        for page_id, (host, targets) in enumerate(links.items())
    ]
    spark.createDataFrame(rows, PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    domains = spark.createDataFrame(
        [("news.test", True), ("casino.test", False)], DOMAINS_SCHEMA
    )
    domains.write.parquet(f"{tmp_path}/seed_domains.parquet")

    verdicts = url_verdicts(spark, str(tmp_path)).orderBy("page_id").collect()

    weights = np.array(
        [
            [target in links[host] and target != host for target in links]
            for host in links
        ]
    )
    trust = solve_pagerank(weights, [host == "news.test" for host in links])
    distrust = solve_pagerank(weights.T, [host == "www.casino.test" for host in links])
    for row, *scores in zip(verdicts, trust, distrust):
        assert [row.trust, row.distrust] == pytest.approx(scores, abs=1e-4 * len(links))
        if row.decided_by == "links":
            assert (row.verdict == "block") == (scores[1] > max(scores[0], 0.01))
    blocked = {row.host: row.decided_by for row in verdicts if row.verdict == "block"}
    assert blocked == {"www.casino.test": "seed"} | dict.fromkeys(
        [*farm_hosts, "feeder.test"], "links"
    )


@pytest.mark.parametrize(
    ("plan", "tolerance"),
    [({}, 1e-8), (SHUFFLED_AND_SALTED, 0.05)],
    ids=["broadcast", "shuffled"],
)
def test_scores_match_exact_pagerank_within_tolerance(spark, plan, tolerance):
    rng = random.Random(0)
    links = [
        (rng.choice([0, rng.randrange(25)]), rng.randrange(30)) for _ in range(150)
    ]
    weights = np.zeros((30, 30))
    for source, target in links:
        weights[source, target] += source != target
    links = spark.createDataFrame(
        [*links, (None, 1), ("", 2)], "source string, target string"
    )
    seeds = [(0, True, 3), (0, True, 3), (1, True, 1), (2, True, 1), (2, False, 1)]
    seeds += [(3, None, 1), (None, True, 1), (4, True, None)]
    seeds = spark.createDataFrame(seeds, "host string, trusted boolean, weight int")

    with settings(spark, plan):
        reputation = compute_host_reputation(
            links, seeds, tolerance=tolerance
        ).collect()

    one_hot = np.eye(30)
    residuals = np.array(
        [
            solve_pagerank(weights, 3 * one_hot[0] + one_hot[1]),
            solve_pagerank(weights.T, one_hot[2]),
        ]
    )
    for row in reputation:
        residuals[:, int(row.host)] -= row.trust, row.distrust
    assert residuals.min() > -1e-9 and residuals.sum() < 30 * tolerance


def test_handles_empty_input(spark):
    assert compute_verdicts(spark.createDataFrame([], PAGES_SCHEMA)).collect() == []
