"""Test URL rules and compare host reputation with exact PageRank. All hosts are synthetic."""

from __future__ import annotations

import numpy as np

from probewatch.llm.link_graph import extract_host_links, propagate_trust
from probewatch.llm.url_filter import ReputationConfig, classify_urls
from probewatch.llm.urls import ALLOW, BLOCK, UrlRule
from tests.builders import make_df
from tests.comparison import assert_rows
from tests.llm.corpus import has_python_stage, with_conflicting_columns

PAGES = "url string, html string"
LINKS = "source string, target string"
SEEDS_SCHEMA = "host string, trust double, distrust double"


def test_longest_matching_rule_takes_precedence(spark):
    rules = [
        UrlRule(ALLOW, "com"),
        UrlRule(BLOCK, "a.com", "/en/"),
        UrlRule(ALLOW, "www.a.com", "/en/"),
    ]
    cases = [
        ("http://A.com/en/x?q=/1#f", "a.com", "/en/x", "a.com/en/", BLOCK),
        ("http://A.com/en/x?q=/1#f", "a.com", "/en/x", "a.com/en/", BLOCK),
        ("https://m.www.a.com/en/", "m.www.a.com", "/en/", "www.a.com/en/", ALLOW),
        ("https://nota.com/en/", "nota.com", "/en/", "com/", ALLOW),
        ("https://a.com/EN/", "a.com", "/EN/", "com/", ALLOW),
        # No rule matches the empty path, and most other pages on this host are blocked.
        ("https://a.com?x=http://b.com/", "a.com", "", None, BLOCK),
        ("x://É.com:80/\n", "É.com:80", "/\n", None, ALLOW),
        ("a.com/en/", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, [(case[0], None) for case in cases], PAGES)
    )
    classified_df = classify_urls(
        pages_df,
        extract_host_links(pages_df),
        rules,
        reputation=ReputationConfig(steps=1),
    )
    assert not has_python_stage(classified_df)
    assert_rows(classified_df.select("url", "host", "path", "rule", "verdict"), cases)


def test_blocks_hosts_linking_to_blocked_host_unless_linked_from_trusted_host(spark):
    def make_page(host, *targets):
        anchors = "".join(
            f"<A class=x HREF='//{target.upper()}/p'>x</a>" for target in targets
        )
        return (
            f"http://{host}/",
            f"<a href='/local'>{anchors}<link href='http://style.test/'>",
        )

    pages = [
        make_page("good", "critic"),
        make_page("spam", "victim"),
        make_page("farm", "spam", "listed"),
    ]
    pages += [make_page("critic", "spam"), make_page("victim"), make_page("island")]
    pages_df = make_df(spark, pages, PAGES)
    seeds_df = make_df(spark, [("listed", 0.0, 1.0)], SEEDS_SCHEMA)
    rules = [UrlRule(ALLOW, "good"), UrlRule(BLOCK, "spam")]
    reputation = ReputationConfig(steps=4, min_distrust=0.5)
    classified_df = classify_urls(
        pages_df, extract_host_links(pages_df), rules, seeds_df, reputation
    )
    assert_rows(
        classified_df.where(f"verdict = '{BLOCK}'").select("host"),
        [("spam",), ("farm",)],
    )


def test_propagation_converges_to_personalized_pagerank(spark):
    rng = np.random.default_rng(0)
    adjacency = (rng.random((12, 12)) < 0.25) & ~np.eye(12, dtype=bool)
    adjacency[1:, 0], adjacency[0] = True, False
    pairs = [(str(source), str(target)) for source, target in np.argwhere(adjacency)]
    links_df = make_df(
        spark, [*pairs, pairs[0], ("3", "3"), ("3", None), ("", "4")], LINKS
    )
    weights = rng.random((12, 2))
    seeds_df = make_df(
        spark, [(str(host), *pair) for host, pair in enumerate(weights)], SEEDS_SCHEMA
    )

    def solve_pagerank(edges, restart):
        restart = restart / restart.sum()
        degrees = edges.sum(1, keepdims=True)
        transitions = np.where(degrees > 0, edges / np.maximum(degrees, 1), restart)
        return np.linalg.solve(np.eye(12) - 0.4 * transitions.T, 0.6 * restart)

    actual = (
        propagate_trust(links_df, seeds_df, damping=0.4, steps=10).toArrow().to_pandas()
    )
    actual = actual.set_index(actual["host"].astype(int)).sort_index()
    assert np.allclose(
        actual["trust"], solve_pagerank(adjacency, weights[:, 0]), atol=1e-4
    )
    assert np.allclose(
        actual["distrust"], solve_pagerank(adjacency.T, weights[:, 1]), atol=1e-4
    )


def test_classify_urls_handles_empty_input(spark):
    pages_df = make_df(spark, [], PAGES)
    assert classify_urls(
        pages_df, extract_host_links(pages_df), [], reputation=ReputationConfig(steps=1)
    ).isEmpty()
