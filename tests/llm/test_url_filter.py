"""Tests for URL rules and host reputation on synthetic sites."""

import random

import numpy as np
import pytest

from tests.building import create_df, values
from tests.llm.corpus import with_conflicting_columns
from wardhouse.llm import link_graph
from wardhouse.llm.url_filter import PropagationConfig, classify_urls

PAGES = "page_id long, url string, html string"
RULES = "host string, path string, verdict string"


def test_pagerank_matches_matrix_iteration_when_hubs_are_split(spark, monkeypatch):
    monkeypatch.setattr(link_graph, "BUNDLE_EDGES", 3)
    rng, steps = random.Random(5), 7
    weights = {
        (rng.choice([0, rng.randrange(15)]), rng.randrange(20)): rng.random()
        for _ in range(60)
    }
    matrix, seed_masses = np.zeros((20, 20)), np.zeros(20)
    for edge, weight in weights.items():
        matrix[edge] = weight
    matrix /= np.maximum(matrix.sum(axis=1, keepdims=True), 1e-9)
    seed_masses[[0, 19]] = 1.0, 0.5
    expected = sum(
        0.2 * seed_masses @ np.linalg.matrix_power(0.8 * matrix, step)
        for step in range(steps + 1)
    )

    edges_df = create_df(
        spark,
        "node int, next int, weight double",
        *((*edge, weight) for edge, weight in weights.items()),
    )
    seeds_df = create_df(spark, "node int, mass double", (0, 1.0), (19, 0.5))
    scores = dict(
        values(link_graph.personalised_pagerank(edges_df, seeds_df, 0.8, steps))
    )
    assert [scores.get(node, 0) for node in range(20)] == pytest.approx(expected)


def test_blocks_hosts_linking_to_blocked_hosts_unless_linked_from_trusted_hosts(spark):
    outlinks = {
        "good.test": ["news.test"],
        "news.test": ["bad.test"],
        "farm.test": ["BAD.test"],
        "feeder.test": ["farm.test"],
        "bad.test": ["victim.test"],
        "victim.test": [],
    }
    pages = [
        (
            page_id,
            f"https://{host}/",
            "".join(f"<A class=x HREF='//{target}/p'>" for target in targets),
        )
        for page_id, (host, targets) in enumerate(outlinks.items())
    ]
    rules_df = create_df(
        spark, RULES, ("good.test", "/", "allow"), ("bad.test", "/", "block")
    )
    actual = values(
        classify_urls(
            create_df(spark, PAGES, *pages), rules_df, PropagationConfig(steps=3)
        ),
        "host",
        "verdict",
    )
    assert [host for host, verdict in actual if verdict == "block"] == [
        "bad.test",
        "farm.test",
        "feeder.test",
    ]


def test_applies_longest_matching_rule_and_classifies_edge_case_urls(spark, as_if_huge):
    rules = [
        ("org", "/", "allow"),
        ("Site.org", "/es/", "block"),
        ("site.org", "/es/", "allow"),
    ]
    rules.append(("org", None, "block"))
    long_path = "/" + "x" * 100_000
    expected = {
        "HTTP://A.Site.ORG/es/x?u=ftp://b/#c": (
            "a.site.org",
            "/es/x",
            "site.org/es/",
            "block",
        ),
        "http://website.org/es/": ("website.org", "/es/", "org/", "allow"),
        "http://other.org/ES/": ("other.org", "/ES/", "org/", "allow"),
        "http://b.site.org?/es/": ("b.site.org", "", None, "block"),
        "http://É.org:80/": ("É.org:80", "/", None, "allow"),
        f"://org{long_path}": ("org", long_path, "org/", "allow"),
        "site.org/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = [(page_id or None, url, None) for page_id, url in enumerate(expected)] * 2
    pages_df = with_conflicting_columns(create_df(spark, PAGES, *pages)).selectExpr(
        "*", "1 AS host", "2 AS rule"
    )
    classified_df = classify_urls(
        pages_df, create_df(spark, RULES, *rules), PropagationConfig(steps=2)
    )
    actual = values(classified_df, "page_id", "host", "path", "rule", "verdict")
    assert actual == [
        (page_id or None, *row)
        for page_id, row in enumerate(expected.values())
        for _ in range(2)
    ]


def test_classify_urls_handles_empty_input(spark):
    assert (
        classify_urls(
            create_df(spark, PAGES), create_df(spark, RULES), PropagationConfig(steps=1)
        ).collect()
        == []
    )
