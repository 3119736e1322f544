"""Allow or block pages using URL rules, falling back to host reputation when no rule matches.

Hosts are seeded with the fractions of their pages that the rules allow and block. Trust then propagates along
links, as in Gyöngyi et al., "Combating Web Spam with TrustRank" (2004), and distrust along reversed links, as
in Krishnan and Raj, "Web Spam Detection with Anti-Trust Rank" (2006): a host gains trust from its inbound
links and distrust from its outbound links.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    flatten,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    startswith,
    struct,
    substring_index,
    transform,
    when,
)

from wardhouse.llm.expressions import ascii_lower, null_to_empty
from wardhouse.llm.link_graph import personalised_pagerank
from wardhouse.operators.joins import lookup_join
from wardhouse.runtime import materialize

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)
_PARENT_DOMAIN_PATTERN = r"\A[^.]+\.([^.]+\..*[^.\d].*)\z"


@dataclass(frozen=True)
class PropagationConfig:
    """Reputation propagation settings and blocking thresholds.

    Attributes:
        damping, steps: PageRank damping factor and iteration count. Reputation propagates at most ``steps`` hops.
        parent_weight: weight, in linking pages, of the implicit two-way edge between a host and its parent domain,
            which lets a host with no external links inherit its site's reputation. Set to zero to disable.
        min_distrust: minimum distrust needed to block. A fully blocked seed has at least ``1 - damping``.
        min_distrust_ratio: minimum ratio of distrust to trust, also needed to block.
    """

    damping: float = 0.85
    steps: int = 20
    parent_weight: float = 0.25
    min_distrust: float = 0.02
    min_distrust_ratio: float = 2.0


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Classify ``pages`` (page_id, url, html) using ``rules`` (host, path, verdict: allow or block) and the link graph.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The longest
    match wins, and block takes precedence on ties. Rules containing nulls are ignored.

    Returns one row per row of ``pages``, including duplicates and null ids: ``page_id``, ``host``,
    ``path``, ``rule`` (null if none matches), ``verdict``, and the host's ``trust`` and ``distrust``. A URL that
    is null or has no ``://`` gets an empty host and path, and is allowed like any unknown host.
    Null HTML has no links, and HTML is never truncated. Other columns are ignored.
    Empty ``pages`` gives an empty result, and empty ``rules`` allows every page.
    """
    url = null_to_empty("url")
    targets = transform(
        regexp_extract_all(null_to_empty("html"), lit(_LINKED_HOST_PATTERN)),
        ascii_lower,
    )
    parsed = pages.select(
        "page_id",
        ascii_lower(regexp_extract(url, _URL_PATTERN, 1)).alias("host"),
        regexp_extract(url, _URL_PATTERN, 2).alias("path"),
        array_distinct(targets).alias("targets"),
    )
    parsed = materialize(parsed, "urls")
    urls_with_rule = _with_matching_rule(parsed.drop("targets"), rules)
    reputations = materialize(
        _propagate_reputation(
            _build_host_edges(parsed, propagation), urls_with_rule, propagation
        ),
        "reputations",
    )

    trust, distrust = (coalesce(name, lit(0.0)) for name in ("trust", "distrust"))
    is_distrusted = (distrust >= propagation.min_distrust) & (
        distrust >= propagation.min_distrust_ratio * trust
    )
    is_blocked = coalesce("rule.blocks", is_distrusted)
    return lookup_join(urls_with_rule, reputations, "host", keys_like=parsed).select(
        "page_id",
        "host",
        "path",
        col("rule.name").alias("rule"),
        when(is_blocked, "block").otherwise("allow").alias("verdict"),
        trust.alias("trust"),
        distrust.alias("distrust"),
    )


def _with_matching_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best matching ``rule`` as a struct. Rules are looked up once per host, by domain suffix."""
    domain = ascii_lower(col("host"))
    name = concat(domain, "path")
    rule = struct(
        length(name).alias("length"),
        (col("verdict") == "block").alias("blocks"),
        name.alias("name"),
    )
    valid_rules = rules.select("host", "path", "verdict").dropna()
    rules_by_domain = valid_rules.groupBy(domain.alias("domain")).agg(
        collect_set(struct("path", rule.alias("rule"))).alias("rules")
    )
    rules_by_domain = materialize(rules_by_domain, "rules")
    max_labels = (
        rules_by_domain.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    )

    suffixes = array_distinct(
        array(*(substring_index("host", ".", -n) for n in range(1, max_labels + 1)))
    )
    domains = urls.select("host").distinct().withColumn("domain", explode(suffixes))
    rules_by_host = lookup_join(domains, rules_by_domain, "domain", "inner").groupBy(
        "host"
    )
    rules_by_host = materialize(
        rules_by_host.agg(flatten(collect_list("rules")).alias("rules")), "rules"
    )
    matching_rules = F.filter("rules", lambda entry: startswith("path", entry["path"]))
    return (
        lookup_join(urls, rules_by_host, "host")
        .withColumn("rule", array_max(matching_rules["rule"]))
        .drop("rules")
    )


def _build_host_edges(parsed: DataFrame, propagation: PropagationConfig) -> DataFrame:
    """Build ``(host, target, weight)`` edges between distinct hosts, weighted by the number of linking pages."""
    pages_with_host = parsed.where(col("host") != "")
    links = pages_with_host.select(
        "host", explode("targets").alias("target"), lit(1.0).alias("weight")
    )
    if propagation.parent_weight:
        parents = (
            pages_with_host.select("host")
            .distinct()
            .withColumn("parent", regexp_extract("host", _PARENT_DOMAIN_PATTERN, 1))
        )
        parents = parents.where(col("parent") != "")
        weight = lit(propagation.parent_weight)
        links = links.union(parents.select("host", "parent", weight)).union(
            parents.select("parent", "host", weight)
        )
    grouped_links = links.where(col("host") != col("target")).groupBy("host", "target")
    return materialize(grouped_links.agg(F.sum("weight").alias("weight")), "links")


def _propagate_reputation(
    links: DataFrame, urls_with_rule: DataFrame, propagation: PropagationConfig
) -> DataFrame:
    """Compute ``(host, trust, distrust)`` in a single PageRank run over the graph and a reversed copy of it."""

    def make_node(host_col: str, blocks: bool) -> Column:
        return struct(col(host_col).alias("host"), lit(blocks).alias("blocks"))

    def make_edge(src_col: str, dst_col: str, blocks: bool) -> Column:
        return struct(
            make_node(src_col, blocks).alias("node"),
            make_node(dst_col, blocks).alias("next"),
            "weight",
        )

    def make_seed(blocks: bool) -> Column:
        page_fraction = count_if(col("rule.blocks") == blocks) / count("*")
        return struct(
            make_node("host", blocks).alias("node"), page_fraction.alias("mass")
        )

    edges = links.select(
        inline(
            array(make_edge("host", "target", False), make_edge("target", "host", True))
        )
    )
    seeds = (
        urls_with_rule.groupBy("host")
        .agg(array(make_seed(False), make_seed(True)).alias("seeds"))
        .select(inline("seeds"))
    )
    scores = personalised_pagerank(
        edges, seeds.where(col("mass") > 0), propagation.damping, propagation.steps
    )
    # Round off floating-point differences caused by summation order, so reruns give the same verdicts.
    score = F.round("score", 10)
    blocks = col("node.blocks")
    return scores.groupBy("node.host").agg(
        F.max(when(~blocks, score)).alias("trust"),
        F.max(when(blocks, score)).alias("distrust"),
    )
