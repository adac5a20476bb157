"""URL filtering with allow/block rules, falling back to host reputation from the link graph."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probewatch.llm.documents import with_struct_fields
from probewatch.llm.link_graph import propagate_trust
from probewatch.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    extract_host,
    match_longest_rule,
    extract_path,
)
from probewatch.sources.scratch import stage


@dataclass(frozen=True)
class ReputationConfig:
    """Settings for reputation propagation and host blocking.

    A host is blocked if its distrust exceeds its trust and is at least ``min_distrust`` times the
    average host's distrust.
    """

    damping: float = 0.85
    steps: int = 20
    min_distrust: float = 1.0


def classify_urls(
    pages: DataFrame,
    links: DataFrame,
    rules: Iterable[UrlRule],
    seeds: DataFrame | None = None,
    reputation: ReputationConfig = ReputationConfig(),
) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule`` and ``verdict`` for each page's ``url``.

    The longest matching rule sets the verdict. If none matches, ``rule`` is null and the verdict
    comes from the host's ``trust`` and ``distrust``, scaled to an average of 1 per host with pages.
    Both propagate over ``links`` (see ``link_graph``). Each host is seeded with the fractions of
    its pages that rules allow and block; ``seeds`` can add more, such as a blocklist of any size.

    Pages without a host are excluded from the graph and allowed.
    """
    parsed = pages.withColumns(
        {"host": extract_host("url"), "path": extract_path("url")}
    )
    with_rules = with_struct_fields(
        parsed, match_longest_rule(F.col("host"), F.col("path"), rules)
    )
    fractions = [
        (F.count_if(F.col("verdict") == verdict) / F.count("*")).alias(signal)
        for verdict, signal in ((ALLOW, "trust"), (BLOCK, "distrust"))
    ]
    hosts = stage(
        with_rules.filter(F.col("host") != "").groupBy("host").agg(*fractions)
    )
    all_seeds = (
        hosts if seeds is None else hosts.unionByName(seeds.select(*hosts.columns))
    )
    ranks = stage(
        propagate_trust(links, all_seeds, reputation.damping, reputation.steps)
    )

    n_hosts = hosts.count()
    trust = F.col("trust")
    distrust = F.col("distrust")
    is_distrusted = (distrust > trust) & (distrust >= reputation.min_distrust)
    return (
        with_rules.drop("trust", "distrust")
        .join(ranks, "host", "left")
        .withColumns(
            {name: F.zeroifnull(name) * n_hosts for name in ("trust", "distrust")}
        )
        .withColumn(
            "verdict",
            F.coalesce("verdict", F.when(is_distrusted, BLOCK).otherwise(ALLOW)),
        )
    )
