"""Build the host-level link graph and run personalised PageRank on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probewatch.llm.expressions import ascii_lower
from probewatch.llm.urls import extract_host
from probewatch.operators.skew import join_null_safe
from probewatch.sources.scratch import stage

_HREF_HOST_PATTERN = (
    r"""(?i)<a\b[^<>]*?\shref\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)
_STEPS_PER_STAGE = 5


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract the ``source`` and ``target`` hosts of absolute links in each page's ``html``."""
    targets = F.array_distinct(
        F.regexp_extract_all("html", F.lit(_HREF_HOST_PATTERN), 1)
    )
    links = pages.select(
        extract_host("url").alias("source"), F.explode(targets).alias("target")
    )
    return links.withColumn("target", ascii_lower(F.col("target")))


def propagate_trust(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, steps: int = 20
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` per ``host`` from seed weight columns of the same names.

    Trust propagates along links (TrustRank; Gyöngyi et al., 2004). Distrust propagates in reverse,
    to hosts that link to bad hosts (Krishnan and Raj, 2006). Both scores are personalised PageRank
    after ``steps`` power iterations; each sums to 1, or is 0 if it has no seeds. Hosts reached by
    neither signal are omitted. Links are deduplicated, and self-links and links with a missing
    host are ignored.
    """
    edges = _build_edges(links)
    seed_weights = seeds.unpivot(
        "host", ["trust", "distrust"], "signal", "mass"
    ).filter("mass > 0")
    restart = ranks = stage(
        seed_weights.withColumn("mass", F.col("mass").cast("double"))
    )
    for step in range(1, steps + 1):
        # This join shuffles both sides, so Spark can split skewed high-degree hosts across tasks.
        contributions = join_null_safe(
            edges, ranks, ["signal", "host"], "inner"
        ).select(
            "signal",
            F.col("neighbour").alias("host"),
            (damping * F.col("mass") / F.col("degree")).alias("mass"),
        )
        incoming_mass = contributions.unionByName(restart)
        ranks = incoming_mass.groupBy("signal", "host").agg(F.sum("mass").alias("mass"))
        if step % _STEPS_PER_STAGE == 0 or step == steps:
            ranks = stage(ranks)

    # Normalising to a sum of 1 is equivalent to redistributing dangling-node mass to the seeds.
    totals = dict(ranks.groupBy("signal").sum("mass").collect())
    score_exprs = [
        F.sum(
            F.when(
                F.col("signal") == signal, F.col("mass") / totals.get(signal, 1)
            ).otherwise(0.0)
        )
        for signal in ("trust", "distrust")
    ]
    return ranks.groupBy("host").agg(*score_exprs).toDF("host", "trust", "distrust")


def _build_edges(links: DataFrame) -> DataFrame:
    """Build the directed edges for each signal, with each host's out-degree."""
    valid_links = links.filter("source != target AND source != '' AND target != ''")
    distinct_links = stage(valid_links.select("source", "target").distinct())
    edges = distinct_links.selectExpr(
        "stack(2, 'trust', source, target, 'distrust', target, source) AS (signal, host, neighbour)"
    )
    degrees = edges.groupBy("signal", "host").agg(F.count("*").alias("degree"))
    return stage(join_null_safe(edges, degrees, ["signal", "host"], "inner"))
