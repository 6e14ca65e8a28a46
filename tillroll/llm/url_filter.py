"""Allowing or blocking web pages by rules and by the company their hosts keep.

Rules decide the pages they fit.  For the others, trust flows from allowed
hosts along links between hosts (personalised PageRank), and distrust flows
from blocked hosts back to the hosts that link to them.  A host is blocked
when its distrust exceeds its trust by a factor.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
LINKED_HOST = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""


@dataclass(frozen=True)
class Rule:
    """Pages of ``host`` and its subdomains whose path starts with ``path`` are allowed or blocked."""

    host: str
    path: str
    allow: bool

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """``page_id, html, host, path``: the url's parts, both empty when it is null or has no ``://``."""
    url = F.coalesce(F.col("url"), F.lit(""))
    return pages.select(
        "page_id",
        "html",
        F.translate(F.regexp_extract(url, HOST_AND_PATH, 1), UPPER, LOWER).alias("host"),
        F.regexp_extract(url, HOST_AND_PATH, 2).alias("path"),
    )


def best_rule(rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The name of the longest rule that fits ``host`` and ``path``, and its verdict; null if none fits."""
    name, allow = F.lit(None).cast("string"), F.lit(None).cast("boolean")
    for rule in sorted(rules, key=lambda r: (len(r.name), len(r.host))):
        fits = rule.fits(F.col("host"), F.col("path"))
        name, allow = F.when(fits, rule.name).otherwise(name), F.when(fits, rule.allow).otherwise(allow)
    return name, allow


def host_links(pages: DataFrame) -> DataFrame:
    """``source, target, weight``: on how many pages one host links to another, as a share of its links."""
    linked = F.array_distinct(F.regexp_extract_all("html", F.lit(LINKED_HOST), 1))
    links = (
        pages.select(F.col("host").alias("source"), F.explode(linked).alias("target"))
        .withColumn("target", F.translate("target", UPPER, LOWER))
        .where("source != '' and source != target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("pages"))
    )
    out = links.groupBy("source").agg(F.sum("pages").alias("out_pages"))
    into = links.groupBy("target").agg(F.sum("pages").alias("in_pages"))
    return links.join(out, "source").join(into, "target")


def host_scores(seeds: DataFrame, links: DataFrame, damping: float = 0.85, rounds: int = 15) -> DataFrame:
    """``host, trust, distrust`` after ``rounds`` of propagation from ``seeds`` (the same columns)."""
    scores = seeds
    if links.isEmpty():
        return scores
    for _ in range(rounds):
        trust = links.join(scores, links.source == scores.host).select(
            F.col("target").alias("host"),
            (damping * F.col("trust") * F.col("pages") / F.col("out_pages")).alias("trust"),
            F.lit(0.0).alias("distrust"),
        )
        distrust = links.join(scores, links.target == scores.host).select(
            F.col("source").alias("host"),
            F.lit(0.0).alias("trust"),
            (damping * F.col("distrust") * F.col("pages") / F.col("in_pages")).alias("distrust"),
        )
        start = seeds.select("host", *[((1 - damping) * F.col(c)).alias(c) for c in ("trust", "distrust")])
        scores = saved(
            start.unionByName(trust)
            .unionByName(distrust)
            .groupBy("host")
            .agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
        )
    return scores


def judged_pages(pages: DataFrame, rules: Sequence[Rule], factor: float = 1.0) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    A host is a seed of trust when rules allow more than half of its pages,
    and of distrust when they block more than half; seeds share one unit each.
    Pages that no rule fits are blocked when their host's distrust is over
    ``factor`` times its trust; hosts without links to seeds, and pages
    without a host, are allowed.  Repeated rows are judged each time.
    """
    name, allow = best_rule(rules)
    parts = with_host_and_path(pages)
    ruled = parts.select("page_id", "host", "path", name.alias("rule"), allow.alias("allow"))
    most = {
        "trust": F.count_if("allow") > F.count("*") / 2,
        "distrust": F.count_if(~F.col("allow")) > F.count("*") / 2,
    }
    hosts = ruled.where("host != ''").groupBy("host").agg(*[m.cast("double").alias(c) for c, m in most.items()])
    totals = hosts.agg(*[F.greatest(F.sum(c), F.lit(1.0)).alias(f"all_{c}") for c in ("trust", "distrust")]).first()
    seeds = saved(
        hosts.select("host", *[(F.col(c) / F.lit(totals[f"all_{c}"] or 1.0)).alias(c) for c in ("trust", "distrust")])
    )
    links = saved(host_links(parts))
    bad = host_scores(seeds, links).where(F.col("distrust") > factor * F.col("trust")).select(
        F.col("host").alias("bad_host")
    )
    allowed_page = F.coalesce(F.col("allow"), F.col("bad_host").isNull())
    return ruled.join(bad, F.col("host") == F.col("bad_host"), "left").select(
        "page_id", "host", "path", "rule", F.when(allowed_page, "allow").otherwise("block").alias("verdict")
    )
