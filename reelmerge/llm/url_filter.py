"""Allowing and blocking pages by URL: rules on host and path, and for other pages the standing of their host.

A host's standing comes from the link graph.  Trust starts at hosts with pages that rules allow and flows along links
(personalised PageRank); distrust starts at hosts with pages that rules block and flows against links, so that those who
link to blocked hosts get some.  Everything is DataFrame work; ranks are written to the shared folder as they evolve.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmerge.sinks.tables import write_table


class Rule(NamedTuple):
    """Allows or blocks a host with all its subdomains, for paths that begin with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    text = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(text, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(text, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), path


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``size, rule, verdict``; null if none does."""
    fitting = [F.when(((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path), F.struct(
        F.lit(len(rule.host + rule.path)).alias("size"), F.lit(rule.host + rule.path).alias("rule"),
        F.lit(rule.verdict).alias("verdict"))) for rule in rules]
    return F.array_max(F.array(*fitting)) if fitting else F.lit(None).cast("struct<size:int,rule:string,verdict:string>")


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts, from ``host`` and ``html``: ``source, target, links``."""
    found = F.expr(r"""regexp_extract_all(html, '(?i)<a\\s[^>]*?href\\s*=\\s*["'']?\\s*((?:https?:)?//[^"''\\s>]+)', 1)""")
    links = pages.select(F.col("host").alias("source"), F.explode(F.array_distinct(found)).alias("url"))
    target, _ = url_parts(F.when(F.col("url").startswith("//"), F.concat(F.lit("http:"), "url")).otherwise(F.col("url")))
    return links.select("source", target.alias("target")).filter("source <> target and source <> '' and target <> ''") \
        .groupBy("source", "target").agg(F.count("*").alias("links"))


def propagate(seeds: DataFrame, edges: DataFrame, damping: float = 0.85,
              tolerance: float = 1e-6) -> DataFrame:
    """Personalised PageRank: ``host, rank`` from seeds ``host, weight`` along ``source, target, links``.

    Rank that reaches a host without links goes back to the seeds.  That raises all ranks by one factor, so it is left
    out on the way and the ranks are scaled to a sum of 1 at the end.  Stops when no new host was reached and no rank
    grew by more than ``tolerance`` of itself; none can then grow faster later.  Hosts that no rank reaches are absent.
    """
    total = seeds.agg(F.sum("weight")).first()[0]
    seeds = seeds.filter("weight > 0").select("host", (F.col("weight") / F.lit(float(total or 1))).alias("seed"))
    ranks = write_table(seeds.withColumnRenamed("seed", "rank"), "host-ranks")
    if edges.isEmpty() or not total:  # nothing flows, so the seeds keep what they have
        return ranks
    out = edges.groupBy("source").agg(F.sum("links").alias("all"))
    shares = write_table(edges.join(out, "source").select("source", "target", (F.col("links") / F.col("all")).alias("share")),
                         "link-shares")
    while True:
        sent = ranks.withColumnRenamed("host", "source").join(shares, "source")
        flows = sent.groupBy(F.col("target").alias("host")).agg(F.sum(F.col("rank") * F.col("share")).alias("flow"))
        rank = F.coalesce("flow", F.lit(0.0)) * damping + F.coalesce("seed", F.lit(0.0))
        after = write_table(flows.join(seeds, "host", "full").select("host", rank.alias("rank")), "host-ranks")
        grown = after.withColumnRenamed("rank", "new").join(ranks, "host", "left").filter(
            F.col("rank").isNull() | (F.col("new") - F.col("rank") > tolerance * F.col("new")))
        ranks = after
        if grown.isEmpty():
            break
    whole = ranks.agg(F.sum("rank")).first()[0]
    return ranks.select("host", (F.col("rank") / F.lit(whole)).alias("rank"))


def judge_pages(pages: DataFrame, rules: list[Rule], balance: float = 1.0) -> DataFrame:
    """Judge every page: ``page_id, host, path, rule, verdict``, one row per row of ``pages``.

    ``pages`` has ``page_id, url, html``.  The longest rule that fits decides.  Without one, a page is blocked if its
    host's distrust is more than ``balance`` times its trust, and else allowed; hosts that neither reaches are allowed,
    as are pages without a host.
    """
    host, path = url_parts(F.col("url"))
    judged = pages.select(F.col("page_id").cast("long").alias("page_id"), host.alias("host"), path.alias("path"), "html")
    judged = judged.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    seeds = judged.filter("host <> ''").groupBy("host").agg(
        F.count_if(F.col("found.verdict") == "allow").alias("allowed"),
        F.count_if(F.col("found.verdict") == "block").alias("blocked"))
    seeds = write_table(seeds, "host-seeds")
    edges = write_table(host_links(judged), "host-links")
    back = edges.select(F.col("target").alias("source"), F.col("source").alias("target"), "links")
    trust = propagate(seeds.select("host", F.col("allowed").alias("weight")), edges).withColumnRenamed("rank", "trust")
    distrust = propagate(seeds.select("host", F.col("blocked").alias("weight")), back).withColumnRenamed("rank", "distrust")
    standing = trust.join(distrust, "host", "full").select(
        "host", (F.coalesce("distrust", F.lit(0.0)) > balance * F.coalesce("trust", F.lit(0.0))).alias("distrusted"))
    standing = write_table(standing, "host-standing")
    return judged.drop("html").join(standing, "host", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("distrusted"), "block").otherwise("allow")).alias("verdict"))
