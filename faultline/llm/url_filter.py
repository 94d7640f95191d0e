"""Which pages to keep by their addresses: lists of rules, and reputation over links between hosts.

Rules decide what they fit.  All other hosts are judged by two kinds of personalised
PageRank: trust starts at pages that rules allow and follows links, as good sites seldom link
to bad ones; distrust starts at blocked pages and follows links backwards, to those that
vouch for them.  A host and its parent domain vouch for each other if both have pages.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.storage import materialize

DAMPING = 0.85
ROUNDS = 12
#: A host is blocked if distrust makes up more than this share of its scores.
MOST_DISTRUST = 0.5
#: Parts that the pages of one host are dealt to when they meet its verdict.
SALTS = 16

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Allows or blocks a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | F.endswith(host, F.lit("." + self.host))) & F.startswith(path, F.lit(self.path))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """A URL's host in lower case and its path; both empty without ``://``."""
    def part(n: int) -> Column:
        return F.coalesce(F.regexp_extract(url, _URL, n), F.lit(""))

    return F.translate(part(1), _UPPER, _LOWER), part(2)


def longest_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """``rule`` and ``verdict`` of the longest rule that fits, else null."""
    ordered = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    found = [F.when(rule.fits(host, path), F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict")))
             for rule in ordered]
    return F.coalesce(*found, F.lit(None).cast("struct<rule:string,verdict:string>"))


def host_links(pages: DataFrame, hosts: DataFrame, html: str = "html") -> DataFrame:
    """Distinct links (``src``, ``dst``) between different hosts: from pages, and between domains and their subdomains."""
    targets = F.transform(F.regexp_extract_all(html, F.lit(_LINK), 1), lambda host: F.translate(host, _UPPER, _LOWER))
    linked = pages.select(F.col("host").alias("src"), F.explode(F.array_distinct(targets)).alias("dst"))
    parent = hosts.select(F.col("host").alias("src"), F.regexp_extract("host", r"^[^.]+\.(.+)$", 1).alias("dst")).join(
        hosts.select(F.col("host").alias("dst")), "dst").select("src", "dst")
    links = linked.unionByName(parent).unionByName(parent.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return links.filter("src != '' and dst != '' and src != dst").distinct()


def reputation(links: DataFrame, seeds: DataFrame, rounds: int = ROUNDS, damping: float = DAMPING) -> DataFrame:
    """``host``, ``trust`` and ``distrust`` after ``rounds`` of both rankings.

    ``seeds`` holds ``kind`` (trust or distrust), ``host`` and ``weight``; the weights of a kind add up to 1.
    """
    ways = links.select(F.lit("trust").alias("kind"), F.col("src").alias("host"), F.col("dst").alias("to")).unionByName(
        links.select(F.lit("distrust").alias("kind"), F.col("dst").alias("host"), F.col("src").alias("to")))
    shares = ways.groupBy("kind", "host").agg((F.lit(damping) / F.count(F.lit(1))).alias("share"))
    ways = materialize(ways.join(shares, ["kind", "host"]), "host_links")
    start = seeds.select("kind", "host", (F.col("weight") * (1 - damping)).alias("score"))
    scores = start
    for n in range(1, rounds + 1):
        passed = ways.join(scores, ["kind", "host"]).select("kind", F.col("to").alias("host"), (F.col("score") * F.col("share")).alias("score"))
        scores = start.unionByName(passed).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        if n % 4 == 0:
            scores = materialize(scores, "host_scores")
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind)
    return scores.groupBy("host").agg(of("trust"), of("distrust"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``key``, ``host``, ``path``, the longest fitting ``rule`` or null, and the ``verdict``: allow or block.

    The rule decides, else the host's reputation; hosts that neither trust nor distrust
    reaches are allowed, and so are rows without a host.  Every row is judged by itself, so
    repeated rows and null keys come back as they are, and null pages link nowhere.
    """
    host, path = host_and_path(F.col(url))
    judged = pages.select(F.col(key).alias("key"), host.alias("host"), path.alias("path"), F.col(html).alias("html"))
    judged = judged.withColumn("found", longest_rule(rules, F.col("host"), F.col("path")))
    hosts = materialize(judged.filter("host != ''").groupBy("host").agg(
        F.count_if(F.col("found.verdict") == "allow").alias("trust"), F.count_if(F.col("found.verdict") == "block").alias("distrust")), "hosts")
    totals = hosts.agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust")).first()
    seeds = hosts.select("host", F.inline(F.array(*[
        F.struct(F.lit(kind).alias("kind"), (F.col(kind) / F.lit(max(totals[kind] or 0, 1))).alias("weight")) for kind in ("trust", "distrust")])))
    known = reputation(host_links(judged.select("host", "html"), hosts), seeds.filter("weight > 0"))
    bad = known.filter(F.col("distrust") > MOST_DISTRUST * (F.col("trust") + F.col("distrust"))).select(
        "host", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"), F.lit("block").alias("by_host"))
    salted = judged.drop("html").withColumn("salt", F.pmod(F.xxhash64("key", "path"), F.lit(SALTS)).cast("int"))
    return salted.join(bad, ["host", "salt"], "left").select(
        F.col("key").alias(key), "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", "by_host", F.lit("allow")).alias("verdict"))
