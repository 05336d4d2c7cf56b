"""Filtering web pages by url rules and by the company their hosts keep.

A rule such as ``example.com/en/`` covers a host with all its subdomains and every
path that starts with its own.  The longest rule that fits decides.  Pages no rule
fits are judged by their host's place in the link graph:

* trust starts at hosts whose pages the rules mostly allow and follows the links;
* distrust starts at hosts whose pages they mostly block and follows the links
  backwards, to the hosts that link there.

Both are personalised PageRank over host edges.  A host is blocked when its distrust
exceeds its trust by a multiple of what an average host holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starforge.llm.text import ascii_lower
from starforge.session import materialize
from starforge.tables import load

URL_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
DAMPING = 0.85
ROUNDS = 10
# Net distrust that blocks a host, in shares of an average host.
BLOCK_ABOVE = 0.3

_URL = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, _URL, 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of ``rules`` that fits as a struct (rule, verdict), or null."""

    def fits(rule: str) -> Column:
        rule_host, slash, rule_path = rule.partition("/")
        on_host = (host == rule_host) | host.endswith(f".{rule_host}")
        return on_host & path.startswith(slash + rule_path)

    longest_first = sorted(rules, key=lambda r: -len(r[0]))
    return F.coalesce(
        *(
            F.when(fits(rule), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")))
            for rule, verdict in longest_first
        )
    )


def host_edges(pages: DataFrame) -> DataFrame:
    """Distinct edges ``(source, target)`` between the hosts of ``pages (host, html)``.

    A host links to every other host its pages name in an absolute ``href``, and to
    its parent domain, which answers for it, and back.
    """
    linked = pages.select(
        F.col("host").alias("source"),
        F.explode(F.array_distinct(F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(_LINKED_HOST), F.lit(1)))).alias("target"),
    ).withColumn("target", ascii_lower(F.col("target")))
    parent = F.regexp_extract("host", r"^[^.]+\.([^.]+\..+)$", 1)
    owned = pages.select("host").distinct().select(F.col("host").alias("source"), parent.alias("target"))
    owned = owned.unionByName(owned.select(F.col("target").alias("source"), F.col("source").alias("target")))
    return linked.unionByName(owned).where("source <> target AND source <> '' AND target <> ''").distinct()


def rank_hosts(edges: DataFrame, seeds: DataFrame, damping: float = DAMPING, rounds: int = ROUNDS) -> DataFrame:
    """``(flow, host, rank)``: personalised PageRank of each flow over its own edges.

    ``edges (flow, source, target)`` and ``seeds (flow, host)``.  A round passes
    ``damping`` of each rank on in equal parts; the seeds share the rest.  What hosts
    without links would pass on is dropped, which scales a flow's ranks alike.  Degrees
    and each round's ranks are stored, so that the joins can split a host with very
    many edges.
    """
    degrees = materialize(edges.groupBy("flow", "source").agg(F.count("*").alias("degree")), "host-degrees")
    edges = materialize(edges.join(degrees, ["flow", "source"]), "host-edges")
    sizes = seeds.groupBy("flow").agg(F.count("*").alias("seeds"))
    jump = materialize(seeds.join(sizes, "flow").select("flow", "host", (1 / F.col("seeds")).alias("rank")), "seeds")
    restart = jump.withColumn("rank", F.col("rank") * (1 - damping))
    ranks = jump
    for _ in range(rounds):
        passed = edges.join(ranks.withColumnRenamed("host", "source"), ["flow", "source"]).select(
            "flow", F.col("target").alias("host"), (F.col("rank") * damping / F.col("degree")).alias("rank")
        )
        ranks = materialize(passed.unionByName(restart).groupBy("flow", "host").agg(F.sum("rank").alias("rank")), "host-ranks")
    return ranks


def judge_pages(
    pages: DataFrame, rules: Sequence[tuple[str, str]] = URL_RULES, block_above: float = BLOCK_ABOVE
) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict (allow or block) and the host's net distrust.

    ``pages`` needs ``page_id``, ``url`` and ``html``.  Urls that are null or have no
    ``://`` get an empty host and path; no rule fits them, and they are allowed.
    """
    url = F.col("url")
    parsed = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path")).withColumn(
        "fitting", fitting_rule(F.col("host"), F.col("path"), rules)
    )

    def share(verdict: str) -> Column:
        return F.avg(F.when(F.col("fitting.verdict") == verdict, 1.0).otherwise(0.0))

    hosts = materialize(
        parsed.where("host <> ''").groupBy("host").agg(share("allow").alias("allowed"), share("block").alias("blocked")), "hosts"
    )
    seeds = hosts.where("allowed > 0.5").select(F.lit("trust").alias("flow"), "host").unionByName(
        hosts.where("blocked > 0.5").select(F.lit("distrust").alias("flow"), "host")
    )
    links = materialize(host_edges(pages.select(url_host(url).alias("host"), "html")), "links")
    edges = links.select(F.lit("trust").alias("flow"), "source", "target").unionByName(
        links.select(F.lit("distrust").alias("flow"), F.col("target").alias("source"), F.col("source").alias("target"))
    )
    ranks = rank_hosts(edges, seeds)
    # The flows lose different shares at hosts without links, so each is brought to a sum of 1.
    flows = ranks.groupBy("flow").agg(F.sum("rank").alias("total"))
    share_of_flow = F.col("rank") / F.col("total")
    signed = F.when(F.col("flow") == "distrust", share_of_flow).otherwise(-share_of_flow)
    scores = (
        ranks.join(flows, "flow")
        .groupBy("host")
        .agg((F.sum(signed) * F.lit(hosts.count())).alias("distrust"))
    )
    return (
        parsed.join(materialize(scores, "host-scores"), "host", "left")
        .withColumn("distrust", F.coalesce("distrust", F.lit(0.0)))
        .select(
            "page_id",
            "host",
            "path",
            "fitting.rule",
            F.coalesce("fitting.verdict", F.when(F.col("distrust") > block_above, "block").otherwise("allow")).alias("verdict"),
            "distrust",
        )
    )


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Judge every page url by the rules and the link graph."""
    return judge_pages(load(spark, root, "pages"))
