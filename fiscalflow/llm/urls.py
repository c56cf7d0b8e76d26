"""URL filter: explicit rules first, then trust and distrust that spread over links between hosts.

Trust starts at hosts with allowed pages and follows links; distrust starts at hosts with blocked
pages and goes against them, to those that link there. Both are personalised PageRanks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalflow.llm.text import lower_ascii
from fiscalflow.session import materialize, read_table

#: (host, path start, verdict); a rule covers its host and all subdomains.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
DAMPING = 0.85
#: Propagation ends when no host's trust or distrust grows by more than this share of it.
TOLERANCE = 1e-4
#: Rounds of propagation between two writes of the hosts' state.
ROUNDS_PER_WRITE = 3
#: A host is blocked if its distrust is more than so many times its trust.
BLOCK_RATIO = 2.0

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINK = r"(?i)\shref\s*=\s*[\"']?\s*(?:https?:)?//([^/?#\"'\s>]+)"


def host(url: Column) -> Column:
    """What follows the first ``://``, up to the path, A to Z lower-cased; empty if there is none."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")))


def path(url: Column) -> Column:
    """The path of a URL without query and fragment."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def matching_rule(rules: tuple[tuple[str, str, str], ...]) -> Column:
    """Struct of ``rule`` and ``verdict`` of the longest rule that fits ``host`` and ``path``."""
    found = F.lit(None).cast("struct<rule string, verdict string>")
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == name) | F.col("host").endswith("." + name)) & F.col("path").startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """``source``, ``target`` and number of links between different hosts, from ``host`` and ``html``."""
    targets = F.regexp_extract_all("html", F.lit(LINK), 1)
    links = pages.select(F.col("host").alias("source"), F.explode(targets).alias("target"))
    links = links.withColumn("target", lower_ascii(F.col("target")))
    return links.where("source != target AND source != ''").groupBy("source", "target").agg(F.count("*").alias("n"))


def spread(links: DataFrame, seeds: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """``host``, ``trust`` and ``distrust`` after propagation to every host that links lead to.

    ``seeds`` has the trust and distrust that each host starts from and is reset to. A host hands
    trust to those it links to and distrust to those that link to it, in proportion to the links.
    """
    links = materialize(links, "links")
    out = links.groupBy("source").agg(F.sum("n").alias("all"))
    into = links.groupBy("target").agg(F.sum("n").alias("all"))
    share = (F.col("n") / F.col("all") * DAMPING).alias("share")
    arcs = materialize(
        links.join(out, "source").select(F.col("source").alias("host"), F.col("target").alias("to"), share, F.lit(True).alias("forth"))
        .union(links.join(into, "target").select("target", "source", share, F.lit(False))),
        "arcs",
    )
    reset = seeds.select("host", (F.col("trust") * (1 - DAMPING)).alias("trust"), (F.col("distrust") * (1 - DAMPING)).alias("distrust"))
    state, moving = reset, not arcs.isEmpty()
    while moving:
        # From the reset values on, both only grow, and a host reached for the first time grows by all it has.
        before = state.select("host", F.col("trust").alias("old_trust"), F.col("distrust").alias("old_distrust"))
        for _ in range(ROUNDS_PER_WRITE):
            given = state.join(arcs, "host").select(
                F.col("to").alias("host"),
                F.when(F.col("forth"), F.col("trust") * F.col("share")).otherwise(0.0).alias("trust"),
                F.when(F.col("forth"), 0.0).otherwise(F.col("distrust") * F.col("share")).alias("distrust"),
            )
            state = given.union(reset).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
        state = materialize(state, "trust")
        grown = lambda name: F.col(name) - F.coalesce(f"old_{name}", F.lit(0.0)) > tolerance * F.col(name)
        moving = not state.join(before, "host", "left").where(grown("trust") | grown("distrust")).isEmpty()
    return state


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` per row of ``pages``.

    Where no rule fits, the verdict is the host's. Hosts that neither trust nor distrust reaches
    are allowed, and so are rows without a host. A null ``html`` has no links.
    """
    named = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), "html")
    judged = named.withColumn("found", matching_rule(rules))
    counted = lambda verdict: F.sum(F.when(F.col("found.verdict") == verdict, 1.0).otherwise(0.0))
    seeds = materialize(
        judged.where("host != '' AND found IS NOT NULL")
        .groupBy("host")
        .agg(counted("allow").alias("trust"), counted("block").alias("distrust")),
        "seeds",
    )
    scores = spread(host_links(named), seeds)
    bad = F.coalesce(F.col("distrust") > BLOCK_RATIO * F.col("trust"), F.lit(False))
    return judged.join(scores, "host", "left").select(
        "page_id", "host", "path", "found.rule",
        F.coalesce("found.verdict", F.when(bad, "block").otherwise("allow")).alias("verdict"),
        "trust", "distrust",
    )


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """Rule and verdict for the URL of every page."""
    return judge_urls(read_table(spark, root, "pages"))
