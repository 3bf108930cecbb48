"""Judging page urls: fixed host and path rules first, then trust that spreads over the host graph.

Trust starts at hosts with allowed pages and follows links (personalised
PageRank).  Distrust starts at hosts with blocked pages and runs against the
links: a host that links to blocked hosts becomes suspect.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partflow.llm.exact_duplicates import LOWER, UPPER
from partflow.llm.texts import read_table, stored

#: Verdict and rule; a rule is a host, which stands for its subdomains too, and the start of a path.
RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
#: Host of an absolute link in a page.
_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """The part after the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """``struct(rule, verdict)`` of the longest rule that fits, or null."""

    def fits(rule: str) -> Column:
        name, slash, start = rule.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)

    longest_last = sorted(rules, key=lambda r: len(r[1]))
    return reduce(
        lambda rest, r: F.when(fits(r[1]), F.struct(F.lit(r[1]).alias("rule"), F.lit(r[0]).alias("verdict"))).otherwise(rest),
        longest_last,
        F.lit(None).cast("struct<rule:string,verdict:string>"),
    )


def host_edges(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``source, target, share`` between different hosts; a host's shares add up to 1.

    A host points to each host that its pages link to, by the number of links,
    and to its parent domain, as a subdomain belongs to its site.
    """
    hosts = pages.select(host_of(F.col(url_col)).alias("source"), F.col(html_col).alias("html")).where("source <> ''")
    links = hosts.select("source", F.explode(F.regexp_extract_all("html", F.lit(_LINK), 1)).alias("target")).select(
        "source", F.translate("target", UPPER, LOWER).alias("target")
    )
    parents = hosts.select("source").distinct().select(
        "source", F.regexp_extract("source", r"^[^.]+\.([^.]+\..+)$", 1).alias("target")
    )
    edges = links.unionByName(parents).where("target <> '' and source <> target").groupBy("source", "target").count()
    total = edges.groupBy("source").agg(F.sum("count").alias("total"))
    return edges.join(total, "source").select("source", "target", (F.col("count") / F.col("total")).alias("share"))


def spread_trust(edges: DataFrame, seeds: DataFrame, tolerance: float = 1e-6, damping: float = 0.85) -> DataFrame:
    """``host, trust, distrust`` over ``edges (source, target, share)``, once all scores together change by less than ``tolerance``.

    ``seeds (host, trusted, blocked)`` holds non-negative weights.  Trust follows the
    edges and distrust goes against them, both returning to their seeds with a
    probability of ``1 - damping`` in each round.
    """
    forward = edges.select(F.lit("trust").alias("kind"), "source", "target", "share")
    back = edges.select(F.col("target").alias("source"), F.col("source").alias("target"), "share")
    reverse = back.join(back.groupBy("source").agg(F.sum("share").alias("total")), "source").select(
        F.lit("distrust").alias("kind"), "source", "target", (F.col("share") / F.col("total")).alias("share")
    )
    moves = stored(forward.unionByName(reverse), "host-edges")
    long_seeds = seeds.select("host", F.expr("stack(2, 'trust', trusted, 'distrust', blocked) as (kind, weight)"))
    totals = long_seeds.groupBy("kind").agg(F.sum("weight").alias("total"))
    start = stored(
        long_seeds.where("weight > 0").join(F.broadcast(totals), "kind").select(
            "kind", "host", (F.col("weight") / F.col("total")).alias("score")
        ),
        "host-seeds",
    )
    scores = start
    change = 1.0
    while change >= tolerance:
        moved = scores.join(moves, (scores["host"] == moves["source"]) & (scores["kind"] == moves["kind"])).select(
            scores["kind"], F.col("target").alias("host"), (F.col("score") * F.col("share") * damping).alias("score"), F.lit(0.0).alias("old")
        )
        kept = start.select("kind", "host", (F.col("score") * (1 - damping)).alias("score"), F.lit(0.0).alias("old"))
        before = scores.select("kind", "host", F.lit(0.0).alias("score"), F.col("score").alias("old"))
        step = stored(
            moved.unionByName(kept).unionByName(before).groupBy("kind", "host").agg(F.sum("score").alias("score"), F.sum("old").alias("old")),
            "host-scores",
        )
        change = step.agg(F.sum(F.abs(F.col("score") - F.col("old")))).first()[0] or 0.0
        scores = step.where("score > 0").select("kind", "host", "score")
    return scores.groupBy("host").agg(
        *(F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)).alias(kind) for kind in ("trust", "distrust"))
    )


def judge_urls(
    pages: DataFrame,
    rules: list[tuple[str, str]],
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    threshold: float = 0.5,
) -> DataFrame:
    """``page_id, host, path, rule, verdict, distrust_share`` of every page.

    The longest fitting rule decides.  Other pages are blocked if distrust makes up
    more than ``threshold`` of all trust and distrust that reached their host, and
    allowed otherwise, also when nothing reached it.  A null url or one without ``://`` has
    an empty host and path and is allowed.  Repeated rows are judged each time;
    other columns are ignored.
    """
    parts = pages.select(
        F.col(id_col).alias("page_id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path")
    )
    judged = parts.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    seeds = judged.where("match is not null").groupBy("host").agg(
        F.count_if(F.col("match.verdict") == "allow").alias("trusted"),
        F.count_if(F.col("match.verdict") == "block").alias("blocked"),
    )
    scores = stored(spread_trust(host_edges(pages, url_col, html_col), seeds).select(
        "host", (F.col("distrust") / (F.col("trust") + F.col("distrust"))).alias("distrust_share")
    ), "host-verdicts")
    by_host = F.when(F.col("distrust_share") > threshold, "block").otherwise("allow")
    return judged.join(scores, "host", "left").select(
        "page_id", "host", "path", "match.rule", F.coalesce("match.verdict", by_host).alias("verdict"), "distrust_share"
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page with its host, path, fitting rule and verdict."""
    return judge_urls(read_table(spark, tables_dir, "pages"), RULES)
