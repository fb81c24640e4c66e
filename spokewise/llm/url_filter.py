"""Judge URLs by allow and block rules, and hosts without a rule by whom they link to and who links to them.

Trust starts at hosts with allowed pages and follows links forward: trusted sites link to good
ones. Distrust starts at hosts with blocked pages and follows links backwards: whoever links to a
bad site is suspect. Both are personalised PageRanks over the host graph. A host is blocked
where distrust makes up more than ``most_distrust`` of the two.

Links are summed per pair of hosts before the first round, so rounds work on the host graph, not
on pages. Each round is one join and one partial sum. Every few rounds ranks are written out and compared with
those of the round before; rounds end when ranks have settled and no new host is reached.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.session import written

Rule = tuple[str, str, str]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """``struct(length, rule, action)`` of the longest rule that fits, or NULL.

    A rule ``(action, host, path)`` fits its host and all subdomains where the URL's path starts with the rule's.
    """
    fitting = [
        F.when(
            ((host == h) | host.endswith("." + h)) & path.startswith(p),
            F.struct(F.lit(len(h + p)).alias("length"), F.lit(h + p).alias("rule"), F.lit(action).alias("action")),
        )
        for action, h, p in rules
    ]
    return F.array_max(F.array(*fitting)) if fitting else F.lit(None).cast("struct<length:int,rule:string,action:string>")


def page_links(pages: DataFrame) -> DataFrame:
    """``(source, target)`` hosts of the links in ``html``; links within a host are left out."""
    found = F.explode(F.regexp_extract_all("html", F.lit(r"""(?i)\bhref\s*=\s*["']?((?:https?:)?//[^"'\s>]+)"""), F.lit(1)))
    links = pages.select(url_host(F.col("url")).alias("source"), found.alias("link"))
    target = url_host(F.regexp_replace("link", "^//", "http://"))
    return links.select("source", target.alias("target")).where("source != '' and target != '' and source != target")


def propagate(seeds: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-6, written_every: int = 4) -> DataFrame:
    """Personalised PageRank of several kinds at once.

    ``seeds``: ``(kind, host, seed)``, each kind adding up to 1. ``edges``: ``(kind, source, target, weight)``, where the
    weights of a source add up to 1. Returns ``(kind, host, rank)`` once a round changes ranks by less than ``tolerance`` in sum
    and reaches no new host.
    """
    start = seeds.select("kind", "host", (F.col("seed") * (1 - damping)).alias("rank"))
    ranks = seeds.select("kind", "host", F.col("seed").alias("rank"))
    for i in count(1):
        compared = i % written_every == 0
        known = ranks.select("kind", "host", F.lit(0.0).alias("rank"), F.col("rank").alias("before"), F.lit(1).alias("known"))
        sent = ranks.join(edges, (ranks["kind"] == edges["kind"]) & (ranks["host"] == edges["source"])).select(
            ranks["kind"], F.col("target").alias("host"), (F.col("rank") * F.col("weight") * damping).alias("rank")
        )
        ranks = start.unionByName(sent)
        if not compared:
            ranks = ranks.groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
            continue
        ranks = ranks.unionByName(known, allowMissingColumns=True).groupBy("kind", "host").agg(*[F.sum(c).alias(c) for c in ("rank", "before", "known")])
        ranks = written(ranks, "host-ranks")
        change, new = ranks.agg(F.sum(F.abs(F.col("rank") - F.coalesce("before", F.lit(0.0)))), F.count_if(F.col("known").isNull())).first()
        ranks = ranks.select("kind", "host", "rank")
        if not new and (change or 0.0) < tolerance:
            return ranks


def _weighted(links: DataFrame, kind: str, source: str, target: str) -> DataFrame:
    """Edges of one direction; the weights of a source's edges add up to 1."""
    out = links.groupBy(source).agg(F.sum("n").alias("all"))
    return links.join(out, source).select(F.lit(kind).alias("kind"), F.col(source).alias("source"), F.col(target).alias("target"), (F.col("n") / F.col("all")).alias("weight"))


def judge_urls(pages: DataFrame, links: DataFrame, rules: list[Rule], most_distrust: float = 0.6) -> DataFrame:
    """A verdict for every page.

    ``pages`` needs ``page_id`` and ``url``; ``links`` holds ``(source, target)`` hosts. Returns ``page_id``, ``host``,
    ``path``, ``rule`` (the longest that fits, else NULL), ``verdict`` (``allow`` or ``block``) and the host's
    ``trust`` and ``distrust``. Hosts that neither reaches are allowed. NULL and malformed URLs have an empty host
    and path and are allowed. One row per row of ``pages``.
    """
    parsed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    parsed = written(parsed.withColumn("fit", longest_rule(F.col("host"), F.col("path"), rules)), "url-rules")
    pairs = written(links.where("source != target").groupBy("source", "target").agg(F.count("*").alias("n")), "host-links")
    edges = written(_weighted(pairs, "allow", "source", "target").unionByName(_weighted(pairs, "block", "target", "source")), "host-edges")
    ruled = parsed.where("fit is not null and host != ''").groupBy(F.col("fit.action").alias("kind"), "host").agg(F.lit(1.0).alias("one"))
    totals = ruled.groupBy("kind").agg(F.sum("one").alias("all"))
    seeds = written(ruled.join(totals, "kind").select("kind", "host", (F.col("one") / F.col("all")).alias("seed")), "host-seeds")
    ranks = propagate(seeds, edges).groupBy("host").agg(
        *[F.sum(F.when(F.col("kind") == kind, F.col("rank")).otherwise(0.0)).alias(name) for kind, name in (("allow", "trust"), ("block", "distrust"))]
    )
    judged = parsed.join(ranks, "host", "left").fillna(0.0, ["trust", "distrust"])
    by_host = F.when(F.col("distrust") > most_distrust * (F.col("trust") + F.col("distrust")), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.action", by_host).alias("verdict"), "trust", "distrust")
