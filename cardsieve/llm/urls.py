"""URL filtering by rules, and by the links between hosts where no rule applies.

Trust spreads from hosts with allowed pages along links, distrust from hosts
with blocked pages against them, since linking to a bad host is what a bad host
does. Both are personalised PageRanks. Besides its links, every host is linked
with its parent domain in both directions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.session import stored


@dataclass(frozen=True)
class UrlRule:
    """Applies to ``host`` and all its subdomains where the url's path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class RankOptions:
    """``damping``: share of a rank that follows links. After ``rounds`` rounds the rest is below ``damping ** rounds``."""

    damping: float = 0.85
    rounds: int = 12


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, capitals, capitals.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """Text and verdict of the longest rule that applies, as a struct; null if none does. The rules are a short list."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for r in sorted(rules, key=lambda r: (len(r.text), r.text)):
        applies = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(applies, F.struct(F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """``src, dst, n``: links from the pages of one host to another, from ``host, html``.

    A link may leave out the scheme (``//host/path``). Relative links stay on
    their host and say nothing about others.
    """
    targets = F.regexp_extract_all("html", F.lit(r"""(?i)\bhref\s*=\s*["']?((?:[a-z][a-z0-9+.-]*:)?//[^"'\s>]+)"""), F.lit(1))
    links = pages.select(F.col("host").alias("src"), F.explode(targets).alias("url"))
    links = links.select("src", host_of(F.regexp_replace("url", r"\A//", "http://")).alias("dst")).where("src != dst and src != '' and dst != ''")
    return links.groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("n"))


def _with_parents(links: DataFrame, hosts: DataFrame) -> DataFrame:
    """Add a link from each host to its parent domain and back, for domains of two labels or more."""
    known = links.select("src").unionByName(links.select(F.col("dst").alias("src"))).unionByName(hosts.select(F.col("host").alias("src")))
    parts = F.split("src", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(parts) - 2), lambda k: F.struct(
        F.array_join(F.slice(parts, k, F.size(parts)), ".").alias("src"),
        F.array_join(F.slice(parts, k + 1, F.size(parts)), ".").alias("dst"),
    ))
    up = known.distinct().where(F.size(parts) > 2).select(F.explode(above).alias("e")).select("e.*").distinct()
    both = up.unionByName(up.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).withColumn("n", F.lit(1.0))
    return links.unionByName(both).groupBy("src", "dst").agg(F.sum("n").alias("n"))


def host_ranks(links: DataFrame, seeds: DataFrame, options: RankOptions = RankOptions()) -> DataFrame:
    """``host, trust, distrust`` from links ``src, dst, n`` and seeds ``host, allowed, blocked`` (pages).

    Hosts that no seed reaches are left out.
    """
    flows = links.select(F.lit("trust").alias("kind"), "src", "dst", "n").unionByName(
        links.select(F.lit("distrust").alias("kind"), F.col("dst").alias("src"), F.col("src").alias("dst"), "n")
    )
    out = flows.groupBy("kind", "src").agg(F.sum("n").alias("all"))
    edges = stored(flows.join(out, ["kind", "src"]).select("kind", "src", "dst", (F.col("n") / F.col("all")).alias("share")), "host-links")
    start = seeds.select("host", F.expr("stack(2, 'trust', double(allowed), 'distrust', double(blocked)) as (kind, pages)"))
    total = start.groupBy("kind").agg(F.sum("pages").alias("total"))
    start = start.where("pages > 0").join(F.broadcast(total), "kind")
    start = stored(start.select("kind", "host", (F.col("pages") / F.col("total")).alias("rank")), "host-seeds")
    ranks = start
    for n in range(options.rounds):
        moved = ranks.withColumnRenamed("host", "src").join(edges, ["kind", "src"])
        moved = moved.select("kind", F.col("dst").alias("host"), (F.col("rank") * F.col("share") * options.damping).alias("rank"))
        back = start.withColumn("rank", F.col("rank") * (1 - options.damping))
        ranks = moved.unionByName(back).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        if n % 4 == 3:
            ranks = stored(ranks, "host-ranks")

    def score(kind: str) -> Column:
        return F.sum(F.when(F.col("kind") == kind, F.col("rank")).otherwise(0.0))

    return ranks.groupBy("host").agg(score("trust").alias("trust"), score("distrust").alias("distrust"))


def judge_urls(pages: DataFrame, rules: list[UrlRule], margin: float = 1.0, options: RankOptions = RankOptions()) -> DataFrame:
    """``page_id, host, path, rule, verdict, trust, distrust`` for every row of ``page_id, url, html``.

    The longest matching rule decides. Without one, a page is blocked if its
    host's distrust is above ``margin`` times its trust, so a host that no seed
    reaches is allowed. A null url, or one without ``://``, has an empty host and
    path and is allowed; null html has no links. Repeated rows keep a row each.
    """
    read = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "html")
    judged = read.withColumn("m", matching_rule(F.col("host"), F.col("path"), rules))
    judged = judged.select("page_id", "host", "path", "m.rule", "m.verdict")
    seeds = judged.where("host != ''").groupBy("host").agg(
        F.count_if(F.col("verdict") == "allow").alias("allowed"), F.count_if(F.col("verdict") == "block").alias("blocked")
    )
    seeds = stored(seeds, "host-pages")
    links = stored(host_links(read), "page-links")
    ranks = stored(host_ranks(_with_parents(links, seeds), seeds, options), "host-scores")
    trust, distrust = F.coalesce("trust", F.lit(0.0)), F.coalesce("distrust", F.lit(0.0))
    own = F.when(distrust > margin * trust, "block").otherwise("allow")
    return judged.join(ranks, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", own).alias("verdict"), trust.alias("trust"), distrust.alias("distrust")
    )
