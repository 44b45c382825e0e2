"""URL filtering by rules and by trust that spreads over the link graph of hosts.

A rule names a host and a path prefix and holds for the host's subdomains
too; of the rules that fit a URL the longest decides.  Hosts that no rule
reaches are judged by their neighbours.  Trust starts at hosts with allowed
pages and follows links (personalised PageRank); distrust starts at hosts
with blocked pages and follows links backwards, to whoever points at them.
A host is blocked where distrust outweighs trust.

Host edges are the absolute links in the pages and, in both directions, a
link between each host and its parent domain, as one owner runs both.  Edges
are counted per pair of hosts before anything iterates, so the graph has a row
for each pair, however many pages a host has.

Defined cases: a URL without ``://`` has an empty host and path; a null page
has no links; a host that neither score reaches is allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripkit.llm.tables import read_corpus_table
from tripkit.sources.workspace import saved

#: (host, path prefix, verdict)
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
DAMPING = 0.85
#: Scores are settled when so many steps add a smaller share to their total, and reach no new host.
STRIDE, SETTLED = 4, 2e-3
#: A host is blocked when its distrust exceeds its trust so many times.
BLOCK_RATIO = 1.0

LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s<>]+)"""
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def domains_of(host: Column) -> Column:
    """``host`` and the domains above it, nearest first."""
    labels = F.split(host, r"\.")
    return F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )


def with_rules(pages: DataFrame, rules=RULES) -> DataFrame:
    """``pages`` (host, path, ...) with ``rule`` and ``ruled``, the longest rule's text and verdict."""
    listed = F.array(*[F.struct(*map(F.lit, r)) for r in rules])
    table = pages.sparkSession.range(1).select(F.inline(listed).alias("domain", "prefix", "ruled"))
    fitting = (
        pages.select("host").distinct().withColumn("domain", F.explode(domains_of(F.col("host"))))
        .join(F.broadcast(table), "domain")  # the rules are written out in the call
        .withColumn("rule", F.concat("domain", "prefix"))
        .groupBy("host")
        .agg(F.collect_list(F.struct(F.length("rule").alias("n"), "rule", "prefix", "ruled")).alias("rules"))
    )
    best = F.array_max(F.filter("rules", lambda r: F.startswith(F.col("path"), r["prefix"])))
    return pages.join(fitting, "host", "left").withColumn("best", best).select(
        *pages.columns, F.col("best.rule").alias("rule"), F.col("best.ruled").alias("ruled")
    )


def host_edges(pages: DataFrame) -> DataFrame:
    """(source, target, links): how many links lead from one host to another."""
    links = pages.select(
        F.col("host").alias("source"),
        F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("target"),
    ).withColumn("target", F.translate("target", _UPPER, _LOWER))
    domains = pages.select("host").distinct().select(
        F.filter(domains_of(F.col("host")), lambda d: F.contains(d, F.lit("."))).alias("domains")
    )
    up = domains.select(
        F.inline(F.arrays_zip("domains", F.slice("domains", F.lit(2), F.size("domains")))).alias("source", "target")
    ).where("target is not null").distinct()
    down = up.select(F.col("target").alias("source"), F.col("source").alias("target"))
    return (
        links.unionByName(up).unionByName(down)
        .where("source <> target and source <> ''")
        .groupBy("source", "target")
        .agg(F.count("*").alias("links"))
    )


def spread_scores(edges: DataFrame, seeds: DataFrame, damping: float = DAMPING) -> DataFrame:
    """(kind, host, score), spread from ``seeds`` (kind, host, weight) until it has settled.

    ``kind`` is trust, which follows the edges, or distrust, which goes against them.
    A seed weighs as much in either kind, so that the two scores of a host compare.
    """
    out = Window.partitionBy("kind", "host")
    # Seeds and edges of one kind and host meet in one shuffle for all steps.
    flows = saved(
        edges.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("next"), "links")
        .unionByName(edges.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("next"), "links"))
        .withColumn("share", F.col("links") / F.sum("links").over(out))
        .drop("links"),
        "host-flows",
    )
    start = saved(
        seeds.select("kind", "host", ((1 - damping) * F.col("weight") / F.sum("weight").over(Window.partitionBy())).alias("score")),
        "host-seeds",
    )
    scores, before, now = start, None, (0, 0.0)
    while before is None or now[0] > before[0] or now[1] - before[1] > SETTLED * now[1]:
        for _ in range(STRIDE):
            passed = scores.join(flows, ["kind", "host"]).select(
                "kind", F.col("next").alias("host"), (damping * F.col("score") * F.col("share")).alias("score")
            )
            scores = start.unionByName(passed).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        scores = saved(scores, "host-scores")
        before, now = now, scores.agg(F.count("*"), F.coalesce(F.sum("score"), F.lit(0.0))).first()
    return scores


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", rules=RULES) -> DataFrame:
    """(id, host, path, rule, verdict, trust, distrust) for each row of ``pages``."""
    url = F.col(url_col)
    placed = pages.select(
        F.col(id_col).alias("id"), url_host(url).alias("host"), url_path(url).alias("path"), F.col(html_col).alias("html")
    )
    ruled = saved(with_rules(placed.drop("html"), rules), "ruled-pages")
    seeds = ruled.where("ruled is not null and host <> ''").groupBy(
        F.when(F.col("ruled") == "allow", "trust").otherwise("distrust").alias("kind"), "host"
    ).agg(F.count("*").alias("weight"))
    scores = spread_scores(saved(host_edges(placed), "host-edges"), seeds)
    hosts = scores.groupBy("host").agg(
        *[F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("score"))), F.lit(0.0)).alias(k) for k in ("trust", "distrust")]
    )
    spread = F.when(F.col("distrust") > BLOCK_RATIO * F.col("trust"), "block").otherwise("allow")
    return ruled.join(hosts, "host", "left").select(
        F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("ruled", spread).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL may be crawled, and the rule that says so."""
    return judge_urls(read_corpus_table(spark, data_dir, "pages"))
