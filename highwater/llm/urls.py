"""URL filter: explicit rules by host and path, and trust spread over the host graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from highwater.llm.shared import read_input, stored

#: Host and path of each rule, and what it says. A rule holds for subdomains too; the longest that fits wins.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
#: Second-level labels under which country registries sell names: ``co.uk`` has no owner, ``good.co.uk`` has.
REGISTRIES = "ac co com edu gob gov gouv ltd mil ne net nom or org plc sch".split()
#: Domains that lend subdomains to strangers.
LENT = "appspot.com blogspot.com github.io gitlab.io herokuapp.com netlify.app pages.dev substack.com tumblr.com vercel.app wordpress.com".split()
DAMPING = 0.85
ROUNDS = 12
LINK = r"""(?i)\bhref\s*=\s*["']?\s*[a-z][a-z0-9+.-]*://([^/?#"'\s>]*)"""


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; empty if there is none."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), upper, upper.lower())


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if there is no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """The longest rule whose host is ``host`` or a parent of it and whose path starts ``path``; else NULL."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def verdict_of(rule: Column, rules: dict[str, str] = RULES) -> Column:
    verdict = F.lit(None).cast("string")
    for name, says in rules.items():
        verdict = F.when(rule == name, F.lit(says)).otherwise(verdict)
    return verdict


def host_edges(pages: DataFrame) -> DataFrame:
    """Weighted edges between hosts: ``src``, ``dst``, ``links``.

    ``pages`` has ``host`` and ``html``. Every link to another host counts one.
    A host and its parent domain are linked both ways if they share an owner:
    not across a registered domain or one that lends its subdomains.
    """
    linked = pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(LINK), 1)).alias("to"))
    linked = linked.groupBy(F.col("host").alias("src"), F.lower("to").alias("dst")).agg(F.count("*").cast("double").alias("links"))
    parents = pages.select("host").distinct().select("host", F.regexp_extract("host", r"^[^.]+\.(.+\..+)$", 1).alias("parent"))
    shared = F.col("parent").rlike(rf"^({'|'.join(REGISTRIES)})\.[a-z]{{2}}$") | F.col("parent").isin(LENT)
    parents = parents.where((F.col("parent") != "") & ~shared)
    up = parents.select(F.col("host").alias("src"), F.col("parent").alias("dst"), F.lit(1.0).alias("links"))
    down = parents.select(F.col("parent").alias("src"), F.col("host").alias("dst"), F.lit(1.0).alias("links"))
    edges = linked.unionByName(up).unionByName(down).where("src != dst and src != '' and dst != ''")
    return edges.groupBy("src", "dst").agg(F.sum("links").alias("links"))


def propagate(edges: DataFrame, seeds: DataFrame, rounds: int = ROUNDS, damping: float = DAMPING) -> DataFrame:
    """Personalised PageRank: ``host``, ``score`` from ``seeds`` (``host``, ``seed``, summing to 1) along ``edges``.

    Ranks of hosts without outgoing links return to the seeds through the
    restart. Each round is one join and one sum on hosts; every fourth is stored.
    """
    total = edges.groupBy("src").agg(F.sum("links").alias("out"))
    shares = stored(edges.join(total, "src").select("src", "dst", (F.col("links") / F.col("out")).alias("share")), "host-shares")
    ranks = seeds.select("host", F.col("seed").alias("score"))
    restart = seeds.select("host", (F.col("seed") * (1 - damping)).alias("score"))
    for i in range(rounds):
        moved = ranks.join(shares, F.col("host") == F.col("src")).select(F.col("dst").alias("host"), (F.col("score") * F.col("share") * damping).alias("score"))
        ranks = moved.unionByName(restart).groupBy("host").agg(F.sum("score").alias("score"))
        if i % 4 == 3:
            ranks = stored(ranks, "host-ranks")
    return ranks


def host_verdicts(pages: DataFrame, blocked_share: float = 0.5) -> DataFrame:
    """``host``, ``trust``, ``distrust`` and ``host_verdict`` for every host that has pages or links.

    ``pages`` has ``host``, ``html`` and ``says`` (the verdict of its rule or
    NULL). Pages allowed by a rule are seeds of trust, which follows links.
    Blocked pages are seeds of distrust, which goes against them: who links to
    a blocked host is distrusted. A host is blocked when distrust makes up more
    than ``blocked_share`` of both; one that neither reaches is allowed.
    """
    edges = stored(host_edges(pages), "host-edges")
    counts = pages.groupBy("host").agg(F.count_if(F.col("says") == "allow").alias("good"), F.count_if(F.col("says") == "block").alias("bad"))
    counts = stored(counts, "host-seeds")
    sums = counts.agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")).first()
    seeds = lambda kind: counts.where(F.col(kind) > 0).select("host", (F.col(kind) / float(sums[kind] or 1)).alias("seed"))
    trust = propagate(edges, seeds("good")).withColumnRenamed("score", "trust")
    backwards = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "links")
    distrust = propagate(backwards, seeds("bad")).withColumnRenamed("score", "distrust")
    scores = trust.join(distrust, "host", "full").select("host", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("trust", "distrust")])
    blocked = F.col("distrust") > blocked_share * (F.col("trust") + F.col("distrust"))
    return scores.withColumn("host_verdict", F.when(blocked, F.lit("block")).otherwise(F.lit("allow")))


def judged_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Host, path, rule and verdict of every row of ``pages`` (``page_id``, ``url``, ``html``; others are ignored).

    The longest fitting rule decides; without one, the host's place in the link
    graph does. A NULL url, or one without ``://``, has an empty host and path,
    fits no rule and is allowed. Repeated rows are judged alike; an empty table
    gives no rows.
    """
    rows = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "html")
    rows = rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    rows = rows.withColumn("says", verdict_of(F.col("rule"), rules))
    hosts = host_verdicts(rows.select("host", "html", "says").where("host != ''"))
    return rows.join(hosts, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("says", "host_verdict", F.lit("allow")).alias("verdict"), "trust", "distrust"
    )


def judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the url of every page."""
    return judged_urls(read_input(spark, tables_dir, "pages"))
