"""URL verdicts from a tree of path templates for each host.

Hand-written rules for host suffixes and path prefixes come first; the longest
that fits decides. The URLs that rules decide also serve as labelled examples
for the others:

1. Each host's paths form a tree of segments. Level by level, a segment that
   varies (its node has many children and most of them are rare) becomes the
   wildcard ``*``. Levels below ``depth`` are one final wildcard, ``**``.
2. Sibling branches whose share of blocked examples doesn't differ beyond chance
   (a two-proportion z-test against all siblings together) merge: they take
   their joint counts.
3. A template's purity is its share of blocked examples, smoothed by its host's
   and that by the share over all hosts. Templates above ``limit`` are blocked.

Everything is grouped counts keyed by host and template. A host with a third of
all URLs adds one row for each distinct template and task to the shuffle, and
templates meet URLs again in a join whose large side Spark can split.

Defined results: a URL that is null or has no ``://`` has an empty host and path
and is judged by the template of that empty path; repeated URLs count as often
as they occur; the URLs of a host without any examples are allowed, unless a rule
blocks them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.common import named, row_struct, unpacked
from marquee.session import ensure_checkpoint_dir
from marquee.sources.tables import Tables

# (host suffix, path prefix, verdict)
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A to Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, as host suffix and path prefix, and its verdict; null if none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for suffix, prefix, say in sorted(rules, key=lambda r: (len(r[0] + r[1]), r)):  # the longest is asked first
        fits = ((host == suffix) | host.endswith("." + suffix)) & path.startswith(prefix)
        rule, verdict = F.when(fits, F.lit(suffix + prefix)).otherwise(rule), F.when(fits, F.lit(say)).otherwise(verdict)
    return rule, verdict


def templates(paths: DataFrame, depth: int = 4, children: int = 20, common: float = 0.05) -> DataFrame:
    """``(host, path, template)`` for each distinct path of ``paths`` (``host``, ``path``, ``n``).

    A node's segments vary if it has over ``children`` of them; those with less
    than the share ``common`` of its URLs then become ``*``.
    """
    df = paths.withColumn("template", F.lit("")).withColumn("parts", F.split("path", "/", -1))
    for level in range(1, depth + 1):
        part = F.get("parts", F.lit(level))
        df = df.withColumn("part", F.when(F.size("parts") > level, part))
        nodes = df.where(F.col("part").isNotNull()).groupBy("host", "template", "part").agg(F.sum("n").alias("n"))
        # Totals are grouped and joined back, as a window would sort all segments of a hot host in one task.
        totals = nodes.groupBy("host", "template").agg(F.count("*").alias("kinds"), F.sum("n").alias("all"))
        kept = nodes.join(totals, ["host", "template"]) \
            .where((F.col("kinds") > children) & (F.col("n") >= common * F.col("all")) | (F.col("kinds") <= children)) \
            .select("host", "template", "part", F.lit(True).alias("fixed"))
        df = df.join(kept, ["host", "template", "part"], "left")
        step = F.when(F.col("part").isNull(), "").when(F.col("fixed"), F.concat(F.lit("/"), "part")).otherwise("/*")
        df = df.withColumn("template", F.concat("template", step)).drop("fixed", "part")
    deeper = F.when(F.size("parts") > depth + 1, "/**").otherwise("")
    return df.select("host", "path", F.concat("template", deeper).alias("template"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES, url: str = "url", limit: float = 0.8,
               prior: float = 10.0, z: float = 1.96, depth: int = 4) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, and the template and purity that speak for URLs without a rule."""
    ensure_checkpoint_dir(pages.sparkSession)
    added = ["host", "path", "rule", "verdict", "template", "purity"]
    rows = pages.select(row_struct(pages, added).alias("row"), host_of(named(url)).alias("host"), path_of(named(url)).alias("path"))
    rule, verdict = rule_for(F.col("host"), F.col("path"), rules)
    paths = rows.groupBy("host", "path").agg(F.count("*").alias("n")).withColumn("said", verdict).checkpoint()
    made = templates(paths.select("host", "path", "n"), depth).checkpoint()
    counts = made.join(paths, ["host", "path"]).groupBy("host", "template").agg(
        F.coalesce(F.sum(F.when(F.col("said").isNotNull(), F.col("n"))), F.lit(0)).alias("seen"),
        F.coalesce(F.sum(F.when(F.col("said") == "block", F.col("n"))), F.lit(0)).alias("bad"))
    total = counts.agg(F.try_divide(F.sum("bad"), F.sum("seen"))).first()[0] or 0.0
    host, parent = Window.partitionBy("host"), Window.partitionBy("host", "parent")
    counts = counts.withColumn("parent", F.regexp_replace("template", r"/[^/]*$", ""))
    joint = F.sum("bad").over(parent) / F.sum("seen").over(parent)
    apart = F.abs(F.try_divide("bad", "seen") - joint) > z * F.sqrt(joint * (1 - joint) / F.col("seen"))
    counts = counts.withColumn("alone", F.coalesce(apart, F.lit(False)))
    merged = Window.partitionBy("host", "parent", "alone")
    for c in ("seen", "bad"):
        counts = counts.withColumn("my_" + c, F.when(F.col("alone"), F.col(c)).otherwise(F.sum(c).over(merged)))
    host_rate = (F.sum("bad").over(host) + prior * total) / (F.sum("seen").over(host) + prior)
    evident = F.sum("seen").over(host) > 0
    purity = counts.withColumn("host_rate", F.when(evident, host_rate)).select(
        "host", "template", ((F.col("my_bad") + prior * F.col("host_rate")) / (F.col("my_seen") + prior)).alias("purity"))
    known = made.join(purity, ["host", "template"])
    judged = rows.join(known, ["host", "path"], "left").withColumn("rule", rule).withColumn(
        "verdict", F.coalesce(verdict, F.when(F.col("purity") > limit, "block").otherwise("allow")))
    return unpacked(judged, pages, added)


def url_verdicts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, the rule that decides it, if any, and the verdict."""
    pages = Tables(spark, folder).pages.select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "template", "purity")
