"""URL filters: block and allow rules on hosts and paths, by a sort-merge range join.

A host's labels are written in reverse, so that a rule for a host and all its
subdomains covers an interval of keys; a path prefix covers an interval of paths.
Interval bounds and URLs are sorted together and swept twice: over the hosts, then
over the paths under each host that has rules. The intervals open at a URL are
nested; the sweep keeps them as a stack, in which the innermost is the last one
opened at the URL's own depth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: (host, path prefix, verdict)
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
#: Verdict on URLs that no rule fits.
OTHERWISE = "allow"
#: URLs are dealt over parts of about so many rows, each with all intervals, so that no task gets a busy host whole.
PART_ROWS = 20_000


def host_of(url: Column) -> Column:
    """Host after the first ``://``, A-Z in lower case; empty without one."""
    return F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to a query or fragment."""
    return F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def host_key(host: Column) -> Column:
    """``www.example.com`` as ``com.example.www.``, which begins with the key of every domain above it."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def innermost(points: DataFrame, at: str, prefixes: DataFrame, prefix: str, opens: str, group: list[str]) -> DataFrame:
    """``points`` that begin with a prefix, with the longest one's column ``opens``.

    Within each ``group`` the points' column ``at`` is compared with the column ``prefix``,
    which holds each value once. One sorted sweep over each group finds all of them.
    """
    point = F.struct(*points.columns)
    no_point, no_opens = F.lit(None).cast(points.select(point.alias("p")).schema["p"].dataType), F.lit(None).cast(prefixes.schema[opens].dataType)
    key = F.col(prefix).cast("binary")
    opening = prefixes.select(*group, key.alias("_at"), F.lit(0).alias("_kind"), F.col(opens).alias("_opens"), no_point.alias("_point"))
    # No text has a byte FF, so this comes after all that begins with the prefix.
    closing = prefixes.select(*group, F.concat(key, F.lit(b"\xff")).alias("_at"), F.lit(2).alias("_kind"), no_opens.alias("_opens"), no_point.alias("_point"))
    events = opening.unionByName(closing).unionByName(
        points.select(*group, F.col(at).cast("binary").alias("_at"), F.lit(1).alias("_kind"), no_opens.alias("_opens"), point.alias("_point"))
    )
    before = Window.unboundedPreceding, Window.currentRow
    swept = Window.partitionBy(*group).orderBy("_at", "_kind").rowsBetween(*before)
    stack = Window.partitionBy(*group, "_depth").orderBy("_at", "_kind").rowsBetween(*before)
    return (
        events.withColumn("_depth", F.sum(1 - F.col("_kind")).over(swept))
        .withColumn("_opens", F.last("_opens", ignorenulls=True).over(stack))
        .where("_kind = 1 and _depth > 0")
        .select("_point.*", F.col("_opens").alias(opens))
    )


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES, otherwise: str = OTHERWISE) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page by its ``url``.

    A rule fits its host, in any case, and all subdomains if the URL's path starts with the
    rule's. The longest host wins, then the longest path. Without a fitting rule,
    ``rule`` is null and the verdict is ``otherwise``; so it is for a null URL
    or one without ``://``. Of rules with equal host and path the first counts.
    """
    spark = pages.sparkSession
    first = {(host.lower(), path): (host, path, verdict) for host, path, verdict in reversed(rules)}
    known = spark.createDataFrame(
        [(host, path, given + path, verdict) for (host, path), (given, _, verdict) in first.items()],
        "host string, path string, rule string, verdict string",
    )
    known = known.select(host_key(F.col("host")).alias("site"), "path", F.struct("rule", "verdict").alias("top"))
    url = F.coalesce(F.col("url"), F.lit(""))
    judged = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host_of(url), "path": path_of(url)})

    # Each part holds all rules, which are at most as many as its URLs.
    n_parts = max(1, pages.count() // max(PART_ROWS, len(first)))
    in_parts = lambda df: df.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1))))
    part = F.pmod(F.xxhash64("host", "path"), F.lit(n_parts)).cast("int")
    places = judged.select("host", "path").distinct().withColumns({"part": part, "key": host_key(F.col("host"))})

    # A host has the rules of the innermost site around it and of the sites around that one.
    sites = known.select("site").distinct()
    domains = F.transform(F.sequence(F.lit(1), F.size(F.split("site", r"\.")) - 1), lambda n: F.concat(F.array_join(F.slice(F.split("site", r"\."), 1, n), "."), F.lit(".")))
    around = sites.select(F.col("site").alias("inner"), F.explode(domains).alias("site")).join(sites, "site").groupBy("inner").agg(F.collect_list("site").alias("sites"))
    hosts = innermost(places, "key", in_parts(around), "inner", "sites", ["part"])
    under = hosts.select("host", "path", "part", F.explode("sites").alias("site"))
    found = innermost(under, "path", in_parts(known), "path", "top", ["part", "site"]).groupBy("host", "path").agg(F.max_by("top", F.length("site")).alias("top"))
    return (
        judged.join(found, ["host", "path"], "left")
        .withColumns({"rule": F.col("top.rule"), "verdict": F.coalesce("top.verdict", F.lit(otherwise))})
        .drop("top")
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on the URL of every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
