"""Allow and block rules for URLs, matched by a sorted sweep over reversed hosts.

A host is written with its labels in reverse and a slash after each, which no host can
hold, as in ``com/example/www/``. All subdomains of a rule's host then lie in one interval of
the sorted order, and intervals are nested or apart. Every begin and end of an
interval carries the stack of rules active from there on. Sorted together with
the hosts of the URLs, the last border before a host holds its rules.

The sweep runs once per distinct host, apart for each registered name (the first
two labels), so that neither a busy site nor a busy top-level domain meets in one task.
The hosts of a name are dealt over several sweeps, each with all borders of the name:
under a suffix such as ``co.uk`` there may be millions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

# Sorts after every character that a host can hold.
_AFTER_ALL = "\U0010FFFF"
# Sweeps that share the hosts of one registered name.
SWEEPS = 64


class UrlRule(NamedTuple):
    host: str
    path: str
    action: str


DEFAULT_RULES = (
    UrlRule("com", "/", "allow"),
    UrlRule("example.com", "/en/", "block"),
    UrlRule("www.example.com", "/en/", "allow"),
    UrlRule("net", "/es/", "block"),
    UrlRule("net", "/fr/", "block"),
)


def url_host(url: Column) -> Column:
    """Host with A-Z lowered: what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty. Only the first ``://`` counts."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^(?>.*?://)[^/?#]*+(/[^?#]*)", 1), F.lit(""))


def reversed_host(host: Column) -> Column:
    """``com/example/www/`` for ``www.example.com``."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "/"), F.lit("/"))


def registered_name(key: Column) -> Column:
    return F.substring_index(key, "/", 2)


def _borders(spark: SparkSession, rules: tuple[UrlRule, ...]) -> DataFrame:
    """(key, stack): from ``key`` on, the rules of ``stack`` are active."""
    listed = spark.range(1).select(F.inline(F.array(*[F.struct(F.lit(h.lower()).alias("host"), F.lit(p).alias("path"), F.lit(a).alias("action"))
                                                      for h, p, a in rules])))
    listed = listed.distinct().withColumn("own", reversed_host(F.col("host")))
    active = listed.groupBy("own").agg(F.collect_set(F.struct("host", "path", "action")).alias("rules"))
    labels = F.split(F.col("own"), "/")
    depth = F.size(labels) - 1
    above = active.select("own", depth.alias("depth"), F.posexplode(F.sequence(F.lit(1), depth)).alias("_", "n")) \
        .withColumn("ancestor", F.concat(F.array_join(F.slice(F.split("own", "/"), F.lit(1), F.col("n")), "/"), F.lit("/")))
    chains = above.join(active.select(F.col("own").alias("ancestor"), "rules"), "ancestor")
    begin = chains.groupBy(F.col("own").alias("key")).agg(F.flatten(F.collect_list("rules")).alias("stack"))
    end = (chains.withColumn("rules", F.when(F.col("n") < F.col("depth"), F.col("rules")).otherwise(F.array()))
           .groupBy(F.concat("own", F.lit(_AFTER_ALL)).alias("key")).agg(F.flatten(F.collect_list("rules")).alias("stack")))
    return begin.union(end)


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = DEFAULT_RULES, default: str = "allow",
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(page_id, host, path, rule, verdict) of every row; ``default`` where no rule fits.

    A rule fits its host and all subdomains if the path starts with the rule's. The
    longest fitting rule wins: host and path together, on equal length the longer host,
    then the order of the text. A null URL, or one without ``://``, has an empty host and
    path and fits no rule. Repeated rows stay repeated; an empty table gives an empty result.
    """
    spark = pages.sparkSession
    url = F.col(url_col).cast("string")
    rows = pages.select(F.col(id_col).alias("page_id"), url_host(url).alias("host"), url_path(url).alias("path"))
    hosts = rows.select("host").distinct().withColumn("key", reversed_host(F.col("host"))).withColumns({
        "name": registered_name(F.col("key")), "part": F.pmod(F.xxhash64("host"), F.lit(SWEEPS)).cast("int")})
    borders = _borders(spark, rules)
    label = F.substring_index("key", "/", 1)
    wide = F.size(F.split(F.regexp_replace("key", _AFTER_ALL, ""), "/")) <= 2
    # A rule on a top-level domain is active from the start in each of its registered names.
    opening = (hosts.select("name", "part", F.substring_index("name", "/", 1).alias("label")).distinct()
               .join(borders.where(wide & ~F.col("key").endswith(_AFTER_ALL)).select(label.alias("label"), "stack"), "label")
               .select("name", "part", F.lit("").alias("key"), F.lit(None).cast("string").alias("host"), "stack"))
    inner = borders.where(~wide).select(registered_name(F.col("key")).alias("name"), F.explode(F.sequence(F.lit(0), F.lit(SWEEPS - 1))).alias("part"),
                                        "key", F.lit(None).cast("string").alias("host"), "stack")
    no_stack = F.lit(None).cast(borders.schema["stack"].dataType)
    sweep = Window.partitionBy("name", "part").orderBy("key", F.col("host").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    active = (hosts.select("name", "part", "key", "host", no_stack.alias("stack")).unionByName(inner).unionByName(opening)
              .withColumn("stack", F.last("stack", ignorenulls=True).over(sweep)).where("host is not null").select("host", "stack"))
    best = F.array_max(F.transform(
        F.filter("stack", lambda r: F.col("path").startswith(r.path)),
        lambda r: F.struct((F.length(r.host) + F.length(r.path)).alias("length"), F.length(r.host).alias("host_length"),
                           F.concat(r.host, r.path).alias("rule"), r.action.alias("action"))))
    return (rows.join(active, "host").withColumn("best", best)
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce(F.col("best.action"), F.lit(default)).alias("verdict")))
