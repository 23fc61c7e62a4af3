"""URL filter: the longest matching host-and-path rule decides whether a page is kept.

Hosts are written backwards, label by label (``www.example.com`` becomes
``com.example.www.``), so that a rule's host and all of its subdomains are one
interval of keys.  A sweep over the sorted keys of rules and hosts carries a
stack of the rules whose interval is open, one slot for each number of labels.
The keys are split into ranges that are swept side by side; each range starts
with the stack that the ranges before it leave behind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir

#: (host, path, verdict): which sites and sections the corpus takes.
SITE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (lower case) and path of a url; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"(?s)^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"(?s)^[^?#]*", 0)
    return F.coalesce(_ascii_lower(host), F.lit("")), F.coalesce(path, F.lit(""))


def _key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Column ``open`` with all rules that cover each row of ``hosts`` (distinct column ``host``)."""
    ensure_checkpoint_dir(hosts.sparkSession)
    starts = rules.groupBy("host").agg(F.collect_set(F.struct(
        (F.length("host") + F.length("path")).alias("size"), F.length("host").alias("host_size"), "verdict", "path",
        F.concat("host", "path").alias("rule"))).alias("rules"))
    depths = [r[0] for r in starts.select(F.size(F.split("host", r"\.")).alias("d")).distinct().orderBy("d").collect()]
    events = hosts.select("host", F.lit(None).cast(starts.schema["rules"].dataType).alias("rules")).unionByName(starts)
    events = events.select("*", _key(F.col("host")).alias("key"), F.size(F.split("host", r"\.")).alias("labels"))
    events = events.repartitionByRange("key").withColumn("part", F.spark_partition_id()).checkpoint()
    if not depths:
        return hosts.withColumn("open", F.array().cast(starts.schema["rules"].dataType))

    def slot(d: int) -> Column:
        return F.when(F.col("rules").isNotNull() & (F.col("labels") == d), F.struct("key", "rules"))

    # One row for each range of keys: what its last open slots leave to the next.
    left = events.groupBy("part").agg(*(F.max(F.when(slot(d).isNotNull(), F.col("key"))).alias(f"k{d}") for d in depths),
                                      *(F.max_by("rules", F.when(slot(d).isNotNull(), F.col("key"))).alias(f"r{d}") for d in depths))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = left.select("part", *(F.last(F.when(F.col(f"k{d}").isNotNull(), F.struct(F.col(f"k{d}").alias("key"), F.col(f"r{d}").alias("rules"))),
                                           ignorenulls=True).over(before).alias(f"c{d}") for d in depths))
    sweep = Window.partitionBy("part").orderBy("key", F.col("rules").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    swept = events.join(F.broadcast(carried), "part").select(
        "host", "key", "rules", *(F.coalesce(F.last(slot(d), ignorenulls=True).over(sweep), f"c{d}").alias(f"s{d}") for d in depths))
    still_open = [F.when(F.startswith("key", F.col(f"s{d}.key")), F.col(f"s{d}.rules")) for d in depths]
    return swept.filter("rules is null").select("host", F.flatten(F.array_compact(F.array(*still_open))).alias("open"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Columns ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    ``pages`` has ``page_id`` and ``url``; ``rules`` has ``host``, ``path``
    and ``verdict``.  A rule fits its host and all subdomains where the url's
    path starts with the rule's; the longest rule wins, and of equally long
    ones that of the longer host.  Where none fits, also for a null or
    malformed url, ``rule`` is null and the verdict is ``default``.  Repeated
    rows are judged alike.
    """
    host, path = split_url(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    rules = rules.filter("host is not null and path is not null and verdict is not null")
    covered = host_rules(urls.select("host").distinct(), rules)
    fits = F.filter("open", lambda r: F.startswith(F.col("path"), r["path"]))
    best = F.array_max(fits)
    return urls.join(covered, "host", "left").select(
        "page_id", "host", "path", best["rule"].alias("rule"), F.coalesce(best["verdict"], F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge every url of the table ``pages`` by :data:`SITE_RULES`."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{base_dir}/pages.parquet"), rules)
