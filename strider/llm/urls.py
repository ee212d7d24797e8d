"""URL rules by a sorted sweep over canonical keys, in DataFrame operations only.

A key is the host with its labels reversed, then the path: ``com.example`` and ``/en/1``. In
key order, all that a rule covers on its own host lies between the rule's key and the last key
with that prefix. The sweep goes through keys and interval ends together. Where a rule opens,
it becomes the active one, and where it closes, the rule around it does. A rule covers
subdomains too, which lie elsewhere in key order, so a URL stands in the sweep once for each
of its parent domains, as deep as there are rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_EDGE = "\x01"  # between host and path: sorts before any path character
_RULE = "struct<depth: int, length: int, rule: string, verdict: string>"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: str | Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for null or without ``://``."""
    url = F.col(url) if isinstance(url, str) else url
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    found = [F.coalesce(F.regexp_extract(url, parts, k), F.lit("")) for k in (1, 2)]
    return F.translate(found[0], _CAPITALS, _SMALL), found[1]


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _key(host: Column, path: Column) -> Column:
    return F.concat(host, F.lit(_EDGE), path).cast("binary")


def _prepared(rules: DataFrame) -> DataFrame:
    """Each rule once, with its key and the rule that holds where it ends."""
    own = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict")).select(
        "host", "path", F.array_join(_labels(F.col("host")), ".").alias("reversed"),
        F.struct(F.size(_labels(F.col("host"))).alias("depth"), F.length("path").alias("length"),
                 F.concat("host", "path").alias("rule"), "verdict").cast(_RULE).alias("top"))
    around = own.select("reversed", F.col("path").alias("outer"), F.col("top").alias("around"))
    inner = own.where("path != ''").select("reversed", "path", F.explode(F.expr(
        "transform(sequence(0, length(path) - 1), n -> substring(path, 1, n))")).alias("outer"))
    parent = inner.join(around, ["reversed", "outer"]).groupBy("reversed", "path").agg(
        F.max("around").alias("around"))
    return own.join(parent, ["reversed", "path"], "left")


def judge(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """For each distinct non-null ``url`` on which a rule fits: url, rule and verdict.

    Rules have host, path and verdict. A rule fits its host and all subdomains where the URL's
    path starts with its own. Of several the one on the longest host wins, then the longest
    path. A rule given twice with different verdicts takes the later in the alphabet, so
    ``block`` beats ``allow``.
    """
    spark = urls.sparkSession
    own = _prepared(rules)
    deepest = own.agg(F.max("top.depth")).first()[0] or 0
    host, path = host_and_path("url")
    each = (urls.select("url").where("url is not null").distinct()
            .select("url", _labels(host).alias("labels"), path.alias("path"))
            .select("url", "path", "labels", F.explode(F.expr(
                f"sequence(1, greatest(1, least({deepest}, size(labels))))")).alias("n"))
            .select(_key(F.array_join(F.slice("labels", 1, F.col("n")), "."), F.col("path")).alias("key"),
                    F.lit(1).alias("kind"), F.lit(None).cast(_RULE).alias("top"), "url"))
    opens = own.select(_key(F.col("reversed"), F.col("path")).alias("key"), F.lit(0).alias("kind"),
                       "top", F.lit(None).cast("string").alias("url"))
    nothing = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("length"),
                       F.lit(None).cast("string").alias("rule"),
                       F.lit(None).cast("string").alias("verdict")).cast(_RULE)
    closes = own.select(
        F.concat(_key(F.col("reversed"), F.col("path")), F.lit(bytearray(b"\xff"))).alias("key"),
        F.lit(0).alias("kind"), F.coalesce("around", nothing).alias("top"),
        F.lit(None).cast("string").alias("url"))

    # Stretches of the key order, each swept on its own; the rule that is active where one
    # begins comes from the stretches before it. There is one row for each stretch.
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    events = (each.unionByName(opens).unionByName(closes)
              .repartitionByRange(n, "key", "kind", "url")
              .withColumn("stretch", F.spark_partition_id()).checkpoint())
    ends = (events.groupBy("stretch").agg(
        F.max(F.when(F.col("top").isNotNull(), F.struct("key", "top"))).alias("last"))
        .select("stretch", F.last("last.top", ignorenulls=True).over(
            Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)).alias("before")))
    sweep = Window.partitionBy("stretch").orderBy("key", "kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    active = (events.withColumn("active", F.last("top", ignorenulls=True).over(sweep))
              .where("url is not null").join(F.broadcast(ends), "stretch", "left")
              .select("url", F.coalesce("active", "before").alias("active")))
    return (active.where("active.rule is not null").groupBy("url")
            .agg(F.max("active").alias("best")).select("url", "best.rule", "best.verdict"))


#: Rules of the page filter as (host, path, verdict).
PAGE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def filter_pages(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Each page's page_id, host, path, the rule that decides (null if none fits) and the
    verdict, ``otherwise`` where no rule fits. Null and repeated ids keep their rows."""
    rows = pages.select("page_id", "url")
    host, path = host_and_path("url")
    return rows.join(judge(rows, rules), "url", "left").select(
        "page_id", host.alias("host"), path.alias("path"), "rule",
        F.coalesce("verdict", F.lit(otherwise)).alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages judged by ``PAGE_RULES``."""
    values = ", ".join(f"('{h}', '{p}', '{v}')" for h, p, v in PAGE_RULES)
    rules = spark.sql(f"SELECT * FROM VALUES {values} AS rules(host, path, verdict)")
    return filter_pages(spark.read.parquet(f"{tables_dir}/pages.parquet"), rules)
