"""Allow and block rules for URLs, as a sort-merge range join.

Hosts are compared by their labels in reverse, so a host and its subdomains
form an interval of keys, as do all paths that start with a prefix. Such
intervals nest. Each interval's start and end is a mark that carries the stack
of rules active from there on, and a sweep in key order gives every URL the
stack of the last mark before it. One sweep finds the ruled hosts above each
host, another the innermost path rule on each of them. DataFrame operations
only: no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolith.sources.layers import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path as written; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def host_key(host: Column) -> Column:
    """``blog.example.org`` as ``org.example.blog.`` in bytes."""
    return F.encode(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")), "utf-8")


def after_all(key: Column) -> Column:
    """The end of the interval of keys that start with ``key``: 0xFF never
    occurs in UTF-8."""
    return F.concat(key, F.unhex(F.lit("FF")))


def sweep(spark: SparkSession, points: DataFrame, marks: DataFrame) -> DataFrame:
    """Adds ``active`` to each point: that of the last mark at or before its key.

    ``points`` hold distinct binary ``key`` values, ``marks`` distinct ``key``
    values and ``active``. Both are sorted together into ranges of keys. What
    is active at the end of a range, one row each, is carried into the next.
    """
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    nothing = F.lit(None).cast(marks.schema["active"].dataType)
    events = (marks.withColumn("is_point", F.lit(False))
              .unionByName(points.withColumn("is_point", F.lit(True)).withColumn("active", nothing),
                           allowMissingColumns=True))
    # Written once, so that both uses below see the same ranges.
    placed = stored(events.repartitionByRange(ranges, "key", "is_point")
                    .withColumn("range", F.spark_partition_id()), "urls")
    last = placed.groupBy("range").agg(
        F.max_by("active", F.when(~F.col("is_point"), F.col("key"))).alias("active"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("range", F.last("active", ignorenulls=True).over(before).alias("carried"))
    so_far = (Window.partitionBy("range").orderBy("key", "is_point")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # One row for each range, as many as there are shuffle partitions.
    return (placed.withColumn("active", F.last("active", ignorenulls=True).over(so_far))
            .filter("is_point").join(F.broadcast(carried), "range")
            .withColumn("active", F.coalesce("active", "carried"))
            .drop("range", "carried", "is_point"))


def host_marks(rules: DataFrame) -> DataFrame:
    """Starts and ends of each ruled host, with the ruled hosts active from there."""
    ruled = rules.select("host").distinct()
    labels = F.split("host", r"\.")
    above = ruled.select("host", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))).alias("outer"))
    stacks = (above.join(ruled.withColumnRenamed("host", "outer"), "outer")
              .groupBy("host").agg(F.collect_set("outer").alias("stack")))
    key = host_key(F.col("host"))
    return stacks.select(F.explode(F.array(
        F.struct(key.alias("key"), F.col("stack").alias("active")),
        F.struct(after_all(key).alias("key"), F.array_remove("stack", F.col("host")).alias("active")),
    )).alias("m")).select("m.*")


def path_key(host: Column, path: Column) -> Column:
    return F.concat(F.encode(host, "utf-8"), F.unhex(F.lit("00")), F.encode(path, "utf-8"))


def path_marks(rules: DataFrame) -> DataFrame:
    """Starts and ends of each rule's paths, with the innermost rule from there."""
    rule = F.struct("path", "verdict")
    shorter = rules.select("host", F.col("path").alias("inner"), F.explode(F.expr(
        "CASE WHEN length(path) > 0 THEN sequence(0, length(path) - 1) ELSE array() END")).alias("n"))
    outer = (shorter.withColumn("path", F.expr("left(inner, n)")).join(rules, ["host", "path"])
             .groupBy("host", "inner").agg(F.max_by(rule, "n").alias("outer")))
    key = path_key(F.col("host"), F.col("path"))
    none = F.struct(F.lit(None).cast("string").alias("path"), F.lit(None).cast("string").alias("verdict"))
    return (rules.join(outer.withColumnRenamed("inner", "path"), ["host", "path"], "left")
            .select(F.explode(F.array(
                F.struct(key.alias("key"), rule.alias("active")),
                F.struct(after_all(key).alias("key"), F.coalesce("outer", none).alias("active")),
            )).alias("m")).select("m.*"))


def judge_urls(urls: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule
    fits its host and all subdomains if the URL's path starts with its path.
    The longest fitting rule (host and path together) wins, a longer host
    among equals; if a rule is given with both verdicts, block holds. Without
    a fitting rule, ``rule`` is null and the verdict ``default``; so it is for
    null URLs. Existing columns of the added names are replaced. Rules with
    nulls are ignored.
    """
    spark = urls.sparkSession
    rules = (rules.dropna(subset=["host", "path", "verdict"])
             .groupBy(F.translate("host", UPPER, LOWER).alias("host"), "path")
             .agg(F.max("verdict").alias("verdict")))
    host, path = host_and_path(F.col(url))
    rows = (urls.withColumn("_site", F.struct(host.alias("host"), path.alias("path")))
            .withColumn("host", F.col("_site.host")).withColumn("path", F.col("_site.path")).drop("_site", "rule", "verdict"))
    places = rows.select("host", "path").distinct()
    hosts = places.select("host").distinct().withColumn("key", host_key(F.col("host")))
    under = (sweep(spark, hosts, host_marks(rules))
             .select("host", F.explode("active").alias("ruled")))
    targets = (places.join(under, "host")
               .withColumn("key", path_key(F.col("ruled"), F.col("path"))))
    spots = targets.select("key", "ruled").distinct()
    fitting = sweep(spark, spots, path_marks(rules)).filter("active.path IS NOT NULL")
    # Read back as a plain table, so that a hot URL's rows can be split.
    best = stored(targets.join(fitting.drop("ruled"), "key")
            .withColumn("rule", F.concat("ruled", "active.path"))
            .groupBy("host", "path")
            .agg(F.max(F.struct(F.length("rule").alias("n"), F.length("ruled").alias("m"),
                                "rule", F.col("active.verdict").alias("verdict"))).alias("best"))
            .select("host", "path", "best.rule", "best.verdict"), "urls")
    return (rows.join(best, ["host", "path"], "left")
            .withColumn("verdict", F.coalesce("verdict", F.lit(default))))
