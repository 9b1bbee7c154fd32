"""Allow and block rules for urls, matched by a sorted sweep.

A host is written with its labels reversed, so a domain and all its subdomains
share a beginning, and the host of a rule becomes an interval of keys. Interval
bounds and urls are sorted together. At its start an interval joins the stack of
active ones, at its end it leaves. Intervals nest and never cross, so the stack
behind each bound is known from the rules alone, and a url only needs the last
bound before it. Of the rules on that stack, the longest whose path fits decides.

Everything is built from Spark expressions and runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import store
from .ordering import ordered_parts

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Closes each label of a reversed host; sorts below any character of a host.
_LABEL = "\u0001"
#: Behind a reversed host, this sorts after all its subdomains.
_END = "\U0010ffff"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty for null or without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER), path


def reversed_host(host: Column) -> Column:
    """Labels from the top-level domain down, each closed by a separator."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), _LABEL), F.lit(_LABEL))


def _bounds(rules: DataFrame) -> DataFrame:
    """``bound, active``: where a host interval starts or ends, and the rules active from there on."""
    hosts = rules.groupBy("host").agg(F.collect_list(F.struct(
        F.length(F.concat("host", "path")).alias("size"), F.length("host").alias("host_size"),
        F.concat("host", "path").alias("rule"), "path", "verdict")).alias("own"))
    labels = F.split("host", r"\.")
    # Each host with itself and the domains above it, which are as many as its labels.
    above = hosts.select("host", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))).alias("parent"))
    stacks = above.join(hosts.withColumnRenamed("host", "parent"), "parent").groupBy("host").agg(
        F.flatten(F.collect_list("own")).alias("all"),
        F.flatten(F.collect_list(F.when(F.col("parent") != F.col("host"), F.col("own")))).alias("outer"))
    start = reversed_host(F.col("host"))
    return stacks.select(F.explode(F.array(
        F.struct(start.alias("bound"), F.col("all").alias("active")),
        F.struct(F.concat(start, F.lit(_END)).alias("bound"), F.col("outer").alias("active")))).alias("b")).select("b.*")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """The longest matching rule of every url and its verdict.

    ``rules`` has ``host, path, verdict``, each host and path once. A rule holds
    for its host and all subdomains, for paths that start with its own. Returns
    ``id_col, host, path, rule, verdict``; ``rule`` is null and the verdict is
    ``default`` where no rule fits, as for null urls and texts that are no url.
    """
    host, path = url_parts(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    bounds = store(_bounds(rules), "bounds").frame
    swept = ordered_parts(
        urls.withColumn("key", reversed_host(F.col("host"))).withColumn("bound", F.lit(None).cast("string")).unionByName(
            bounds.select(F.col("bound").alias("key"), "bound"), allowMissingColumns=True),
        "key", F.col("bound").isNull(), "id")
    inside = Window.partitionBy("_part").orderBy("_nth")
    # The last bound of the parts before: one row per part.
    carried = swept.groupBy("_part").agg(F.max_by("bound", F.when(F.col("bound").isNotNull(), F.col("_nth"))).alias("last"))
    carried = carried.select("_part", F.last("last", ignorenulls=True).over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    placed = swept.withColumn("here", F.last("bound", ignorenulls=True).over(inside)).where(
        F.col("bound").isNull()).join(carried, "_part").withColumn("bound", F.coalesce("here", "carried"))
    fitting = F.filter("active", lambda r: F.startswith(F.col("path"), r["path"]))
    return placed.select("id", "host", "path", "bound").join(bounds, "bound", "left").withColumn(
        "best", F.array_max(fitting)).select(
        F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
