"""Scope of the jobs: the control list of loads and how orders group loads together."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import shared_key_components
from ..session import store
from ..sources.tables import Tables


def refresh_load_list(t: Tables) -> DataFrame:
    """One row per listed load with its freshest snapshot stamp and number of orders."""
    loads = t.load_list.groupBy("loadnum").agg(F.max("sourceasofts").alias("sourceasofts"))
    orders = t.order_list.groupBy("loadnum").agg(F.count_distinct("ordernum").alias("n_orders"))
    return loads.join(orders, "loadnum", "left").select(
        "loadnum", "sourceasofts", F.coalesce("n_orders", F.lit(0)).cast("long").alias("n_orders")
    )


def _complete_versions(spark: SparkSession, path: str) -> list[str]:
    """Fully written versions of a published table, oldest first."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [v.getPath() for v in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(v.toString() for v in found if fs.exists(hadoop.Path(v, "_SUCCESS")))


def publish_table(df: DataFrame, path: str, partition: str | None = None) -> DataFrame:
    """Write ``df`` as the next version of the table at ``path``, split by ``partition`` if given,
    and return that version.

    Every version has its own folder, and Spark marks it complete after its last
    file. Readers take the newest complete one, so they see the old rows or the
    new ones, never a mixture, and a run that stops midway changes nothing. Older
    versions stay for the jobs that still read them.
    """
    versions = _complete_versions(df.sparkSession, path)
    number = int(versions[-1].rsplit("/", 1)[1].split("-")[1]) + 1 if versions else 1
    version = f"{path.rstrip('/')}/version-{number:09d}-{uuid.uuid4().hex[:12]}"
    if partition:
        # Gathers each partition into few files; adaptive execution splits a very large one.
        df.hint("rebalance", partition).write.partitionBy(partition).parquet(version)
    else:
        df.write.parquet(version)
    return df.sparkSession.read.schema(df.schema).parquet(version).select(*df.columns)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of a published table."""
    versions = _complete_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no complete version of a table in {path}")
    return spark.read.parquet(versions[-1])


def order_load_groups(t: Tables) -> DataFrame:
    """Connected groups of loads linked through shared orders, with their sizes."""
    edges = t.order_list.select("ordernum", "loadnum")
    labels = store(
        shared_key_components(edges, "ordernum", "loadnum").withColumnRenamed("label", "group_id"), "load-groups"
    ).frame
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_loads"))
    orders = edges.join(labels, "loadnum").groupBy("group_id").agg(
        F.count_distinct("ordernum").alias("group_orders")
    )
    return labels.join(sizes, "group_id").join(orders, "group_id").select(
        "loadnum", "group_id", "group_loads", "group_orders"
    )


REFRESH_LOAD_LIST_SQL = """
SELECT l.loadnum, max(l.sourceasofts) AS sourceasofts,
       CAST(coalesce((SELECT count(DISTINCT o.ordernum) FROM order_list o WHERE o.loadnum = l.loadnum), 0) AS BIGINT)
         AS n_orders
FROM load_list l GROUP BY l.loadnum
"""
