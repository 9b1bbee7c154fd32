"""Exact order statistics of groups too large for one task's memory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def values_at_ranks(rows: DataFrame, keys: list[str], value: str, ranks: dict[str, Column]) -> DataFrame:
    """The values at given ranks of each group, in one column per rank.

    ``ranks`` maps a column name to a 1-based rank in terms of ``n``, the size
    of the group. Rows are first counted per whole number of ``value``, which
    finds the bin that holds each rank; only the rows of those bins are sorted.
    No group is gathered, so one that holds most of the table is no problem.
    Values must not be null; null keys form a group. Returns ``keys, n`` and the
    named columns.
    """
    binned = rows.select(*keys, F.col(value).alias("_value"), F.floor(value).alias("_bin"))
    counts = binned.groupBy(*keys, "_bin").agg(F.count(F.lit(1)).alias("_size"))
    group = Window.partitionBy(*keys)
    upto = F.sum("_size").over(group.orderBy("_bin"))
    placed = counts.withColumn("n", F.sum("_size").over(group)).withColumn("_upto", upto)
    wanted = F.array(*[F.struct(F.lit(name).alias("name"), rank.cast("long").alias("rank")) for name, rank in ranks.items()])
    hits = placed.withColumn("_want", F.explode(wanted)).where(
        (F.col("_want.rank") <= F.col("_upto")) & (F.col("_want.rank") > F.col("_upto") - F.col("_size"))
    ).groupBy(*keys, "_bin", "n").agg(F.collect_list(F.struct(
        F.col("_want.name").alias("name"), (F.col("_want.rank") - F.col("_upto") + F.col("_size")).alias("nth"))).alias("_wants"))
    hits = hits.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("_bin").alias("_hit"), "n", "_wants")
    same = F.col("_bin") == F.col("_hit")
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_k{i}"))
    nth = F.row_number().over(Window.partitionBy(*keys, "_bin").orderBy("_value"))
    found = binned.join(hits, same).withColumn("_nth", nth).withColumn("_want", F.explode("_wants")).where(
        F.col("_want.nth") == F.col("_nth"))
    return found.groupBy(*keys, "n").agg(*[
        F.max(F.when(F.col("_want.name") == name, F.col("_value"))).alias(name) for name in ranks])
