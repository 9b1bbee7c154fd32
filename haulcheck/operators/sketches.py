"""Frequent items of a large table, without a count per item."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(items: DataFrame, item: str, k: int, tracked: int = 10_000) -> DataFrame:
    """Items that make up more than ``1/k`` of all non-null items, as ``item, est, total``.

    Spark's frequent-item sketch keeps at most ``tracked`` items per task. It never
    counts too low, so no such item is missed, and too high by at most a few times
    ``total / tracked``.
    """
    sketch = items.where(F.col(item).isNotNull()).agg(
        F.expr(f"approx_top_k({item}, {2 * k}, {tracked})").alias("top"), F.count(F.lit(1)).alias("total"))
    return sketch.select("total", F.inline("top")).where(F.col("count") > F.col("total") / k).select(
        "item", F.col("count").alias("est"), "total")
