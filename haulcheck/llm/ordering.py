"""Global order over data that no single task can hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import store

_IN_PART = 33  # monotonically_increasing_id() holds the row number in the lower 33 bits


def ordered_parts(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Sort ``df`` into range partitions and keep it, with columns ``_part`` and ``_nth``.

    Parts follow each other in key order and ``_nth`` counts the rows of a part
    from 0. Keys should be unique together, so that a frequent value is spread
    over several parts.
    """
    at = F.monotonically_increasing_id()
    return store(
        df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", at), "ordered"
    ).frame.withColumn("_part", F.shiftright("_at", _IN_PART)).withColumn(
        "_nth", F.col("_at").bitwiseAND((1 << _IN_PART) - 1)).drop("_at")


def with_rank(df: DataFrame, *keys: str | Column) -> DataFrame:
    """``df`` with ``_rank``, its row number from 0 in key order, and ``_total``, the number of rows."""
    rows = ordered_parts(df, *keys)
    counts = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("n"))
    # The windows see one row per part, not the data.
    before = F.sum("n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_part", F.coalesce(before, F.lit(0)).alias("_before"),
                            F.sum("n").over(Window.partitionBy()).alias("_total"))
    return rows.join(offsets, "_part").withColumn("_rank", F.col("_before") + F.col("_nth")).drop("_part", "_nth", "_before")
