"""Shards that stay narrow in several columns at once, cut along a Hilbert curve.

Each column is quantised into ranges with about equally many rows. The Hilbert
curve visits the cells of that grid so that neighbours on the curve are
neighbours in every column. Rows are sorted by their place on the curve and cut
into runs, so the minimum and maximum of a column in a shard lie close together
and a reader can skip most shards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..session import store
from .ordering import with_rank

BITS = 6


def hilbert_index(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``cells``, whose values are below ``2**bits``."""
    x = [c.astype(np.int64) for c in cells.T]
    for level in range(bits - 1, 0, -1):
        side, below = 1 << level, (1 << level) - 1
        for i in range(len(x)):
            upper = (x[i] & side) != 0
            swap = np.where(upper, 0, (x[0] ^ x[i]) & below)
            x[0] = np.where(upper, x[0] ^ below, x[0] ^ swap)
            x[i] = x[i] ^ swap if i else x[0]
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    place = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            place = place << 1 | ((axis ^ turn) >> level & 1)
    return place


def rank_texts(df: DataFrame, column: str) -> DataFrame:
    """``df`` with each text of a column replaced by its rank among the distinct ones; null stays null."""
    texts = df.select(F.col(column).alias("_text")).where("_text is not null").distinct()
    ranks = store(with_rank(texts, "_text").select("_text", F.col("_rank").alias("_text_rank")), "text-ranks").frame
    return df.join(ranks, F.col(column) == F.col("_text"), "left").withColumn(column, F.col("_text_rank")).drop("_text", "_text_rank")


def hilbert_order(df: DataFrame, dimensions: list[Column], bits: int = BITS) -> DataFrame:
    """``df`` with ``_place`` on the curve through the given numeric or text columns; nulls come first."""
    names = [f"_d{i}" for i in range(len(dimensions))]
    wide = df.withColumns(dict(zip(names, dimensions)))
    for n in names:
        if isinstance(wide.schema[n].dataType, StringType):
            wide = rank_texts(wide, n)
    wide = wide.withColumns({n: F.col(n).cast("double") for n in names})
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = wide.agg(*[F.percentile_approx(n, shares, 10_000) for n in names]).first()
    edges = [np.unique(c or []) for c in cuts]

    @F.pandas_udf("long")
    def place(*columns: pd.Series) -> pd.Series:
        cells = [np.where(c.isna(), 0, np.searchsorted(e, c, side="right")) for c, e in zip(columns, edges)]
        return pd.Series(hilbert_index(np.column_stack(cells), bits))

    return wide.withColumn("_place", place(*names)).drop(*names)


def assign_shards(df: DataFrame, dimensions: list[Column], shards: int, tie: str = "doc_id") -> DataFrame:
    """``df`` with ``shard`` and ``slot``: runs of the curve whose row counts differ by one at most.

    Rows in the same cell are ordered by ``tie``, which should be unique, so a
    cell with most of the rows is spread over several shards.
    """
    ranked = with_rank(hilbert_order(df, dimensions), "_place", tie)
    shard = F.expr(f"(_rank * {shards}) div _total")
    first = F.expr(f"(shard * _total + {shards - 1}) div {shards}")
    return ranked.withColumn("shard", shard).withColumn("slot", F.col("_rank") - first).withColumn(
        "shard", F.col("shard").cast("int")).drop("_rank", "_total", "_place")


def shard_report(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Shard and slot of every document, ordered by source, language and length."""
    keys = docs.select(
        "doc_id", "source", "lang",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))).alias("text_crc32"))
    placed = assign_shards(keys, [F.col("source"), F.col("lang"), F.col("size")], shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def write_shards(df: DataFrame, dimensions: list[Column], shards: int, path: str, tie: str = "doc_id") -> None:
    """Write ``df`` as Parquet with one folder per shard, rows in curve order."""
    assign_shards(df, dimensions, shards, tie).repartition("shard", F.floor(F.col("slot") / 1_000_000)).sortWithinPartitions(
        "shard", "slot").write.partitionBy("shard").parquet(path)
