"""A booking table holding one current row per load, kept up to date by merging batches.

``load_books`` rows are versions of a load's booking. The current version of
a load is the one with the greatest ``updateddate`` (null is oldest), then
``entereddate``, then ``bookeddate``; remaining ties go to the greatest row
comparing columns left to right with nulls first. Choosing by that total order
makes a merge idempotent and independent of how batches are split or ordered:
merging ``A`` then ``B`` gives the table of merging ``A ∪ B`` once.

The table is split by a hash of the load. A merge rewrites only the parts that hold
loads of its batch, and a merge that stops midway is completed by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.partitions import PARTS, merge_by_key
from ..sources.schemas import SCHEMAS

BOOKING_COLUMNS = [f.name for f in SCHEMAS["load_books"].fields]
_RANK = ("updateddate", "entereddate", "bookeddate")


def current_versions(rows: DataFrame) -> DataFrame:
    """One row per non-null ``loadnum``: its current version.

    ``max(struct(rank..., row...))`` is an aggregate with a map-side partial
    step, so a load with a huge number of versions is reduced before the
    shuffle on ``loadnum``.
    """
    key = F.struct(*[F.col(c).alias(f"_r_{c}") for c in _RANK],
                   *[F.col(c).alias(c) for c in BOOKING_COLUMNS])
    best = rows.where(F.col("loadnum").isNotNull()).groupBy("loadnum").agg(F.max(key).alias("_v"))
    return best.select(*[F.col(f"_v.{c}").alias(c) for c in BOOKING_COLUMNS])


def rejected_rows(batch: DataFrame) -> DataFrame:
    """Batch rows that cannot be merged: those without a load number."""
    return batch.where(F.col("loadnum").isNull())


def merge_bookings(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The table after merging ``batch`` into ``current`` (``None`` for an empty table)."""
    rows = batch.select(*BOOKING_COLUMNS)
    if current is not None:
        rows = current.select(*BOOKING_COLUMNS).unionByName(rows)
    return current_versions(rows)


def upsert_load_books(batch: DataFrame, path: str, parts: int = PARTS) -> DataFrame:
    """Merge ``batch`` into the table at ``path/current`` and return the table.

    Rows without a load number go to ``path/rejected``, each distinct row once.
    """
    spark, rows = batch.sparkSession, batch.select(*BOOKING_COLUMNS)
    merge_by_key(rejected_rows(rows), f"{path}/rejected", "loadnum", DataFrame.distinct, parts=1)
    merge_by_key(rows.where(F.col("loadnum").isNotNull()), f"{path}/current", "loadnum", current_versions, parts)
    return spark.read.schema(rows.schema).parquet(f"{path}/current").select(*BOOKING_COLUMNS)


UPSERT_LOAD_BOOKS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY loadnum
    ORDER BY updateddate DESC NULLS LAST, entereddate DESC NULLS LAST, bookeddate DESC NULLS LAST,
             bookedby DESC NULLS LAST, bounced DESC NULLS LAST, bounceddate DESC NULLS LAST,
             bouncedby DESC NULLS LAST, bouncedcode DESC NULLS LAST, driverinfodate DESC NULLS LAST,
             driverinfoby DESC NULLS LAST) AS rn
  FROM load_books WHERE loadnum IS NOT NULL)
WHERE rn = 1
"""
