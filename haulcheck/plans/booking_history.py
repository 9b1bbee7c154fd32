"""The history of each load's booking, as intervals in which it did not change.

Reports on a past month need the bookings as they stood then, not as they stand
now. The stored table keeps all versions of a booking, split by load, and beside
them the intervals. A late version changes the intervals of its load only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import norm
from ..functions.time import ts_literal
from ..sources.partitions import (PARTS, among, finish_replacements, merge_by_key, part_column, part_of, read_parts,
                                  replace_partitions)
from ..sources.schemas import SCHEMAS

VERSION_COLUMNS = SCHEMAS["booking_versions"].names
STATE = ("bookeddate", "bookedby", "bounced")
HISTORY_COLUMNS = ["loadnum", "state", *STATE, "valid_from", "valid_to", "versions"]


def distinct_versions(rows: DataFrame) -> DataFrame:
    """Each version of a load's booking once."""
    rest = [c for c in VERSION_COLUMNS if c not in ("loadnum", "version")]
    once = rows.groupBy("loadnum", "version").agg(F.max(F.struct(*rest)).alias("_v"))
    return once.select("loadnum", "version", "_v.*").select(*VERSION_COLUMNS)


def booking_states(versions: DataFrame) -> DataFrame:
    """Fold distinct versions into intervals, numbered from 1 within the load.

    Neighbouring versions with the same booking date, booker and bounce flag form
    one interval; returning to an earlier booking starts a new one. One shuffle by
    load serves all steps. A load's versions are sorted in one task, which spills
    if there are very many.
    """
    in_order = Window.partitionBy("loadnum").orderBy("version")
    state = F.struct("bookeddate", norm("bookedby").alias("bookedby"), "bounced")
    starts = ~state.eqNullSafe(F.lag(state).over(in_order))
    numbered = versions.withColumn("_starts", starts.cast("long")).withColumn("state", F.sum("_starts").over(in_order))
    folded = numbered.groupBy("loadnum", "state").agg(
        F.min(F.struct("version", "changedat", state.alias("s"))).alias("_first"), F.count(F.lit(1)).alias("versions"))
    return folded.select("loadnum", "state", "_first.s.*", F.col("_first.changedat").alias("valid_from"), "versions").withColumn(
        "valid_to", F.lead("valid_from").over(Window.partitionBy("loadnum").orderBy("state"))).select(*HISTORY_COLUMNS)


def merge_booking_versions(batch: DataFrame, path: str, parts: int = PARTS) -> DataFrame:
    """Merge booking versions into ``path/versions``, renew ``path/history`` for the touched
    parts and return the history.

    Any order, split or repetition of the versions gives the same history. If a run
    stops between the two tables, repeating its batch completes it.
    """
    spark, column = batch.sparkSession, part_column(parts)
    batch = batch.select(*VERSION_COLUMNS)
    finish_replacements(spark, f"{path}/history")
    touched = merge_by_key(batch, f"{path}/versions", "loadnum", distinct_versions, parts)
    versions = read_parts(spark, f"{path}/versions", batch, column).where(among(column, touched))
    states = booking_states(versions)
    replace_partitions(states.withColumn(column, part_of("loadnum", parts)), f"{path}/history", column, touched)
    return read_parts(spark, f"{path}/history", states, column).select(*HISTORY_COLUMNS)


def bookings_as_of(history: DataFrame, moment: str | Column) -> DataFrame:
    """The booking of every load as it stood at ``moment``; loads without one yet are missing."""
    at = ts_literal(moment) if isinstance(moment, str) else moment
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to"))))


BOOKING_STATE_HISTORY_SQL = """
WITH v AS (
  SELECT DISTINCT loadnum, version, changedat, bookeddate, upper(trim(bookedby)) AS bookedby, bounced
  FROM booking_versions),
marked AS (
  SELECT *, row_number() OVER w = 1
         OR bookeddate IS DISTINCT FROM lag(bookeddate) OVER w
         OR bookedby IS DISTINCT FROM lag(bookedby) OVER w
         OR bounced IS DISTINCT FROM lag(bounced) OVER w AS starts
  FROM v WINDOW w AS (PARTITION BY loadnum ORDER BY version)),
numbered AS (
  SELECT *, sum(CAST(starts AS BIGINT)) OVER (PARTITION BY loadnum ORDER BY version) AS state FROM marked),
folded AS (
  SELECT loadnum, CAST(state AS BIGINT) AS state, any_value(bookeddate) AS bookeddate, any_value(bookedby) AS bookedby,
         any_value(bounced) AS bounced, arg_min(changedat, version) AS valid_from, CAST(count(*) AS BIGINT) AS versions
  FROM numbered GROUP BY loadnum, state)
SELECT loadnum, state, bookeddate, bookedby, bounced, valid_from,
       lead(valid_from) OVER (PARTITION BY loadnum ORDER BY state) AS valid_to, versions
FROM folded
"""
