"""The activity of loads in scope, rebuilt from the change logs and refreshed load by load.

Bookings, tracking-number changes and problem updates come from three different
logs. The table keeps them in one layout, split by date, with corrected automation
flags. Refreshing a few loads replaces their rows and leaves all others alone. An
index of the dates on which each load has had rows tells which dates to open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config as C
from ..session import store
from ..sources.partitions import (PARTS, among, finish_replacements, has_table, merge_by_key, part_column, read_parts,
                                  replace_partitions, touched_parts)
from ..sources.tables import Tables
from .bookings import IS_BOOKING_SQL, load_level_bookings, load_level_sql, order_level_bookings, order_level_sql
from .events import CLOSE_SIDE_EFFECT_FLAGS_SQL, close_side_effect_flags
from .pro_numbers import classified_changes, pro_changes

FEED_COLUMNS = ["activity", "loadnum", "activitydatetime", "employee", "reasoncode", "isautomated", "activitycount",
                "activitydate"]
DATE = "activitydate"


def activity_rows(t: Tables, line: int = C.BUSINESS_LINE) -> DataFrame:
    """Distinct bookings, tracking-number changes and problem updates of all dates, with their flags."""
    layout = lambda activity, at, employee, reason, flag: [
        F.lit(activity).alias("activity"), "loadnum", F.col(at).alias("activitydatetime"),
        F.col(employee).alias("employee"), reason.cast("string").alias("reasoncode"),
        flag.eqNullSafe(F.lit(1)).alias("isautomated")]
    booked = load_level_bookings(t, C.ALL_TIME).unionByName(order_level_bookings(t, C.ALL_TIME).drop("ordernum"))
    changes = pro_changes(t.column_audit).join(t.load_list.select("loadnum"), "loadnum", "left_semi")
    rows = booked.select(*layout(C.ACTIVITY_BOOKED, "activitydatetime", "employee", F.lit(None), F.col("isautomated")))
    rows = rows.unionByName(classified_changes(changes, t.order_audit).select(
        *layout(C.ACTIVITY_PRO, "auditdatetime", "actor", F.col("audittype"), F.col("flag"))))
    rows = rows.unionByName(close_side_effect_flags(t, line).select(
        *layout(C.ACTIVITY_EVENTS, "entereddatetime", "actor", F.col("code"), F.col("flag"))))
    return rows.distinct().withColumn("activitycount", F.lit(1)).withColumn(
        DATE, F.to_date("activitydatetime")).select(*FEED_COLUMNS)


def of_loads(t: Tables, loads: DataFrame) -> Tables:
    """The tables with only the given loads in scope. Every rule looks at one load at a time."""
    loads = loads.select("loadnum").distinct()
    return t.with_frames(load_list=t.load_list.join(loads, "loadnum", "left_semi"),
                         order_list=t.order_list.join(loads, "loadnum", "left_semi"))


def refresh_activity_feed(t: Tables, path: str, loads: DataFrame | None = None, line: int = C.BUSINESS_LINE,
                          parts: int = PARTS) -> DataFrame:
    """Renew the rows of ``loads`` (column ``loadnum``; None: all) in ``path/feed`` and return the table.

    Refreshing loads in any batches, or again, gives the table of one full run. The
    index in ``path/dates`` is written first and only ever grows, so after a stop
    it still knows every date that may hold rows of a load.
    """
    spark, feed, dates, column = t.spark, f"{path}/feed", f"{path}/dates", part_column(parts)
    finish_replacements(spark, feed)
    rows = store(activity_rows(t if loads is None else of_loads(t, loads), line), "activity")
    held = rows.frame.select("loadnum", DATE).distinct()
    touched = held
    if has_table(spark, dates):
        index = read_parts(spark, dates, held, column)
        if loads is not None:
            index = index.where(among(column, touched_parts(loads, "loadnum", parts))).join(
                loads.select("loadnum").distinct(), "loadnum", "left_semi")
        touched = held.unionByName(index.select("loadnum", DATE))
    days = [r[0] for r in touched.select(DATE).distinct().collect()]
    merge_by_key(held, dates, "loadnum", DataFrame.distinct, parts)

    new = rows.frame
    if loads is not None and has_table(spark, feed):
        others = spark.read.schema(new.schema).parquet(feed).where(among(DATE, days)).join(
            loads.select("loadnum").distinct(), "loadnum", "left_anti")
        new = new.unionByName(others.select(*FEED_COLUMNS))
    replace_partitions(new, feed, DATE, days)
    rows.discard()
    return spark.read.schema(new.schema).parquet(feed).select(*FEED_COLUMNS)


ACTIVITY_FEED_SQL = f"""
WITH booked AS (
  SELECT loadnum, activitydatetime, employee, isautomated FROM ({load_level_sql(IS_BOOKING_SQL)})
  UNION ALL
  SELECT loadnum, activitydatetime, employee, isautomated FROM ({order_level_sql(IS_BOOKING_SQL)})),
changes AS (
  SELECT CASE WHEN regexp_full_match(trim(keycolumnvalue), '[+-]?[0-9]+') THEN TRY_CAST(trim(keycolumnvalue) AS BIGINT) END
           AS loadnum, auditdatetime, upper(trim(audituserid)) AS actor, upper(trim(audittype)) AS audittype,
         auditcolumnnewvalue AS value
  FROM column_audit WHERE tablename = 'LOADBOOKS' AND auditcolumnname = 'CARRIERPRONUMBER'),
typed AS (
  SELECT entityid, newvalue, upper(trim(enteredbypartycode)) AS actor FROM order_audit
  WHERE entitytypeid = 2 AND actionitemtypeid IN (5, 31) AND fieldname = 'Value'
    AND sourcesystemid IN (479, 3956) AND starts_with(fieldparent, 'T')),
all_rows AS (
  SELECT 'LOADS BOOKED' AS activity, loadnum, activitydatetime, employee, NULL AS reasoncode,
         isautomated IS NOT NULL AS isautomated FROM booked
  UNION
  SELECT 'PRONUM ENTRIES', loadnum, auditdatetime, actor, audittype,
         value IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM typed e WHERE e.entityid = c.loadnum AND e.newvalue = c.value AND e.actor = c.actor)
  FROM changes c WHERE loadnum IN (SELECT loadnum FROM load_list)
  UNION
  SELECT 'EVENTS UPDATED', loadnum, entereddatetime, actor, code, flag = 1 FROM ({CLOSE_SIDE_EFFECT_FLAGS_SQL}))
SELECT *, 1::INTEGER AS activitycount, CAST(activitydatetime AS DATE) AS activitydate FROM all_rows
"""
