"""Profiles of the order change log: current field values, upload bursts and heavy actors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config as C
from ..functions.text import norm
from ..functions.time import truncate_hour, truncate_minute, ts_literal
from ..operators.sketches import heavy_hitters
from ..sources.tables import Tables


def latest_field_values(t: Tables, asof: str = "2021-04-01 00:00:00") -> DataFrame:
    """Value of every audited field of every order and load as of an instant.

    ``max(struct(time, has value, value))`` picks the latest change (ties to
    the greatest value, nulls lowest) in a partially aggregated group-by, no
    sort of whole histories. The explicit has-value field ranks nulls lowest.
    """
    rows = t.order_audit.where(
        (F.col("entereddate") < ts_literal(asof)) & F.col("fieldname").isNotNull()
    )
    latest = rows.groupBy("entitytypeid", "entityid", "fieldname").agg(
        F.max(F.struct(F.col("entereddate").alias("t"), F.col("newvalue").isNotNull().alias("has_v"),
                       F.col("newvalue").alias("v"))).alias("_l"),
        F.count(F.lit(1)).alias("changes"),
    )
    return latest.select("entitytypeid", "entityid", "fieldname", F.col("_l.v").alias("newvalue"),
                         F.col("_l.t").alias("changed_at"), "changes")


def upload_burst_actors(t: Tables, min_rows: int = 5) -> DataFrame:
    """Actor days with minutes of manual-source audit rows too dense for hand typing."""
    rows = t.order_audit.where(
        (F.col("sourcesystemid") == F.lit(C.SOURCE_MANUAL_ENTRY)) & F.col("enteredbypartycode").isNotNull()
    )
    per_minute = rows.groupBy(norm("enteredbypartycode").alias("actor"),
                              truncate_minute("entereddate").alias("_minute")).agg(
        F.count(F.lit(1)).alias("_n")
    ).where(F.col("_n") >= F.lit(min_rows))
    return per_minute.groupBy("actor", F.to_date("_minute").alias("day")).agg(
        F.count(F.lit(1)).alias("burst_minutes"),
        F.sum("_n").cast("long").alias("burst_rows"),
        F.max("_n").cast("long").alias("max_per_minute"),
    )


def heavy_actor_sketch(t: Tables, k: int = 50, tracked: int = 10_000) -> DataFrame:
    """Approximate top audit actors: all above 1/k of the changes and none below half of that, at most ``k``."""
    actors = t.order_audit.select(norm("enteredbypartycode").alias("actor")).where(
        F.col("actor").isNotNull()
    )
    hits = heavy_hitters(actors, "actor", k, tracked)
    return hits.orderBy(F.col("est").desc(), F.col("item")).limit(k).select(
        F.col("item").alias("actor"), F.col("est").cast("long").alias("est_changes")
    )


LATEST_FIELD_VALUES_SQL = """
SELECT entitytypeid, entityid, fieldname, arg_max_null(newvalue, (entereddate, newvalue IS NOT NULL, newvalue))
         AS newvalue, max(entereddate) AS changed_at, CAST(count(*) AS BIGINT) AS changes
FROM order_audit WHERE entereddate < TIMESTAMP '2021-04-01' AND fieldname IS NOT NULL GROUP BY 1, 2, 3
"""

UPLOAD_BURST_ACTORS_SQL = """
WITH m AS (SELECT upper(trim(enteredbypartycode)) AS actor, date_trunc('minute', entereddate) AS minute, count(*) AS n
           FROM order_audit WHERE sourcesystemid = 479 AND enteredbypartycode IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT actor, CAST(minute AS DATE) AS day, CAST(count(*) AS BIGINT) AS burst_minutes, CAST(sum(n) AS BIGINT) AS burst_rows,
       CAST(max(n) AS BIGINT) AS max_per_minute
FROM m GROUP BY 1, 2
"""


def uncredited_manual_changes(t: Tables) -> DataFrame:
    """Hours in which an employee changed a load by hand and got no manual credit on it.

    The opposite of the corrections: work that was done and not credited.
    Repeated audit rows are one change, and any manual credit of that hour counts.
    """
    actor = norm("enteredbypartycode")
    changes = t.order_audit.where(
        (F.col("entitytypeid") == 2) & F.col("sourcesystemid").isin(*C.SOURCES_MANUAL_EVIDENCE) & F.col("enteredbypartycode").isNotNull()
    ).withColumn("enteredbypartycode", actor).distinct().select(
        F.col("entityid").alias("loadnum"), F.col("enteredbypartycode").alias("actor"),
        truncate_hour("entereddate").alias("hour"), "entereddate")
    # Counted before the join, so a busy actor brings one row per load and hour.
    hours = changes.groupBy("loadnum", "actor", "hour").agg(
        F.count(F.lit(1)).alias("changes"), F.min("entereddate").alias("first_change"),
        F.max("entereddate").alias("last_change"))
    credited = t.shipment_activity.where(F.col("isautomated") == F.lit(False)).select(
        "loadnum", norm("employee").alias("actor"), truncate_hour("activitydatetime").alias("hour"))
    return hours.join(credited, ["loadnum", "actor", "hour"], "left_anti")


UNCREDITED_MANUAL_CHANGES_SQL = """
WITH changes AS (
  SELECT DISTINCT * REPLACE (upper(trim(enteredbypartycode)) AS enteredbypartycode) FROM order_audit
  WHERE entitytypeid = 2 AND sourcesystemid IN (479, 3956) AND enteredbypartycode IS NOT NULL)
SELECT entityid AS loadnum, enteredbypartycode AS actor, date_trunc('hour', entereddate) AS hour,
       count(*) AS changes, min(entereddate) AS first_change, max(entereddate) AS last_change
FROM changes c
WHERE NOT EXISTS (SELECT 1 FROM shipment_activity a WHERE a.isautomated = false AND a.loadnum = c.entityid
  AND upper(trim(a.employee)) = c.enteredbypartycode
  AND date_trunc('hour', a.activitydatetime) = date_trunc('hour', c.entereddate))
GROUP BY ALL
"""
