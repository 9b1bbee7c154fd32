"""All three correction rules on every single credit.

The reports sum hours before and after each correction. Here the rules meet the
credits themselves: to publish a credit table with corrected automation flags,
and to see where the rules agree with each other and with the stored flag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config as C
from ..operators.matching import flag_bucket_match
from ..sources.tables import Tables
from .charges import upload_buckets
from .events import CLOSE_SIDE_EFFECT_FLAGS_SQL, close_side_effect_flags
from .pro_numbers import classified_changes, pro_changes
from .scope import publish_table

RULES = ("upload", "evidence", "close")


def credits_with_rules(t: Tables, line: int = C.BUSINESS_LINE) -> DataFrame:
    """Every credit once, with one boolean per rule: ``upload_flag``, ``evidence_flag``, ``close_flag``.

    The flagged changes and closes are reduced to one row per load, time and actor
    first, so a credit meets at most one row and is never repeated. The time is part
    of every join key, which spreads an actor with many credits over all tasks.
    """
    changes = classified_changes(pro_changes(t.column_audit), t.order_audit).where("flag = 1")
    closes = close_side_effect_flags(t, line).where("flag = 1")
    found = changes.select(
        F.col("loadnum").alias("_load"), F.col("auditdatetime").alias("_at"), F.col("actor").alias("_actor"),
        F.lit(True).alias("_change"), F.lit(None).cast("string").alias("_code"),
    ).unionByName(closes.select(
        F.col("loadnum").alias("_load"), F.col("entereddatetime").alias("_at"), F.col("actor").alias("_actor"),
        F.lit(False).alias("_change"), F.col("code").alias("_code"),
    )).where(F.col("_actor").isNotNull()).groupBy("_load", "_at", "_actor").agg(
        F.max("_change").alias("_change"), F.collect_set("_code").alias("_codes"))
    uploads = upload_buckets(t, C.ALL_TIME).where(F.col("actor").isNotNull())
    credits = flag_bucket_match(t.shipment_activity, uploads, "employee", "activitydatetime", "_upload")
    rows = credits.join(
        found, (F.col("loadnum") == F.col("_load")) & (F.col("activitydatetime") == F.col("_at"))
        & (F.col("employee") == F.col("_actor")), "left")
    known = lambda flag: F.coalesce(flag, F.lit(False))
    return rows.select(
        *t.shipment_activity.columns, (F.col("_upload") == 1).alias("upload_flag"),
        known(F.col("_change")).alias("evidence_flag"),
        known(F.array_contains("_codes", F.col("reasoncode"))).alias("close_flag"))


def corrected_credits(t: Tables, line: int = C.BUSINESS_LINE) -> DataFrame:
    """Every credit with ``corrected``, its automation flag after the rule of its activity, and that rule.

    Only credits marked as manual are corrected. A missing flag stays missing.
    """
    manual = F.col("isautomated") == F.lit(False)
    applies = lambda activity, flag: manual & (F.col("activity") == F.lit(activity)) & F.col(flag)
    rule = (F.when(applies(C.ACTIVITY_CHARGES, "upload_flag"), "upload")
            .when(applies(C.ACTIVITY_PRO, "evidence_flag"), "evidence")
            .when(applies(C.ACTIVITY_EVENTS, "close_flag"), "close"))
    return credits_with_rules(t, line).withColumn("rule", rule).select(
        *t.shipment_activity.columns, F.when(F.col("rule").isNotNull(), True).otherwise(F.col("isautomated")).alias("corrected"),
        "rule", F.to_date("activitydatetime").alias("activitydate"))


def publish_corrected_credits(t: Tables, path: str, line: int = C.BUSINESS_LINE) -> DataFrame:
    """Publish the corrected credits at ``path``, split by date. Readers (``scope.read_published``)
    see the last complete version, so never a mixture of old and new flags."""
    return publish_table(corrected_credits(t, line), path, "activitydate")


def correction_overlap(t: Tables, line: int = C.BUSINESS_LINE) -> DataFrame:
    """Credits that at least two of the three rules and the stored automation flag call automated."""
    rows = credits_with_rules(t, line).withColumn("stored_flag", F.coalesce("isautomated", F.lit(False)))
    flags = [f"{rule}_flag" for rule in (*RULES, "stored")]
    return rows.where(sum((F.col(f).cast("int") for f in flags), F.lit(0)) >= 2).select(
        "activity", "loadnum", "activitydatetime", "employee", "activitycycletimeduration", *flags)


_CREDITS_SQL = f"""
uploads AS (
  SELECT DISTINCT enteredbypartycode AS actor,
         make_timestamp(CAST(floor(epoch_us(entereddate) / 30000000) AS BIGINT) * 30000000) AS bucket
  FROM order_audit
  WHERE categoryid = 7 AND actionitemtypeid IN (21, 22) AND sourcesystemid = 479
    AND fieldname = 'Source System' AND newvalue = 'Acc Uploader'),
typed AS (
  SELECT entityid, newvalue, upper(trim(enteredbypartycode)) AS actor FROM order_audit
  WHERE entitytypeid = 2 AND actionitemtypeid IN (5, 31) AND fieldname = 'Value'
    AND sourcesystemid IN (479, 3956) AND starts_with(fieldparent, 'T')),
changes AS (
  SELECT CASE WHEN regexp_full_match(trim(keycolumnvalue), '[+-]?[0-9]+') THEN TRY_CAST(trim(keycolumnvalue) AS BIGINT) END
           AS loadnum, auditdatetime, upper(trim(audituserid)) AS actor, auditcolumnnewvalue AS value
  FROM column_audit WHERE tablename = 'LOADBOOKS' AND auditcolumnname = 'CARRIERPRONUMBER'),
unbacked AS (
  SELECT DISTINCT loadnum, auditdatetime, actor FROM changes c
  WHERE value IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM typed e WHERE e.entityid = c.loadnum AND e.newvalue = c.value AND e.actor = c.actor)),
closes AS (SELECT DISTINCT loadnum, entereddatetime, actor, code FROM ({CLOSE_SIDE_EFFECT_FLAGS_SQL}) WHERE flag = 1),
credits AS (
  SELECT a.*, u.actor IS NOT NULL AS upload_flag, b.actor IS NOT NULL AS evidence_flag, c.actor IS NOT NULL AS close_flag
  FROM shipment_activity a
  LEFT JOIN uploads u ON u.actor = a.employee AND u.bucket = a.activitydatetime
  LEFT JOIN unbacked b ON b.loadnum = a.loadnum AND b.auditdatetime = a.activitydatetime AND b.actor = a.employee
  LEFT JOIN closes c ON c.loadnum = a.loadnum AND c.entereddatetime = a.activitydatetime AND c.actor = a.employee
                    AND c.code = a.reasoncode)
"""

CORRECTED_CREDITS_SQL = f"""
WITH {_CREDITS_SQL},
ruled AS (
  SELECT * EXCLUDE (upload_flag, evidence_flag, close_flag),
         CASE WHEN isautomated = false AND activity = 'SHIPMENT CHARGES' AND upload_flag THEN 'upload'
              WHEN isautomated = false AND activity = 'PRONUM ENTRIES' AND evidence_flag THEN 'evidence'
              WHEN isautomated = false AND activity = 'EVENTS UPDATED' AND close_flag THEN 'close' END AS rule
  FROM credits)
SELECT * EXCLUDE (rule), CASE WHEN rule IS NULL THEN isautomated ELSE true END AS corrected, rule,
       CAST(activitydatetime AS DATE) AS activitydate
FROM ruled
"""

CORRECTION_OVERLAP_SQL = f"""
WITH {_CREDITS_SQL}
SELECT activity, loadnum, activitydatetime, employee, activitycycletimeduration, upload_flag, evidence_flag, close_flag,
       coalesce(isautomated, false) AS stored_flag
FROM credits
WHERE CAST(upload_flag AS INT) + CAST(evidence_flag AS INT) + CAST(close_flag AS INT)
      + CAST(coalesce(isautomated, false) AS INT) >= 2
"""
