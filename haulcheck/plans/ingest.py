"""Ingestion of the raw input tables into clean tables for the correction jobs.

Each job reads a raw table with its declared schema, sends rows that break the
table's rules to a quarantine table with a reason, drops exact repeated rows
and writes the clean rows (date-partitioned where the consumers filter on a
date). Repeats are removed on the raw row, before any normalisation, so two
rows that differ only in padding stay two rows.

The ``clean_*`` / ``*_rejects`` functions are the lazy plans; the ``ingest_*``
functions write them below an output folder and return the written table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config as C
from ..functions.text import as_whole_number, norm
from ..sources.tables import Tables

# Largest number of rows per written file, so a hot date does not become one huge file.
MAX_RECORDS_PER_FILE = 5_000_000


def _reasons(*checks: tuple[Column, str]) -> Column:
    """Comma-separated names of the failed checks, or null when the row passes them all."""
    failed = F.concat_ws(",", *[F.when(bad, F.lit(name)) for bad, name in checks])
    return F.when(failed != F.lit(""), failed)


# ---------------------------------------------------------------- credits

def _activity_reason() -> Column:
    return _reasons(
        (F.col("loadnum").isNull(), "loadnum missing"),
        (F.col("activitydatetime").isNull(), "activitydatetime missing"),
        (F.col("employee").isNull(), "employee missing"),
        (F.col("activity").isNull(), "activity missing"),
        (F.col("activitycount").isNull() | (F.col("activitycount") < 1), "activitycount not positive"),
        (F.col("activitycycletimeduration") < 0, "negative duration"),
    )


def clean_shipment_activity(raw: DataFrame) -> DataFrame:
    """Valid credit rows, each distinct raw row once, with trimmed activity and employee
    and the credit date ``activitydate``."""
    cols = raw.columns
    good = raw.where(_activity_reason().isNull()).distinct()
    return good.select(
        *[F.trim(c).alias(c) if c in ("activity", "employee") else F.col(c) for c in cols],
        F.to_date("activitydatetime").alias("activitydate"),
    )


def shipment_activity_rejects(raw: DataFrame) -> DataFrame:
    """Invalid credit rows unchanged, with the failed checks in ``reason``."""
    return raw.withColumn("reason", _activity_reason()).where(F.col("reason").isNotNull())


# ---------------------------------------------------------------- order audit

def _order_audit_reason() -> Column:
    return _reasons(*[(F.col(c).isNull(), f"{c} missing")
                      for c in ("entityid", "entitytypeid", "categoryid", "entereddate")])


def clean_order_audit(raw: DataFrame) -> DataFrame:
    """Valid change-log rows, each distinct raw row once, with the normalised actor and
    value and the change date ``changedate``."""
    good = raw.where(_order_audit_reason().isNull()).distinct()
    return good.select(
        *raw.columns,
        norm("enteredbypartycode").alias("actor"),
        norm("newvalue").alias("value_norm"),
        F.to_date("entereddate").alias("changedate"),
    )


def order_audit_rejects(raw: DataFrame) -> DataFrame:
    return raw.withColumn("reason", _order_audit_reason()).where(F.col("reason").isNotNull())


# ---------------------------------------------------------------- column audit

def _tracking_number_changes(raw: DataFrame) -> DataFrame:
    return raw.where(
        (F.col("tablename") == F.lit(C.PRO_TABLE)) & (F.col("auditcolumnname") == F.lit(C.PRO_COLUMN))
    )


def clean_column_audit(raw: DataFrame) -> DataFrame:
    """Tracking-number changes whose row key reads as a load number, each distinct raw row once."""
    rows = _tracking_number_changes(raw).distinct().withColumn("_load", as_whole_number("keycolumnvalue"))
    return rows.where(F.col("_load").isNotNull()).select(
        F.col("_load").alias("loadnum"),
        F.col("auditcolumnnewvalue").alias("newvalue"),
        norm("audituserid").alias("actor"),
        norm("audittype").alias("audittype"),
        "auditdatetime",
    )


def column_audit_rejects(raw: DataFrame) -> DataFrame:
    """Tracking-number changes whose row key is not a base-ten whole number."""
    return _tracking_number_changes(raw).where(as_whole_number("keycolumnvalue").isNull()).withColumn(
        "reason", F.lit("row key is not a whole number")
    )


# ---------------------------------------------------------------- problem log

def problem_log_with_problems(log: DataFrame, problems: DataFrame) -> DataFrame:
    """Each distinct update row with its actor and its problem's code and closer.

    Problems are one row per (loadnum, problemseqnum); copies of a problem are
    collapsed before the join so an update never fans out.
    """
    one_per_problem = problems.groupBy("loadnum", "problemseqnum").agg(
        F.max(norm("code")).alias("code"), F.max(norm("closedby")).alias("closedby"),
        F.lit(True).alias("known"),
    )
    updates = log.distinct()
    return updates.join(one_per_problem, ["loadnum", "problemseqnum"], "left").select(
        "loadnum", "problemseqnum", "entereddatetime", norm("enteredby").alias("actor"),
        "code", "closedby", F.coalesce(F.col("known"), F.lit(False)).alias("known"),
    )


# ---------------------------------------------------------------- writers

def _write(df: DataFrame, path: str, partition: str | None = None) -> None:
    """Write ``df``; a partitioned table is first rebalanced on its partition column.

    Without it every task writes a file for every date it holds (tasks x dates
    small files). The rebalance gathers each date into few tasks, and adaptive
    execution splits a date too large for one task and merges small ones.
    """
    if partition:
        df = df.hint("rebalance", partition)
    w = df.write.mode("errorifexists").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    if partition:
        w = w.partitionBy(partition)
    w.parquet(path)


def _read_back(t: Tables, path: str, written: DataFrame) -> DataFrame:
    """The written table with the columns of ``written``; it may hold no rows and thus no files."""
    return t.spark.read.schema(written.schema).option("basePath", path).parquet(path).select(*written.columns)


def ingest_shipment_activity(t: Tables, out_dir: str) -> DataFrame:
    """Write clean credits to ``out_dir/clean`` by ``activitydate`` and rejects to
    ``out_dir/quarantine``; return the clean table."""
    raw = t.shipment_activity
    clean = clean_shipment_activity(raw)
    _write(clean, f"{out_dir}/clean", "activitydate")
    _write(shipment_activity_rejects(raw), f"{out_dir}/quarantine")
    return _read_back(t, f"{out_dir}/clean", clean)


def ingest_order_audit(t: Tables, out_dir: str) -> DataFrame:
    """Write the clean change log by ``changedate`` and rejects to ``out_dir/quarantine``."""
    raw = t.order_audit
    clean = clean_order_audit(raw)
    _write(clean, f"{out_dir}/clean", "changedate")
    _write(order_audit_rejects(raw), f"{out_dir}/quarantine")
    return _read_back(t, f"{out_dir}/clean", clean)


def ingest_column_audit(t: Tables, out_dir: str) -> DataFrame:
    """Write the clean tracking-number changes and the rows with unreadable keys."""
    raw = t.column_audit
    clean = clean_column_audit(raw)
    _write(clean, f"{out_dir}/clean")
    _write(column_audit_rejects(raw), f"{out_dir}/quarantine")
    return _read_back(t, f"{out_dir}/clean", clean)


def ingest_problem_log(t: Tables, out_dir: str) -> DataFrame:
    """Write the problem updates with their problems, and the updates of unknown problems
    to ``out_dir/orphans``; return the written updates."""
    rows = problem_log_with_problems(t.load_problem_log, t.load_problems)
    _write(rows, f"{out_dir}/clean")
    written = _read_back(t, f"{out_dir}/clean", rows)
    _write(written.where(~F.col("known")), f"{out_dir}/orphans")
    return written


INGEST_SHIPMENT_ACTIVITY_SQL = """
SELECT trim(activity) AS activity, loadnum, activitydatetime, trim(employee) AS employee, activitycount,
       activitycycletimeduration, moderollup, employeebranchid, customerid, employeeposition, reasoncode,
       isautomated, CAST(activitydatetime AS DATE) AS activitydate
FROM (SELECT DISTINCT * FROM shipment_activity
      WHERE loadnum IS NOT NULL AND activitydatetime IS NOT NULL AND employee IS NOT NULL
        AND activity IS NOT NULL AND activitycount >= 1
        AND (activitycycletimeduration IS NULL OR activitycycletimeduration >= 0))
"""

INGEST_ORDER_AUDIT_SQL = """
SELECT *, upper(trim(enteredbypartycode)) AS actor, upper(trim(newvalue)) AS value_norm,
       CAST(entereddate AS DATE) AS changedate
FROM (SELECT DISTINCT * FROM order_audit
      WHERE entityid IS NOT NULL AND entitytypeid IS NOT NULL AND categoryid IS NOT NULL
        AND entereddate IS NOT NULL)
"""

INGEST_COLUMN_AUDIT_SQL = """
SELECT CAST(trim(keycolumnvalue) AS BIGINT) AS loadnum, auditcolumnnewvalue AS newvalue,
       upper(trim(audituserid)) AS actor, upper(trim(audittype)) AS audittype, auditdatetime
FROM (SELECT DISTINCT * FROM column_audit WHERE tablename = 'LOADBOOKS' AND auditcolumnname = 'CARRIERPRONUMBER')
WHERE regexp_full_match(trim(keycolumnvalue), '[+-]?[0-9]+') AND TRY_CAST(trim(keycolumnvalue) AS BIGINT) IS NOT NULL
"""

INGEST_PROBLEM_LOG_SQL = """
WITH p AS (SELECT loadnum, problemseqnum, max(upper(trim(code))) AS code, max(upper(trim(closedby))) AS closedby
           FROM load_problems GROUP BY 1, 2)
SELECT l.loadnum, l.problemseqnum, l.entereddatetime, upper(trim(l.enteredby)) AS actor, p.code, p.closedby,
       p.loadnum IS NOT NULL AS known
FROM (SELECT DISTINCT * FROM load_problem_log) l
LEFT JOIN p ON p.loadnum = l.loadnum AND p.problemseqnum = l.problemseqnum
"""
