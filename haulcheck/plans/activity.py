"""Profiles of the credited activity itself.

These jobs look at shipment_activity without the corrections: where credits
come from, how they cluster in time, repeats, scope gaps and simple rankings.
They support the corrections by exposing double counting and batch actors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config as C
from ..functions.text import norm
from ..functions.time import month_start, seconds_between, truncate_minute, week_start
from ..operators.sequences import asof_latest, with_session
from ..sources.tables import Tables

DUR = "activitycycletimeduration"


def _hours(c) -> F.Column:
    return F.sum(c).cast("double") / F.lit(60.0)


def _manual(t: Tables) -> DataFrame:
    return t.shipment_activity.where(F.col("isautomated") == F.lit(False))


def employee_work_sessions(t: Tables, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each employee's manual credits, split where the idle gap exceeds the limit."""
    rows = _manual(t).distinct()
    rows = with_session(rows, "employee", "activitydatetime", gap_minutes * 60)
    return rows.groupBy("employee", "session_start").agg(
        F.max("activitydatetime").alias("session_end"),
        F.count(F.lit(1)).alias("tasks"),
        F.count_distinct("loadnum").alias("loads"),
        F.coalesce(_hours(DUR), F.lit(0.0)).alias("hrs"),
    ).select("employee", "session_start", "session_end", "tasks", "loads", "hrs")


def overcredited_employee_days(t: Tables, max_hours: float = 12.0) -> DataFrame:
    """Employee days with more manual hours credited than one person can work."""
    return _manual(t).groupBy("employee", F.to_date("activitydatetime").alias("day")).agg(
        _hours(DUR).alias("hrs"), F.count(F.lit(1)).alias("tasks")
    ).where(F.col("hrs") > F.lit(max_hours))


def automation_share_by_branch_month(t: Tables) -> DataFrame:
    """Share of credited tasks and hours marked automated, per branch, activity and month."""
    branches = t.dim_branch.select("branchid", "branchname")
    rows = t.shipment_activity.where(F.col("activitydatetime").isNotNull())
    rows = rows.join(branches, rows["employeebranchid"] == branches["branchid"], "left")
    auto = F.col("isautomated") == F.lit(True)
    out = rows.groupBy("branchname", "activity", month_start("activitydatetime").alias("month")).agg(
        F.sum(F.when(F.col("isautomated").isNotNull(), F.col("activitycount"))).cast("long").alias("tasks"),
        F.sum(F.when(auto, F.col("activitycount"))).cast("long").alias("auto_tasks"),
        _hours(DUR).alias("hrs"),
        _hours(F.when(auto, F.col(DUR))).alias("auto_hrs"),
    )
    share = F.when(F.col("tasks") != 0, F.col("auto_tasks").cast("double") / F.col("tasks"))
    return out.select("branchname", "activity", "month", "tasks", "auto_tasks",
                      share.alias("auto_share"), "hrs", "auto_hrs")


def weekly_manual_hours(t: Tables) -> DataFrame:
    """Weekly manual hours per employee and activity with a running total over weeks."""
    weekly = _manual(t).groupBy("employee", "activity", week_start("activitydatetime").alias("week")).agg(
        F.coalesce(_hours(DUR), F.lit(0.0)).alias("hrs"),
        F.sum("activitycount").cast("long").alias("tasks"),
    )
    # One row per week: the running window over a key is as long as its number of weeks.
    w = Window.partitionBy("employee", "activity").orderBy("week").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return weekly.withColumn("cum_hrs", F.sum("hrs").over(w))


def _with_total(per_key: DataFrame, counted: DataFrame, name: str) -> DataFrame:
    """Attach the row count of ``counted`` to every row, as a literal (one number, no join)."""
    return per_key.withColumn(name, F.lit(counted.count()).cast("long"))


def actor_share_of_credits(t: Tables) -> DataFrame:
    """Each employee's share of all credit rows, exposing batch actors."""
    sa = t.shipment_activity
    per = sa.groupBy("employee").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("activitycount").cast("long").alias("tasks")
    )
    return _with_total(per, sa, "_total").select(
        "employee", "rows", "tasks", (F.col("rows") / F.col("_total")).alias("share")
    )


def approx_daily_distinct_loads(t: Tables, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct loads per branch and day (HyperLogLog++)."""
    return t.shipment_activity.groupBy(
        "employeebranchid", F.to_date("activitydatetime").alias("day")
    ).agg(F.approx_count_distinct("loadnum", rsd).alias("loads_approx"))


def approx_duration_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of task minutes per activity and mode."""
    rows = t.shipment_activity.where(F.col(DUR).isNotNull()).withColumn("_m", F.col(DUR).cast("double"))
    q = F.percentile_approx("_m", [0.5, 0.95], accuracy)
    return rows.groupBy("activity", "moderollup").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select("activity", "moderollup", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def credits_out_of_scope(t: Tables) -> DataFrame:
    """Credits on loads missing from the control list, per activity and month."""
    listed = t.load_list.select(F.col("loadnum").alias("_listed"))
    sa = t.shipment_activity
    rows = sa.join(listed, sa["loadnum"] == listed["_listed"], "left_anti")
    return rows.groupBy("activity", month_start("activitydatetime").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), _hours(DUR).alias("hrs"),
        F.count(F.when(F.col("loadnum").isNull(), 1)).alias("null_load"),
    )


def credit_minute_duplicates(t: Tables) -> DataFrame:
    """Credits repeating employee, load and activity within one minute, and the hours they add."""
    rows = t.shipment_activity.where(F.col("loadnum").isNotNull()).withColumn(
        "minute", truncate_minute("activitydatetime")
    )
    g = rows.groupBy("employee", "loadnum", "activity", "minute").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(DUR).alias("_sum"),
        F.count(DUR).alias("_n_dur"),
        # The not-null flag puts a null duration first among rows of equal time.
        F.min(F.struct(F.col("activitydatetime").alias("t"), F.col(DUR).isNotNull().alias("has_d"),
                       F.col(DUR).alias("d"))).alias("_first"),
    ).where(F.col("rows") >= 2)
    first_d = F.col("_first.d")
    rest = F.when(first_d.isNull(), F.col("_sum")).when(F.col("_n_dur") > 1, F.col("_sum") - first_d)
    return g.select("employee", "loadnum", "activity", "minute", "rows",
                    (F.col("rows") - 1).alias("extra_rows"),
                    (rest.cast("double") / F.lit(60.0)).alias("extra_hrs"))


def load_timeline(t: Tables) -> DataFrame:
    """One row per listed load: first credit time of each key task, problem and booking counts."""
    loads = t.load_list.select("loadnum").distinct()

    def first(activity: str) -> F.Column:
        return F.min(F.when(F.col("activity") == F.lit(activity), F.col("activitydatetime")))

    credits = t.shipment_activity.where(
        F.col("activity").isin(C.ACTIVITY_BOOKED, C.ACTIVITY_CHARGES, C.ACTIVITY_PRO, C.ACTIVITY_EVENTS)
    ).groupBy("loadnum").agg(
        first(C.ACTIVITY_BOOKED).alias("first_booked"), first(C.ACTIVITY_CHARGES).alias("first_charge"),
        first(C.ACTIVITY_PRO).alias("first_pro"), first(C.ACTIVITY_EVENTS).alias("first_event"),
    )
    problems = t.load_problems.groupBy("loadnum").agg(
        F.count_distinct("problemseqnum").alias("problems"),
        F.count_distinct(F.when(F.col("closeddatetime").isNull(), F.col("problemseqnum"))).alias(
            "open_problems"
        ),
    )
    books = t.load_books.groupBy("loadnum").agg(
        F.max(F.col("bookeddate").isNotNull()).alias("booked")
    )
    out = loads.join(credits, "loadnum", "left").join(problems, "loadnum", "left").join(
        books, "loadnum", "left"
    )
    return out.select(
        "loadnum", "first_booked", "first_charge", "first_pro", "first_event",
        F.coalesce("problems", F.lit(0)).cast("long").alias("problems"),
        F.coalesce("open_problems", F.lit(0)).cast("long").alias("open_problems"),
        F.coalesce("booked", F.lit(False)).alias("booked"),
    )


def employee_day_activity_pivot(t: Tables) -> DataFrame:
    """Manual task counts per employee and day for the four audited activities side by side."""
    audited = (C.ACTIVITY_CHARGES, C.ACTIVITY_PRO, C.ACTIVITY_EVENTS, C.ACTIVITY_BOOKED)

    def total(cond) -> F.Column:
        return F.coalesce(F.sum(F.when(cond, F.col("activitycount"))), F.lit(0)).cast("long")

    act = F.col("activity")
    return _manual(t).groupBy("employee", F.to_date("activitydatetime").alias("day")).agg(
        total(act == C.ACTIVITY_CHARGES).alias("charges"),
        total(act == C.ACTIVITY_PRO).alias("pro"),
        total(act == C.ACTIVITY_EVENTS).alias("events"),
        total(act == C.ACTIVITY_BOOKED).alias("booked"),
        total(act.isNull() | ~act.isin(*audited)).alias("other"),
    )


def top_customers_manual_hours(t: Tables, k: int = 20) -> DataFrame:
    """The ``k`` customers with the most manual hours per activity."""
    per = _manual(t).where(F.col("customerid").isNotNull()).groupBy("activity", "customerid").agg(
        F.coalesce(_hours(DUR), F.lit(0.0)).alias("hrs"),
        F.count_distinct("loadnum").alias("loads"),
    )
    w = Window.partitionBy("activity").orderBy(F.col("hrs").desc(), F.col("customerid").asc())
    return per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "activity", F.col("rank").cast("int").alias("rank"), "customerid", "hrs", "loads"
    )


def repeated_credit_rows(t: Tables) -> DataFrame:
    """Credit rows that occur more than once, and the hours the copies count twice."""
    sa = t.shipment_activity
    g = sa.groupBy(*sa.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    extra = ((F.col("copies") - 1) * F.col(DUR)).cast("double") / F.lit(60.0)
    return g.select("loadnum", "activitydatetime", "employee", "activity", "copies",
                    extra.alias("extra_hrs"))


def credits_outside_dimension(t: Tables, line: int = C.BUSINESS_LINE) -> DataFrame:
    """Credits whose branch is unknown to the branch dimension or outside the business line."""
    dims = t.dim_branch.groupBy("branchid").agg(
        F.max(F.col("primarybusinesslineid") == F.lit(line)).alias("_in_line")
    )
    sa = t.shipment_activity
    rows = sa.join(dims, sa["employeebranchid"] == dims["branchid"], "left")
    status = F.when(F.col("branchid").isNull(), F.lit("missing")).when(
        ~F.coalesce(F.col("_in_line"), F.lit(False)), F.lit("other_line")
    )
    return rows.withColumn("status", status).where(F.col("status").isNotNull()).groupBy(
        "employeebranchid", "status"
    ).agg(F.count(F.lit(1)).alias("rows"), _hours(DUR).alias("hrs"))


def credit_prior_audit_change(t: Tables) -> DataFrame:
    """For each booking credit, the latest audit change to its load by the same actor at or before it.

    An as-of join: candidates are reduced to one row per (load, actor, time)
    holding the smallest source at that time, then matched without forming
    credit-candidate pairs.
    """
    credits = t.shipment_activity.where(
        (F.col("activity") == F.lit(C.ACTIVITY_BOOKED)) & F.col("loadnum").isNotNull()
    ).select("loadnum", "activitydatetime", "employee", norm("employee").alias("_actor"))
    candidates = t.order_audit.where(
        (F.col("entitytypeid") == F.lit(C.ENTITY_LOAD)) & norm("enteredbypartycode").isNotNull()
    ).groupBy(
        F.col("entityid").alias("loadnum"), norm("enteredbypartycode").alias("_actor"), "entereddate"
    ).agg(F.min("sourcesystemid").alias("_source"))
    matched = asof_latest(credits, candidates, ["loadnum", "_actor"], "activitydatetime",
                          "entereddate", "_source")
    return matched.select(
        "loadnum", "activitydatetime", "employee",
        F.col("_asof_ts").alias("prior_change"),
        F.col("_asof_value").cast("int").alias("prior_source"),
        seconds_between("_asof_ts", "activitydatetime").alias("gap_seconds"),
    )


_HRS = "CAST(sum(activitycycletimeduration) AS DOUBLE) / 60"

EMPLOYEE_WORK_SESSIONS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM shipment_activity WHERE isautomated = false),
s AS (SELECT *, lag(activitydatetime) OVER (PARTITION BY employee ORDER BY activitydatetime) AS prev FROM r),
g AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(activitydatetime) - epoch_us(prev) > 1800000000
                         THEN 1 ELSE 0 END)
                OVER (PARTITION BY employee ORDER BY activitydatetime ROWS UNBOUNDED PRECEDING) AS sid FROM s)
SELECT employee, min(activitydatetime) AS session_start, max(activitydatetime) AS session_end,
       CAST(count(*) AS BIGINT) AS tasks, CAST(count(DISTINCT loadnum) AS BIGINT) AS loads,
       coalesce({_HRS}, 0) AS hrs
FROM g GROUP BY employee, sid
"""

OVERCREDITED_EMPLOYEE_DAYS_SQL = f"""
SELECT employee, CAST(activitydatetime AS DATE) AS day, {_HRS} AS hrs, CAST(count(*) AS BIGINT) AS tasks
FROM shipment_activity WHERE isautomated = false GROUP BY 1, 2 HAVING {_HRS} > 12
"""

AUTOMATION_SHARE_BY_BRANCH_MONTH_SQL = """
SELECT b.branchname, a.activity, CAST(date_trunc('month', a.activitydatetime) AS DATE) AS month,
       CAST(sum(a.activitycount) FILTER (WHERE a.isautomated IS NOT NULL) AS BIGINT) AS tasks,
       CAST(sum(a.activitycount) FILTER (WHERE a.isautomated) AS BIGINT) AS auto_tasks,
       CASE WHEN sum(a.activitycount) FILTER (WHERE a.isautomated IS NOT NULL) <> 0
            THEN CAST(sum(a.activitycount) FILTER (WHERE a.isautomated) AS DOUBLE)
                 / sum(a.activitycount) FILTER (WHERE a.isautomated IS NOT NULL) END AS auto_share,
       CAST(sum(a.activitycycletimeduration) AS DOUBLE) / 60 AS hrs,
       CAST(sum(a.activitycycletimeduration) FILTER (WHERE a.isautomated) AS DOUBLE) / 60 AS auto_hrs
FROM shipment_activity a LEFT JOIN dim_branch b ON b.branchid = a.employeebranchid
WHERE a.activitydatetime IS NOT NULL GROUP BY 1, 2, 3
"""

WEEKLY_MANUAL_HOURS_SQL = f"""
WITH w AS (
  SELECT employee, activity, CAST(date_trunc('week', activitydatetime) AS DATE) AS week,
         coalesce({_HRS}, 0) AS hrs, CAST(sum(activitycount) AS BIGINT) AS tasks
  FROM shipment_activity WHERE isautomated = false GROUP BY 1, 2, 3)
SELECT *, sum(hrs) OVER (PARTITION BY employee, activity ORDER BY week ROWS UNBOUNDED PRECEDING) AS cum_hrs FROM w
"""

ACTOR_SHARE_OF_CREDITS_SQL = """
SELECT employee, CAST(count(*) AS BIGINT) AS rows, CAST(sum(activitycount) AS BIGINT) AS tasks,
       count(*) / (SELECT count(*) FROM shipment_activity) AS share
FROM shipment_activity GROUP BY 1
"""

CREDITS_OUT_OF_SCOPE_SQL = f"""
SELECT activity, CAST(date_trunc('month', activitydatetime) AS DATE) AS month, CAST(count(*) AS BIGINT) AS rows,
       {_HRS} AS hrs, CAST(count(*) FILTER (WHERE loadnum IS NULL) AS BIGINT) AS null_load
FROM shipment_activity a
WHERE loadnum IS NULL OR NOT EXISTS (SELECT 1 FROM load_list l WHERE l.loadnum = a.loadnum)
GROUP BY 1, 2
"""

CREDIT_MINUTE_DUPLICATES_SQL = """
WITH r AS (
  SELECT employee, loadnum, activity, date_trunc('minute', activitydatetime) AS minute, activitycycletimeduration AS d,
         row_number() OVER (PARTITION BY employee, loadnum, activity, date_trunc('minute', activitydatetime)
                            ORDER BY activitydatetime, activitycycletimeduration NULLS FIRST) AS rn
  FROM shipment_activity WHERE loadnum IS NOT NULL)
SELECT employee, loadnum, activity, minute, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - 1 AS BIGINT) AS extra_rows,
       CAST(sum(d) FILTER (WHERE rn > 1) AS DOUBLE) / 60 AS extra_hrs
FROM r GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2
"""

LOAD_TIMELINE_SQL = """
WITH l AS (SELECT DISTINCT loadnum FROM load_list),
c AS (SELECT loadnum,
        min(activitydatetime) FILTER (WHERE activity = 'LOADS BOOKED') AS first_booked,
        min(activitydatetime) FILTER (WHERE activity = 'SHIPMENT CHARGES') AS first_charge,
        min(activitydatetime) FILTER (WHERE activity = 'PRONUM ENTRIES') AS first_pro,
        min(activitydatetime) FILTER (WHERE activity = 'EVENTS UPDATED') AS first_event
      FROM shipment_activity GROUP BY 1),
p AS (SELECT loadnum, count(DISTINCT problemseqnum) AS problems,
             count(DISTINCT problemseqnum) FILTER (WHERE closeddatetime IS NULL) AS open_problems
      FROM load_problems GROUP BY 1),
b AS (SELECT loadnum, bool_or(bookeddate IS NOT NULL) AS booked FROM load_books GROUP BY 1)
SELECT l.loadnum, c.first_booked, c.first_charge, c.first_pro, c.first_event,
       CAST(coalesce(p.problems, 0) AS BIGINT) AS problems, CAST(coalesce(p.open_problems, 0) AS BIGINT) AS open_problems,
       coalesce(b.booked, false) AS booked
FROM l LEFT JOIN c USING (loadnum) LEFT JOIN p USING (loadnum) LEFT JOIN b USING (loadnum)
"""

EMPLOYEE_DAY_ACTIVITY_PIVOT_SQL = """
SELECT employee, CAST(activitydatetime AS DATE) AS day,
  CAST(coalesce(sum(activitycount) FILTER (WHERE activity = 'SHIPMENT CHARGES'), 0) AS BIGINT) AS charges,
  CAST(coalesce(sum(activitycount) FILTER (WHERE activity = 'PRONUM ENTRIES'), 0) AS BIGINT) AS pro,
  CAST(coalesce(sum(activitycount) FILTER (WHERE activity = 'EVENTS UPDATED'), 0) AS BIGINT) AS events,
  CAST(coalesce(sum(activitycount) FILTER (WHERE activity = 'LOADS BOOKED'), 0) AS BIGINT) AS booked,
  CAST(coalesce(sum(activitycount) FILTER (WHERE activity IS NULL OR activity NOT IN
       ('SHIPMENT CHARGES', 'PRONUM ENTRIES', 'EVENTS UPDATED', 'LOADS BOOKED')), 0) AS BIGINT) AS other
FROM shipment_activity WHERE isautomated = false GROUP BY 1, 2
"""

TOP_CUSTOMERS_MANUAL_HOURS_SQL = f"""
WITH c AS (SELECT activity, customerid, coalesce({_HRS}, 0) AS hrs, CAST(count(DISTINCT loadnum) AS BIGINT) AS loads
           FROM shipment_activity WHERE isautomated = false AND customerid IS NOT NULL GROUP BY 1, 2)
SELECT activity, CAST(rank AS INTEGER) AS rank, customerid, hrs, loads FROM (
  SELECT *, row_number() OVER (PARTITION BY activity ORDER BY hrs DESC, customerid) AS rank FROM c)
WHERE rank <= 20
"""

REPEATED_CREDIT_ROWS_SQL = """
SELECT loadnum, activitydatetime, employee, activity, copies,
       CAST((copies - 1) * activitycycletimeduration AS DOUBLE) / 60 AS extra_hrs
FROM (SELECT *, CAST(count(*) AS BIGINT) AS copies FROM shipment_activity GROUP BY ALL)
WHERE copies >= 2
"""

CREDITS_OUTSIDE_DIMENSION_SQL = f"""
WITH d AS (SELECT branchid, bool_or(primarybusinesslineid = 62) AS in_line FROM dim_branch GROUP BY 1),
r AS (SELECT a.*, CASE WHEN d.branchid IS NULL THEN 'missing' WHEN NOT coalesce(d.in_line, false) THEN 'other_line' END
             AS status
      FROM shipment_activity a LEFT JOIN d ON d.branchid = a.employeebranchid)
SELECT employeebranchid, status, CAST(count(*) AS BIGINT) AS rows, {_HRS} AS hrs
FROM r WHERE status IS NOT NULL GROUP BY 1, 2
"""

CREDIT_PRIOR_AUDIT_CHANGE_SQL = """
WITH c AS (SELECT loadnum, activitydatetime, employee, upper(trim(employee)) AS actor FROM shipment_activity
           WHERE activity = 'LOADS BOOKED' AND loadnum IS NOT NULL),
a AS (SELECT entityid, upper(trim(enteredbypartycode)) AS actor, entereddate, min(sourcesystemid) AS src
      FROM order_audit WHERE entitytypeid = 2 AND enteredbypartycode IS NOT NULL GROUP BY 1, 2, 3)
SELECT c.loadnum, c.activitydatetime, c.employee, a.entereddate AS prior_change, CAST(a.src AS INTEGER) AS prior_source,
       CAST(date_diff('second', a.entereddate, c.activitydatetime) AS BIGINT) AS gap_seconds
FROM c ASOF LEFT JOIN a ON a.entityid = c.loadnum AND a.actor = c.actor AND c.activitydatetime >= a.entereddate
"""
