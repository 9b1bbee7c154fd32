"""Event-update correction: updates that are only a side effect of closing a problem.

Closing a load problem writes an update row for the closer. That update is
credited as a manual "event updated" task although nobody typed it. The close
time is recorded in the closer's branch zone, so it is first shifted to central
time through the closer's branch at the moment of closing; then the closer's
latest update fewer than 30 seconds after the shifted close is flagged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config as C
from ..config import Period
from ..functions.rules import close_match, shift_hours, state_offset, to_target_zone
from ..functions.text import norm
from ..functions.time import hours_between, month_start
from ..operators.filters import manual_credits
from ..operators.matching import flag_latest_match, join_valid_at
from ..operators.quantiles import values_at_ranks
from ..operators.report import in_business_line, labor_report, with_report_keys
from ..sources.tables import Tables

EVENT_TASK_ORDER = 3


def conform_branch_timezones(t: Tables, line: int = C.BUSINESS_LINE) -> DataFrame:
    """UTC offset of every branch of the business line: postal code first, else state."""
    branches = t.dim_branch.where(F.col("primarybusinesslineid") == F.lit(line))
    zips = t.dim_zip.select("zipcode", "timezoneutcoffset")
    joined = branches.join(zips, branches["postalcode"] == zips["zipcode"], "left")
    offset = F.coalesce(F.col("timezoneutcoffset"), state_offset("state"))
    return joined.select(
        "branchid", "branchcode", "state", "postalcode", offset.alias("offset"),
    ).withColumn("shift_hours", shift_hours("offset").cast("int"))


def close_time_adjustment(t: Tables, line: int = C.BUSINESS_LINE) -> DataFrame:
    """In-scope problems with the closer's branch at close time and the close in central time."""
    problems = t.load_problems.join(t.load_list.select("loadnum"), "loadnum", "inner")
    history = t.employee_log.select(
        F.col("empcode").alias("_h_emp"), "branchcode", F.col("startdate").alias("_h_start"),
        F.col("enddate").alias("_h_end"),
    )
    with_branch = join_valid_at(
        problems, history, F.col("closedby"), F.col("_h_emp"), F.col("closeddatetime"),
        F.col("_h_start"), F.col("_h_end"), "left",
    )
    zones = conform_branch_timezones(t, line).select(
        F.col("branchcode").alias("_z_code"), "offset"
    )
    with_zone = with_branch.join(zones, with_branch["branchcode"] == zones["_z_code"], "left")
    return with_zone.select(
        "loadnum", "problemseqnum", "code", "closedby", "closeddatetime", "branchcode", "offset",
        to_target_zone("closeddatetime", "offset").alias("adjusted_close"),
    )


def problem_updates_with_flags(t: Tables, line: int = C.BUSINESS_LINE) -> DataFrame:
    """Every in-scope problem update with its problem, the adjusted close and a 0/1 flag.

    Rows are a bag: repeated updates and repeated list rows multiply. ``_copies``
    marks winning rows that have exact twins, which also appear with flag 0.
    """
    problems = close_time_adjustment(t, line).select(
        F.col("loadnum").alias("_p_load"), F.col("problemseqnum").alias("_p_seq"), "code",
        "closedby", "adjusted_close", "branchcode",
    )
    log = t.load_problem_log.join(t.load_list.select("loadnum"), "loadnum", "inner")
    rows = log.join(
        problems,
        (log["loadnum"] == problems["_p_load"]) & (log["problemseqnum"] == problems["_p_seq"]),
        "inner",
    ).drop("_p_load", "_p_seq")
    rows = rows.withColumn(
        "_match", close_match("enteredby", "closedby", "entereddatetime", "adjusted_close")
    )
    return flag_latest_match(rows, ["loadnum", "code", "adjusted_close"], "_match",
                             "entereddatetime", "problemseqnum")


def _flag_output(rows: DataFrame, *extra: str) -> DataFrame:
    base = [F.col("loadnum"), F.col("entereddatetime"), norm("enteredby").alias("actor"),
            norm("code").alias("code"), *[F.col(e) for e in extra]]
    # A winner with exact twins also stands for the twins' flag 0; exploding both values
    # reads ``rows`` once instead of a second union branch over the same plan.
    flags = F.when((F.col("flag") == 1) & (F.col("_copies") > 1), F.array(F.lit(1), F.lit(0))).otherwise(
        F.array(F.col("flag").cast("int")))
    return rows.select(*base, F.explode(flags).alias("flag")).distinct()


def close_side_effect_flags(t: Tables, line: int = C.BUSINESS_LINE) -> DataFrame:
    """Distinct (load, update time, actor, code, flag) of in-scope problem updates."""
    return _flag_output(problem_updates_with_flags(t, line))


def event_report_rows(t: Tables, period: Period = C.REPORT_PERIOD,
                      line: int = C.BUSINESS_LINE) -> DataFrame:
    """Manual event-update credits of the business line, repeated per attached flag."""
    credits = manual_credits(t.shipment_activity, C.ACTIVITY_EVENTS, period)
    flags = close_side_effect_flags(t, line).select(
        F.col("loadnum").alias("_f_load"), F.col("entereddatetime").alias("_f_ts"),
        F.col("actor").alias("_f_actor"), F.col("code").alias("_f_code"), "flag",
    )
    rows = credits.join(
        flags,
        (credits["loadnum"] == flags["_f_load"]) & (credits["activitydatetime"] == flags["_f_ts"])
        & (credits["employee"] == flags["_f_actor"]) & (credits["reasoncode"] == flags["_f_code"]),
        "left",
    ).drop("_f_load", "_f_ts", "_f_actor", "_f_code")
    return with_report_keys(in_business_line(rows, t.dim_branch, line), EVENT_TASK_ORDER)


def event_update_report(t: Tables, period: Period = C.REPORT_PERIOD,
                        line: int = C.BUSINESS_LINE) -> DataFrame:
    """Hours per employee group before and after removing close side-effect updates."""
    return labor_report(event_report_rows(t, period, line), "flag", "removeflag")


def close_flag_rate_by_branch(t: Tables, line: int = C.BUSINESS_LINE) -> DataFrame:
    """Per closer branch, distinct problem updates and how many are close side effects."""
    flags = close_side_effect_flags(t, line)
    branches = close_time_adjustment(t, line).select(
        F.col("loadnum").alias("_b_load"), norm("code").alias("_b_code"), "branchcode"
    ).distinct()
    rows = flags.join(
        branches,
        (flags["loadnum"] == branches["_b_load"]) & (flags["code"] == branches["_b_code"]),
        "inner",
    )
    keys = F.struct("loadnum", "entereddatetime", "actor", "code")
    return rows.groupBy("branchcode").agg(
        F.count_distinct(keys).alias("updates"),
        F.count_distinct(F.when(F.col("flag") == 1, keys)).alias("flagged"),
    )


def close_shift_distribution(t: Tables, line: int = C.BUSINESS_LINE) -> DataFrame:
    """In-scope closes per month, time-zone shift and offset."""
    rows = close_time_adjustment(t, line).where(F.col("closeddatetime").isNotNull())
    shift = F.round(hours_between("closeddatetime", "adjusted_close")).cast("int")
    return rows.groupBy(
        month_start("closeddatetime").alias("month"), shift.alias("shift_hours"), "offset"
    ).agg(F.count(F.lit(1)).alias("rows"))


def close_branch_ambiguity(t: Tables) -> DataFrame:
    """Closed problems whose closer has no branch interval, or several, at the close time."""
    problems = t.load_problems.where(F.col("closeddatetime").isNotNull()).select(
        "loadnum", "problemseqnum", "closedby", "closeddatetime"
    )
    history = t.employee_log.select(
        F.col("empcode").alias("_h_emp"), F.col("startdate").alias("_h_start"),
        F.col("enddate").alias("_h_end"),
    )
    joined = join_valid_at(problems, history, F.col("closedby"), F.col("_h_emp"),
                           F.col("closeddatetime"), F.col("_h_start"), F.col("_h_end"), "left")
    counted = joined.groupBy("loadnum", "problemseqnum", "closedby", "closeddatetime").agg(
        F.count("_h_emp").alias("matches")
    )
    return counted.where(F.col("matches") != 1)


def problem_update_summary(t: Tables) -> DataFrame:
    """Per problem: its updates, the closer's updates, updates after the close and the last one."""
    log = t.load_problem_log.select(
        F.col("loadnum").alias("_l_load"), F.col("problemseqnum").alias("_l_seq"),
        "entereddatetime", F.col("enteredby").alias("_l_by"),
    )
    p = t.load_problems
    joined = p.join(log, (p["loadnum"] == log["_l_load"]) & (p["problemseqnum"] == log["_l_seq"]),
                    "left")
    has_update = F.col("_l_load").isNotNull()
    closer = has_update & (norm("_l_by") == norm("closedby"))
    after = has_update & (F.col("entereddatetime") > F.col("closeddatetime"))
    # Problems are unique on (loadnum, problemseqnum), so these keys group one problem row.
    return joined.groupBy("loadnum", "problemseqnum").agg(
        F.count(F.when(has_update, 1)).alias("updates"),
        F.count(F.when(F.coalesce(closer, F.lit(False)), 1)).alias("closer_updates"),
        F.count(F.when(F.coalesce(after, F.lit(False)), 1)).alias("after_close"),
        F.max("entereddatetime").alias("last_update"),
    )


def problem_close_quantiles(t: Tables) -> DataFrame:
    """Exact p50/p90/p99 hours from raising to closing a problem, per code and month.

    The quantile is the smallest value with at least the given fraction of the
    group at or below it (the inverse of the empirical distribution).
    """
    rows = t.load_problems.where(
        F.col("entereddate").isNotNull() & F.col("closeddatetime").isNotNull()
    ).select(
        norm("code").alias("code"), month_start("entereddate").alias("month"),
        hours_between("entereddate", "closeddatetime").alias("hours"),
    )
    # The smallest value with at least this share of the group at or below it; whole percents keep the rank exact.
    rank = lambda percent: F.expr(f"(n * {percent} + 99) div 100")
    return values_at_ranks(rows, ["code", "month"], "hours", {"p50": rank(50), "p90": rank(90), "p99": rank(99)})


def late_problem_loads(t: Tables, late_hours: float = 24.0) -> DataFrame:
    """Problems that reached the warehouse long after closing, per month of closing."""
    rows = t.load_problems.where(
        F.col("closeddatetime").isNotNull() & F.col("meta_load_timestamp").isNotNull()
    ).select(
        month_start("closeddatetime").alias("month"),
        hours_between("closeddatetime", "meta_load_timestamp").alias("lag"),
    )
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("closed"),
        F.count(F.when(F.col("lag") > F.lit(late_hours), 1)).alias("late"),
        F.max("lag").alias("max_lag_hours"),
    )


def event_credits_without_problem(t: Tables) -> DataFrame:
    """Event-update credits that no problem, or no problem update, on the load explains."""
    credits = t.shipment_activity.where(
        (F.col("activity") == F.lit(C.ACTIVITY_EVENTS)) & F.col("loadnum").isNotNull()
    ).select("loadnum", "activitydatetime", "employee", "reasoncode")
    codes = t.load_problems.select(
        F.col("loadnum").alias("_p_load"), norm("code").alias("_p_code")
    ).distinct()
    updates = t.load_problem_log.select(
        F.col("loadnum").alias("_u_load"), F.col("entereddatetime").alias("_u_ts"),
        norm("enteredby").alias("_u_by"),
    ).distinct()
    has_problem = credits.join(
        codes, (credits["loadnum"] == codes["_p_load"]) & (credits["reasoncode"] == codes["_p_code"]),
        "left",
    ).withColumn("_has_problem", F.col("_p_load").isNotNull()).drop("_p_load", "_p_code")
    has_update = has_problem.join(
        updates,
        (has_problem["loadnum"] == updates["_u_load"])
        & (has_problem["activitydatetime"] == updates["_u_ts"])
        & (has_problem["employee"] == updates["_u_by"]),
        "left",
    ).withColumn("_has_update", F.col("_u_load").isNotNull())
    reason = F.when(~F.col("_has_problem"), F.lit("no_problem")).when(
        ~F.col("_has_update"), F.lit("no_update")
    )
    return has_update.select("loadnum", "activitydatetime", "employee", "reasoncode",
                             reason.alias("reason")).where(F.col("reason").isNotNull())


_ZONES_SQL = """
SELECT b.branchid, b.branchcode, b.state, b.postalcode,
       coalesce(z.timezoneutcoffset,
         CASE WHEN b.state IN ('IL', 'MN', 'MO', 'AL', 'TN', 'TX', 'DF', 'JAL', 'NLE', 'QUE', 'MEX', 'IA', 'ND',
                               'AR', 'SD', 'WI', 'LA', 'MS', 'KS', 'OK') THEN -6.0
              WHEN b.state IN ('ON', 'PQ', 'ME', 'FL', 'OH', 'VA', 'GA', 'NJ', 'NY', 'SC', 'QC', 'MD', 'MI', 'CT',
                               'IN', 'PA', 'MA', 'NC', 'KY', 'DE') THEN -5.0
              WHEN b.state IN ('CO', 'NM', 'MT', 'AZ', 'UT', 'AB') THEN -7.0
              WHEN b.state IN ('SON', 'CA', 'OR', 'BC', 'WA', 'NV') THEN -8.0 END) AS "offset"
FROM dim_branch b LEFT JOIN dim_zip z ON b.postalcode = z.zipcode
WHERE b.primarybusinesslineid = 62
"""

CONFORM_BRANCH_TIMEZONES_SQL = f"""
SELECT *, CAST(CASE WHEN "offset" IN (-4, -5, -7, -8, -9) THEN -6 - "offset" ELSE 0 END AS INTEGER) AS shift_hours
FROM ({_ZONES_SQL})
"""

CLOSE_TIME_ADJUSTMENT_SQL = f"""
WITH z AS ({_ZONES_SQL})
SELECT p.loadnum, p.problemseqnum, p.code, p.closedby, p.closeddatetime, e.branchcode, z."offset",
       CASE WHEN z."offset" IN (-4, -5, -7, -8, -9)
            THEN p.closeddatetime + to_hours(CAST(-6 - z."offset" AS INTEGER))
            ELSE p.closeddatetime END AS adjusted_close
FROM load_problems p
JOIN load_list l ON l.loadnum = p.loadnum
LEFT JOIN employee_log e ON e.empcode = p.closedby AND p.closeddatetime BETWEEN e.startdate AND e.enddate
LEFT JOIN z ON z.branchcode = e.branchcode
"""

CLOSE_SIDE_EFFECT_FLAGS_SQL = f"""
WITH p AS ({CLOSE_TIME_ADJUSTMENT_SQL}),
r AS (
  SELECT g.loadnum, g.problemseqnum, g.entereddatetime, g.enteredby, p.code, p.closedby, p.adjusted_close,
         coalesce(upper(trim(g.enteredby)) = upper(trim(p.closedby))
                  AND date_diff('second', p.adjusted_close, g.entereddatetime) < 30, false) AS m
  FROM load_problem_log g
  JOIN p ON p.loadnum = g.loadnum AND p.problemseqnum = g.problemseqnum
  JOIN load_list l ON l.loadnum = g.loadnum)
SELECT DISTINCT loadnum, entereddatetime, upper(trim(enteredby)) AS actor, upper(trim(code)) AS code,
       CAST(CASE WHEN m AND row_number() OVER (PARTITION BY loadnum, code, adjusted_close, m
                                               ORDER BY entereddatetime DESC, problemseqnum DESC) = 1
                 THEN 1 ELSE 0 END AS INTEGER) AS flag
FROM r
"""

EVENT_UPDATE_REPORT_SQL = f"""
WITH flags AS ({CLOSE_SIDE_EFFECT_FLAGS_SQL}),
rows AS (
  SELECT a.*, f.flag FROM shipment_activity a
  LEFT JOIN flags f ON f.loadnum = a.loadnum AND f.entereddatetime = a.activitydatetime
                   AND f.actor = a.employee AND f.code = a.reasoncode
  WHERE a.activity = 'EVENTS UPDATED' AND a.isautomated = false
    AND a.activitydatetime >= TIMESTAMP '2021-01-01' AND a.activitydatetime < TIMESTAMP '2021-04-01')
SELECT a.employee, upper(trim(a.employeeposition)) AS subrollupfamily, br.branchname, a.moderollup,
       a.activity, CAST(3 AS INTEGER) AS taskorder, upper(trim(br.branchsubregion1)) AS branchregion,
       CAST(count(DISTINCT a.loadnum) AS BIGINT) AS loads,
       CAST(sum(a.activitycount) AS BIGINT) AS ct,
       CAST(sum(a.activitycycletimeduration) AS DOUBLE) / 60 AS hrs,
       CAST(sum(CASE WHEN a.flag = 0 THEN a.activitycycletimeduration ELSE 0 END) AS DOUBLE) / 60
         AS new_logic_hrs,
       CAST(sum(a.flag) AS BIGINT) AS removeflag
FROM rows a
JOIN dim_branch br ON br.branchid = a.employeebranchid AND br.primarybusinesslineid = 62
GROUP BY 1, 2, 3, 4, 5, 6, 7
"""

CLOSE_BRANCH_AMBIGUITY_SQL = """
SELECT p.loadnum, p.problemseqnum, p.closedby, p.closeddatetime, CAST(count(e.empcode) AS BIGINT) AS matches
FROM load_problems p
LEFT JOIN employee_log e ON e.empcode = p.closedby AND p.closeddatetime BETWEEN e.startdate AND e.enddate
WHERE p.closeddatetime IS NOT NULL
GROUP BY 1, 2, 3, 4 HAVING count(e.empcode) <> 1
"""

PROBLEM_UPDATE_SUMMARY_SQL = """
SELECT p.loadnum, p.problemseqnum, CAST(count(g.loadnum) AS BIGINT) AS updates,
       CAST(count(*) FILTER (WHERE upper(trim(g.enteredby)) = upper(trim(p.closedby))) AS BIGINT) AS closer_updates,
       CAST(count(*) FILTER (WHERE g.entereddatetime > p.closeddatetime) AS BIGINT) AS after_close,
       max(g.entereddatetime) AS last_update
FROM load_problems p
LEFT JOIN load_problem_log g ON g.loadnum = p.loadnum AND g.problemseqnum = p.problemseqnum
GROUP BY 1, 2
"""

LATE_PROBLEM_LOADS_SQL = """
SELECT CAST(date_trunc('month', closeddatetime) AS DATE) AS month, CAST(count(*) AS BIGINT) AS closed,
       CAST(count(*) FILTER (WHERE epoch_us(meta_load_timestamp) - epoch_us(closeddatetime) > 24 * 3600000000)
            AS BIGINT) AS late,
       max(CAST(epoch_us(meta_load_timestamp) - epoch_us(closeddatetime) AS DOUBLE) / 3600000000) AS max_lag_hours
FROM load_problems WHERE closeddatetime IS NOT NULL AND meta_load_timestamp IS NOT NULL
GROUP BY 1
"""

PROBLEM_CLOSE_QUANTILES_SQL = """
SELECT upper(trim(code)) AS code, CAST(date_trunc('month', entereddate) AS DATE) AS month, CAST(count(*) AS BIGINT) AS n,
       quantile_disc(h, 0.5) AS p50, quantile_disc(h, 0.9) AS p90, quantile_disc(h, 0.99) AS p99
FROM (SELECT *, CAST(epoch_us(closeddatetime) - epoch_us(entereddate) AS DOUBLE) / 3600000000 AS h FROM load_problems
      WHERE entereddate IS NOT NULL AND closeddatetime IS NOT NULL)
GROUP BY 1, 2
"""

EVENT_CREDITS_WITHOUT_PROBLEM_SQL = """
WITH c AS (SELECT loadnum, activitydatetime, employee, reasoncode FROM shipment_activity
           WHERE activity = 'EVENTS UPDATED' AND loadnum IS NOT NULL),
r AS (
  SELECT c.*,
    CASE WHEN NOT EXISTS (SELECT 1 FROM load_problems p WHERE p.loadnum = c.loadnum
                          AND upper(trim(p.code)) = c.reasoncode) THEN 'no_problem'
         WHEN NOT EXISTS (SELECT 1 FROM load_problem_log g WHERE g.loadnum = c.loadnum
                          AND g.entereddatetime = c.activitydatetime
                          AND upper(trim(g.enteredby)) = c.employee) THEN 'no_update' END AS reason
  FROM c)
SELECT * FROM r WHERE reason IS NOT NULL
"""
