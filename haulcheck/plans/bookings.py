"""Load-booking feeds and their checks.

Two sources say who booked a load: the order audit log (status changes to
BOOKED, at load level and at order level) and the bookings table. The audit
feed keeps one booking per load, actor and minute and drops automated rows; the
table feed resolves the placeholder booker to the carrier representative and
stamps each row with its freshness. The remaining jobs compare the two feeds
and profile bookings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config as C
from ..config import Period
from ..functions.rules import automated_source, resolve_booker
from ..functions.text import norm
from ..functions.time import date_in_period, freshest, in_period, minutes_between, truncate_minute
from ..operators.quantiles import values_at_ranks
from ..operators.filters import code_filter, manual_credits
from ..operators.matching import keep_first
from ..operators.report import DURATION, REPORT_KEYS, hours, in_business_line, labor_measures, with_report_keys
from ..sources.tables import Tables


BOOKING_TASK_ORDER = 4


def booking_changes(order_audit: DataFrame, period: Period) -> DataFrame:
    """Status changes to BOOKED (any case and padding) whose change date is in the period."""
    return order_audit.where(
        code_filter(categoryid=C.CATEGORY_STATUS, actionitemtypeid=C.ITEM_BOOKING)
        & (norm("newvalue") == F.lit(C.BOOKED_STATUS))
        & date_in_period("entereddate", period.start, period.end)
    ).withColumn("isautomated", automated_source("sourcesystemid"))


def _first_per_minute(rows: DataFrame, keys: list[str], payload: list[str]) -> DataFrame:
    """Earliest row per keys and minute of entereddate; a manual row wins a tie."""
    rows = rows.withColumn("_minute", truncate_minute("entereddate"))
    return keep_first(
        rows, keys + ["_minute"],
        order=[F.col("entereddate"), F.col("isautomated").isNotNull()],
        payload=payload,
    )


def load_level_bookings(t: Tables, period: Period = C.BOOKING_PERIOD, listed_only: bool = True) -> DataFrame:
    """Load-level bookings of listed loads (or of all), one per load, actor and minute."""
    rows = booking_changes(t.order_audit, period).where(
        code_filter(entitytypeid=C.ENTITY_LOAD, applicationid=C.APPLICATION_EXECUTION,
                    actiontypeid=C.ACTION_LOAD_BOOKING)
    )
    if listed_only:
        listed = t.load_list.select(F.col("loadnum").alias("_listed"))
        rows = rows.join(listed, rows["entityid"] == listed["_listed"], "left_semi")
    rows = rows.select(
        F.col("entityid").alias("loadnum"), F.col("enteredbypartycode").alias("employee"),
        "entereddate", "isautomated",
    )
    firsts = _first_per_minute(rows, ["loadnum", "employee"], ["entereddate", "isautomated"])
    return firsts.select("loadnum", "employee", F.col("entereddate").alias("activitydatetime"),
                         F.col("isautomated").cast("int").alias("isautomated"))


def order_level_bookings(t: Tables, period: Period = C.BOOKING_PERIOD) -> DataFrame:
    """Order-level bookings mapped to each load of the order, one per order, load, actor and minute."""
    rows = booking_changes(t.order_audit, period).where(
        code_filter(entitytypeid=C.ENTITY_ORDER, applicationid=C.APPLICATION_ORDERS,
                    actiontypeid=C.ACTION_ORDER_BOOKING)
    )
    orders = t.order_list.select("ordernum", "loadnum")
    rows = rows.join(orders, rows["entityid"] == orders["ordernum"], "inner").select(
        "ordernum", "loadnum", F.col("enteredbypartycode").alias("employee"), "entereddate",
        "isautomated",
    )
    firsts = _first_per_minute(rows, ["ordernum", "loadnum", "employee"],
                               ["entereddate", "isautomated"])
    return firsts.select("ordernum", "loadnum", "employee",
                         F.col("entereddate").alias("activitydatetime"),
                         F.col("isautomated").cast("int").alias("isautomated"))


def audit_booking_candidates(t: Tables, period: Period = C.BOOKING_PERIOD, listed_only: bool = True) -> DataFrame:
    """Both booking sides merged without the order number, exact repeats removed,
    automated rows still present."""
    loads = load_level_bookings(t, period, listed_only)
    orders = order_level_bookings(t, period).drop("ordernum")
    return loads.unionByName(orders).distinct()


def audit_bookings(t: Tables, period: Period = C.BOOKING_PERIOD) -> DataFrame:
    """Manual load bookings from the audit log, at load and order level."""
    return audit_feed(audit_booking_candidates(t, period))


def audit_feed(candidates: DataFrame) -> DataFrame:
    """Feed rows from distinct (loadnum, employee, activitydatetime, isautomated) candidates:
    the manual ones, in the credit-table layout."""
    rows = candidates.where(F.col("isautomated").isNull())
    return rows.select(
        "loadnum", F.lit(C.ACTIVITY_BOOKED).alias("activity"), "activitydatetime",
        F.lit(1).cast("int").alias("activitycount"), "employee",
        F.col("isautomated").cast("int").alias("isautomated"),
        F.lit(1).cast("int").alias("loadbasedactivity"),
        F.col("activitydatetime").alias("sourceasofts"),
    )


def booking_feed_automation_counts(t: Tables, period: Period = C.BOOKING_PERIOD) -> DataFrame:
    """Audit feed size per day before and after dropping automated rows."""
    rows = audit_booking_candidates(t, period)
    return rows.groupBy(F.to_date("activitydatetime").alias("day")).agg(
        F.count(F.lit(1)).alias("all_rows"),
        F.count(F.when(F.col("isautomated").isNull(), F.lit(1))).alias("manual_rows"),
        F.count(F.when(F.col("isautomated") == 1, F.lit(1))).alias("automated_rows"),
    )


def multi_load_order_bookings(t: Tables, period: Period = C.BOOKING_PERIOD) -> DataFrame:
    """Order-level bookings that map to two or more loads."""
    return (
        order_level_bookings(t, period)
        .groupBy("ordernum", "employee", "activitydatetime")
        .agg(F.count_distinct("loadnum").alias("loads"))
        .where(F.col("loads") >= 2)
    )


def listed_bookings(t: Tables) -> DataFrame:
    """Bookings of listed loads with the list's snapshot stamp; a repeated list row repeats."""
    listed = t.load_list.select("loadnum", F.col("sourceasofts").alias("_list_asof"))
    return t.load_books.join(listed, "loadnum", "inner")


def booking_milestones(t: Tables) -> DataFrame:
    """Listed bookings that were booked, bounced with a date, or got driver information."""
    rows = listed_bookings(t).where(
        F.col("bookeddate").isNotNull()
        | (F.coalesce(F.col("bounced"), F.lit(False)) & F.col("bounceddate").isNotNull())
        | F.col("driverinfodate").isNotNull()
    )
    return rows.select(
        "loadnum", "bookeddate", norm("bookedby").alias("bookedby"), "bounced", "bounceddate",
        norm("bouncedby").alias("bouncedby"), "bouncedcode", "driverinfodate",
        norm("driverinfoby").alias("driverinfoby"),
        freshest("updateddate", "entereddate", "_list_asof").alias("sourceasofts"),
    )


def table_bookings(t: Tables, period: Period = C.BOOKING_PERIOD) -> DataFrame:
    """Booking feed from the bookings table, placeholder bookers resolved."""
    rows = listed_bookings(t).where(in_period("bookeddate", period.start, period.end))
    reps = t.load_match.select("loadnum", "carrierrep")
    rows = rows.join(reps, "loadnum", "inner")
    return rows.select(
        "loadnum", F.lit(C.ACTIVITY_BOOKED).alias("activity"),
        F.col("bookeddate").alias("activitydatetime"),
        F.lit(1).cast("int").alias("activitycount"),
        resolve_booker("bookedby", "carrierrep").alias("bookedby"),
        F.lit(None).cast("string").alias("reasoncode"),
        F.lit(None).cast("int").alias("isautomated"),
        F.lit(True).alias("loadbasedactivity"),
        freshest("updateddate", "entereddate", "_list_asof").alias("sourceasofts"),
    ).distinct()


def resolve_placeholder_bookers(t: Tables) -> DataFrame:
    """Placeholder bookings with each carrier representative they resolve to."""
    books = t.load_books.where(norm("bookedby") == F.lit(C.PLACEHOLDER_BOOKER)).select(
        "loadnum", "bookeddate"
    )
    reps = t.load_match.select("loadnum", norm("carrierrep").alias("rep"),
                               F.lit(True).alias("_has_match"))
    n_reps = t.load_match.groupBy("loadnum").agg(
        F.count_distinct(norm("carrierrep")).alias("n_reps")
    )
    rows = books.join(reps, "loadnum", "left").select(
        "loadnum", "bookeddate", "rep",
        F.coalesce(F.col("_has_match"), F.lit(False)).alias("resolved"),
    ).distinct()
    return rows.join(n_reps, "loadnum", "left").select(
        "loadnum", "bookeddate", "rep", "resolved",
        F.coalesce(F.col("n_reps"), F.lit(0)).cast("long").alias("n_reps"),
    )


def _feed_keys(t: Tables, period: Period) -> DataFrame:
    """(side, loadnum, actor, minute) of both feeds, actor normalised."""
    a = audit_bookings(t, period).select(
        F.lit("a").alias("side"), "loadnum", norm("employee").alias("actor"), "activitydatetime"
    )
    b = table_bookings(t, period).select(
        F.lit("t").alias("side"), "loadnum", norm("bookedby").alias("actor"), "activitydatetime"
    )
    return a.unionByName(b)


def reconcile_booking_feeds(t: Tables, period: Period = C.BOOKING_PERIOD) -> DataFrame:
    """Distinct booking keys in both feeds, the audit feed only, or the table feed only.

    The keys of both feeds are tagged and grouped once, instead of a full
    outer join; every status row appears even when its count is 0.
    """
    keys = _feed_keys(t, period).withColumn("minute", truncate_minute("activitydatetime")).where(
        F.col("loadnum").isNotNull() & F.col("actor").isNotNull() & F.col("minute").isNotNull()
    )
    per_key = keys.groupBy("loadnum", "actor", "minute").agg(
        F.max(F.when(F.col("side") == "a", 1).otherwise(0)).alias("in_a"),
        F.max(F.when(F.col("side") == "t", 1).otherwise(0)).alias("in_t"),
    )
    totals = per_key.agg(
        F.count(F.when((F.col("in_a") == 1) & (F.col("in_t") == 1), 1)).alias("both"),
        F.count(F.when((F.col("in_a") == 1) & (F.col("in_t") == 0), 1)).alias("audit_only"),
        F.count(F.when((F.col("in_a") == 0) & (F.col("in_t") == 1), 1)).alias("table_only"),
    )
    return totals.select(
        F.explode(F.array(
            F.struct(F.lit("both").alias("status"), F.col("both").alias("n")),
            F.struct(F.lit("audit_only").alias("status"), F.col("audit_only").alias("n")),
            F.struct(F.lit("table_only").alias("status"), F.col("table_only").alias("n")),
        )).alias("s")
    ).select("s.status", F.col("s.n").cast("long").alias("n"))


def booking_feed_diff_loads(t: Tables, period: Period = C.BOOKING_PERIOD) -> DataFrame:
    """Loads on which the two feeds disagree: missing from one, or no actor in common."""
    keys = _feed_keys(t, period)
    per_actor = keys.groupBy("loadnum", "actor").agg(
        F.count(F.when(F.col("side") == "a", 1)).alias("a_rows"),
        F.count(F.when(F.col("side") == "t", 1)).alias("t_rows"),
    )
    has_a = F.col("a_rows") > 0
    has_t = F.col("t_rows") > 0
    actor = F.col("actor").isNotNull()
    per_load = per_actor.groupBy("loadnum").agg(
        F.sum("a_rows").cast("long").alias("audit_rows"),
        F.sum("t_rows").cast("long").alias("table_rows"),
        F.count(F.when(actor & has_a, 1)).alias("audit_actors"),
        F.count(F.when(actor & has_t, 1)).alias("table_actors"),
        F.count(F.when(actor & has_a & has_t, 1)).alias("common_actors"),
    )
    return per_load.where(
        (F.col("audit_rows") == 0) | (F.col("table_rows") == 0) | (F.col("common_actors") == 0)
    )


def booking_to_driver_latency(t: Tables) -> DataFrame:
    """Minutes from booking to driver information, summarised per booker."""
    rows = t.load_books.where(
        F.col("bookeddate").isNotNull() & F.col("driverinfodate").isNotNull()
    ).distinct()
    rows = rows.select(norm("bookedby").alias("booker"),
                       minutes_between("bookeddate", "driverinfodate").alias("minutes"))
    means = rows.groupBy(F.col("booker").alias("_booker")).agg(F.avg("minutes").alias("mean_minutes"))
    ordered = values_at_ranks(rows, ["booker"], "minutes", {
        "min_minutes": F.lit(1), "max_minutes": F.col("n"),
        "_below": F.expr("(n + 1) div 2"), "_above": F.expr("n div 2 + 1")})
    return ordered.join(means, F.col("booker").eqNullSafe(F.col("_booker"))).select(
        "booker", "n", "mean_minutes", "min_minutes", "max_minutes",
        ((F.col("_below") + F.col("_above")) / 2).alias("median_minutes"))


def bounce_rate_by_rep(t: Tables) -> DataFrame:
    """Share of booked loads that bounced, per carrier representative."""
    per_load = t.load_books.groupBy("loadnum").agg(
        F.max(F.col("bookeddate").isNotNull()).alias("booked"),
        F.max(F.coalesce(F.col("bounced"), F.lit(False))).alias("bounced"),
    ).where(F.col("booked"))
    reps = t.load_match.select("loadnum", norm("carrierrep").alias("rep")).where(
        F.col("rep").isNotNull()
    ).distinct()
    rows = per_load.join(reps, "loadnum", "inner")
    out = rows.groupBy("rep").agg(
        F.count(F.lit(1)).alias("loads"),
        F.count(F.when(F.col("bounced"), 1)).alias("bounced_loads"),
    )
    return out.withColumn("rate", F.col("bounced_loads") / F.col("loads"))


def booking_credit_report(t: Tables, period: Period = C.BOOKING_PERIOD, line: int = C.BUSINESS_LINE) -> DataFrame:
    """Hours of manual booking credits per employee group, by what the audit log says about them.

    ``new_logic_hrs`` are the hours that a manual booking of the same load, actor and minute confirms,
    ``unbacked_hrs`` those without any logged booking; the rest was booked by automation. Bookings are
    reduced to one row per load, actor and minute first, so none repeats a credit.
    """
    minute = lambda ts: truncate_minute(ts).alias("_minute")
    logged = audit_booking_candidates(t, period, listed_only=False).groupBy(
        F.col("loadnum").alias("_load"), norm("employee").alias("_actor"), minute("activitydatetime")
    ).agg(F.min(F.when(F.col("isautomated").isNull(), 0).otherwise(1)).alias("flag"))
    credits = manual_credits(t.shipment_activity, C.ACTIVITY_BOOKED, period)
    rows = credits.join(
        logged, (credits["loadnum"] == logged["_load"]) & (norm(credits["employee"]) == logged["_actor"])
        & (truncate_minute(credits["activitydatetime"]) == logged["_minute"]), "left")
    rows = with_report_keys(in_business_line(rows, t.dim_branch, line), BOOKING_TASK_ORDER)
    *measures, flagged = labor_measures("flag", "new_isautomated")
    unbacked = F.sum(F.when(F.col("flag").isNull(), F.col(DURATION)).otherwise(F.lit(0)))
    return rows.groupBy(*REPORT_KEYS).agg(*measures, hours(unbacked).alias("unbacked_hrs"), flagged)


IS_BOOKING_SQL = "categoryid = 10 AND actionitemtypeid = 42 AND upper(trim(newvalue)) = 'BOOKED'"
_BOOKING_FILTER = f"""{IS_BOOKING_SQL}
  AND CAST(entereddate AS DATE) >= DATE '2021-03-01' AND CAST(entereddate AS DATE) < DATE '2021-04-01'"""
_AUTOMATED = "CASE WHEN sourcesystemid IN (480, 481, 2209, 2210, 3547, 4194, 5140, 5326, 5391) THEN 1 END"


def load_level_sql(changes: str) -> str:
    """Load-level bookings among the audit rows that meet the SQL condition ``changes``."""
    return f"""
SELECT entityid AS loadnum, enteredbypartycode AS employee, entereddate AS activitydatetime,
       CAST({_AUTOMATED} AS INTEGER) AS isautomated
FROM order_audit
WHERE {changes} AND entitytypeid = 2 AND applicationid = 5 AND actiontypeid = 9
  AND entityid IN (SELECT loadnum FROM load_list)
QUALIFY row_number() OVER (PARTITION BY entityid, enteredbypartycode, date_trunc('minute', entereddate)
                           ORDER BY entereddate, {_AUTOMATED} IS NOT NULL) = 1
"""


def order_level_sql(changes: str) -> str:
    """Order-level bookings among the audit rows that meet the SQL condition ``changes``."""
    return f"""
SELECT o.ordernum, o.loadnum, a.enteredbypartycode AS employee, a.entereddate AS activitydatetime,
       CAST({_AUTOMATED} AS INTEGER) AS isautomated
FROM order_audit a JOIN order_list o ON a.entityid = o.ordernum
WHERE {changes} AND entitytypeid = 1 AND applicationid = 3 AND actiontypeid = 16
QUALIFY row_number() OVER (PARTITION BY o.ordernum, o.loadnum, a.enteredbypartycode,
                                        date_trunc('minute', a.entereddate)
                           ORDER BY a.entereddate, {_AUTOMATED} IS NOT NULL) = 1
"""


LOAD_LEVEL_BOOKINGS_SQL = load_level_sql(_BOOKING_FILTER)
ORDER_LEVEL_BOOKINGS_SQL = order_level_sql(_BOOKING_FILTER)

AUDIT_BOOKINGS_SQL = f"""
WITH both_sides AS (
  SELECT loadnum, employee, activitydatetime, isautomated FROM ({LOAD_LEVEL_BOOKINGS_SQL})
  UNION
  SELECT loadnum, employee, activitydatetime, isautomated FROM ({ORDER_LEVEL_BOOKINGS_SQL})
)
SELECT loadnum, 'LOADS BOOKED' AS activity, activitydatetime, CAST(1 AS INTEGER) AS activitycount,
       employee, isautomated, CAST(1 AS INTEGER) AS loadbasedactivity, activitydatetime AS sourceasofts
FROM both_sides WHERE isautomated IS NULL
"""

TABLE_BOOKINGS_SQL = """
SELECT DISTINCT b.loadnum, 'LOADS BOOKED' AS activity, b.bookeddate AS activitydatetime,
       CAST(1 AS INTEGER) AS activitycount,
       CASE WHEN upper(trim(b.bookedby)) = 'VERIFY' THEN upper(trim(m.carrierrep))
            ELSE upper(trim(b.bookedby)) END AS bookedby,
       CAST(NULL AS VARCHAR) AS reasoncode, CAST(NULL AS INTEGER) AS isautomated,
       true AS loadbasedactivity,
       greatest(coalesce(b.updateddate, TIMESTAMP '1970-01-01'), coalesce(b.entereddate, TIMESTAMP '1970-01-01'),
                coalesce(l.sourceasofts, TIMESTAMP '1970-01-01')) AS sourceasofts
FROM load_books b JOIN load_list l ON l.loadnum = b.loadnum JOIN load_match m ON m.loadnum = b.loadnum
WHERE b.bookeddate >= TIMESTAMP '2021-03-01' AND b.bookeddate < TIMESTAMP '2021-04-01'
"""

BOOKING_MILESTONES_SQL = """
SELECT b.loadnum, b.bookeddate, upper(trim(b.bookedby)) AS bookedby, b.bounced, b.bounceddate,
       upper(trim(b.bouncedby)) AS bouncedby, b.bouncedcode, b.driverinfodate,
       upper(trim(b.driverinfoby)) AS driverinfoby,
       greatest(coalesce(b.updateddate, TIMESTAMP '1970-01-01'), coalesce(b.entereddate, TIMESTAMP '1970-01-01'),
                coalesce(l.sourceasofts, TIMESTAMP '1970-01-01')) AS sourceasofts
FROM load_books b JOIN load_list l ON l.loadnum = b.loadnum
WHERE b.bookeddate IS NOT NULL OR (b.bounced AND b.bounceddate IS NOT NULL) OR b.driverinfodate IS NOT NULL
"""

RESOLVE_PLACEHOLDER_BOOKERS_SQL = """
WITH n AS (SELECT loadnum, count(DISTINCT upper(trim(carrierrep))) AS n_reps FROM load_match GROUP BY 1)
SELECT DISTINCT b.loadnum, b.bookeddate, upper(trim(m.carrierrep)) AS rep, m.loadnum IS NOT NULL AS resolved,
       CAST(coalesce(n.n_reps, 0) AS BIGINT) AS n_reps
FROM load_books b LEFT JOIN load_match m ON m.loadnum = b.loadnum LEFT JOIN n ON n.loadnum = b.loadnum
WHERE upper(trim(b.bookedby)) = 'VERIFY'
"""

RECONCILE_BOOKING_FEEDS_SQL = f"""
WITH a AS (SELECT DISTINCT loadnum, upper(trim(employee)) AS actor, date_trunc('minute', activitydatetime) AS m
           FROM ({AUDIT_BOOKINGS_SQL})),
     t AS (SELECT DISTINCT loadnum, upper(trim(bookedby)) AS actor, date_trunc('minute', activitydatetime) AS m
           FROM ({TABLE_BOOKINGS_SQL})),
     a2 AS (SELECT * FROM a WHERE loadnum IS NOT NULL AND actor IS NOT NULL AND m IS NOT NULL),
     t2 AS (SELECT * FROM t WHERE loadnum IS NOT NULL AND actor IS NOT NULL AND m IS NOT NULL),
     j AS (SELECT a2.loadnum AS la, t2.loadnum AS lt FROM a2 FULL JOIN t2
           ON a2.loadnum = t2.loadnum AND a2.actor = t2.actor AND a2.m = t2.m)
SELECT s.status, CAST(count(j.la IS NOT NULL OR j.lt IS NOT NULL OR NULL) FILTER (
         WHERE (s.status = 'both' AND j.la IS NOT NULL AND j.lt IS NOT NULL)
            OR (s.status = 'audit_only' AND j.la IS NOT NULL AND j.lt IS NULL)
            OR (s.status = 'table_only' AND j.la IS NULL AND j.lt IS NOT NULL)) AS BIGINT) AS n
FROM (VALUES ('both'), ('audit_only'), ('table_only')) s(status) LEFT JOIN j ON true
GROUP BY s.status
"""

BOUNCE_RATE_BY_REP_SQL = """
WITH l AS (SELECT loadnum, bool_or(bookeddate IS NOT NULL) AS booked, bool_or(coalesce(bounced, false)) AS bounced
           FROM load_books GROUP BY 1),
     r AS (SELECT DISTINCT loadnum, upper(trim(carrierrep)) AS rep FROM load_match WHERE carrierrep IS NOT NULL)
SELECT r.rep, CAST(count(*) AS BIGINT) AS loads, CAST(count(*) FILTER (WHERE l.bounced) AS BIGINT) AS bounced_loads,
       count(*) FILTER (WHERE l.bounced) / count(*) AS rate
FROM l JOIN r ON r.loadnum = l.loadnum WHERE l.booked GROUP BY 1
"""

BOOKING_CREDIT_REPORT_SQL = f"""
WITH logged AS (
  SELECT loadnum, upper(trim(employee)) AS actor, date_trunc('minute', activitydatetime) AS minute,
         min(CASE WHEN isautomated IS NULL THEN 0 ELSE 1 END) AS flag
  FROM (SELECT loadnum, employee, activitydatetime, isautomated
        FROM ({LOAD_LEVEL_BOOKINGS_SQL.replace("AND entityid IN (SELECT loadnum FROM load_list)", "")})
        UNION ALL
        SELECT loadnum, employee, activitydatetime, isautomated FROM ({ORDER_LEVEL_BOOKINGS_SQL}))
  GROUP BY ALL)
SELECT a.employee, upper(trim(a.employeeposition)) AS subrollupfamily, b.branchname, a.moderollup, a.activity,
       CAST(4 AS INTEGER) AS taskorder, upper(trim(b.branchsubregion1)) AS branchregion,
       CAST(count(DISTINCT a.loadnum) AS BIGINT) AS loads, CAST(sum(a.activitycount) AS BIGINT) AS ct,
       CAST(sum(a.activitycycletimeduration) AS DOUBLE) / 60 AS hrs,
       CAST(sum(CASE WHEN g.flag = 0 THEN a.activitycycletimeduration ELSE 0 END) AS DOUBLE) / 60 AS new_logic_hrs,
       CAST(sum(CASE WHEN g.flag IS NULL THEN a.activitycycletimeduration ELSE 0 END) AS DOUBLE) / 60 AS unbacked_hrs,
       CAST(sum(g.flag) AS BIGINT) AS new_isautomated
FROM shipment_activity a
JOIN dim_branch b ON b.branchid = a.employeebranchid AND b.primarybusinesslineid = 62
LEFT JOIN logged g ON g.loadnum = a.loadnum AND g.actor = upper(trim(a.employee))
                  AND g.minute = date_trunc('minute', a.activitydatetime)
WHERE a.activity = 'LOADS BOOKED' AND a.isautomated = false
  AND a.activitydatetime >= TIMESTAMP '2021-03-01' AND a.activitydatetime < TIMESTAMP '2021-04-01'
GROUP BY 1, 2, 3, 4, 5, 6, 7
"""
