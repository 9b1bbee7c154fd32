"""What the warehouse knew at an earlier moment, next to what it knows now.

Feeds go on changing credits and bookings long after a report has run. These jobs
repeat a report as of then and show by how much it has moved since.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config as C
from ..functions.text import norm
from ..functions.time import month_start, ts_literal
from ..operators.sequences import with_successor
from ..sources.tables import Tables
from .booking_history import distinct_versions
from .credit_table import WITHDRAWN

#: Days after which a day's credits are looked at.
AGES = (0, 1, 2, 3, 7, 14, 30)


def in_force(seen: Column | str, moment: Column) -> Column:
    """Whether a row of ``with_successor`` was the newest one seen before ``moment``."""
    seen = F.col(seen) if isinstance(seen, str) else seen
    return (seen < moment) & (F.col("succeeded").isNull() | (F.col("succeeded") >= moment))


def manual_hours_completeness(t: Tables, ages: Sequence[int] = AGES) -> DataFrame:
    """Per day and age: manual hours known that many days after the day's end, and the hours known in the end.

    Tells how long to wait before a period's reports are worth running. Ages that
    the feed has not reached yet are left out. The share may exceed 1, since credits
    are also withdrawn.
    """
    deliveries = t.credit_feed.select("creditid", "version", "arrivedat", "operation", "activitydatetime", "isautomated",
                                      "activitycycletimeduration").dropDuplicates(["creditid", "version", "arrivedat"])
    states = with_successor(deliveries, "creditid", ["version", "arrivedat"], "arrivedat").where(
        (F.col("operation") != WITHDRAWN) & ~F.col("isautomated") & F.col("activitydatetime").isNotNull())
    newest = ts_literal(t.credit_feed.agg(F.max("arrivedat").cast("string")).first()[0])
    moment = F.date_add("day", F.col("age") + 1).cast("timestamp_ntz")
    final = F.col("succeeded").isNull()
    hours = lambda counts: F.coalesce(F.sum(F.when(counts, F.col("activitycycletimeduration"))), F.lit(0)).cast("double") / 60
    return states.select("*", F.to_date("activitydatetime").alias("day"), F.explode(F.array(*map(F.lit, ages))).alias("age")).where(
        moment <= newest).groupBy("day", "age").agg(
        hours(in_force("arrivedat", moment)).alias("known_hrs"), hours(final).alias("final_hrs"),
        F.count_if(final).alias("_credits")).where("_credits > 0").select(
        "day", "age", "known_hrs", "final_hrs",
        F.when(F.col("final_hrs") != 0, F.col("known_hrs") / F.col("final_hrs")).alias("known_share"))


def booking_report_restatement(t: Tables) -> DataFrame:
    """Loads per booker in each month's booking report as of the month's end, and in the same report today.

    A placeholder booker stands for the representatives of the load.
    """
    scoped = t.booking_versions.join(t.load_list, "loadnum", "left_semi").join(t.load_match, "loadnum", "left_semi")
    versions = with_successor(distinct_versions(scoped), "loadnum", ["version"], "changedat").where("bookeddate is not null")
    month_end = F.add_months("month", 1).cast("timestamp_ntz")
    seen = versions.select("loadnum", "changedat", "succeeded", month_start("bookeddate").alias("month"),
                           norm("bookedby").alias("_by")).select(
        "loadnum", "month", "_by", in_force("changedat", month_end).alias("then"), F.col("succeeded").isNull().alias("now")).where(
        "then or now")
    reps = t.load_match.select(F.col("loadnum").alias("_load"), norm("carrierrep").alias("_rep")).distinct()
    unnamed = F.col("_by") == C.PLACEHOLDER_BOOKER
    named = seen.join(reps, (F.col("loadnum") == F.col("_load")) & unnamed, "left").withColumn(
        "booker", F.when(unnamed, F.col("_rep")).otherwise(F.col("_by")))
    # A load may stand in both reports through different versions.
    loads = named.groupBy("month", "booker", "loadnum").agg(F.max("then").alias("then"), F.max("now").alias("now"))
    return loads.groupBy("month", "booker").agg(
        F.count_if("then").alias("reported"), F.count_if("now").alias("current"),
        F.count_if(F.col("then") & ~F.col("now")).alias("dropped"), F.count_if(F.col("now") & ~F.col("then")).alias("added"))


MANUAL_HOURS_COMPLETENESS_SQL = """
WITH d AS (SELECT DISTINCT * FROM credit_feed),
final AS (
  SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY creditid ORDER BY version DESC, arrivedat DESC) = 1),
final_hours AS (
  SELECT CAST(activitydatetime AS DATE) AS day, sum(coalesce(activitycycletimeduration, 0)) / 60 AS hrs
  FROM final WHERE operation <> 'D' AND isautomated = false AND activitydatetime IS NOT NULL GROUP BY 1),
looks AS (
  SELECT day, age, CAST(day + CAST(1 + age AS INTEGER) AS TIMESTAMP) AS moment, hrs
  FROM final_hours, unnest([0, 1, 2, 3, 7, 14, 30]) AS a(age)
  WHERE CAST(day + CAST(1 + age AS INTEGER) AS TIMESTAMP) <= (SELECT max(arrivedat) FROM credit_feed)),
states AS (
  SELECT m.moment, d.* FROM (SELECT DISTINCT moment FROM looks) m JOIN d ON d.arrivedat < m.moment
  QUALIFY row_number() OVER (PARTITION BY m.moment, creditid ORDER BY version DESC, arrivedat DESC) = 1),
known AS (
  SELECT moment, CAST(activitydatetime AS DATE) AS day, sum(coalesce(activitycycletimeduration, 0)) / 60 AS hrs
  FROM states WHERE operation <> 'D' AND isautomated = false GROUP BY ALL)
SELECT l.day, l.age, coalesce(k.hrs, 0) AS known_hrs, l.hrs AS final_hrs, coalesce(k.hrs, 0) / nullif(l.hrs, 0) AS known_share
FROM looks l LEFT JOIN known k ON k.moment = l.moment AND k.day = l.day
"""

BOOKING_REPORT_RESTATEMENT_SQL = """
WITH v AS (
  SELECT DISTINCT loadnum, version, changedat, CAST(date_trunc('month', bookeddate) AS DATE) AS month, upper(trim(bookedby)) AS who
  FROM booking_versions
  WHERE loadnum IN (SELECT loadnum FROM load_list) AND loadnum IN (SELECT loadnum FROM load_match)),
months AS (SELECT DISTINCT month FROM v WHERE month IS NOT NULL),
first_reports AS (
  SELECT m.month AS report, v.* FROM months m JOIN v ON v.changedat < m.month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m.month, loadnum ORDER BY version DESC) = 1),
last_versions AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY loadnum ORDER BY version DESC) = 1),
rows AS (
  SELECT month, loadnum, who, 1 AS first, 0 AS last FROM first_reports WHERE report = month
  UNION ALL SELECT month, loadnum, who, 0, 1 FROM last_versions WHERE month IS NOT NULL),
named AS (
  SELECT month, loadnum, who AS booker, first, last FROM rows WHERE who IS DISTINCT FROM 'VERIFY'
  UNION ALL SELECT month, r.loadnum, upper(trim(carrierrep)), first, last
  FROM rows r JOIN load_match m ON m.loadnum = r.loadnum WHERE who = 'VERIFY'),
loads AS (SELECT month, booker, loadnum, max(first) AS first, max(last) AS last FROM named GROUP BY ALL)
SELECT month, booker, CAST(sum(first) AS BIGINT) AS reported, CAST(sum(last) AS BIGINT) AS current,
       CAST(count(*) FILTER (last = 0) AS BIGINT) AS dropped, CAST(count(*) FILTER (first = 0) AS BIGINT) AS added
FROM loads GROUP BY ALL
"""
