"""Credited time against the time on the clock.

Tasks that an employee ran side by side are each credited in full. Comparing the
sum with the time in which at least one task ran shows where one hour was
credited several times over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import epoch_micros
from ..sources.tables import Tables

_HOUR = 3_600_000_000
_MINUTE = 60_000_000


def running_tasks(credits: DataFrame) -> DataFrame:
    """Per employee and hour, the moments at which the number of running tasks changes.

    Tasks are cut at full hours, so that an account with very many tasks is spread
    over many small groups. ``at`` counts microseconds from the start of the hour,
    ``change`` is the number of tasks that start less those that end.
    """
    end = epoch_micros("activitydatetime")
    tasks = credits.where(~F.col("isautomated") & (F.col("activitycycletimeduration") > 0)).select(
        "employee", end.alias("end"), (end - (F.col("activitycycletimeduration") * _MINUTE).cast("long")).alias("start"))
    hour = lambda at: F.floor(at / _HOUR)
    pieces = tasks.withColumn("hour", F.explode(F.sequence(hour(F.col("start")), hour(F.col("end") - 1))))
    within = lambda at: F.greatest(F.lit(0), F.least(F.lit(_HOUR), F.col(at) - F.col("hour") * _HOUR))
    turn = lambda at, change: F.struct(within(at).alias("at"), F.lit(change).alias("change"))
    return pieces.select("employee", "hour", F.inline(F.array(turn("start", 1), turn("end", -1)))).groupBy(
        "employee", "hour", "at").agg(F.sum("change").alias("change"))


def employee_clock_hours(t: Tables) -> DataFrame:
    """Per employee and day: credited hours, hours on the clock, and the most tasks that ran at once."""
    in_hour = Window.partitionBy("employee", "hour").orderBy("at")
    swept = running_tasks(t.shipment_activity).select(
        "employee", "hour", (-F.col("at") * F.col("change")).alias("credited"), F.sum("change").over(in_hour).alias("running"),
        (F.lead("at").over(in_hour) - F.col("at")).alias("length"))
    hours = lambda micros: F.coalesce(F.sum(micros), F.lit(0)).cast("double") / _HOUR
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("hour") / 24).cast("int"))
    return swept.groupBy("employee", day.alias("day")).agg(
        hours("credited").alias("credited_hrs"), hours(F.when(F.col("running") > 0, F.col("length"))).alias("clock_hrs"),
        F.max("running").alias("at_once"))


EMPLOYEE_CLOCK_HOURS_SQL = """
WITH tasks AS (
  SELECT employee, activitydatetime AS e,
         activitydatetime - to_microseconds(CAST(activitycycletimeduration * 60000000 AS BIGINT)) AS s
  FROM shipment_activity WHERE isautomated = false AND activitycycletimeduration > 0),
days AS (
  SELECT *, unnest(generate_series(date_trunc('day', s)::TIMESTAMP, e - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS d FROM tasks),
pieces AS (
  SELECT employee, CAST(d AS DATE) AS day, epoch_us(greatest(s, d)) AS s, epoch_us(least(e, d + INTERVAL 1 DAY)) AS e FROM days),
turns AS (
  SELECT employee, day, moment, sum(change) AS change
  FROM (SELECT employee, day, s AS moment, 1 AS change FROM pieces UNION ALL SELECT employee, day, e, -1 FROM pieces)
  GROUP BY ALL),
swept AS (
  SELECT employee, day, sum(change) OVER w AS running, lead(moment) OVER w - moment AS length
  FROM turns WINDOW w AS (PARTITION BY employee, day ORDER BY moment)),
clock AS (
  SELECT employee, day, sum(length) FILTER (running > 0) / 3600000000 AS clock_hrs, CAST(max(running) AS BIGINT) AS at_once
  FROM swept GROUP BY ALL),
credited AS (SELECT employee, day, sum(e - s) / 3600000000 AS credited_hrs FROM pieces GROUP BY ALL)
SELECT c.employee, c.day, credited_hrs, clock_hrs, at_once
FROM clock c JOIN credited r ON c.employee IS NOT DISTINCT FROM r.employee AND c.day = r.day
"""
