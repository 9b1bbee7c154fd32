"""How late audit changes arrive, to choose the lateness bound of the streaming jobs.

A stream with a bound drops a change that lies further back than the bound from
the newest change seen so far. So what matters is not how long a change was on its
way, but how far the others had got when it arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import epoch_micros
from ..operators.sequences import greatest_before
from ..sources.tables import Tables

_HOUR = 3_600_000_000


def change_lags(audit_feed: DataFrame) -> DataFrame:
    """Each change once, with the time in microseconds it lies behind the newest change that arrived before it."""
    changes = audit_feed.groupBy("changeid").agg(
        F.min(F.struct("arrivedat", "entereddate")).alias("_first")).select("_first.*")
    newest = greatest_before(changes, "arrivedat", "entereddate")
    behind = epoch_micros("_before") - epoch_micros("entereddate")
    return changes.join(newest, "arrivedat").select(
        "entereddate", F.greatest(F.coalesce(behind, F.lit(0)), F.lit(0)).alias("lag"))


def audit_feed_lateness(t: Tables) -> DataFrame:
    """Per day of change: how many changes arrive late, beyond an hour, a day and a week, and the longest lag."""
    beyond = lambda hours: F.count(F.when(F.col("lag") > hours * _HOUR, 1))
    return change_lags(t.audit_feed).groupBy(F.to_date("entereddate").alias("day")).agg(
        F.count(F.lit(1)).alias("changes"), beyond(0).alias("late"), beyond(1).alias("over_hour"),
        beyond(24).alias("over_day"), beyond(168).alias("over_week"),
        F.floor(F.max("lag") / 1_000_000).cast("long").alias("max_lag_seconds"))


AUDIT_FEED_LATENESS_SQL = """
WITH firsts AS (
  SELECT changeid, min(arrivedat) AS arrivedat, arg_min(entereddate, arrivedat) AS entereddate
  FROM audit_feed GROUP BY changeid),
lags AS (
  SELECT entereddate, greatest(coalesce(epoch_us(max(entereddate) OVER (
           ORDER BY arrivedat RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING))
           - epoch_us(entereddate), 0), 0) AS lag
  FROM firsts)
SELECT CAST(entereddate AS DATE) AS day, CAST(count(*) AS BIGINT) AS changes,
       CAST(count(*) FILTER (lag > 0) AS BIGINT) AS late, CAST(count(*) FILTER (lag > 3600000000) AS BIGINT) AS over_hour,
       CAST(count(*) FILTER (lag > 86400000000) AS BIGINT) AS over_day,
       CAST(count(*) FILTER (lag > 604800000000) AS BIGINT) AS over_week,
       CAST(max(lag) // 1000000 AS BIGINT) AS max_lag_seconds
FROM lags GROUP BY 1
"""
