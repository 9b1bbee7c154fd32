"""Employee branch history: cleaning, overlap checks and daily branch lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import norm
from ..functions.time import ts_literal
from ..sources.tables import Tables

# Stand-in for an open end when comparing intervals.
_OPEN_END = "9999-12-31 23:59:59.999999"


def conform_employee_history(t: Tables) -> DataFrame:
    """Distinct history rows with a normalised employee code and an overlap flag.

    Intervals are closed; a null end is unbounded. Sorting each employee's rows
    by start, a row overlaps another exactly when an earlier-sorted row ends at
    or after its start, or the next row starts at or before its end, so one
    ordered pass per employee replaces comparing all pairs. Rows whose end lies
    before their start hold no instant and never overlap.
    """
    rows = t.employee_log.distinct().select(
        norm("empcode").alias("empcode"), "branchcode", "startdate", "enddate",
        F.col("enddate").isNull().alias("open_end"),
    )
    end = F.coalesce(F.col("enddate"), ts_literal(_OPEN_END))
    valid = F.col("startdate").isNotNull() & (end >= F.col("startdate"))
    w = Window.partitionBy("empcode").orderBy(F.col("startdate"), end, F.col("branchcode"))
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    good = rows.where(valid).withColumn("_end", end)
    good = good.withColumn(
        "overlaps",
        F.coalesce(F.max("_end").over(before) >= F.col("startdate"), F.lit(False))
        | F.coalesce(F.lead("startdate").over(w) <= F.col("_end"), F.lit(False)),
    ).drop("_end")
    bad = rows.where(~F.coalesce(valid, F.lit(False))).withColumn("overlaps", F.lit(False))
    return good.unionByName(bad)


def employee_branch_on_date(t: Tables, first_day: str = "2021-01-01",
                            last_day: str = "2021-03-31") -> DataFrame:
    """Each employee's branches at noon of every day of the range.

    Each history row expands only to the days its interval covers inside the
    range, so the work is proportional to the output.
    """
    h = t.employee_log.where(F.col("enddate").isNotNull() & F.col("startdate").isNotNull())
    noon = F.make_dt_interval(F.lit(0), F.lit(12), F.lit(0), F.lit(0))
    lo_ts = F.col("startdate") - noon
    hi_ts = F.col("enddate") - noon
    # Day d qualifies when start <= d 12:00 <= end, i.e. start - 12h <= d 00:00 <= end - 12h.
    lo = F.when(F.to_date(lo_ts).cast("timestamp_ntz") == lo_ts, F.to_date(lo_ts)).otherwise(
        F.date_add(F.to_date(lo_ts), 1)
    )
    hi = F.to_date(hi_ts)
    lo = F.greatest(lo, F.lit(first_day).cast("date"))
    hi = F.least(hi, F.lit(last_day).cast("date"))
    days = h.select("empcode", "branchcode", lo.alias("_lo"), hi.alias("_hi")).where(
        F.col("_lo") <= F.col("_hi")
    ).select("empcode", "branchcode", F.explode(F.sequence("_lo", "_hi")).alias("day")).distinct()
    counts = days.groupBy("empcode", "day").agg(F.count_distinct("branchcode").alias("n_branches"))
    return days.join(counts, ["empcode", "day"], "inner").select(
        "empcode", "day", "branchcode", "n_branches"
    )


EMPLOYEE_BRANCH_ON_DATE_SQL = """
WITH d AS (SELECT CAST(x AS DATE) AS day FROM range(DATE '2021-01-01', DATE '2021-04-01', INTERVAL 1 DAY) t(x)),
r AS (SELECT DISTINCT e.empcode, d.day, e.branchcode FROM employee_log e JOIN d
      ON e.startdate <= d.day + INTERVAL 12 HOUR AND d.day + INTERVAL 12 HOUR <= e.enddate)
SELECT r.*, CAST(count(*) OVER (PARTITION BY empcode, day) AS BIGINT) AS n_branches FROM r
"""

CONFORM_EMPLOYEE_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT * FROM employee_log),
n AS (SELECT row_number() OVER () AS id, upper(trim(empcode)) AS empcode, branchcode, startdate, enddate,
             enddate IS NULL AS open_end, coalesce(enddate, TIMESTAMP '9999-12-31 23:59:59.999999') AS e FROM r)
SELECT a.empcode, a.branchcode, a.startdate, a.enddate, a.open_end,
       EXISTS (SELECT 1 FROM n b WHERE b.empcode = a.empcode AND b.id <> a.id AND b.startdate <= b.e
               AND a.startdate <= a.e AND b.startdate <= a.e AND a.startdate <= b.e) AS overlaps
FROM n a
"""
