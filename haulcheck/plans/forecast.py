"""Forecast of next month's manual hours per branch and activity.

The monthly manual hours of each (branch, activity) series are zero-filled
between the series' first month and the last month of the history. The
forecast is the mean of the last ``lookback`` months (default), or with
``method="trend"`` a least-squares line over those months extended one month
ahead (never below zero; the mean when fewer than three months exist). On the
credit history the three-month mean had the smallest hold-out error of the
last value, the two- and three-month means, the full mean and the trend, so it
is the default. Fitting is a grouped aggregate (``avg``, ``regr_slope``,
``regr_intercept``), so every series is fitted in the same distributed job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config as C
from ..functions.time import month_start
from ..operators.report import DURATION
from ..sources.tables import Tables

SERIES = ["branchid", "branchname", "activity"]


def credits_of_line(t: Tables, line: int) -> Tables:
    """The tables with only the credits of branches of one business line."""
    branches = t.dim_branch.where(F.col("primarybusinesslineid") == F.lit(line)).select(
        F.col("branchid").alias("employeebranchid"))
    return t.with_frames(shipment_activity=t.shipment_activity.join(branches, "employeebranchid", "left_semi"))


def monthly_manual_hours(t: Tables, through: dt.date | None = None) -> DataFrame:
    """Manual hours per branch, activity and month, zero-filled, up to the month ``through``
    (default: the last month with a credit)."""
    manual = t.shipment_activity.where(F.col("isautomated") == F.lit(False))
    if through is None:
        last = manual.agg(F.max("activitydatetime")).first()[0]
        if last is None:
            through = dt.date(1970, 1, 1)
        else:
            through = dt.date(last.year, last.month, 1)
    end = F.lit(through).cast("date")
    branches = t.dim_branch.select(F.col("branchid").alias("_bid"), "branchname")
    rows = manual.withColumn("month", month_start("activitydatetime").cast("date")).where(
        F.col("month") <= end)
    hours = rows.groupBy(F.col("employeebranchid").alias("branchid"), "activity", "month").agg(
        (F.sum(DURATION).cast("double") / 60.0).alias("hrs")
    )
    hours = hours.join(branches, hours["branchid"] == branches["_bid"], "left").drop("_bid")
    # A series has one row per month, so windows over a series stay small.
    series = Window.partitionBy(*SERIES)
    grid = hours.withColumn("_first", F.min("month").over(series)).where(
        F.col("month") == F.col("_first")
    ).select(*SERIES, F.explode(F.sequence("_first", end, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    g, h = grid.alias("g"), hours.alias("h")
    cond = F.lit(True)
    for c in SERIES + ["month"]:
        cond = cond & F.col(f"g.{c}").eqNullSafe(F.col(f"h.{c}"))
    filled = g.join(h, cond, "left").select(
        *[F.col(f"g.{c}").alias(c) for c in SERIES + ["month"]],
        F.coalesce(F.col("h.hrs"), F.lit(0.0)).alias("hrs"))
    return filled


def forecast_series(monthly: DataFrame, lookback: int = 3, method: str = "average") -> DataFrame:
    """Next-month forecast of each series of (``SERIES``, ``month``, ``hrs``) rows."""
    if method not in ("average", "trend"):
        raise ValueError(f"unknown forecast method {method!r}")
    recent = monthly.withColumn("_last", F.max("month").over(Window.partitionBy(*SERIES))).withColumn(
        "x", F.months_between("month", "_last").cast("int")  # 0 for the last month, -1 before it ...
    ).where(F.col("x") > -lookback)
    fit = recent.groupBy(*SERIES).agg(
        F.max("_last").alias("_last"),
        F.count(F.lit(1)).alias("months"),
        F.avg("hrs").alias("mean_hrs"),
        F.max(F.when(F.col("x") == 0, F.col("hrs"))).alias("last_hrs"),
        F.regr_slope("hrs", "x").alias("slope"),
        F.regr_intercept("hrs", "x").alias("intercept"),
    )
    trend = F.col("intercept") + F.col("slope")  # value of the line at x = +1
    forecast = F.col("mean_hrs")
    if method == "trend":
        forecast = F.when(F.col("months") >= 3, F.greatest(trend, F.lit(0.0))).otherwise(forecast)
    return fit.select(
        *SERIES, F.add_months("_last", 1).alias("month"), forecast.alias("forecast_hrs"),
        F.when(F.col("months") >= 3, F.col("slope")).alias("trend_hrs_per_month"),
        "mean_hrs", "last_hrs", F.col("months").cast("int").alias("months"),
    )


def manual_hours_forecast(t: Tables, lookback: int = 3, through: dt.date | None = None,
                          method: str = "average") -> DataFrame:
    """Forecast of the month after ``through`` for every branch and activity."""
    return forecast_series(monthly_manual_hours(t, through), lookback, method)


def forecast_error(t: Tables, month: dt.date, lookback: int = 3, method: str = "average") -> DataFrame:
    """Hold-out check: forecast ``month`` from the months before it and compare with what
    happened, per series, next to the naive last-month forecast."""
    prev = (month.replace(day=1) - dt.timedelta(days=1)).replace(day=1)
    fc = manual_hours_forecast(t, lookback, prev, method)
    actual = monthly_manual_hours(t, month).where(F.col("month") == F.lit(month))
    joined = fc.join(actual.select(*SERIES, F.col("hrs").alias("actual_hrs")), SERIES, "left")
    return joined.withColumn("actual_hrs", F.coalesce("actual_hrs", F.lit(0.0))).select(
        *SERIES, "month", "forecast_hrs", "last_hrs", "actual_hrs",
        F.abs(F.col("forecast_hrs") - F.col("actual_hrs")).alias("abs_error"),
        F.abs(F.col("last_hrs") - F.col("actual_hrs")).alias("naive_abs_error"),
    )


def rolling_forecasts(monthly: DataFrame, lookback: int = 3, method: str = "average") -> DataFrame:
    """``forecast_series`` for every month of each series at once, each from the months before it.

    The window of a month ends one month earlier, so no later hours can reach it.
    The first month of a series has no forecast.
    """
    if method not in ("average", "trend"):
        raise ValueError(f"unknown forecast method {method!r}")
    x = F.year("month") * 12 + F.month("month")
    before = Window.partitionBy(*SERIES).orderBy("month").rowsBetween(-lookback, -1)
    rows = monthly.withColumn("_x", x)
    forecast = F.avg("hrs").over(before)
    if method == "trend":
        line = F.regr_intercept("hrs", "_x").over(before) + F.regr_slope("hrs", "_x").over(before) * F.col("_x")
        forecast = F.when(F.count("hrs").over(before) >= 3, line).otherwise(forecast)
    return rows.withColumn("forecast_hrs", F.greatest(forecast, F.lit(0.0))).drop("_x")


def forecast_backtest(t: Tables, line: int = C.BUSINESS_LINE, lookback: int = 3, method: str = "average") -> DataFrame:
    """Forecast error per branch of the business line and month, beside that of repeating the last month.

    Every month after a branch's first one is held out in turn.
    """
    forecasts = rolling_forecasts(monthly_manual_hours(credits_of_line(t, line)), lookback, method)
    totals = forecasts.groupBy("branchid", "month").agg(
        F.sum("hrs").alias("actual_hrs"), F.coalesce(F.sum("forecast_hrs"), F.lit(0.0)).alias("forecast_hrs"))
    naive = F.lag("actual_hrs").over(Window.partitionBy("branchid").orderBy("month"))
    error = lambda forecast: F.abs(F.col(forecast) - F.col("actual_hrs"))
    return totals.withColumn("naive_hrs", naive).where(F.col("naive_hrs").isNotNull()).select(
        "branchid", "month", "actual_hrs", "naive_hrs", error("naive_hrs").alias("naive_error"),
        "forecast_hrs", error("forecast_hrs").alias("forecast_error"))


def branch_hours_anomalies(t: Tables, line: int = C.BUSINESS_LINE, deviations: float = 3.0,
                           min_months: int = 3) -> DataFrame:
    """Months whose manual hours lie more than ``deviations`` standard deviations from the mean of the
    series' earlier months. Only earlier months count, so a finding never changes later."""
    before = Window.partitionBy(*SERIES).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    rows = monthly_manual_hours(credits_of_line(t, line)).select(
        "*", F.avg("hrs").over(before).alias("mean_hrs"), F.stddev_samp("hrs").over(before).alias("sd_hrs"),
        F.count("hrs").over(before).alias("_months"))
    width = F.col("sd_hrs") * deviations
    direction = F.when(F.col("hrs") > F.col("mean_hrs") + width, "high").when(
        F.col("hrs") < F.col("mean_hrs") - width, "low")
    return rows.where(F.col("_months") >= min_months).select(
        *SERIES, "month", "hrs", "mean_hrs", "sd_hrs", direction.alias("direction")).where(F.col("direction").isNotNull())


_MONTHLY_SQL = """
credits AS (
  SELECT a.employeebranchid AS branchid, b.branchname, a.activity,
         CAST(date_trunc('month', a.activitydatetime) AS DATE) AS month,
         coalesce(a.activitycycletimeduration, 0) AS minutes
  FROM shipment_activity a JOIN dim_branch b ON b.branchid = a.employeebranchid AND b.primarybusinesslineid = 62
  WHERE a.isautomated = false),
starts AS (SELECT branchid, branchname, activity, min(month) AS first_month FROM credits GROUP BY ALL),
grid AS (
  SELECT branchid, branchname, activity, CAST(unnest(generate_series(
           first_month, (SELECT max(month) FROM credits), INTERVAL 1 MONTH)) AS DATE) AS month FROM starts),
monthly AS (
  SELECT g.*, coalesce((SELECT CAST(sum(minutes) AS DOUBLE) FROM credits c WHERE c.branchid = g.branchid
                        AND c.activity = g.activity AND c.month = g.month), 0) / 60 AS hrs
  FROM grid g)
"""

BRANCH_HOURS_ANOMALIES_SQL = f"""
WITH {_MONTHLY_SQL},
history AS (
  SELECT *, avg(hrs) OVER w AS mean_hrs, stddev_samp(hrs) OVER w AS sd_hrs, count(*) OVER w AS months
  FROM monthly
  WINDOW w AS (PARTITION BY branchid, activity ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT branchid, branchname, activity, month, hrs, mean_hrs, sd_hrs,
       CASE WHEN hrs > mean_hrs + 3 * sd_hrs THEN 'high' ELSE 'low' END AS direction
FROM history WHERE months >= 3 AND abs(hrs - mean_hrs) > 3 * sd_hrs
"""

FORECAST_BACKTEST_SQL = f"""
WITH {_MONTHLY_SQL},
forecasts AS (
  SELECT *, greatest(avg(hrs) OVER (PARTITION BY branchid, activity ORDER BY month
                                    ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), 0) AS forecast
  FROM monthly),
totals AS (
  SELECT branchid, month, sum(hrs) AS actual_hrs, coalesce(sum(forecast), 0) AS forecast_hrs FROM forecasts GROUP BY ALL)
SELECT branchid, month, actual_hrs, naive_hrs, abs(naive_hrs - actual_hrs) AS naive_error, forecast_hrs,
       abs(forecast_hrs - actual_hrs) AS forecast_error
FROM (SELECT *, lag(actual_hrs) OVER (PARTITION BY branchid ORDER BY month) AS naive_hrs FROM totals)
WHERE naive_hrs IS NOT NULL
"""
