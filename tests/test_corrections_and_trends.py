"""Rules on single credits, the rebuilt activity feed, lateness and monthly series."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from haulcheck.plans import activity_feed, corrections, forecast, lateness
from haulcheck.plans.scope import read_published
from haulcheck.sources.schemas import SCHEMAS
from haulcheck.sources.tables import Tables

from .conftest import assert_same_rows, duck_for


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_jobs_match_their_sql(spark, request, folder, tmp_path):
    folder = request.getfixturevalue(folder)
    t, duck = Tables(spark, folder), duck_for(folder)
    assert_same_rows(corrections.publish_corrected_credits(t, str(tmp_path)), duck, corrections.CORRECTED_CREDITS_SQL)
    assert read_published(spark, str(tmp_path)).count() == t.shipment_activity.count()
    assert_same_rows(corrections.correction_overlap(t), duck, corrections.CORRECTION_OVERLAP_SQL)
    assert_same_rows(lateness.audit_feed_lateness(t), duck, lateness.AUDIT_FEED_LATENESS_SQL)
    assert_same_rows(forecast.branch_hours_anomalies(t), duck, forecast.BRANCH_HOURS_ANOMALIES_SQL)
    want = {r[:2]: r[2:] for r in duck.execute(forecast.FORECAST_BACKTEST_SQL).fetchall()}
    got = {tuple(r)[:2]: tuple(r)[2:] for r in forecast.forecast_backtest(t).collect()}
    assert want and got == {key: pytest.approx(values) for key, values in want.items()}


def test_refreshing_loads_in_batches_equals_one_run(spark, odd_dir, duck_odd, tmp_path):
    t, path = Tables(spark, odd_dir), str(tmp_path)
    loads = t.load_list.select("loadnum").unionByName(t.order_list.select("loadnum")).distinct()
    # The first half starts from a log that still lacks the later changes, so its loads are refreshed again.
    early = t.with_frames(order_audit=t.order_audit.where("entereddate < '2021-02-01'"))
    half = loads.where("loadnum % 2 = 0")
    activity_feed.refresh_activity_feed(early, path, half, parts=4)
    activity_feed.refresh_activity_feed(t, path, loads.where("loadnum % 2 = 1"), parts=4)
    assert_same_rows(activity_feed.refresh_activity_feed(t, path, half, parts=4), duck_odd, activity_feed.ACTIVITY_FEED_SQL)


def test_rows_that_vanish_leave_their_date(spark, odd_dir, duck_odd, tmp_path):
    t = Tables(spark, odd_dir)
    count = lambda df: df.count()
    full = count(activity_feed.refresh_activity_feed(t, str(tmp_path), parts=4))
    none = t.with_frames(load_list=t.load_list.limit(0), order_list=t.order_list.limit(0))
    one = t.load_list.limit(1)
    left = activity_feed.refresh_activity_feed(none, str(tmp_path), one, parts=4)
    assert count(left) < full and count(left.join(one, "loadnum", "left_semi")) == 0
    assert count(activity_feed.refresh_activity_feed(none, str(tmp_path), parts=4)) == 0


def test_lag_counts_only_changes_that_arrived_earlier(spark):
    at = lambda h: dt.datetime(2021, 4, 10) + dt.timedelta(hours=h)
    row = lambda i, entered, arrived: (i, 1, 1, 7, *[None] * 8, at(entered), at(arrived))
    feed = spark.createDataFrame([
        row(1, 10, 10.1), row(1, 10, 50),  # sent again: the second delivery does not count
        row(2, 9, 10.1),  # arrives together with the first: nothing came earlier
        row(3, 8, 11), row(4, 40, 12), row(5, 39.999, 60), row(6, -200, 61)], SCHEMAS["audit_feed"])
    got = {r.entereddate: r.lag / 3.6e9 for r in lateness.change_lags(feed).collect()}
    assert got == {at(10): 0, at(9): 0, at(8): 2, at(40): 0, at(39.999): pytest.approx(0.001), at(-200): 240}


def credit(month, minutes, branch=1, activity="LOADS BOOKED"):
    return (activity, 1, dt.datetime(2021, month, 5), "ANN", 1, minutes, None, branch, None, None, None, False)


def series_tables(spark, rows):
    branches = [(i, f"B{i}", f"Branch {i}", None, None, None, None, line, None) for i, line in ((1, 62), (2, 62), (3, 5))]
    return Tables(spark, None, shipment_activity=spark.createDataFrame(rows, SCHEMAS["shipment_activity"]),
                  dim_branch=spark.createDataFrame(branches, SCHEMAS["dim_branch"]))


def test_months_outside_the_band_of_their_past(spark):
    from decimal import Decimal as D
    hours = {1: 600, 2: 660, 3: 540, 4: 600, 5: 1200, 7: 600}
    rows = [credit(m, D(v)) for m, v in hours.items()] + [credit(m, D(60), 2) for m in (1, 2, 3, 8)] + [credit(9, D(6), 3)]
    got = {(r.branchid, r.month.month, r.direction) for r in forecast.branch_hours_anomalies(series_tables(spark, rows)).collect()}
    # Branch 2 has one hour a month and then none; branch 3 is of another line, so August is the last month.
    assert got == {(1, 5, "high"), (2, 4, "low")}


def test_backtest_equals_the_forecast_made_at_that_time(spark, odd_dir):
    t = Tables(spark, odd_dir)
    back = {(r.branchid, r.month): r.forecast_hrs for r in forecast.forecast_backtest(t).collect()}
    month = dt.date(2021, 3, 1)
    known = t.with_frames(shipment_activity=t.shipment_activity.where(F.col("activitydatetime") < F.lit(month)))
    then = forecast.manual_hours_forecast(forecast.credits_of_line(known, 62), through=dt.date(2021, 2, 1))
    want = {(r.branchid, month): r.hrs for r in then.groupBy("branchid").agg(F.sum("forecast_hrs").alias("hrs")).collect()}
    assert want and {k: v for k, v in back.items() if k[1] == month} == pytest.approx(want)
