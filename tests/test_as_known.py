"""Credited time on the clock, reports as of an earlier moment, and hours kept from a stream."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from haulcheck.plans import as_known, clock_time
from haulcheck.sources.schemas import SCHEMAS
from haulcheck.sources.tables import Tables
from haulcheck.streaming import credited_hours as ch
from haulcheck.streaming.common import finish

from .conftest import assert_same_rows, duck_for

CASES = [
    (clock_time.employee_clock_hours, clock_time.EMPLOYEE_CLOCK_HOURS_SQL),
    (as_known.manual_hours_completeness, as_known.MANUAL_HOURS_COMPLETENESS_SQL),
    (as_known.booking_report_restatement, as_known.BOOKING_REPORT_RESTATEMENT_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", ""))
def test_jobs_match_their_sql(spark, request, folder, job, sql):
    folder = request.getfixturevalue(folder)
    result = job(Tables(spark, folder))
    assert_same_rows(result, duck_for(folder), sql)
    assert result.count() > 10


def task(end, minutes, employee="ann", automated=False):
    row = dict.fromkeys(SCHEMAS["shipment_activity"].names)
    row |= {"activity": "X", "activitydatetime": end, "employee": employee, "isautomated": automated,
            "activitycycletimeduration": None if minutes is None else Decimal(minutes)}
    return tuple(row.values())


def test_clock_hours_of_tasks_side_by_side(spark):
    day = lambda h, m=0, d=2: dt.datetime(2021, 3, d, h, m)
    rows = [task(day(10), 60), task(day(10), 60), task(day(10, 30), 30), task(day(1), 120), task(day(12), 0), task(day(12), None),
            task(day(12), 60, automated=True), task(day(12), 60, automated=None), task(day(9), 30, " ann")]
    frame = spark.createDataFrame(rows, SCHEMAS["shipment_activity"])
    got = clock_time.employee_clock_hours(Tables(spark, None, shipment_activity=frame)).collect()
    assert sorted(tuple(r) for r in got) == [
        (" ann", dt.date(2021, 3, 2), 0.5, 0.5, 1), ("ann", dt.date(2021, 3, 1), 1.0, 1.0, 1),
        ("ann", dt.date(2021, 3, 2), 3.5, 2.5, 2)]


def test_later_versions_leave_the_first_report_alone(spark):
    version = lambda load, n, month, day, by, booked=3: (load, n, dt.datetime(2021, month, day), dt.datetime(2021, booked, 5), by,
                                                         False, None, None)
    rows = [version(1, 1, 3, 5, "ann"), version(1, 2, 4, 2, "bob"), version(2, 1, 3, 6, "verify"), version(2, 1, 3, 6, "verify"),
            version(3, 2, 3, 9, None), version(3, 1, 4, 9, "ann"), version(4, 1, 3, 5, "ann"), version(5, 1, 3, 5, "ann"),
            version(5, 2, 4, 5, "ann", booked=4)]
    t = Tables(spark, None, booking_versions=spark.createDataFrame(rows, SCHEMAS["booking_versions"]),
               load_list=spark.createDataFrame([(i, None) for i in (1, 2, 3, 5)], SCHEMAS["load_list"]),
               load_match=spark.createDataFrame([(1, "x"), (2, "cy"), (2, " CY"), (2, "di"), (3, "x"), (4, "x"), (5, "x")],
                                                SCHEMAS["load_match"]))
    got = {(r.month.month, r.booker): tuple(r)[2:] for r in as_known.booking_report_restatement(t).collect()}
    assert got == {(3, "ANN"): (2, 0, 2, 0), (3, "BOB"): (0, 1, 0, 1), (3, "CY"): (1, 1, 0, 0), (3, "DI"): (1, 1, 0, 0),
                   (3, None): (1, 1, 0, 0), (4, "ANN"): (1, 1, 0, 0)}


def test_streamed_hours_follow_changes_and_withdrawals(spark, odd_dir, duck_odd):
    landing, out = (tempfile.mkdtemp(prefix="haulcheck-hours-") for _ in range(2))
    feed = Tables(spark, odd_dir).credit_feed

    def land(rows, name):
        rows.coalesce(1).write.parquet(os.path.join(landing, name))
        finish(ch.start_credited_hours(spark, landing + "/*", out, parts=4))

    made_up = feed.where("operation <> 'D'").limit(1).withColumn("creditid", F.lit(-1).cast("long")).withColumn(
        "activitydatetime", F.lit("1999-05-05").cast("timestamp_ntz")).withColumn("isautomated", F.lit(False))
    land(feed.where("version % 2 = 0").unionByName(made_up), "f1")
    assert ch.read_credited_hours(spark, out).where("year(month) = 1999").count() == 1
    # The withdrawal empties a month; the other versions arrive after newer ones, some of them twice.
    land(feed.where("version % 2 = 1").unionByName(made_up.withColumn("operation", F.lit("D")).withColumn(
        "version", F.lit(99).cast("long"))), "f2")
    land(feed.where("version < 3"), "f3")
    assert_same_rows(ch.read_credited_hours(spark, out), duck_odd, ch.CREDITED_HOURS_SQL)
