"""Streaming jobs against their batch definitions, with split inputs, out-of-order files
and restarts from the checkpoint."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from haulcheck.plans import bookings, events, ingest
from haulcheck.sources.tables import Tables
from haulcheck.streaming import bookings as sb
from haulcheck.streaming import credits as sc
from haulcheck.streaming import flags as sf
from haulcheck.streaming.common import finish

from .conftest import assert_same_rows, rows_of

CUT = dt.datetime(2021, 2, 15)


def scratch(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"haulcheck-{prefix}-")


def land_file(df, landing: str, name: str) -> None:
    """Write ``df`` as one new Parquet file folder under the landing folder."""
    df.coalesce(1).write.parquet(os.path.join(landing, name))


def split_by_time(df, ts: str):
    """Later rows first: the second file holds the earlier rows, so rows arrive out of order."""
    later = df.where(F.col(ts) >= F.lit(CUT))
    earlier = df.where(~(F.col(ts) >= F.lit(CUT)) | F.col(ts).isNull())
    return later, earlier


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    return Tables(spark, odd_dir)


def test_activity_files_exactly_once(spark, tables):
    raw = tables.shipment_activity
    landing, out = scratch("landing"), scratch("credits")
    later, earlier = split_by_time(raw, "activitydatetime")
    land_file(later, landing, "f1")
    finish(sc.start_activity_files(spark, landing + "/*", out))
    land_file(earlier, landing, "f2")
    land_file(raw.limit(50), landing, "f3")  # rows already landed, under a new file name
    finish(sc.start_activity_files(spark, landing + "/*", out))  # restart from the checkpoint
    got = sc.read_credit_table(spark, out)
    want = ingest.clean_shipment_activity(raw)
    assert rows_of(got) == rows_of(want)
    finish(sc.start_activity_files(spark, landing + "/*", out))  # nothing new: nothing added
    assert got.count() == want.count()
    assert spark.read.parquet(f"{out}/quarantine").count() == ingest.shipment_activity_rejects(raw).distinct().count()


def test_booking_feed_out_of_order_with_restart(spark, tables, duck_odd):
    landing, out = scratch("landing"), scratch("feed")
    later, earlier = split_by_time(tables.order_audit, "entereddate")
    land_file(later, landing, "f1")
    finish(sb.start_booking_feed(spark, landing + "/*", tables.load_list, tables.order_list, out))
    land_file(earlier, landing, "f2")
    finish(sb.start_booking_feed(spark, landing + "/*", tables.load_list, tables.order_list, out))
    assert_same_rows(sb.read_booking_feed(spark, out), duck_odd, bookings.AUDIT_BOOKINGS_SQL)


def test_booking_feed_with_lateness_bound_finalises_minutes(spark, tables):
    landing, out = scratch("landing"), scratch("feed")
    land_file(tables.order_audit, landing, "f1")
    finish(sb.start_booking_feed(spark, landing + "/*", tables.load_list, tables.order_list, out,
                                 allowed_lateness="7 days"))
    got = rows_of(sb.read_booking_feed(spark, out))
    want = rows_of(bookings.audit_bookings(tables))
    # Minutes within the bound of the last change are not final yet; every emitted row is right.
    assert set(got) <= set(want)
    assert len(got) > 0


def test_hourly_bookings_with_restart(spark, tables, duck_odd):
    landing, out = scratch("landing"), scratch("hourly")
    later, earlier = split_by_time(tables.order_audit, "entereddate")
    land_file(later, landing, "f1")
    finish(sb.start_hourly_bookings(spark, landing + "/*", out))
    land_file(earlier, landing, "f2")
    finish(sb.start_hourly_bookings(spark, landing + "/*", out))
    assert_same_rows(sb.read_hourly_bookings(spark, out), duck_odd, sb.STREAM_HOURLY_BOOKINGS_SQL)


def test_close_flags_revised_as_rows_arrive(spark, tables, duck_odd):
    landing, out = scratch("landing"), scratch("flags")
    later, earlier = split_by_time(tables.load_problem_log, "entereddatetime")
    columns = ["loadnum", "entereddatetime", "actor", "code", "flag"]
    land_file(later, landing, "f1")
    finish(sf.start_close_flags(spark, landing + "/*", tables, out))
    land_file(earlier, landing, "f2")
    finish(sf.start_close_flags(spark, landing + "/*", tables, out))
    assert_same_rows(sf.read_close_flags(spark, out), duck_odd, events.CLOSE_SIDE_EFFECT_FLAGS_SQL)
    # Other tools read the table as it lies there.
    assert_same_rows(spark.read.parquet(f"{out}/flags").select(*columns), duck_odd, events.CLOSE_SIDE_EFFECT_FLAGS_SQL)


def test_rows_that_differ_in_padding_stay_apart(spark, tables):
    landing, out = scratch("landing"), scratch("credits")
    row = lambda employee, load=1: ("LOADS BOOKED", load, CUT, employee, 1, None, None, None, None, None, None, False)
    land = lambda rows, name: land_file(spark.createDataFrame(rows, tables.shipment_activity.schema), landing, name)
    land([row("ann"), row("ann"), row("bob", None)], "f1")
    finish(sc.start_activity_files(spark, landing + "/*", out))
    land([row(" ann "), row("ann"), row("bob", None)], "f2")
    finish(sc.start_activity_files(spark, landing + "/*", out))
    assert [r.employee for r in sc.read_credit_table(spark, out).collect()] == ["ann", "ann"]
    assert [r.reason for r in spark.read.parquet(f"{out}/quarantine").collect()] == ["loadnum missing"]
