import datetime as dt
from decimal import Decimal

import pytest

from haulcheck.plans import bookings
from haulcheck.sources.schemas import SCHEMAS
from haulcheck.sources.tables import Tables

from .conftest import assert_same_rows

CASES = [
    ("load_level_bookings", bookings.LOAD_LEVEL_BOOKINGS_SQL),
    ("order_level_bookings", bookings.ORDER_LEVEL_BOOKINGS_SQL),
    ("audit_bookings", bookings.AUDIT_BOOKINGS_SQL),
    ("table_bookings", bookings.TABLE_BOOKINGS_SQL),
    ("booking_milestones", bookings.BOOKING_MILESTONES_SQL),
    ("resolve_placeholder_bookers", bookings.RESOLVE_PLACEHOLDER_BOOKERS_SQL),
    ("reconcile_booking_feeds", bookings.RECONCILE_BOOKING_FEEDS_SQL),
    ("bounce_rate_by_rep", bookings.BOUNCE_RATE_BY_REP_SQL),
    ("booking_credit_report", bookings.BOOKING_CREDIT_REPORT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_matches_sql(spark, sf001, duck_sf001, name, sql):
    assert_same_rows(getattr(bookings, name)(Tables(spark, sf001)), duck_sf001, sql)


@pytest.mark.parametrize("name,sql", CASES)
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name, sql):
    assert_same_rows(getattr(bookings, name)(Tables(spark, odd_dir)), duck_odd, sql)


def _ts(s):
    return dt.datetime.fromisoformat(s)


def _booking(load, actor, ts, source, entity=2):
    app, action = (5, 9) if entity == 2 else (3, 16)
    return (load, entity, 10, app, action, 42, source, "Status", None, " booked ", actor, _ts(ts))


def _tables(spark, audit, loads=(1,), orders=()):
    return Tables(
        spark, None,
        order_audit=spark.createDataFrame(audit, SCHEMAS["order_audit"]),
        load_list=spark.createDataFrame([(n, None) for n in loads], SCHEMAS["load_list"]),
        order_list=spark.createDataFrame(list(orders), SCHEMAS["order_list"]),
    )


def test_manual_row_survives_only_when_first(spark):
    t = _tables(spark, [_booking(1, "ann", "2021-03-02 10:00:05", 479),
                        _booking(1, "ann", "2021-03-02 10:00:40", 480),
                        _booking(1, "bob", "2021-03-02 10:00:05", 480),
                        _booking(1, "bob", "2021-03-02 10:00:40", 479)])
    rows = bookings.audit_bookings(t).collect()
    assert [(r.employee, r.activitydatetime) for r in rows] == [("ann", _ts("2021-03-02 10:00:05"))]


def test_minute_boundary_and_clock_change(spark):
    t = _tables(spark, [_booking(1, "ann", "2021-03-02 10:00:59", 479),
                        _booking(1, "ann", "2021-03-02 10:01:00", 479),
                        _booking(1, "ann", "2021-03-14 02:30:10", 479),
                        _booking(1, "ann", "2021-03-14 03:30:10", 479)])
    assert bookings.audit_bookings(t).count() == 4


def test_load_and_order_level_merge(spark):
    t = _tables(spark, [_booking(1, "ann", "2021-03-02 10:00:05", 479),
                        _booking(70, "ann", "2021-03-02 10:00:05", 479, entity=1),
                        _booking(71, "ann", "2021-03-02 10:00:06", 479, entity=1)],
                orders=[(70, 1), (71, 1)])
    assert bookings.audit_bookings(t).count() == 2


def test_booking_credits_by_what_the_log_says(spark):
    audit = [_booking(1, " Ann", "2021-03-02 10:00:05", 479), _booking(2, "ann", "2021-03-02 11:00:05", 480),
             _booking(70, "ann", "2021-03-02 10:00:30", 480, entity=1)]  # also backs load 1; the manual booking decides
    credit = lambda load, at, minutes: ("LOADS BOOKED", load, _ts(at), "ANN", 1, Decimal(minutes), "TL", 1, None, None, None, False)
    credits = [credit(1, "2021-03-02 10:00:59", 60), credit(1, "2021-03-02 10:00:59", 60), credit(2, "2021-03-02 11:00:00", 120),
               credit(1, "2021-03-02 10:01:00", 180), credit(None, "2021-03-02 10:00:00", 240)]
    branch = [(1, "B1", "Branch", None, None, None, None, 62, "west ")]
    t = _tables(spark, audit, loads=(9,), orders=[(70, 1)]).with_frames(
        shipment_activity=spark.createDataFrame(credits, SCHEMAS["shipment_activity"]),
        dim_branch=spark.createDataFrame(branch, SCHEMAS["dim_branch"]))
    [row] = bookings.booking_credit_report(t).collect()
    assert (row.branchregion, row.loads, row.ct, row.hrs) == ("WEST", 2, 5, 11.0)
    assert (row.new_logic_hrs, row.unbacked_hrs, row.new_isautomated) == (2.0, 7.0, 1)
