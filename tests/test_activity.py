import datetime as dt
from decimal import Decimal

import pytest

from haulcheck.plans import activity
from haulcheck.sources.schemas import SCHEMAS
from haulcheck.sources.tables import Tables

from .conftest import assert_same_rows, duck_rows, rows_of

CASES = [
    ("employee_work_sessions", activity.EMPLOYEE_WORK_SESSIONS_SQL),
    ("overcredited_employee_days", activity.OVERCREDITED_EMPLOYEE_DAYS_SQL),
    ("automation_share_by_branch_month", activity.AUTOMATION_SHARE_BY_BRANCH_MONTH_SQL),
    ("weekly_manual_hours", activity.WEEKLY_MANUAL_HOURS_SQL),
    ("actor_share_of_credits", activity.ACTOR_SHARE_OF_CREDITS_SQL),
    ("credits_out_of_scope", activity.CREDITS_OUT_OF_SCOPE_SQL),
    ("credit_minute_duplicates", activity.CREDIT_MINUTE_DUPLICATES_SQL),
    ("load_timeline", activity.LOAD_TIMELINE_SQL),
    ("employee_day_activity_pivot", activity.EMPLOYEE_DAY_ACTIVITY_PIVOT_SQL),
    ("top_customers_manual_hours", activity.TOP_CUSTOMERS_MANUAL_HOURS_SQL),
    ("repeated_credit_rows", activity.REPEATED_CREDIT_ROWS_SQL),
    ("credits_outside_dimension", activity.CREDITS_OUTSIDE_DIMENSION_SQL),
    ("credit_prior_audit_change", activity.CREDIT_PRIOR_AUDIT_CHANGE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_matches_sql(spark, sf001, duck_sf001, name, sql):
    assert_same_rows(getattr(activity, name)(Tables(spark, sf001)), duck_sf001, sql)


@pytest.mark.parametrize("name,sql", CASES)
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name, sql):
    assert_same_rows(getattr(activity, name)(Tables(spark, odd_dir)), duck_odd, sql)


def test_approx_distinct_loads_within_tolerance(spark, sf001, duck_sf001):
    got = {(r[0], r[1]): r[2] for r in rows_of(activity.approx_daily_distinct_loads(Tables(spark, sf001)))}
    want = {(r[0], r[1]): r[2] for r in duck_rows(
        duck_sf001, "SELECT employeebranchid, CAST(activitydatetime AS DATE), count(DISTINCT loadnum) "
                    "FROM shipment_activity GROUP BY 1, 2")}
    assert got.keys() == want.keys()
    good = sum(1 for k, v in want.items() if (v == 0 and got[k] == 0) or (v and abs(got[k] - v) <= 0.05 * v))
    assert good >= 0.95 * len(want)


def test_approx_quantiles_rank_error(spark, sf001, duck_sf001):
    got = rows_of(activity.approx_duration_quantiles(Tables(spark, sf001)))
    for act, mode, n, p50, p95 in got:
        vals = [float(v[0]) for v in duck_sf001.execute(
            "SELECT activitycycletimeduration FROM shipment_activity WHERE activitycycletimeduration IS NOT NULL "
            "AND activity IS NOT DISTINCT FROM ? AND moderollup IS NOT DISTINCT FROM ? ORDER BY 1",
            [act, mode]).fetchall()]
        assert n == len(vals)
        for q, v in ((0.5, p50), (0.95, p95)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def _ts(s):
    return dt.datetime.fromisoformat(s)


def _credit(emp, ts, minutes="10", load=1, activity_name="SHIPMENT CHARGES"):
    return (activity_name, load, _ts(ts), emp, 1, Decimal(minutes), "TL", 1, 1, "r", None, False)


def test_sessions_break_only_beyond_gap(spark):
    rows = [_credit("ANN", "2021-02-01 10:00:00"), _credit("ANN", "2021-02-01 10:30:00"),
            _credit("ANN", "2021-02-01 11:00:00.000001"), _credit("ANN", "2021-02-01 11:00:00.000001"),
            _credit("BOB", "2021-02-01 10:29:59")]
    t = Tables(spark, None, shipment_activity=spark.createDataFrame(rows, SCHEMAS["shipment_activity"]))
    got = sorted((r.employee, r.session_start.isoformat(sep=" "), r.tasks)
                 for r in activity.employee_work_sessions(t).collect())
    assert got == [("ANN", "2021-02-01 10:00:00", 2), ("ANN", "2021-02-01 11:00:00.000001", 1),
                   ("BOB", "2021-02-01 10:29:59", 1)]


def test_prior_change_is_latest_at_or_before(spark):
    credits = [_credit(" ann ", "2021-02-03 10:00:00", activity_name="LOADS BOOKED"),
               _credit("ANN", "2021-02-01 00:00:00", activity_name="LOADS BOOKED"),
               _credit("BOB", "2021-02-03 10:00:00", activity_name="LOADS BOOKED")]
    audit = [(1, 2, 10, 5, 9, 42, 480, "Status", None, "x", "ann", _ts("2021-01-20 10:00:00")),
             (1, 2, 10, 5, 9, 42, 479, "Status", None, "x", "ANN", _ts("2021-02-03 10:00:00")),
             (1, 2, 10, 5, 9, 42, 478, "Status", None, "x", "Ann", _ts("2021-02-03 10:00:00")),
             (1, 2, 10, 5, 9, 42, 1, "Status", None, "x", "ANN", _ts("2021-02-03 10:00:01"))]
    t = Tables(spark, None, shipment_activity=spark.createDataFrame(credits, SCHEMAS["shipment_activity"]),
               order_audit=spark.createDataFrame(audit, SCHEMAS["order_audit"]))
    got = sorted((r.employee, r.prior_source, r.gap_seconds)
                 for r in activity.credit_prior_audit_change(t).collect())
    assert got == [(" ann ", 478, 0), ("ANN", 480, 1000800), ("BOB", None, None)]
