import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest

from haulcheck.plans import automation_model, forecast
from haulcheck.sources.schemas import SCHEMAS
from haulcheck.sources.tables import Tables


def _credit(activity, load, ts, emp, minutes, branch, auto):
    return (activity, load, ts, emp, 1, Decimal(str(minutes)), "TL", branch, 1, "rep", None, auto)


@pytest.fixture(scope="module")
def history(spark):
    """Two branches; branch 2 has a month without manual credits, and automated and
    unflagged credits that must not count."""
    rows = []
    monthly = {(1, "CHECK CALLS"): [60, 120, 180, 240, 300], (2, "CHECK CALLS"): [600, 0, 300, 900, 30]}
    months = [dt.datetime(2021, m, 10, 9, 0) for m in range(1, 6)]
    for (branch, activity), minutes in monthly.items():
        for ts, m in zip(months, minutes):
            if m:
                rows.append(_credit(activity, 1, ts, "ann", m / 2, branch, False))
                rows.append(_credit(activity, 2, ts, "ann", m / 2, branch, False))
            rows.append(_credit(activity, 3, ts, "bot", 999, branch, True))
            rows.append(_credit(activity, 4, ts, "bob", 999, branch, None))
    credits = spark.createDataFrame(rows, SCHEMAS["shipment_activity"])
    branches = spark.createDataFrame(
        [(1, "B1", "Branch one", None, "IL", "US", "60601", 62, "C"),
         (2, "B2", "Branch two", None, "TX", "US", "75001", 62, "S")], SCHEMAS["dim_branch"])
    return Tables(spark, None, shipment_activity=credits, dim_branch=branches), monthly


def test_forecast_average_matches_brute_force(history):
    t, monthly = history
    got = {(r.branchid, r.activity): r for r in forecast.manual_hours_forecast(t).collect()}
    for key, minutes in monthly.items():
        hours = [m / 60 for m in minutes]
        assert got[key].month == dt.date(2021, 6, 1)
        assert got[key].forecast_hrs == pytest.approx(sum(hours[-3:]) / 3)
        assert got[key].months == 3


def test_forecast_trend_matches_least_squares(history):
    t, monthly = history
    got = {(r.branchid, r.activity): r for r in forecast.manual_hours_forecast(t, 4, method="trend").collect()}
    for key, minutes in monthly.items():
        hours = np.array([m / 60 for m in minutes][-4:])
        x = np.arange(-3, 1)
        slope, intercept = np.polyfit(x, hours, 1)
        assert got[key].forecast_hrs == pytest.approx(max(intercept + slope, 0.0))
        assert got[key].trend_hrs_per_month == pytest.approx(slope)


def test_forecast_error_holds_out_the_month(history):
    t, monthly = history
    err = {(r.branchid, r.activity): r for r in forecast.forecast_error(t, dt.date(2021, 5, 1)).collect()}
    for key, minutes in monthly.items():
        hours = [m / 60 for m in minutes]
        assert err[key].actual_hrs == pytest.approx(hours[4])
        assert err[key].forecast_hrs == pytest.approx(sum(hours[1:4]) / 3)


def test_classifier_learns_bursts_and_scores_missing_flags(spark):
    # Made-up credits: a bulk tool writes bursts of ten credits in one second, people one at a time.
    rnd = random.Random(3)
    rows = []
    base = dt.datetime(2021, 1, 4, 8, 0, 0)
    for i in range(60):
        ts = base + dt.timedelta(minutes=7 * i)
        for k in range(10):
            rows.append(_credit("CHECK CALLS", 1000 + i * 10 + k, ts, "TOOL", 0.1, 1, None if i % 12 == 0 else True))
        human_ts = base + dt.timedelta(minutes=7 * i + 3, seconds=rnd.randint(0, 59), microseconds=123)
        rows.append(_credit("CHECK CALLS", 5000 + i, human_ts, "ann", rnd.uniform(1, 9), 1,
                            None if i % 12 == 0 else False))
    credits = spark.createDataFrame(rows, SCHEMAS["shipment_activity"])
    audit = spark.createDataFrame(
        [(1000, 2, 10, 5, 9, 42, 480, "Status", None, "BOOKED", "TOOL", base)], SCHEMAS["order_audit"])
    t = Tables(spark, None, shipment_activity=credits, order_audit=audit)
    quality = automation_model.holdout_quality(t, test_share=0.3, seed=11)
    assert quality["auc"] > 0.95
    assert quality["accuracy"] >= quality["majority_accuracy"]
    scored = automation_model.automated_credit_classifier(t).collect()
    assert len(scored) == 55  # every credit with a missing flag, none other
    for r in scored:
        assert 0.0 <= r.p_automated <= 1.0
        assert r.predicted == (r.employee == "TOOL")


def test_classifier_computes_its_features_once(spark, sf001):
    # Indexing, fitting and scoring share stored features; none of them goes back to the credits.
    files = automation_model.automated_credit_classifier(Tables(spark, sf001)).inputFiles()
    assert files and all("/credit-features-" in f for f in files)
