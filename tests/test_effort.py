import numpy as np
import pytest
from pyspark.sql import functions as F

from haulcheck.plans.effort import customer_effort
from haulcheck.sources.tables import Tables


def solved(rows, penalty=10.0):
    """Customer factors by solving the normal equations in one piece."""
    keys = [sorted({r[i] for r in rows}, key=repr) for i in range(3)]
    start = np.cumsum([0] + [len(k) for k in keys])
    at = [{k: start[i] + j for j, k in enumerate(keys[i])} for i in range(3)]
    x = np.zeros((len(rows), start[3]))
    for n, r in enumerate(rows):
        x[n, [at[i][r[i]] for i in range(3)]] = 1
    weights = np.where(np.arange(start[3]) < start[1], 0, penalty)
    effects = np.linalg.solve(x.T @ x + np.diag(weights), x.T @ np.log([r[3] for r in rows]))
    return {k: float(np.exp(effects[i])) for k, i in at[2].items()}


def test_effort_equals_the_exact_solution(spark, odd_dir):
    t = Tables(spark, odd_dir)
    rows = [((r.activity, r.moderollup), r.employee, r.customerid, float(r.activitycycletimeduration))
            for r in t.shipment_activity.where("not isautomated and customerid is not null and activitycycletimeduration > 0").collect()]
    got = customer_effort(t).collect()
    want = solved(rows)
    assert {r.customerid: r.effort for r in got} == pytest.approx(want, rel=1e-3)
    assert sum(r.credits for r in got) == len(rows) and sum(r.hrs for r in got) == pytest.approx(sum(r[3] for r in rows) / 60)
    # Longer tasks all round are no customer's doing.
    longer = t.shipment_activity.withColumn("activitycycletimeduration", (F.col("activitycycletimeduration") * 8).cast("decimal(18,4)"))
    assert {r.customerid: r.effort for r in customer_effort(t.with_frames(shipment_activity=longer)).collect()} == pytest.approx(
        want, rel=1e-3)


def test_no_credits(spark, odd_dir):
    t = Tables(spark, odd_dir)
    assert customer_effort(t.with_frames(shipment_activity=t.shipment_activity.where("false"))).collect() == []
