import datetime as dt

import pytest

from haulcheck.plans import audit, history, quality, scope
from haulcheck.sources.schemas import SCHEMAS, TABLES
from haulcheck.sources.tables import Tables

from .conftest import assert_same_rows, rows_of

CASES = [
    (history, "conform_employee_history", history.CONFORM_EMPLOYEE_HISTORY_SQL),
    (history, "employee_branch_on_date", history.EMPLOYEE_BRANCH_ON_DATE_SQL),
    (audit, "latest_field_values", audit.LATEST_FIELD_VALUES_SQL),
    (audit, "upload_burst_actors", audit.UPLOAD_BURST_ACTORS_SQL),
    (scope, "refresh_load_list", scope.REFRESH_LOAD_LIST_SQL),
]


@pytest.mark.parametrize("mod,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, sf001, duck_sf001, mod, name, sql):
    assert_same_rows(getattr(mod, name)(Tables(spark, sf001)), duck_sf001, sql)


@pytest.mark.parametrize("mod,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, mod, name, sql):
    assert_same_rows(getattr(mod, name)(Tables(spark, odd_dir)), duck_odd, sql)


def _brute_force_groups(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for o, ld in pairs:
        a, b = find(("o", o)), find(("l", ld))
        if a != b:
            parent[a] = b
    comps = {}
    for o, ld in pairs:
        comps.setdefault(find(("l", ld)), set()).update({("o", o), ("l", ld)})
    out = {}
    for members in comps.values():
        loads = [m[1] for m in members if m[0] == "l"]
        orders = [m for m in members if m[0] == "o"]
        for ld in loads:
            out[ld] = (min(loads), len(loads), len(orders))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_order_load_groups_match_union_find(spark, duck_sf001, folder):
    import os

    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = {r.loadnum: (r.group_id, r.group_loads, r.group_orders)
           for r in scope.order_load_groups(Tables(spark, path)).collect()}
    pairs = duck_sf001.execute(
        f"SELECT ordernum, loadnum FROM read_parquet('{path}/order_list.parquet')").fetchall()
    assert got == _brute_force_groups(pairs)


def test_order_load_groups_long_chain(spark):
    # A chain o0-l0-o1-l1-... needs several label rounds; order and load ids overlap on purpose.
    pairs = [(i, i) for i in range(40)] + [(i + 1, i) for i in range(39)]
    t = Tables(spark, None, order_list=spark.createDataFrame(pairs, SCHEMAS["order_list"]))
    got = {r.loadnum: (r.group_id, r.group_loads, r.group_orders) for r in scope.order_load_groups(t).collect()}
    assert got == _brute_force_groups(pairs)


def test_heavy_actor_sketch_guarantees(spark, sf001, duck_sf001):
    got = {r.actor: r.est_changes for r in audit.heavy_actor_sketch(Tables(spark, sf001)).collect()}
    exact = dict(duck_sf001.execute(
        "SELECT upper(trim(enteredbypartycode)), count(*) FROM order_audit "
        "WHERE enteredbypartycode IS NOT NULL GROUP BY 1").fetchall())
    n = sum(exact.values())
    assert len(got) <= 50
    for actor, c in exact.items():
        if c > n / 50:
            assert actor in got
        if c < n / 100:
            assert actor not in got
    for actor, est in got.items():
        assert abs(est - exact[actor]) <= 0.001 * n


def test_heavy_hitters_with_a_small_sketch(spark):
    # Many partitions and few tracked items: a hot actor still surfaces with a bounded error.
    rows = [("HOT",)] * 3000 + [(f"a{i}",) for i in range(3000)]
    df = spark.createDataFrame(rows, "enteredbypartycode string").repartition(7)
    from haulcheck.operators.sketches import heavy_hitters

    got = {r.item: r.est for r in heavy_hitters(df, "enteredbypartycode", 10, tracked=40).collect()}
    assert set(got) == {"HOT"} and 3000 <= got["HOT"] <= 3000 + 5 * 6000 / 40


def test_null_profile_matches_counts(spark, odd_dir, duck_odd):
    got = {(r.table_name, r.column_name): (r.rows, r.nulls, r.distinct_values, r.repeated_rows)
           for r in quality.null_profile(Tables(spark, odd_dir)).collect()}
    for table in TABLES:
        rows, distinct_rows = duck_odd.execute(
            f"SELECT count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) FROM {table}").fetchone()
        for col in SCHEMAS[table].names:
            nulls, distinct = duck_odd.execute(
                f"SELECT count(*) - count({col}), count(DISTINCT {col}) FROM {table}").fetchone()
            assert got[(table, col)] == (rows, nulls, distinct, rows - distinct_rows), (table, col)


def test_profile_counts_each_column_alone(spark):
    # Distinct counts of many columns in one aggregate would copy every whole row once per column.
    rows = [(1, None), (1, None), (2, "a"), (None, "a "), (None, "a ")]
    tables = {"t": spark.createDataFrame(rows, "x long, y string"), "none": spark.createDataFrame([], "x double")}
    got = quality.profile(tables)
    assert "Expand" not in got._jdf.queryExecution().optimizedPlan().toString()
    assert rows_of(got) == [("none", "x", 0, 0, 0, 0), ("t", "x", 5, 2, 2, 2), ("t", "y", 5, 2, 2, 2)]


def test_history_overlap_flags(spark):
    ts = dt.datetime.fromisoformat
    rows = [(" ann ", "B1", ts("2021-01-01 00:00:00"), ts("2021-02-01 00:00:00")),
            ("ANN", "B2", ts("2021-02-01 00:00:00"), None),
            ("bob", "B1", ts("2021-01-01 00:00:00"), ts("2021-01-31 00:00:00")),
            ("BOB", "B2", ts("2021-02-01 00:00:00"), None)]
    t = Tables(spark, None, employee_log=spark.createDataFrame(rows, SCHEMAS["employee_log"]))
    got = sorted((r.empcode, r.branchcode, r.open_end, r.overlaps)
                 for r in history.conform_employee_history(t).collect())
    assert got == [("ANN", "B1", False, True), ("ANN", "B2", True, True),
                   ("BOB", "B1", False, False), ("BOB", "B2", True, False)]
    # Open-ended rows never match a day; the closed row covers noon of Jan 31 only.
    assert rows_of(history.employee_branch_on_date(t, "2021-01-30", "2021-02-01")) == [
        (" ann ", dt.date(2021, 1, 30), "B1", 1), (" ann ", dt.date(2021, 1, 31), "B1", 1),
        ("bob", dt.date(2021, 1, 30), "B1", 1)]
