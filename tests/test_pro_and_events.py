import datetime as dt

import pytest

from haulcheck.plans import events
from haulcheck.sources.schemas import SCHEMAS
from haulcheck.sources.tables import Tables


def _ts(s):
    return dt.datetime.fromisoformat(s)


def _event_tables(spark, closed, updates, offset=-6.0, extra_history=()):
    problems = [(1, 1, " r1 ", _ts("2021-02-01 09:00:00"), "x", closed and _ts(closed), "ANN", None)]
    log = [(1, 1, _ts(u), by) for u, by in updates]
    history = [("ANN", "B1", _ts("2020-01-01 00:00:00"), _ts("2030-01-01 00:00:00")), *extra_history]
    return Tables(
        spark, None,
        load_problems=spark.createDataFrame(problems, SCHEMAS["load_problems"]),
        load_problem_log=spark.createDataFrame(log, SCHEMAS["load_problem_log"]),
        load_list=spark.createDataFrame([(1, None)], SCHEMAS["load_list"]),
        employee_log=spark.createDataFrame(history, SCHEMAS["employee_log"]),
        dim_branch=spark.createDataFrame([(1, "B1", "Branch", None, "ZZ", "US", "Z1", 62, "east")],
                                         SCHEMAS["dim_branch"]),
        dim_zip=spark.createDataFrame([("Z1", "ZZ", offset)], SCHEMAS["dim_zip"]),
    )


def _flags(t):
    return sorted((r.entereddatetime.isoformat(sep=" "), r.flag)
                  for r in events.close_side_effect_flags(t).collect())


def test_thirty_second_rule_has_no_lower_bound(spark):
    close = "2021-02-01 10:00:00"
    assert _flags(_event_tables(spark, close, [("2021-02-01 10:00:29", "ann")]))[0][1] == 1
    assert _flags(_event_tables(spark, close, [("2021-02-01 10:00:30", "ann")]))[0][1] == 0
    assert _flags(_event_tables(spark, close, [("2021-01-31 10:00:00", " ann ")]))[0][1] == 1
    assert _flags(_event_tables(spark, close, [("2021-02-01 10:00:10", "bob")]))[0][1] == 0
    assert _flags(_event_tables(spark, None, [("2021-02-01 10:00:10", "ANN")]))[0][1] == 0


def test_latest_matching_update_wins(spark):
    t = _event_tables(spark, "2021-02-01 10:00:00",
                      [("2021-02-01 09:59:50", "ANN"), ("2021-02-01 10:00:10", "ANN")])
    assert _flags(t) == [("2021-02-01 09:59:50", 0), ("2021-02-01 10:00:10", 1)]


def test_second_boundaries_not_elapsed_time(spark):
    t = _event_tables(spark, "2021-02-01 10:00:00.900000", [("2021-02-01 10:00:30.100000", "ANN")])
    assert _flags(t)[0][1] == 0


def test_duplicated_winner_keeps_both_flags(spark):
    t = _event_tables(spark, "2021-02-01 10:00:00",
                      [("2021-02-01 10:00:10", "ANN"), ("2021-02-01 10:00:10", "ANN")])
    assert _flags(t) == [("2021-02-01 10:00:10", 0), ("2021-02-01 10:00:10", 1)]


@pytest.mark.parametrize("offset,hour", [(-4.0, 8), (-5.0, 9), (-6.0, 10), (-7.0, 11), (-8.0, 12),
                                         (-9.0, 13), (-10.0, 10), (None, 10)])
def test_close_shift_by_offset(spark, offset, hour):
    t = _event_tables(spark, "2021-02-01 10:00:00", [("2021-02-01 10:00:10", "ANN")], offset=offset)
    r = events.close_time_adjustment(t).collect()[0]
    assert r.adjusted_close.hour == hour


def test_shared_boundary_matches_two_branches(spark):
    extra = [("ANN", "B2", _ts("2021-02-01 10:00:00"), _ts("2030-01-01 00:00:00"))]
    t = _event_tables(spark, "2021-02-01 10:00:00", [], extra_history=extra)
    assert sorted(r.branchcode for r in events.close_time_adjustment(t).collect()) == ["B1", "B2"]


def test_state_fallback_offsets(spark):
    branches = [(1, "B1", "n", None, "NY", "US", "Z7", 62, "e"), (2, "B2", "n", None, "NY", "US", None, 62, "e"),
                (3, "B3", "n", None, "ZZ", "US", None, 62, "e"), (4, "B4", "n", None, "NY", "US", None, 10, "e")]
    t = Tables(spark, None,
               dim_branch=spark.createDataFrame(branches, SCHEMAS["dim_branch"]),
               dim_zip=spark.createDataFrame([("Z7", "NY", -7.0)], SCHEMAS["dim_zip"]))
    got = {r.branchcode: r.offset for r in events.conform_branch_timezones(t).collect()}
    assert got == {"B1": -7.0, "B2": -5.0, "B3": None}
