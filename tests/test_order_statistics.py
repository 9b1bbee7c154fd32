"""Exact ranks, the latency summary and uncredited changes on small rows worked out by hand."""

import datetime as dt
import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from haulcheck.functions.text import as_whole_number
from haulcheck.operators.quantiles import values_at_ranks
from haulcheck.plans import audit, bookings
from haulcheck.sources.schemas import SCHEMAS

from .conftest import assert_same_rows


def test_ranks_with_one_dominant_group_and_null_keys(spark):
    r = random.Random(2)
    groups = {"big": [r.gauss(0, 40) for _ in range(3000)], "one": [-2.5], None: [1.0, 1.0, 7.25]}
    rows = spark.createDataFrame([(k, v) for k, vs in groups.items() for v in vs], "k string, v double")
    got = {x.k: x for x in values_at_ranks(rows, ["k"], "v", {
        "low": F.lit(1), "mid": F.expr("(n * 50 + 99) div 100"), "high": F.col("n")}).collect()}
    for k, vs in groups.items():
        vs = sorted(vs)
        assert (got[k].n, got[k].low, got[k].mid, got[k].high) == (len(vs), vs[0], vs[(len(vs) + 1) // 2 - 1], vs[-1])


def test_booking_latency_by_hand(spark):
    at = lambda minute: dt.datetime(2021, 3, 1, 8) + dt.timedelta(minutes=minute)
    names = SCHEMAS["load_books"].fieldNames()
    row = lambda load, by, driver: tuple({"loadnum": load, "bookeddate": at(0), "bookedby": by, "driverinfodate": driver}.get(n) for n in names)
    rows = [row(1, "ann", at(10)), row(2, " ANN ", at(40)), row(2, " ANN ", at(40)), row(3, "Ann", at(13)), row(4, "ann", at(20)),
            row(5, None, at(5)), row(6, "bob", None)]
    t = SimpleNamespace(load_books=spark.createDataFrame(rows, SCHEMAS["load_books"]))
    got = {r.booker: tuple(r)[1:] for r in bookings.booking_to_driver_latency(t).collect()}
    assert got == {"ANN": (4, pytest.approx(20.75), 10, 40, 16.5), None: (1, 5, 5, 5, 5)}


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_uncredited_changes_match_sql(request, spark, data):
    from haulcheck.sources.tables import Tables

    folder, con = {"sf001": ("sf001", "duck_sf001"), "odd": ("odd_dir", "duck_odd")}[data]
    assert_same_rows(audit.uncredited_manual_changes(Tables(spark, request.getfixturevalue(folder))),
                     request.getfixturevalue(con), audit.UNCREDITED_MANUAL_CHANGES_SQL)


def test_a_key_with_a_line_break_is_no_number(spark):
    rows = spark.createDataFrame([("12\n",), (" 12 ",), ("-3",), ("1x",)], "k string")
    assert [r[0] for r in rows.select(as_whole_number("k")).collect()] == [None, 12, -3, None]
