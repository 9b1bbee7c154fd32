"""Tables kept current from feeds: any order, split and repetition of the deliveries."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from haulcheck.plans import booking_history as bh
from haulcheck.plans import credit_table as ct
from haulcheck.sources import partitions
from haulcheck.sources.schemas import SCHEMAS
from haulcheck.sources.tables import Tables

from .conftest import assert_same_rows, duck_for


def at(minute):
    return dt.datetime(2021, 3, 1, 8) + dt.timedelta(minutes=minute)


def new_dir():
    return tempfile.mkdtemp(prefix="haulcheck-feed-")


def delivery(credit, version, operation, arrived, count=1, load=7):
    gone = operation == "D"
    return (credit, version, operation, None if gone else "LOADS BOOKED", None if gone else load, None if gone else at(0),
            None if gone else "ANN", None if gone else count, None, None if gone else 1, None if gone else False,
            at(version), at(arrived))


DELIVERIES = [
    delivery(1, 1, "I", 1), delivery(1, 2, "U", 2, count=5), delivery(1, 2, "U", 9, count=5),
    delivery(2, 1, "I", 1), delivery(2, 3, "D", 3), delivery(2, 2, "U", 8),  # the change arrives after the withdrawal
    delivery(3, 1, "I", 1), delivery(4, 1, "I", 1),  # two credits equal in all but the identifier
    delivery(5, 1, "I", 1, load=4), delivery(5, 2, "U", 2, load=None),  # a value that was removed
]


def test_late_and_repeated_deliveries_of_credits(spark):
    frame = lambda rows: spark.createDataFrame(rows, SCHEMAS["credit_feed"])
    for order in ([0, 1, 2], [2, 1, 1, 0]):
        path = new_dir()
        parts = [DELIVERIES[0::3], DELIVERIES[1::3], DELIVERIES[2::3]]
        for i in order:
            live = ct.merge_credit_feed(frame(parts[i]), path, parts=4)
        got = {r.creditid: (r.version, r.activitycount, r.loadnum) for r in live.collect()}
        assert got == {1: (2, 5, 7), 3: (1, 1, 7), 4: (1, 1, 7), 5: (2, 1, None)}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_credits_merged_by_arrival_equal_one_run(spark, request, folder):
    folder = request.getfixturevalue(folder)
    feed, path = Tables(spark, folder).credit_feed, new_dir()
    late = F.dayofmonth("arrivedat") % 2 == 0
    ct.merge_credit_feed(feed.where(late), path)
    live = ct.merge_credit_feed(feed.where(~late), path)
    assert_same_rows(live, duck_for(folder), ct.LIVE_CREDITS_SQL)


def booking(version, by, bounced=False, day=1, load=1):
    return (load, version, at(version), dt.datetime(2021, 3, day), by, bounced, None, None)


VERSIONS = [booking(1, "ann"), booking(2, " ANN "), booking(4, "bob"), booking(7, "ann"), booking(8, "ann", None),
            booking(9, "ann", None), booking(1, None, load=2)]


def test_bookings_fold_into_intervals_in_any_order(spark):
    want = [(1, 1, "ANN", False, at(1), at(4), 2), (1, 2, "BOB", False, at(4), at(7), 1),
            (1, 3, "ANN", False, at(7), at(8), 1), (1, 4, "ANN", None, at(8), None, 2), (2, 1, None, False, at(1), None, 1)]
    for order in ([0, 1, 2], [2, 0, 0, 1]):
        path = new_dir()
        for i in order:
            history = bh.merge_booking_versions(
                spark.createDataFrame(VERSIONS[i::3] + VERSIONS[i:i + 1], SCHEMAS["booking_versions"]), path, parts=4)
        got = sorted(tuple(r) for r in history.select(
            "loadnum", "state", "bookedby", "bounced", "valid_from", "valid_to", "versions").collect())
        assert got == want
    then = bh.bookings_as_of(history, "2021-03-01 08:04:30").select("loadnum", "bookedby").collect()
    assert sorted(tuple(r) for r in then) == [(1, "BOB"), (2, None)]
    assert bh.bookings_as_of(history, "2021-03-01 08:00:00").count() == 0


def test_booking_history_matches_its_sql(spark, odd_dir, duck_odd):
    versions, path = Tables(spark, odd_dir).booking_versions, new_dir()
    bh.merge_booking_versions(versions.where("version % 2 = 1"), path)
    assert_same_rows(bh.merge_booking_versions(versions.where("version % 2 = 0"), path), duck_odd,
                     bh.BOOKING_STATE_HISTORY_SQL)


def test_a_stopped_replacement_is_completed(spark, monkeypatch):
    path = new_dir()
    rows = lambda lo, hi: spark.range(lo, hi).withColumn("day", (F.col("id") % 3).cast("int"))
    partitions.replace_partitions(rows(0, 9), path, "day", [0, 1, 2])
    carry_out = partitions._carry_out
    monkeypatch.setattr(partitions, "_carry_out", lambda *a: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        partitions.replace_partitions(rows(100, 101), path, "day", [1, 2])
    monkeypatch.setattr(partitions, "_carry_out", carry_out)
    ids = lambda: sorted(r.id for r in spark.read.parquet(path).collect())
    assert ids() == list(range(9))  # readers still see the old rows
    for _ in range(2):
        partitions.finish_replacements(spark, path)
        assert ids() == [0, 3, 6, 100]  # day 1 replaced, day 2 emptied, day 0 as it was
    partitions.replace_partitions(rows(200, 203).where("day = 2"), path, "day", [2])
    partitions.finish_replacements(spark, path)
    assert ids() == [0, 3, 6, 100, 200]  # nothing is carried out a second time
