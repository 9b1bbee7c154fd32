import csv
import datetime as dt
import glob
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from haulcheck.plans import booking_table, ingest, publishing
from haulcheck.sources.schemas import SCHEMAS
from haulcheck.sources.tables import Tables

from .conftest import assert_same_rows, rows_of

INGEST_CASES = [
    ("ingest_shipment_activity", ingest.INGEST_SHIPMENT_ACTIVITY_SQL),
    ("ingest_order_audit", ingest.INGEST_ORDER_AUDIT_SQL),
    ("ingest_column_audit", ingest.INGEST_COLUMN_AUDIT_SQL),
    ("ingest_problem_log", ingest.INGEST_PROBLEM_LOG_SQL),
]


def scratch(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"haulcheck-{prefix}-")


@pytest.mark.parametrize("name,sql", INGEST_CASES)
def test_ingest_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name, sql):
    out = os.path.join(scratch(name), "out")
    assert_same_rows(getattr(ingest, name)(Tables(spark, odd_dir), out), duck_odd, sql)


def test_credit_validation_and_quarantine(spark):
    ts = dt.datetime(2021, 1, 5, 8, 0, 0)
    good = ("SHIPMENT CHARGES", 1, ts, " ann ", 1, Decimal("2.5"), "TL", 7, 3, "rep", None, False)
    rows = [
        good, good,  # an exact repeat is kept once
        ("SHIPMENT CHARGES", 1, ts, "ann", 1, Decimal("2.5"), "TL", 7, 3, "rep", None, False),
        (None, 2, ts, "bob", 1, Decimal("1"), None, None, None, None, None, None),
        ("X", None, ts, "bob", 0, Decimal("-1"), None, None, None, None, None, None),
        ("X", 3, None, None, None, None, None, None, None, None, None, None),
    ]
    raw = spark.createDataFrame(rows, SCHEMAS["shipment_activity"])
    clean = rows_of(ingest.clean_shipment_activity(raw).select("employee", "activitydate"))
    # The padded and unpadded rows differ as raw rows, so both stay; each is trimmed.
    assert clean == [("ann", dt.date(2021, 1, 5)), ("ann", dt.date(2021, 1, 5))]
    reasons = sorted(r.reason for r in ingest.shipment_activity_rejects(raw).collect())
    assert reasons == [
        "activity missing",
        "activitydatetime missing,employee missing,activitycount not positive",
        "loadnum missing,activitycount not positive,negative duration",
    ]


def test_column_audit_keys_never_fail(spark):
    rows = [(" 42 ", "LOADBOOKS", "CARRIERPRONUMBER", "P1", " ann ", dt.datetime(2021, 1, 1), " u "),
            ("0x2A", "LOADBOOKS", "CARRIERPRONUMBER", "P2", "ann", dt.datetime(2021, 1, 1), "U"),
            ("", "LOADBOOKS", "CARRIERPRONUMBER", None, "ann", dt.datetime(2021, 1, 1), "U"),
            ("99999999999999999999", "LOADBOOKS", "CARRIERPRONUMBER", "P3", "ann", dt.datetime(2021, 1, 1), "U"),
            ("7", "LOADBOOKS", "OTHER", "P4", "ann", dt.datetime(2021, 1, 1), "U")]
    raw = spark.createDataFrame(rows, SCHEMAS["column_audit"])
    assert rows_of(ingest.clean_column_audit(raw)) == [(42, "P1", "ANN", "U", dt.datetime(2021, 1, 1))]
    assert ingest.column_audit_rejects(raw).count() == 3


def test_ingested_table_is_partitioned_by_date(spark, sf001):
    out = os.path.join(scratch("ingest"), "out")
    ingest.ingest_order_audit(Tables(spark, sf001), out)
    folders = os.listdir(os.path.join(out, "clean"))
    assert any(f.startswith("changedate=") for f in folders)
    assert os.path.isdir(os.path.join(out, "quarantine"))


# ---------------------------------------------------------------- booking table merge

def _bookings(spark, sf001):
    return Tables(spark, sf001).load_books


def test_merge_matches_sql(spark, sf001, duck_sf001):
    merged = booking_table.merge_bookings(None, _bookings(spark, sf001))
    assert_same_rows(merged, duck_sf001, booking_table.UPSERT_LOAD_BOOKS_SQL)


def test_merge_is_idempotent_and_order_free(spark, sf001):
    batch = _bookings(spark, sf001)
    once = rows_of(booking_table.merge_bookings(None, batch))
    # Any split works; this one puts later versions in the first batch.
    late = batch.where(F.col("updateddate") >= F.lit(dt.datetime(2021, 3, 1)))
    early = batch.where(~(F.col("updateddate") >= F.lit(dt.datetime(2021, 3, 1))) | F.col("updateddate").isNull())
    a_then_b = booking_table.merge_bookings(booking_table.merge_bookings(None, late), early)
    b_then_a = booking_table.merge_bookings(booking_table.merge_bookings(None, early), late)
    twice = booking_table.merge_bookings(booking_table.merge_bookings(None, batch), batch)
    assert rows_of(a_then_b) == once
    assert rows_of(b_then_a) == once
    assert rows_of(twice) == once


def test_upsert_keeps_current_bookings_and_rejects(spark):
    schema = SCHEMAS["load_books"]
    t1, t2 = dt.datetime(2021, 1, 1), dt.datetime(2021, 2, 1)
    batch1 = spark.createDataFrame([(1, t1, "A", False, None, None, None, None, None, t1, t1),
                                    (None, t1, "X", False, None, None, None, None, None, t2, t2)], schema)
    batch2 = spark.createDataFrame([(1, t2, "B", True, None, None, None, None, None, None, t2),
                                    (2, t2, "C", False, None, None, None, None, None, t2, t2)], schema)
    root = scratch("upsert")
    first = booking_table.upsert_load_books(batch1, root, parts=4)
    assert [(r.loadnum, r.bookedby) for r in first.collect()] == [(1, "A")]
    for batch in (batch2, batch1):
        table = booking_table.upsert_load_books(batch, root, parts=4)
        # A null updateddate is the oldest, so load 1 keeps version A.
        assert sorted((r.loadnum, r.bookedby) for r in table.collect()) == [(1, "A"), (2, "C")]
        assert [r.bookedby for r in spark.read.parquet(f"{root}/rejected").collect()] == ["X"]


# ---------------------------------------------------------------- publishing

def test_export_files_match_returned_rows(spark, sf001, duck_sf001):
    out = os.path.join(scratch("export"), "out")
    rows = publishing.export_report_files(Tables(spark, sf001), out)
    assert_same_rows(rows, duck_sf001, publishing.EXPORT_REPORT_FILES_SQL)
    parsed = []
    for path in glob.glob(os.path.join(out, "report=*", "branchregion=*", "*.csv")):
        parts = path.split(os.sep)
        report = parts[-3].split("=", 1)[1]
        region = parts[-2].split("=", 1)[1]
        with open(path, newline="", encoding="utf-8") as fh:
            for rec in csv.DictReader(fh):
                for c in publishing.HOUR_COLUMNS:
                    if rec[c]:  # an empty field is a null
                        assert len(rec[c].split(".")[1]) >= 6
                parsed.append((report, None if region == "__HIVE_DEFAULT_PARTITION__" else region,
                               rec["employee"] or None, float(rec["hrs"]) if rec["hrs"] else None))
    want = [(r.report, r.branchregion, r.employee, r.hrs) for r in rows.collect()]

    def order(r):
        return tuple((x is None, str(x)) for x in r[:3]) + ((r[3] is None, r[3] or 0.0),)

    assert len(parsed) == len(want)
    for got, exp in zip(sorted(parsed, key=order), sorted(want, key=order)):
        assert got[:3] == exp[:3]
        assert (got[3] is None and exp[3] is None) or abs(got[3] - exp[3]) < 1e-6


def test_export_rerun_replaces_its_folders(spark, sf001):
    out = os.path.join(scratch("export"), "out")
    t = Tables(spark, sf001)
    publishing.export_report_files(t, out)
    first = sorted(glob.glob(os.path.join(out, "report=*", "branchregion=*", "*.csv")))
    publishing.export_report_files(t, out)
    second = sorted(glob.glob(os.path.join(out, "report=*", "branchregion=*", "*.csv")))
    assert len(first) == len(second) and set(first).isdisjoint(second)


def test_export_separates_blank_regions_and_drops_vanished_ones(spark, sf001, monkeypatch):
    out = os.path.join(scratch("export"), "out")
    t = Tables(spark, sf001)
    known = publishing.correction_reports(t)
    report, schema = known.limit(3).collect(), known.schema
    regions = ["", None, "WEST"]
    frame = lambda rows: spark.createDataFrame(
        [tuple({**r.asDict(), "report": "charges", "branchregion": region}.values()) for r, region in rows],
        schema)
    folders = lambda: sorted(p.split("branchregion=")[1] for p in glob.glob(os.path.join(out, "report=*", "branchregion=*")))
    monkeypatch.setattr(publishing, "correction_reports", lambda *a: frame(list(zip(report, regions))))
    assert sorted(str(r.branchregion) for r in publishing.export_report_files(t, out).collect()) == ["", "None", "WEST"]
    assert folders() == ["(blank)", "WEST", "__HIVE_DEFAULT_PARTITION__"]
    monkeypatch.setattr(publishing, "correction_reports", lambda *a: frame([(report[0], "WEST")]))
    publishing.export_report_files(t, out)
    assert folders() == ["WEST"]


def test_month_starts():
    assert publishing.month_starts("2020-11", "2021-02") == [
        dt.date(2020, 11, 1), dt.date(2020, 12, 1), dt.date(2021, 1, 1), dt.date(2021, 2, 1)]
