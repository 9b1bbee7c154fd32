"""Publishing the correction reports: delimited files for spreadsheets and a monthly table.

``export_report_files`` writes the three correction reports as CSV, one folder
per report and branch region. ``backfill_monthly_reports`` runs the reports
for every month of a range into one month-partitioned table; it records each
finished month and, when run again, starts at the first month not recorded, so
a stopped backfill resumes without writing a month twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import config as C
from ..config import Period
from ..operators.report import REPORT_KEYS
from ..session import store
from ..sources.tables import Tables
from .charges import CHARGE_IMPORT_REPORT_SQL
from .events import EVENT_UPDATE_REPORT_SQL
from .labor import correction_reports
from .pro_numbers import PRO_NUMBER_REPORT_SQL

REPORT_COLUMNS = ["report", *REPORT_KEYS, "loads", "ct", "hrs", "new_logic_hrs", "flagtotal"]
HOUR_COLUMNS = ("hrs", "new_logic_hrs")
# Hours are printed with this many decimals in the delimited files.
HOUR_DECIMALS = 6
REPORTS = ("charges", "pro", "events")
# Folder of rows whose region is blank; Spark would put them with those that have none.
BLANK_REGION = "(blank)"


def export_report_files(t: Tables, out_dir: str, period: Period = C.REPORT_PERIOD,
                        line: int = C.BUSINESS_LINE) -> DataFrame:
    """Write the reports under ``out_dir/report=<name>/branchregion=<region>/`` as CSV
    with a header and return the exported rows.

    The reports are computed once (lineage cut) and both written and returned.
    Writing again into the same ``out_dir`` replaces each report as a whole, so the
    folder of a region that has no more rows goes too. Rows without a region and
    rows with a blank one have separate folders.
    """
    rows = store(correction_reports(t, period, line).select(*REPORT_COLUMNS), "reports").frame
    text = rows.select(*[
        # format_string would print a null as the text "null"; a null stays an empty field.
        F.when(F.col(c).isNotNull(), F.format_string(f"%.{HOUR_DECIMALS}f", F.col(c))).alias(c)
        if c in HOUR_COLUMNS else F.col(c)
        for c in REPORT_COLUMNS
    ]).withColumn("branchregion", F.when(F.col("branchregion") == "", BLANK_REGION).otherwise(F.col("branchregion")))
    for report in REPORTS:
        (text.where(F.col("report") == report).drop("report").hint("rebalance", "branchregion")
         .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("branchregion")
         .option("header", True).option("encoding", "UTF-8").option("quote", '"').option("escape", '"')
         .option("nullValue", "").option("emptyValue", '""')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(f"{out_dir}/report={report}"))
    return rows


def month_starts(first: str, last: str) -> list[dt.date]:
    """First days of the calendar months ``first``..``last`` given as ``YYYY-MM``."""
    y, m = map(int, first.split("-"))
    ly, lm = map(int, last.split("-"))
    out = []
    while (y, m) <= (ly, lm):
        out.append(dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def _next_month(d: dt.date) -> dt.date:
    return dt.date(d.year + 1, 1, 1) if d.month == 12 else dt.date(d.year, d.month + 1, 1)


_DONE_SCHEMA = T.StructType([T.StructField("month", T.DateType()), T.StructField("finished", T.TimestampType())])


def finished_months(spark: SparkSession, target: str) -> set[dt.date]:
    """Months recorded as finished in ``target/_months`` (one small row per month)."""
    try:
        done = spark.read.schema(_DONE_SCHEMA).parquet(f"{target}/_months")
        return {r.month for r in done.select("month").distinct().collect()}
    except Exception as e:  # no month finished yet: the folder does not exist
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return set()
        raise


def backfill_monthly_reports(t: Tables, target: str, first: str = "2020-12", last: str = "2021-05",
                             line: int = C.BUSINESS_LINE) -> DataFrame:
    """Run the correction reports for each month ``first``..``last`` into ``target/reports``
    (partitioned by ``month``), skipping months already finished; return the table.

    Each month is written with dynamic partition overwrite, so a month left half
    written by a stopped run is replaced as a whole, then recorded in
    ``target/_months``.
    """
    spark = t.spark
    done = finished_months(spark, target)
    for month in month_starts(first, last):
        if month in done:
            continue
        period = Period(month.isoformat(), _next_month(month).isoformat())
        rows = correction_reports(t, period, line).select(*REPORT_COLUMNS).withColumn(
            "month", F.lit(month)
        )
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month").parquet(f"{target}/reports"))
        spark.createDataFrame([(month, dt.datetime.now())], _DONE_SCHEMA).coalesce(1).write.mode(
            "append").parquet(f"{target}/_months")
    return read_monthly_reports(t, target)


def read_monthly_reports(t: Tables, target: str) -> DataFrame:
    """The backfilled table; months without report rows leave no files."""
    schema = correction_reports(t, C.REPORT_PERIOD, C.BUSINESS_LINE).select(*REPORT_COLUMNS).schema
    df = t.spark.read.schema(T.StructType([*schema.fields, T.StructField("month", T.DateType())])).option(
        "basePath", f"{target}/reports").parquet(f"{target}/reports")
    return df.select("month", *REPORT_COLUMNS)


def _export_sql() -> str:
    keys = ", ".join(REPORT_KEYS)
    parts = (("charges", CHARGE_IMPORT_REPORT_SQL, "new_isautomated"),
             ("pro", PRO_NUMBER_REPORT_SQL, "new_isautomated"),
             ("events", EVENT_UPDATE_REPORT_SQL, "removeflag"))
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS report, {keys}, loads, ct, hrs, new_logic_hrs, {flag} AS flagtotal FROM ({sql})"
        for name, sql, flag in parts
    )


EXPORT_REPORT_FILES_SQL = _export_sql()
