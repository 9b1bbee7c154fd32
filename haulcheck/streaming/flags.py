"""Correction flags kept current while their inputs stream in.

Close side-effect flags: a later update can take the flag from an earlier one of
the same load, so each micro-batch renews the flags of the loads that it touches.
Log and flags are split by a hash of the load, and nothing else is read.

Upload flags: credits and uploads arrive in either order, in one query over both
streams. Both match only at the same instant, so a micro-batch renews the flags of
the days that it touches, whichever side is late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import config as C
from ..config import Period
from ..functions.time import time_bucket
from ..operators.filters import manual_credits
from ..operators.matching import flag_bucket_match
from ..plans.charges import upload_rows
from ..plans.events import close_side_effect_flags
from ..sources.partitions import PARTS, part_column, part_of
from ..sources.tables import Tables
from .common import each_batch, read_result, renew, table_stream

CLOSE_FLAGS = "loadnum bigint, entereddatetime timestamp_ntz, actor string, code string, flag int"
UPLOAD_FLAGS = "loadnum bigint, activitydatetime timestamp_ntz, employee string, flag int"


def start_close_flags(spark: SparkSession, log_source: str, static: Tables, out_dir: str,
                      line: int = C.BUSINESS_LINE, continuous: bool = False,
                      max_files_per_trigger: int | None = None, parts: int = PARTS) -> StreamingQuery:
    """Keep the flags of all problem updates in ``out_dir/flags``. ``static`` gives the other tables of the rule."""
    column = part_column(parts)

    def flags(log: DataFrame) -> DataFrame:
        touched = log.select("loadnum").distinct()
        problems = static.load_problems.join(touched, "loadnum", "left_semi")
        tables = static.with_frames(load_problem_log=log.drop(column), load_problems=problems)
        return close_side_effect_flags(tables, line).withColumn(column, part_of("loadnum", parts))

    log = table_stream(spark, log_source, "load_problem_log", max_files_per_trigger).withColumn(
        column, part_of("loadnum", parts))
    return each_batch(log, lambda batch, n: renew(flags, batch, out_dir, "flags", column, n),
                      f"{out_dir}/_checkpoint", continuous)


def read_close_flags(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_result(spark, f"{out_dir}/flags", CLOSE_FLAGS)


def start_upload_flags(spark: SparkSession, credit_source: str, audit_source: str, out_dir: str,
                       period: Period = C.REPORT_PERIOD, seconds: int = C.UPLOAD_BUCKET_SECONDS,
                       continuous: bool = False, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep all manual charge credits with their upload flag in ``out_dir/flags``."""
    credits = manual_credits(
        table_stream(spark, credit_source, "shipment_activity", max_files_per_trigger), C.ACTIVITY_CHARGES, period,
    ).select(F.lit(False).alias("upload"), "loadnum", "activitydatetime", "employee")
    uploads = upload_rows(table_stream(spark, audit_source, "order_audit", max_files_per_trigger), period).select(
        F.lit(True).alias("upload"), F.lit(None).cast("long").alias("loadnum"),
        time_bucket("entereddate", seconds).alias("activitydatetime"), F.col("enteredbypartycode").alias("employee"))
    rows = credits.unionByName(uploads).withColumn("day", F.to_date("activitydatetime"))

    def flags(seen: DataFrame) -> DataFrame:
        buckets = seen.where("upload").select(F.col("employee").alias("actor"), F.col("activitydatetime").alias("bucket"))
        return flag_bucket_match(seen.where("not upload"), buckets, "employee", "activitydatetime").select(
            "loadnum", "activitydatetime", "employee", F.col("flag").cast("int").alias("flag"), "day")

    return each_batch(rows, lambda batch, n: renew(flags, batch, out_dir, "flags", "day", n),
                      f"{out_dir}/_checkpoint", continuous)


def read_upload_flags(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_result(spark, f"{out_dir}/flags", UPLOAD_FLAGS)


STREAM_UPLOAD_FLAGS_SQL = """
WITH buckets AS (
  SELECT DISTINCT enteredbypartycode AS actor,
         make_timestamp(CAST(floor(epoch_us(entereddate) / 30000000) AS BIGINT) * 30000000) AS bucket
  FROM order_audit
  WHERE categoryid = 7 AND actionitemtypeid IN (21, 22) AND sourcesystemid = 479
    AND fieldname = 'Source System' AND newvalue = 'Acc Uploader'
    AND entereddate >= TIMESTAMP '2021-01-01' AND entereddate < TIMESTAMP '2021-04-01')
SELECT a.loadnum, a.activitydatetime, a.employee,
       CAST(CASE WHEN b.actor IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS flag
FROM shipment_activity a
LEFT JOIN buckets b ON b.actor = a.employee AND b.bucket = a.activitydatetime
WHERE a.activity = 'SHIPMENT CHARGES' AND a.isautomated = false
  AND a.activitydatetime >= TIMESTAMP '2021-01-01' AND a.activitydatetime < TIMESTAMP '2021-04-01'
"""
