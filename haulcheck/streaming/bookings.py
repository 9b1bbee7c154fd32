"""Booking feeds maintained from the order-audit stream.

``start_booking_feed`` keeps the audit-log booking feed current as audit rows
arrive, out of order included. Each micro-batch is reduced to the earliest
change per load (or order and load), actor and minute. These minima are kept, and
the feed is renewed for the days that they touch, since an earlier change may
replace a booking that was already written. With ``allowed_lateness`` set, minutes
are finalised by an event-time watermark and rows arriving later are dropped.

``start_hourly_bookings`` counts booking changes per hour and source class. Late
rows correct the counts of their day. With a lateness bound, each hour is written
once, when the watermark has passed it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import config as C
from ..config import Period
from ..functions.rules import source_class
from ..functions.text import norm
from ..functions.time import epoch_micros, truncate_hour, truncate_minute
from ..operators.filters import code_filter
from ..plans.bookings import audit_feed, booking_changes
from .common import each_batch, keep_batch, read_result, renew, table_stream

FEED_KEYS = ["level", "ordernum", "loadnum", "employee", "minute"]
FEED = ("loadnum bigint, activity string, activitydatetime timestamp_ntz, activitycount int, employee string, "
        "isautomated int, loadbasedactivity int, sourceasofts timestamp_ntz")
HOURS = "hour timestamp_ntz, class string, changes bigint"


def with_event_time(audit: DataFrame, lateness: str) -> DataFrame:
    """Watermark on ``entereddate``.

    Watermarks need a zoned timestamp; the wall-clock time is read as UTC
    (``_event``), which keeps its order and never depends on the session zone.
    """
    event = F.timestamp_micros(epoch_micros("entereddate"))
    return audit.withColumn("_event", event).withWatermark("_event", lateness)


def booking_rows(audit: DataFrame, load_list: DataFrame, order_list: DataFrame,
                 period: Period = C.BOOKING_PERIOD, keep: list[str] | None = None) -> DataFrame:
    """Booking changes of listed loads (load level) and of listed orders mapped to their loads
    (order level), with ``level`` telling them apart. Works on a stream or a table."""
    changes = booking_changes(audit, period)
    loads = changes.where(
        code_filter(entitytypeid=C.ENTITY_LOAD, applicationid=C.APPLICATION_EXECUTION,
                    actiontypeid=C.ACTION_LOAD_BOOKING)
    )
    listed = load_list.select(F.col("loadnum").alias("_listed"))
    loads = loads.join(listed, loads["entityid"] == listed["_listed"], "left_semi").select(
        F.lit("load").alias("level"), F.lit(None).cast("long").alias("ordernum"),
        F.col("entityid").alias("loadnum"), F.col("enteredbypartycode").alias("employee"),
        "entereddate", "isautomated", *(keep or []),
    )
    orders = changes.where(
        code_filter(entitytypeid=C.ENTITY_ORDER, applicationid=C.APPLICATION_ORDERS,
                    actiontypeid=C.ACTION_ORDER_BOOKING)
    )
    links = order_list.select(F.col("ordernum").alias("_order"), F.col("loadnum").alias("_load"))
    orders = orders.join(links, orders["entityid"] == links["_order"], "inner").select(
        F.lit("order").alias("level"), F.col("_order").alias("ordernum"), F.col("_load").alias("loadnum"),
        F.col("enteredbypartycode").alias("employee"), "entereddate", "isautomated", *(keep or []),
    )
    return loads.unionByName(orders)


def _earliest() -> F.Column:
    """Earliest change first; at the same instant a manual change wins."""
    return F.min(F.struct(
        F.col("entereddate").alias("t"), F.col("isautomated").isNotNull().alias("auto"),
        F.col("isautomated").alias("isautomated"),
    )).alias("first")


def _feed(minima: DataFrame) -> DataFrame:
    """Feed rows of whole days from all minima kept for them."""
    firsts = minima.groupBy(*FEED_KEYS).agg(F.min("first").alias("first"))
    candidates = firsts.select(
        "loadnum", "employee", F.col("first.t").alias("activitydatetime"),
        F.col("first.isautomated").cast("int").alias("isautomated"),
    ).distinct()
    return audit_feed(candidates).withColumn("day", F.to_date("activitydatetime"))


def start_booking_feed(spark: SparkSession, audit_source: str, load_list: DataFrame,
                       order_list: DataFrame, out_dir: str, period: Period = C.BOOKING_PERIOD,
                       allowed_lateness: str | None = None, continuous: bool = False,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the booking feed in ``out_dir/feed``, by day."""
    audit = table_stream(spark, audit_source, "order_audit", max_files_per_trigger)
    minute = truncate_minute("entereddate").alias("minute")
    if allowed_lateness:
        rows = booking_rows(with_event_time(audit, allowed_lateness), load_list, order_list, period, keep=["_event"])
        rows = rows.groupBy(F.window("_event", "1 minute"), *FEED_KEYS[:-1], minute).agg(_earliest())
    else:
        rows = booking_rows(audit, load_list, order_list, period).select("*", minute)

    def step(batch: DataFrame, batch_id: int) -> None:
        minima = batch.select(*FEED_KEYS, "first") if allowed_lateness else batch.groupBy(*FEED_KEYS).agg(_earliest())
        renew(_feed, minima.withColumn("day", F.to_date("minute")), out_dir, "feed", "day", batch_id)

    return each_batch(rows, step, f"{out_dir}/_checkpoint", continuous)


def read_booking_feed(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_result(spark, f"{out_dir}/feed", FEED)


def hourly_rows(audit: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Status changes to BOOKED of any date with their hour and source class."""
    return audit.where(
        code_filter(categoryid=C.CATEGORY_STATUS, actionitemtypeid=C.ITEM_BOOKING)
        & (norm("newvalue") == F.lit(C.BOOKED_STATUS))
    ).select("entereddate", source_class("sourcesystemid").alias("class"), *(keep or []))


def start_hourly_bookings(spark: SparkSession, audit_source: str, out_dir: str,
                          allowed_lateness: str | None = None, continuous: bool = False,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep booking-change counts per hour and class in ``out_dir/hours``, by day."""
    audit = table_stream(spark, audit_source, "order_audit", max_files_per_trigger)
    hour, count = truncate_hour("entereddate").alias("hour"), F.count(F.lit(1)).alias("changes")
    with_day = lambda rows: rows.withColumn("day", F.to_date("hour"))
    if allowed_lateness:
        rows = hourly_rows(with_event_time(audit, allowed_lateness), keep=["_event"])
        hours = rows.groupBy(F.window("_event", "1 hour"), hour, "class").agg(count).select("hour", "class", "changes")
        step = lambda batch, n: keep_batch(with_day(batch), f"{out_dir}/hours", "day", n)
        return each_batch(hours, step, f"{out_dir}/_checkpoint", continuous)

    total = lambda counts: with_day(counts.groupBy("hour", "class").agg(F.sum("changes").cast("long").alias("changes")))
    step = lambda batch, n: renew(total, with_day(batch.groupBy("hour", "class").agg(count)), out_dir, "hours", "day", n)
    return each_batch(hourly_rows(audit).select("*", hour), step, f"{out_dir}/_checkpoint", continuous)


def read_hourly_bookings(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_result(spark, f"{out_dir}/hours", HOURS)


STREAM_HOURLY_BOOKINGS_SQL = """
SELECT date_trunc('hour', entereddate) AS hour,
       CASE WHEN sourcesystemid IN (480, 481, 2209, 2210, 3547, 4194, 5140, 5326, 5391) THEN 'automated'
            ELSE 'manual' END AS class,
       CAST(count(*) AS BIGINT) AS changes
FROM order_audit
WHERE categoryid = 10 AND actionitemtypeid = 42 AND upper(trim(newvalue)) = 'BOOKED'
GROUP BY 1, 2
"""
