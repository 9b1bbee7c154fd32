"""Monthly manual hours, kept current from the stream of credit changes.

A change may move a credit to another month, alter its hours or withdraw it, and
it may arrive late or twice. Each micro-batch is merged into the table of
credits, which is split into parts by credit. Every part has its own sums; only
those of the touched parts are counted again, and the small table of hours adds
the parts up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.time import month_start
from ..plans.credit_table import FEED_COLUMNS, LIVE_CREDITS_SQL, WITHDRAWN, newest_deliveries
from ..sources.partitions import PARTS, among, finish_replacements, merge_by_key, part_column, read_parts, replace_partitions
from .common import each_batch, read_result, table_stream

KEYS = ["employeebranchid", "activity", "month"]
HOURS = "employeebranchid bigint, activity string, month date, credits bigint, tasks bigint, hrs double"


def _part_sums(credits: DataFrame, column: str) -> DataFrame:
    """Sums of the manual credits of each part; ``minutes`` stays exact."""
    manual = credits.where((F.col("operation") != WITHDRAWN) & ~F.col("isautomated"))
    total = lambda name: F.coalesce(F.sum(name), F.lit(0))
    return manual.withColumn("month", month_start("activitydatetime")).groupBy(column, *KEYS).agg(
        F.count(F.lit(1)).alias("credits"), total("activitycount").cast("long").alias("tasks"),
        total("activitycycletimeduration").cast("decimal(28,4)").alias("minutes"))


def _hours(sums: DataFrame) -> DataFrame:
    return sums.groupBy(*KEYS).agg(F.sum("credits").alias("credits"), F.sum("tasks").alias("tasks"),
                                   (F.sum("minutes").cast("double") / 60).alias("hrs"))


def start_credited_hours(spark: SparkSession, feed_source: str, out_dir: str, parts: int = PARTS, continuous: bool = False,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep ``out_dir/hours`` current, by month: credits, tasks and hours per branch, activity and month.

    All steps can be repeated: a micro-batch cut short is replayed and gives the same tables.
    """
    column = part_column(parts)

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*FEED_COLUMNS)
        for table in ("sums", "hours"):
            finish_replacements(spark, f"{out_dir}/{table}")
        touched = merge_by_key(batch, f"{out_dir}/credits", "creditid", newest_deliveries, parts)
        if not touched:
            return
        credits = read_parts(spark, f"{out_dir}/credits", batch, column).where(among(column, touched))
        sums = _part_sums(credits, column)
        replace_partitions(sums, f"{out_dir}/sums", column, touched)
        hours = _hours(read_parts(spark, f"{out_dir}/sums", sums, column))
        # A month that lost its last credit is listed by the old table only.
        months = hours.select("month").union(read_credited_hours(spark, out_dir).select("month")).distinct()
        replace_partitions(hours, f"{out_dir}/hours", "month", [r[0] for r in months.collect()])

    return each_batch(table_stream(spark, feed_source, "credit_feed", max_files_per_trigger), step, f"{out_dir}/_checkpoint",
                      continuous)


def read_credited_hours(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_result(spark, f"{out_dir}/hours", HOURS)


CREDITED_HOURS_SQL = f"""
SELECT employeebranchid, activity, CAST(date_trunc('month', activitydatetime) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS credits, CAST(coalesce(sum(activitycount), 0) AS BIGINT) AS tasks,
       CAST(coalesce(sum(activitycycletimeduration), 0) AS DOUBLE) / 60 AS hrs
FROM ({LIVE_CREDITS_SQL}) WHERE isautomated = false
GROUP BY ALL
"""
