"""The shared labor summary behind the correction reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import norm

REPORT_KEYS = ("employee", "subrollupfamily", "branchname", "moderollup", "activity", "taskorder",
               "branchregion")
DURATION = "activitycycletimeduration"


def hours(total_minutes: Column) -> Column:
    """Hours from an exact decimal sum of minutes, divided once as a double."""
    return total_minutes.cast("double") / F.lit(60.0)


def labor_measures(flag: str, flag_name: str) -> list[Column]:
    """loads, ct, hrs, new_logic_hrs and the flag total over credit rows.

    ``new_logic_hrs`` keeps only rows whose flag is exactly 0; a row with a
    null flag adds nothing to it but still counts in ``hrs``.
    """
    return [
        F.count_distinct("loadnum").alias("loads"),
        F.sum("activitycount").cast("long").alias("ct"),
        hours(F.sum(DURATION)).alias("hrs"),
        hours(F.sum(F.when(F.col(flag) == 0, F.col(DURATION)).otherwise(F.lit(0)))).alias(
            "new_logic_hrs"
        ),
        F.sum(flag).cast("long").alias(flag_name),
    ]


def with_report_keys(credits: DataFrame, taskorder: int) -> DataFrame:
    """Derive the report's grouping columns from credit rows joined to their branch."""
    return credits.withColumn("subrollupfamily", norm("employeeposition")).withColumn(
        "taskorder", F.lit(taskorder).cast("int")
    ).withColumn("branchregion", norm("branchsubregion1"))


def in_business_line(credits: DataFrame, branches: DataFrame, line: int) -> DataFrame:
    """Credits whose branch belongs to the business line, with the branch columns attached.

    Each matching branch row yields a row. The filtered branch dimension is
    tiny and of fixed size, so Spark broadcasts it from its scan statistics.
    """
    b = branches.where(F.col("primarybusinesslineid") == F.lit(line)).select(
        "branchid", "branchname", "branchsubregion1"
    )
    return credits.join(b, credits["employeebranchid"] == b["branchid"], "inner").drop("branchid")


def labor_report(credits: DataFrame, flag: str, flag_name: str,
                 keys: Sequence[str] = REPORT_KEYS) -> DataFrame:
    """Group flagged credit rows by the report keys (nulls group together)."""
    return credits.groupBy(*keys).agg(*labor_measures(flag, flag_name))
